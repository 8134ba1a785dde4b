-- Each filing's reported officer pay against the sum over its listed officers.
SELECT filing_id, f.ein, count(*) AS people, count(*) FILTER (is_officer) AS officers,
       sum(if(is_officer, coalesce(compensation, 0) + coalesce(other_comp, 0), 0))::BIGINT AS listed_pay,
       compnsatncurrofcr AS reported_pay, listed_pay - reported_pay AS difference,
       CASE WHEN reported_pay IS NULL THEN 'unknown'
            WHEN 10 * abs(difference) <= abs(reported_pay) THEN 'agrees'
            WHEN difference > 0 THEN 'listed_higher'
            ELSE 'listed_lower'
       END AS verdict
FROM personnel JOIN filings f ON f.id = filing_id
GROUP BY filing_id, f.ein, compnsatncurrofcr
