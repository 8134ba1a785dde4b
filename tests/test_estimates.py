"""Tests comparing sketches with exact results and evaluating models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr

from exemptlake import Warehouse
from exemptlake.analytics.names import similar_names
from exemptlake.models.forecast import forecast_revenue
from exemptlake.models.outliers import score_filing_outliers
from exemptlake.models.regression import deficit_risk
from exemptlake.models.sectors import predict_sector_from_name
from exemptlake.models.segments import cluster_funding_segments
from exemptlake.plans import analytics, models
from exemptlake.schema import FILINGS, ORGANIZATIONS, PERSONNEL
from tests.builders import filing, organization, person
from tests.support import (
    assert_same_rows,
    collect_column,
    rows_of,
    sample_dir,
    run_sql_query,
)


@pytest.fixture(scope="module")
def large_dir():
    return sample_dir("sf0.1")


def get_exact_results(data_dir, statement):
    return pd.DataFrame(run_sql_query(data_dir, statement))


def test_approx_distinct_people_is_within_five_percent(spark, data_dir):
    states = (
        get_exact_results(data_dir, "name_trigrams")
        .dropna(subset="state")
        .query("state != ''")
    )
    personnel = get_exact_results(data_dir, "named_listings").merge(states, on="ein")
    estimates = analytics.approx_distinct_people(spark, data_dir).collect()
    grouping_sets = (["state", "tax_prd_yr"], ["state"], ["tax_prd_yr"])
    assert len(estimates) == 1 + sum(
        personnel.groupby(keys).ngroups for keys in grouping_sets
    )
    for state, year, row_count, distinct_count in estimates:
        group = personnel[personnel.state == state] if state else personnel
        group = group[group.tax_prd_yr == year] if year else group
        assert row_count == len(group)
        assert distinct_count == pytest.approx(group.person.nunique(), rel=0.05, abs=3)


def test_approx_pay_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = {}
    for row in run_sql_query(data_dir, "paid_personnel"):
        role = next(
            (role for role in ("officer", "key_employee") if row[f"is_{role}"]), "other"
        )
        if row["tax_prd_yr"] and (row["total_comp"] or 0) > 0:
            groups.setdefault((row["tax_prd_yr"], role), []).append(row["total_comp"])
    estimates = analytics.approx_pay_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(groups)
    for year, role, percentile, num_people, pay in estimates:
        ranks = 1 + np.flatnonzero(np.sort(groups[year, role]) == pay)
        assert num_people == len(groups[year, role])
        assert (
            np.abs(ranks - num_people * percentile / 100).min()
            <= 0.001 * num_people + 1
        )


def test_frequent_titles_are_counted_exactly(spark, data_dir):
    rows = get_exact_results(data_dir, "paid_personnel").dropna(
        subset=["tax_prd_yr", "title"]
    )
    rows["title"] = (
        rows.title.str.lower().str.replace(" +", " ", regex=True).str.strip(" ")
    )
    counts = rows.query("title != ''").value_counts(["tax_prd_yr", "title"])
    expected = [(*key, n, counts[key[0]].sum()) for key, n in counts.items()]
    actual = analytics.frequent_titles(spark, data_dir).collect()
    assert sorted(actual) == sorted(row for row in expected if 100 * row[2] >= row[3])


@pytest.mark.parametrize(("miss_rate", "least_recall"), [(0, 1), (0.01, 0.97)])
def test_similar_names_meets_recall_target_without_false_positives(
    spark, data_dir, miss_rate, least_recall
):
    organizations = Warehouse(spark, data_dir).read(ORGANIZATIONS)
    actual = similar_names(organizations, miss_rate=miss_rate).collect()
    true_pairs = {
        tuple(row.values()) for row in run_sql_query(data_dir, "similar_names")
    }
    assert (
        len(true_pairs.intersection(actual))
        == len(actual)
        >= least_recall * len(true_pairs)
    )
    assert all(similarity < 1 for _, _, similarity, _ in true_pairs.difference(actual))


def test_centrality_is_a_distribution_over_linked_organizations(spark, awkward_dir):
    pairs = get_exact_results(awkward_dir, "shared_people_pairs").melt(
        "shared_names", ["ein_a", "ein_b"]
    )
    scores = analytics.board_centrality(spark, awkward_dir).toPandas().set_index("ein")
    assert (
        scores.strength.to_dict() == pairs.groupby("value").shared_names.sum().to_dict()
    )
    assert scores.score.sum() == pytest.approx(1)


def test_expected_pay_outperforms_historical_mean_baseline(spark, large_dir):
    train_df = get_exact_results(large_dir, "paid_personnel").query(
        "tax_prd_yr <= 2023 and total_comp > 0"
    )
    mean_log_pay = np.log(train_df.groupby("filing_id").total_comp.max()).mean()
    result = models.expected_pay_model(spark, large_dir).toPandas()
    assert result.tax_prd_yr.min() == 2024 and result.filing_id.is_unique
    model_error = np.log(result.pay_ratio)
    baseline_error = np.log(result.top_pay) - mean_log_pay
    assert np.linalg.norm(model_error) < 0.7 * np.linalg.norm(baseline_error)


def test_deficit_risk_meets_auc_threshold(spark, large_dir):
    result = models.deficit_risk_model(spark, large_dir).toPandas()
    positive_scores = result.risk[result.in_deficit]
    negative_scores = result.risk[~result.in_deficit]
    assert (
        positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()
    ).mean() > 0.7


def test_forecast_outperforms_naive_baseline_with_calibrated_intervals(
    spark, large_dir
):
    result = models.revenue_forecast(spark, large_dir).toPandas().dropna()
    errors = (
        np.log(result[["forecast", "last_revenue"]].div(result.actual, axis=0))
        .abs()
        .median()
    )
    assert errors.forecast < 0.95 * errors.last_revenue
    assert 0.75 < result.actual.between(result.low, result.high).mean() < 0.85


def test_predictions_have_no_target_year_leakage(spark):
    filings = (
        Warehouse(spark, sample_dir("sf0.01")).read(FILINGS).where("tax_prd_yr <= 2024")
    )
    tripled_revenue = expr("IF(tax_prd_yr = 2024, totrevenue * 3, totrevenue)")
    restated = filings.withColumn("totrevenue", tripled_revenue).withColumns(
        FILINGS.derived()
    )
    for predict in (deficit_risk, lambda df: forecast_revenue(df, 2023)):
        results = (
            predict(df).drop("in_deficit", "actual") for df in (filings, restated)
        )
        assert_same_rows(*map(rows_of, results))


def test_sector_prediction_outperforms_majority_class_baseline(spark, large_dir):
    result = models.sector_from_name(spark, large_dir).toPandas()
    assert result.predicted_letter.isin(result.known_letter.dropna()).all()
    labeled = result.dropna()
    baseline_accuracy = labeled.known_letter.value_counts(normalize=True).max()
    assert (
        labeled.known_letter == labeled.predicted_letter
    ).mean() > baseline_accuracy + 0.25


def test_sector_prediction_excludes_own_label_from_training(warehouse_with):
    examples = {
        "1": ("Food Bank", "k1"),
        "2": ("FOOD Pantry", "K2"),
        "3": ("Zebra Zoo", "Z9"),
    }
    examples |= {"4": ("", "9")}
    rows = [
        organization(ein, name, ntee_code=code)
        for ein, (name, code) in examples.items()
    ]
    organizations = warehouse_with(organizations=rows).read(ORGANIZATIONS)
    assert (
        collect_column(predict_sector_from_name(organizations), "predicted_letter")
        == ["K"] * 4
    )
    single_label_result = predict_sector_from_name(organizations.where("ein >= '3'"))
    assert collect_column(single_label_result, "predicted_letter", order="ein") == [
        None,
        "Z",
    ]


def test_funding_segments_converge_to_compact_clusters(spark, large_dir):
    result = models.funding_segments(spark, large_dir).toPandas()
    points = result.filter(like="_share")
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() > 0.99
    assert (
        distances.min(axis=1).sum()
        < 0.1 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_injected_outlier_scores_highest_and_includes_reasons(warehouse_with):
    rng = np.random.default_rng(1)
    filings, personnel = [], []
    for i in range(120):
        ein, year = str(i // 2), 2022 + i % 2
        revenue, expenses, pay = map(int, rng.normal([2e7, 2e7, 2e5], [1e6, 1e6, 1e4]))
        filings.append(filing(i, ein, f"{year}12", revenue, expenses))
        pay *= 9 if i == 7 else 1
        personnel.append(person(i, ein, year, "Pat A", pay, filing_id=i))
    organizations = [organization(str(i)) for i in range(60)]
    warehouse = warehouse_with(
        organizations=organizations, filings=filings, personnel=personnel
    )
    scored = score_filing_outliers(
        *map(warehouse.read, (FILINGS, PERSONNEL, ORGANIZATIONS))
    )
    outlier, *inliers = scored.orderBy(desc("score")).collect()
    assert (outlier.filing_id, outlier.reasons) == (
        7,
        "high top_pay, high top_pay_change",
    )
    assert len(inliers) == 119 and inliers[0].score < 3


def test_outlier_scoring_flags_injected_errors_and_nonpositive_revenue_but_few_others(
    spark, large_dir
):
    filings, *other_tables = map(
        Warehouse(spark, large_dir).read, (FILINGS, PERSONNEL, ORGANIZATIONS)
    )
    is_injected = "id % 200 = 0 AND totrevenue > 0 AND totfuncexpns > 0"
    corrupted_revenue = expr(f"IF({is_injected}, totrevenue * 10, totrevenue)")
    scored = score_filing_outliers(
        filings.withColumn("totrevenue", corrupted_revenue), *other_tables
    )
    conditions = (is_injected, "totrevenue <= 0 AND totfuncexpns > 0", "id % 200 <> 0")
    flag_rates = (
        f"avg(int(reasons <> '')) FILTER (WHERE {condition})"
        for condition in conditions
    )
    injected_rate, nonpositive_rate, base_rate = (
        scored.join(filings, expr("id = filing_id")).selectExpr(*flag_rates).first()
    )
    assert injected_rate > 0.9 and nonpositive_rate > 0.9 and base_rate < 0.08


def test_models_warn_when_max_iterations_is_reached(spark, caplog):
    filings = Warehouse(spark, sample_dir("sf0.01")).read(FILINGS)
    deficit_risk(filings, max_iterations=1)
    cluster_funding_segments(filings, max_iterations=0)
    assert "all of its 1 iterations" in caplog.text and "hadn't settled" in caplog.text


def test_models_return_finite_values_for_edge_case_rows(spark, awkward_dir):
    validity_checks = {
        models.expected_pay_model: "expected_pay BETWEEN 1 AND 1e19",
        models.deficit_risk_model: "risk BETWEEN 0 AND 1",
        models.revenue_forecast: "0 < low AND low <= forecast AND forecast <= high AND high < 1e99",
        models.funding_segments: "segment BETWEEN 1 AND 4 AND fee_share BETWEEN 0 AND 1",
        models.sector_from_name: "predicted_letter IN ('E', 'F', 'Z')",
        models.unusual_filings: "score BETWEEN 0 AND 1e9",
    }
    for query, condition in validity_checks.items():
        check_results = (
            query(spark, awkward_dir).selectExpr(condition).distinct().collect()
        )
        assert check_results == [(True,)], query.__name__


def test_models_handle_single_organization(spark, tables):
    years = (2022, 2023, 2024)
    folder = tables(
        organizations=[organization("A")],
        filings=[filing(year, "A", f"{year}12") for year in years],
        personnel=[
            person(year, "A", year, "Pat A", 100, filing_id=year) for year in years
        ],
    )
    assert models.expected_pay_model(
        spark, folder
    ).first().expected_pay == pytest.approx(100)
    assert models.deficit_risk_model(spark, folder).first().risk < 0.5
    assert models.revenue_forecast(spark, folder).first().forecast == 20_000_000
    assert models.funding_segments(spark, folder).first().segment == 1
