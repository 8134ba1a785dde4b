"""Entity resolution for personnel: map the variants of a person's name to a single ID.

Rows are first grouped into affiliations (one person at one organization), keyed by ``seat``.
Affiliations with the same name are then linked on shared match keys. Both steps group by key,
which avoids pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    explode,
    expr,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    trim,
    when,
)

from exemptlake.functions.pay import comp_change
from exemptlake.functions.titles import classify_role
from exemptlake.operators.graph import connected_components
from exemptlake.operators.joins import join_aggregated
from exemptlake.operators.ordering import OrderedGroups
from exemptlake.reports.personnel import ROSTER_KEY, with_total_pay
from exemptlake.session import materialize

# Name prefixes and suffixes that filers report inconsistently from year to year.
HONORIFICS = ("dr", "mr", "mrs", "ms", "rev", "hon")
CREDENTIALS = (
    "md",
    "do",
    "phd",
    "rn",
    "np",
    "dds",
    "dmd",
    "jd",
    "esq",
    "cpa",
    "mba",
    "mph",
)
GENERATIONS = ("jr", "sr", "ii", "iii", "iv")
# Entries that are not real names, normalized to their first and last word.
PLACEHOLDER_NAMES = (
    "name withheld",
    "vacant position",
    "position vacant",
    "see attached",
    "see o",
)


def _regex_alternation(*word_lists: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(word for word_list in word_lists for word in word_list)})"


def _with_name_parts(df: DataFrame) -> DataFrame:
    """Parse names into ``person`` (first and last name), middle ``initial`` and ``generation``."""
    # Strip apostrophes and inner periods so that O'Neil, M.D. and Ph.D. are one token each.
    inner_punctuation = r"['’]|\.(?=\p{L}\b)(?<=\b\p{L}\.|\bph\.)"
    cleaned = regexp_replace(lower("person_name"), inner_punctuation, "")
    suffix = rf"{_regex_alternation(CREDENTIALS, GENERATIONS)}\b"
    # Capture groups for "Last Jr, First M, MD": last name, suffixes, given names, suffixes.
    inverted_re = rf"^([^,]+?)((?: {suffix}\.?)*),\s*+(?!{suffix})([^,]+?)((?:[ ,]+{suffix}\.?)*)$"
    reordered = regexp_replace(cleaned, inverted_re, "$3 $1$2$4")
    normalized = trim(regexp_replace(reordered, r"[^\p{L}\p{M}\p{N}]+", " "))
    honorific = _regex_alternation(HONORIFICS)
    # Capture groups: first name, middle initial (if any), last name, suffixes.
    name_re = (
        rf"^(?:{honorific} )?(\S++) (?:(\S)\S*+ (?:\S++ )*?)??(\S++)((?: {suffix})*+)$"
    )
    parts = split(regexp_replace(normalized, name_re, "$1 $3,$2,$4"), ",")
    person, initial, suffixes = (get("parts", index) for index in range(3))
    return df.withColumn("parts", parts).withColumns(
        {
            "person": when(
                initial.isNotNull() & ~person.isin(*PLACEHOLDER_NAMES), person
            ),
            "initial": nullif(F.ascii(initial), lit(0)),
            "generation": crc32(
                regexp_substr(suffixes, lit(rf" {_regex_alternation(GENERATIONS)}\b"))
            ),
        }
    )


def _has_conflicting_values(col_name: str) -> Column:
    """Return whether a group has more than one distinct non-null value in the column."""
    return expr(f"(min({col_name}) < max({col_name})) IS TRUE")


def _with_identity_keys(df: DataFrame) -> DataFrame:
    """Add the affiliation key ``seat``.

    The key includes the initial or generation only when it is needed to disambiguate people with
    the same name at one organization.
    """
    ambiguous_names = (
        df.dropna(subset=["person", "ein"])
        .groupBy("person", *ROSTER_KEY)
        .agg(
            _has_conflicting_values("initial").alias("clash"),
            F.min("generation").alias("least"),
            F.max("generation").alias("greatest"),
        )
        .groupBy("person", "ein")
        .agg(
            bool_or("clash").alias("by_initial"),
            (F.min("least") < F.max("greatest")).alias("by_generation"),
        )
        .filter("by_initial OR by_generation")
    )
    affiliation_key = expr("""md5(concat(
        person, '|', coalesce(ein, concat('#', personnel_id)),
        '|', coalesce(IF(by_initial, initial, 0), 0),
        '|', coalesce(IF(by_generation, generation, 0), 0)))""")
    return join_aggregated(df, ambiguous_names, ["person", "ein"]).withColumn(
        "seat", affiliation_key
    )


def _identity_edges(affiliation_years: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Build edges from each ``seat`` to the lowest one sharing a match key in a two-year window."""
    is_ambiguous = (
        _has_conflicting_values("initial") | _has_conflicting_values("generation")
    ).alias("is_shared")
    name_stats = affiliations.groupBy("person").agg(
        count("*").alias("seats"), is_ambiguous
    )
    match_attributes = expr("""array(
        concat('marks ', initial, ' ', coalesce(IF(is_shared, generation, 0), 0)),
        IF(is_shared OR role = 'other', NULL, role))""")
    match_keys = materialize(
        join_aggregated(
            affiliations, name_stats.filter("seats > 1"), ["person"], "inner"
        )
        .join(
            affiliation_years.select(
                "seat", "tax_prd_yr", classify_role("title").alias("role")
            ),
            "seat",
        )
        .withColumn("clue", explode(match_attributes))
        .withColumn("until", expr("explode(array(tax_prd_yr, tax_prd_yr + 1))"))
        .select(
            expr("md5(concat(person, '|', clue, '|', until))").alias("evidence"), "seat"
        )
        .dropna()
    )
    min_nodes = match_keys.groupBy("evidence").agg(F.min("seat").alias("a"))
    return (
        join_aggregated(match_keys, min_nodes, ["evidence"])
        .selectExpr("a", "seat AS b")
        .filter("a <> b")
    )


def _resolve_linked_identities(df: DataFrame) -> DataFrame:
    """Map each linked ``seat`` to the ``earliest_seat`` in its connected component."""
    qualifier_cols = ("initial", "generation")
    affiliation_years = df.select(
        "seat", "person", "tax_prd_yr", "title", *qualifier_cols
    ).dropna(subset="seat")
    affiliations = materialize(
        affiliation_years.groupBy("seat", "person").agg(
            F.min("tax_prd_yr").alias("since"),
            *(
                when(~_has_conflicting_values(c), F.min(c)).alias(c)
                for c in qualifier_cols
            ),
        )
    )
    components = connected_components(
        _identity_edges(affiliation_years, affiliations).distinct()
    )
    earliest_key = F.min(struct("since", "seat"))["seat"].alias("earliest_seat")
    canonical_keys = (
        components.join(affiliations, expr("node = seat"))
        .groupBy("component")
        .agg(earliest_key)
    )
    return join_aggregated(components, canonical_keys, ["component"]).selectExpr(
        "node AS seat", "earliest_seat"
    )


def resolve_person_identities(personnel: DataFrame) -> DataFrame:
    """Assign a ``person_id`` to each personnel row and add pay history per person and organization.

    Within an organization, rows match on first and last name, ignoring case, name order, initials
    and credentials. Matches are split by generational suffix if several are listed, such as Jr and
    Sr, and by middle initial if different initials appear on the same roster.

    Across organizations, the name must appear in the same or adjacent years with the same middle
    initial. A matching role is also sufficient, unless conflicting initials or generational
    suffixes show that the name is ambiguous. ``match_scope`` indicates whether a person was linked
    across organizations.

    The ID is the hash key of the person's earliest affiliation, so it stays stable when later
    affiliations are linked. Placeholders and empty names get a null ID.
    """
    base_cols = ["personnel_id", *ROSTER_KEY, "person_name"]
    parsed = _with_name_parts(with_total_pay(personnel))
    name_parts = parsed.select(
        *base_cols, "title", "total_comp", "person", "initial", "generation"
    )
    keyed = materialize(_with_identity_keys(materialize(name_parts)))
    match_scope = expr(
        """CASE WHEN earliest_seat IS NOT NULL THEN 'several_organizations'
                           WHEN seat IS NOT NULL THEN 'one_organization' END AS match_scope"""
    )
    person_id = coalesce("earliest_seat", "seat").alias("person_id")
    resolved = keyed.join(_resolve_linked_identities(keyed), "seat", "left")
    return _with_pay_history(
        materialize(
            resolved.select(*base_cols, person_id, "person", match_scope, "total_comp")
        )
    )


def _with_pay_history(df: DataFrame) -> DataFrame:
    order_by = ["tax_prd_yr", "total_comp", "personnel_id"]
    pay_histories = OrderedGroups.of(df, ["person_id", "ein"], order_by)
    has_required_keys = expr(
        "person_id IS NOT NULL AND ein IS NOT NULL AND tax_prd_yr IS NOT NULL"
    )
    return (
        pay_histories.previous("total_comp", "prior_total_comp")
        .rows.withColumn(
            "prior_total_comp", when(has_required_keys, col("prior_total_comp"))
        )
        .withColumns(comp_change("total_comp", "prior_total_comp"))
    )
