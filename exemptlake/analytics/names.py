"""Organizations found by what their names look like.

Names are compared by their ``trigrams``: those in both divided by those in either. Case and word
order don't matter; accents do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    struct,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.functions.text import trigrams
from exemptlake.operators.graph import connected_components
from exemptlake.operators.joins import join_aggregated
from exemptlake.operators.ordering import OrderedGroups
from exemptlake.operators.similarity import SimilarityResult, find_similar_sets
from exemptlake.session import materialize, get_shuffle_partitions

SEARCH_SIMILARITY_THRESHOLD = 0.3
SAME_CITY_SIMILARITY_THRESHOLD = 0.7
NATIONWIDE_SIMILARITY_THRESHOLD = 0.8
NATIONWIDE_MISS_RATE = 0.01


def fuzzy_name_search(
    searches: DataFrame,
    organizations: DataFrame,
    threshold: float = SEARCH_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """All organizations whose names resemble each ``search_text``, the most similar first.

    Texts and names meet in a join on their trigrams, and the matches of a pair are counted.
    """

    def postings(rows: DataFrame, key: str, text: str, size: str) -> DataFrame:
        # An outer explode isn't preceded by a filter that would work out the trigrams again.
        return (
            rows.withColumn("grams", trigrams(text))
            .withColumn("gram", explode_outer("grams"))
            .select(key, "gram", F.size("grams").alias(size))
        )

    sizes_fit = least("asked", "named") / greatest("asked", "named") >= threshold
    hits = materialize(
        postings(organizations, "ein", "name", "named")
        .join(postings(searches, "search_id", "search_text", "asked"), "gram")
        .filter(sizes_fit)
        .groupBy("search_id", "ein", "asked", "named")
        .count()
        .selectExpr("search_id", "ein", "count / (asked + named - count) AS similarity")
        .filter(col("similarity") >= threshold)
        .join(organizations.select("ein", "name"), "ein")
    )
    ranked = OrderedGroups.of(hits, ["search_id"], ["-similarity", "ein"]).row_number(
        "position"
    )
    return ranked.rows.selectExpr(
        "search_id", "ein", "name", "similarity", "int(position)"
    )


def _to_token_sets(organizations: DataFrame) -> DataFrame:
    # Names are small on disk and costly to cut up, so a few input files are spread over all tasks.
    spread = organizations.repartition(
        get_shuffle_partitions(organizations.sparkSession), "ein"
    )
    return spread.withColumns({"id": col("ein"), "tokens": trigrams("name")})


def _find_similar_in_city(
    organizations: DataFrame, threshold: float
) -> SimilarityResult:
    placed = organizations.filter("state <> '' AND city <> ''")
    return find_similar_sets(_to_token_sets(placed), threshold, block=["state", "city"])


def duplicate_organizations(
    organizations: DataFrame, threshold: float = SAME_CITY_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Every pair of organizations in the same town whose names are nearly the same."""
    pairs = _find_similar_in_city(organizations, threshold).pairs()
    return pairs.withColumnsRenamed({"a": "ein_a", "b": "ein_b"})


def duplicate_clusters(
    organizations: DataFrame,
    filings: DataFrame,
    threshold: float = SAME_CITY_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Chains of ``duplicate_organizations`` merged into clusters, without listing all the pairs.

    A cluster is named by its least EIN and represented by the member with the most filings.
    """
    components = connected_components(
        _find_similar_in_city(organizations, threshold).spanning_edges()
    )
    members = components.withColumnRenamed("node", "ein")
    clusters = (
        members.join(filings.groupBy("ein").count(), "ein", "left")
        .groupBy("component")
        .agg(
            F.min("ein").alias("cluster_ein"),
            min_by("ein", struct(-coalesce_zero("count"), "ein")).alias("main_ein"),
            count("*").alias("cluster_size"),
        )
    )
    return join_aggregated(members, clusters, ["component"]).drop("component")


def similar_names(
    organizations: DataFrame,
    threshold: float = NATIONWIDE_SIMILARITY_THRESHOLD,
    miss_rate: float = NATIONWIDE_MISS_RATE,
) -> DataFrame:
    """Pairs of nearly identical names anywhere, such as branches and re-registrations.

    Every pair is true and its similarity exact, but up to ``miss_rate`` of the least similar ones
    are expected to be missing. With 0 none is, at a much higher cost on millions of names.
    """
    states = organizations.select("ein", nullif("state", lit("")))
    return (
        find_similar_sets(_to_token_sets(organizations), threshold, miss_rate=miss_rate)
        .pairs()
        .join(states.toDF("a", "state_a"), "a")
        .join(states.toDF("b", "state_b"), "b")
        .selectExpr(
            "a AS ein_a",
            "b AS ein_b",
            "similarity",
            "(state_a = state_b) IS TRUE AS same_state",
        )
    )
