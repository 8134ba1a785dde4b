"""Graph analytics on organizations linked by shared personnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from exemptlake.analytics.rosters import named_listings
from exemptlake.functions.columns import coalesce_zero
from exemptlake.operators.graph import symmetrize_edges, connected_components, page_rank
from exemptlake.operators.joins import broadcast_if_few, join_aggregated
from exemptlake.operators.ordering import top_k_per_group
from exemptlake.reports.personnel import ROSTER_KEY
from exemptlake.session import materialize

# A name listed by more than this many organizations in one year is either a placeholder, such as
# VACANT, or too common to identify one person. It produces no edges for that year.
MAX_AFFILIATIONS = 20

CENTRALITY_ITERATIONS = 20
DAMPING_FACTOR = 0.85


def _collect_affiliations(personnel: DataFrame, max_affiliations: int) -> DataFrame:
    """Collect each ``person``'s affiliations per year into ``seats``, an array of (EIN, pay).

    Most names appear at only one organization and produce no edges, so a first pass over name
    hashes filters them out. At most ``max_affiliations + 1`` entries are collected per group,
    which is enough to detect and drop names that exceed the limit.
    """
    named_personnel = named_listings(personnel).withColumn(
        "name_hash", xxhash64("person")
    )
    shared_hashes = materialize(
        named_personnel.groupBy("name_hash")
        .agg(expr("min(xxhash64(ein)) < max(xxhash64(ein)) AS is_shared"))
        .filter("is_shared")
    )
    group_keys = ["person", "tax_prd_yr"]
    affiliations = (
        named_personnel.join(
            broadcast_if_few(shared_hashes, shared_hashes.count()),
            "name_hash",
            "left_semi",
        )
        .groupBy(*group_keys, "ein")
        .agg(F.max("compensation").alias("pay"))
    )
    return (
        top_k_per_group(affiliations, group_keys, ["ein"], max_affiliations + 1)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(struct("ein", "pay"))).alias("seats"))
        .filter(size("seats") <= max_affiliations)
    )


def shared_people_pairs(
    personnel: DataFrame, max_affiliations: int = MAX_AFFILIATIONS
) -> DataFrame:
    """Find pairs of organizations that list the same name in the same year.

    Each pair includes the number of shared names and the first and last year of overlap.
    """
    remaining_eins = expr("slice(seats.ein, index + 2, size(seats))")
    return (
        _collect_affiliations(personnel, max_affiliations)
        .filter("size(seats) > 1")
        .select("*", posexplode("seats.ein").alias("index", "ein_a"))
        .withColumn("ein_b", explode(remaining_eins))
        .groupBy("ein_a", "ein_b")
        .agg(
            count_distinct("person").alias("shared_names"),
            F.min("tax_prd_yr").alias("first_year"),
            F.max("tax_prd_yr").alias("last_year"),
        )
    )


def executive_moves(
    personnel: DataFrame, max_affiliations: int = MAX_AFFILIATIONS
) -> DataFrame:
    """Find paid personnel who left one organization and were paid by another the next year.

    Both organizations must have a roster in both years. Otherwise a year that was never loaded
    would look like the entire roster leaving or joining.
    """
    affiliations = _collect_affiliations(personnel, max_affiliations).filter(
        "exists(seats, seat -> seat.pay > 0)"
    )
    person_window = Window.partitionBy("person").orderBy("tax_prd_yr")
    is_consecutive = lag("tax_prd_yr").over(person_window) == col("tax_prd_yr") - 1

    def explode_paid_difference(left_col: str, right_col: str) -> Column:
        return expr(
            f"inline(filter({left_col}, s -> s.pay > 0 AND NOT array_contains({right_col}.ein, s.ein)))"
        )

    moves = (
        affiliations.withColumn(
            "seats_before", when(is_consecutive, lag("seats").over(person_window))
        )
        .withColumnRenamed("tax_prd_yr", "move_year")
        .select(
            "*",
            explode_paid_difference("seats_before", "seats").alias(
                "from_ein", "from_pay"
            ),
        )
        .select(
            "*",
            explode_paid_difference("seats", "seats_before").alias("to_ein", "to_pay"),
        )
    )
    rosters = named_listings(personnel).select(*ROSTER_KEY).distinct()
    origin_rosters = rosters.toDF("from_ein", "move_year")
    prior_destination_rosters = rosters.selectExpr(
        "ein AS to_ein", "tax_prd_yr + 1 AS move_year"
    )
    for required_rosters in (origin_rosters, prior_destination_rosters):
        moves = join_aggregated(
            moves, required_rosters, required_rosters.columns, "left_semi"
        )
    return moves.select(
        "person", "from_ein", "to_ein", "move_year", "from_pay", "to_pay"
    )


def _shared_people_edges(personnel: DataFrame) -> DataFrame:
    pairs = shared_people_pairs(personnel)
    return pairs.select("ein_a", "ein_b", "shared_names").toDF("a", "b", "weight")


def board_networks(personnel: DataFrame) -> DataFrame:
    """Assign each EIN to a network: its connected component in the shared-personnel graph.

    Each network is identified by its lowest EIN. An EIN with no edges forms a network of size 1.
    """
    edges = materialize(_shared_people_edges(personnel).select("a", "b"))
    components = connected_components(edges)
    networks = components.groupBy("component").agg(
        F.min("node").alias("network_ein"), count("*").alias("network_size")
    )
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("links"))
    node_stats = join_aggregated(components, networks, ["component"]).join(
        degrees, "node"
    )
    return (
        personnel.select("ein")
        .dropna()
        .distinct()
        .join(node_stats.withColumnRenamed("node", "ein"), "ein", "left")
        .select(
            "ein",
            coalesce("network_ein", "ein").alias("network_ein"),
            coalesce("network_size", lit(1)).alias("network_size"),
            coalesce_zero("links").alias("links"),
        )
    )


def board_centrality(
    personnel: DataFrame,
    iterations: int = CENTRALITY_ITERATIONS,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Compute PageRank for each linked organization, weighting edges by shared name count."""
    return page_rank(
        _shared_people_edges(personnel), iterations, damping
    ).withColumnRenamed("node", "ein")
