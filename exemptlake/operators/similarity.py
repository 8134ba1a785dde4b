"""Set similarity join: find all pairs of similar token sets without a cross join.

Uses Jaccard similarity, the size of the intersection divided by the size of the union. Tokens are
compared by their 56-bit hashes.

Identical sets are deduplicated first. Candidate pairs must share a signature, and only those with
close fingerprints are verified (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from exemptlake.operators.joins import salted_join
from exemptlake.operators.signatures import (
    BAND_WIDTH,
    TOLERANCE,
    minhash_signatures,
    prefix_signatures,
)
from exemptlake.session import materialize

# Rows with identical sets are paired in tiles of about this size, which can run as separate tasks.
_TILE_ROWS = 256
# Signatures that index this many sets are salted to spread their comparisons across tasks.
_HEAVY_SIGNATURE_SETS = 5_000
# Bitmap fingerprint columns, 64 bits each.
_FINGERPRINT_COLUMNS = ("bits0", "bits1", "bits2", "bits3")


@dataclass(frozen=True)
class SimilarityResult:
    """Similarity search result that stays compact when many rows have identical sets.

    ``members`` maps each row's ``id`` to its ``set_id`` (the lowest id with the same set) and the
    number of ``copies`` of that set. ``links`` holds the similar pairs of distinct sets:
    ``set_a``, ``set_b`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame

    def spanning_edges(self) -> DataFrame:
        """Return edges (``a``, ``b``) with the same connected components as all similar pairs."""
        duplicate_edges = self.members.filter("id <> set_id").select("set_id", "id")
        return self.links.select("set_a", "set_b").union(duplicate_edges).toDF("a", "b")

    def pairs(self) -> DataFrame:
        """Return each similar row pair once (``a`` < ``b``), with blocking keys and ``similarity``."""
        copy_counts = self.members.filter("id = set_id").selectExpr(
            "set_id AS set_b", "copies"
        )
        self_links = copy_counts.filter("copies > 1").selectExpr(
            "*", "set_b AS set_a", "1D AS similarity"
        )
        links = self.links.join(copy_counts, "set_b").unionByName(self_links)
        num_tiles = ceil(col("copies") / _TILE_ROWS)
        right = self.members.select(
            col("id").alias("other"),
            col("set_id").alias("set_b"),
            pmod(xxhash64("id"), num_tiles).alias("tile"),
        )
        left = self.members.drop("copies").withColumnRenamed("set_id", "set_a")
        block_cols = left.drop("id", "set_a").columns
        return (
            left.join(
                links.withColumn("tile", explode(sequence(lit(0), num_tiles - 1))),
                "set_a",
            )
            .repartition("set_b", "tile")
            .join(right, ["set_b", "tile"])
            .filter("set_a <> set_b OR id < other")
            .selectExpr(
                "least(id, other) AS a",
                "greatest(id, other) AS b",
                *block_cols,
                "similarity",
            )
        )


def find_similar_sets(
    rows: DataFrame,
    threshold: float,
    block: Sequence[str] = (),
    miss_rate: float = 0,
    band_width: int = BAND_WIDTH,
) -> SimilarityResult:
    """Find pairs of rows (``id``, ``tokens``) with a Jaccard similarity of at least ``threshold``.

    Only rows with the same blocking key (the ``block`` columns) are compared, and empty sets never
    match. A non-zero ``miss_rate`` trades recall for speed on large blocks: it is the probability
    of missing a pair at the threshold. More similar pairs are missed less often, and identical sets
    are never missed. For ``band_width``, see ``minhash_signatures``.
    """
    hashes = expr(
        "sort_array(transform(tokens, token -> xxhash64(token) >>> 8)) AS hashes"
    )
    rows = materialize(rows.select("id", *block, hashes)).filter("size(hashes) > 0")
    dedup_key = [*block, "hashes"]
    distinct_sets = materialize(
        rows.groupBy(*dedup_key)
        .agg(F.min("id").alias("set_id"), count("*").alias("copies"))
        .withColumns({"size": size("hashes"), **_build_fingerprint()})
    )
    # A checkpoint inherits the size estimate of the compressed input, but the hashes are many
    # times larger. Without the hint, Spark would broadcast all sets through the driver.
    shuffled_sets = distinct_sets.hint("merge")
    members = materialize(
        rows.join(shuffled_sets, dedup_key).select("id", *block, "set_id", "copies")
    )

    if miss_rate:
        signature_dfs = minhash_signatures(
            distinct_sets, threshold, miss_rate, band_width
        )
    else:
        signature_dfs = prefix_signatures(distinct_sets, threshold)
    overlap = size(array_intersect("hashes_a", "hashes_b"))
    total_size = size("hashes_a") + size("hashes_b")
    set_hashes = shuffled_sets.select("set_id", "hashes", *block)
    links = (
        _generate_candidate_pairs(signature_dfs, threshold, block)
        .join(set_hashes.toDF("set_a", "hashes_a", *block), "set_a")
        .join(set_hashes.toDF("set_b", "hashes_b", *block), ["set_b", *block])
        .filter(overlap >= total_size * (threshold / (1 + threshold)) - TOLERANCE)
        .select(
            "set_a", "set_b", (overlap / (total_size - overlap)).alias("similarity")
        )
    )
    return SimilarityResult(members, links)


def _build_fingerprint() -> dict[str, Column]:
    """Build the 64-bit words of a set's bitmap fingerprint, in which each token flips one bit."""

    def build_word(index: int) -> Column:
        bit_mask = f"shiftleft(bigint((token >> 6) % {len(_FINGERPRINT_COLUMNS)} = {index}), int(token & 63))"
        return expr(f"aggregate(hashes, 0L, (bits, token) -> bits ^ {bit_mask})")

    return {name: build_word(index) for index, name in enumerate(_FINGERPRINT_COLUMNS)}


def _generate_candidate_pairs(
    signature_dfs: Sequence[DataFrame], threshold: float, block: Sequence[str]
) -> DataFrame:
    """Return the pairs (``set_a``, ``set_b``) that share a signature and pass the bitmap filter."""
    sketch_cols = ["set_id", "size", *_FINGERPRINT_COLUMNS]
    signature = xxhash64(*block, "signature").alias("signature")
    index_df, probe_df = (df.select(signature, *sketch_cols) for df in signature_dfs)
    probe_df = probe_df.withColumnsRenamed(
        {name: f"other_{name}" for name in sketch_cols}
    )
    # The fingerprints' Hamming distance is a lower bound on the size of the symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _FINGERPRINT_COLUMNS
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        salted_join(index_df, probe_df, ["signature"], _HEAVY_SIGNATURE_SETS)
        .filter(
            f"{hamming_distance} <= (size + other_size) * {max_diff_ratio}D + {TOLERANCE}"
        )
        .filter("size < other_size OR size = other_size AND set_id < other_set_id")
        .selectExpr("set_id AS set_a", "other_set_id AS set_b")
        .distinct()
    )
