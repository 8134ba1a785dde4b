"""Recursive bucketing for the chosen-path join: split on sampled tokens until buckets are small.

Each set is represented by a signature of sampled tokens, such that two signatures match at a given
position with probability equal to the sets' similarity. A bucket samples 1 / threshold positions on
average and assigns each of its sets to one child bucket per position, keyed by the set's token at
that position. A pair at the threshold therefore shares one child bucket on average, while less
similar pairs are quickly separated. See Christiani, Pagh and Sivertsen, "Scalable and robust set
similarity join" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from exemptlake.operators.joins import join_aggregated


@dataclass(frozen=True)
class ChosenPathConfig:
    """Settings and derived parameters for a chosen-path join.

    A pair with similarity exactly ``threshold`` is found with probability at least ``recall``, even
    if its buckets remain oversized down to ``max_depth``; recall is much higher for most pairs.
    Buckets with at most ``small_bucket`` sets aren't split further.
    """

    threshold: float = 0.8
    recall: float = 0.999
    tokens: int = 128
    small_bucket: int = 256
    max_depth: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the recall in (0, 1)"
            )
        if self.least_agreement == 0:
            raise ValueError("So low a threshold needs more tokens")

    def _chance_of_agreeing(self, matches: int) -> float:
        mismatch_prob = (1 - self.threshold) ** (self.tokens - matches)
        return math.comb(self.tokens, matches) * self.threshold**matches * mismatch_prob

    def _chance_of_meeting(self, match_ratio: float) -> float:
        """Return the per-run collision probability of two sets with this token ``match_ratio``."""
        branches, extra_prob = divmod(1 / self.threshold, 1)
        collision_prob = 1.0
        for _ in range(self.max_depth):
            miss_prob = 1 - match_ratio * collision_prob
            collision_prob = 1 - miss_prob**branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        return collision_prob

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens required to compare two sets.

        This filter uses up to a tenth of the allowed false negative rate.
        """
        miss_prob = self._chance_of_agreeing(0)
        matches = 0
        while miss_prob <= (1 - self.recall) / 10:
            matches += 1
            miss_prob += self._chance_of_agreeing(matches)
        return matches

    def recall_after(self, runs: int) -> float:
        """Return a lower bound on recall for pairs at the threshold after ``runs`` repetitions."""
        return sum(
            self._chance_of_agreeing(matches)
            * (1 - (1 - self._chance_of_meeting(matches / self.tokens)) ** runs)
            for matches in range(self.least_agreement, self.tokens + 1)
        )

    @property
    def runs(self) -> int:
        """The number of repetitions needed to reach the target recall."""
        return next(runs for runs in count(1) if self.recall_after(runs) >= self.recall)


def _assign_child_buckets(sets: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Assign each set to child buckets of each of its ``parents`` by hashing sampled tokens."""
    branches, extra_prob = divmod(1 / paths.threshold, 1)
    branches_sql = f"{int(branches)} + int(pmod(xxhash64(parent.bucket), 1000000) < {extra_prob * 1e6})"
    token_sql = f"tokens[int(pmod(xxhash64(parent.bucket, branch), {paths.tokens}))]"
    return (
        sets.withColumn("parent", explode("parents"))
        .withColumn("branch", expr(f"explode(sequence(1, {branches_sql}))"))
        .selectExpr(
            "node",
            "bytes",
            "parent.size AS parent_size",
            f"xxhash64(parent.bucket, branch, {token_sql}) AS bucket",
        )
    )


def assign_leaf_buckets(
    sets: DataFrame,
    paths: ChosenPathConfig,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign ``sets`` (``node``, ``tokens``, ``bytes``) to leaf buckets of two or more sets.

    Returns ``node``, ``bucket``, and the bucket's ``size`` and ``bucket_bytes``. All runs are
    processed together, and ``materialize`` is applied at each level. An oversized bucket also
    becomes a leaf if it retains so many of its parent's sets that splitting increased the number
    of comparisons, which means its sets are mostly similar.
    """
    roots_sql = f"""transform(sequence(1, {paths.runs}),
        run -> struct(xxhash64({paths.seed}, run) AS bucket, bigint(NULL) AS size))"""
    sets = sets.select("node", "tokens", "bytes", expr(roots_sql).alias("parents"))
    leaves = []
    for depth in range(1, paths.max_depth + 1):
        children = _assign_child_buckets(sets, paths)
        bucket_stats = (
            children.groupBy("bucket")
            .agg(F.count("*").alias("size"), F.sum("bytes").alias("bucket_bytes"))
            .filter("size > 1")
        )
        is_final = expr(f"""size <= {paths.small_bucket} OR {depth} = {paths.max_depth}
            OR (pow(size / parent_size, 2) >= {paths.threshold}) IS TRUE""")
        members = materialize(
            join_aggregated(children, bucket_stats, ["bucket"], "inner").select(
                "node", "bucket", "size", "bucket_bytes", is_final.alias("is_final")
            )
        )
        leaves.append(members.filter("is_final").drop("is_final"))
        oversized = members.filter("NOT is_final")
        if oversized.isEmpty():
            break
        parents = oversized.groupBy("node").agg(
            expr("collect_list(struct(bucket, size)) parents")
        )
        sets = materialize(sets.drop("parents").join(parents, "node"))
    return reduce(DataFrame.unionByName, leaves)
