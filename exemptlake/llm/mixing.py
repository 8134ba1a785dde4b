"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per allowed epoch. A document's virtual
finish time is its source's cumulative size divided by the source's weight. The queues are merged
by finish time and truncated at the budget. Every prefix of the mix therefore follows the weights,
and an exhausted source's share is redistributed to the others in proportion to their weights.

Documents are never split. As in worst-case fair queueing (Bennett and Zhang, 1996), a document is
skipped if it would start after its source has reached its target. Each source therefore deviates
from its target by less than one of its own documents, regardless of document sizes elsewhere.

All rows are eligible, including duplicates and rows with a null id. A null source is treated as a
separate source. Documents with null or zero size and sources without a positive weight are never
sampled. Results depend on the seed, but not on input order or partitioning. Empty input returns an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
)

from exemptlake.functions.columns import ColumnOrName, coalesce_zero
from exemptlake.llm.rows import (
    wrap_with_row_key,
    with_row_number,
    with_prefix_sums,
    unwrap_rows,
)
from exemptlake.operators.joins import join_aggregated
from exemptlake.session import materialize


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce_zero(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def cycle_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, sorted with nulls last."""
    sources = materialize(docs.select(col(source_column).alias("source")).distinct())
    weight = lit([float(value) for value in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return with_row_number(sources, [], ["source"], "rank").select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class DatasetMix:
    """The documents sampled for a mix and their training order."""

    _rows: DataFrame
    _sized: DataFrame
    _sources: DataFrame
    _picks: DataFrame
    _id_column: str

    def documents(self, *, with_order: bool = True) -> DataFrame:
        """Return each input row once for every time it was sampled.

        ``with_order`` adds or replaces two columns: ``epoch`` counts a row's previous occurrences,
        and ``mix_offset``, the cumulative size of all preceding rows, defines the training order.
        """
        order_columns = ("epoch", "mix_offset") if with_order else ()
        return unwrap_rows(self._rows.join(self._picks, "key"), *order_columns)

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns are the id, ``size``, ``source_size``, the source's ``target`` and ``taken``, the
        total size sampled from the row.
        """
        sample_counts = self._picks.groupBy("key").agg(count("*").alias("uses"))
        return join_aggregated(
            self._sized.join(sample_counts, "key", "left"), self._sources, ["source"]
        ).select(
            col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            (col("size") * coalesce_zero("uses")).alias("taken"),
        )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``, each source's budget allocation under a fluid model (divisible documents).

    Assuming that any given prefix of the sources is exhausted yields a lower bound on the virtual
    time at which the budget is reached. The bound is exact for the correct prefix, so the virtual
    time is the maximum of these bounds.
    """
    max_size = col("source_size") * max_epochs
    active_sources = sources.filter("weight > 0").withColumn(
        "runs_out", max_size / col("weight")
    )
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0.0
    cumulative = with_prefix_sums(
        active_sources, [], ["runs_out", "source"], sent=max_size, idle=col("weight")
    )
    remaining_weight = greatest(total_weight - col("idle"), "weight")
    virtual_time = (
        cumulative.agg(F.max((budget - col("sent")) / remaining_weight)).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(col("weight") * virtual_time, max_size))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DatasetMix:
    """Mix ``docs`` by ``weights`` (``source``, ``weight``), summing weights of duplicate sources.

    The budget is ``budget_share`` times the total ``size``, which defaults to the word count of
    ``text``. Each document is sampled at most ``max_epochs`` times.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("The budget can't be negative, and one epoch must be allowed")
    size = word_count("text") if size is None else size
    keyed_rows = wrap_with_row_key(
        docs, id_column, size=greatest(size.cast("bigint"), lit(0))
    )
    doc_sizes = materialize(
        keyed_rows.select(
            "key",
            "size",
            col("row")[id_column].alias("id"),
            struct(col("row")[source_column].alias("name")).alias("source"),
        )
    )
    source_weights = weights.groupBy(
        struct(col("source").alias("name")).alias("source")
    ).agg(F.sum(col("weight").cast("double")).alias("weight"))
    sources = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_targets(sources, budget, max_epochs)

    doc_epochs = (
        doc_sizes.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .select(
            "key",
            "size",
            "source",
            "epoch",
            expr(f"xxhash64({seed}, epoch, id) AS draw"),
        )
    )
    queues = with_prefix_sums(
        doc_epochs, ["source"], ["epoch", "draw", "key"], ahead=col("size")
    )
    finish_times = materialize(
        join_aggregated(queues, sources, ["source"], "inner")
        .filter("ahead < target")
        .selectExpr("key", "size", "epoch", "draw", "(ahead + size) / weight AS finish")
    )
    merged = with_prefix_sums(
        finish_times, [], ["finish", "draw", "key"], mix_offset=col("size")
    )
    sampled = merged.filter(expr("mix_offset + size") <= budget).select(
        "key", "epoch", "mix_offset"
    )
    return DatasetMix(keyed_rows, doc_sizes, sources, sampled, id_column)
