"""Build deduplicated training texts from chat logs containing cumulative conversation snapshots.

A service that logs each request logs the full history again with every turn, so training on the raw
logs would repeat early turns many times. Each turn gets a rolling hash of the conversation up to
that point. A conversation whose full hash matches a proper prefix of another is a snapshot and is
removed with an anti-join. Only hashes are compared, and the texts are shuffled once, for rendering.

Input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
Turn numbers are used only for ordering, with nulls last and ties broken by content hash. Duplicate
rows count once. A null text is treated as empty, and a null role as ``unknown``. Rows with a null
``conv_id`` are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from exemptlake.functions.columns import coalesce_empty
from exemptlake.operators.ordering import OrderedGroups
from exemptlake.session import materialize

# A turn's contribution to the rolling hash: 92 bits derived from its content and position. Ten
# billion terms can be summed without overflowing a decimal.
_HASH_TERM_SQL = """IF(is_new,
    CAST(xxhash64(position, digest) AS decimal(19, 0)) * 268435456
        + pmod(xxhash64(digest, position), 268435456),
    0)"""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the roles to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)


CHATML = ChatTemplate()


def _hash_turns(chat_logs: DataFrame) -> DataFrame:
    """Deduplicate turns and add a 1-based ``position``, hash ``term`` and ``prefix`` hash."""
    turns = (
        chat_logs.filter(col("conv_id").isNotNull())
        .select(
            "conv_id",
            "turn",
            coalesce("role", lit("unknown")).alias("role"),
            coalesce_empty("text").alias("text"),
        )
        .withColumn("digest", md5(concat(md5("role"), "text")))
        .withColumn("serial", monotonically_increasing_id())
    )
    turn_key = struct("turn", "digest")
    return (
        OrderedGroups.of(turns, ["conv_id"], ["turn", "digest", "serial"])
        .previous(turn_key, "turn_before")
        .with_column("is_new", ~turn_key.eqNullSafe(col("turn_before")))
        .running_total(col("is_new").cast("bigint"), "position")
        .with_column("term", expr(_HASH_TERM_SQL))
        .running_total("term", "prefix")
        .rows.filter("is_new")
    )


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Find conversations that are not a proper prefix of another.

    Returns the minimum ``conv_id`` and the number of ``copies`` for each distinct conversation.
    """
    hashes = materialize(turns.select("conv_id", "term", "prefix"))
    proper_prefixes = hashes.selectExpr("prefix - term AS whole").distinct()
    return (
        hashes.groupBy("conv_id")
        .agg(F.sum("term").alias("whole"))
        .groupBy("whole")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
        .join(proper_prefixes, "whole", "left_anti")
        .drop("whole")
    )


def format_chats(
    chat_logs: DataFrame, template: ChatTemplate = CHATML, *, turns_per_part: int = 1024
) -> DataFrame:
    """Render the maximal conversations, keeping the minimum ``conv_id`` among duplicates.

    Returns ``conv_id``, ``part``, ``copies``, ``n_turns``, ``text`` and ``trained_spans``: the
    character ranges [``start``, ``end``) of the trained roles' texts and closing delimiters. To
    bound row size, a conversation longer than ``turns_per_part`` turns continues in parts 1, 2, ...
    """
    turns = _hash_turns(chat_logs)
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    part_window = Window.partitionBy("conv_id", "part").orderBy("position")
    span = struct((col("end") - length(body)).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("position", "rendered")))
    return (
        turns.join(_find_maximal_conversations(turns), "conv_id")
        .withColumn("part", expr(f"int((position - 1) DIV {turns_per_part})"))
        .withColumn("rendered", concat(header, body))
        .withColumn("end", F.sum(length("rendered")).over(part_window))
        .withColumn("span", when(col("role").isin(*template.trained_roles), span))
        .groupBy("conv_id", "part", "copies")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["rendered"], "").alias("text"),
            sort_array(collect_list("span")).alias("trained_spans"),
        )
    )
