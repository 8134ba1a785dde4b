"""Predict NTEE sector letters from organization names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode_outer,
    expr,
    lit,
    regexp_substr,
    upper,
)

from exemptlake.functions.text import tokenize_words
from exemptlake.operators.joins import join_aggregated

# Pseudocount added to every word, distributed across sectors in proportion to their priors.
_SMOOTHING_ALPHA = 5.0


def predict_sector_from_name(organizations: DataFrame) -> DataFrame:
    """Return each organization's ``known_letter`` and the ``predicted_letter`` for its name.

    Uses naive Bayes over the words in the name. The model consists only of counts, so subtracting
    an organization's own contribution gives a leave-one-out prediction, which can be used to
    validate its known letter.
    """
    known_letter = upper(regexp_substr("ntee_code", lit(r"\A[A-Za-z]")))
    orgs_df = organizations.select("ein", known_letter.alias("known_letter"), "name")
    class_counts = dict(
        sorted(orgs_df.groupBy("known_letter").count().dropna().collect())
    )
    if not class_counts:
        return orgs_df.select(
            "ein", "known_letter", col("known_letter").alias("predicted_letter")
        )

    def leave_one_out(count: object, letter: str) -> str:
        return f"({count} - int(known_letter <=> '{letter}'))"

    # Each word adds log(1 + n / (alpha * prior)) to a class score, where n is its count in that class.
    training_size = f"({sum(class_counts.values())} - int(known_letter IS NOT NULL))"
    score_exprs = []
    for letter, class_count in class_counts.items():
        prior = f"try_divide(nullif({leave_one_out(class_count, letter)}, 0), {training_size})"
        word_count = leave_one_out(f"seen_{letter}", letter)
        log_likelihood = (
            f"coalesce(sum(log1p({word_count} / ({_SMOOTHING_ALPHA}D * {prior}))), 0)"
        )
        score_exprs.append(
            f"struct(round(log({prior}) + {log_likelihood}, 9) AS score, '{letter}' AS letter)"
        )

    words_df = orgs_df.withColumn(
        "word", explode_outer(array_distinct(tokenize_words("name")))
    )
    word_counts_df = words_df.groupBy("word").agg(
        *(
            expr(f"count_if(known_letter = '{letter}') AS seen_{letter}")
            for letter in class_counts
        )
    )
    return (
        join_aggregated(words_df, word_counts_df, ["word"])
        .groupBy("ein", "known_letter")
        .agg(expr(f"array_max(array({', '.join(score_exprs)})) AS best"))
        .selectExpr(
            "ein",
            "known_letter",
            "IF(best.score IS NULL, NULL, best.letter) AS predicted_letter",
        )
    )
