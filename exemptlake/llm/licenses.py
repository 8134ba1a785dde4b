"""License notice detection using k-gram matching and diagonal voting.

Each word k-gram whose first word also starts a template k-gram is hashed and joined to the template
index. A hit votes for its *diagonal*: its document offset minus its template offset. An exact copy
of a template puts all votes on one diagonal, while insertions and deletions shift some to
neighbouring diagonals. The votes around each local maximum are merged into a candidate span, which
is verified by its word-level edit distance from the template.

Texts are read once and never shuffled, since each hit carries the few words starting at its offset.
Words are sequences of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.
Each row is scanned independently, regardless of its id, and null text is treated as empty. Empty
input gives an empty result.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from exemptlake.functions.columns import coalesce_empty
from exemptlake.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from exemptlake.session import materialize

# Listed individually: Java regex uses a lookup table for single characters but scans ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 200_000

# Verification encodes each distinct template word as one character, starting at this code point.
_FIRST_SYMBOL_CODE_POINT = 0x10000
_TEMPLATE_SCHEMA = (
    "template int, label string, wording array<string>, width int, edits int, "
    "symbols map<string, string>, spelling string"
)


def tokenize_text(text: str) -> list[str]:
    """Split a text into words using the same rules as the scanner."""
    lowercased = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(WORD_PATTERN, lowercased)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = tokenize_text(template.text)
        width = min(k, len(words))
        max_edits = int(template.tolerance * len(words))
        if not words or len(words) < width * (max_edits + 1):
            raise ValueError(
                f"No run of {k} words is sure to survive in a match of {template}"
            )
        symbols = {
            word: chr(_FIRST_SYMBOL_CODE_POINT + i) for i, word in enumerate(words)
        }
        encoded = "".join(map(symbols.get, words))
        rows.append(
            (template_id, template.label, words, width, max_edits, symbols, encoded)
        )
    if not 0 < sum(len(row[2]) for row in rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    return spark.createDataFrame(rows, _TEMPLATE_SCHEMA).coalesce(1)


def _ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases only A-Z. Too slow to apply to whole documents."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _word_hash(words_column: str, start: str) -> Column:
    """Return a case-insensitive hash of the word at ``start``."""
    return expr(f"xxhash64(lower(get({words_column}, {start})))")


def _kgram_hash(words_column: str, start: str, k: int) -> Column:
    """Return a case-insensitive hash of the ``width`` words beginning at ``start``."""
    word_exprs = (
        f"IF({i} < width, lower(get({words_column}, {start} + {i})), NULL)"
        for i in range(k)
    )
    return expr(f"xxhash64(width, {', '.join(word_exprs)})")


def _find_kgram_hits(texts: DataFrame, templates: DataFrame, k: int) -> DataFrame:
    """Return one row per k-gram hit, plus a sentinel row per document with a null template."""
    kgrams = templates.withColumn(
        "offset", expr("explode(sequence(0, size(wording) - width))")
    )
    prefixes = kgrams.select(
        _word_hash("wording", "offset").alias("opening"), "width"
    ).distinct()
    kgram_index = (
        kgrams.withColumn("gram", _kgram_hash("wording", "offset", k))
        .withColumn("run", expr("array_join(slice(wording, offset + 1, width), ' ')"))
        .select("gram", "run", "template", "offset", "edits")
    )
    # Recheck the text: the hashes also ignore non-ASCII case, which a hit must match exactly.
    kgram_sql = _ascii_lower("array_join(slice(words, place + 1, width), ' ')")
    return (
        texts.withColumn(
            "words", regexp_extract_all(coalesce_empty("text"), lit(WORD_PATTERN), 0)
        )
        .withColumn("place", expr("explode(sequence(-1, size(words) - 1))"))
        .withColumn("opening", _word_hash("words", "place"))
        .join(broadcast(prefixes), "opening", "left")
        .filter("place < 0 OR width IS NOT NULL")
        .withColumn("gram", _kgram_hash("words", "place", k))
        .join(broadcast(kgram_index), "gram", "left")
        .filter(f"IF(template IS NULL, place < 0, {kgram_sql} = run)")
        .selectExpr(
            "document",
            "id",
            "bigint(size(words)) AS n_words",
            "template",
            "edits",
            "place",
            "place - offset AS diagonal",
            # Keep enough words to reach a match's next hit: an edit breaks up to `width` k-grams.
            "IF(place >= 0, slice(words, place + 1, width * (edits + 1)), NULL) AS onward",
        )
    )


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Collect the ``hits`` on and around each diagonal whose vote count is a local maximum."""
    diagonals = hits.groupBy("document", "template", "edits", "diagonal").agg(
        collect_list(struct("place", "onward")).alias("hits")
    )
    # Scale so that the fixed window frame covers the diagonals within the template's edit limit.
    scaled_diagonal = expr("diagonal / (edits + 0.5D)")
    window = (
        Window.partitionBy("document", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    score = struct(size("hits").alias("votes"), "diagonal")
    return diagonals.select(
        "document",
        "template",
        (score == F.max(score).over(window)).alias("is_strongest"),
        sort_array(flatten(collect_list("hits").over(window))).alias("hits"),
    ).filter("is_strongest")


def _verify_spans(spans: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep the spans within their template's maximum word-level edit distance."""
    words_sql = """flatten(transform(hits, (hit, n) ->
        slice(hit.onward, 1, coalesce(get(hits, n + 1).place - hit.place, width))))"""
    encoded_sql = (
        "array_join(transform(words, word -> try_element_at(symbols, word)), '', '?')"
    )
    return (
        spans.join(broadcast(templates), "template")
        .withColumn("first_word", expr("bigint(hits[0].place)"))
        .withColumn("end_word", expr("bigint(element_at(hits, -1).place + width)"))
        .withColumn(
            "words", expr(f"transform({words_sql}, word -> {_ascii_lower('word')})")
        )
        .withColumn("distance", expr(f"levenshtein({encoded_sql}, spelling)"))
        .filter("size(words) = end_word - first_word AND distance <= edits")
        .withColumn("similarity", expr("1 - distance / size(wording)"))
        .withColumn("words", array_join("words", " "))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    *,
    k: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words`` and license ``matches`` sorted by position.

    Each match has a zero-based word range [``first_word``, ``end_word``), the ``template`` index
    and ``label``, the ``similarity`` (1 - edit distance / template word count) and the matched
    ``words``. A template shorter than ``k`` words is treated as a single k-gram. For templates with
    zero tolerance, every occurrence is found, including overlapping ones.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, k)
    texts = docs.select(
        monotonically_increasing_id().alias("document"),
        col(id_column).alias("id"),
        col(text_column).alias("text"),
    )
    hits = materialize(_find_kgram_hits(texts, templates_df, k))
    match = struct("first_word", "end_word", "template", "label", "similarity", "words")
    matches_by_doc = (
        _verify_spans(_find_candidate_spans(hits.filter("place >= 0")), templates_df)
        .groupBy("document")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    return (
        hits.filter("place < 0")
        .join(matches_by_doc, "document", "left")
        .select(
            col("id").alias(id_column),
            "n_words",
            coalesce("matches", array()).alias("matches"),
        )
    )
