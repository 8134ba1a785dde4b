"""Near-duplicate document detection using a self-join on the Jaccard similarity of word shingles.

Documents with identical shingles are collapsed into one node. The Chosen Path recursion assigns
nodes to buckets, and each bucket is searched by brute force: pairs are screened on sketches of one
byte per MinHash token, then verified exactly on the full texts. There are no false positives, and
the false negative rate is bounded by ``ChosenPathConfig``.

Large buckets are split into slices, and a task compares one *tile* of one or two slices. A pair
that shares several buckets is counted only in the lowest one, so edge counts can be summed without
materializing the edges.

Text is lowercased and split into words on ASCII whitespace. A text shorter than the shingle width
forms a single shingle. Null or blank texts match nothing. Every row is a separate document, so
repeated rows are duplicates of each other. Empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from exemptlake.functions.columns import coalesce_zero
from exemptlake.llm.arrays import RaggedArray, sizes_to_offsets, to_lists, to_matrix
from exemptlake.llm.chosen_paths import ChosenPathConfig, assign_leaf_buckets
from exemptlake.llm.links import (
    TILE_SUMMARY_SCHEMA,
    assign_duplicate_classes,
    compute_components,
    summarize_tile,
)
from exemptlake.llm.rows import extract_id_from_key, wrap_with_row_key, unwrap_rows
from exemptlake.llm.shingles import (
    compute_fingerprints,
    intersection_sizes,
    compute_minhash_tokens,
    compute_shingle_sets,
    compute_shingles,
)
from exemptlake.llm.slicing import (
    IS_HUGE_BUCKET,
    pair_all_slices,
    pair_adjacent_slices,
    pair_unconnected_slices,
)
from exemptlake.llm.texts import iter_chunks
from exemptlake.operators.joins import broadcast_if_few
from exemptlake.session import materialize, scratch_tables, get_shuffle_partitions

DEFAULT_PATH_CONFIG = ChosenPathConfig()

_SKETCH_COLUMNS = "fingerprint array<bigint>, bytes int, tokens array<int>"
_TILE_KEY = ("bucket", "a", "b")
_CANDIDATE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "a": pa.int32(),
        "b": pa.int32(),
        "place": pa.int32(),
        "node": pa.int64(),
        "partners": pa.binary(),
    }
)


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int, paths: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the ``key`` and ``_SKETCH_COLUMNS`` of each non-blank text."""
    for batch in batches:
        for row_slice, texts in iter_chunks(batch["text"]):
            shingles = compute_shingles(texts, width)
            if (has_words := shingles.sizes > 0).any():
                shingles = RaggedArray(
                    shingles.values, sizes_to_offsets(shingles.sizes[has_words])
                )
                columns = {
                    "key": batch["key"][row_slice].filter(has_words),
                    "fingerprint": to_lists(compute_fingerprints(shingles)),
                    "bytes": pc.binary_length(texts).filter(has_words),
                    "tokens": to_lists(
                        compute_minhash_tokens(shingles, paths.tokens, paths.seed)
                    ),
                }
                yield pa.record_batch(columns)


def _build_tiles(nodes: DataFrame, sliced: DataFrame) -> DataFrame:
    """Collect the ``members`` of each pair of slices ``a`` <= ``b`` to be compared.

    The first ``n_first`` members come from one slice, and any remaining ones from the other.
    """
    sketch_sql = "transform(tokens, token -> tinyint(shiftright(token, 24)))"
    slice_columns = ("bucket", "slice", "first_met", "last_met")
    return (
        sliced.groupBy("node")
        .agg(collect_list(struct(*slice_columns)).alias("places"))
        .join(nodes, "node")
        .selectExpr(
            "places",
            f"struct(node, {sketch_sql} sketch, places.bucket buckets) AS member",
        )
        .selectExpr("inline(places)", "member")
        .where("slice IS NOT NULL")
        .groupBy(*slice_columns)
        .agg(collect_list("member").alias("members"))
        .withColumn("other", explode(sequence("first_met", "last_met")))
        .withColumns({"a": least("slice", "other"), "b": greatest("slice", "other")})
        .groupBy(*_TILE_KEY)
        .agg(collect_list("members").alias("sides"))
        .where("a = b OR size(sides) = 2")
        .selectExpr(
            *_TILE_KEY, "size(sides[0]) AS n_first", "flatten(sides) AS members"
        )
    )


def _find_candidate_pairs(
    tile: dict, sketches: np.ndarray, buckets: RaggedArray, least_agreement: int
) -> np.ndarray:
    """Return an upper-triangular mask of pairs with similar sketches and no lower shared bucket."""
    size, n_first = len(sketches), tile["n_first"]
    left = slice(0, n_first)
    right = slice(n_first % size, size)
    is_lower = buckets.values < tile["bucket"]
    lower_buckets = RaggedArray(
        buckets.values[is_lower], sizes_to_offsets(is_lower)[buckets.bounds]
    )
    left_idx, right_idx = np.nonzero(
        intersection_sizes(lower_buckets, left, right) == 0
    )
    right_idx += right.start
    left_idx, right_idx = (
        left_idx[left_idx < right_idx],
        right_idx[left_idx < right_idx],
    )
    pair_mask = np.zeros((size, size), bool)
    pair_mask[left_idx, right_idx] = (sketches[left_idx] == sketches[right_idx]).sum(
        axis=1
    ) >= least_agreement
    return pair_mask


def _screen_candidates(
    batches: Iterable[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Yield the tile members in candidate pairs, each with a bitmap of higher-index partners."""
    for batch in batches:
        tiles = batch.drop_columns("members").to_pylist()
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        sketches = to_matrix(members.field("sketch"))
        buckets = RaggedArray.from_arrow(members.field("buckets"))
        offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        candidates = []
        for tile, tile_rows in zip(
            tiles, starmap(slice, pairwise(offsets)), strict=True
        ):
            pair_mask = _find_candidate_pairs(
                tile, sketches[tile_rows], buckets[tile_rows], least_agreement
            )
            for idx in np.flatnonzero((pair_mask | pair_mask.T).any(axis=1)).tolist():
                node = nodes[tile_rows][idx]
                bitmap = np.packbits(pair_mask[idx]).tobytes()
                candidates.append(
                    tile | {"place": idx, "node": node, "partners": bitmap}
                )
        yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)


def _verify_candidates(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Summarize a tile's candidate pairs whose exact Jaccard similarity meets ``threshold``."""
    tile = tile.sort_by("place")
    bitmaps = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    left_idx, right_idx = np.nonzero(
        np.unpackbits(bitmaps, axis=1)[:, tile["place"].to_numpy()]
    )
    shingles = compute_shingle_sets(tile["text"].combine_chunks(), width)
    left = slice(0, left_idx.max() + 1)
    right = slice(right_idx.min(), len(tile))
    overlap = intersection_sizes(shingles, left, right)[
        left_idx, right_idx - right.start
    ]
    is_match = (
        overlap / (shingles.sizes[left_idx] + shingles.sizes[right_idx] - overlap)
        >= threshold
    )
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    return summarize_tile(nodes, weights, left_idx[is_match], right_idx[is_match])


def _compute_tile_edges(
    texts: DataFrame,
    nodes: DataFrame,
    sliced: DataFrame,
    width: int,
    paths: ChosenPathConfig,
) -> DataFrame:
    """Screen the tiles, fetch texts for the candidates only, and summarize the verified edges."""
    tiles = _build_tiles(nodes, sliced)
    screen = partial(_screen_candidates, least_agreement=paths.least_agreement)
    candidates = materialize(
        tiles.mapInArrow(screen, from_arrow_schema(_CANDIDATE_SCHEMA))
    )
    candidate_nodes = materialize(
        nodes.join(candidates, "node", "left_semi").selectExpr(
            "least_key AS key", "node", "weight"
        )
    )
    return (
        texts.join(broadcast_if_few(candidate_nodes, candidate_nodes.count()), "key")
        .join(candidates, "node")
        .select(*candidates.columns, "weight", "text")
        .repartition(get_shuffle_partitions(texts.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_candidates(tile, width, paths.threshold),
            TILE_SUMMARY_SCHEMA,
        )
    )


def _find_duplicates(
    keyed_docs: DataFrame,
    width: int,
    paths: ChosenPathConfig,
    slice_rows: int,
    *,
    count_links: bool,
) -> DataFrame:
    """Return ``key``, ``class_key`` and, if ``count_links``, ``n_links`` for rows with a match."""
    texts = keyed_docs.select("key", "text")
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_SKETCH_COLUMNS)])
    with scratch_tables(texts.sparkSession) as persist:
        sketches = persist(
            texts.mapInArrow(
                partial(_compute_sketches, width=width, paths=paths), schema
            )
        )
        nodes = persist(
            sketches.groupBy("fingerprint", "tokens")
            .agg(
                *map(
                    expr, ("count(*) weight", "min(key) least_key", "max(bytes) bytes")
                )
            )
            .withColumn("node", monotonically_increasing_id())
        )
        compute_edges = partial(
            _compute_tile_edges, texts, nodes, width=width, paths=paths
        )
        sliced = pair_all_slices(assign_leaf_buckets(nodes, paths, persist), slice_rows)
        if count_links or sliced.where(IS_HUGE_BUCKET).isEmpty():
            summaries = compute_edges(sliced)
        else:
            first_pass = persist(compute_edges(pair_adjacent_slices(sliced)))
            components = nodes.join(compute_components(first_pass), "node", "left")
            summaries = first_pass.unionByName(
                compute_edges(pair_unconnected_slices(sliced, components, slice_rows))
            )
        classes = assign_duplicate_classes(
            nodes.drop("tokens", "bytes"), summaries
        ).where("n_links > 0")
        duplicates = sketches.join(classes, "fingerprint").select(
            "key", "class_key", "n_links"
        )
        return materialize(duplicates if count_links else duplicates.drop("n_links"))


def near_duplicate_classes(
    docs: DataFrame,
    paths: ChosenPathConfig = DEFAULT_PATH_CONFIG,
    *,
    shingle_words: int = 5,
    slice_rows: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``class_id``, ``n_links`` and ``kept``.

    ``n_links`` counts the other documents whose similarity meets the threshold. A class is a
    connected component, identified by its minimum id; only that document is marked ``kept``.
    """
    keyed_docs = wrap_with_row_key(docs, id_column, text=col(text_column))
    duplicates = _find_duplicates(
        keyed_docs, shingle_words, paths, slice_rows, count_links=True
    )
    return (
        keyed_docs.select("key", col("row")[id_column].alias("id"))
        .join(duplicates, "key", "left")
        .withColumn("class_key", coalesce("class_key", "key"))
        .select(
            col("id").alias(id_column),
            extract_id_from_key(keyed_docs, "class_key", id_column).alias("class_id"),
            coalesce_zero("n_links").alias("n_links"),
            expr("key = class_key AS kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    paths: ChosenPathConfig = DEFAULT_PATH_CONFIG,
    *,
    shingle_words: int = 5,
    slice_rows: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``near_duplicate_classes`` marks ``kept``, with all their columns.

    Edge counts are not needed here, so the cost of a very large near-duplicate cluster is linear
    in its size: members that are already connected are not compared again.
    """
    keyed_docs = wrap_with_row_key(docs, id_column, text=col(text_column))
    duplicates = _find_duplicates(
        keyed_docs, shingle_words, paths, slice_rows, count_links=False
    )
    drop_keys = duplicates.where("key <> class_key").select("key")
    return unwrap_rows(
        keyed_docs.join(
            broadcast_if_few(drop_keys, drop_keys.count()), "key", "left_anti"
        )
    )
