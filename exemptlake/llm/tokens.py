"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from exemptlake.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from exemptlake.llm.encoders import TOKEN_TYPE, Encoder
from exemptlake.llm.texts import iter_chunks

_PIECE_COLUMNS = "piece int, start bigint, length bigint, ids binary"


def _build_piece_columns(
    doc_ids: pa.Array, encoded: RaggedArray, end_id: int, capacity: int
) -> list:
    tokens = np.insert(encoded.values, encoded.bounds[1:], end_id)
    doc_lengths = encoded.sizes + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    offsets = (sizes_to_offsets(lengths) * TOKEN_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
    token_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
    return [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * capacity,
        lengths,
        token_ids,
    ]


def tokenize_into_pieces(
    docs_df: DataFrame,
    encoder: Encoder,
    capacity: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns the id, the zero-based ``piece`` index, its ``start`` and ``length`` in tokens, and its
    ``ids`` as little-endian 32-bit integers. Every row yields at least one piece; a null or empty
    text yields only the end id. Duplicate rows yield duplicate pieces. No shuffle is required.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token")
    # Workers cache broadcast values, so the encoder is reused across the tasks of a stage.
    encoder_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(encoder)}
    )
    texts_df = docs_df.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    schema = StructType([texts_df.schema["id"], *StructType.fromDDL(_PIECE_COLUMNS)])

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in encoder_broadcast.value:
            encoder_broadcast.value["encoder"] = cloudpickle.loads(
                encoder_broadcast.value["pickled"]
            )
        for batch in batches:
            for rows, chunk in iter_chunks(batch["text"]):
                encoded = encoder_broadcast.value["encoder"].encode(chunk)
                columns = _build_piece_columns(
                    batch["id"][rows], encoded, end_id, capacity
                )
                yield pa.record_batch(columns, schema.names)

    return texts_df.mapInArrow(tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )
