"""Batch inference over briefs with a pluggable model.

No language model ships with this library. To use one, wrap its client in a function and pass that
to ``AnalysisModel``.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_SCHEMA = pa.schema(
    {"raw_response": pa.string(), "tokens_in": pa.int32(), "tokens_out": pa.int32()}
)


class ModelResponse(NamedTuple):
    """A model's response to one prompt. ``text`` is None if the call failed."""

    text: str | None
    tokens_in: int = 0
    tokens_out: int = 0


@dataclass(frozen=True)
class AnalysisModel:
    """A model and its token prices. ``complete`` runs on executors and must keep prompt order."""

    model: str
    complete: Callable[[Sequence[str]], Sequence[ModelResponse]]
    usd_per_million_in: float = 0.0
    usd_per_million_out: float = 0.0
    prompts_per_call: int = 32

    def assess(self, briefs_df: DataFrame) -> DataFrame:
        """Replace ``brief`` by ``raw_response``, ``tokens_in``, ``tokens_out`` and ``cost_usd``."""
        schema = StructType(
            [*briefs_df.drop("brief").schema, *from_arrow_schema(_RESPONSE_SCHEMA)]
        )
        microdollars = col("tokens_in") * float(self.usd_per_million_in) + col(
            "tokens_out"
        ) * float(self.usd_per_million_out)
        return briefs_df.mapInArrow(self._ask, schema).withColumn(
            "cost_usd", microdollars / 1e6
        )

    def _complete_or_fail(self, prompts: Sequence[str]) -> Sequence[ModelResponse]:
        """Call the model, returning a failed response for every prompt on error.

        Errors must not fail the task, since a retry would pay for all earlier responses again.
        """
        try:
            return [
                response
                for _, response in zip(prompts, self.complete(prompts), strict=True)
            ]
        except Exception:
            log.exception(
                "A call to %s with %d prompts failed", self.model, len(prompts)
            )
            return [ModelResponse(None)] * len(prompts)

    def _ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, self.prompts_per_call):
                chunk = batch.slice(start, self.prompts_per_call)
                responses = self._complete_or_fail(chunk["brief"].to_pylist())
                for field, values in zip(
                    _RESPONSE_SCHEMA, zip(*responses, strict=True), strict=True
                ):
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk.drop_columns("brief")
