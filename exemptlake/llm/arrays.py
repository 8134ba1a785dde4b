"""NumPy views of Arrow batches for vectorized processing within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. For hashes, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


@dataclass(frozen=True)
class RaggedArray:
    """Numeric lists stored in a flat array. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """Create a ragged array from an Arrow list array, which must not contain nulls."""
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: slice) -> RaggedArray:
        offsets = self.bounds[index.start : index.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sum_of(self, terms: np.ndarray) -> np.ndarray:
        """Sum integer ``terms`` per list. ``terms`` must have one element per value."""
        prefix_sums = np.cumsum(terms)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.bounds]
        )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
