"""Utilities for processing Arrow batches within tasks in bounded-size chunks."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from meterhouse.llm.documents import sanitize_text

# The arrays derived from a text chunk of this size use a few dozen megabytes.
CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build an array whose row i contains `lengths[i]` consecutive integers starting at `starts[i]`."""
        row_offsets = np.cumsum(lengths) - lengths
        return cls.of_lengths(
            np.arange(lengths.sum()) + np.repeat(starts - row_offsets, lengths), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by `mask`, preserving the rows."""
        selected_indices = np.flatnonzero(mask)
        return Ragged(
            self.values[selected_indices],
            np.searchsorted(selected_indices, self.offsets),
        )

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Treat each value as a row index into `lookup` and replace it with that row's values."""
        indices = Ragged.ranges(
            lookup.offsets[self.values], lookup.lengths[self.values]
        )
        return Ragged(lookup.values[indices.values], indices.offsets[self.offsets])

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with `ufunc` (e.g. sum or maximum), returning 0 for empty rows."""
        is_nonempty = self.lengths > 0
        results = np.zeros(len(self))
        results[is_nonempty] = ufunc.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return results

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of at most `CHUNK_BYTES` plus one text each. Texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    text_col: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a text column in chunks, returning one result per text. Nulls are passed as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text_col))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like `applyInArrow`, but `func` receives a batch of many complete groups and a slice for each group.

    Suited to millions of tiny groups. Keys must be non-null integers, and the caller must bound each group's size.
    """

    def apply_to_complete_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) for key in keys], axis=0
            )
            starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
            pending = [batch[starts[-1] :]]
            if len(starts) > 1:
                yield func(
                    batch[: starts[-1]],
                    list(itertools.starmap(slice, itertools.pairwise(starts))),
                )
        for last_group in pending:
            yield func(last_group, [slice(0, len(last_group))])

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_to_complete_groups, schema)
    )
