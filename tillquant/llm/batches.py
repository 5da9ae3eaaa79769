"""Helpers for converting between Arrow batches and NumPy arrays on executors, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillquant.operators.skew import spread

# Byte-level processing allocates tens of bytes of arrays per input byte. This slice size keeps them in the CPU cache.
SLICE_BYTES = 2**18


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices with about ``SLICE_BYTES`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in pairwise(
        [*find_run_starts(np.cumsum(sizes) // SLICE_BYTES), len(texts)]
    ):
        yield slice(int(start), int(stop))


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones using ``iter_text_slices`` on ``column``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column]):
            yield batch[row_slice]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, including the end offset. Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_values(lists: pa.Array) -> list[np.ndarray]:
    """Return a NumPy view of each list's values. Null lists count as empty."""
    values = lists.flatten().to_numpy()
    return [
        values[start:stop]
        for start, stop in pairwise(
            lengths_to_offsets(lists.value_lengths().fill_null(0)).tolist()
        )
    ]


def list_array(arrays: Sequence[np.ndarray], dtype: type = np.int64) -> pa.Array:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate([np.empty(0, dtype), *arrays])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]).astype(np.int32), values
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths, np.int64))])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``counts[i]`` items in group ``i``, return each item's group index and zero-based position in its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def map_group_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by an integer key. Groups must be of bounded size.

    Unlike ``applyInArrow``, this passes many small groups per call and keeps the work spread across tasks even when
    there are only a few expensive rows.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            last_group_start = int(find_run_starts(batch[key].to_numpy())[-1])
            if last_group_start:
                yield from func(batch[:last_group_start])
            pending = batch[last_group_start:]
        if pending is not None:
            yield from func(pending)

    return (
        spread(df, key).sortWithinPartitions(key).mapInArrow(process_partition, schema)
    )


def iter_group_slices(keys: pa.Array) -> Iterator[slice]:
    """Yield a row slice for each run of equal keys."""
    for start, stop in pairwise(
        [*find_run_starts(keys.to_numpy()).tolist(), len(keys)]
    ):
        yield slice(start, stop)
