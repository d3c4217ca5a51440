"""Small Arrow and NumPy helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_XXH64_SEED = 42
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds `limit` by at most one item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_texts_by_size(texts: pa.Array, limit: int) -> list[pa.Array]:
    """Split strings into one or more chunks, each exceeding `limit` bytes by at most one string."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [texts[chunk] for chunk in slice_by_size(sizes, limit)] or [texts]


def split_batches_by_size(batches: Batches, column: str, limit: int) -> Batches:
    """Split batches so that the binary `column` exceeds `limit` bytes by at most one value.

    Spark reuses Python workers across tasks, so unused Arrow memory is released after each batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in slice_by_size(sizes, limit))
        pa.default_memory_pool().release_unused()


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """Hash rows of 64-bit integers, matching Spark SQL's `xxhash64`."""

    def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> (64 - bits)

    p1, p2, p3, p4, p5 = map(np.uint64, _XXH64_PRIMES)
    state = np.full(len(columns[0]), _XXH64_SEED, np.uint64)
    for column in columns:
        state = (state + p5 + 8) ^ (rotate_left(column.view(np.uint64) * p2, 31) * p1)
        state = rotate_left(state, 27) * p1 + p4
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        state ^= state >> 32
    return state.view(np.int64)


def rebatch_by_group(
    batches: Batches, find_starts: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a stream so that no group of consecutive rows spans multiple batches.

    `find_starts` returns the row indices where a group starts in a batch, excluding row 0. Yields
    each batch with its group offsets, from 0 to the batch length.
    """

    def concat_with_offsets(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        merged = pa.concat_batches(chunks)
        return merged, np.concatenate([[0], find_starts(merged), [len(merged)]]).astype(
            np.int32
        )

    buffered = []
    for batch in filter(len, batches):
        starts = find_starts(batch)
        if len(starts):
            yield concat_with_offsets([*buffered, batch[: starts[-1]]])
            buffered = [batch[starts[-1] :]]
        else:
            buffered.append(batch)
    if buffered:
        yield concat_with_offsets(buffered)
