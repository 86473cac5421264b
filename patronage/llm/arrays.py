"""Helpers for converting between Arrow batches and flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays use dozens of bytes per input byte; this keeps them near the CPU cache size.
CHUNK_BYTES = 1 << 19


class TextBatch(NamedTuple):
    """Concatenated texts with offsets: text `i` is `units[bounds[i]:bounds[i + 1]]`."""

    units: np.ndarray
    bounds: np.ndarray


class TextSpans(NamedTuple):
    """Spans in a `TextBatch`, such as words: text `i` has spans `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `size` bytes of `utf8`, or one oversized text."""
    for batch in batches:
        bounds = as_bytes(batch["utf8"]).bounds
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> TextBatch:
    """Return a zero-copy view of the bytes in a binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return TextBatch(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def as_code_points(column: pa.Array) -> TextBatch:
    """Decode a non-null UTF-8 binary column into code points. Invalid bytes become U+FFFD."""
    texts = [value.decode(errors="replace") for value in column.to_pylist()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return TextBatch(code_points, sizes_to_bounds([len(text) for text in texts]))


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> TextSpans:
    """Find the maximal runs of true values that do not cross text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[bounds] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return TextSpans(
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of groups of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group independently of the others, returning 0 for empty groups."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty_groups = np.flatnonzero(np.diff(bounds))
    sums[non_empty_groups] = np.add.reduceat(values, bounds[non_empty_groups], axis=0)
    return sums


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def build_list_array(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow column with one list of structs per group."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)
