"""Sort the suffixes of a task's bytes by comparing hashes instead of bytes.

Polynomial prefix hashes test any two substrings for equality in constant time. A binary search
over lengths finds the longest common prefix (LCP) of two suffixes, and the next byte orders them,
so a comparison takes logarithmic time. A hash collision can only overestimate an LCP, and every
LCP that a result depends on is verified against the bytes.
"""

import random
from itertools import count
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from patronage.llm.arrays import (
    sizes_to_bounds,
    group_bounds,
    group_indices,
    concat_ranges,
)

PRIME = 2**31 - 1
_VERIFY_BATCH_SIZE = 1 << 22


class HashCollision(Exception):
    """Raised when two different strings have the same hash. Retry with another base."""


class Suffixes(NamedTuple):
    """Suffixes represented by their start offsets, each truncated to its own length."""

    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(self.starts[indices], self.lengths[indices])


class HashedBytes:
    """A byte array with precomputed polynomial prefix hashes."""

    def __init__(self, data: np.ndarray, base: int, prime: int = PRIME):
        self._prime = prime
        self._data = np.append(data, np.uint8(0))
        powers = np.ones(1, np.int64)
        while len(powers) <= len(data):
            next_powers = powers[: len(data) + 1 - len(powers)] * pow(
                base, len(powers), prime
            )
            powers = np.concatenate([powers, self._reduced(next_powers)])
        self._powers = powers
        self._prefixes = self._reduced(
            sizes_to_bounds(self._reduced(powers[:-1] * data))
        )

    def extension(self, a: Suffixes, b: Suffixes) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, using only the hashes."""
        max_lcp = np.minimum(a.lengths, b.lengths)
        prefix_a = self._prefixes[a.starts]
        prefix_b = self._prefixes[b.starts]
        power_a = self._powers[a.starts]
        power_b = self._powers[b.starts]
        lcp = np.zeros(len(max_lcp), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hash_a = (self._prefixes[a.starts + candidate] - prefix_a) * power_b
            hash_b = (self._prefixes[b.starts + candidate] - prefix_b) * power_a
            lcp = np.where(self._reduced(hash_a - hash_b) == 0, candidate, lcp)
        return lcp

    def verified_extension(self, a: Suffixes, b: Suffixes) -> np.ndarray:
        """Return the exact LCP lengths. Raise HashCollision if the hashes overestimate any."""
        lcp = self.extension(a, b)
        width = int(lcp.max(initial=1))
        windows = sliding_window_view(np.pad(self._data, (0, width)), width)
        batch_size = max(1, _VERIFY_BATCH_SIZE // width)
        for start in range(0, len(lcp), batch_size):
            batch = slice(start, start + batch_size)
            mismatches = windows[a.starts[batch]] != windows[b.starts[batch]]
            if (
                mismatches.any(axis=1) & (mismatches.argmax(axis=1) < lcp[batch])
            ).any():
                raise HashCollision
        return lcp

    def suffix_array(
        self, suffixes: Suffixes, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each group of suffixes, and verify the order against the bytes.

        Returns:
            The suffix indices in sorted order, and each suffix's LCP length with its predecessor
            (-1 for the first of a group).
        """
        order = self._mergesort(suffixes, bounds)
        non_first = np.setdiff1d(np.arange(len(order)), bounds, assume_unique=True)
        a = suffixes.take(order[non_first - 1])
        b = suffixes.take(order[non_first])
        lcp = np.full(len(order), -1)
        lcp[non_first] = self.verified_extension(a, b)
        if (self._compare(a, b, lcp[non_first]) > 0).any():
            raise HashCollision
        return order, lcp

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        """Reduce the values modulo the prime, in place. NumPy's `//` is much faster than `%`."""
        multiples = values // self._prime
        multiples *= self._prime
        values -= multiples
        return values

    def _compare(self, a: Suffixes, b: Suffixes, lcp: np.ndarray) -> np.ndarray:
        """Return negative, zero or positive where `a` is less than, equal to or greater than `b`."""
        next_byte_a, next_byte_b = (
            np.where(
                lcp < side.lengths, self._data[side.starts + lcp].astype(np.int16), -1
            )
            for side in (a, b)
        )
        return next_byte_a - next_byte_b

    def _mergesort(self, suffixes: Suffixes, bounds: np.ndarray) -> np.ndarray:
        """Run a bottom-up merge sort on all groups at once, placing each suffix by binary search."""
        order = np.arange(bounds[-1])
        group = group_indices(bounds)
        start, stop = bounds[group], bounds[group + 1]
        width = 1
        while len(indices := np.flatnonzero(stop - start > width)):
            run, offset = np.divmod(indices - start[indices], width)
            pair_start = start[indices] + (run & ~1) * width
            other_start = np.minimum(start[indices] + (run ^ 1) * width, stop[indices])
            low = other_start.copy()
            high = np.minimum(other_start + width, stop[indices])
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                current = suffixes.take(order[indices[active]])
                other = suffixes.take(order[middle])
                # Keep the sort stable: on ties, suffixes from the second run go last.
                comparison = self._compare(
                    current, other, self.extension(current, other)
                )
                sorts_after = comparison + run[active] % 2 > 0
                low[active[sorts_after]] = middle[sorts_after] + 1
                high[active[~sorts_after]] = middle[~sorts_after]
            target = pair_start + offset + low - other_start
            if not np.array_equal(np.sort(target), indices):
                raise HashCollision
            order[target] = order[indices]
            width *= 2
        return order


def find_long_matches(
    data: np.ndarray,
    forward: Suffixes,
    backward_lengths: np.ndarray,
    bounds: np.ndarray,
    min_length: int,
    prime: int = PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the backward and forward extents of each position's long matches within its group.

    A match aligns two positions, and is long if it spans at least `min_length` bytes around them.
    Both extents are 0 for a position with no long match. A hash collision triggers a retry with
    another base, so the result is always exact.
    """
    backward = Suffixes(len(data) - forward.starts, backward_lengths)
    for attempt in count():
        base = random.Random(attempt).randrange(2, prime)
        try:
            hashed_texts = HashedBytes(data, base, prime), HashedBytes(
                data[::-1], base, prime
            )
            return _find_long_matches(
                *hashed_texts, forward, backward, bounds, min_length
            )
        except HashCollision:
            continue


def _find_long_matches(
    text: HashedBytes,
    reversed_text: HashedBytes,
    forward: Suffixes,
    backward: Suffixes,
    bounds: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find long matches within LCP intervals: suffix array ranges that share `depth` bytes. Each
    suffix's best match is adjacent to it once the interval is sorted by the preceding bytes.
    """
    order, lcp = text.suffix_array(forward, bounds)
    backward_rank = np.argsort(reversed_text.suffix_array(backward, bounds)[0])

    pairs = [np.empty((3, 0), np.int64)]
    for depth in np.unique(lcp[lcp > 0]):
        interval_ids = np.cumsum(lcp < depth) - 1
        interval_bounds = group_bounds(interval_ids)
        ids_at_depth = np.unique(interval_ids[lcp == depth])
        ranks = concat_ranges(
            interval_bounds[ids_at_depth], np.diff(interval_bounds)[ids_at_depth]
        )
        ranks = ranks[np.lexsort((backward_rank[order[ranks]], interval_ids[ranks]))]
        adjacent = np.flatnonzero(interval_ids[ranks[1:]] == interval_ids[ranks[:-1]])
        pairs.append(
            np.stack(
                [
                    order[ranks[adjacent]],
                    order[ranks[adjacent + 1]],
                    np.full(len(adjacent), depth),
                ]
            )
        )

    left, right, forward_lcp = np.concatenate(pairs, axis=1)
    backward_lcp = reversed_text.verified_extension(
        backward.take(left), backward.take(right)
    )
    is_long = backward_lcp + forward_lcp >= min_length
    backward_extent, forward_extent = np.zeros((2, len(order)), np.int64)
    for side in (left[is_long], right[is_long]):
        np.maximum.at(backward_extent, side, backward_lcp[is_long])
        np.maximum.at(forward_extent, side, forward_lcp[is_long])
    return backward_extent, forward_extent
