"""Word shingling and fast similarity sketches of shingle sets.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each pass hashes
every shingle into one of t bins, and a bin keeps the minimum value from the first pass that hits
it. Pass t + i assigns all shingles to bin i, so no bin stays empty. Two sets match in a bin with
probability equal to their Jaccard similarity, the number of matching bins obeys Chernoff bounds,
and a set of n shingles takes O(n + t log t) expected time instead of MinHash's O(n t).
"""

import numpy as np

from patronage.llm import arrays
from patronage.llm.arrays import TextBatch
from patronage.llm.hashing import GOLDEN_RATIO_64, hash_words, mix64

_EMPTY_BIN = np.uint64(2**64 - 1)


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `size` words. The words of a shorter text form one shingle.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    words = text.lower().split()
    return set(zip(*[words[offset:] for offset in range(min(size, len(words)))]))


def shingle_hashes(texts: TextBatch, size: int) -> TextBatch:
    """Hash each text's shingles, as defined by `shingle_set`, preserving order and duplicates."""
    data = np.frombuffer(texts.units.tobytes().lower(), np.uint8)
    words = arrays.find_runs((data != 32) & ((data < 9) | (data > 13)), texts.bounds)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text still forms a full shingle.
    starts = words.bounds[:-1] + size * np.arange(len(word_counts))
    padded = np.zeros(len(words.starts) + size * (len(word_counts) + 1), np.uint64)
    padded[arrays.concat_ranges(starts, word_counts)] = hash_words(data, words)
    hashes = padded[:-size].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset - size]
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    return TextBatch(
        mix64(hashes[arrays.concat_ranges(starts, shingle_counts)]),
        arrays.sizes_to_bounds(shingle_counts),
    )


def distinct(sets: TextBatch) -> TextBatch:
    """Sort each group of hashes in ascending order and deduplicate it."""
    hashes = sets.units.copy()
    for start, end in zip(sets.bounds[:-1].tolist(), sets.bounds[1:].tolist()):
        hashes[start:end].sort()
    unique_indices = arrays.group_bounds(hashes, arrays.group_indices(sets.bounds))[:-1]
    return TextBatch(
        hashes[unique_indices], np.searchsorted(unique_indices, sets.bounds)
    )


def compute_sketches(sets: TextBatch, bins: int) -> np.ndarray:
    """Compute one row of `bins` values per set of hashes. Rows for empty sets are not meaningful."""
    hashes, sizes = sets.units, np.diff(sets.bounds)
    sketches = np.full((len(sizes), bins), _EMPTY_BIN)
    value_bits = 64 - (2 * bins).bit_length()
    unfilled = np.flatnonzero(sizes)
    for pass_index, seed in enumerate(mix64(np.arange(2 * bins, dtype=np.uint64))):
        if not len(unfilled):
            break
        rehashed = mix64(hashes ^ seed)
        bin_index = (
            ((rehashed >> 32) * bins >> 32).view(np.int64)
            if pass_index < bins
            else pass_index - bins
        )
        values = rehashed & np.uint64((1 << value_bits) - 1) | np.uint64(
            pass_index << value_bits
        )
        flat_indices = np.repeat(unfilled * bins, sizes[unfilled]) + bin_index
        np.minimum.at(sketches.ravel(), flat_indices, values)
        has_empty_bin = sketches[unfilled].max(axis=1) == _EMPTY_BIN
        hashes = hashes[np.repeat(has_empty_bin, sizes[unfilled])]
        unfilled = unfilled[has_empty_bin]
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Compute one LSH key per set and band. Two sets share a key if all bins in the band match."""
    bin_hashes = mix64(sketches ^ mix64(np.arange(sketches.shape[1], dtype=np.uint64)))
    return (
        bin_hashes.reshape(len(sketches), bands, -1)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )
