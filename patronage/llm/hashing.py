"""Vectorised 64-bit hashing of words and n-grams, deterministic across machines."""

import numpy as np

from patronage.llm.arrays import TextSpans, sizes_to_bounds, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a uint64 bijection where each input bit affects all output bits."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_words(data: np.ndarray, words: TextSpans) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    sizes = words.ends - words.starts
    hashes = hash_blocks(words.starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    block_hashes = hash_blocks(
        words.starts[word_idx] + offsets, sizes[word_idx] - offsets
    )
    hashes[long_words] += np.add.reduceat(
        block_hashes, sizes_to_bounds(n_extra_blocks)[:-1]
    )
    return hashes


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of length `size` in about log2(size) passes. Callers should use the high bits."""
    hashes = values.astype(np.uint64)
    hashes *= GOLDEN_RATIO_64
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= _MIX_MULTIPLIER_1 + np.uint64(2 * window_size)
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return hashes


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices using their top `bits` bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
