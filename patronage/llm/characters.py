"""Vectorized lookup of character properties by code point."""

import sys
from collections.abc import Callable

import numpy as np

_NOT_CACHED = np.iinfo(np.uint32).max


class LazyCharTable:
    """Character-to-integer lookup table that computes and caches each entry on first access."""

    def __init__(self, char_fn: Callable[[str], int]):
        self._rule = char_fn
        self._values = np.full(sys.maxunicode + 1, _NOT_CACHED, np.uint32)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        if values.max(initial=0) < _NOT_CACHED:
            return values
        for code_point in np.unique(code_points[values == _NOT_CACHED]).tolist():
            self._values[code_point] = self._rule(chr(code_point))
        return self._values.take(code_points)


def lowercase_code_point(character: str) -> int:
    """Return the character's lowercase code point, or the first if it lowercases to several."""
    return ord(character.lower()[0])
