"""Hashes of the words of a text, computed on its bytes with numpy."""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: bytes) -> np.ndarray:
    """A random value per byte; A-Z count as a-z, separators as zero."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


_VALUES = {cut: _byte_values(cut) for cut in (SPACES, NON_LETTERS)}


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), _BASE | np.uint64(1)), dtype=np.uint64)


_SHORT = _powers(4096)


def word_hashes(data: bytes, separators: bytes = SPACES, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """Hashes of all words in order, then of each word's first n bytes for every n asked for.

    A prefix hash of a word no longer than n bytes equals the word's own hash.
    """
    values = _VALUES[separators][np.frombuffer(data, np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in range(1 + len(prefixes))]
    values = values[starts[0] :]
    starts = starts - starts[0]
    at = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    longest = int(at.max()) + 1
    values = values * (_SHORT if longest <= len(_SHORT) else _powers(longest))[at]
    found = [np.add.reduceat(values, starts)]
    found += [np.add.reduceat(np.where(at < n, values, np.uint64(0)), starts) for n in prefixes]
    return [mix(x) for x in found]
