"""Words and word shingles of many texts at once, as 64-bit hashes.

Words are runs of bytes other than white space (0x20, 0x09 to 0x0D), of texts in UTF-8.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240601)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[SPACE] = 0
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
BASE = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(BASE, -1, 1 << 64)
PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0`` to at least ``base**(count - 1)`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < count:
        found = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        found[0] = 1
        _powers[base] = np.cumprod(found, dtype=np.uint64)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    encoded = [text.encode() if text else b"" for text in texts]
    bounds = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(e) for e in encoded], out=bounds[1:])
    return np.frombuffer(b"".join(encoded), dtype=np.uint8), bounds


def word_hashes(data: np.ndarray, bounds: np.ndarray, ignore_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and text number of every word; words don't span texts."""
    solid = ~SPACE[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    start[heads] = solid[heads]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    values = (LOWER_VALUES if ignore_case else BYTE_VALUES)[data] * powers(BASE, len(data))[:len(data)]
    hashes = mix(np.add.reduceat(values, starts) * powers(INVERSE, len(data))[starts])
    return hashes, starts, np.searchsorted(bounds, starts, side="right") - 1


def shingles(texts: list[str | None], size: int, ignore_case: bool = False) -> list[np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, in order.

    A text with fewer words has one: all its words.  One without words has none.
    """
    data, bounds = flat_bytes(texts)
    words, _, of = word_hashes(data, bounds, ignore_case)
    ends = np.searchsorted(of, np.arange(len(texts) + 1))
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs += words[k:k + len(runs)] * PLACES[k]
    runs = mix(runs)
    found = []
    for first, last in zip(ends[:-1], ends[1:], strict=True):
        if last - first >= size:
            found.append(runs[first:last - size + 1])
        elif last > first:
            few = words[first:last]
            found.append(mix((few * PLACES[:len(few)]).sum(keepdims=True) + PLACES[63 - len(few)]))
        else:
            found.append(words[:0])
    return found
