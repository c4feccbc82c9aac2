"""Words of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Byte classes: ASCII letters and digits and all bytes of longer characters belong to words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_WORD[_first:_last + 1] = True

# An odd multiplier has an inverse modulo 2**64, which turns prefix sums into word hashes.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (count - 1)``, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """``hashes`` of all words in order; text ``i`` owns those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every span; spans are not empty and begin after the first byte."""
    sums = np.cumsum(_BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64)
    return mix((sums[ends - 1] - sums[begins - 1]) * powers(_INVERSE, len(data))[begins])


def join_bytes(texts: list[str]) -> tuple[bytes, np.ndarray]:
    """All texts in UTF-8, each after a space, and where each begins; the last place is the end."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    return b" " + b" ".join(encoded) + b" ", np.cumsum([1, *(len(e) + 1 for e in encoded)])


def words_of(texts: list[str]) -> Words:
    """Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    joined, limits = join_bytes(texts)
    data = _LOWER[np.frombuffer(joined, np.uint8)]
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    return Words(hash_spans(data, edges[::2], edges[1::2]), np.searchsorted(edges[::2], limits))
