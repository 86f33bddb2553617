"""Hashes of word shingles, computed over the bytes of whole texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

# Characters that separate words; ASCII letters are lower-cased.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B]

# Words are hashed by polynomial in this odd number, taken modulo 2^64; the
# weights repeat every block, and longer words are hashed block by block.
_BASE, _BLOCK = 0x5851F42D4C957F2D, 1 << 16
_POWERS = np.cumprod(np.full(_BLOCK, _BASE, dtype=np.uint64))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text given as bytes."""
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # Position of each byte in its word, so that equal words hash alike.
    lengths = ends - starts
    inside = np.flatnonzero(~_SPACE[data])
    place = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = _LETTER[data[inside]] * _POWERS[place % _BLOCK]
    if lengths.max() > _BLOCK:
        terms = mix(terms + (place // _BLOCK).astype(np.uint64))
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words.  A text with
    fewer words is one shingle as a whole; one without words has none."""
    hashes = word_hashes(np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = mix(total * _GOLDEN + hashes[i : i + count])
    return np.unique(total)
