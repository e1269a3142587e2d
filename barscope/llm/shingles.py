"""Word shingles of a text as 64-bit fingerprints, and their circulant MinHash signature."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words between runs of ASCII white space, with A-Z in lower case; null gives none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: list[bytes], size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` words, in their order; there must be so many words."""
    hashes = np.array([*map(xxhash.xxh3_64_intdigest, words)], np.uint64)
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mixed(out * _MULTIPLIER + hashes[k : len(hashes) - size + 1 + k])
    return out


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct fingerprints of the text's shingles of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence. Without words the
    set is empty.
    """
    words = words_of(text)
    return np.unique(windows(words, min(width, len(words)))) if words else np.empty(0, np.uint64)


def circulant_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a shingle set, from two permutations in all.

    The first permutation places every shingle on a circle of 2**32 positions (the upper
    half of its mixed fingerprint). The second one ranks the positions; coordinate k is the
    smallest rank after turning the circle by k.
    """
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(places), 512):
        x = places[None, start : start + 512] + turns
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least
