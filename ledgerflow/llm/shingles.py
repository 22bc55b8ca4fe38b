"""Words of a text and hashed sets of its word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS_PER_SHINGLE = 5
#: One odd 64-bit factor for each place in a shingle.
_FACTORS = np.random.default_rng(5).integers(0, 2**63, WORDS_PER_SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: equal stays equal, and every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a UTF-8 text, A-Z in lower case.

    Words are runs of anything but space and U+0009 to U+000D. Fewer than five words make one shingle; no words, none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - WORDS_PER_SHINGLE + 1, 1)
    total = np.full(n, min(len(words), WORDS_PER_SHINGLE), np.uint64)
    for place, factor in enumerate(_FACTORS[: len(words)]):
        total += hashes[place : place + n] * factor
    return np.unique(mixed(total))
