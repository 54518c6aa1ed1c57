"""Words and word n-grams as 64-bit hashes, for the tasks that scan whole texts."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd

ASCII_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
LETTERS_AND_DIGITS = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in ASCII_LOWER
)


def hash_words(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive words, in order; empty if there are fewer."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = np.full(size, n, np.uint64)
    for i in range(n):
        total = mix(total + hashes[i:i + size] + np.uint64(0x9E3779B97F4A7C15))
    return total
