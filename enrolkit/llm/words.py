"""Words of texts as 64-bit hash values."""

from __future__ import annotations

import numpy as np
import pandas as pd

STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-case words between white space."""
    return (text or "").lower().split()


def hash_words(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


def hashed_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash values of all words of all texts, and where each text ends."""
    found = [words_of(x) for x in texts]
    return hash_words([w for x in found for w in x]), np.cumsum([len(x) for x in found], dtype=np.int64)
