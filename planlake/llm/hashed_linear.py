"""Hashed text features and a sparse logistic regression trained one row at a time."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable

import numpy as np

from planlake.llm.word_memory import WordMemory

FEATURE_BITS = 20
KNOWN_MAX = 200_000  # words a worker remembers
WORDS = re.compile(r"\w+")
# Odd multipliers that keep single words, pairs and pairs with a gap apart.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


class KnownHashes(dict):
    """Hash of each word, computed when it is first asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_MAX:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) + 1
        return value


_HASHES = KnownHashes()


def word_features(text: str) -> np.ndarray:
    """Hashed words, word pairs and pairs with one word between, repeats included."""
    words = WORDS.findall(text.lower())
    h = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    grams = (h * MIX[0], h[:-1] * MIX[1] + h[1:], h[:-2] * MIX[2] + h[2:] * MIX[3])
    return (np.concatenate(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def train_ftrl(
    rows: Iterable[tuple[np.ndarray, float]], alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1
) -> tuple[np.ndarray, float]:
    """FTRL-proximal logistic regression over rows of (distinct feature indexes, label from 0 to 1).

    Every coordinate has its own learning rate; those whose gradients never outweigh ``l1`` stay zero.
    Returns the weights and the intercept, which is not regularised.
    """
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    for features, label in rows:
        zi, ni = z[features], n[features]
        w = weights(zi, ni)
        bias = -z[size] / ((beta + np.sqrt(n[size])) / alpha)
        g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
        rate = (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha
        z[features] = zi + g - rate * w
        n[features] = ni + g * g
        z[size] += g - (np.sqrt(n[size] + g * g) - np.sqrt(n[size])) / alpha * bias
        n[size] += g * g
    return weights(z[:size], n[:size]), float(-z[size] / ((beta + np.sqrt(n[size])) / alpha))


def score_texts(
    texts: Iterable[str], features: Callable[[str], np.ndarray], indexes: np.ndarray, values: np.ndarray, bias: float
) -> np.ndarray:
    """Probability of label 1 for each text; a feature counts once however often it occurs."""
    WordMemory.release()
    weights = np.zeros(1 << FEATURE_BITS)
    weights[indexes] = values
    margins = []
    for text in texts:
        found = features(text)
        found = np.unique(found[weights[found] != 0])
        margins.append(bias + weights[found].sum())
    return 1 / (1 + np.exp(-np.clip(margins, -35, 35)))
