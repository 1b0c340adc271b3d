"""Byte-pair merging of many short strings at once.

All strings lie in one flat array of symbols.  In each step every string applies its own
lowest-ranked pair, everywhere it occurs, until none of its pairs has a rank.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np

NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    itself = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in itself else next(others)) for b in range(256)]


class BytePairs:
    """The vocabulary and merges of one tokenizer file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.first = np.array([vocab[c] for c in byte_characters()], np.int64)
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.last = np.array([vocab[c + suffix] for c in byte_characters()], np.int64)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NO_RANK)

    def merge(self, strings: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Strings as they are done: their indexes, numbers of tokens, and token ids end to end.

        No string may be empty.
        """
        ids = np.arange(len(strings))
        if not len(ids):
            return
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        text = np.frombuffer(b"".join(strings), np.uint8)
        symbols, ends = self.first[text], np.cumsum(sizes) - 1
        symbols[ends] = self.last[text[ends]]
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), NO_RANK)
        ranks[ends] = NO_RANK  # no pair reaches into the next string
        while True:
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            done = lowest == NO_RANK
            if done.any():
                stay = np.repeat(~done, sizes)
                yield ids[done], sizes[done], symbols[~stay]
                symbols, ranks, ids, sizes, lowest = symbols[stay], ranks[stay], ids[~done], sizes[~done], lowest[~done]
                if not len(ids):
                    return
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaa" the pairs overlap: take every second one from its start.
            new_run = np.diff(hits, prepend=-2) != 1
            run_start = hits[np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))]
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            owner = np.repeat(np.arange(len(ids)), sizes)[hits]
            sizes = sizes - np.bincount(owner, minlength=len(ids))
            hits = (np.cumsum(stay) - 1)[hits]
            symbols, ranks = symbols[stay], ranks[stay]
            # Only the pairs on both sides of a new symbol have changed.
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            ranks[hits[last[hits]]] = NO_RANK
            changed = np.concatenate((hits, hits[hits > 0] - 1))
            changed = changed[~last[changed]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
