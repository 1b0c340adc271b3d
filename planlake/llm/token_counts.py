"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are split into pre-tokens as the tokenizer does, and pre-tokens not seen before are
merged together, each applying its lowest-ranked pair in every step.  The symbols left of a
pre-token when no pair has a rank are its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm.byte_pairs import BytePairs
from planlake.llm.storage import read_table

# The split pattern that byte-level BPE vocabularies are made with.
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KNOWN_MAX = 200_000  # pre-tokens a worker remembers
CHUNK_CHARS = 1 << 21  # characters whose pre-tokens are held at once


class TokenCounter:
    """Counts tokens with the merges of one tokenizer file."""

    def __init__(self, path: str):
        self.pairs = BytePairs(path)
        self.special = regex.compile("|".join(map(regex.escape, self.pairs.special)) or "(?!)")
        self.known: dict[str, int] = {}

    def count(self, texts: Iterable[str]) -> list[int]:
        """Number of tokens of each text."""
        totals: list[int] = []
        held: list[tuple[int, list[str]]] = []
        chars = 0
        for text in texts:
            parts = self.special.split(text)
            words = [w for p in parts for w in PRE_TOKENS.findall(p)] if len(parts) > 1 else PRE_TOKENS.findall(text)
            held.append((len(parts) - 1, words))
            chars += len(text)
            if chars >= CHUNK_CHARS:
                totals += self._sums(held)
                held, chars = [], 0
        return totals + self._sums(held)

    def _sums(self, held: list[tuple[int, list[str]]]) -> list[int]:
        if len(self.known) > KNOWN_MAX:
            self.known.clear()
        if new := [*set().union(*(words for _, words in held)).difference(self.known)]:
            for ids, sizes, _ in self.pairs.merge([w.encode() for w in new]):
                self.known.update((new[i], n) for i, n in zip(ids.tolist(), sizes.tolist()))
        return [extra + sum(map(self.known.__getitem__, words)) for extra, words in held]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per worker and tokenizer file, so that pre-tokens are merged once."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column; null counts as empty."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counter(tokenizer).count(texts), dtype="int64")

    return counts(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` and whether these exceed ``limit``.

    ``tokenizer`` is a byte-level BPE file that every executor can open.  Begin and end tokens are
    not added; special strings inside a text count as one token each.  Reads ``doc_id`` and
    ``text`` and ignores other columns; a null text counts as empty.  One row per input row.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents`` with the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), tokenizer)
