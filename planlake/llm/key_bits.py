"""Rows picked by key from a large table without moving the others.

Each wanted key sets one of 2**26 bits, which are broadcast as at most 2**20 words of 64 bits.
A row whose own bit is not set cannot have a wanted key, so it never needs to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 20


def _place(key: str) -> tuple[Column, Column]:
    """The word of a key's bit, and the bit's number there."""
    digest = F.xxhash64(key)
    return F.shiftrightunsigned(digest, 64 - WORD_BITS), digest.bitwiseAND(F.lit(63)).cast("int")


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that may have a value of ``keys`` in column ``key``, and those that surely have none.

    Every row is in one of the two; ``key`` has the same type in both tables and may be null.
    """
    word, bit = _place(key)
    bits = keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    bits = F.broadcast(bits.groupBy("word").agg(F.bit_or("bits").alias("bits"))).alias("wanted")
    word, bit = _place(f"all.{key}")
    is_set = (word == F.col("wanted.word")) & (F.getbit("wanted.bits", bit) == 1)
    return rows.alias("all").join(bits, is_set, "left_semi"), rows.alias("all").join(bits, is_set, "left_anti")
