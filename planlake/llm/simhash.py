"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is split into two halves.  If two fingerprints differ in at most k bits,
one half differs in at most k // 2, so the two halves' small Hamming balls (half that
radius around each) share a value.  Every fingerprint is listed under all values of its
balls; fingerprints that meet under a value are compared in full.  Only links that join
two parts leave a task, so a large group of near copies gives about as many links as members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm.components import LocalForest, connected_components
from planlake.llm.key_bits import split_by_keys
from planlake.llm.storage import read_table, stored

HALF_BITS = 32
HASH_SEED = 42


def fingerprint_text(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text over its word shingles, as an unsigned 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], HASH_SEED) for i, j in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed long; null and wordless texts give 0."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_text(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprints(text.cast("binary"))


def _links_under_keys(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints with the same key; the rows come sorted by key."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(keys)))
        many = np.repeat(sizes > 1, sizes)
        if not many.any():
            return
        # Rows left in the same key after each row: how far its partners reach.
        reach = (np.repeat(starts + sizes, sizes) - np.arange(len(keys)) - 1)[many]
        values, ids = np.unique(prints[many], return_inverse=True)
        forest, rows, step = LocalForest(len(values)), np.arange(len(ids)), 1
        while len(rows := rows[reach[rows] >= step]):
            a, b = ids[rows], ids[rows + step]
            apart = forest.labels[a] != forest.labels[b]
            a, b = a[apart], b[apart]
            near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
            a, b = a[near], b[near]
            if len(used := forest.add(a, b)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[a[used]].view(np.int64)), pa.array(values[b[used]].view(np.int64))], ["a", "b"]
                )
            step += 1

    for batch in batches:
        keys, prints = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
        if not len(keys):
            continue
        cut = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
        if cut:
            held.append((keys[:cut], prints[:cut]))
            yield from links(*map(np.concatenate, zip(*held)))
            held = []
        elif held and held[-1][0][-1] != keys[0]:
            yield from links(*map(np.concatenate, zip(*held)))
            held = []
        held.append((keys[cut:], prints[cut:]))
    if held:
        yield from links(*map(np.concatenate, zip(*held)))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fingerprint`` values at most ``max_bits`` apart.

    Every such pair is connected, directly or through others; no pair further apart is linked.
    """
    radius = -(-(max_bits // 2) // 2)
    masks = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(HALF_BITS), r)]
    half = F.when(F.col("side") == 0, F.shiftrightunsigned("fingerprint", HALF_BITS)).otherwise(
        F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    )
    keys = (
        prints.select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
        .select("fingerprint", "side", half.alias("half"), F.explode(F.lit(masks).cast("array<long>")).alias("mask"))
        .select(
            "fingerprint",
            F.shiftleft(F.col("side").cast("long"), HALF_BITS).bitwiseOR(F.col("half").bitwiseXOR(F.col("mask"))).alias("key"),
        )
    )
    return (
        keys.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _links_under_keys(batches, max_bits), "a long, b long")
    )


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Numbered rows with their fingerprints, and for each fingerprint its group."""
    prints = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint"))
    rows = stored(prints.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows, stored(members.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint-groups")


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Texts are lower-cased (A-Z) and
    split at ASCII white space; null, empty and wordless texts have fingerprint zero and are
    linked like any other.  Returns one row per input row, repeated rows included:
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id that
    links reach (null only where a group has no doc_id at all).
    """
    rows, groups = _grouped(docs, shingle_words, max_bits)
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest doc_id; all columns stay.

    Rows are told apart by number, so repeated and missing doc_ids lose no group: of equal ids any
    one row stays, and a group without ids keeps a row too.
    """
    source = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                F.monotonically_increasing_id().alias("number")), "numbered-documents")
    texts = source.select(F.struct("doc.doc_id", "number").alias("doc_id"), F.col("doc.text").alias("text"))
    rows, groups = _grouped(texts, shingle_words, max_bits)
    order = F.struct(F.col("doc_id.doc_id").isNull(), "doc_id")
    kept = rows.join(groups, "fingerprint").groupBy("component").agg(F.min_by("doc_id.number", order).alias("number"))
    dropped = stored(rows.select("doc_id.number").join(kept, "number", "left_anti"), "dropped-documents")
    checked, rest = split_by_keys(source, dropped, "number")
    return rest.union(checked.join(dropped, "number", "left_anti").select(source.columns)).select("doc.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of all ``documents``: four-word shingles, at most four differing bits."""
    return simhash_near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
