"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Blocks of rows send each owner of a fingerprint range the sorted fingerprints they hold,
Golomb-coded, and get back one bit per fingerprint: seen elsewhere or not.  Only rows
with a marked fingerprint have their texts shuffled, where grouping by the text itself
decides what is equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm.key_bits import split_by_keys
from planlake.llm.storage import read_table, stored

BLOCK_BITS = 18  # a block has at most 2**18 rows
OWNER_ROWS = 1 << 20  # fingerprints that one owner is meant to hold


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of sorted distinct unsigned numbers: remainder bits, quotients, remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    bits = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values) * 0.69))))
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    planes = np.zeros((bits, len(values)), np.uint8)
    for b in range(bits):
        planes[b] = (gaps >> np.uint64(b)) & np.uint64(1)
    return bits, np.packbits(unary).tobytes(), np.packbits(planes).tobytes()


def golomb_decode(count: int, bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)) == 0)[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    planes = np.unpackbits(np.frombuffer(remainders, np.uint8), count=bits * count).reshape(bits, count)
    for b in range(bits):
        gaps |= planes[b].astype(np.uint64) << np.uint64(b)
    return np.cumsum(gaps, dtype=np.uint64)


def _prints(rows: pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _marked_rows(rows: DataFrame) -> DataFrame:
    """The ``row`` numbers whose fingerprint occurs more than once in ``rows(row, block, fingerprint)``."""
    owner_bits = max(0, (rows.count() // OWNER_ROWS).bit_length())
    low = np.uint64(64 - owner_bits)

    def send(block: pa.Table) -> pa.Table:
        """One compressed list per owner that the block has fingerprints for."""
        values = np.unique(_prints(block))
        owners = (values >> low).astype(np.int64) if owner_bits else np.zeros(len(values), np.int64)
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        base = np.uint64(0)
        sent = []
        for part, owner in zip(np.split(values, starts[1:]), owners[starts].tolist()):
            base = np.uint64(owner) << low if owner_bits else base
            sent.append((owner, block["block"][0].as_py(), len(part), *golomb_encode(part - base)))
        return pa.table(dict(zip(["owner", "block", "n", "bits", "quotients", "remainders"], zip(*sent))), schema=sent_schema)

    def answer(lists: pa.Table) -> pa.Table:
        """For each list a bitmap of the fingerprints that another list also has."""
        lists = lists.to_pylist()
        decoded = [golomb_decode(x["n"], x["bits"], x["quotients"], x["remainders"]) for x in lists]
        _, where, times = np.unique(np.concatenate(decoded), return_inverse=True, return_counts=True)
        parts = np.split(times[where] > 1, np.cumsum([len(d) for d in decoded])[:-1])
        return pa.table(
            {
                "block": pa.array([x["block"] for x in lists], pa.int64()),
                "owner": pa.array([x["owner"] for x in lists], pa.int64()),
                "n": pa.array([x["n"] for x in lists], pa.int64()),
                "seen": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
            }
        )

    def mark(block: pa.Table, bitmaps: pa.Table) -> pa.Table:
        """The block's rows whose fingerprint is marked, or repeats within the block."""
        _, where, times = np.unique(_prints(block), return_inverse=True, return_counts=True)
        seen = times > 1
        at = 0
        for x in sorted(bitmaps.to_pylist(), key=lambda x: x["owner"]):
            seen[at : at + x["n"]] |= np.unpackbits(np.frombuffer(x["seen"], np.uint8), count=x["n"]).astype(bool)
            at += x["n"]
        return pa.table({"row": block["row"].filter(pa.array(seen[where]))})

    sent_schema = pa.schema(
        [("owner", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("bits", pa.int64())]
        + [("quotients", pa.binary()), ("remainders", pa.binary())]
    )
    sent = rows.groupBy("block").applyInArrow(
        send, "owner long, block long, n long, bits long, quotients binary, remainders binary"
    )
    bitmaps = sent.groupBy("owner").applyInArrow(answer, "block long, owner long, n long, seen binary")
    return rows.groupBy("block").cogroup(bitmaps.groupBy("block")).applyInArrow(mark, "row long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal byte for byte and choose the row that stays.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty.  Of
    equal texts the row with the largest doc_id stays; if whole rows repeat, one of them.  Returns
    one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("fingerprint"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-digests")
    blocks = rows.select("row", F.shiftright("row", BLOCK_BITS).alias("block"), "fingerprint")
    suspects = stored(rows.join(_marked_rows(blocks), "row").drop("block"), "suspects")

    # The scan drops nearly all texts without a marked fingerprint, so they are never shuffled.
    fetched = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("fingerprint"))
    equal, _ = split_by_keys(fetched, suspects, "fingerprint")
    classes = equal.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    classes = classes.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    stays = suspects.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row"))["row"].alias("keep_row"))
    classes = stored(classes.join(stays, "text_sha256"), "equal-texts")
    return rows.join(classes, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose text another row keeps; all columns stay."""
    found = exact_duplicates(docs).where("group_size > 1").groupBy("doc_id", "text_sha256")
    found = stored(found.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")), "decisions").alias("f")
    digest = F.sha2(F.coalesce("d.text", F.lit("")), 256)
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (digest == F.col("f.text_sha256"))
    wrong = found.where("NOT kept OR n > 1")
    checked, rest = split_by_keys(docs, wrong, "doc_id")
    rest = rest.union(checked.alias("d").join(wrong, same, "left_anti"))
    repeated = found.where("kept AND n > 1")
    if repeated.isEmpty():
        return rest
    return rest.union(checked.alias("d").join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(read_table(spark, folder, "documents"))


EQUAL_TEXT_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
