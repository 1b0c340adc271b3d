"""Stupid-backoff language-model scores of documents against the whole corpus.

Blocks of documents send every n-gram they hold once, with its count there, to the task that
owns its hash.  The owner sums the counts over the corpus and joins them to the blocks that
asked, where the scores of each document's n-grams are summed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planlake.llm.storage import read_table

BLOCK_BYTES = 1 << 23  # text of a block, about
OWNER_GRAMS = 1 << 20  # n-grams an owner counts at once, about
BACKOFF = 0.4
CHUNK_BYTES = 1 << 20  # texts hashed together
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
HASH_BITS = np.uint64(0xFFFFFFFFFFFFFF00)  # 56 bits; of ten billion n-grams one in seven million shares its hash
ALL_WORDS = np.uint64(0)  # stands for every word, so that the corpus size travels with the other counts

# A word's hash is the sum of its bytes' values, each times a power of BASE for its place in the word.
BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
BASE = 0x27D4EB2F165667C5
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    bases = np.array([BASE, pow(BASE, -1, 1 << 64)], np.uint64)
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, b))) for b in bases)
    return up, down


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its 64-bit hash; ``data`` ends with white space."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[raw], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(2 * CHUNK_BYTES, 1 << len(raw).bit_length()))
    upto = np.cumsum(BYTE_VALUES[raw] * up[: len(raw)])
    before = np.where(starts > 0, upto[starts - 1], np.uint64(0))
    return starts, (upto[ends - 1] - before) * down[starts]


def _grams(texts: pa.ChunkedArray, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """N-grams of 1 to ``order`` words that lie within a text, and the number of words of each text.

    Each length has an array of hashes and one of the places where these n-grams end among all words.
    """
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    chunk: list[bytes] = []

    def close() -> None:
        starts, found = _hash_words(b"".join(chunk))
        hashes.append(found)
        sizes.append(np.diff(np.searchsorted(starts, np.cumsum([len(t) for t in chunk])), prepend=0))
        chunk.clear()

    held = 0
    for text in texts:
        chunk.append((text.as_py() or "").lower().encode("utf-8", "surrogatepass") + b"\n")
        held += len(chunk[-1])
        if held >= CHUNK_BYTES:
            close()
            held = 0
    if chunk:
        close()
    words = np.concatenate(hashes)
    sizes = np.concatenate(sizes)
    before = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # words before each in its text
    found, ends = [words], [np.arange(len(words))]
    last = words
    for length in range(2, order + 1):
        last = np.append(np.zeros(1, np.uint64), last[:-1])[: len(words)]
        last = (last * MIX[0] ^ (last >> np.uint64(31))) + words * MIX[1]
        last ^= last >> np.uint64(29)
        ends.append(np.flatnonzero(before >= length - 1))
        found.append(last[ends[-1]])
    return [g & HASH_BITS for g in found], ends, sizes


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with equal places of all of them together."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view(np.uint64).ravel()


def score_ngrams(docs: DataFrame, order: int = 3, min_count: int = 2) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``log_prob`` (natural, summed) and ``score``, its mean per word.

    A word's probability comes from the longest n-gram of at most ``order`` words that ends at it in its
    text: count(n-gram) / count(n-gram without the word) if the corpus holds the n-gram at least
    ``min_count`` times, else 0.4 times the probability from the n-gram one word shorter.  A word alone
    has count(word) / words in the corpus.  Words are lower-cased and split at ASCII white space.  Reads
    ``doc_id`` and ``text`` and ignores other columns.  Texts without words, also null ones, have log_prob
    0 and no score.  One row per input row.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size * order // (6 * OWNER_GRAMS)).bit_length()  # with six bytes a word; owners grow with the corpus
    blocks = 1 + size // BLOCK_BYTES

    def send(block: pa.Table) -> pa.Table:
        found, _, _ = _grams(block["text"], order)
        grams, counts = np.unique(np.concatenate(found), return_counts=True)
        grams, counts = np.append(ALL_WORDS, grams), np.append(len(found[0]), counts)
        owners = (grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        return pa.table(
            {
                "owner": pa.array(owners[starts]),
                "block": pa.array([block["block"][0].as_py()] * len(starts), pa.int64()),
                "grams": pa.array([_pack(np.diff(g, prepend=np.uint64(0))) for g in np.split(grams, starts[1:])], pa.binary()),
                "counts": pa.array([_pack(c) for c in np.split(counts, starts[1:])], pa.binary()),
            }
        )

    def answer(asks: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpack(g.as_py())) for g in asks["grams"]]
        counts = np.concatenate([_unpack(c.as_py()) for c in asks["counts"]])
        _, where = np.unique(np.concatenate(grams), return_inverse=True)
        sums = np.bincount(where, counts).astype(np.int64)[where]
        parts = np.split(sums, np.cumsum([len(g) for g in grams])[:-1])
        return pa.table({"block": asks["block"], "owner": asks["owner"], "sums": pa.array([_pack(p) for p in parts], pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams, ends, sizes = _grams(block["text"], order)
        _, where = np.unique(np.concatenate(grams), return_inverse=True)
        sums = np.concatenate([_unpack(s.as_py()) for s in answers.sort_by("owner")["sums"]])
        counts = np.split(sums[1:][where], np.cumsum([len(g) for g in grams])[:-1])
        logs = np.log(counts[0] / max(int(sums[0]), 1))
        shorter = counts[0]  # by the place where the n-gram ends
        for at, count in zip(ends[1:], counts[1:]):
            logs[at] += np.log(BACKOFF)
            seen = count >= min_count
            logs[at[seen]] = np.log(count[seen] / shorter[at[seen] - 1])
            shorter = np.zeros(len(logs), np.uint64)
            shorter[at] = count
        upto = np.append(0.0, np.cumsum(logs))
        stops = np.cumsum(sizes)
        log_prob = np.where(sizes > 0, upto[stops] - upto[stops - sizes], 0.0)
        mean = pa.array(log_prob / np.maximum(sizes, 1), mask=sizes == 0)
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(sizes), "log_prob": pa.array(log_prob), "score": mean})

    # The text takes part so that rows without an id spread over the blocks.
    by_block = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")).groupBy("block")
    asks = by_block.applyInArrow(send, "owner long, block long, grams binary, counts binary")
    answers = asks.groupBy("owner").applyInArrow(answer, "block long, owner long, sums binary")
    fields = [T.StructField("n_words", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in ("log_prob", "score")]
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(score, T.StructType([docs.schema["doc_id"], *fields]))


def document_ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff scores of all ``documents`` with counts from all of them."""
    return score_ngrams(read_table(spark, folder, "documents"))
