"""How the tokens of two tokenizers line up on the same texts.

A byte-level BPE tokenizer reads each text with a space in front, a sentencepiece model adds that
space itself.  Neither has tokens that reach across the start of a word or the punctuation behind
it, so texts are cut there and each part is aligned once.  In a part, the character offsets of the one and the spans of
the other give coarse cuts; tokens that end inside a character, and byte-fallback tokens, which
have no span of their own, are placed by the bytes they stand for.  Where tokens of both end
together, a group ends and the two tokens are linked.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer

from planlake.llm.byte_pairs import byte_characters
from planlake.llm.storage import read_table, stored
from planlake.llm.word_memory import LETTERS, WordMemory

# Texts are cut before a word's space, between a letter and a punctuation mark, and after a lone line feed.
CUT = re.compile(rf"(?<=\S)(?= )|(?<=[{LETTERS}])(?=[.,;:!?])|(?<=\S\n)(?=\S)")
IRREGULAR = re.compile(rf"\s\s|[^{LETTERS}][.,;:!?]|\0")
KNOWN_MAX = 300_000  # parts a worker remembers
KNOWN_CHARS = 100  # longer parts are forgotten at once
CHUNK_CHARS = 1 << 19  # characters whose parts are aligned together
NO_LINKS = np.zeros(0, np.int64)


def cut(text: str) -> list[str]:
    """The parts of a text, with a space in front."""
    text = " " + text
    if IRREGULAR.search(text):
        return CUT.split(text)
    for mark in ".,;:!?":
        text = text.replace(mark, "\0" + mark)
    return text.replace("\n", "\n\0").replace(" ", "\0 ").removesuffix("\0").split("\0")[1:]


class Aligner:
    """Aligns texts with the vocabularies of one byte-level and one sentencepiece file."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=pieces)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        self.bytes_a = {i: bytes(map(byte_of.get, t)) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        size = self.b.get_piece_size()
        self.fallback = np.array([self.b.is_byte(i) for i in range(size)])
        names = map(self.b.id_to_piece, range(size))
        self.bytes_b = [bytes([int(t[3:5], 16)]) if f else t.replace("\u2581", " ").encode() for t, f in zip(names, self.fallback)]
        if any(CUT.search(t.decode(errors="replace")) for t in self.bytes_b):
            raise ValueError(f"{pieces} has tokens that reach across words")
        self.size_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(max(self.bytes_a) + 1)])
        self.size_b = np.array([*map(len, self.bytes_b)])
        # How each id is written: within its group's side, at the end of side A, at the end of side B.
        self.written = [[f"{i}{c}" for i in range(max(len(self.size_a), size))] for c in ",|;"]
        self.known = WordMemory(KNOWN_MAX)

    def _ends_a(self, parts: list[str], found: list[Encoding], ids: np.ndarray) -> np.ndarray:
        """Where the A tokens end in the bytes of all parts, from their offsets in characters."""
        points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
        byte_at = np.append(0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
        before = np.cumsum([0, *map(len, parts[:-1])]).repeat([len(e) for e in found])
        starts, ends = np.array([o for e in found for o in e.offsets], np.int64).reshape(-1, 2).T + before
        # A token that ends inside a character is placed by the bytes of the tokens up to it.
        inside = np.append(starts[1:] < ends[:-1], False)
        return np.where(inside, np.cumsum(self.size_a[ids]), byte_at[ends])

    def _ends_b(self, ids: np.ndarray, spans: list[int]) -> np.ndarray:
        """Where the B tokens end in bytes.  The bytes of a split character have no spans of their own."""
        return np.where(self.fallback[ids], np.cumsum(self.size_b[ids]) - 1, np.array(spans, np.int64))

    def _align(self, parts: list[str]) -> list[tuple[int, str, bytes] | None]:
        """Per part: A tokens * 2**32 + B tokens, its groups as text and its links; None if the tokens' bytes differ from it."""
        found = self.a.encode_batch(parts, add_special_tokens=False)
        ids_a = [i for e in found for i in e.ids]
        # B reads all parts at once; it never joins a line feed with anything.
        lines = "\n" + "\n".join(parts)
        pieces = self.b.encode(lines, return_type="proto").pieces
        ids_b = [p.id for p in pieces]
        if (b"".join([self.bytes_a[i] for i in ids_a]) != "".join(parts).encode()
                or b"".join([self.bytes_b[i] for i in ids_b]) != b" " + lines.encode()):
            half = len(parts) // 2
            return self._align(parts[:half]) + self._align(parts[half:]) if half else [None]
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        sizes = np.array([len(p.encode()) for p in parts])
        part_ends = np.cumsum(sizes)
        ends_a = self._ends_a(parts, found, ids_a)
        ends_b = self._ends_b(ids_b, [p.end for p in pieces])
        feeds = part_ends - sizes + np.arange(1, len(parts) + 1)  # where the line feeds end
        feeds_before = np.searchsorted(feeds, ends_b, "right")
        own = (feeds_before > 0) & (feeds[feeds_before - 1] != ends_b)
        ids_b, ends_b = ids_b[own], (ends_b - feeds_before)[own]

        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        links = ids_a[last_a] << 32 | ids_b[last_b]
        # Write group after group: its A ids, then its B ids.
        kind_a, kind_b = np.zeros(len(ids_a), np.int8), np.zeros(len(ids_b), np.int8)
        kind_a[last_a], kind_b[last_b] = 1, 2
        group_a, group_b = np.searchsorted(last_a, np.arange(len(ids_a))), np.searchsorted(last_b, np.arange(len(ids_b)))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        ids, kinds = np.concatenate((ids_a, ids_b))[order], np.concatenate((kind_a, kind_b))[order]
        written = [self.written[k][i] for k, i in zip(kinds.tolist(), ids.tolist())]
        # Every part ends with a group.
        upto_a, upto_b = np.searchsorted(ends_a, part_ends, "right"), np.searchsorted(ends_b, part_ends, "right")
        upto = np.searchsorted(last_a, upto_a).tolist()
        results, token, link, data = [], 0, 0, links.tobytes()
        for a, b, to in zip(np.diff(upto_a, prepend=0).tolist(), np.diff(upto_b, prepend=0).tolist(), upto):
            results.append((a << 32 | b, "".join(written[token : token + a + b]), data[8 * link : 8 * to]))
            token, link = token + a + b, to
        return results

    def rows(self, texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
        """Per text: numbers of A and B tokens, hash of its groups, its distinct links and their counts."""
        held, chars = [], 0
        for text in texts:
            held.append(cut(text) if text else [])
            chars += len(text)
            if chars >= CHUNK_CHARS:
                yield from self._join(held)
                held, chars = [], 0
        yield from self._join(held)

    def _join(self, held: list[list[str]]) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
        self.known.make_room()
        new = self.known.missing(set().union(*held))
        if new:
            self.known.update(zip(new, self._align(new)))
        for parts in held:
            found = [*map(self.known.get, parts)]
            if not found or None in found:
                yield 0, 0, "", NO_LINKS, NO_LINKS
                continue
            tokens, groups, links = zip(*found)
            tokens = sum(tokens)
            pairs, counts = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            yield tokens >> 32, tokens & 0xFFFFFFFF, hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(), pairs, counts
        for part in new:
            if len(part) > KNOWN_CHARS:
                self.known.pop(part, None)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per worker, so that parts are aligned once."""
    return Aligner(byte_level, pieces)


def document_links(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of ``docs``: token counts, the groups' hash and the distinct links ``links(a, b, n)``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b, digests, pairs, counts = zip(*aligner(byte_level, pieces).rows(batch["text"].to_pylist()))
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            values = np.concatenate(pairs)
            links = [(values >> 32).astype(np.int32), values.astype(np.int32), np.concatenate(counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(digests, pa.string())]
                + [pa.ListArray.from_arrays(ends, pa.array(v)) for v in links],
                ["doc_id", "n_a", "n_b", "groups_sha256", "a", "b", "n"],
            )

    fields = [docs.schema["doc_id"], T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType())]
    fields += [T.StructField("groups_sha256", T.StringType()), T.StructField("a", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField("b", T.ArrayType(T.IntegerType())), T.StructField("n", T.ArrayType(T.LongType()))]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(align, T.StructType(fields))


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """Token alignment per document, and how often the corpus links each pair of ids.

    ``byte_level`` (A) and ``pieces`` (B) are a tokenizers and a sentencepiece file that every
    executor can open.  Reads ``doc_id`` and ``text`` and ignores other columns.  Texts that are null,
    empty or not given back by the tokens of both have no tokens.  The first result has one row per
    input row, repeated rows and null ids included: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent of its B id, ties
    included), ``count_sum`` (the pairs' corpus counts, summed over the links) and ``groups_sha256`` of
    the groups written as ``a1,a2|b1;a3|b2,b3``.  The second one has ``a``, ``b``, ``count`` and
    ``best`` per pair.
    """
    aligned = document_links(docs, byte_level, pieces)
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "*"), "alignments")
    links = rows.select("row", F.inline(F.arrays_zip("a", "b", "n")))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = F.max("count").over(Window.partitionBy("b"))  # as many rows per B id as the A vocabulary has tokens at most
    pairs = stored(counts.withColumn("best", F.col("count") == most), "token-pairs")
    # Linked tokens end together, so the shorter one is a suffix of the longer: there are at most as
    # many pairs as the two vocabularies have bytes, whatever the corpus.
    sums = links.join(F.broadcast(pairs), ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    documents = rows.select("row", "doc_id", "n_a", "n_b", "groups_sha256").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", total("n_links").alias("n_groups"), total("n_links"), total("n_best"), total("count_sum"),
        "groups_sha256",
    )
    return documents, pairs


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with the 50k byte-level and the 32k piece vocabulary in ``$TOKENIZER_DIR``."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(read_table(spark, folder, "documents"), *files)[0]
