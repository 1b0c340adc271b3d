"""Documents packed into as few token sequences of a fixed length as possible.

Only pieces' lengths are packed.  Around the largest piece left, a search enumerates
fillings of the remaining room, largest pieces first, keeps the best-fit filling found so
far and ends at one without waste.  Pieces are packed in groups of bounded size; those in
sequences that are not full meet again in fewer groups until one group holds the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from planlake.llm.byte_pairs import BytePairs
from planlake.llm.storage import read_table, stored
from planlake.llm.word_memory import LETTERS, WordMemory

# The split pattern of vocabularies with word ends.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# In texts of these characters alone, lower case is all that normalising changes within a word.
OTHER_SCRIPT = re.compile(r"[^\0-\xFF]")
# Lower-case letters, then ASCII marks other than the apostrophe: normalised, and split between the two.
LETTER_WORD = re.compile(r"[a-z\xDF-\xF6\xF8-\xFF]+")
MARKED_WORD = re.compile(rf"({LETTER_WORD.pattern})([!-&(-/:-@\[-`{{-~]+)")
GROUP_PIECES = 1 << 14  # pieces that one task packs together
SEARCH_STEPS = 500  # fillings tried around one piece before the best so far is taken
KNOWN_MAX = 200_000  # words a worker remembers
# Elsewhere a punctuation mark follows a letter, so it is a token group of its own and can be cut off.
ODD_MARKS = re.compile(rf"[.,;:!?](?<![{LETTERS}].)")
CHUNK_WORDS = 1 << 18  # words held at once


class WordIds:
    """Token ids of texts, word by word: the tokenizer never joins what white space parts.

    Words not seen before are merged many at once; the library normalises those that are more than
    letters and marks.  A text that holds a special token's string is left to it as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.pairs = BytePairs(path)
        self.special = regex.compile("|".join(map(regex.escape, self.pairs.special)) or "(?!)")
        self.known = WordMemory(KNOWN_MAX)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        held: list[list[str] | str] = []
        size = 0
        for text in texts:
            held.append(text if self.special.search(text) else self._words(text))
            size += len(held[-1])
            if size >= CHUNK_WORDS:
                yield from self._join(held)
                held, size = [], 0
        yield from self._join(held)

    @staticmethod
    def _words(text: str) -> list[str]:
        if not OTHER_SCRIPT.search(text):
            text = text.lower()
        if not ODD_MARKS.search(text):
            for mark in ".,;:!?":
                text = text.replace(mark, " " + mark)
        return text.replace("\n", " ").split(" ")

    def _join(self, held: list[list[str] | str]) -> Iterator[bytes]:
        self.known.make_room()
        self._learn(self.known.missing(set().union(*(words for words in held if isinstance(words, list)))))
        for words in held:
            if isinstance(words, str):
                yield np.array(self.tokenizer.encode(words, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(map(self.known.__getitem__, words))

    def _parts(self, word: str) -> list[str]:
        """The strings that are merged on their own."""
        if marked := MARKED_WORD.fullmatch(word):
            return [*marked.groups()]
        return PRE_TOKENS.findall(self.normalize(word))

    def _learn(self, words: list[str]) -> None:
        whole = set(filter(LETTER_WORD.fullmatch, words))
        parts = {w: self._parts(w) for w in words if w not in whole}
        new = [*whole, *self.known.missing(set().union(*parts.values()) - whole)]
        for ids, sizes, tokens in self.pairs.merge([w.encode() for w in new]):
            data, ends = tokens.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            self.known.update((new[i], data[a:b]) for i, a, b in zip(ids.tolist(), [0, *ends], ends))
        self.known.update((w, b"".join(map(self.known.__getitem__, p))) for w, p in parts.items() if p != [w])


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder per worker and tokenizer file, so that words are encoded once."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut into pieces of at most ``length`` ids."""
    size = 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, found = [], []
            for row, ids in enumerate(word_ids(tokenizer).encode(batch["text"].to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append(row)
                    found.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32))]
                + [pa.array(c) for c in columns[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    fields = [docs.schema["doc_id"], T.StructField("piece", T.IntegerType())]
    fields += [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, T.StructType(fields))


class Shelf:
    """The lengths that still wait for a place."""

    def __init__(self, lengths: np.ndarray):
        self.counts = np.bincount(lengths).tolist()
        self.present = sum(1 << n for n, c in enumerate(self.counts) if c)

    def largest(self, room: int) -> int:
        """The largest length left that fits the room, or 0."""
        return max(0, (self.present & ((2 << room) - 1)).bit_length() - 1)

    def take(self, n: int) -> None:
        self.counts[n] -= 1
        if not self.counts[n]:
            self.present ^= 1 << n

    def put_back(self, n: int) -> None:
        self.counts[n] += 1
        self.present |= 1 << n

    def fill(self, room: int) -> list[int]:
        """Take out the lengths that fill ``room`` best, in falling order.

        The first branch is the best-fit filling.  Going back, a smaller length is tried only
        if it leaves room for another piece: alone it is dominated by the larger one.
        """
        best: list[int] = []
        chosen: list[int] = []
        waste, top = room, room
        for _ in range(SEARCH_STEPS):
            while n := self.largest(min(top, room)):
                self.take(n)
                chosen.append(n)
                room -= n
                top = n
            if room < waste:
                best, waste = chosen.copy(), room
            top = 0
            while waste and chosen and not top:
                n = chosen.pop()
                self.put_back(n)
                room += n
                smallest = (self.present & -self.present).bit_length() - 1
                top = max(0, min(n - 1, room - smallest))
            if not top:
                break
        for n in chosen:
            self.put_back(n)
        for n in best:
            self.take(n)
        return best


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each sequence, in the order they stand there."""
    shelf = Shelf(lengths)
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        waiting.setdefault(n, []).append(i)
    sequences = []
    while n := shelf.largest(capacity):
        shelf.take(n)
        sequences.append([waiting[m].pop() for m in [n, *shelf.fill(capacity - n)]])
    return sequences


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces(row, length, ...)`` a ``sequence_id`` and an ``offset`` there.

    ``row`` is unique and ``length`` lies between 1 and ``capacity``.
    """

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths, rows = group["length"].to_numpy(), group["row"].to_numpy()
        ids, offsets, full = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
        for sequence in pack_lengths(lengths, capacity):
            ends = np.cumsum(lengths[sequence])
            ids[sequence] = rows[sequence[0]]
            offsets[sequence] = ends - lengths[sequence]
            full[sequence] = ends[-1] == capacity
        group = group.drop_columns(["packing_group"])
        return group.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets)).append_column(
            "full", pa.array(full)
        )

    fields = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    schema = T.StructType([*pieces.schema.fields, *fields, T.StructField("full", T.BooleanType())])
    done, groups = None, None
    while True:
        before, groups = groups, max(1, -(-pieces.count() // GROUP_PIECES))
        grouped = pieces.withColumn("packing_group", F.pmod(F.xxhash64("row"), F.lit(groups)))
        packed = stored(grouped.groupBy("packing_group").applyInArrow(pack, schema), "packed")
        last = groups == 1 or groups == before
        finished = packed if last else packed.where("full")
        done = finished if done is None else done.union(finished)
        if last:
            return done.drop("full")
        pieces = packed.where("NOT full").drop("sequence_id", "offset", "full")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as the search finds.

    A document is its ids without special tokens, closed by ``end_id``; only longer ones are cut.
    ``tokenizer`` is a file that every executor can open, of a byte-level BPE with word ends.
    Reads ``doc_id`` and ``text`` and ignores other columns; a null text is empty, and repeated
    rows are packed once each.  Returns one row per piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, tokenizer, length, end_id).withColumn("row", F.monotonically_increasing_id())
    return pack_pieces(stored(pieces, "pieces"), length).drop("row")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in sequences of 4096 tokens of the word-level vocabulary in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
