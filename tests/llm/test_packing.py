import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from planlake.llm import packing
from planlake.llm.packing import WordIds, pack_documents, pack_lengths

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_match_the_library(library):
    rng = random.Random(4)
    pieces = ["The", " ", " ", "\n", "\t", "don't", "ǅ", "é", "́", "ΑΣ", "İ", "12", "!?", "🙂", "日本", "\x85", "\xa0", " "]
    pieces += ["<|endoftext|>", "<|startoftext|>", "\x1c", "\x00", "word", "\r\n", "Å"]
    texts = ["", " ", "x" * 5000] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 40))) for _ in range(1500)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in WordIds(PATH).encode(texts)] == expected


def test_western_texts_match_the_library(library):
    rng = random.Random(5)
    characters = [chr(c) for c in range(32, 256)] + list("aeinrst ÀÉÿß.,'&") * 12
    texts = ["".join(rng.choice(characters) for _ in range(rng.randrange(1, 60))) for _ in range(3000)]
    texts += ["Él ÇA. À, it's&&& x&&&'s Σ", "ΟΔΟΣ. Été&&&", "<|ENDOFTEXT|> End"]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in WordIds(PATH).encode(texts)] == expected


def test_words_of_letters_and_marks_need_no_normaliser():
    words, asked = WordIds(PATH), []
    normalize = words.normalize
    words.normalize = lambda word: asked.append(word) or normalize(word)
    list(words.encode(["Une Été the end&&& (x) don't 12"]))
    assert sorted(w for w in asked if w) == ["(x)", "12", "don't"]


def fewest(lengths, capacity):
    """Fewest sequences by trying every partition."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + lengths[i] <= capacity:
                bins[b] += lengths[i]
                place(i + 1, bins)
                bins[b] -= lengths[i]
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_small_packings_are_near_the_optimum():
    rng = random.Random(8)
    over = 0
    for _ in range(150):
        lengths = np.array([rng.randrange(1, 20) for _ in range(rng.randrange(1, 9))])
        packed = pack_lengths(lengths, 20)
        assert sorted(i for s in packed for i in s) == list(range(len(lengths)))
        assert all(lengths[s].sum() <= 20 for s in packed)
        over += len(packed) - fewest(sorted(lengths.tolist(), reverse=True), 20)
    assert over <= 3


def test_large_packings_reach_the_bound():
    rng = np.random.default_rng(1)
    lengths = np.minimum(4096, rng.lognormal(6, 1, 5000).astype(int) + 1)
    assert len(pack_lengths(lengths, 4096)) <= -(-lengths.sum() // 4096) + 1


@pytest.mark.parametrize("group_pieces", [40, 1 << 14])
def test_documents(spark, monkeypatch, library, group_pieces):
    monkeypatch.setattr(packing, "GROUP_PIECES", group_pieces)
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice(["alpha", "beta", "Gamma!"]) for _ in range(rng.randrange(0, 60))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "long " * 1000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(5, texts[5], "x")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length string"), PATH, length=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, found in pieces.items():
        ids = np.array(library.encode(texts[i] or "", add_special_tokens=False).ids + [1], "<u4")
        expected = [(k, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64])) for k, at in enumerate(range(0, len(ids), 64))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected * (1 + (i == 5)))
    total = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
        total += at
    assert len(sequences) <= -(-total // 64) + 2


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
