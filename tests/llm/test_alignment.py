import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from planlake.llm.alignment import align_tokenizers
from planlake.llm.byte_pairs import byte_characters
from planlake.llm.word_memory import WordMemory

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignments(texts):
    """Both tokenizers on whole texts; every pair of tokens is compared by the bytes before its end."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_characters())}

    def ends(tokens):
        at, found = 0, []
        for i, data in tokens:
            at += len(data)
            found.append((i, at))
        return found

    aligned, corpus = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        as_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        as_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text or "")]
        if not text or b"".join(x for _, x in as_a) != raw or b"".join(x for _, x in as_b) != raw:
            aligned.append(None)
            continue
        as_a, as_b = ends(as_a), ends(as_b)
        links = [(i, j) for i, x in as_a for j, y in as_b if x == y]
        cuts = sorted({x for _, x in as_a} & {y for _, y in as_b})
        groups = ";".join(
            "|".join(",".join(str(i) for i, x in side if before < x <= cut) for side in (as_a, as_b))
            for before, cut in zip([0, *cuts], cuts)
        )
        corpus.update(links)
        aligned.append((len(as_a), len(as_b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest()))
    top = defaultdict(int)
    for (_, j), n in corpus.items():
        top[j] = max(top[j], n)
    for row in aligned:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, n_groups, links, digest = row
            best = sum(corpus[x] == top[x[1]] for x in links)
            yield n_a, n_b, n_groups, len(links), best, sum(corpus[x] for x in links), digest


def texts():
    yield from [None, "", " ", "  two  spaces ", "It's 漢字 and 🙂🙂 é́", "a▁b", "<|endoftext|> </s> <0x41>", "\n\ttabs\n \n x", "nul\x00"]
    rng = random.Random(5)
    for _ in range(60):  # made-up strings of awkward characters
        yield "".join(rng.choices(["the ", "ing", " ", "漢", "é", "🙂", "\n", "1", "'s", ".", "　", "x"], k=rng.randint(1, 30)))
    yield "word " * 3000
    yield "漢字" * 600


def test_equals_whole_text_alignment(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    rows += [rows[4], (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    documents, pairs = align_tokenizers(docs, *FILES)
    wanted = Counter((r[0], *row) for r, row in zip(rows, plain_alignments([t for _, t, _ in rows])))
    assert Counter(map(tuple, documents.collect())) == wanted
    assert pairs.where("best").select("b").distinct().count() == pairs.select("b").distinct().count()


def test_empty_table(spark):
    documents, _ = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert documents.count() == 0


def test_memory_keeps_used_words():
    memory = WordMemory(8)
    for i in range(200):
        words = {"often", f"rare{i}", f"rare{i + 1}"}
        memory.make_room()
        new = memory.missing(words)
        assert ("often" in new) == (i == 0)
        memory.update((w, w) for w in new)
        assert all(memory[w] == w for w in words)
        assert len(memory) + len(memory.before) <= 14
