import re
from collections import defaultdict

import pytest

from planlake.llm import licenses
from planlake.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text):
    """Every phrase at every word, and every template against every block."""
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lower)
    places, labels, base, score = [], set(), set(), 0.0
    reach = max(len(t.words.split()) for t in (*PHRASES, *NOTICES)) - 1
    for start in range(0, len(words), licenses.BLOCK_WORDS):
        block = words[start : start + licenses.BLOCK_WORDS + reach]
        for t in (*PHRASES, *NOTICES):
            wanted = t.words.split()
            held = len(set(wanted) & set(block)) / len(set(wanted))
            if held < t.share - 1e-9:
                continue
            if t.phrase:
                at = [start + i for i in range(min(licenses.BLOCK_WORDS, len(block))) if block[i : i + len(wanted)] == wanted]
                if not at:
                    continue
                places += at
                base.add(t.label)
            labels.add(t.label)
            score = max(score, held)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), pytest.approx(score))


def texts():
    notice = NOTICES[0].words.split()
    filler = [f"w{i}" for i in range(500)]
    yield from [None, "", "!?", "mit license", "MIT\n\n(License)", "licensemit license", "mit licence", "K mit licenſe MIT LICENSE Ä"]
    for shift in range(55, 70):  # phrases and notices across the cut between two blocks
        yield " ".join(filler[:shift] + ["General", "Public", "License."] + filler[:90])
        yield " ".join(filler[:shift] + notice[3:] + filler[:90])
    yield " ".join(reversed(notice))
    yield " ".join(w for i, w in enumerate(notice) if i % 3)
    yield "License MIT license, " * 3000 + "Licensed under CC BY-NC 4.0."
    yield "x" * 300_000 + " apache license"


def test_equals_a_plain_scan(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    rows += [rows[4], (None, "the MIT license", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    wanted = defaultdict(list)
    for i, t, _ in rows:
        wanted[i].append(plain_scan(t))
    got = defaultdict(list)
    for r in scan_licenses(docs).collect():
        got[r.doc_id].append(tuple(r)[1:])
    assert got == wanted
    assert got[4][0][1:6] == (1, 0, 0, "mit", "mit")


def test_word_order_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(docs).count() == 0
    order = licenses.word_order(spark.range(2).selectExpr("'a mit b a' AS text"), ["mit", "a", "zero"])
    assert order == ["zero", "mit", "a"]
