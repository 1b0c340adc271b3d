import math
import random
from collections import Counter

import pytest

from planlake.llm import ngram_scores
from planlake.llm.ngram_scores import score_ngrams


@pytest.mark.parametrize("block_bytes, order", [(500, 2), (1 << 23, 2), (500, 3), (1 << 23, 4)])
def test_scores_match_plain_version(spark, monkeypatch, block_bytes, order):
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", block_bytes)
    rng = random.Random(9)
    texts = [None, "", " \n", "one", "The the THE", "x " * 30_000]
    texts += [" ".join(rng.choice(["a", "b", "Ä", "the", f"w{rng.randrange(60)}"]) for _ in range(rng.randrange(50))) for _ in range(200)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(9, texts[9], 1), (None, "a b", 1)]
    grams = Counter()
    for _, t, _ in rows:
        w = (t or "").lower().split()
        grams.update(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(n for gram, n in grams.items() if len(gram) == 1)

    def probability(gram):
        if len(gram) == 1:
            return grams[gram] / total
        return grams[gram] / grams[gram[:-1]] if grams[gram] >= 2 else 0.4 * probability(gram[1:])

    def log_prob(text):
        w = (text or "").lower().split()
        result = sum(math.log(probability(tuple(w[max(0, i - order + 1) : i + 1]))) for i in range(len(w)))
        return len(w), result

    got = score_ngrams(spark.createDataFrame(rows, "doc_id long, text string, block int"), order).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    for r in got:
        n, expected = log_prob("a b" if r.doc_id is None else texts[r.doc_id])
        assert r.n_words == n and r.log_prob == pytest.approx(expected, rel=1e-6, abs=1e-6)
        assert r.score == (pytest.approx(expected / n, rel=1e-6, abs=1e-9) if n else None)


def test_empty_table(spark):
    assert score_ngrams(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_pairs_in_a_new_order_score_lower(spark):
    rows = [(i, t) for i, t in enumerate(["a b c", "d b e"] * 50 + ["a b e"])]
    scores = {r.doc_id: r.score for r in score_ngrams(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[100] < scores[0] - 0.2
