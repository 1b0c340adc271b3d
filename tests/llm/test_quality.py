import random

import numpy as np

from planlake.llm.quality import document_quality, fit_labellers, score_quality


def made_up_texts(n=1200):
    """Sentences of invented words; one in six is spoilt by symbols, capitals, repeats or table bars."""
    rng = random.Random(11)
    texts = []
    for i in range(n):
        words = ["".join(rng.choice(["lo", "ra", "ten", "mi", "su"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(40, 200))]
        fault = rng.randrange(4) if i % 6 == 0 else None
        if fault == 0:
            words = [w + "%%%" for w in words]
        elif fault == 1:
            words = [w.upper() + "!!" for w in words]
        elif fault == 2:
            words = [w for w in words for _ in range(12)]
        elif fault == 3:
            words = [w for x in words for w in (x, "|")]
        texts.append((i, " ".join(words), fault is not None))
    return texts


def test_faulty_texts_are_found(spark):
    rows = made_up_texts()
    odd = [(5001, None), (5002, ""), (5003, " \n "), (5004, "loraten misu " * 50_000), (None, rows[1][1])]
    docs = [(i, t, 1.0) for i, t, _ in rows] + [(i, t, 1.0) for i, t in odd]
    docs.append(docs[3])
    got = score_quality(spark.createDataFrame(docs, "doc_id long, text string, score double")).collect()
    assert len(got) == len(docs)
    poor = {i: p for i, _, p in rows} | {5001: True, 5002: True, 5003: True, None: False}
    wrong = [r.doc_id for r in got if r.doc_id != 5004 and r.kept == poor[r.doc_id]]
    assert len(wrong) <= 12 and not {5001, 5002, 5003} & {*wrong}
    assert all(0 <= r.score <= 1 and r.kept == (r.score >= 0.5) for r in got)


def test_labellers_rates_are_recovered():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.2
    alarm = rng.random((20_000, 3)) < np.where(truth[:, None], [0.9, 0.7, 0.5], 0.003)
    patterns, where, counts = np.unique(np.where(alarm, 1, 2) @ 3 ** np.arange(3), return_inverse=True, return_counts=True)
    poor = fit_labellers(patterns, counts, 3)[where]
    assert abs(poor.mean() - truth.mean()) < 0.02 and ((poor > 0.5) == truth).mean() > 0.98


def test_held_against_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").select("quality", "kept").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.99
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.1


def test_empty_table(spark):
    assert score_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
