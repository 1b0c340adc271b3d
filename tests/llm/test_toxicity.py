import random
import zlib

from planlake.llm.toxicity import document_toxicity, score_documents


def made_up_rows(n=3000):
    """Texts of invented words; the toxic ones hold some of five marked words."""
    rng = random.Random(3)
    common = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(n):
        words = [rng.choice(common) for _ in range(rng.randrange(5, 80))]
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * 3):
            words.insert(rng.randrange(len(words)), f"bad{rng.randrange(5)}")
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_rows_are_told_apart(spark):
    rows = made_up_rows()
    docs = [(i, t, 0.0) for i, t, _ in rows] + [(9001, None, 0.0), (9002, "", 0.0), (9003, "word1 " * 90_000 + "bad1 bad2 bad3", 0.0)]
    docs = spark.createDataFrame([*docs, docs[7], (None, "word1", 0.0)], "doc_id long, text string, score double")
    labels = [(i, y) for i, _, y in rows] + [(None, 1), (5, None), (77_777, 1)]
    got = score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(got) == len(rows) + 5
    toxic = {i: y for i, _, y in rows} | {9001: 0, 9002: 0, 9003: 1, None: 0}
    wrong = 0
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        wrong += (r.held_out or r.doc_id is None or r.doc_id > 9000) and r.predicted != toxic[r.doc_id]
    assert wrong <= 6


def test_held_out_labels_change_nothing(spark):
    rows = made_up_rows(400)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    flipped = [(i, 1 - y if zlib.crc32(str(i).encode()) % 5 == 0 else y) for i, _, y in rows]
    one, other = (
        sorted(map(tuple, score_documents(docs, spark.createDataFrame(x, "doc_id long, toxic int")).collect()))
        for x in ([(i, y) for i, _, y in rows], flipped)
    )
    assert one == other


def test_scores_keep_the_share_of_toxic_labels(spark):
    """Made-up texts that tell nothing about their labels score near the toxic share, however many are sampled."""
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, f"word{rng.randrange(50)}") for i in range(4000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(rng.random() < 0.1)) for i in range(4000)], "doc_id long, toxic int")
    for rows_per_class in (20_000, 1000, 200):
        scores = [r.score for r in score_documents(docs, labels, rows_per_class).collect()]
        assert 0.05 < sum(scores) / len(scores) < 0.17


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_documents(docs, labels).collect()] == [0]
    assert score_documents(docs.limit(0), labels).count() == 0


def test_accuracy_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    caught = [r.predicted for r in rows if r.toxic]
    false = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) > 0.8 * len(caught) and sum(false) < 0.01 * len(false)
