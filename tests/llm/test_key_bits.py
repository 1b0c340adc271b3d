from planlake.llm.exact_dedup import drop_exact_duplicates
from planlake.llm.key_bits import split_by_keys
from planlake.llm.simhash import drop_near_duplicates


def test_every_wanted_row_and_few_others_are_found(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) AS `id`", "id AS word", "id AS bits")
    wanted = spark.range(0, 20_000, 4).union(spark.sql("SELECT CAST(NULL AS long)"))
    may, none = (part.collect() for part in split_by_keys(rows, wanted, "id"))
    assert sorted(r.word for r in may + none) == list(range(20_000))
    assert {r.word for r in may} >= {7, *range(0, 20_000, 4)}
    assert len(may) < 5_100


def test_no_wanted_key(spark):
    may, none = split_by_keys(spark.range(5), spark.range(0), "id")
    assert (may.count(), none.count()) == (0, 5)


def test_documents_that_stay_are_not_shuffled(spark):
    texts = [f"text number {i} of its own kind {i * i}" for i in range(2000)] + ["a copy"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for drop in (drop_exact_duplicates, drop_near_duplicates):
            ids = [r.doc_id for r in drop(docs).collect()]
            # A shuffle would leave them in the order of a hash.
            moved = sum(a > b for a, b in zip(ids, ids[1:]))
            assert len(ids) > 1900 and moved < 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
