import hashlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from planlake.llm import exact_dedup
from planlake.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode


@pytest.mark.parametrize("top", [10, 2**20, 2**64 - 1])
@pytest.mark.parametrize("n", [1, 2, 1000])
def test_golomb_round_trip(top, n):
    rng = np.random.default_rng(n)
    values = np.unique(np.append(rng.integers(0, top, n, np.uint64, endpoint=True), np.uint64(top)))
    assert np.array_equal(golomb_decode(len(values), *golomb_encode(values)), values)
    assert golomb_decode(1, *golomb_encode(np.zeros(1, np.uint64))).tolist() == [0]


@pytest.mark.parametrize("owner_rows", [5, 1 << 20])
def test_groups_with_odd_rows(spark, monkeypatch, owner_rows):
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", owner_rows)
    monkeypatch.setattr(exact_dedup, "BLOCK_BITS", 4)
    rows = [(1, "a"), (2, "a"), (3, "a "), (4, None), (5, ""), (6, "b" * 200_000), (7, "b" * 200_000), (8, "A")]
    rows += [(9, "same row"), (9, "same row"), (None, "no id"), (10, "no id"), (None, "alone")]
    rows += [(i, f"text {i % 70}") for i in range(100, 200)] + [(i, "hot") for i in range(200, 260)]
    docs = spark.createDataFrame([(i, t, True) for i, t in rows], "doc_id long, text string, kept boolean").repartition(5)
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    kept = defaultdict(int)
    for r in got:
        text = next(t or "" for i, t in rows if i == r.doc_id and hashlib.sha256((t or "").encode()).hexdigest() == r.text_sha256)
        ids = [i for i in groups[text] if i is not None]
        assert (r.keep_id, r.group_size) == (max(ids, default=None), len(groups[text]))
        kept[text] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1}


def test_matches_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf01}/documents.parquet'")
    expected = sorted(con.execute(exact_dedup.EQUAL_TEXT_GROUPS_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.equal_text_groups(spark, sf01).collect())) == expected


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a", 5), (2, "a", 6), (3, "b", 7), (3, "b", 7), (3, "c", 8), (4, None, 9), (None, "d", 1), (None, "d", 1), (5, "c", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, f int")
    kept = sorted(map(str, exact_dedup.drop_exact_duplicates(docs).collect()))
    expected = [(2, "a", 6), (3, "b", 7), (5, "c", 2), (4, None, 9), (None, "d", 1)]
    assert kept == sorted(map(str, spark.createDataFrame(expected, docs.schema).collect()))
