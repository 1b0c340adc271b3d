import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from planlake.llm.mixing import hypergeometric, mix_documents, mix_shares, split_quotas


def plain_targets(sizes, weights, most):
    """Share out by weight; fix what exceeds its limit and share out the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        targets = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if targets[s] > most * sizes[s]]
        if not over:
            return targets | fixed
        fixed |= {s: most * sizes[s] for s in over}


def rows_of(n=3000):
    rows = [(i, f"s{i % 7}" if i % 3 else "hot", "w " * (i * 7919 % 90)) for i in range(n)]
    rows += [(n, None, "a\tb\x0bc d"), (n + 1, None, None), (n + 2, "", ""), (n + 3, "z", "one " * 20_000), (n + 4, "Ä", " x\xa0y ")]
    return rows + [rows[5]]


def test_shares(spark):
    rows = rows_of()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, size string")
    got = mix_shares(docs, shards=8).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    source = {i: s for i, s, _ in rows}
    sizes, taken, largest = Counter(), Counter(), Counter()
    for i, s, _ in rows:
        sizes[s] += size[i]
        largest[s] = max(largest[s], size[i])
    targets = plain_targets(sizes, (1, 2, 3), 3)
    assert sorted(r.doc_id for r in got) == sorted(i for i, _, _ in rows)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size, r.taken) == (size[r.doc_id], sizes[s], r.size * len(r.shards))
        assert r.target == pytest.approx(targets[s]) and len(r.shards) <= 3
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 0.002 * targets[s] + 2 * largest[s]
    again = mix_shares(docs.repartition(3), shards=8).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mix_holds_each_document_as_often_as_taken(spark):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows_of(600)][:-1], "doc_id long, source string, text string, shards int, `mix.block` int")
    taken = {r.doc_id: len(r.shards) for r in mix_shares(docs, shards=4).collect()}
    mixed = mix_documents(docs, shards=4)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in taken.items() if n})


def test_quotas_are_exact(spark):
    quotas = {0: 1000, 1: 1, 2: 0, 3: 37}
    leaves = split_quotas(spark.createDataFrame(list(quotas.items()), "source_no int, n long"), 8, seed=1).collect()
    by_source, by_shard = defaultdict(int), defaultdict(int)
    for shard, source, n in leaves:
        assert n >= 0
        by_source[source] += n
        by_shard[shard] += n
    assert by_source == quotas
    assert set(by_shard.values()) <= {129, 130}


def test_hypergeometric_distribution(spark):
    args = [F.lit(x).cast("long") for x in (20, 7, 10)]
    draws = spark.range(4000).select(hypergeometric(*args, (F.col("id") + 0.5) / 4000).alias("x")).groupBy("x").count().collect()
    from math import comb

    for x, n in draws:
        assert abs(n / 4000 - comb(7, x) * comb(13, 10 - x) / comb(20, 10)) < 0.001


def test_empty_table(spark):
    assert mix_shares(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
