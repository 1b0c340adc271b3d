import numpy as np
import pytest

from planlake.llm import vector_links
from planlake.llm.vector_links import SmallWorld, find_links, near_duplicate_vectors


def clusters(rng, n, d=32, spread=0.02):
    centres = rng.normal(size=(n // 6 + 1, d))
    return (centres[rng.integers(0, len(centres), n)] + spread * rng.normal(size=(n, d))).astype(np.float32)


def brute_force(rows, threshold=0.98):
    n = len(rows)
    links, parent = [0] * n, list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i):
            (_, a, la), (_, b, lb) = rows[i], rows[j]
            if la is None or la != lb or not a or not b or len(a) != len(b) or None in a or None in b:
                continue
            a, b = np.array(a, float), np.array(b, float)
            if not (np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any()):
                continue
            if a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    smallest = {}
    for i in range(n):
        smallest[root(i)] = min(rows[i][0], smallest.get(root(i), rows[i][0]))
    return {rows[i][0]: (links[i], smallest[root(i)]) for i in range(n)}


@pytest.mark.parametrize("shard_rows", [60, 1 << 14])
def test_groups_match_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_links, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(clusters(rng, 400))]
    rows += [(1000 + i, rows[0][1], 0) for i in range(50)] + [(2000, [2 * x for x in rows[0][1]], 0)]
    rows += [(3000, None, 0), (3001, [], 0), (3002, [0.0] * 32, 0), (3003, [float("nan")] * 32, 0), (3004, [None] * 32, 0)]
    rows += [(3005, rows[0][1], None), (3006, rows[0][1][:5], 0), (3007, [float("inf")] + [1.0] * 31, 0)]
    got = near_duplicate_vectors(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, row int"))
    expected = brute_force(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == expected


def test_recall_on_a_large_shard():
    rng = np.random.default_rng(5)
    vectors = vector_links._unit(clusters(rng, 6000, 64, 0.08).astype(float)).astype(np.float32)
    truth = vectors @ vectors.T >= 0.98
    q, c = find_links(SmallWorld(vectors), vectors, 0.98)
    assert truth[q, c].mean() > 0.999 and len(q) >= 0.98 * truth.sum()


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
