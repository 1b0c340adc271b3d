"""Near-duplicate vectors of the same label, found through small-world graphs.

Distinct vectors are dealt to shards, each with its own hierarchical navigable small-world
graph.  The vectors of every shard query the graph of every shard of their label, many queries
in step.  Beams widen until audits against full comparison pass, and for a query whose whole
beam consists of links.  Each link found is checked by its cosine in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm.components import LocalForest, connected_components
from planlake.llm.storage import read_table, stored

SHARD_ROWS = 1 << 14  # distinct vectors that a graph is meant to hold
NEIGHBOURS = 16
BEAM = 48
BATCH = 512  # queries that move through a graph together
AUDIT_QUERIES = 256  # queries of each search that are compared with all vectors; more where few have links
AUDIT_LINKS = 200  # links and near misses that an audit should rest on
AUDIT_MARGIN = 0.02  # how far below the threshold a near miss may lie
AUDIT_RECALL = 0.99


class SmallWorld:
    """A navigable small-world graph over unit vectors, in layers of falling size."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n = len(vectors)
        order = np.random.default_rng(n).permutation(n)
        sizes = [n]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(sizes[-1] // NEIGHBOURS)
        # Nodes of a layer are a prefix of ``order``; the lowest layer has them all.
        self.layers = [np.full((n, NEIGHBOURS * (2 if k == 0 else 1)), -1, np.int32) for k in range(len(sizes))]
        self.entry = order[0]
        done = 1
        while done < n:
            new = order[done : done + min(BATCH, done)]
            places = np.arange(done, done + len(new))
            starts = np.full((len(new), 1), self.entry)
            for k in range(len(sizes) - 1, -1, -1):
                inside = places < sizes[k]
                found, _ = self.search(vectors[new], k, starts, BEAM if inside.any() else 1)
                if inside.any():
                    self._connect(new[inside], found[inside], k)
                starts = found[:, :4]
            done += len(new)

    def search(self, queries: np.ndarray, layer: int, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes met for each query and their similarities; -1 where fewer were met."""
        links, rows = self.layers[layer], np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = True
        ids = np.full((len(queries), max(beam, starts.shape[1])), -1)
        ids[:, : starts.shape[1]] = starts
        seen[rows, starts] = True
        near = np.where(ids < 0, -2.0, np.einsum("bmd,bd->bm", self.vectors[ids], queries))
        fresh = ids >= 0
        while fresh.any():
            # Expand the best four nodes of each beam that were not expanded yet.
            pick = np.argsort(np.where(fresh, -near, 3), axis=1)[:, :4]
            nodes = np.where(fresh[rows, pick], ids[rows, pick], -1)
            fresh[rows, pick] = False
            new = np.where(nodes[:, :, None] < 0, -1, links[nodes]).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new = np.where(seen[rows, new], -1, new)
            seen[rows, new] = True
            similar = np.where(new < 0, -2.0, np.einsum("bmd,bd->bm", self.vectors[new], queries))
            ids, near = np.concatenate((ids, new), 1), np.concatenate((near, similar), 1)
            fresh = np.concatenate((fresh, new >= 0), 1)
            best = np.argsort(-near, axis=1)[:, :beam]
            ids, near, fresh = ids[rows, best], near[rows, best], fresh[rows, best]
        return ids, near

    def _select(self, nodes: np.ndarray, candidates: np.ndarray, width: int) -> np.ndarray:
        """Spread-out neighbours: a candidate nearer to a chosen one than to the node waits for room."""
        near = np.where(candidates < 0, -2.0, np.einsum("bmd,bd->bm", self.vectors[candidates], self.vectors[nodes]))
        order = np.argsort(-near, axis=1)
        rows = np.arange(len(nodes))[:, None]
        candidates, near = candidates[rows, order], near[rows, order]
        v = self.vectors[candidates]
        among = np.einsum("bmd,bkd->bmk", v, v)
        chosen = np.zeros(candidates.shape, bool)
        for j in range(candidates.shape[1]):
            covered = (np.where(chosen, among[:, j], -2.0) > near[:, j : j + 1]).any(axis=1)
            chosen[:, j] = ~covered & (candidates[:, j] >= 0)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :width]
        return candidates[rows, order]

    def _connect(self, new: np.ndarray, found: np.ndarray, layer: int) -> None:
        links = self.layers[layer]
        width = links.shape[1]
        # New nodes also see each other, as if they had come one by one.
        among = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(among, -2)
        peers = new[np.argsort(-among, axis=1)[:, : min(NEIGHBOURS, len(new) - 1)]]
        chosen = self._select(new, np.concatenate((found, peers), 1), width)
        links[new, : chosen.shape[1]] = chosen
        # The chosen nodes link back; a full list is selected anew.
        ends, starts = chosen.ravel(), np.repeat(new, chosen.shape[1])
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        near = np.einsum("nd,nd->n", self.vectors[starts], self.vectors[ends])
        order = np.lexsort((-near, ends))
        starts, ends = starts[order], ends[order]
        nodes, first, counts = np.unique(ends, return_index=True, return_counts=True)
        place = np.arange(len(ends)) - np.repeat(first, counts)
        incoming = np.full((len(nodes), min(int(counts.max(initial=1)), width)), -1)
        kept = place < incoming.shape[1]
        incoming[np.repeat(np.arange(len(nodes)), counts)[kept], place[kept]] = starts[kept]
        old = links[nodes]
        incoming[(incoming[:, :, None] == old[:, None, :]).any(axis=2)] = -1
        links[nodes] = self._select(nodes, np.concatenate((old, incoming), 1), width)

    def query(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Approximate nearest nodes of each query in the lowest layer."""
        starts = np.full((len(queries), 1), self.entry)
        for layer in range(len(self.layers) - 1, 0, -1):
            starts = self.search(queries, layer, starts, 4)[0]
            starts[starts < 0] = self.entry
            starts[:, 1:][starts[:, 1:] == starts[:, :1]] = -1
            starts = starts[:, :1] if (starts[:, 1:] < 0).any() else starts
        return self.search(queries, 0, starts, min(beam, len(self.vectors)))


def _audited_beam(graph: SmallWorld, queries: np.ndarray, low: float) -> int:
    """The beam at which sample queries find what full comparison finds: links, and vectors just below them."""
    size, beam, sample = len(graph.vectors), BEAM, AUDIT_QUERIES
    border = low - AUDIT_MARGIN
    others = lambda near: int(((near >= border) & (near < 1 - 1e-6)).sum())  # a vector always finds itself
    while True:
        audit = queries[:: max(1, len(queries) // sample)]
        expected = sum(others(audit[at : at + BATCH] @ graph.vectors.T) for at in range(0, len(audit), BATCH))
        if expected >= AUDIT_LINKS or len(audit) == len(queries):
            break
        sample *= 4
    # A query with more of them than its beam holds is compared in full later on.
    while beam < size:
        got = 0
        for at in range(0, len(audit), BATCH):
            near = graph.query(audit[at : at + BATCH], beam)[1]
            full = (near >= low).all(axis=1)
            got += others(near[~full])
            if full.any():
                got += others(audit[at : at + BATCH][full] @ graph.vectors.T)
        if got >= AUDIT_RECALL * expected:
            break
        beam *= 2
    return beam


def find_links(graph: SmallWorld, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``(query, node)`` pairs whose similarity reaches ``threshold``, up to rounding."""
    low = threshold - 1e-5
    beam = _audited_beam(graph, queries, low)
    rows, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(queries), BATCH):
        part = np.arange(at, min(at + BATCH, len(queries)))
        ids, near = graph.query(queries[part], beam)
        linked = near >= low
        full = linked.all(axis=1)  # there may be more links than the beam holds
        q, c = np.nonzero(linked & ~full[:, None])
        rows.append(part[q])
        nodes.append(ids[q, c])
        if full.any():
            q, c = np.nonzero(queries[part[full]] @ graph.vectors.T >= low)
            rows.append(part[full][q])
            nodes.append(c)
    return np.concatenate(rows), np.concatenate(nodes)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(rows: pa.Table) -> pa.Table:
    """The graph of one shard with its vectors, as one row."""
    rows = rows.sort_by("row")
    vectors = _unit(np.array(rows["embedding"].to_pylist(), np.float64))
    graph = SmallWorld(vectors.astype(np.float32))
    data = pickle.dumps((rows["row"].to_numpy(), rows["copies"].to_numpy(), vectors, graph), protocol=5)
    names = ["label", "width", "shard", "shards"]
    return pa.table({**{n: rows[n].slice(0, 1) for n in names}, "data": pa.array([data], pa.binary())})


def _compare(threshold: float):
    def compare(shards: pa.Table) -> pa.Table:
        """Links between two shards, or within one: counts for each vector and links that join parts."""
        parts = [pickle.loads(d.as_py()) for d in shards.sort_by("shard")["data"]]
        (ids_a, copies_a, a, _), (ids_b, copies_b, b, graph) = parts[0], parts[-1]
        q, c = find_links(graph, a.astype(np.float32), threshold)
        sure = np.einsum("nd,nd->n", a[q], b[c]) >= threshold
        if same := len(parts) == 1:
            sure &= q != c
        q, c = q[sure], c[sure]
        if same:  # a link that only one of its ends found counts for both
            q, c = np.unique(np.stack((np.minimum(q, c), np.maximum(q, c))), axis=1)
        counts = np.zeros(len(ids_a) + len(ids_b), np.int64)
        offset = 0 if same else len(ids_a)
        np.add.at(counts, q, copies_b[c])
        np.add.at(counts, c + offset, copies_a[q])
        ids = np.concatenate((ids_a, ids_b))
        used = LocalForest(len(ids)).add(q, c + offset)
        linked = np.flatnonzero(counts)
        return pa.table(
            {
                "a": pa.array(np.concatenate((ids[linked], ids_a[q[used]]))),
                "b": pa.array([None] * len(linked) + ids_b[c[used]].tolist(), pa.int64()),
                "links": pa.array(np.concatenate((counts[linked], np.zeros(len(used), np.int64)))),
            }
        )

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold`` and group them.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Vectors without a label,
    null, empty, zero, or with a null or non-finite component link with nothing, nor do vectors of
    different length.  Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the
    smallest vec_id that links reach) and ``kept``; repeated rows are linked like any copies.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & sound & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, numbers).alias("embedding"))
    distinct = rows.where("embedding IS NOT NULL").groupBy("label", "embedding")
    distinct = distinct.agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(
        distinct.select("*", F.size("embedding").alias("width"), F.monotonically_increasing_id().alias("row")), "distinct-vectors"
    )
    shards = distinct.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(shards, ["label", "width"]).withColumn("shard", F.pmod("row", "shards"))
    label = vectors.schema["label"].dataType.simpleString()
    graphs = dealt.groupBy("label", "width", "shard").applyInArrow(
        _build, f"label {label}, width int, shard long, shards long, data binary"
    )
    graphs = stored(graphs, "graphs")
    pairs = graphs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("other"))
    pairs = pairs.withColumns({"low": F.least("shard", "other"), "high": F.greatest("shard", "other")})
    found = pairs.groupBy("label", "width", "low", "high").applyInArrow(_compare(threshold), "a long, b long, links long")
    found = stored(found, "vector-links")
    parts = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "row")
    counts = found.groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links"))
    members = distinct.join(parts, "row", "left").join(counts, "row", "left")
    members = members.withColumn("component", F.coalesce("component", "row"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    members = stored(members.join(smallest, "component").select("label", "embedding", n_links.alias("n_links"), "component_id"),
                     "vector-groups")
    return rows.join(members, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``embeddings``: cosine of at least 0.98 within a label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)
