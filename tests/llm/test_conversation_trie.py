import hashlib
import random
from collections import defaultdict

import pytest

from planlake.llm import conversation_trie as trie


def plain_trie(turns, others=()):
    """Every prefix of every conversation, listed with its members."""
    talks = {c: [] for c in others}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for _, _, role, text in sorted(t)) for c, t in talks.items()}
    members = defaultdict(list)
    for c, path in talks.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(map(str, sorted(c for c in convs if talks[c] == path)))
        yield (min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
               sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
               sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest())


def made_up_turns():
    rng = random.Random(3)
    turns = []
    for c in range(300):
        texts = [rng.choice(["hi", "hé", ""]) for _ in range(rng.choice([0, 1, 2, 3, 7]))]
        turns += [(c, i, "user" if i % 2 else None, t) for i, t in enumerate(texts)]
    turns += [(c, i, "user", f"same {i}") for c in range(300, 360) for i in range(5)]
    turns += [(400, None, "user", "first"), (400, 2, "b", "x"), (400, 1, "a", None), (400, 1, "a", None), (None, 1, "a", "lost")]
    turns += [(c, i, "a", "chain") for c in range(500, 508) for i in range(c - 499)]
    return turns


@pytest.mark.parametrize("container", [4, 10_000])
def test_equals_the_listed_prefixes(spark, monkeypatch, container):
    monkeypatch.setattr(trie, "DIGEST_IDS", 7)
    turns = made_up_turns()
    rows = spark.createDataFrame([(*t, b"x") for t in turns], "conv_id long, turn long, role string, text string, node binary")
    others = spark.createDataFrame([(i,) for i in (1000, 1001, 5, None)], "conv_id long")
    got = trie.conversation_trie(rows, others, container).drop("node", "parent").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_trie(turns, (1000, 1001, 5))))


def test_empty_table(spark):
    assert trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
