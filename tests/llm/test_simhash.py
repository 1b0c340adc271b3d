import random

import numpy as np
import xxhash

from planlake.llm.simhash import drop_near_duplicates, fingerprint_links, fingerprint_text, simhash_near_duplicates


def plain_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, max_bits):
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(values))]


def test_fingerprint_matches_plain_version():
    rng = random.Random(1)
    words = ["Ab", "straße", "ÄÖ", "x", "yy z", "the", " ", "9"]
    texts = [None, "", " \t\n", "one", "a b c", "a b c d"]
    texts += ["".join(rng.choice(words) + rng.choice(" \n\t") for _ in range(n)) for n in (3, 4, 5, 40, 300)]
    for text in texts:
        assert fingerprint_text(text and text.encode(), 4) == plain_fingerprint(text, 4)


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    base = " ".join(f"w{rng.randrange(500)}" for _ in range(300))
    texts = [None, "", "   ", "hello", "Hello", "w " * 50_000]
    for _ in range(60):  # near copies of one text
        words = base.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{rng.randrange(900)}" for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, "hello", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = simhash_near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = [plain_fingerprint(t, 4) for t in texts]
    expected = groups_of(prints, 4)
    assert len(set(expected)) < len(texts) - 40
    for r in got:
        assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], expected[r.doc_id])


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(3)
    values = {0, 2**64 - 1}
    for _ in range(25):
        v = rng.getrandbits(64)
        for _ in range(20):  # chains and clusters at 0 to 5 bits
            values.add(v)
            for _ in range(rng.randrange(1, 6)):
                v ^= 1 << rng.randrange(64)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4).collect()
    at = {v: i for i, v in enumerate(signed)}
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        assert (values[at[a]] ^ values[at[b]]).bit_count() <= 4
        parent[max(root(at[a]), root(at[b]))] = min(root(at[a]), root(at[b]))
    assert [root(i) for i in range(len(values))] == groups_of(values, 4)


def test_empty_table(spark):
    assert simhash_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_smallest_id_of_each_group_stays(spark):
    rows = [(4, "one two three", 1), (2, "One two  three", 2), (7, "", 3), (6, None, 4), (9, "other words here", 5), (None, "x", 6)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, gone int"))
    assert kept.columns == ["doc_id", "text", "gone"]
    assert {r.gone for r in kept.collect()} == {2, 4, 5, 6}


def test_no_text_goes_with_the_near_copy_that_shares_its_id(spark):
    rows = [(1, "one two", 0), (2, "One two", 0), (2, "other words here now", 0), (None, "no id at all", 0), (None, "no id at all", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["no id at all", "one two", "other words here now"]
