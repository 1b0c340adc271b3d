"""A training mix that gives every source its target weight, with DataFrame functions only.

Documents fall by a hash into the blocks of their source, so a block is a random part of it.
Each source's target becomes an exact number of block draws, whole passes first.  A tree
splits all draws among the output shards: at every node the left half gets a multivariate
hypergeometric share of each source's draws, as if the draws had been shuffled and cut.
Every shard then takes its own range of each source's permuted blocks and is shuffled locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlake.llm.storage import read_table, stored

SOURCE_BLOCKS = 1024  # blocks of a source at least; its share is met to about half a block
SHARD_WORDS = 20_000_000  # a shard is meant to hold at most so many
BLOCK_WORDS = 1_000_000  # a source with more words than so many per block gets more blocks


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``(source_no, source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn.  Targets share the size of
    all sources; what would exceed ``max_repeats`` times a source's size goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    sources = sources.withColumn("source_no", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.select("*", weight.alias("weight"), (F.col("source_size") * float(max_repeats)).alias("most"))
    # The sources that reach their limit are the first ones by limit per weight.
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    less = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0.0))
    room = F.sum("source_size").over(everything) - less("most", before)
    full = room / (F.sum("weight").over(everything) - less("weight", before)) >= F.col("most") / F.col("weight")
    sources = sources.withColumn("full", full)
    shared = F.sum("source_size").over(everything) - less(F.when(F.col("full"), F.col("most")), everything)
    level = shared / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight"))
    return sources.select("source_no", "source", "source_size", target.alias("target"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _log_factorial(n: Column) -> Column:
    """Stirling's series for ln n!, moved up by seven to hold for small n."""

    def series(z: Column) -> Column:
        low = z - 1
        for i in range(2, 8):
            low = low * (z - float(i))
        return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z) - F.log(low)

    return _let(n + 8.0, series)


def hypergeometric(population: Column, marked: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` from ``population`` are ``marked``: the inverse distribution at ``uniform``."""

    def bounds(v: Column) -> Column:
        n, k, m = v["n"], v["k"], v["m"]
        mean = F.when(n > 0, m * k / n).otherwise(0.0)
        reach = 10 + 10 * F.sqrt(F.when(n > 1, m * k / n * (1 - k / n) * (n - m) / (n - 1)).otherwise(0.0))
        low, high = F.greatest(F.lit(0.0), m + k - n, F.floor(mean - reach)), F.least(k, m, F.ceil(mean + reach))
        return F.struct(n.alias("n"), k.alias("k"), m.alias("m"), v["u"].alias("u"), low.alias("low"), high.alias("high"))

    def sample(v: Column) -> Column:
        n, k, m, low = v["n"], v["k"], v["m"], v["low"]
        signs = [(k, 1), (low, -1), (k - low, -1), (n - k, 1), (m - low, -1), (n - k - m + low, -1), (n, -1), (m, 1), (n - m, 1)]
        terms = F.transform(F.array(*[F.struct(x.alias("x"), F.lit(float(s)).alias("s")) for x, s in signs]),
                            lambda t: t["s"] * _log_factorial(t["x"]))
        first = F.exp(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t))

        def step(state: Column, x: Column) -> Column:
            following = state["p"] * (k - x) * (m - x) / ((x + 1) * F.greatest(F.lit(1.0), n - k - m + x + 1))
            upto = state["below"] + state["p"]
            return F.struct(following.alias("p"), upto.alias("below"), F.when(v["u"] > upto, x + 1).otherwise(state["x"]).alias("x"))

        start = F.struct(first.alias("p"), F.lit(0.0).alias("below"), low.cast("long").alias("x"))
        steps = F.sequence(low.cast("long"), v["high"].cast("long"))
        return F.least(F.aggregate(steps, start, step, lambda s: s["x"]), v["high"].cast("long"))

    given = zip((population, marked, draws, uniform), "nkmu")
    return _let(_let(F.struct(*[c.cast("double").alias(name) for c, name in given]), bounds), sample)


def _halve(tree: DataFrame, seed: int) -> DataFrame:
    """Split every node's quotas: its left half gets half the draws, rounded down."""
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q["n"])
    start = F.struct(total.alias("population"), F.floor(total / 2).alias("draws"), F.array().cast("array<long>").alias("left"))

    def draw(state: Column, quota: Column) -> Column:
        bits = F.xxhash64(F.lit(seed), "first", "width", quota["source_no"]).bitwiseAND(F.lit((1 << 52) - 1))
        got = hypergeometric(state["population"], quota["n"], state["draws"], bits / float(1 << 52))
        return _let(
            got,
            lambda got: F.struct(
                (state["population"] - quota["n"]).alias("population"),
                (state["draws"] - got).alias("draws"),
                F.array_append(state["left"], got).alias("left"),
            ),
        )

    def half(first: Column, n: Callable[[Column, Column], Column]) -> Column:
        quotas = F.zip_with("quotas", "left", lambda q, left: F.struct(q["source_no"], n(q["n"], left).alias("n")))
        return F.struct(first.alias("first"), (F.col("width") / 2).cast("int").alias("width"), quotas.alias("quotas"))

    tree = tree.select("*", F.aggregate("quotas", start, draw)["left"].alias("left"))
    middle = (F.col("first") + F.col("width") / 2).cast("int")
    return tree.select(F.inline(F.array(half(F.col("first"), lambda n, left: left), half(middle, lambda n, left: n - left))))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split ``quotas(source_no, n)`` exactly among ``shards`` (a power of two): ``(shard, source_no, n)``."""
    root = F.sort_array(F.collect_list(F.struct("source_no", "n"))).alias("quotas")  # one entry per source
    tree = quotas.agg(root).select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "quotas")
    for _ in range(shards.bit_length() - 1):
        tree = _halve(tree, seed)
    return tree.select(F.col("first").alias("shard"), F.inline("quotas"))


def _with_block(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Each row with its source's columns and its block there."""
    joined = docs.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    blocks = F.greatest(F.lit(SOURCE_BLOCKS), F.ceil(F.col("s.source_size") / BLOCK_WORDS))
    block = F.pmod(F.xxhash64(F.lit(seed), F.col("d.doc_id")), blocks)
    return joined.select("d.*", *[F.col(f"s.{c}").alias(f"mix_{c}") for c in ("source_no", "source_size", "target")],
                         block.alias("mix_block"))


def plan_mix(
    docs: DataFrame, weights: Sequence[float], max_repeats: int, shards: int | None, seed: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Document sizes, source targets, and for each source's block the shards that take it.

    Without a number of ``shards`` (a power of two) there are 64, and more for a corpus that needs them.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = stored(source_targets(sizes, weights, max_repeats), "sources")
    if shards is None:
        words = sources.agg(F.sum("source_size")).first()[0] or 0
        shards = max(64, 1 << (words // SHARD_WORDS).bit_length())
    blocks = _with_block(sizes, sources, seed).groupBy("mix_source_no", "mix_block", "mix_source_size", "mix_target")
    blocks = blocks.agg(F.sum("size").alias("words"))
    permuted = Window.partitionBy("mix_source_no").orderBy(
        F.xxhash64(F.lit(seed), F.lit("block"), "mix_source_no", "mix_block"), "mix_block"
    )
    before = F.sum("words").over(permuted) - F.col("words")
    blocks = blocks.select(
        "*",
        F.row_number().over(permuted).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy("mix_source_no")).alias("n_blocks"),
        before.alias("before"),
        F.when(F.col("mix_source_size") > 0, F.floor(F.col("mix_target") / F.col("mix_source_size"))).otherwise(0).alias("passes"),
    )
    rest = F.col("mix_target") - F.col("passes") * F.col("mix_source_size")
    extra = (F.col("before") + F.col("words") / 2 < rest).cast("int")  # to the nearest whole block
    blocks = stored(blocks.withColumn("copies", F.least(F.lit(max_repeats), F.col("passes") + extra)), "blocks")

    quotas = blocks.groupBy("mix_source_no").agg(F.sum("copies").alias("n")).withColumnRenamed("mix_source_no", "source_no")
    by_shard = Window.partitionBy("source_no").orderBy("shard")
    leaves = stored(split_quotas(quotas, shards, seed), "quotas").where("n > 0")
    leaves = leaves.withColumn("upto", F.sum("n").over(by_shard))
    draws = leaves.select(
        F.col("source_no").alias("mix_source_no"), "shard", F.explode(F.sequence(F.col("upto") - F.col("n"), F.col("upto") - 1)).alias("draw")
    )
    taken = blocks.where("copies > 0").select(
        "mix_source_no", "mix_block", "place", "n_blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("turn")
    )
    taken = taken.withColumn("draw", F.col("turn") * F.col("n_blocks") + F.col("place") - 1)
    plan = taken.join(draws, ["mix_source_no", "draw"]).groupBy("mix_source_no", "mix_block")
    return sizes, sources, stored(plan.agg(F.sort_array(F.collect_list("shard")).alias("shards")), "mix-plan")


def mix_shares(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, shards: int | None = None, seed: int = 17
) -> DataFrame:
    """What the mix takes of every document.

    Reads ``doc_id``, ``source`` and ``text`` and ignores other columns.  A null text has no words, a
    null source is a source of its own.  Returns one row per input row: ``doc_id``, ``size`` in words,
    ``source_size``, the source's ``target``, ``taken`` (words, repeats counted) and ``shards``, one
    entry per copy taken.  The same table, weights and seed give the same mix; rows that share a
    doc_id and source are taken equally often.
    """
    sizes, sources, plan = plan_mix(docs, weights, max_repeats, shards, seed)
    rows = _with_block(sizes, sources, seed).join(plan, ["mix_source_no", "mix_block"], "left")
    taken = F.coalesce(F.size("shards"), F.lit(0))
    return rows.select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("size") * F.greatest(taken, F.lit(0))).alias("taken"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, shards: int | None = None, seed: int = 17
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, by shard and shuffled there.

    Null texts have no words, a null source is a source of its own, and rows that share a doc_id and
    source are taken equally often.  All columns stay, whatever their names.
    """
    _, sources, plan = plan_mix(docs, weights, max_repeats, shards, seed)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = _with_block(docs.select("doc_id", "source", whole), sources, seed).join(plan, ["mix_source_no", "mix_block"])
    copies = rows.select("doc", F.posexplode("shards").alias("mix_copy", "mix_shard"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "doc.doc_id", "mix_copy")
    return copies.repartition("mix_shard").sortWithinPartitions("mix_shard", place).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents`` with source weights 1, 2, 3 in turn and at most three repeats."""
    return mix_shares(read_table(spark, folder, "documents"), weights=(1, 2, 3), max_repeats=3)
