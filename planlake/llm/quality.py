"""A quality score for every document, without hand-made labels.

Heuristic labellers vote "poor" or "fine" on a text or abstain.  Expectation-maximisation over the
counts of all vote patterns estimates how often each labeller is right and how common poor texts
are.  The resulting probabilities are the labels from which a hashed linear scorer learns.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm.hashed_linear import FEATURE_BITS, KnownHashes, score_texts, train_ftrl
from planlake.llm.storage import read_table, stored
from planlake.llm.toxicity import LinearModel

FALSE_ALARMS = 0.005  # part of fine texts that a labeller may call poor
TRAINING_ROWS = 20_000  # texts that the scorer learns from at most
ABSTAIN, POOR, FINE = 0, 1, 2
PLAIN = np.zeros(256, bool)  # letters, digits, white space, other alphabets and sentence marks
PLAIN[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t\r\n.,;:'\"-()?", *range(128, 256)]] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True


def _vote(value: float, fine: float, poor: float) -> int:
    """Fine up to one bound, poor from another on, no vote between them."""
    return FINE if value <= fine else POOR if value >= poor else ABSTAIN


def votes(text: str) -> list[int]:
    """The labellers' votes on a text.

    Symbols, repeated words and how far the text can be compressed speak for or against it; capitals,
    repeated lines and table or endless words only against it, as most poor texts lack them too.
    """
    words = text.split()
    if not words:
        return [POOR] * 6
    raw = text.encode("utf-8", "replace")
    data = np.frombuffer(raw, np.uint8)
    lines = [line for line in text.split("\n") if line.strip()]
    repeats = sum(map(eq, words, words[1:])) / len(words)
    squeezed = len(zlib.compress(raw, 1)) / len(raw)
    odd_words = (text.count("|") + sum(len(w) > 40 for w in words)) / len(words)
    return [
        _vote(1 - PLAIN[data].mean(), 0.01, 0.04),
        POOR if UPPER[data].mean() >= 0.3 else ABSTAIN,
        _vote(repeats, 0.05, 0.2),
        POOR if len(lines) > 2 and len(set(lines)) <= 0.7 * len(lines) else ABSTAIN,
        _vote(-squeezed, -0.3, -0.2),
        POOR if odd_words >= 0.1 else ABSTAIN,
    ]


def pattern_of(text: str) -> int:
    """All votes on a text as one number in base three."""
    return sum(v * 3**i for i, v in enumerate(votes(text)))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, n_votes: int, rounds: int = 100) -> np.ndarray:
    """Probability of "poor" for each vote pattern, by expectation-maximisation.

    Starts by taking each "poor" vote for right, since a text has one fault as a rule; every labeller gets its own rate of "poor" and "fine" votes
    for poor and for fine texts, with one more text for each vote so that no rate is zero.  Labellers
    are built to spare fine texts; the bound on their false alarms keeps a common fault from passing for fine.
    """
    given = patterns[:, None] // 3 ** np.arange(n_votes) % 3
    poor = np.where((given == POOR).any(axis=1), 0.9, 0.1)
    for _ in range(rounds):
        logs = []
        for part in (poor, 1 - poor):  # poor texts, then fine ones
            weight = part * counts
            log = np.full(len(patterns), np.log(weight.sum() + 1))
            for j in range(n_votes):
                rates = np.bincount(given[:, j], weight, minlength=3) + 1
                rates = rates / rates.sum()
                if part is not poor:
                    rates[POOR] = min(rates[POOR], FALSE_ALARMS)
                log += np.log(rates)[given[:, j]]
            logs.append(log)
        poor = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return poor


class KnownShapes(KnownHashes):
    """Hash of a word's shape: runs of capitals, small letters and digits, and its other characters."""

    def __missing__(self, word: str) -> int:
        shape = re.sub(r"(.)\1+", r"\1\1", re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "0", word)))
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = zlib.crc32(shape.encode("utf-8", "surrogatepass")) + 1
        return value


_SHAPES = KnownShapes()


def shape_features(text: str) -> np.ndarray:
    """Hashed word shapes with how common they are in the text, pairs of shapes, and repeated words."""
    words = text.split()
    shapes = np.fromiter(map(_SHAPES.__getitem__, words), np.int64, len(words))
    again = np.fromiter(map(eq, words, words[1:]), bool, max(0, len(words) - 1))
    pairs = shapes[:-1] * 1_000_003 + shapes[1:] * 31 + again
    values, counts = np.unique(np.concatenate((shapes, pairs)), return_counts=True)
    share = np.ceil(np.log2(counts / max(1, len(words)))).astype(np.int64)
    common = share > -6
    hashed = (values[common] * 64 + share[common]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.append((hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.int32(min(len(words), 1)))


def train_quality(docs: DataFrame, rows: int = TRAINING_ROWS) -> LinearModel:
    """Fit the labellers on all texts and the scorer on at most ``rows`` of them, chosen by a hash."""

    @F.pandas_udf("int")
    def pattern(texts: pd.Series) -> pd.Series:
        return pd.Series([pattern_of(t) for t in texts], dtype="int32")

    voted = docs.select("doc_id", pattern(F.coalesce("text", F.lit(""))).alias("pattern"))
    voted = stored(voted.withColumn("place", F.xxhash64("doc_id")), "votes")
    found = np.array(voted.groupBy("pattern").count().collect(), np.int64).reshape(-1, 2)  # at most 3**6 rows
    poor = dict(zip(found[:, 0].tolist(), fit_labellers(found[:, 0], found[:, 1], 6).tolist()))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = [np.unique(shape_features(t)).tobytes() for t in b["text"]]
            yield pd.DataFrame({"place": b["place"], "poor": b["pattern"].map(poor).astype(float), "features": made})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, bias = train_ftrl(((np.frombuffer(f, np.int32), y) for b in batches for f, y in zip(b["features"], b["poor"])), l1=1.0)
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"indexes": [used.tolist()], "values": [weights[used].tolist()], "bias": [bias]})

    # At most ``rows`` ids are broadcast.
    sample = F.broadcast(voted.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy("place", "doc_id").limit(rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id").drop("doc_id")
    learnt = texts.mapInPandas(features, "place long, poor double, features binary").repartition(1)
    learnt = learnt.sortWithinPartitions("place", "features").mapInPandas(learn, "indexes array<int>, values array<double>, bias double")
    model = learnt.first()
    if model is None:
        return LinearModel(np.zeros(0, np.int32), np.zeros(0), 0.0)
    return LinearModel(np.array(model["indexes"], np.int32), np.array(model["values"]), model["bias"])


def score_quality(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (probability that the text is fine) and ``kept`` (0.5 or more).

    Reads ``doc_id`` and ``text`` and ignores other columns.  Texts without words, also null ones, have
    score 0.  One row per input row.
    """
    model = train_quality(docs, rows)

    @F.pandas_udf("double")
    def fine(texts: pd.Series) -> pd.Series:
        wordless = np.fromiter((not t or t.isspace() for t in texts), bool, len(texts))
        return pd.Series(np.where(wordless, 0.0, 1 - score_texts(texts, shape_features, *model)))

    scored = docs.select("doc_id", fine(F.coalesce("text", F.lit(""))).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``."""
    return score_quality(read_table(spark, folder, "documents"))
