"""A toxicity score for every document, learnt from the labelled ones.

A logistic regression over hashed words, word pairs and pairs with a gap is trained by
FTRL-proximal on a bounded sample of labelled rows, each class up to the same number; the
intercept is then set back to the classes' shares among all labelled rows.  Its L1 term leaves a
few thousand weights, which travel with the scoring function.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm.hashed_linear import score_texts, train_ftrl, word_features
from planlake.llm.storage import read_table

TRAINING_ROWS = 20_000  # labelled rows of each class that a model learns from at most
HELD_OUT_PART = 5  # one row in so many is kept for measuring


class LinearModel(NamedTuple):
    """The non-zero weights of a hashed linear scorer."""

    indexes: np.ndarray
    values: np.ndarray
    bias: float


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept out of training, by its id alone; rows without an id are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_PART == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> LinearModel:
    """Learn from ``labels(doc_id, toxic)`` outside the held-out part.

    The sample is fixed by a hash of the ids; rows without an id, label or document are not used.
    A class of which only a part is sampled weighs in the scores as if all of it had been.
    Without usable rows the model scores every text near 0.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    sample = None
    for toxic in (0, 1):
        part = usable.where(F.col("toxic") == toxic).orderBy(order, "doc_id").limit(rows_per_class)
        sample = part if sample is None else sample.union(part)
    # At most 2 * rows_per_class ids and labels are broadcast.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(word_features(t)).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"place": batch["place"], "toxic": batch["toxic"], "features": found})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((np.frombuffer(f, np.int32), y) for b in batches for f, y in zip(b["features"], b["toxic"]))
        weights, bias = train_ftrl(rows)
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"indexes": [used.tolist()], "values": [weights[used].tolist()], "bias": [bias]})

    rows = texts.select(F.xxhash64(F.lit("order"), "doc_id").alias("place"), F.col("toxic").cast("double").alias("toxic"), "text")
    rows = rows.mapInPandas(features, "place long, toxic double, features binary")
    rows = rows.repartition(1).sortWithinPartitions("place", "toxic", "features")
    found = rows.mapInPandas(learn, "indexes array<int>, values array<double>, bias double").first()
    if found is None or not found["bias"]:
        return LinearModel(np.zeros(0, np.int32), np.zeros(0), -35.0)
    sizes = usable.agg(*(F.count_if(F.col("toxic") == toxic) for toxic in (0, 1))).first()
    clean, toxic = (min(1.0, rows_per_class / max(size, 1)) for size in sizes)  # the part of each class in the sample
    bias = found["bias"] + math.log(clean / toxic)
    return LinearModel(np.array(found["indexes"], np.int32), np.array(found["values"]), bias)


def toxicity_score(text: Column, model: LinearModel) -> Column:
    """Probability that a text is toxic, from the whole text alone; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts, word_features, *model))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).

    Reads ``doc_id`` and ``text`` of the documents and ignores other columns; repeated rows are
    scored alike.
    """
    model = train_toxicity(docs, labels, rows_per_class)
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels``."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
