"""Licence notices in texts, found by an exact set-similarity join with DataFrame functions only.

Texts are read in blocks of words that overlap by the longest template, so that every passage as
long as a template lies whole in one block.  A block matches a template if it holds at least a
given share of the template's distinct words.  Words are ordered by how often the corpus uses them,
rarest first: a block that reaches the share must hold one of the template's first words (prefix
filter), enough template words at all (length filter), and enough of them behind the first one they
have in common (positional filter).  What passes is compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm.storage import read_table, stored

WORD = r"[0-9a-z\x{80}-\x{10FFFF}]"  # a character of a lower-cased word
OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"  # any other one
BLOCK_WORDS = 64  # words from one block's start to the next one's


class Template(NamedTuple):
    """Words to look for: a phrase must stand word for word, a notice may differ a little."""

    label: str
    words: str
    share: float = 0.8
    phrase: bool = False


# Phrases that name a licence.
PHRASES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)
# Opening sentences of common licences' notices, lower-cased and without punctuation.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files to deal in the software without restriction"),
    Template("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance "
                       "with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD}+"), F.lit(0))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def word_order(texts: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """``vocabulary`` by how often the lower-cased column ``text`` uses each word, rarest first."""
    known = F.broadcast(texts.sparkSession.range(1).select(F.explode(_strings(vocabulary)).alias("word")))
    counts = texts.select(F.explode(_words(F.col("text"))).alias("word")).join(known, "word").groupBy("word").count()
    found = dict(counts.collect())  # at most one row per template word
    return sorted(vocabulary, key=lambda w: (found.get(w, 0), w))


def _by_rarity(template: Template, order: list[str]) -> tuple[list[str], int, list[str]]:
    """The template's distinct words, rarest first, how many of them a match must hold, and the prefix."""
    words = sorted(set(template.words.split()), key=order.index)
    needed = math.ceil(template.share * len(words) - 1e-9)
    return words, needed, words[: len(words) - needed + 1]


def _index(spark: SparkSession, templates: Sequence[Template], order: list[str]) -> DataFrame:
    """One row per template and word of its prefix, with the word's place in the template."""
    entries = []
    for t in templates:
        words, needed, prefix = _by_rarity(t, order)
        entry = F.struct(
            F.lit(t.label).alias("label"),
            F.lit(needed).alias("needed"),
            _strings(words).alias("template_words"),
            _strings(t.words.split() if t.phrase else []).alias("phrase"),
        )
        entries += [F.struct(F.lit(w).alias("word"), F.lit(i).alias("place"), entry.alias("t")) for i, w in enumerate(prefix)]
    return spark.range(1).select(F.inline(F.array(*entries))).select("word", "place", "t.*")


def matching_blocks(blocks: DataFrame, templates: Sequence[Template], order: list[str]) -> DataFrame:
    """Every pair of a block and a template it holds the wanted share of.

    ``blocks`` has ``row``, ``start`` and the block's ``words``.  Adds the template's ``label``,
    ``phrase`` and ``held``, the share of its words that the block has.
    """
    common = blocks.withColumn("common", F.array_intersect(_strings(order), "words"))  # distinct, rarest first
    tokens = common.select("*", F.posexplode("common").alias("block_place", "word"))
    pairs = tokens.join(F.broadcast(_index(blocks.sparkSession, templates, order)), "word")
    left = F.least(F.array_size("template_words") - F.col("place"), F.array_size("common") - F.col("block_place"))
    pairs = pairs.where(F.array_size("common") >= F.col("needed")).where(left >= F.col("needed"))
    pairs = pairs.withColumn("shared", F.array_intersect("template_words", "common"))
    pairs = pairs.where((F.array_size("shared") >= F.col("needed")) & (F.col("shared")[0] == F.col("word")))  # each pair once
    return pairs.select("row", "start", "words", "label", "phrase", (F.array_size("shared") / F.array_size("template_words")).alias("held"))


def scan_licenses(
    docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES
) -> DataFrame:
    """Licence phrases and notices of every text.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Texts are lower-cased, words are runs of
    digits, letters and non-ASCII characters; a null text is empty.  Returns one row per input row,
    repeated rows and null ids included: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase
    stands word for word), ``first_word`` and ``last_word`` (the first and last such place, words
    counted from 0; null without one), ``base_labels`` and ``labels`` (of phrases, and of phrases and
    notices; distinct, sorted, joined by commas) and ``score``, the largest share of a template found
    in one block of the text (0 without a match).
    """
    templates = [*phrases, *notices]
    overlap = max(len(t.words.split()) for t in templates) - 1
    word = f"(?:{WORD}++{OTHER}*+)"
    block = f"(?=({word}{{1,{BLOCK_WORDS + overlap}}}+)){word}{{1,{BLOCK_WORDS}}}+"
    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    order = word_order(texts, sorted({w for t in templates for w in t.words.split()}))
    prefixes = _strings(sorted({w for t in templates for w in _by_rarity(t, order)[2]}))
    # Most texts hold no template's first words at all; only the others are cut into blocks.
    texts = texts.withColumn("words", _words(F.col("text")))
    blocks = F.transform(
        F.regexp_extract_all("text", F.lit(block), F.lit(1)),
        lambda b, i: F.struct((i * BLOCK_WORDS).cast("long").alias("start"), _words(b).alias("words")),
    )
    rows = stored(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.array_size("words").cast("long").alias("n_words"),
            F.when(
                F.arrays_overlap("words", prefixes), F.filter(blocks, lambda b: F.arrays_overlap(b["words"], prefixes))
            ).alias("blocks"),
        ),
        "license-blocks",
    )
    found = matching_blocks(rows.select("row", F.inline("blocks")), templates, order)
    length = F.array_size("phrase")
    places = F.filter(
        F.sequence(F.lit(0), F.least(F.lit(BLOCK_WORDS), F.array_size("words")) - 1),
        lambda i: F.slice("words", i + 1, length) == F.col("phrase"),
    )
    found = found.withColumn("places", F.when(length > 0, places)).where("places IS NULL OR size(places) > 0")
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = found.groupBy("row").agg(
        F.sum(F.array_size("places")).alias("n_base"),
        F.min(F.col("start") + F.array_min("places")).alias("first_word"),
        F.max(F.col("start") + F.array_max("places")).alias("last_word"),
        labels(F.when(length > 0, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.max("held").alias("score"),
    )
    return rows.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of all ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
