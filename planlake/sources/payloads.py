"""Request bodies: JSON text, possibly behind a byte-order mark and spread over lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions import parse_json, strip_bom
from planlake.functions.typed_json import NUMERIC


def _typed(v: Column, path: str, kind_prefix: str, target: str) -> Column:
    x = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(x).rlike(kind_prefix), F.try_variant_get(x, "$", target))


def parse_plan_payloads(bodies: DataFrame) -> DataFrame:
    """Typed plan fields of every body (column ``body``); ``malformed`` when the text
    is not one JSON value.  Fields keep their JSON type: strings as strings, numbers
    as numbers, else null."""
    v = parse_json(strip_bom(F.col("body")))
    rows = bodies.filter(F.col("body").isNotNull()).withColumn("__v", v)
    x = F.col("__v")
    links = F.try_variant_get(x, "$.linkedPlanServices", "array<variant>")
    return rows.select(
        *[c for c in bodies.columns if c != "body"],
        x.isNull().alias("malformed"),
        _typed(x, "$.objectId", "^STRING$", "string").alias("object_id"),
        _typed(x, "$.planType", "^STRING$", "string").alias("plan_type"),
        _typed(x, "$.planCostShares.deductible", NUMERIC, "double").alias("deductible"),
        _typed(x, "$.planCostShares.copay", NUMERIC, "double").alias("copay"),
        F.array_size(links).cast("int").alias("links_count"),
    )
