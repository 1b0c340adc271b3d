"""What changed between successive versions of a plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions import non_empty, nz, parse_json
from planlake.functions.keys import previous_in_key
from planlake.sources.changes import CHANGE_OPS

NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _at(value: Column, path: str, kind: str, target: str) -> Column:
    """The value at a path if it has the wanted JSON type, else null."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found).rlike(kind), F.try_variant_get(found, "$", target))


def _amount(doc: Column, name: str) -> Column:
    """A cost share: a number, or the first amount of a legacy array, else 0."""
    path = f"$.planCostShares.{name}"
    return F.coalesce(_at(doc, path, NUMBER, "double"), _at(doc, f"{path}[0].amount", NUMBER, "double"), F.lit(0.0))


def _service_ids(doc: Column) -> Column:
    """Distinct non-empty service ids of the links, given as an object's id or as the id itself."""
    links = F.coalesce(_at(doc, "$.linkedPlanServices", "^ARRAY", "array<variant>"), F.array().cast("array<variant>"))
    ids = F.transform(links, lambda link: F.coalesce(
        _at(link, "$.linkedService.objectId", "^STRING$", "string"), _at(link, "$.linkedService", "^STRING$", "string")))
    return F.array_distinct(F.filter(ids, non_empty))


def plan_versions(changes: DataFrame) -> DataFrame:
    """Every stored version of a plan in the change feed, with the fields that its history compares."""
    stored = changes.where(F.col("operation_type").isin(CHANGE_OPS) & F.col("full_document").isNotNull())
    doc = F.col("doc")
    return stored.withColumn("doc", parse_json("full_document")).select(
        "change_id",
        "cluster_time",
        _at(doc, "$.objectId", "^STRING$", "string").alias("plan_id"),
        nz(_at(doc, "$.planType", "^STRING$", "string"), "unknown").alias("plan_type"),
        nz(_at(doc, "$._org", "^STRING$", "string"), "unknown").alias("org"),
        _amount(doc, "deductible").alias("deductible"),
        _amount(doc, "copay").alias("copay"),
        _service_ids(doc).alias("services"),
    ).where(non_empty("plan_id"))


def plan_change_history(changes: DataFrame) -> DataFrame:
    """One row per version: its number and how type, organisation, costs and services differ from the version before."""
    fields = ["plan_type", "org", "deductible", "copay", "services"]
    steps = previous_in_key(plan_versions(changes), "plan_id", ["change_id"], fields)
    before = lambda c: F.col(f"__prev_{c}")
    lost = lambda a, b: F.array_size(F.array_except(a, b))
    return steps.select(
        "change_id",
        "plan_id",
        F.col("__number").cast("int").alias("version"),
        F.col("cluster_time").alias("changed_at"),
        (F.col("plan_type") != before("plan_type")).alias("type_changed"),
        (F.col("org") != before("org")).alias("org_changed"),
        (F.col("deductible") - before("deductible")).alias("deductible_change"),
        (F.col("copay") - before("copay")).alias("copay_change"),
        lost(F.col("services"), before("services")).alias("services_added"),
        lost(before("services"), F.col("services")).alias("services_removed"),
    )
