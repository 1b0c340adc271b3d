"""The plan store, the search index and the warehouse compared plan by plan.

What the stored document should have left in the index and the warehouse is derived with the operators that fill
them, and counted against what is there.  Rows become hashes that are added up per plan, expected ones with a minus
sign: equal sets add up to zero in any order, and a plan of any size is summed before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.functions import strip_bom
from planlake.operators.search import shred_plans
from planlake.operators.warehouse import loadable, money, plans_to_load
from planlake.sources.changes import plan_from_export
from planlake.sources.plans import PLAN_FIELDS, representing_rows

INDEX_FIELDS = ["object_id", "object_type", "relation", "parent_id", "org", "name", "deductible", "copay"]
WAREHOUSE_FIELDS = ["plan_type", "org_id", "creation_date", "deductible", "copay", "total_cost_shares"]
STORES = ["source", "index", "warehouse"]


def warehouse_rows(plans: DataFrame) -> DataFrame:
    """What each loadable plan is in the warehouse: ``plan_id`` and ``WAREHOUSE_FIELDS``."""
    deductible, copay = money(F.col("deductible")), money(F.col("copay"))
    return loadable(plans_to_load(plans)).select(
        "plan_id",
        F.col("plan_type_code").alias("plan_type"),
        "org_id",
        "creation_date",
        deductible.alias("deductible"),
        copay.alias("copay"),
        money(deductible + copay, 12).alias("total_cost_shares"),
    )


def _entries(rows: DataFrame, key: str, store: str, fields: list[str] | None = None, sign: int = 0) -> DataFrame:
    """One row per row of a store: where its plan was seen, and its hashes with ``sign``; +1 marks rows that are
    there, -1 expected ones, 0 plans without rows to compare."""
    text = F.to_json(F.struct(*(fields or [key])))
    # Two hashes, so that different sets do not add up alike by chance.
    hashes = [F.xxhash64(F.lit(salt), text).cast("decimal(20,0)") * F.lit(sign) for salt in (1, 2)]
    none = F.lit(0).cast("decimal(31,0)")
    return rows.select(
        F.col(key).alias("plan_id"),
        *[F.lit(name == store and sign >= 0).alias(f"in_{name}") for name in STORES],
        *[(h if name == store else none).cast("decimal(31,0)").alias(f"{name}_{i}") for name in STORES[1:] for i, h in enumerate(hashes)],
    )


def reconcile_plan_stores(plans: DataFrame, nodes: DataFrame, warehouse: DataFrame) -> DataFrame:
    """One row per plan id of any store: where it is, and whether the index or the warehouse holds an older state.

    ``plans`` is the frame of ``read_plans``, ``nodes`` the node table by ``root_id``, ``warehouse`` has ``plan_id`` and
    ``WAREHOUSE_FIELDS``.  Rows without a plan id belong to no plan and are left out.  A plan is stale where its rows are
    not exactly those that its stored document gives; one that is missing on either side is not stale.
    """
    source = representing_rows(plans).where("objectId <> ''")
    images = source.withColumn("__plan", plan_from_export(strip_bom("doc"))).select(
        "doc_id", "written_at", "objectId", *[F.col("__plan")[f].alias(f) for f in PLAN_FIELDS if f != "objectId"]
    )
    entries = [
        _entries(source, "objectId", "source"),
        _entries(nodes, "root_id", "index", INDEX_FIELDS, 1),
        _entries(shred_plans(source), "root_id", "index", INDEX_FIELDS, -1),
        _entries(warehouse, "plan_id", "warehouse", WAREHOUSE_FIELDS, 1),
        _entries(warehouse_rows(images), "plan_id", "warehouse", WAREHOUSE_FIELDS, -1),
    ]
    sums = [f"{name}_{i}" for name in STORES[1:] for i in (0, 1)]
    plans_seen = reduce(DataFrame.unionByName, entries).where("plan_id <> ''").groupBy("plan_id").agg(
        *[F.bool_or(f"in_{name}").alias(f"in_{name}") for name in STORES], *[F.sum(c).alias(c) for c in sums]
    )

    def stale(name: str):
        differs = (F.col(f"{name}_0") != 0) | (F.col(f"{name}_1") != 0)
        return (F.col("in_source") & F.col(f"in_{name}") & differs).alias(f"{name}_stale")

    return plans_seen.select("plan_id", *[f"in_{name}" for name in STORES], stale("index"), stale("warehouse"))


def store_counts(report: DataFrame) -> DataFrame:
    """Number of plans in each store, from the report of ``reconcile_plan_stores``."""
    counts = report.agg(*[F.count_if(f"in_{name}").alias(name) for name in STORES])
    return counts.unpivot([], STORES, "store", "plans")
