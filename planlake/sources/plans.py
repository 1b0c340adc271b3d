"""Reading the plan store.

A stored plan is a row ``(doc_id, doc, written_at)`` whose ``doc`` is the JSON
text of a plan document.  ``read_plans`` parses it once with the explicit
``PLAN`` schema: a field that is absent, null or of another JSON type reads as
null, and the rest of the document is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions import non_empty, strip_bom, with_value
from planlake.functions.typed_json import read_json
from planlake.schemas import PLAN

PLAN_FIELDS = [f.name for f in PLAN.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def with_plan_fields(df: DataFrame, text_col: str = "doc") -> DataFrame:
    """Add the plan document's top-level fields as columns."""
    parsed = with_value(df, "__plan", read_json(strip_bom(F.col(text_col)), PLAN))
    return parsed.select(*df.columns, *[F.col("__plan")[name].alias(name) for name in PLAN_FIELDS])


def read_plans(spark: SparkSession, root: str, fmt: str = "parquet", table: str = "plan_docs", **options: str) -> DataFrame:
    """Full scan of a plan store: ``doc_id, doc, written_at`` plus the plan fields."""
    if fmt == "parquet":
        raw = read_table(spark, root, table)
    else:
        raw = spark.read.format(fmt).options(**options).load(root)
    return with_plan_fields(raw.select("doc_id", "doc", "written_at"))


def representing_rows(plans: DataFrame, key: str = "objectId") -> DataFrame:
    """One row per plan: per non-empty ``key`` the row with the latest ``written_at``
    (ties: larger ``doc_id``); rows with a null or empty key stand alone.

    This is an aggregation, not a window, so a hot key is collapsed by the
    map-side partial aggregate before the shuffle instead of landing whole in
    one task.
    """
    cols = plans.columns
    keyed = plans.filter(non_empty(F.col(key)))
    winners = keyed.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("written_at", "doc_id")).alias("__w")
    ).select("__w.*")
    loose = plans.filter(~non_empty(F.col(key)))
    return winners.unionByName(loose)


def superseded_flags(plans: DataFrame, key: str = "objectId") -> DataFrame:
    """``doc_id, superseded``: a row is superseded when another row with the same
    non-empty key was written later (ties: larger ``doc_id``)."""
    keyed = plans.filter(non_empty(F.col(key)))
    latest = keyed.groupBy(key).agg(F.max(F.struct("written_at", "doc_id")).alias("__latest"))
    flagged = (
        keyed.select(key, "doc_id", "written_at")
        .join(latest, key)
        .select("doc_id", (F.struct("written_at", "doc_id") < F.col("__latest")).alias("superseded"))
    )
    loose = plans.filter(~non_empty(F.col(key))).select("doc_id", F.lit(False).alias("superseded"))
    return flagged.unionByName(loose)
