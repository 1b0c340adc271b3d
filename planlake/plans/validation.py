"""Schema checks, conformance and quality reports over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.operators import validation as Q
from planlake.plans import sql_text as S
from planlake.session import new_run_dir
from planlake.sources.changes import conform_legacy_plans as _conform_legacy
from planlake.sources.changes import read_changes
from planlake.sources.plans import read_plans, read_table

# The date quality rules compare creation dates against.
AS_OF = dt.date(2025, 1, 1)
NEXT_AS_OF = dt.date(2025, 2, 1)


def _bodies(spark: SparkSession, root: str, methods: list[str]) -> DataFrame:
    req = read_table(spark, root, "plan_requests")
    return req.filter(F.col("method").isin(*methods) & F.col("body").isNotNull()).select("request_id", "body")


def validate_plan_schema(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_plan_schema(_bodies(spark, root, ["POST", "PUT"])).select("request_id", "valid", "error_count")


def validate_plan_schema_errors(spark: SparkSession, root: str) -> DataFrame:
    """Long form: every schema error of every plan body, with its path and message."""
    return Q.schema_errors_long(Q.validate_plan_schema(_bodies(spark, root, ["POST", "PUT"])))


def validate_patch_schema(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_patch_schema(_bodies(spark, root, ["PATCH"])).select("request_id", "valid", "error_count")


def conform_plans(spark: SparkSession, root: str) -> DataFrame:
    return Q.conform_plans(read_table(spark, root, "plan_docs"))


def conform_legacy_plans(spark: SparkSession, root: str) -> DataFrame:
    return _conform_legacy(read_changes(spark, root))


def plan_rule_results(spark: SparkSession, root: str) -> DataFrame:
    return Q.plan_rule_results(read_plans(spark, root), AS_OF)


def validate_plans(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_plans(read_plans(spark, root), AS_OF).select(
        "doc_id", "status", "passed_rules", "failed_rules", "warnings"
    )


def quality_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rules that plans newly break, or no longer do, in the next plan store."""
    before = Q.rule_results(read_plans(spark, root), AS_OF)
    return Q.quality_changes(before, Q.rule_results(read_plans(spark, root, table="plan_docs_next"), NEXT_AS_OF))


def plan_quality_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Quality report per plan and rule category; the run's report is kept in a folder of its own."""
    out = f"{new_run_dir(spark, 'plan-quality')}/report"
    Q.plan_quality_by_category(read_plans(spark, root), AS_OF).write.parquet(out)
    return spark.read.parquet(out)


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.validation_summary(Q.validate_plans(read_plans(spark, root), AS_OF))


def validation_statistics(spark: SparkSession, root: str) -> DataFrame:
    return Q.validation_statistics(Q.validate_by_day(read_plans(spark, root), AS_OF))


def collection_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.collection_checks(read_plans(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the results

_COMPLETE = " AND ".join(
    f"coalesce({S.text('j', path)}, '') <> ''" for path in ("$.objectId", "$.planType", "$._org")
)
COLLECTION_CHECKS_SQL = f"""
WITH {S.PLANS},
c AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE {_COMPLETE}) AS complete,
             count(*) FILTER (WHERE {S.zero(S.number("j", "$.planCostShares.deductible"))} >= 0) AS valid
      FROM plans)
SELECT 'COMPLETENESS' AS check_type, total, complete AS passed, total - complete AS failed,
       CASE WHEN total = complete THEN 'PASSED' ELSE 'FAILED' END AS status FROM c
UNION ALL
SELECT 'VALIDITY', total, valid, total - valid, CASE WHEN total = valid THEN 'PASSED' ELSE 'FAILED' END FROM c
"""

_ID, _TYPE = S.text("j", "$.objectId"), S.text("j", "$.planType")
_DED, _COP = S.number("j", "$.planCostShares.deductible"), S.number("j", "$.planCostShares.copay")
_DATE = S.parse_date(S.text("j", "$.creationDate"))
_REQUIRED = " AND ".join(
    f"coalesce({S.text('j', p)}, '') <> ''" for p in ("$.objectId", "$.objectType", "$.planType", "$.creationDate", "$._org")
)

VALIDATE_PLANS_SQL = f"""
WITH {S.PLANS}, {S.LINKS},
neg AS (SELECT DISTINCT doc_id FROM links
        WHERE {S.number("l", "$.planserviceCostShares.deductible")} < 0 OR {S.number("l", "$.planserviceCostShares.copay")} < 0),
ids AS (
  SELECT doc_id, {_ID} AS id FROM plans
  UNION ALL SELECT doc_id, {S.text("j", "$.planCostShares.objectId")} FROM plans
  UNION ALL SELECT doc_id, {S.text("l", "$.objectId")} FROM links
  UNION ALL SELECT doc_id, {S.text("l", "$.linkedService.objectId")} FROM links),
dup AS (SELECT doc_id FROM ids WHERE coalesce(id, '') <> '' GROUP BY doc_id HAVING count(*) > count(DISTINCT id)),
r AS (
  SELECT p.doc_id,
         ({_REQUIRED}) AS r1,
         ({_DED} IS NOT NULL AND {_COP} IS NOT NULL) AS r2,
         coalesce({_TYPE} IN ('inNetwork', 'outOfNetwork', 'hmo', 'ppo', 'epo'), false) AS r3,
         ({_DATE} IS NOT NULL) AS r4,
         coalesce(length({_ID}) > 5, false) AS r5,
         ({S.zero(_DED)} >= 0 AND {S.zero(_COP)} >= 0) AS r6,
         ({S.zero(_DED)} + {S.zero(_COP)} BETWEEN 0 AND 50000) AS r7,
         p.doc_id NOT IN (SELECT doc_id FROM neg) AS r8,
         p.doc_id NOT IN (SELECT doc_id FROM dup) AS r9,
         coalesce({_DATE} <= DATE '2025-01-01', false) AS r10
  FROM plans p),
c AS (
  SELECT doc_id,
         CAST(r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT + r8::INT + r9::INT + r10::INT AS INTEGER) AS passed_rules,
         CAST((NOT r1)::INT + (NOT r2)::INT + (NOT r3)::INT + (NOT r4)::INT + (NOT r6)::INT + (NOT r9)::INT + (NOT r10)::INT AS INTEGER) AS failed_rules,
         CAST((NOT r5)::INT + (NOT r7)::INT + (NOT r8)::INT AS INTEGER) AS warnings
  FROM r)
SELECT doc_id,
       CASE WHEN failed_rules > 0 THEN 'failed' WHEN warnings > 0 THEN 'warning' ELSE 'passed' END AS status,
       passed_rules, failed_rules, warnings
FROM c
"""

VALIDATION_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_PLANS_SQL})
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'passed') AS passed,
       count(*) FILTER (WHERE status = 'warning') AS warnings, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'error') AS errors
FROM v
"""
