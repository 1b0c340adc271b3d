"""Plan-store requests over a folder of tables (``plan_requests`` against ``plan_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.operators import documents as D
from planlake.operators.search import plan_search_docs
from planlake.plans.requests_job import apply_requests_job, replay_requests_job
from planlake.session import new_run_dir
from planlake.sources.plans import read_table, with_plan_fields


def _requests(spark: SparkSession, root: str, methods: list[str] | None = None) -> DataFrame:
    req = read_table(spark, root, "plan_requests")
    return req if methods is None else req.filter(F.col("method").isin(*methods))


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plan_docs").select("doc_id", "doc", "written_at")


def fingerprint_plans(spark: SparkSession, root: str) -> DataFrame:
    return D.fingerprint_plans(_store(spark, root))


def lookup_plans(spark: SparkSession, root: str) -> DataFrame:
    return D.lookup_plans(_requests(spark, root, ["GET"]), _store(spark, root))


def changed_plans(spark: SparkSession, root: str) -> DataFrame:
    return D.changed_plans(_requests(spark, root, ["GET"]), _store(spark, root))


def _applied(spark: SparkSession, root: str, methods: list[str] | None = None, without_id: str = "invalid") -> DataFrame:
    """Apply the requests of some methods, write the new store version, change log, queue
    messages and broker records, and return the outcomes."""
    out = new_run_dir(spark, "plan-requests")
    apply_requests_job(_requests(spark, root, methods), _store(spark, root), out, without_id=without_id)
    return spark.read.parquet(f"{out}/outcomes")


def apply_plan_requests(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every request of the whole batch."""
    return _applied(spark, root).select("request_id", "outcome")


def insert_plans(spark: SparkSession, root: str) -> DataFrame:
    out = _applied(spark, root, ["POST"])
    return out.select("request_id", F.col("key").alias("object_id"), "outcome")


def replace_plans(spark: SparkSession, root: str) -> DataFrame:
    out = _applied(spark, root, ["PUT"], without_id="not_found")
    return out.select("request_id", F.col("key").alias("plan_id"), "outcome")


def append_plan_services(spark: SparkSession, root: str) -> DataFrame:
    return D.append_plan_services(_applied(spark, root, ["PATCH"], without_id="not_found"))


def delete_plans(spark: SparkSession, root: str) -> DataFrame:
    return D.delete_plans(_applied(spark, root, ["DELETE"], without_id="not_found"), _store(spark, root))


def replay_plan_requests(spark: SparkSession, root: str) -> DataFrame:
    """The plans left after all requests were served in order, each with the last request that wrote it."""
    out = new_run_dir(spark, "plan-replay")
    replay_requests_job(_requests(spark, root), _store(spark, root), out)
    last = spark.read.parquet(f"{out}/changes").groupBy("plan_id").agg(F.max("seq").alias("last_request_id"))
    return plan_search_docs(with_plan_fields(spark.read.parquet(f"{out}/plan_docs"))).join(last, "plan_id", "left")


# ---------------------------------------------------------------- DuckDB statements of the results

FINGERPRINT_PLANS_SQL = """
SELECT doc_id, '"' || lower(hex(octet_length(encode(doc)))) || '-' || substr(to_base64(unhex(sha1(doc))), 1, 27) || '"' AS tag
FROM plan_docs
"""

_STORED = """
stored AS (
  SELECT doc_id, doc, oid,
         '"' || lower(hex(octet_length(encode(doc)))) || '-' || substr(to_base64(unhex(sha1(doc))), 1, 27) || '"' AS tag
  FROM (SELECT doc_id, doc, written_at,
               CASE WHEN json_type(try(json(doc)), '$.objectId') = 'VARCHAR' THEN json_extract_string(try(json(doc)), '$.objectId') END AS oid
        FROM plan_docs)
  WHERE coalesce(oid, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY oid ORDER BY written_at DESC, doc_id DESC) = 1)
"""

LOOKUP_PLANS_SQL = f"""
WITH {_STORED}
SELECT r.request_id, r.plan_id, s.doc_id IS NOT NULL AS found, s.doc_id, s.doc
FROM plan_requests r LEFT JOIN stored s ON r.plan_id = s.oid
WHERE r.method = 'GET'
"""

CHANGED_PLANS_SQL = f"""
WITH {_STORED}
SELECT r.request_id, s.doc_id, s.tag, s.doc
FROM plan_requests r JOIN stored s ON r.plan_id = s.oid
WHERE r.method = 'GET' AND (r.client_tag IS NULL OR r.client_tag <> s.tag)
"""
