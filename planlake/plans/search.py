"""Search tables over a folder of tables: nodes, flat documents, queue-driven upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions import non_empty, strip_bom
from planlake.functions.typed_json import read_json
from planlake.operators import search as X
from planlake.plans import sql_text as S
from planlake.schemas import QUEUE_MESSAGE
from planlake.sources.plans import PLAN_FIELDS, read_plans, read_table


def queue_messages(spark: SparkSession, root: str) -> DataFrame:
    """Index-queue messages that parse: ``delivery_id, type, root_id`` and the document's plan fields."""
    q = read_table(spark, root, "index_queue")
    m = read_json(strip_bom(F.col("body")), QUEUE_MESSAGE)
    rows = q.select("delivery_id", "enqueued_at", m.alias("m")).filter(F.col("m").isNotNull())
    return rows.select(
        "delivery_id",
        "enqueued_at",
        F.col("m.type").alias("type"),
        F.col("m.document.objectId").alias("root_id"),
        *[F.col("m.document").getField(n).alias(n) for n in PLAN_FIELDS],
    ).filter(non_empty("root_id"))


def shred_plans(spark: SparkSession, root: str) -> DataFrame:
    return X.shred_plans(read_plans(spark, root))


def collect_object_ids(spark: SparkSession, root: str) -> DataFrame:
    return X.collect_object_ids(read_plans(spark, root))


def upsert_nodes(spark: SparkSession, root: str) -> DataFrame:
    nodes = X.shred_plans(read_plans(spark, root))
    puts = queue_messages(spark, root).filter(F.col("type") == "PUT")
    last = puts.groupBy("root_id").agg(F.max_by(F.struct(*PLAN_FIELDS), F.col("delivery_id")).alias("d")).select("d.*")
    return X.replace_subtrees(nodes, last).select("root_id", "object_id", "object_type", "relation", "parent_id")


def delete_nodes(spark: SparkSession, root: str) -> DataFrame:
    nodes = X.shred_plans(read_plans(spark, root))
    dels = queue_messages(spark, root).filter(F.col("type") == "DELETE").select("root_id")
    return X.delete_subtrees(nodes, dels).select("root_id", "object_id")


def plan_search_docs(spark: SparkSession, root: str) -> DataFrame:
    return X.plan_search_docs(read_plans(spark, root))


def service_search_docs(spark: SparkSession, root: str) -> DataFrame:
    return X.service_search_docs(read_plans(spark, root))


def search_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Match-all search over the node table."""
    return X.search_nodes(X.shred_plans(read_plans(spark, root))).select("root_id", "object_id", "relation", "name")


def search_nodes_by_name(spark: SparkSession, root: str) -> DataFrame:
    """``name:visit`` search: services whose name holds the word visit in any case."""
    nodes = X.shred_plans(read_plans(spark, root))
    return X.search_nodes(nodes, "name", "visit").select("root_id", "object_id", "relation", "name")


def search_count(spark: SparkSession, root: str, field: str | None = "plan_type", term: str | None = "inNetwork") -> DataFrame:
    """How many nodes a ``field:term`` search finds."""
    return X.search_count(X.shred_plans(read_plans(spark, root)), field, term).withColumnRenamed("count", "match_count")


def related_nodes(spark: SparkSession, root: str) -> DataFrame:
    nodes = X.shred_plans(read_plans(spark, root))
    return X.related_nodes(nodes).select("root_id", "object_id", "relation")


# ---------------------------------------------------------------- DuckDB statements of the results

_REPRESENTING = f"""
{S.PLANS},
keyed AS (SELECT *, {S.text("j", "$.objectId")} AS oid FROM plans),
rep AS (SELECT * FROM keyed WHERE coalesce(oid, '') <> ''
        QUALIFY row_number() OVER (PARTITION BY oid ORDER BY written_at DESC, doc_id DESC) = 1)
"""

PLAN_SEARCH_DOCS_SQL = f"""
WITH {_REPRESENTING}
SELECT oid AS plan_id, {S.text("j", "$.planType")} AS plan_type, {S.text("j", "$.creationDate")} AS creation_date,
       {S.text("j", "$._org")} AS organization, {S.number("j", "$.planCostShares.deductible")} AS deductible,
       {S.number("j", "$.planCostShares.copay")} AS copay, CAST({S.links_count("j")} AS INTEGER) AS services_count
FROM rep
"""

SERVICE_SEARCH_DOCS_SQL = f"""
WITH {_REPRESENTING},
links AS (SELECT r.oid, CAST(e.key AS INTEGER) AS position, e.value AS l FROM rep r, json_each(r.j, '$.linkedPlanServices') e
          WHERE json_type(r.j, '$.linkedPlanServices') = 'ARRAY')
SELECT oid AS parent_id, position, {S.text("l", "$.linkedService.name")} AS service_name,
       {S.text("l", "$.linkedService.objectId")} AS service_id, {S.number("l", "$.planserviceCostShares.copay")} AS service_copay,
       {S.number("l", "$.planserviceCostShares.deductible")} AS service_deductible
FROM links WHERE json_type(l, '$.linkedService') = 'OBJECT'
"""

COLLECT_OBJECT_IDS_SQL = f"""
WITH {S.PLANS}, {S.LINKS},
ids AS (
  SELECT doc_id, {S.text("j", "$.objectId")} AS object_id FROM plans
  UNION ALL SELECT doc_id, {S.text("j", "$.planCostShares.objectId")} FROM plans
  UNION ALL SELECT doc_id, {S.text("l", "$.objectId")} FROM links
  UNION ALL SELECT doc_id, {S.text("l", "$.linkedService.objectId")} FROM links
  UNION ALL SELECT doc_id, {S.text("l", "$.planserviceCostShares.objectId")} FROM links)
SELECT DISTINCT doc_id, object_id FROM ids WHERE coalesce(object_id, '') <> ''
"""
