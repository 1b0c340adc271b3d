"""Event queries over a folder of tables: decoding, encoding and per-event metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions import non_empty, strip_bom, with_value
from planlake.functions.typed_json import read_json
from planlake.operators import analytics as A
from planlake.operators import documents as D
from planlake.operators import events as E
from planlake.operators import history as H
from planlake.plans import sql_text as S
from planlake.schemas import QUEUE_MESSAGE
from planlake.sources.changes import CHANGE_OPS, export_to_api_text, read_changes
from planlake.sources.events import decode_plan_events as _decode
from planlake.sources.events import read_records
from planlake.session import new_run_dir
from planlake.sources.plans import read_plans, read_table


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return _decode(read_records(spark, root))


def decode_plan_events(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(
        "topic", "partition", "offset", "dialect", "op", "plan_id", "event_time", "header_type", "header_agrees"
    )


def _applied_changes(spark: SparkSession, root: str) -> DataFrame:
    req = read_table(spark, root, "plan_requests")
    store = read_table(spark, root, "plan_docs").select("doc_id", "doc", "written_at")
    return D.change_log(D.apply_plan_requests(req, store))


def _written_changes(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The batch's change log, written once under ``out`` and read back."""
    _applied_changes(spark, root).write.parquet(f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


def publish_plan_events(spark: SparkSession, root: str) -> DataFrame:
    """Dialect-A messages of the batch's applied mutations, written to a file sink with
    the broker's columns; returns the messages' request, topic, key and type."""
    out = new_run_dir(spark, "plan-topic")
    messages = E.encode_plan_events(_written_changes(spark, root, out))
    E.write_messages(E.to_broker_records(messages), "parquet", path=f"{out}/plan_topic")
    return messages.select("request_id", "topic", "key", "event_type", "services_count")


def encode_snapshot_events(spark: SparkSession, root: str) -> DataFrame:
    """Queue messages and dialect-B messages of the applied mutations, both written."""
    out = new_run_dir(spark, "snapshot-events")
    snapshot = E.encode_snapshot_events(_written_changes(spark, root, out))
    queue = snapshot.select(F.col("request_id").alias("delivery_id"), F.col("queue_body").alias("body"))
    E.write_messages(queue, "parquet", path=f"{out}/index_queue")
    b = E.to_broker_records(snapshot, topic="b_topic", key="b_key", value="b_value", headers=None)
    E.write_messages(b, "parquet", path=f"{out}/plan_topics_b")
    return snapshot.select("request_id", "type", "object_id", "b_topic", "b_event_type")


def encode_analytics_events(spark: SparkSession, root: str) -> DataFrame:
    """The per-type cost statistics wrapped as analytics events, one per plan type."""
    stats = A.cost_stats_by_type(read_plans(spark, root))
    return E.encode_analytics_events(stats, "cost_stats_by_type", dt.datetime.now(dt.timezone.utc), entity_col="plan_type")


def created_event_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.created_event_metrics(_decoded(spark, root))


def event_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.event_metrics(_decoded(spark, root))


def event_quality_issues(spark: SparkSession, root: str) -> DataFrame:
    return E.event_quality_issues(_decoded(spark, root))


def consumer_stats_batch(spark: SparkSession, root: str) -> DataFrame:
    """Consumer counters over the whole per-type topics at once."""
    return E.consumer_stats(read_records(spark, root))


def materialize_plans_batch(spark: SparkSession, root: str) -> DataFrame:
    """Live flat documents from the whole plan topic at once."""
    return E.materialize_plans(_decoded(spark, root))


def live_plan_count(spark: SparkSession, root: str) -> DataFrame:
    return E.live_plan_count(_decoded(spark, root))


def unify_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change source as one log: ``source, plan_id, op, seq, ts, doc``.

    ``seq`` orders changes within a source; across sources only ``ts`` compares.
    """
    api = _applied_changes(spark, root).select(
        F.lit("api").alias("source"), "plan_id", "op", F.lpad(F.col("seq").cast("string"), 20, "0").alias("seq"), "ts", "doc"
    )
    dec = _decoded(spark, root).filter(F.col("op").isin("create", "update", "delete") & non_empty("plan_id"))
    events = dec.select(
        F.concat(F.lit("topic:"), F.col("topic")).alias("source"),
        "plan_id",
        "op",
        F.concat(F.lpad(F.col("partition").cast("string"), 6, "0"), F.lit(":"), F.lpad(F.col("offset").cast("string"), 20, "0")).alias("seq"),
        F.coalesce(F.col("event_time"), F.col("timestamp")).alias("ts"),
        F.when(F.col("dialect") == "B", F.to_json(F.col("b.plan"))).otherwise(F.col("body")).alias("doc"),
    )
    q = read_table(spark, root, "index_queue")
    m = read_json(strip_bom(F.col("body")), QUEUE_MESSAGE)
    queue = with_value(q, "m", m).filter(
        F.col("m.type").isin("PUT", "DELETE") & non_empty(F.col("m.document.objectId"))
    ).select(
        F.lit("queue").alias("source"),
        F.col("m.document.objectId").alias("plan_id"),
        F.when(F.col("m.type") == "PUT", F.lit("upsert")).otherwise(F.lit("delete")).alias("op"),
        F.lpad(F.col("delivery_id").cast("string"), 20, "0").alias("seq"),
        F.col("enqueued_at").alias("ts"),
        F.to_json(F.col("m.document")).alias("doc"),
    )
    ch = read_changes(spark, root).filter(F.col("operation_type").isin(*CHANGE_OPS, "delete"))
    doc = F.col("doc")
    changes = with_value(ch, "doc", export_to_api_text(F.col("full_document"))).select(
        F.lit("database").alias("source"),
        F.coalesce(F.get_json_object(doc, "$.objectId"), F.col("document_key._id")).alias("plan_id"),
        F.when(F.col("operation_type") == "insert", F.lit("create"))
        .when(F.col("operation_type") == "delete", F.lit("delete"))
        .otherwise(F.lit("update"))
        .alias("op"),
        F.col("change_id").alias("seq"),
        F.col("cluster_time").alias("ts"),
        doc,
    )
    return api.unionByName(events).unionByName(queue).unionByName(changes)


def plan_change_history(spark: SparkSession, root: str) -> DataFrame:
    """What changed in every version of every plan of the change feed."""
    return H.plan_change_history(read_changes(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the results

DECODE_PLAN_EVENTS_SQL = f"""
WITH recs AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, any_value(headers) AS headers
  FROM plan_events
  WHERE topic IN ('care.plans', 'care.plan-created', 'care.plan-updated', 'care.plan-deleted')
  GROUP BY topic, "partition", "offset"),
d AS (
  SELECT *, try(json(decode(value))) AS j,
         decode(list_filter(headers, lambda h: h.key = 'event-type')[1].value) AS header_type
  FROM recs),
t AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj, topic = 'care.plans' AS is_a,
         {S.text("j", "$.eventType")} AS body_type FROM d)
SELECT topic, "partition", "offset",
       CASE WHEN is_a THEN 'A' ELSE 'B' END AS dialect,
       CASE WHEN NOT obj THEN 'malformed'
            WHEN is_a THEN CASE coalesce(header_type, body_type)
                             WHEN 'plan.created' THEN 'create' WHEN 'plan.updated' THEN 'update'
                             WHEN 'plan.deleted' THEN 'delete' ELSE 'unknown' END
            WHEN topic = 'care.plan-created' THEN 'create'
            WHEN topic = 'care.plan-updated' THEN 'update'
            ELSE 'delete' END AS op,
       CASE WHEN NOT obj THEN NULL
            WHEN is_a THEN coalesce({S.text("j", "$.planId")}, {S.text("j", "$.entityId")})
            ELSE coalesce(CASE WHEN json_type(j, '$.plan') = 'OBJECT' THEN {S.text("j", "$.plan.objectId")} END,
                          {S.text("j", "$.planId")}) END AS plan_id,
       CASE WHEN obj THEN CAST(TRY_CAST({S.text("j", "$.timestamp")} AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_time,
       header_type,
       NOT coalesce(header_type <> body_type, false) AS header_agrees
FROM t
"""

_RECORDS = """
raw AS (SELECT topic, "partition", "offset", any_value(value) AS value FROM plan_events GROUP BY topic, "partition", "offset"),
recs AS (SELECT topic, "partition", "offset", try(json(decode(value))) AS j FROM raw)
"""
_P = "j"

CREATED_EVENT_METRICS_SQL = f"""
WITH {_RECORDS},
a AS (
  SELECT *, decode(list_filter(h, lambda x: x.key = 'event-type')[1].value) AS header_type FROM (
    SELECT r.*, e.headers AS h FROM recs r
    JOIN (SELECT topic, "partition", "offset", any_value(headers) AS headers FROM plan_events
          GROUP BY topic, "partition", "offset") e USING (topic, "partition", "offset")
    WHERE r.topic = 'care.plans'))
SELECT "partition", "offset", coalesce({S.text(_P, "$.planId")}, {S.text(_P, "$.entityId")}) AS plan_id,
       coalesce({S.number(_P, "$.planCostShares.deductible[0].amount")}, {S.number(_P, "$.planCostShares.deductible")}, 0.0) AS deductible_metric,
       coalesce({S.number(_P, "$.planCostShares.copay[0].amount")}, {S.number(_P, "$.planCostShares.copay")}, 0.0) AS copay_metric
FROM a
WHERE json_type(j) = 'OBJECT' AND coalesce(header_type, {S.text(_P, "$.eventType")}) = 'plan.created'
"""

EVENT_METRICS_SQL = f"""
WITH {_RECORDS},
b AS (
  SELECT *, CASE topic WHEN 'care.plan-created' THEN 'create' WHEN 'care.plan-updated' THEN 'update' ELSE 'delete' END AS op,
         CASE WHEN json_type(j, '$.plan') = 'OBJECT' THEN json_extract(j, '$.plan') END AS p
  FROM recs WHERE topic IN ('care.plan-created', 'care.plan-updated', 'care.plan-deleted') AND json_type(j) = 'OBJECT')
SELECT topic, "partition", "offset", op, coalesce({S.text("p", "$.objectId")}, {S.text(_P, "$.planId")}) AS plan_id,
       CASE WHEN op <> 'delete' THEN {S.text("p", "$.planType")} END AS plan_type,
       CASE WHEN op <> 'delete' THEN {S.text("p", "$._org")} END AS organization,
       CASE WHEN op = 'delete' THEN 0.0
            ELSE {S.zero(S.number("p", "$.planCostShares.deductible"))} + {S.zero(S.number("p", "$.planCostShares.copay"))} END AS total_cost,
       CAST(CASE WHEN op = 'delete' THEN 0 ELSE coalesce({S.links_count("p")}, 0) END AS INTEGER) AS services_count,
       CAST(TRY_CAST({S.text(_P, "$.timestamp")} AS TIMESTAMPTZ) AS TIMESTAMP) AS event_time
FROM b
"""

CONSUMER_STATS_SQL = """
WITH r AS (
  SELECT topic, "timestamp", try(json(decode(value))) AS j FROM plan_events
  WHERE topic IN ('care.plan-created', 'care.plan-updated', 'care.plan-deleted')),
k AS (
  SELECT topic, "timestamp",
         coalesce(json_type(j) = 'OBJECT' AND CASE WHEN topic = 'care.plan-deleted' THEN json_type(j, '$.planId') = 'VARCHAR'
                                                   ELSE json_type(j, '$.plan') = 'OBJECT' END, false) AS ok
  FROM r)
SELECT count(*) FILTER (WHERE ok AND topic = 'care.plan-created') AS created,
       count(*) FILTER (WHERE ok AND topic = 'care.plan-updated') AS updated,
       count(*) FILTER (WHERE ok AND topic = 'care.plan-deleted') AS deleted,
       count(*) FILTER (WHERE NOT ok) AS errors,
       max("timestamp") FILTER (WHERE ok) AS last_processed
FROM k
"""

EVENT_QUALITY_ISSUES_SQL = f"""
WITH {_RECORDS},
c AS (SELECT "partition", "offset", json_extract(j, '$.plan') AS p FROM recs
      WHERE topic = 'care.plan-created' AND json_type(j) = 'OBJECT' AND json_type(j, '$.plan') = 'OBJECT'),
s AS (SELECT "partition", "offset", {S.text("p", "$.objectId")} AS plan_id,
             {S.zero(S.number("p", "$.planCostShares.deductible"))} + {S.zero(S.number("p", "$.planCostShares.copay"))} AS total,
             CAST((coalesce({S.text("p", "$.objectId")}, '') = '')::INT + (coalesce({S.text("p", "$.planType")}, '') = '')::INT
                  + (coalesce({S.text("p", "$.creationDate")}, '') = '')::INT AS INTEGER) AS missing,
             coalesce({S.links_count("p")}, 0) AS links
      FROM c)
SELECT "partition", "offset", plan_id, total,
       CAST(missing + (total < 0)::INT + (total > 100000)::INT + (links = 0)::INT AS INTEGER) AS issue_count
FROM s WHERE missing + (total < 0)::INT + (total > 100000)::INT + (links = 0)::INT > 0
"""
