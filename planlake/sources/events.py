"""Broker records of the plan topics, decoded.

Records are ``(topic, partition, offset, key, value, headers, timestamp)`` as a
Kafka source delivers them.  Two dialects share the records:

* dialect A, topic ``care.plans``: ``eventType`` ``plan.created`` /
  ``plan.updated`` / ``plan.deleted`` in an ``event-type`` header and in the body;
* dialect B, topics ``care.plan-created`` / ``care.plan-updated`` /
  ``care.plan-deleted``: the topic is the operation, the body holds the whole plan.

Replayed records are whole copies of a ``(topic, partition, offset)`` and count
once.  Unknown and malformed records are labelled, never fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions import parse_json, with_value
from planlake.functions.typed_json import read_json
from planlake.schemas import EVENT_A, EVENT_B
from planlake.sources.plans import read_table

TOPIC_A = "care.plans"
TOPICS_B = {"care.plan-created": "create", "care.plan-updated": "update", "care.plan-deleted": "delete"}
TOPIC_ANALYTICS = "care.analytics"
TYPES_A = {"plan.created": "create", "plan.updated": "update", "plan.deleted": "delete"}
TYPES_B = {"create": "PLAN_CREATED", "update": "PLAN_UPDATED", "delete": "PLAN_DELETED"}
RECORD_KEY = ["topic", "partition", "offset"]


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plan_events")


def header(name: str) -> Column:
    """First value of a header (headers may repeat), decoded as UTF-8."""
    first = F.get(F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name)), 0)
    return _utf8(first.getField("value"))


def _utf8(data: Column) -> Column:
    """Binary as text; null where it is not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def value_text() -> Column:
    return _utf8(F.col("value"))


def instant(text: Column) -> Column:
    """An ISO-8601 date and time as a timestamp; null for anything less, such as a bare year or time."""
    whole = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?$")
    return F.when(whole, F.try_to_timestamp(text))


def is_object(text: Column) -> Column:
    return F.coalesce(F.schema_of_variant(parse_json(text)).startswith("OBJECT"), F.lit(False))


def _case(col: Column, mapping: dict[str, str]) -> Column:
    out = None
    for k, v in mapping.items():
        out = (F.when(col == F.lit(k), F.lit(v))) if out is None else out.when(col == F.lit(k), F.lit(v))
    return out


def decode_plan_events(records: DataFrame) -> DataFrame:
    """One row per distinct record of the plan topics: dialect, op (create, update,
    delete, unknown, malformed), plan id, event time, header type and agreement,
    plus the parsed bodies ``a`` and ``b`` and the value text ``body``."""
    recs = records.filter(F.col("topic").isin(TOPIC_A, *TOPICS_B)).dropDuplicates(RECORD_KEY)
    text = value_text()
    is_a = F.col("topic") == F.lit(TOPIC_A)
    parsed = F.struct(
        text.alias("body"),
        is_object(text).alias("__obj"),
        header("event-type").alias("header_type"),
        F.when(is_a, read_json(text, EVENT_A)).alias("a"),
        F.when(~is_a, read_json(text, EVENT_B)).alias("b"),
    )
    rows = with_value(recs, "__parsed", parsed).select(*RECORD_KEY, "timestamp", "__parsed.*")
    body_type = F.when(is_a, F.col("a.eventType")).otherwise(F.col("b.eventType"))
    op_a = F.coalesce(_case(F.coalesce(F.col("header_type"), F.col("a.eventType")), TYPES_A), F.lit("unknown"))
    op_b = _case(F.col("topic"), TOPICS_B)
    op = F.when(~F.col("__obj"), F.lit("malformed")).when(is_a, op_a).otherwise(op_b)
    plan_id = F.when(is_a, F.coalesce(F.col("a.planId"), F.col("a.entityId"))).otherwise(
        F.coalesce(F.col("b.plan.objectId"), F.col("b.planId"))
    )
    ts_text = F.when(is_a, F.col("a.timestamp")).otherwise(F.col("b.timestamp"))
    agrees = ~F.coalesce(F.col("header_type") != body_type, F.lit(False))
    return rows.select(
        *RECORD_KEY,
        F.when(is_a, F.lit("A")).otherwise(F.lit("B")).alias("dialect"),
        op.alias("op"),
        F.when(F.col("__obj"), plan_id).alias("plan_id"),
        F.when(F.col("__obj"), instant(ts_text)).alias("event_time"),
        "header_type",
        agrees.alias("header_agrees"),
        "timestamp",
        "body",
        "a",
        "b",
    )


def read_events(spark: SparkSession, fmt: str, topics: list[str] | None = None, path: str | None = None,
                **options: str) -> DataFrame:
    """Subscribe to the plan topics as a stream.

    ``fmt="kafka"`` subscribes with headers included and, unless told otherwise,
    starts at the latest offsets (only new events count); any other
    format streams files that carry the broker's columns from ``path``.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts = {"subscribe": ",".join(topics or [TOPIC_A, *TOPICS_B]), "includeHeaders": "true", "startingOffsets": "latest"}
        opts.update(options)
        return reader.options(**opts).load()
    sample = spark.read.format(fmt).options(**options).load(path)
    return reader.schema(sample.schema).options(**options).load(path)
