"""Plan events: encoding applied mutations, per-event metrics, and folding event
histories into current state.

The folding operator ``materialize_plans`` is set-based: per plan it finds the
last create or delete with an aggregate and then picks, field by field, the
last update after it.  Aggregates combine map-side, so a plan key holding a large share of
the events does not end up sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions import non_empty, parse_json, strip_bom, z
from planlake.functions.typed_json import read_json
from planlake.functions.keys import number_in_order, previous_in_key
from planlake.schemas import PLAN
from planlake.sources.events import TOPIC_A, TOPIC_ANALYTICS, TOPICS_B, TYPES_B, is_object, value_text

EVENT_SOURCE = "plan-api"
EVENT_TYPES_A = {"create": "plan.created", "update": "plan.updated", "delete": "plan.deleted"}
TOPIC_OF_B = {v: k for k, v in TOPICS_B.items()}
QUALITY_TOTAL_LIMIT = 100000
NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def json_number(v: Column, path: str) -> Column:
    """The value at ``path`` of a Variant when it is a JSON number, else null."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(x).rlike(NUMERIC), F.try_variant_get(x, "$", "double"))


def json_present(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even with a JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def _iso(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


# ---------------------------------------------------------------- encoding


def encode_plan_events(changes: DataFrame) -> DataFrame:
    """Dialect-A messages for a change log ``(plan_id, op, seq, ts, doc, request_id)``:
    ``request_id, topic, key, value, headers, event_type, services_count``."""
    plan = read_json(strip_bom(F.col("doc")), PLAN)
    event_type = F.when(F.col("op") == "create", F.lit(EVENT_TYPES_A["create"])).when(
        F.col("op") == "update", F.lit(EVENT_TYPES_A["update"])
    ).otherwise(F.lit(EVENT_TYPES_A["delete"]))
    services = F.when(F.col("op") == "create", F.coalesce(F.size(plan.getField("linkedPlanServices")), F.lit(0))).cast("int")
    common = [
        event_type.alias("eventType"),
        F.col("plan_id").alias("entityId"),
        F.col("plan_id").alias("planId"),
        _iso(F.col("ts")).alias("timestamp"),
        F.lit(EVENT_SOURCE).alias("source"),
    ]
    created = F.struct(
        *common,
        plan.getField("planType").alias("planType"),
        plan.getField("_org").alias("organization"),
        plan.getField("creationDate").alias("creationDate"),
        plan.getField("planCostShares").alias("planCostShares"),
        services.alias("servicesCount"),
    )
    updated = F.struct(*common, plan.alias("updates"))
    deleted = F.struct(*common)
    value = (
        F.when(F.col("op") == "create", F.to_json(created))
        .when(F.col("op") == "update", F.to_json(updated))
        .otherwise(F.to_json(deleted))
    )
    correlation = F.concat(F.lit("evt-"), F.col("seq").cast("string"))
    headers = F.array(
        F.struct(F.lit("event-type").alias("key"), F.encode(event_type, "UTF-8").alias("value")),
        F.struct(F.lit("correlation-id").alias("key"), F.encode(correlation, "UTF-8").alias("value")),
    )
    return changes.select(
        "request_id",
        F.lit(TOPIC_A).alias("topic"),
        F.col("plan_id").alias("key"),
        value.alias("value"),
        headers.alias("headers"),
        event_type.alias("event_type"),
        services.alias("services_count"),
    )


def encode_snapshot_events(changes: DataFrame) -> DataFrame:
    """Whole-plan messages: the index-queue ``{type, document}`` message and the
    dialect-B message (``eventType``, ``timestamp``, ``plan`` or ``planId``) with its topic."""
    plan = read_json(strip_bom(F.col("doc")), PLAN)
    qtype = F.when(F.col("op") == "delete", F.lit("DELETE")).otherwise(F.lit("PUT"))
    b_type = F.when(F.col("op") == "create", F.lit(TYPES_B["create"])).when(
        F.col("op") == "update", F.lit(TYPES_B["update"])
    ).otherwise(F.lit(TYPES_B["delete"]))
    b_topic = F.when(F.col("op") == "create", F.lit(TOPIC_OF_B["create"])).when(
        F.col("op") == "update", F.lit(TOPIC_OF_B["update"])
    ).otherwise(F.lit(TOPIC_OF_B["delete"]))
    queue_body = F.concat(F.lit('{"type":"'), qtype, F.lit('","document":'), strip_bom(F.col("doc")), F.lit("}"))
    b_value = F.when(
        F.col("op") == "delete",
        F.to_json(F.struct(b_type.alias("eventType"), _iso(F.col("ts")).alias("timestamp"), F.col("plan_id").alias("planId"))),
    ).otherwise(F.to_json(F.struct(b_type.alias("eventType"), _iso(F.col("ts")).alias("timestamp"), plan.alias("plan"))))
    return changes.select(
        "request_id",
        qtype.alias("type"),
        plan.getField("objectId").alias("object_id"),
        queue_body.alias("queue_body"),
        b_topic.alias("b_topic"),
        b_type.alias("b_event_type"),
        F.col("plan_id").alias("b_key"),
        b_value.alias("b_value"),
    )


def encode_analytics_events(rows: DataFrame, metric: str, run_ts: dt.datetime, entity_col: str | None = None) -> DataFrame:
    """Wrap each row of an analytics result as an ``analytics.event`` message."""
    entity = F.col(entity_col).cast("string") if entity_col else F.lit(None).cast("string")
    value = F.to_json(
        F.struct(
            F.lit("analytics.event").alias("eventType"),
            entity.alias("entityId"),
            F.lit(metric).alias("metric"),
            F.struct(*[F.col(c) for c in rows.columns]).alias("value"),
            F.lit(run_ts.strftime("%Y-%m-%dT%H:%M:%S.000Z")).alias("timestamp"),
            F.lit(EVENT_SOURCE).alias("source"),
        )
    )
    headers = F.array(F.struct(F.lit("event-type").alias("key"), F.encode(F.lit("analytics.event"), "UTF-8").alias("value")))
    return rows.select(
        F.lit(TOPIC_ANALYTICS).alias("topic"), entity.alias("key"), value.alias("value"), headers.alias("headers")
    )


def to_broker_records(messages: DataFrame, topic: str = "topic", key: str = "key", value: str = "value",
                      headers: str | None = "headers") -> DataFrame:
    """Columns a Kafka sink takes: topic, key and value as bytes, headers."""
    cols = [
        F.col(topic).alias("topic"),
        F.encode(F.col(key), "UTF-8").alias("key"),
        F.encode(F.col(value), "UTF-8").alias("value"),
    ]
    if headers:
        cols.append(F.col(headers).alias("headers"))
    return messages.select(*cols)


def write_messages(records: DataFrame, fmt: str, **options: str) -> str:
    """Write broker records (``kafka`` with its options, or a file format with ``path``).
    A failed write is reported in the returned status instead of raised."""
    try:
        writer = records.write.format(fmt).options(**options)
        if fmt != "kafka":
            writer = writer.mode("append")
        writer.save()
        return "written"
    except Exception as exc:  # publishing is best effort: the caller gets the reason
        return f"failed: {type(exc).__name__}: {str(exc)[:200]}"


# ---------------------------------------------------------------- per-event metrics


def created_event_metrics(decoded: DataFrame) -> DataFrame:
    """Per dialect-A create: first amount of the cost arrays, else the scalar cost, else 0."""
    rows = decoded.filter((F.col("dialect") == "A") & (F.col("op") == "create"))
    v = parse_json(F.col("body"))

    def metric(name: str) -> Column:
        return F.coalesce(
            json_number(v, f"$.planCostShares.{name}[0].amount"), json_number(v, f"$.planCostShares.{name}"), F.lit(0.0)
        )

    return rows.select(
        "partition", "offset", "plan_id", metric("deductible").alias("deductible_metric"), metric("copay").alias("copay_metric")
    )


def event_metrics(decoded: DataFrame) -> DataFrame:
    """Per dialect-B event: operation, type, organisation, zero-filled total, services, time."""
    rows = decoded.filter((F.col("dialect") == "B") & F.col("op").isin("create", "update", "delete"))
    is_del = F.col("op") == "delete"
    plan = F.col("b.plan")
    return rows.select(
        "topic",
        "partition",
        "offset",
        "op",
        "plan_id",
        F.when(~is_del, plan.getField("planType")).alias("plan_type"),
        F.when(~is_del, plan.getField("_org")).alias("organization"),
        F.when(is_del, F.lit(0.0)).otherwise(z(plan.getField("planCostShares").getField("deductible")) + z(plan.getField("planCostShares").getField("copay"))).alias("total_cost"),
        F.when(is_del, F.lit(0)).otherwise(F.coalesce(F.size(plan.getField("linkedPlanServices")), F.lit(0))).cast("int").alias("services_count"),
        "event_time",
    )


def event_quality_issues(decoded: DataFrame, limit: float = QUALITY_TOTAL_LIMIT) -> DataFrame:
    """Issues of created plans on the per-type topics; one row per record with any."""
    rows = decoded.filter((F.col("topic") == TOPIC_OF_B["create"]) & (F.col("op") != "malformed"))
    v = parse_json(F.col("body"))
    rows = rows.filter(F.coalesce(F.schema_of_variant(F.try_variant_get(v, "$.plan", "variant")).startswith("OBJECT"), F.lit(False)))
    plan = F.col("b.plan")
    total = z(plan.getField("planCostShares").getField("deductible")) + z(plan.getField("planCostShares").getField("copay"))
    issues = F.array(
        ~non_empty(plan.getField("objectId")),
        ~non_empty(plan.getField("planType")),
        ~non_empty(plan.getField("creationDate")),
        total < 0,
        total > F.lit(limit),
        F.coalesce(F.size(plan.getField("linkedPlanServices")), F.lit(0)) == 0,
    )
    n = F.size(F.filter(issues, lambda x: x))
    return rows.select(
        "partition", "offset", plan.getField("objectId").alias("plan_id"), total.alias("total"), n.cast("int").alias("issue_count")
    ).filter(F.col("issue_count") > 0)


def consumer_stats(records: DataFrame) -> DataFrame:
    """Counts of created, updated, deleted and failed records of the per-type topics,
    every delivery counted (replays too), with the last successful record's time."""
    rows = records.filter(F.col("topic").isin(*TOPICS_B))
    text = value_text()
    v = parse_json(text)
    kind_plan = F.schema_of_variant(F.try_variant_get(v, "$.plan", "variant"))
    kind_id = F.schema_of_variant(F.try_variant_get(v, "$.planId", "variant"))
    topic = F.col("topic")
    ok = is_object(text) & F.coalesce(
        F.when(topic == TOPIC_OF_B["delete"], kind_id == "STRING").otherwise(kind_plan.startswith("OBJECT")), F.lit(False)
    )
    r = rows.select(topic.alias("t"), ok.alias("ok"), "timestamp")
    return r.agg(
        F.count_if(F.col("ok") & (F.col("t") == TOPIC_OF_B["create"])).alias("created"),
        F.count_if(F.col("ok") & (F.col("t") == TOPIC_OF_B["update"])).alias("updated"),
        F.count_if(F.col("ok") & (F.col("t") == TOPIC_OF_B["delete"])).alias("deleted"),
        F.count_if(~F.col("ok")).alias("errors"),
        F.max(F.when(F.col("ok"), F.col("timestamp"))).alias("last_processed"),
    )


# ---------------------------------------------------------------- folding histories into state

FLAT_FIELDS = ["plan_type", "organization", "creation_date", "deductible", "copay", "services_count"]


def dialect_a_history(decoded: DataFrame) -> DataFrame:
    """Dialect-A create / update / delete events with what each sets:
    ``plan_id, partition, offset, timestamp, op`` and per flat field a struct
    ``(v)`` that is null when the event does not set the field."""
    rows = decoded.filter((F.col("dialect") == "A") & F.col("op").isin("create", "update", "delete") & F.col("plan_id").isNotNull())
    v = parse_json(F.col("body"))
    is_c, is_u = F.col("op") == "create", F.col("op") == "update"

    def setter(create_val: Column, update_path: str, update_val: Column) -> Column:
        return F.when(is_c, F.struct(create_val.alias("v"))).when(
            is_u & json_present(v, f"$.updates.{update_path}"), F.struct(update_val.alias("v"))
        )

    links = F.try_variant_get(v, "$.updates.linkedPlanServices", "array<variant>")
    return rows.select(
        "plan_id",
        "partition",
        "offset",
        "timestamp",
        "op",
        setter(F.col("a.planType"), "planType", F.col("a.updates.planType")).alias("plan_type"),
        setter(F.col("a.organization"), "_org", F.col("a.updates._org")).alias("organization"),
        setter(F.col("a.creationDate"), "creationDate", F.col("a.updates.creationDate")).alias("creation_date"),
        setter(json_number(v, "$.planCostShares.deductible"), "planCostShares", json_number(v, "$.updates.planCostShares.deductible")).alias("deductible"),
        setter(json_number(v, "$.planCostShares.copay"), "planCostShares", json_number(v, "$.updates.planCostShares.copay")).alias("copay"),
        setter(
            F.when(F.schema_of_variant(F.try_variant_get(v, "$.servicesCount", "variant")).rlike(NUMERIC), F.try_variant_get(v, "$.servicesCount", "int")),
            "linkedPlanServices",
            F.array_size(links),
        ).alias("services_count"),
    )


def fold_history(history: DataFrame, order: list[str]) -> DataFrame:
    """Current documents from an event history (see ``dialect_a_history``):
    the last create or delete decides whether a plan exists; a create sets every
    field; later updates set only the fields they carry; updates of an absent plan
    do nothing.  ``order`` names the columns that order one plan's events."""
    pos = F.struct(*[F.col(c) for c in order])
    h = history.withColumn("__pos", pos)
    anchor = (
        h.filter(F.col("op").isin("create", "delete"))
        .groupBy("plan_id")
        .agg(F.max_by(F.struct("op", "__pos", *FLAT_FIELDS), F.col("__pos")).alias("__a"))
        .filter(F.col("__a.op") == "create")
    )
    later = h.filter(F.col("op") == "update").join(anchor.select("plan_id", F.col("__a.__pos").alias("__from")), "plan_id")
    later = later.filter(F.col("__pos") > F.col("__from"))
    last = later.groupBy("plan_id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("__pos"))).alias(f"__u_{f}") for f in FLAT_FIELDS]
    )
    docs = anchor.join(last, "plan_id", "left")
    return docs.select(
        "plan_id",
        *[
            F.when(F.col(f"__u_{f}").isNotNull(), F.col(f"__u_{f}.v")).otherwise(F.col(f"__a.{f}.v")).alias(f)
            for f in FLAT_FIELDS
        ],
    )


def materialize_plans(decoded: DataFrame) -> DataFrame:
    """One flat document per live plan from dialect-A events, in partition then offset order."""
    docs = fold_history(dialect_a_history(decoded), ["partition", "offset"])
    return docs.select(
        "plan_id",
        "plan_type",
        "organization",
        "creation_date",
        F.col("deductible").cast("double").alias("deductible"),
        F.col("copay").cast("double").alias("copay"),
        F.col("services_count").cast("int").alias("services_count"),
    )


def live_plan_count(decoded: DataFrame) -> DataFrame:
    """Live plans after each dialect-A create, all records taken in (timestamp,
    partition, offset) order.

    A plan's existence flips only on creates and deletes (updates never change
    it); each create or delete is a +1 / -1 / 0 transition of its plan, and the
    count after a create is the running sum of transitions up to it.
    """
    h = decoded.filter((F.col("dialect") == "A") & F.col("op").isin("create", "delete") & F.col("plan_id").isNotNull())
    order = ["timestamp", "partition", "offset"]
    alive = h.select("plan_id", *order, "op", (F.col("op") == "create").cast("int").alias("__alive"))
    # The previous create or delete of the same plan, found without a per-plan window.
    steps = previous_in_key(alive, "plan_id", order, ["__alive"]).withColumn(
        "__d", F.col("__alive") - F.coalesce(F.col("__prev___alive"), F.lit(0))
    )

    # Running sum in global order without a single-task window: number the steps
    # in order, sum per block of consecutive numbers, then add the totals of all earlier blocks.
    numbered = number_in_order(steps, order, "__n")
    running = running_sum(numbered, "__n", "__d")
    return running.filter(F.col("op") == "create").select(
        "partition", "offset", "plan_id", F.col("__sum").cast("bigint").alias("live_count")
    )


def running_sum(df: DataFrame, seq: str, value: str, block: int = 1 << 20) -> DataFrame:
    """Add ``__sum`` = sum of ``value`` over rows with ``seq`` up to this row's.

    Rows are grouped into blocks of consecutive ``seq``; each block is summed in
    its own window partition and shifted by the totals of earlier blocks (one row
    per block), so no window spans the whole table.
    """
    from pyspark.sql import Window

    b = df.withColumn("__block", F.floor((F.col(seq) - 1) / F.lit(block)))
    totals = b.groupBy("__block").agg(F.sum(value).alias("__t"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__block", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    inner = Window.partitionBy("__block").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    return (
        b.join(F.broadcast(offsets), "__block")
        .withColumn("__sum", F.col("__off") + F.sum(value).over(inner))
        .drop("__block", "__off")
    )
