"""A log of plan requests served in order, each against the store that earlier ones left.

Requests for different plans do not touch each other, and a DELETE leaves no plan behind whatever
was there.  So the log is cut by plan and after every DELETE; each stretch is served in order by one
task that holds only the plan's current text.  A plan with very many requests is served in as many
stretches as it was deleted.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlake.functions import non_empty, strip_bom, with_json_field
from planlake.operators.documents import check_bodies, new_doc_id, stored_plans

REPLAYED = "request_id long, received_at timestamp, method string, plan_id string, outcome string, doc string, doc_id string"


def text_tag(doc: str) -> str:
    """The entity tag of a document's text, as ``planlake.functions.etag`` gives it."""
    raw = doc.encode()
    return f'"{len(raw):x}-{base64.b64encode(hashlib.sha1(raw).digest()).decode()[:27]}"'


def append_links(doc: str, patch: str) -> str:
    """The document with the patch's links whose id none of its own links has; unchanged if there are none."""
    plan = json.loads(doc.removeprefix("﻿"))
    links = plan.get("linkedPlanServices")
    links = links if isinstance(links, list) else []
    known = {link.get("objectId") for link in links if isinstance(link, dict)}
    new = [link for link in json.loads(patch).get("linkedPlanServices") or [] if link.get("objectId") not in known]
    return json.dumps({**plan, "linkedPlanServices": links + new}, separators=(",", ":")) if new else doc


def _serve(method: str, usable: bool, tag: str | None, body: str | None, doc: str | None) -> tuple[str, str | None]:
    """The outcome of one request and the plan's text after it (None: no such plan)."""
    if not usable:
        return "invalid", doc
    if method == "POST":
        return ("created", body) if doc is None else ("exists", doc)
    if doc is None:
        return "not_found", None
    if method == "DELETE":
        return "deleted", None
    same = tag is not None and tag == text_tag(doc)
    if method == "GET":
        return "not_modified" if same else "ok", doc
    if not same:
        return "precondition_failed", doc
    return "ok", body if method == "PUT" else append_links(doc, body)


def _serve_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve rows sorted by plan, stretch and request; a stored plan comes before its requests."""
    at, doc, doc_id = None, None, None
    for batch in batches:
        outcomes, docs, ids = [], [], []
        columns = (batch[c].to_pylist() for c in ("plan_id", "stretch", "method", "usable", "client_tag", "body", "doc_id"))
        for plan_id, stretch, method, usable, tag, body, own_id in zip(*columns):
            if at != (plan_id, stretch):
                at, doc, doc_id = (plan_id, stretch), None, None
            if method == "STORED":
                outcome, doc, doc_id = "stored", body, own_id
                changed = None
            else:
                before = doc
                outcome, doc = _serve(method, usable, tag, body, doc)
                doc_id = own_id if outcome == "created" else doc_id
                applied = outcome in ("created", "deleted") or outcome == "ok" and method != "GET"
                changed = (before if outcome == "deleted" else doc) if applied else None
            outcomes.append(outcome)
            docs.append(changed)
            ids.append(doc_id if changed is not None else None)
        kept = [batch[c] for c in ("request_id", "received_at", "method", "plan_id")]
        rows = pa.RecordBatch.from_arrays([*kept, *(pa.array(c, pa.string()) for c in (outcomes, docs, ids))],
                                          ["request_id", "received_at", "method", "plan_id", "outcome", "doc", "doc_id"])
        yield rows.filter(pa.array([o != "stored" for o in outcomes], pa.bool_()))


def replay_plan_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Every request's outcome when all are served in ``request_id`` order.

    Outcomes are those of ``apply_plan_requests``, but none is deferred.  Adds ``doc``, the plan's text after
    an applied change (before it, for a DELETE; null otherwise), and its ``doc_id``.
    """
    method = F.col("method")
    checked = check_bodies(requests)
    key = F.when(method == "POST", F.col("body_id")).otherwise(F.col("plan_id"))
    body = strip_bom(F.col("body"))
    # A plan keeps the id it was addressed by, whatever id its new body names.
    renamed = with_json_field(body, "objectId", F.col("key").cast("variant"))
    served = checked.withColumn("key", F.when(non_empty(key), key)).select(
        "request_id",
        "received_at",
        "method",
        F.col("key").alias("plan_id"),
        (F.col("key").isNotNull() & F.when(method.isin("POST", "PUT", "PATCH"), F.col("body_ok")).otherwise(method.isin("GET", "DELETE"))
         ).alias("usable"),
        "client_tag",
        F.when((method == "PUT") & F.col("body_ok") & (F.col("body_id") != F.col("key")), renamed).otherwise(body).alias("body"),
        new_doc_id(F.col("request_id")).alias("doc_id"),
    )
    # Only ids are sorted here, not bodies.
    earlier = Window.partitionBy("plan_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    deleted = F.count_if((F.col("method") == "DELETE") & F.col("usable")).over(earlier)
    stretches = served.where("plan_id IS NOT NULL").select("request_id", deleted.alias("stretch"))
    log = served.join(stretches, "request_id", "left").withColumn("stretch", F.coalesce("stretch", F.lit(0)))
    first = stored_plans(store, served.select("plan_id")).select(
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"), F.lit("STORED").alias("method"),
        F.col("sp_id").alias("plan_id"), F.lit(True).alias("usable"), F.lit(None).cast("string").alias("client_tag"),
        F.col("sp_doc").alias("body"), F.col("sp_doc_id").alias("doc_id"), F.lit(0).cast("long").alias("stretch"),
    )
    ordered = log.unionByName(first).repartition("plan_id", "stretch")
    ordered = ordered.sortWithinPartitions("plan_id", "stretch", F.col("request_id").asc_nulls_first())
    return ordered.mapInArrow(_serve_all, REPLAYED)


def replayed_changes(outcomes: DataFrame) -> DataFrame:
    """One change row per applied mutation, as ``planlake.operators.documents.change_log`` gives them."""
    op = F.when(F.col("method") == "POST", "create").when(F.col("method") == "DELETE", "delete").otherwise("update")
    return outcomes.where("doc IS NOT NULL").select(
        "plan_id", op.alias("op"), F.col("request_id").alias("seq"), F.col("received_at").alias("ts"), "doc", "request_id", "method", "doc_id"
    )
