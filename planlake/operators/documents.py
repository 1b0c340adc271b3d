"""Bulk document mutations: the plan API's requests applied as table operations.

A batch of requests ``(request_id, received_at, method, plan_id, client_tag,
body)`` is applied to a plan store ``(doc_id, doc, written_at)``.  Each request
gets an outcome in place of an HTTP status: ``created``, ``ok``, ``deleted``,
``not_modified``, ``exists``, ``invalid``, ``not_found``,
``precondition_failed`` or ``deferred``.

A conditional request depends on the state left by earlier requests for the
same plan, so one call applies only the earliest request per plan id; later ones
are reported ``deferred`` and belong in the next batch.  The earliest request is
found with an aggregate (combined map-side), not a window, so a plan id that
receives a large share of requests is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions import etag, non_empty, parse_json, strip_bom, with_json_field, with_value
from planlake.operators.validation import validate_patch_schema, validate_plan_schema
from planlake.schemas import PATCH, PLAN
from planlake.sources.plans import representing_rows, with_plan_fields

MUTATIONS = ("POST", "PUT", "PATCH", "DELETE")


def fingerprint_plans(store: DataFrame) -> DataFrame:
    """Entity tag of every stored row: byte length and SHA-1 of the exact text."""
    return store.select("doc_id", etag("doc").alias("tag"))


def stored_plans(store: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The row that stands for each stored plan id, with its tag: ``sp_id, sp_doc_id, sp_doc, sp_tag``.

    With ``wanted(plan_id)`` only those plans are looked up, so that a small batch of requests does not
    shuffle the text of the whole store.
    """
    parsed = store if "objectId" in store.columns else with_plan_fields(store)
    if wanted is not None:
        parsed = parsed.join(wanted.select(F.col("plan_id").alias("objectId")).distinct(), "objectId", "left_semi")
    rep = representing_rows(parsed.select("doc_id", "doc", "written_at", "objectId")).filter(non_empty("objectId"))
    return rep.select(
        F.col("objectId").alias("sp_id"),
        F.col("doc_id").alias("sp_doc_id"),
        F.col("doc").alias("sp_doc"),
        etag("doc").alias("sp_tag"),
    )


def lookup_plans(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Fetch the stored plan of every request's ``plan_id`` (exact match); misses have ``found`` false."""
    hits = requests.join(stored_plans(store, requests), F.col("plan_id") == F.col("sp_id"), "left")
    return hits.select(
        "request_id",
        "plan_id",
        F.col("sp_id").isNotNull().alias("found"),
        F.col("sp_doc_id").alias("doc_id"),
        F.col("sp_doc").alias("doc"),
    )


def changed_plans(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Conditional read: found plans whose tag differs from the caller's (or the caller has none)."""
    hits = requests.join(stored_plans(store, requests), F.col("plan_id") == F.col("sp_id"))
    return hits.filter(F.col("client_tag").isNull() | (F.col("client_tag") != F.col("sp_tag"))).select(
        "request_id", F.col("sp_doc_id").alias("doc_id"), F.col("sp_tag").alias("tag"), F.col("sp_doc").alias("doc")
    )


def check_bodies(requests: DataFrame) -> DataFrame:
    """Adds ``body_ok`` (JSON and schema-valid for its method) and ``body_id`` (the body's objectId)."""
    plan_bodies = requests.filter(F.col("method").isin("POST", "PUT") & F.col("body").isNotNull())
    patch_bodies = requests.filter((F.col("method") == "PATCH") & F.col("body").isNotNull())
    checked = (
        validate_plan_schema(plan_bodies.select("request_id", "body"))
        .unionByName(validate_patch_schema(patch_bodies.select("request_id", "body")))
        .select("request_id", F.col("valid").alias("body_ok"))
    )
    out = requests.join(checked, "request_id", "left")
    oid = F.try_variant_get(parse_json(strip_bom(F.col("body"))), "$.objectId", "variant")
    # Only a JSON string counts as an id.
    body_id = F.when(F.schema_of_variant(oid) == "STRING", F.try_variant_get(oid, "$", "string"))
    return with_value(out, "body_id", body_id).withColumn("body_ok", F.coalesce(F.col("body_ok"), F.lit(False)))


def _earliest(requests: DataFrame, key: str) -> DataFrame:
    """``deferred`` = a smaller request_id exists for the same key (null keys never defer)."""
    first = requests.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("request_id").alias("__first"))
    return requests.join(first, key, "left").withColumn(
        "deferred", F.coalesce(F.col("request_id") > F.col("__first"), F.lit(False))
    ).drop("__first")


def apply_plan_requests(requests: DataFrame, store: DataFrame, without_id: str = "invalid") -> DataFrame:
    """The outcome of every request of the batch, with what an applied mutation needs.
    Requests with a usable body but no plan id get ``without_id``.  Columns:
    ``request_id, method, received_at, key, outcome, client_tag, body, sp_doc_id, sp_doc, sp_tag``."""
    checked = check_bodies(requests)
    keyed = checked.withColumn(
        "key", F.when(F.col("method") == "POST", F.col("body_id")).otherwise(F.col("plan_id"))
    ).withColumn("key", F.when(non_empty("key"), F.col("key")))
    needs_body = F.col("method").isin("POST", "PUT", "PATCH")
    invalid = (needs_body & ~F.col("body_ok")) | ~F.col("method").isin(*MUTATIONS, "GET")
    # An invalid request holds its plan's turn like any other.
    stored = stored_plans(store, keyed.select(F.col("key").alias("plan_id")))
    rows = _earliest(keyed.withColumn("invalid", invalid), "key").join(stored, F.col("key") == F.col("sp_id"), "left")
    found = F.col("sp_id").isNotNull()
    tag_ok = F.coalesce(F.col("client_tag") == F.col("sp_tag"), F.lit(False))
    m = F.col("method")
    outcome = (
        F.when(F.col("deferred"), F.lit("deferred"))
        .when(F.col("invalid"), F.lit("invalid"))
        .when(F.col("key").isNull(), F.lit(without_id))
        .when(m == "POST", F.when(found, F.lit("exists")).otherwise(F.lit("created")))
        .when(~found, F.lit("not_found"))
        .when(m.isin("PUT", "PATCH"), F.when(tag_ok, F.lit("ok")).otherwise(F.lit("precondition_failed")))
        .when(m == "GET", F.when(tag_ok, F.lit("not_modified")).otherwise(F.lit("ok")))
        .otherwise(F.lit("deleted"))
    )
    return rows.select(
        "request_id", "method", "received_at", "key", outcome.alias("outcome"), "client_tag", "body", "sp_doc_id", "sp_doc", "sp_tag"
    )


def _links_of(text: Column, schema) -> Column:
    return F.coalesce(F.from_json(strip_bom(text), schema).getField("linkedPlanServices"), F.array().cast(schema["linkedPlanServices"].dataType))


def patched_links(stored_doc: Column, patch_body: Column) -> Column:
    """Stored links unchanged and in order, then the patch's links whose id no stored link has."""
    old = _links_of(stored_doc, PLAN)
    new = _links_of(patch_body, PATCH)
    added = F.filter(new, lambda n: ~F.coalesce(F.exists(old, lambda o: o["objectId"] == n["objectId"]), F.lit(False)))
    return F.concat(old, added)


def append_plan_services(outcomes: DataFrame) -> DataFrame:
    """PATCH outcomes with the number of appended links and the new link count."""
    p = outcomes.filter(F.col("method") == "PATCH")
    links = patched_links(F.col("sp_doc"), F.col("body"))
    old_n = F.size(_links_of(F.col("sp_doc"), PLAN))
    ok = F.col("outcome") == "ok"
    return p.select(
        "request_id",
        F.col("key").alias("plan_id"),
        "outcome",
        F.when(ok, F.size(links) - old_n).cast("int").alias("appended"),
        F.when(ok, F.size(links)).cast("int").alias("links_count"),
    )


def delete_plans(outcomes: DataFrame, store: DataFrame) -> DataFrame:
    """DELETE outcomes with the ascending doc ids of every removed stored row."""
    d = outcomes.filter(F.col("method") == "DELETE")
    parsed = store if "objectId" in store.columns else with_plan_fields(store)
    deleted_ids = d.filter(F.col("outcome") == "deleted").select(F.col("key").alias("objectId")).distinct()
    removed = (
        parsed.select("objectId", "doc_id")
        .join(deleted_ids, "objectId", "left_semi")
        .groupBy("objectId")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("before_doc_ids"))
    )
    return d.join(removed, F.col("key") == F.col("objectId"), "left").select(
        "request_id",
        F.col("key").alias("plan_id"),
        "outcome",
        F.when(F.col("outcome") == "deleted", F.col("before_doc_ids")).alias("before_doc_ids"),
    )


def new_doc_id(request_id: Column) -> Column:
    """A 24-hex document id derived from the request that created the document."""
    return F.substring(F.sha1(F.concat(F.lit("planlake-request-"), request_id.cast("string"))), 1, 24)


def change_log(outcomes: DataFrame) -> DataFrame:
    """One change row per applied mutation: ``plan_id, op, seq, ts, doc, request_id, method``.
    ``doc`` is the plan after the change, or the before-image for deletes."""
    applied = outcomes.filter(
        F.col("outcome").isin("created", "deleted") | ((F.col("outcome") == "ok") & F.col("method").isin("PUT", "PATCH"))
    )
    old, new = (
        F.coalesce(F.try_variant_get(parse_json(strip_bom(F.col(c))), "$.linkedPlanServices", "array<variant>"),
                   F.array().cast("array<variant>"))
        for c in ("sp_doc", "body")
    )
    id_of = lambda link: F.try_variant_get(link, "$.objectId", "string")
    added = F.filter(new, lambda n: ~F.coalesce(F.exists(old, lambda o: id_of(o) == id_of(n)), F.lit(False)))
    patched = with_json_field(strip_bom(F.col("sp_doc")), "linkedPlanServices", F.to_variant_object(F.concat(old, added)))
    # A plan is stored under the id it was addressed by, whatever id its new body names.
    body = strip_bom(F.col("body"))
    replaced = F.when(F.get_json_object(body, "$.objectId") == F.col("key"), body).otherwise(
        with_json_field(body, "objectId", F.col("key").cast("variant"))
    )
    doc = (
        F.when(F.col("method") == "DELETE", F.col("sp_doc"))
        .when(F.col("method") == "PATCH", patched)
        .when(F.col("method") == "PUT", replaced)
        .otherwise(body)
    )
    op = F.when(F.col("method") == "POST", F.lit("create")).when(F.col("method") == "DELETE", F.lit("delete")).otherwise(F.lit("update"))
    return applied.select(
        F.col("key").alias("plan_id"),
        op.alias("op"),
        F.col("request_id").alias("seq"),
        F.col("received_at").alias("ts"),
        doc.alias("doc"),
        "request_id",
        "method",
        F.coalesce(F.col("sp_doc_id"), new_doc_id(F.col("request_id"))).alias("doc_id"),
    )


def next_store(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The store after the changes: every row of a changed plan's id gives way to the plan's last text,
    or to none if it was deleted."""
    parsed = store if "objectId" in store.columns else with_plan_fields(store)
    last = changes.groupBy(F.col("plan_id").alias("objectId")).agg(F.max_by(F.struct("op", "doc_id", "doc", "ts"), "seq").alias("last"))
    kept = parsed.join(last.select("objectId"), "objectId", "left_anti").select("doc_id", "doc", "written_at")
    return kept.unionByName(last.where("last.op <> 'delete'").select("last.doc_id", "last.doc", F.col("last.ts").alias("written_at")))
