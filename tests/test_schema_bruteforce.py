"""Strict schema checks against a plain-Python validator of the same rules, on every request body."""

import datetime as dt
import json

from pyspark.sql import functions as F

from planlake.operators import validation as Q

COST = {"deductible": "number", "_org": "string", "copay": "number", "objectId": "string", "objectType": "string"}
SERVICE = {"_org": "string", "objectId": "string", "objectType": "string", "name": "string"}
LINK = {"_org": "string", "objectId": "string", "objectType": "string", "linkedService": ("object", SERVICE),
        "planserviceCostShares": ("object", COST)}
PLAN = {"_org": "string", "objectId": "string", "objectType": "string", "planType": "string", "creationDate": "date",
        "planCostShares": ("object", COST), "linkedPlanServices": ("array", LINK)}
PATCH = {"objectId": "string", "objectType": "string", "linkedPlanServices": ("array", LINK)}


def kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool) or v is None:
        return "other"
    return "number"


def iso_date(s):
    if len(s) != 10 or s[4] != "-" or s[7] != "-" or not (s[:4] + s[5:7] + s[8:]).isdigit():
        return False
    try:
        dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
        return True
    except ValueError:
        return False


def errors(obj, spec):
    n = 0
    for key, want in spec.items():
        if key not in obj:
            n += 1
            continue
        v = obj[key]
        if isinstance(want, tuple):
            shape, sub = want
            if kind(v) != shape:
                n += 1
            elif shape == "object":
                n += errors(v, sub)
            else:
                n += sum(errors(e, sub) if isinstance(e, dict) else 1 for e in v)
        elif want == "date":
            n += 0 if isinstance(v, str) and iso_date(v) else 1
        elif kind(v) != want:
            n += 1
    return n


def check(body, spec, allowed=None):
    text = body[1:] if body.startswith("﻿") else body
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return 1
    n = errors(doc, spec)
    if allowed is not None:
        n += sum(1 for k in doc if k not in allowed)
    return n


def test_plan_and_patch_bodies_match_python(spark, sf01):
    req = spark.read.parquet(f"{sf01}/plan_requests.parquet").filter(F.col("body").isNotNull())
    plans = req.filter(F.col("method").isin("POST", "PUT")).select("request_id", "body")
    patches = req.filter(F.col("method") == "PATCH").select("request_id", "body")
    for bodies, spec, allowed, op in [(plans, PLAN, None, Q.validate_plan_schema), (patches, PATCH, list(PATCH), Q.validate_patch_schema)]:
        got = {r.request_id: r.error_count for r in op(bodies).collect()}
        want = {r.request_id: check(r.body, spec, allowed) for r in bodies.collect()}
        assert got == want


def _tag(text):
    import base64
    import hashlib

    raw = text.encode("utf-8")
    return '"' + format(len(raw), "x") + "-" + base64.b64encode(hashlib.sha1(raw).digest()).decode()[:27] + '"'


def test_request_outcomes_match_python(spark, sf01):
    from planlake.operators import documents as D

    req = spark.read.parquet(f"{sf01}/plan_requests.parquet")
    docs = spark.read.parquet(f"{sf01}/plan_docs.parquet").select("doc_id", "doc", "written_at")
    stored = {}
    for r in sorted(docs.collect(), key=lambda r: (r.written_at, r.doc_id)):
        try:
            oid = json.loads(r.doc).get("objectId")
        except ValueError:
            oid = None
        if isinstance(oid, str) and oid:
            stored[oid] = r.doc
    rows = sorted(req.collect(), key=lambda r: r.request_id)
    keyed = []
    for r in rows:
        key, ok = r.plan_id, True
        if r.method in ("POST", "PUT", "PATCH"):
            spec, allowed = (PATCH, list(PATCH)) if r.method == "PATCH" else (PLAN, None)
            ok = r.body is not None and check(r.body, spec, allowed) == 0
            if r.method == "POST":
                try:
                    body = json.loads(r.body[1:] if r.body and r.body.startswith("﻿") else (r.body or ""))
                    key = body.get("objectId") if isinstance(body, dict) and isinstance(body.get("objectId"), str) else None
                except ValueError:
                    key = None
        key = key or None
        keyed.append((r, key, ok and key is not None and r.method in ("POST", "PUT", "PATCH", "DELETE", "GET")))
    first = {}
    for r, key, _ in keyed:
        if key is not None:
            first.setdefault(key, r.request_id)
    want = {}
    for r, key, valid in keyed:
        if key is not None and first[key] != r.request_id:
            want[r.request_id] = "deferred"
        elif not valid:
            want[r.request_id] = "invalid"
        elif r.method == "POST":
            want[r.request_id] = "exists" if key in stored else "created"
        elif key not in stored:
            want[r.request_id] = "not_found"
        elif r.method in ("PUT", "PATCH"):
            want[r.request_id] = "ok" if r.client_tag == _tag(stored[key]) else "precondition_failed"
        elif r.method == "GET":
            want[r.request_id] = "not_modified" if r.client_tag == _tag(stored[key]) else "ok"
        else:
            want[r.request_id] = "deleted"
    got = {r.request_id: r.outcome for r in D.apply_plan_requests(req, docs).collect()}
    assert got == want
