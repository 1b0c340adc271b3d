"""Decoding broker records, request bodies and export-form documents (all inputs made up)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from planlake.functions import parse_json
from planlake.operators import events as E
from planlake.operators import search as X
from planlake.operators import validation as Q
from planlake.sources.events import decode_plan_events, instant
from planlake.sources.payloads import parse_plan_payloads
from tests.helpers import link, plan, plans, store

T = dt.datetime(2024, 5, 1)
RECORD = "topic string, partition int, offset long, key binary, value binary, headers array<struct<key:string,value:binary>>, timestamp timestamp"


def rec(topic, offset, value, headers=(), partition=0):
    v = None if value is None else (value if isinstance(value, str) else json.dumps(value)).encode()
    return (topic, partition, offset, b"k", v, [(k, x.encode()) for k, x in headers], T + dt.timedelta(seconds=offset))


def test_decode_labels_and_routes(spark):
    rows = [
        rec("care.plans", 1, {"eventType": "plan.created", "planId": "p1", "timestamp": "2024-05-01T10:00:00.000Z"}, [("event-type", "plan.created")]),
        rec("care.plans", 2, {"eventType": "plan.updated", "entityId": "p1"}, [("event-type", "plan.deleted"), ("event-type", "plan.updated")]),
        rec("care.plans", 3, {"eventType": "plan.renamed", "planId": "p1"}),
        rec("care.plans", 4, '{"eventType": "plan.cre'),
        rec("care.plans", 4, '{"eventType": "plan.cre'),                     # a replayed copy
        rec("care.plan-deleted", 1, {"eventType": "PLAN_DELETED", "planId": "p2"}),
        rec("care.plan-created", 1, {"eventType": "PLAN_CREATED", "plan": plan("p3")}),
        rec("care.analytics", 1, {"eventType": "analytics.event"}),
        rec("care.plans", 5, None),
    ]
    out = {(r.topic, r.offset): r for r in decode_plan_events(spark.createDataFrame(rows, RECORD)).collect()}
    assert len(out) == 7
    assert (out[("care.plans", 1)].op, out[("care.plans", 1)].plan_id) == ("create", "p1")
    assert out[("care.plans", 1)].event_time == dt.datetime(2024, 5, 1, 10, 0)
    second = out[("care.plans", 2)]
    assert (second.op, second.plan_id, second.header_type, second.header_agrees) == ("delete", "p1", "plan.deleted", False)
    assert out[("care.plans", 3)].op == "unknown"
    assert out[("care.plans", 4)].op == "malformed" and out[("care.plans", 4)].plan_id is None
    assert out[("care.plans", 5)].op == "malformed"
    assert (out[("care.plan-deleted", 1)].op, out[("care.plan-deleted", 1)].plan_id) == ("delete", "p2")
    assert out[("care.plan-created", 1)].plan_id == "p3"


def test_created_metrics_and_quality_issues(spark):
    legacy = {"eventType": "plan.created", "planId": "p1", "planCostShares": {"deductible": [{"amount": 3000}], "copay": 50}}
    bad = dict(plan("p9", plan_type=""), linkedPlanServices=[])
    bad["planCostShares"]["deductible"] = 200000
    rows = [rec("care.plans", 1, legacy, [("event-type", "plan.created")]),
            rec("care.plan-created", 2, {"eventType": "PLAN_CREATED", "plan": bad})]
    dec = decode_plan_events(spark.createDataFrame(rows, RECORD))
    m = E.created_event_metrics(dec).first()
    assert (m.deductible_metric, m.copay_metric) == (3000.0, 50.0)
    q = E.event_quality_issues(dec).first()
    assert q.issue_count == 3 and q.plan_id == "p9"


def test_token_search_is_unicode_aware(spark):
    p = plans(spark, [plan("p-000001", links=[link("l1", "s1", "Urgent-care VISIT (child)", 1, 1),
                                               link("l2", "s2", "Visitation", 1, 1),
                                               link("l3", "s3", "Ärztliche Beratung", 1, 1)])])
    nodes = X.shred_plans(p)
    assert [r.name for r in X.search_nodes(nodes, "name", "visit").collect()] == ["Urgent-care VISIT (child)"]
    assert X.search_nodes(nodes, "name", "ärztliche").count() == 1
    assert X.search_nodes(nodes, "relation", "linkedService").count() == 3
    kids = X.related_nodes(nodes, "linkedService", F.col("name").contains("Beratung"), "has_child").collect()
    assert [r.object_id for r in kids] == ["l3"]


def test_payloads_with_bom_and_lines(spark):
    # Made up for the test: a pretty-printed body behind a byte-order mark, an array, a number id.
    body = "﻿" + json.dumps(plan("p-000001"), indent=2)
    bodies = spark.createDataFrame([(1, body), (2, "[1, 2]"), (3, '{"objectId": 5}'), (4, "{oops")], "request_id long, body string")
    out = {r.request_id: r for r in parse_plan_payloads(bodies).collect()}
    assert not out[1].malformed and out[1].object_id == "p-000001" and out[1].links_count == 0 and out[1].deductible == 2000
    assert not out[2].malformed and out[2].object_id is None
    assert out[3].object_id is None
    assert out[4].malformed


def test_conform_casts_numeric_text_and_rejects_blanks(spark):
    ok = plan("p-000001")
    ok["planCostShares"]["deductible"] = " 1500.50 "
    blank = plan("p-000002", org="")
    bad_num = plan("p-000003")
    bad_num["planCostShares"]["copay"] = "ten"
    out = {r.doc_id: r for r in Q.conform_plans(store(spark, [ok, blank, bad_num])).collect()}
    assert out["d0001"].accepted and out["d0001"].deductible == 1500.5
    assert not out["d0002"].accepted
    assert not out["d0003"].accepted and out["d0003"].copay is None


def test_text_after_a_json_value_and_partial_times(spark):
    rows = [('{"a":1}', "2024-01-02T03:04:05Z"), ('{"a":1} xyz', "2024"), ("[1]]", "10:00"), ("null", None), ("", "2024-01-02T03:04:05.5+01:00")]
    got = spark.createDataFrame(rows, "t string, at string").select(parse_json("t").isNotNull().alias("ok"), instant(F.col("at")).alias("at"))
    assert [(r.ok, r.at is not None) for r in got.collect()] == [(True, True), (False, False), (False, False), (True, False), (False, True)]


def test_invalid_utf8_is_malformed(spark):
    rows = [("care.plans", 0, 1, bytearray(b'{"planId":"\xff"}'), [], dt.datetime(2024, 1, 1))]
    schema = "topic string, partition int, offset long, value binary, headers array<struct<key string, value binary>>, timestamp timestamp"
    assert [r.op for r in decode_plan_events(spark.createDataFrame(rows, schema)).collect()] == ["malformed"]
