"""The create / read / replace / patch / delete scenario as bulk request batches."""

import datetime as dt
import json

from pyspark.sql import functions as F

from planlake.functions import etag
from planlake.operators import documents as D
from planlake.operators import search as X
from planlake.sources.plans import with_plan_fields
from tests.helpers import link, one_plan, plan, store

T0 = dt.datetime(2024, 3, 1)
SCHEMA = "request_id long, received_at timestamp, method string, plan_id string, client_tag string, body string"


def requests(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=i), *r) for i, r in enumerate(rows, 1)], SCHEMA)


def outcomes(spark, reqs, docs):
    return {r.request_id: r.outcome for r in D.apply_plan_requests(reqs, docs).collect()}


def tag_of(spark, text):
    return spark.range(1).select(etag(F.lit(text)).alias("t")).first().t


def test_lifecycle(spark):
    empty = spark.createDataFrame([], "doc_id string, doc string, written_at timestamp")
    body = json.dumps(one_plan())
    out = D.apply_plan_requests(requests(spark, [("POST", None, None, body)]), empty)
    assert [r.outcome for r in out.collect()] == ["created"]
    docs = D.next_store(empty, D.change_log(out)).checkpoint()
    tag = tag_of(spark, body)
    assert outcomes(spark, requests(spark, [("GET", "plan-f1-0001", tag, None)]), docs) == {1: "not_modified"}

    replaced = json.dumps(plan("plan-f1-0001", "outOfNetwork", deductible=3000, copay=50))
    assert outcomes(spark, requests(spark, [("PUT", "plan-f1-0001", None, replaced)]), docs) == {1: "precondition_failed"}
    out = D.apply_plan_requests(requests(spark, [("PUT", "plan-f1-0001", tag, replaced)]), docs)
    assert [r.outcome for r in out.collect()] == ["ok"]
    docs = D.next_store(docs, D.change_log(out)).checkpoint()
    new_tag = tag_of(spark, replaced)
    assert new_tag != tag

    patch = json.dumps({"objectId": "plan-f1-0001", "objectType": "plan",
                        "linkedPlanServices": [link("ps-3", "svc-c", "Vision", 500, 100)]})
    out = D.apply_plan_requests(requests(spark, [("PATCH", "plan-f1-0001", new_tag, patch)]), docs)
    res = D.append_plan_services(out).first()
    assert (res.outcome, res.appended, res.links_count) == ("ok", 1, 1)
    docs = D.next_store(docs, D.change_log(out)).checkpoint()
    assert X.shred_plans(with_plan_fields(docs)).count() == 5

    out = D.apply_plan_requests(requests(spark, [("DELETE", "plan-f1-0001", None, None)]), docs)
    deleted = D.delete_plans(out, docs).first()
    assert deleted.outcome == "deleted" and deleted.before_doc_ids is not None
    docs = D.next_store(docs, D.change_log(out)).checkpoint()
    assert docs.count() == 0
    assert outcomes(spark, requests(spark, [("GET", "plan-f1-0001", None, None)]), docs) == {1: "not_found"}


def test_batch_rules(spark):
    docs = store(spark, [one_plan()])
    tag = tag_of(spark, docs.first().doc)
    dup = json.dumps(one_plan())
    fresh = json.dumps(plan("plan-new-01"))
    rows = [
        ("POST", None, None, dup),                      # stored already
        ("POST", None, None, fresh),                    # created
        ("POST", None, None, fresh),                    # same id later in the batch
        ("POST", None, None, '{"objectId": "x"'),       # made up: truncated body
        ("PUT", "plan-missing", tag, fresh),            # nothing stored under that id
        ("PATCH", "plan-f1-0001", "*", json.dumps({"objectId": "plan-f1-0001", "objectType": "plan", "linkedPlanServices": []})),
        ("GET", "plan-f1-0001", None, None),            # deferred behind the first POST
        ("DELETE", None, None, None),                   # no id
    ]
    assert outcomes(spark, requests(spark, rows), docs) == {
        1: "exists", 2: "created", 3: "deferred", 4: "invalid", 5: "not_found",
        6: "deferred", 7: "deferred", 8: "invalid",
    }


def test_patch_keeps_stored_links_and_appends_repeats(spark):
    docs = store(spark, [one_plan()])
    tag = tag_of(spark, docs.first().doc)
    extra = link("ps-9", "svc-z", "New", 1, 1)
    patch = json.dumps({"objectId": "plan-f1-0001", "objectType": "plan",
                        "linkedPlanServices": [link("ps-f1-1", "svc-a", "Changed", 9, 9), extra, extra]})
    out = D.apply_plan_requests(requests(spark, [("PATCH", "plan-f1-0001", tag, patch)]), docs)
    res = D.append_plan_services(out).first()
    assert (res.appended, res.links_count) == (2, 4)


def test_changed_documents_keep_their_keys_and_id(spark):
    stored = one_plan() | {"extra": {"kept": [1, None]}}
    text = json.dumps(stored)
    tag = store(spark, [text]).select(etag("doc")).first()[0]
    patch = {"objectId": "plan-f1-0001", "objectType": "plan", "linkedPlanServices": [link("ps-new", "svc-n", "New", 1, 2)]}
    other = json.dumps(plan("another-id-1") | {"note": 'a "b"'})
    for row, check in (
        (("PATCH", "plan-f1-0001", tag, json.dumps(patch)), lambda d: (d["extra"], len(d["linkedPlanServices"])) == ({"kept": [1, None]}, 3)),
        (("PUT", "plan-f1-0001", tag, other), lambda d: (d["objectId"], d["note"]) == ("plan-f1-0001", 'a "b"')),
    ):
        done = D.apply_plan_requests(requests(spark, [row]), store(spark, [text]))
        done = spark.createDataFrame(done.collect(), done.schema)  # the job writes the outcomes first, too
        assert check(json.loads(D.change_log(done).first()["doc"]))


def test_invalid_request_holds_its_plans_turn(spark):
    rows = [("PUT", "plan-f1-0001", None, "{}"), ("DELETE", "plan-f1-0001", None, None), ("DELETE", None, None, None)]
    done = D.apply_plan_requests(requests(spark, rows), store(spark, [one_plan()]), without_id="not_found")
    assert {r.request_id: r.outcome for r in done.collect()} == {1: "invalid", 2: "deferred", 3: "not_found"}
