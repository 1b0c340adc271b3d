"""A log of requests served in order, against a plain loop over a dictionary."""

import json
import random

from pyspark.sql import functions as F

from planlake.functions import parse_json
from planlake.operators import documents as D
from planlake.operators.replay import append_links, replay_plan_requests, replayed_changes, text_tag
from tests.helpers import link, plan, store
from tests.test_documents import requests


def made_up_log(stored):
    """Requests on few plans; tags are often those the plan has at that moment in a plain replay."""
    rng, rows, outcomes = random.Random(11), [], []
    plans = dict(stored)
    for i in range(1, 401):
        pid = rng.choice(["hot", "hot", "plan-a", "plan-b", "plan-c", "none", ""])
        method = rng.choice(["POST", "PUT", "PUT", "PATCH", "PATCH", "DELETE", "GET"])
        tag = text_tag(plans[pid]) if pid in plans and rng.random() < 0.8 else rng.choice([None, "*"])
        body = None
        if method in ("POST", "PUT"):
            body = json.dumps(plan(pid if rng.random() < 0.8 or method == "POST" else "other", deductible=i, links=[link(f"l{i}", "s", "n", 1, 2)]))
        elif method == "PATCH":
            body = json.dumps({"objectId": pid, "objectType": "plan", "linkedPlanServices": [link(f"l{rng.randint(1, i)}", "s", "n", 1, 2)]})
        if body and rng.random() < 0.1:
            body = body[:-5]
        valid = body is None or body.endswith("}") and json.loads(body)["objectId"] != ""
        rows.append((method, None if method == "POST" else pid, tag, body))
        if pid == "" or method in ("POST", "PUT", "PATCH") and not valid:
            outcome = "invalid"
        elif method == "POST":
            outcome = "exists" if pid in plans else "created"
            plans.setdefault(pid, body)
        elif pid not in plans:
            outcome = "not_found"
        elif method == "DELETE":
            outcome = "deleted"
            del plans[pid]
        elif method == "GET":
            outcome = "not_modified" if tag == text_tag(plans[pid]) else "ok"
        elif tag != text_tag(plans[pid]):
            outcome = "precondition_failed"
        else:
            outcome = "ok"
            if method == "PATCH":
                plans[pid] = append_links(plans[pid], body)
            elif json.loads(body)["objectId"] == pid:
                plans[pid] = body
            else:
                # The text of a renamed body is free, so no later tag may rest on it.
                rows.append(("DELETE", pid, None, None))
                outcomes.append(outcome)
                outcome = "deleted"
                del plans[pid]
        outcomes.append(outcome)
    return rows, outcomes, plans


def test_replay_equals_a_plain_loop(spark):
    first = {"plan-a": json.dumps(plan("plan-a")), "rest": json.dumps(plan("rest"))}
    docs = store(spark, [json.dumps(plan("plan-a", deductible=1)), first["plan-a"], first["rest"]])
    rows, wanted, plans = made_up_log(first)
    got = replay_plan_requests(requests(spark, rows), docs).checkpoint()
    assert {r.request_id: r.outcome for r in got.collect()} == dict(enumerate(wanted, 1))
    assert {"created", "deleted", "ok", "precondition_failed", "exists", "not_modified"} <= set(wanted)
    final = D.next_store(docs, replayed_changes(got)).collect()
    assert sorted((json.loads(r.doc) for r in final), key=str) == sorted(map(json.loads, plans.values()), key=str)


def test_a_replaced_plan_is_the_one_found(spark):
    newest = json.dumps(plan("p", deductible=2))
    docs = store(spark, [json.dumps(plan("p", deductible=1)), newest])
    docs = docs.withColumn("written_at", F.col("written_at") + F.expr("INTERVAL 900 DAYS"))  # later than the request
    out = D.apply_plan_requests(requests(spark, [("PUT", "p", text_tag(newest), json.dumps(plan("p", deductible=3)))]), docs)
    after = D.next_store(docs, D.change_log(out)).collect()
    assert [json.loads(r.doc)["planCostShares"]["deductible"] for r in after] == [3]


def test_only_one_json_value_is_json(spark):
    texts = ['{"a":1}', ' [1,2] ', '{"a":1},"x":2', '{"a":1},{"b":2}', "1,2", "", "1]", '5', '"x"', "null", '{"a":1} x', None, '{"a":1}]']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = {r.i for r in rows.where(parse_json(F.col("t")).isNotNull()).collect()}
    assert good == {0, 1, 7, 8, 9}
