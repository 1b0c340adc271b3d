"""Stores compared plan by plan, the dashboard of a change feed, and service prices; all rows are made up."""

import datetime as dt
import json
import statistics
from planlake.operators.reconcile import reconcile_plan_stores, store_counts, warehouse_rows
from planlake.operators.search import shred_plans
from tests.helpers import link, plan, plans


def test_missing_leftover_and_stale_plans(spark):
    scan, visit = link("l1", "s1", "Scan", 1, 2), link("l2", "s2", "Visit", 3, 4)
    a, b, c, d = (plan(f"plan-{x}", links=[scan, visit]) for x in "abcd")
    undated = plan("plan-e", date="soon")
    source = plans(spark, [a, b, c, undated, plan("")])
    # b has another service name in the index, and another cost in the warehouse.
    index = plans(spark, [plan("plan-a", links=[visit, scan]), plan("plan-b", links=[link("l1", "s1", "X-ray", 1, 2), visit]), d])
    warehouse = plans(spark, [a, plan("plan-b", copay=24), c, plan("plan-e")])
    report = reconcile_plan_stores(source, shred_plans(index), warehouse_rows(warehouse))
    assert {r.plan_id[-1]: tuple(r)[1:] for r in report.collect()} == {
        "a": (True, True, True, False, False),
        "b": (True, True, True, True, True),
        "c": (True, False, True, False, False),
        "d": (False, True, False, False, False),
        "e": (True, False, True, False, True),
    }
    assert dict(map(tuple, store_counts(report).collect())) == {"source": 4, "index": 3, "warehouse": 4}
