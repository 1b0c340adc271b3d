"""Hand-worked scenarios on small made-up plans."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from planlake.functions.keys import number_in_order
from planlake.operators import analytics as A
from planlake.operators import search as X
from planlake.operators import validation as Q
from planlake.operators import warehouse as W
from tests.helpers import link, one_plan, plan, plans, store

AS_OF = dt.date(2025, 1, 1)


def test_one_plan_totals_nodes_and_rules(spark):
    p = plans(spark, [one_plan()])
    flat = A.flatten_plans(p).first()
    assert flat.total_cost == 2023 and flat.services_count == 2
    svc = sorted(r.deductible + r.copay for r in A.explode_plan_services(p).collect())
    assert svc == [10, 185]
    assert X.shred_plans(p).count() == 8
    results = Q.plan_rule_results(p, AS_OF).collect()
    assert len(results) == 10 and all(r.passed for r in results)
    stats = A.cost_stats_by_type(p).first()
    assert stats.stddev_total_cost is None
    assert A.cost_anomalies_by_type(p).count() == 0


def test_calendar_attributes(spark):
    cal = W.build_calendar(spark, dt.date(2017, 1, 1), dt.date(2017, 12, 31))
    row = cal.filter(F.col("date_key") == 20171212).first()
    assert (row.quarter, row.day_of_week, row.day_name, row.week_of_year) == (4, 2, "Tuesday", 50)
    first = cal.filter(F.col("date_key") == 20170101).first()
    assert first.week_of_year == 52 and first.is_weekend and first.day_of_week == 0
    assert W.build_calendar(spark).count() == 5113


def test_invalid_body_has_nine_errors(spark):
    # Made up for the test: a body with a string deductible, a negative copay and only an id.
    body = json.dumps({"objectId": "plan-bad", "planCostShares": {"deductible": "2000", "copay": -100}})
    bodies = spark.createDataFrame([(1, body), (2, "{not json"), (3, "﻿" + json.dumps(one_plan()))], "request_id long, body string")
    out = {r.request_id: r for r in Q.validate_plan_schema(bodies).collect()}
    assert out[1].error_count == 9 and not out[1].valid
    assert out[2].error_count is None and not out[2].valid
    assert out[3].valid and out[3].error_count == 0


def test_seven_plans_dates_and_totals(spark):
    docs = [plan("p-00001", date="12-12-2017", deductible=2500, copay=25, org="o1"),
            plan("p-00002", "outOfNetwork", "01-15-2018", 3000, 30, org="o2")]
    docs += [plan(f"p-0000{i}", date=f"01-{i}-2018", deductible=1000 + 500 * i, copay=10 + 5 * i, org=f"o{i}") for i in range(3, 8)]
    p = plans(spark, docs)
    m = A.plan_metrics(p).first()
    assert (m.total_plans, m.plan_types_count, m.organizations_count, m.total_cost) == (7, 2, 7, 23230)
    assert round(m.avg_deductible, 2) == 3285.71 and round(m.avg_copay, 2) == 32.86
    months = {(r.year, r.month): r.plans_count for r in A.monthly_trends(p).collect()}
    assert months == {(2017, 12): 1, (2018, 1): 6}
    bodies = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "request_id long, body string")
    assert all(not r.valid for r in Q.validate_plan_schema(bodies).collect())
    assert all(r.passed for r in Q.plan_rule_results(p, AS_OF).filter("rule = 'valid_date_format'").collect())


@pytest.mark.parametrize(
    "doc,rule,passed",
    [
        (plan("abcde"), "object_id_format", False),
        (plan("abcdef"), "object_id_format", True),
        (plan("p-000001", deductible=49990, copay=10), "reasonable_cost_ranges", True),
        (plan("p-000001", deductible=49990.01, copay=10), "reasonable_cost_ranges", False),
        (plan("p-000001", date="2099-01-01"), "recent_creation_date", False),
        (plan("p-000001", date="2017-02-30"), "valid_date_format", False),
        (plan("p-000001", copay=-1), "positive_costs", False),
        (plan("p-000001", links=[link("l1", "s1", "x", -5, 0)]), "service_costs_consistency", False),
        (plan("p-000001", links=[link("l1", "s1", "x", 1, 1), link("l2", "s2", "y", 1, 1)]), "unique_object_ids", True),
        (plan("p-000001", links=[link("l1", "s1", "x", 1, 1), link("l1", "s2", "y", 1, 1)]), "unique_object_ids", False),
        (plan("p-000001", plan_type="HMO"), "valid_plan_type", False),
        (dict(plan("p-000001"), _org=""), "required_fields_present", False),
    ],
)
def test_rule_edges(spark, doc, rule, passed):
    row = Q.plan_rule_results(plans(spark, [doc]), AS_OF).filter(F.col("rule") == rule).first()
    assert row.passed is passed


def test_verdicts(spark):
    docs = [plan("p-000001"), plan("abc"), plan("p-000003", plan_type="gold")]
    out = {r.doc_id: r.status for r in Q.validate_plans(plans(spark, docs), AS_OF).collect()}
    assert out == {"d0001": "passed", "d0002": "warning", "d0003": "failed"}
    summary = Q.validation_summary(Q.validate_plans(plans(spark, docs), AS_OF)).first()
    assert (summary.total, summary.passed, summary.warnings, summary.failed, summary.errors) == (3, 1, 1, 1, 0)


def test_custom_rule_that_cannot_be_evaluated_is_an_error(spark):
    rule = Q.custom_rule("always_unknown", "validity", "medium", F.lit(None).cast("boolean"))
    out = Q.validate_plans(plans(spark, [plan("p-000001")]), AS_OF, [rule]).first()
    assert out.status == "error"


def test_dense_numbering_across_tasks(spark):
    df = spark.range(0, 5000, numPartitions=7).select(F.format_string("k%05d", (F.lit(4999) - F.col("id"))).alias("k"))
    out = number_in_order(df, ["k"], "n").collect()
    by_key = {r.k: r.n for r in out}
    assert sorted(by_key.values()) == list(range(1, 5001))
    assert by_key["k00000"] == 1 and by_key["k04999"] == 5000


def test_odd_rows_do_not_break_parsing(spark):
    # Made up for the test: truncated text, an array, legacy cost arrays and a bare service id.
    legacy = {"objectId": "p-legacy1", "planCostShares": {"deductible": [{"amount": 3000}], "copay": [{"amount": 50}, {"amount": 100}]},
              "linkedPlanServices": [{"_org": "o", "name": "Physical", "linkedService": "svc-1"}]}
    p = plans(spark, ['{"objectId": "p-trunc', "[1,2]", json.dumps(legacy), json.dumps(plan("p-000001"))])
    flat = {r.doc_id: r for r in A.flatten_plans(p).collect()}
    assert flat["d0001"].plan_id == "d0001" and flat["d0001"].total_cost == 0
    assert flat["d0003"].deductible == 0 and flat["d0003"].services_count == 1
    assert A.explode_plan_services(p).filter("doc_id = 'd0003'").first().service_id is None


def test_previous_row_of_a_hot_key_spanning_tasks(spark):
    from planlake.functions.keys import previous_in_key

    rows = [("hot", i, i * 10) for i in range(3000)] + [(f"k{j}", i, j + i) for j in range(50) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {(r.k, r.o): r["__prev_v"] for r in previous_in_key(df, "k", ["o"], ["v"]).collect()}
    expected = {}
    for k, o, v in rows:
        expected[(k, o)] = None if o == 0 else next(x[2] for x in rows if x[0] == k and x[1] == o - 1)
    assert got == expected
