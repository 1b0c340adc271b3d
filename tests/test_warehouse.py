"""Warehouse loads: rejects, reload idempotence, constraints and key stability."""

import datetime as dt

from pyspark.sql import functions as F

from planlake.operators import warehouse as W
from tests.helpers import link, plan, plans

RUN = dt.datetime(2025, 1, 2, 3, 4, 5)


def docs():
    return [
        plan("p-000001", links=[link("l1", "svc-1", "Vision", 10, 5), link("l2", "svc-2", "Dental", 0, 20)]),
        plan("p-000002", "hmo", "3-7-2019", 1500, 15, org="other.org"),
        plan("p-000003", date="2017-02-30"),      # rejected: impossible date
        plan("", date="2018-01-01"),              # rejected: no id
        plan("p-000004", "gold_tier", "2020-06-01T10:00:00.000Z", 99999999.5, 1),  # does not fit decimal(10,2)
    ]


def test_history_versions(spark):
    snaps = spark.createDataFrame(
        [("p1", "a", "t1", "o1", dt.date(2024, 1, 1)), ("p1", "b", "t1", "o1", dt.date(2024, 2, 1)),
         ("p1", "c", "t2", "o1", dt.date(2024, 3, 1)), ("p1", "d", "t1", "o1", dt.date(2024, 4, 1))],
        "plan_id string, seq string, plan_type_code string, org_id string, effective_date date",
    )
    rows = W.scd2_versions(snaps).orderBy("version").collect()
    assert [(r.version, r.plan_type_code, r.is_current) for r in rows] == [(1, "t1", False), (2, "t2", False), (3, "t1", True)]
    assert rows[0].expiration_date == rows[1].effective_date == dt.date(2024, 3, 1)
    assert rows[2].expiration_date is None


def test_split_rejects_marks_superseded_rows(spark):
    p = plans(spark, [plan("p-000001", deductible=1), plan("p-000001", deductible=2), plan("p-000002", date="junk")])
    out = {r.doc_id: (r.rejected, r.superseded) for r in W.split_rejects(p).collect()}
    assert out == {"d0001": (False, True), "d0002": (False, False), "d0003": (True, False)}
    fact = W.build_warehouse(p)["fact_plan_costs"].filter(F.col("plan_id") == "p-000001").first()
    assert float(fact.deductible) == 2.0


def test_constraint_report_catches_broken_rows(spark):
    built = W.build_warehouse(plans(spark, docs()))
    wh = {name: built[name] for name in built.names()}
    # Made up for the test: a repeated org key, a fact whose plan has no dimension row, a null plan id.
    wh["dim_organization"] = wh["dim_organization"].unionByName(wh["dim_organization"].limit(1))
    wh["fact_plan_costs"] = wh["fact_plan_costs"].unionByName(
        wh["fact_plan_costs"].filter(F.col("plan_id") == "p-000001").withColumn("plan_key", F.lit(999999).cast("bigint")).withColumn(
            "fact_plan_cost_key", F.lit(999999).cast("bigint"))
    )
    wh["dim_plan"] = wh["dim_plan"].withColumn("plan_id", F.when(F.col("plan_key") == 1, F.lit(None)).otherwise(F.col("plan_id")))
    found = {(r.table_name, r.rule): r.violations for r in W.check_warehouse_constraints(wh).collect()}
    assert found[("dim_organization", "unique:org_key")] == 2
    assert found[("dim_organization", "unique:org_id")] == 2
    assert found[("fact_plan_costs", "foreign_key:plan_key")] == 1
    assert found[("dim_plan", "not_null:plan_id")] == 1
    checks = {r.check: r.issue_count for r in W.warehouse_checks(wh["dim_plan"], wh["fact_plan_costs"]).collect()}
    # p-000004's deductible of 99,999,999.50 fits decimal(10,2) but is above the check's limit.
    assert checks["orphan_facts"] == 1 and checks["cost_ranges"] == 1


def test_fact_totals_equal_document_totals(spark, sf01):
    from planlake.operators import analytics as A
    from planlake.sources.plans import read_plans

    p = read_plans(spark, sf01)
    wh = W.build_warehouse(p)
    loaded = W.loadable(W.plans_to_load(p))
    doc_total = loaded.agg(F.sum(F.col("deductible") + F.col("copay"))).first()[0]
    fact_total = wh["fact_plan_costs"].agg(F.sum("total_cost_shares")).first()[0]
    assert float(fact_total) == doc_total
    links = A.explode_plan_services(p).join(loaded.select("doc_id"), "doc_id", "left_semi").filter(
        F.coalesce(F.col("service_id") != "", F.lit(False))
    )
    link_total = links.agg(F.sum(F.coalesce("deductible", F.lit(0.0)) + F.coalesce("copay", F.lit(0.0)))).first()[0]
    assert float(wh["fact_service_costs"].agg(F.sum("total_service_cost")).first()[0]) == link_total


def test_node_count_is_two_plus_three_per_link(spark):
    from planlake.operators import search as X

    docs = [plan(f"p-00000{i}", links=[link(f"l{i}-{j}", f"s{i}-{j}", "x", 1, 1) for j in range(i)]) for i in range(5)]
    counts = {r.root_id: r["count"] for r in X.shred_plans(plans(spark, docs)).groupBy("root_id").count().collect()}
    assert counts == {f"p-00000{i}": 2 + 3 * i for i in range(5)}
