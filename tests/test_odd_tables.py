"""The main query families over the small copy of the tables with nulls, repeated rows and keys."""

import pytest
from pyspark.sql import functions as F

from planlake.plans import analytics, documents, events, search, validation, warehouse


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_plan_reports(spark, odd):
    rows = analytics.plan_cost_rows(spark, odd)
    total = rows.count()
    assert analytics.flatten_plans(spark, odd).count() == total
    assert analytics.plan_metrics(spark, odd).first().total_plans == total
    assert validation.validate_plans(spark, odd).count() == total
    assert validation.plan_rule_results(spark, odd).count() == 10 * total
    summary = validation.validation_summary(spark, odd).first()
    assert summary.passed + summary.warnings + summary.failed + summary.errors == summary.total == total


def test_warehouse_and_search(spark, odd):
    assert warehouse.check_warehouse_constraints(spark, odd).count() == 0
    facts = warehouse.build_fact_plan_costs(spark, odd)
    assert facts.count() == facts.select("plan_id").distinct().count()
    nodes = search.shred_plans(spark, odd)
    assert nodes.count() == nodes.select("root_id", "object_id").distinct().count()


def test_requests_and_events(spark, odd):
    out = documents.apply_plan_requests(spark, odd)
    assert out.filter(F.col("outcome").isNull()).count() == 0
    decoded = events.decode_plan_events(spark, odd)
    assert decoded.count() == decoded.select("topic", "partition", "offset").distinct().count()
