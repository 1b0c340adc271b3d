"""Two successive plan stores: versions, facts and quality of the second load; all plans are made up."""

import datetime as dt

import pytest

from planlake.operators.warehouse import replace_facts
from planlake.plans import validation, warehouse
from tests.helpers import plan, store


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("two-loads"))
    same = plan("plan-same", "hmo", "2020-01-01", 10, 1)
    before = [
        same,
        plan("plan-type", "hmo", "2020-01-01", 20, 2),
        plan("plan-cost", "hmo", "2020-01-01", 30, 3),
        plan("plan-gone", "hmo", "2020-01-01", -40, 4),
        plan("plan-late", "hmo", "2026-01-01", 50, 5),
        plan("plan-date", "hmo", "2020-01-01", 60, 6),
    ]
    after = [
        same,
        plan("plan-type", "ppo", "2021-01-01", 20, 2),
        plan("plan-cost", "hmo", "2020-01-01", 31, 3),
        plan("plan-new1", "epo", "2025-01-15", 70, -7),
        plan("plan-late", "hmo", "2026-01-01", 50, 5, org="other.example"),
        plan("plan-date", "epo", "soon", 61, 6),
    ]
    store(spark, before).write.parquet(f"{path}/plan_docs.parquet")
    # The fourth document is another one than before.
    rows = [(("d0009" if r.doc_id == "d0004" else r.doc_id), r.doc, r.written_at) for r in store(spark, after).collect()]
    spark.createDataFrame(rows, "doc_id string, doc string, written_at timestamp").write.parquet(f"{path}/plan_docs_next.parquet")
    return path


def test_plan_versions(spark, folder):
    rows = {(r.plan_id, r.version): tuple(r)[2:] for r in warehouse.load_dim_plan_scd2_batch(spark, folder).collect()}
    old, load, late = dt.date(2020, 1, 1), dt.date(2025, 2, 1), dt.date(2026, 1, 1)
    assert rows == {
        ("plan-same", 1): ("hmo", "example.org", old, None, True),
        ("plan-type", 1): ("hmo", "example.org", old, load, False),
        ("plan-type", 2): ("ppo", "example.org", load, None, True),
        ("plan-cost", 1): ("hmo", "example.org", old, None, True),
        ("plan-gone", 1): ("hmo", "example.org", old, None, True),
        ("plan-late", 1): ("hmo", "example.org", late, late, False),
        ("plan-late", 2): ("hmo", "other.example", late, None, True),
        ("plan-date", 1): ("hmo", "example.org", old, None, True),
        ("plan-new1", 1): ("epo", "example.org", dt.date(2025, 1, 15), None, True),
    }


def test_facts_after_a_reload(spark, folder):
    rows = warehouse.reload_plan_warehouse(spark, folder).collect()
    assert {(r.plan_id, r.version): (int(r.deductible), r.creation_date_key, r.last_load) for r in rows} == {
        ("plan-same", 1): (10, 20200101, 1),
        ("plan-type", 1): (20, 20200101, 1),
        ("plan-type", 2): (20, 20210101, 2),
        ("plan-cost", 1): (31, 20200101, 2),
        ("plan-gone", 1): (-40, 20200101, 1),
        ("plan-late", 1): (50, 20260101, 1),
        ("plan-late", 2): (50, 20260101, 2),
        ("plan-date", 1): (60, 20200101, 1),
        ("plan-new1", 1): (70, 20250115, 2),
    }


def test_a_reloaded_plan_without_services_loses_its_facts(spark):
    facts = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "plan_key int, position int")
    new = spark.createDataFrame([(3, 0)], "plan_key int, position int")
    kept = replace_facts(facts, new, spark.createDataFrame([(1,), (3,)], "plan_key int"))
    assert sorted(map(tuple, kept.collect())) == [(2, 0), (3, 0)]


def test_quality_changes(spark, folder):
    rows = {(r.doc_id, r.rule): r.change for r in validation.quality_changes(spark, folder).collect()}
    assert rows == {
        ("d0004", "positive_costs"): "removed",
        ("d0004", "reasonable_cost_ranges"): "removed",
        ("d0006", "valid_date_format"): "broken",
        ("d0006", "recent_creation_date"): "broken",
        ("d0009", "positive_costs"): "added",
    }
