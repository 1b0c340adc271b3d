"""Costly steps run once: parsing, warehouse tables, charts; all plans are made up for the test."""

from planlake.functions import non_empty
from planlake.functions.joins import broadcast_if_small
from planlake.operators import warehouse as W
from tests.helpers import link, plan, plans


def _steps(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_filter_does_not_parse_plans_again(spark):
    found = plans(spark, [plan("plan-a"), plan(""), "no plan"]).filter(non_empty("objectId") & non_empty("planType"))
    assert _steps(found).count("from_json(") == 1
    assert [r.objectId for r in found.collect()] == ["plan-a"]


def test_warehouse_tables_are_built_from_stored_ones(spark, tmp_path):
    stored = []

    def keep(name, table):
        stored.append((name, {file.split("/")[-2] for file in table.inputFiles()}))
        table.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    docs = plans(spark, [plan("plan-a", links=[link("l1", "s1", "Scan", 1, 2)])])
    wh = W.build_warehouse(docs, keep=keep)
    assert wh["agg_monthly_service_costs"].count() == wh["agg_daily_plan_costs"].count() == 1
    wh.release()
    sources = dict(stored)
    assert len(sources) == len(stored)
    assert sources["agg_monthly_service_costs"] == {"fact_service_costs", "fact_plan_costs"}
    assert sources["agg_daily_plan_costs"] == {"fact_plan_costs"}


def test_only_small_lookups_are_broadcast(spark):
    small, large = (broadcast_if_small(spark.range(n)) for n in (1_000, 150_000))
    assert "strategy=broadcast" in small._jdf.logicalPlan().toString()
    assert "strategy=broadcast" not in large._jdf.logicalPlan().toString()
