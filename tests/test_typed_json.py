"""Reading JSON without bending types; every document here is made up for the test."""

import json

from pyspark.sql import functions as F

from planlake.functions.typed_json import read_json
from planlake.operators.analytics import explode_plan_services
from planlake.schemas import PLAN
from tests.helpers import link, plan, plans


def test_values_keep_their_json_type(spark):
    doc = plan("p-000001", links=[link("l1", "s1", "Scan", 1, 2)])
    doc |= {"_org": {"a": 1}, "planType": 5}
    doc["planCostShares"]["deductible"] = "NaN"
    doc["planCostShares"]["copay"] = "12"
    doc["linkedPlanServices"][0]["linkedService"]["name"] = 7
    doc["linkedPlanServices"] += [5, None, {"objectId": "l2", "linkedService": "s2"}]
    row = plans(spark, [doc]).first()
    assert (row.objectId, row._org, row.planType) == ("p-000001", None, None)
    assert (row.planCostShares.objectId, row.planCostShares.deductible, row.planCostShares.copay) == ("p-000001-cs", None, None)
    first, number, nothing, bare = row.linkedPlanServices
    assert (first.linkedService.objectId, first.linkedService.name, first.planserviceCostShares.copay) == ("s1", None, 2.0)
    assert number is None and nothing is None
    assert (bare.objectId, bare.linkedService) == ("l2", None)
    assert explode_plan_services(plans(spark, [doc])).count() == 4


def test_a_part_of_another_type_leaves_the_rest(spark):
    texts = ['{"objectId":"a","planCostShares":"none","linkedPlanServices":{"x":1},"planType":"hmo"}', "oops", "[1]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(read_json(F.col("t"), PLAN).alias("p")).collect()
    assert (rows[0].p.objectId, rows[0].p.planType, rows[0].p.planCostShares, rows[0].p.linkedPlanServices) == ("a", "hmo", None, None)
    assert all(r.p is None or not any(r.p) for r in rows[1:])


def api_form(value):
    if isinstance(value, list):
        return [api_form(v) for v in value]
    if not isinstance(value, dict):
        return value
    kept = {k: api_form(v) for k, v in value.items() if k not in ("_id", "__v")}
    return next(iter(kept.values())) if list(kept) in (["$date"], ["$oid"]) else kept
