"""Small builders for plan documents used by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from planlake.sources.plans import with_plan_fields


def cost(oid, deductible, copay, org="example.org"):
    return {"deductible": deductible, "_org": org, "copay": copay, "objectId": oid, "objectType": "membercostshare"}


def link(lid, sid, name, deductible, copay, org="example.org"):
    return {
        "_org": org,
        "objectId": lid,
        "objectType": "planservice",
        "linkedService": {"_org": org, "objectId": sid, "objectType": "service", "name": name},
        "planserviceCostShares": cost(f"{lid}-cs", deductible, copay, org),
    }


def plan(oid, plan_type="inNetwork", date="2017-12-12", deductible=2000, copay=23, links=(), org="example.org"):
    return {
        "_org": org,
        "objectId": oid,
        "objectType": "plan",
        "planType": plan_type,
        "creationDate": date,
        "planCostShares": cost(f"{oid}-cs", deductible, copay, org),
        "linkedPlanServices": list(links),
    }


def one_plan():
    """A plan with two services: 10 / 0 and 10 / 175."""
    return plan(
        "plan-f1-0001",
        links=[link("ps-f1-1", "svc-a", "Yearly physical", 10, 0), link("ps-f1-2", "svc-b", "Well baby", 10, 175)],
    )


def store(spark: SparkSession, docs: list, when: dt.datetime | None = None) -> DataFrame:
    """A plan store from documents (dicts or raw text); doc ids are d0001, d0002, ..."""
    ts = when or dt.datetime(2024, 1, 1)
    rows = []
    for i, d in enumerate(docs, start=1):
        text = d if isinstance(d, str) else json.dumps(d, separators=(",", ":"))
        rows.append((f"d{i:04d}", text, ts + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, "doc_id string, doc string, written_at timestamp")


def plans(spark: SparkSession, docs: list) -> DataFrame:
    return with_plan_fields(store(spark, docs))
