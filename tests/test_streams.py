"""Streaming jobs: split into micro-batches and restarted, they reach the batch result."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from planlake.operators import events as E
from planlake.sources.events import decode_plan_events


def _split(src, folder, parts):
    """Write the table's rows into ``parts`` files (in order) under ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:03d}.parquet")


def _rows(df, key):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def _py_fold(records):
    """Plain-Python fold of dialect-A events, one record at a time, for comparison."""
    seen, events = set(), []
    for r in records:
        k = (r["topic"], r["partition"], r["offset"])
        if r["topic"] != "care.plans" or k in seen:
            continue
        seen.add(k)
        try:
            v = json.loads(r["value"].decode("utf-8")) if r["value"] is not None else None
        except (ValueError, UnicodeDecodeError):
            v = None
        if not isinstance(v, dict):
            continue
        hdr = [h["value"].decode() for h in (r["headers"] or []) if h["key"] == "event-type"]
        t = hdr[0] if hdr else v.get("eventType")
        pid = v.get("planId") if isinstance(v.get("planId"), str) else None
        pid = pid or (v.get("entityId") if isinstance(v.get("entityId"), str) else None)
        if t not in ("plan.created", "plan.updated", "plan.deleted") or pid is None:
            continue
        events.append((r["partition"], r["offset"], t, pid, v))
    docs = {}

    def num(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    def text(x):
        return x if isinstance(x, str) else None

    for _, _, t, pid, v in sorted(events, key=lambda e: (e[0], e[1])):
        if t == "plan.created":
            cs = v.get("planCostShares") if isinstance(v.get("planCostShares"), dict) else {}
            sc = v.get("servicesCount")
            docs[pid] = {"plan_type": text(v.get("planType")), "organization": text(v.get("organization")),
                         "creation_date": text(v.get("creationDate")), "deductible": num(cs.get("deductible")),
                         "copay": num(cs.get("copay")), "services_count": sc if isinstance(sc, int) and not isinstance(sc, bool) else None}
        elif t == "plan.deleted":
            docs.pop(pid, None)
        elif pid in docs and isinstance(v.get("updates"), dict):
            u, d = v["updates"], docs[pid]
            for src, dst in (("planType", "plan_type"), ("_org", "organization"), ("creationDate", "creation_date")):
                if src in u:
                    d[dst] = text(u[src])
            if "planCostShares" in u:
                cs = u["planCostShares"] if isinstance(u["planCostShares"], dict) else {}
                d["deductible"], d["copay"] = num(cs.get("deductible")), num(cs.get("copay"))
            if "linkedPlanServices" in u:
                d["services_count"] = len(u["linkedPlanServices"]) if isinstance(u["linkedPlanServices"], list) else None
    return docs


def test_materialize_matches_record_by_record_fold(spark, sf01):
    records = spark.read.parquet(f"{sf01}/plan_events.parquet")
    got = {r.plan_id: r.asDict() for r in E.materialize_plans(decode_plan_events(records)).collect()}
    expected = _py_fold(r.asDict() for r in records.collect())
    assert set(got) == set(expected)
    for pid, doc in expected.items():
        row = {k: v for k, v in got[pid].items() if k != "plan_id"}
        assert row == doc, pid


def test_live_count_matches_record_by_record_count(spark, sf01):
    records = spark.read.parquet(f"{sf01}/plan_events.parquet")
    decoded = decode_plan_events(records)
    got = {(r.partition, r.offset): (r.plan_id, r.live_count) for r in E.live_plan_count(decoded).collect()}
    rows = decoded.filter("dialect = 'A' AND op IN ('create', 'delete') AND plan_id IS NOT NULL").select(
        "timestamp", "partition", "offset", "op", "plan_id").collect()
    live, expected = set(), {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.op == "create":
            live.add(r.plan_id)
            expected[(r.partition, r.offset)] = (r.plan_id, len(live))
        else:
            live.discard(r.plan_id)
    assert got == expected
