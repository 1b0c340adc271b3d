"""Service pairs, version histories, quality reports and search counts against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from planlake.operators import analytics, history, search, validation
from planlake.plans import analytics as plan_reports
from planlake.plans import events
from planlake.sources.plans import read_plans
from tests.helpers import link, plan, plans


@pytest.fixture
def small(data_dir):
    return f"{data_dir}/sf0.001"


def services(doc):
    links = doc.get("linkedPlanServices")
    for entry in links if isinstance(links, list) else []:
        service = entry.get("linkedService") if isinstance(entry, dict) else None
        found = service.get("objectId") if isinstance(service, dict) else None
        if isinstance(found, str) and found:
            yield found


def test_service_bundles(spark, small):
    newest = {}
    for r in read_plans(spark, small).select("doc_id", "doc", "written_at").collect():
        doc = json.loads(r.doc)
        if isinstance(doc.get("objectId"), str) and doc["objectId"]:
            newest[doc["objectId"]] = max(newest.get(doc["objectId"], (r.written_at, "", None))[:2] + (doc,), (r.written_at, r.doc_id, doc),
                                          key=lambda v: v[:2])
    baskets = [set(services(doc)) for *_, doc in newest.values()]
    each, together = Counter(s for b in baskets for s in b), Counter(p for b in baskets for p in combinations(sorted(b), 2))
    total = sum(map(bool, baskets))
    got = {(r.service_a, r.service_b): tuple(r)[2:] for r in plan_reports.service_bundles(spark, small).collect()}
    assert got == {(a, b): (n, each[a], each[b], pytest.approx(n * total / each[a] / each[b])) for (a, b), n in together.items()}
    assert got


def test_bundles_count_a_repeated_service_once(spark):
    links = [link("1", "b", "n", 0, 0), link("2", "a", "n", 0, 0), link("3", "b", "n", 0, 0), link("4", "", "n", 0, 0)]
    rows = analytics.service_bundles(plans(spark, [plan("p", links=links), plan("q", links=links[:1]), plan("r")])).collect()
    assert [tuple(r) for r in rows] == [("a", "b", 1, 1, 2, 1.0)]


def test_plan_change_history(spark):
    first = plan("p", links=[link("1", "a", "n", 0, 0), link("2", "b", "n", 0, 0)])
    legacy = {"objectId": "p", "planType": "hmo", "_org": "", "planCostShares": {"deductible": [{"amount": 7}], "copay": [5]},
              "linkedPlanServices": [{"linkedService": "b"}, {"linkedService": "c"}, {"linkedService": "c"}, 5]}
    docs = [("1", "insert", first), ("2", "delete", None), ("3", "update", None), ("4", "update", legacy), ("5", "replace", legacy),
            ("6", "insert", {"objectId": 5}), ("7", "insert", plan("q"))]
    rows = [(c, op, None if d is None else json.dumps(d), dt.datetime(2024, 1, int(c))) for c, op, d in docs]
    changes = spark.createDataFrame(rows, "change_id string, operation_type string, full_document string, cluster_time timestamp")
    got = sorted(tuple(r)[:3] + tuple(r)[4:] for r in history.plan_change_history(changes).collect())
    assert got == [
        ("1", "p", 1, None, None, None, None, None, None),
        ("4", "p", 2, True, True, 7.0 - 2000, -23.0, 1, 1),
        ("5", "p", 3, False, False, 0.0, 0.0, 0, 0),
        ("7", "q", 1, None, None, None, None, None, None),
    ]


def test_history_numbers_every_version(spark, small):
    rows = events.plan_change_history(spark, small).collect()
    versions = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.change_id):
        versions[r.plan_id].append(r.version)
    assert rows and all(v == list(range(1, len(v) + 1)) for v in versions.values())


def test_quality_by_category_adds_up_to_the_verdict(spark, small):
    stored, day = read_plans(spark, small), dt.date(2025, 1, 1)
    sums = defaultdict(lambda: [0, 0, 0])
    for r in validation.plan_quality_by_category(stored, day).collect():
        assert (len(r.failed_rules), len(r.warning_rules)) == (r.failed, r.warnings)
        sums[r.doc_id] = [a + b for a, b in zip(sums[r.doc_id], (r.passed, r.failed, r.warnings))]
    verdicts = validation.validate_plans(stored, day).collect()
    assert {r.doc_id: [r.passed_rules, r.failed_rules, r.warnings] for r in verdicts} == sums


def test_search_count(spark):
    nodes = search.shred_plans(plans(spark, [plan("p", links=[link("1", "a", "Well Visit", 0, 0)]), plan("q", "hmo")]))
    count = lambda *args: search.search_count(nodes, *args).first()[0]
    assert (count("plan_type", "inNetwork"), count("name", "visit"), count("name", "none"), count()) == (1, 1, 0, nodes.count())
