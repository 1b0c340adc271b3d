"""Search documents: plans shredded into a parent/child node table, and flat documents.

A node is one identified object of a plan: the plan itself, its cost share,
each link, and each link's service and cost share.  Nodes are keyed on
``(root_id, object_id)``, so a service shared by two plans is two nodes, and a
plan's whole subtree can be replaced or deleted by its ``root_id``.

Shredding happens inside each row (``transform`` over the links, then
``inline``); duplicate ids within one plan are resolved by sorting the row's own
node array, never by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions import non_empty
from planlake.sources.plans import representing_rows

NODE_FIELDS = ["root_id", "object_id", "object_type", "relation", "parent_id", "org", "name", "plan_type", "deductible", "copay"]
KEYWORD_FIELDS = ["object_id", "object_type", "relation", "parent_id", "org", "plan_type"]
TEXT_FIELDS = ["name"]


def _node(ord_: Column, obj: Column, relation: str, parent: Column, *, name: bool = False, plan_type: bool = False,
          costs: bool = False) -> Column:
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    return F.struct(
        obj.getField("objectId").alias("object_id"),
        (-ord_).alias("neg_ord"),
        obj.getField("objectType").alias("object_type"),
        F.lit(relation).alias("relation"),
        parent.alias("parent_id"),
        obj.getField("_org").alias("org"),
        (obj.getField("name") if name else null_s).alias("name"),
        (obj.getField("planType") if plan_type else null_s).alias("plan_type"),
        (obj.getField("deductible") if costs else null_d).alias("deductible"),
        (obj.getField("copay") if costs else null_d).alias("copay"),
    )


def plan_nodes(plan: Column) -> Column:
    """Array of the plan's nodes with a non-empty id; for a repeated id the later one in
    document order is kept."""
    root = plan.getField("objectId")
    links = F.coalesce(plan.getField("linkedPlanServices"), F.array())
    head = F.array(
        _node(F.lit(0), plan, "plan", F.lit(""), plan_type=True),
        _node(F.lit(1), plan.getField("planCostShares"), "planCostShares", root, costs=True),
    )
    tail = F.flatten(
        F.transform(
            links,
            lambda l, i: F.array(
                _node(i * 3 + 2, l, "linkedPlanServices", root),
                _node(i * 3 + 3, l.getField("linkedService"), "linkedService", l.getField("objectId"), name=True),
                _node(i * 3 + 4, l.getField("planserviceCostShares"), "planserviceCostShares", l.getField("objectId"), costs=True),
            ),
        )
    )
    nodes = F.filter(F.concat(head, tail), lambda n: F.coalesce(n["object_id"] != "", F.lit(False)))
    # Sorting by (object_id, -position) puts the last occurrence of each id first.
    return F.sort_array(nodes)


def _dedupe_sorted(col: str) -> Column:
    arr = F.col(col)
    return F.filter(arr, lambda n, i: (i == 0) | (F.get(arr, i - 1)["object_id"] != n["object_id"]))


def shred(plans: DataFrame) -> DataFrame:
    """Nodes of every given plan row (columns of ``read_plans``), keyed by ``root_id``."""
    plan = F.struct(*[F.col(c) for c in ["_org", "objectId", "objectType", "planType", "creationDate", "planCostShares", "linkedPlanServices"]])
    rows = plans.select(F.col("objectId").alias("root_id"), plan_nodes(plan).alias("__sorted"))
    rows = rows.select("root_id", _dedupe_sorted("__sorted").alias("__nodes"))
    return rows.select("root_id", F.inline("__nodes")).select(*NODE_FIELDS)


def shred_plans(plans: DataFrame) -> DataFrame:
    """The node table of the stored plans: the representing row of each non-empty objectId."""
    rep = representing_rows(plans).filter(non_empty("objectId"))
    return shred(rep)


def collect_object_ids(plans: DataFrame) -> DataFrame:
    """Every distinct non-empty object id inside each stored row, to cascade deletes."""
    links = F.coalesce(F.col("linkedPlanServices"), F.array())
    ids = F.concat(
        F.array(F.col("objectId"), F.col("planCostShares.objectId")),
        F.flatten(
            F.transform(
                links,
                lambda l: F.array(l["objectId"], l["linkedService"]["objectId"], l["planserviceCostShares"]["objectId"]),
            )
        ),
    )
    ids = F.array_distinct(F.filter(ids, lambda i: F.coalesce(i != "", F.lit(False))))
    return plans.select("doc_id", F.explode(ids).alias("object_id"))


def replace_subtrees(nodes: DataFrame, puts: DataFrame) -> DataFrame:
    """Replace the whole subtree of every plan in ``puts`` (columns of ``read_plans``)."""
    new = shred(puts)
    roots = puts.select(F.col("objectId").alias("root_id")).distinct()
    return nodes.join(roots, "root_id", "left_anti").unionByName(new)


def delete_subtrees(nodes: DataFrame, root_ids: DataFrame) -> DataFrame:
    """Remove every node whose ``root_id`` is listed (column ``root_id``)."""
    return nodes.join(root_ids.select("root_id").distinct(), "root_id", "left_anti")


def plan_search_docs(plans: DataFrame, run_ts=None) -> DataFrame:
    """One flat search document per stored plan id (nulls kept)."""
    rep = representing_rows(plans).filter(non_empty("objectId"))
    out = rep.select(
        F.col("objectId").alias("plan_id"),
        F.col("planType").alias("plan_type"),
        F.col("creationDate").alias("creation_date"),
        F.col("_org").alias("organization"),
        F.col("planCostShares.deductible").alias("deductible"),
        F.col("planCostShares.copay").alias("copay"),
        F.coalesce(F.size("linkedPlanServices"), F.lit(0)).cast("int").alias("services_count"),
    )
    return out if run_ts is None else out.withColumn("indexed_at", F.lit(run_ts).cast("timestamp"))


def service_search_docs(plans: DataFrame) -> DataFrame:
    """One child document per link whose service is an object."""
    rep = representing_rows(plans).filter(non_empty("objectId"))
    links = rep.select(F.col("objectId").alias("parent_id"), F.posexplode("linkedPlanServices").alias("position", "l"))
    return links.filter(F.col("l.linkedService").isNotNull()).select(
        "parent_id",
        F.col("position").cast("int").alias("position"),
        F.col("l.linkedService.name").alias("service_name"),
        F.col("l.linkedService.objectId").alias("service_id"),
        F.col("l.planserviceCostShares.copay").alias("service_copay"),
        F.col("l.planserviceCostShares.deductible").alias("service_deductible"),
    )


def token_match(text: Column, term: str) -> Column:
    """True when ``term`` (lower-cased) is one of the lower-cased tokens of ``text``;
    tokens are split on runs of characters that are not Unicode letters or digits."""
    tokens = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.coalesce(F.array_contains(tokens, F.lit(term.lower())), F.lit(False))


def search_nodes(nodes: DataFrame, field: str | None = None, term: str | None = None) -> DataFrame:
    """Match all, or ``field:term``: keyword fields match exactly, ``name`` by token."""
    if term is None or field is None:
        return nodes
    if field in KEYWORD_FIELDS:
        return nodes.filter(F.col(field) == F.lit(term))
    if field in TEXT_FIELDS:
        return nodes.filter(token_match(F.col(field), term))
    raise ValueError(f"unknown search field {field!r}")


def search_count(nodes: DataFrame, field: str | None = None, term: str | None = None) -> DataFrame:
    return search_nodes(nodes, field, term).agg(F.count(F.lit(1)).alias("count"))


def related_nodes(nodes: DataFrame, relation: str = "linkedPlanServices", predicate: Column | None = None,
                  direction: str = "has_child") -> DataFrame:
    """Parents with a matching child of ``relation``, or children of ``relation`` whose
    parent matches; ``predicate`` applies to the other side (default: any node)."""
    pred = predicate if predicate is not None else F.lit(True)
    if direction == "has_child":
        kids = nodes.filter((F.col("relation") == relation) & pred).select(
            "root_id", F.col("parent_id").alias("object_id")
        )
        return nodes.join(kids, ["root_id", "object_id"], "left_semi")
    if direction == "has_parent":
        parents = nodes.filter(pred).select("root_id", F.col("object_id").alias("parent_id"))
        return nodes.filter(F.col("relation") == relation).join(parents, ["root_id", "parent_id"], "left_semi")
    raise ValueError(f"unknown direction {direction!r}")
