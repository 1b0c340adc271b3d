"""Cost and service reports over plan documents.

Two conventions live side by side on purpose:
the batch statistics (``cost_stats_by_type``, ``service_frequency``,
``cost_anomalies_by_type``, ``monthly_metrics``) follow SQL null semantics, so a
missing cost makes the plan's total null and aggregates skip it; the dashboard
reports zero-fill missing costs.  They differ on dirty data by design.

Every operator takes the frame of ``planlake.sources.plans.read_plans`` (doc_id,
doc, written_at and the plan's top-level fields) and returns a DataFrame.
Aggregations run as partial plus final hash aggregates, so a hot group (one
organisation or plan type holding much of the data) is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.functions import month_name, non_empty, nz, parse_date, round_half_up, z
from planlake.functions.joins import broadcast_if_small
from planlake.sources.plans import representing_rows


def _ded():
    return F.col("planCostShares.deductible")


def _cop():
    return F.col("planCostShares.copay")


def _services_count():
    return F.coalesce(F.size("linkedPlanServices"), F.lit(0)).cast("int")


def _links(plans: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``linkedPlanServices``; plans without links add none."""
    return plans.select(*keep, F.posexplode("linkedPlanServices").alias("position", "link"))


# ---------------------------------------------------------------- null-propagating statistics


def cost_stats_by_type(plans: DataFrame) -> DataFrame:
    """Per plan type: count, average costs, and mean / min / max / sample stddev of the total."""
    total = _ded() + _cop()
    return plans.groupBy(F.col("planType").alias("plan_type")).agg(
        F.count(F.lit(1)).alias("plan_count"),
        F.avg(_ded()).alias("avg_deductible"),
        F.avg(_cop()).alias("avg_copay"),
        F.avg(total).alias("avg_total_cost"),
        F.min(total).alias("min_total_cost"),
        F.max(total).alias("max_total_cost"),
        F.stddev_samp(total).alias("stddev_total_cost"),
    )


def service_frequency(plans: DataFrame) -> DataFrame:
    """Per service name: number of links and average link costs."""
    links = _links(plans)
    return (
        links.groupBy(F.col("link.linkedService.name").alias("service_name"))
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.avg("link.planserviceCostShares.copay").alias("avg_copay"),
            F.avg("link.planserviceCostShares.deductible").alias("avg_deductible"),
        )
        .orderBy(F.desc("frequency"), F.asc("service_name"))
    )


def cost_anomalies_by_type(plans: DataFrame, k: float = 2.0) -> DataFrame:
    """Plans whose total lies more than ``k`` sample standard deviations from their type's mean."""
    rows = plans.select(
        "doc_id", F.col("objectId").alias("plan_id"), F.col("planType").alias("plan_type"), (_ded() + _cop()).alias("total_cost")
    ).filter(F.col("plan_type").isNotNull() & F.col("total_cost").isNotNull())
    stats = rows.groupBy("plan_type").agg(
        F.avg("total_cost").alias("mean_cost"), F.stddev_samp("total_cost").alias("__sd")
    ).filter(F.col("__sd") > 0)
    scored = rows.join(broadcast_if_small(stats), "plan_type").withColumn(
        "z_score", F.try_divide(F.col("total_cost") - F.col("mean_cost"), F.col("__sd"))
    )
    return (
        scored.filter(F.abs("z_score") > F.lit(k))
        .select("doc_id", "plan_id", "plan_type", "total_cost", "mean_cost", "z_score")
        .orderBy(F.desc(F.abs("z_score")), "doc_id")
    )


def monthly_metrics(plans: DataFrame) -> DataFrame:
    """Per creation year, month and type: plans created, average and summed total."""
    d = parse_date("creationDate")
    total = _ded() + _cop()
    return (
        plans.groupBy(
            F.year(d).alias("year"), F.month(d).alias("month"), F.col("planType").alias("plan_type")
        )
        .agg(
            F.count(F.lit(1)).alias("plans_created"),
            F.avg(total).alias("avg_total_cost"),
            F.sum(total).alias("total_revenue"),
        )
        .orderBy("year", "month", "plan_type")
    )


# ---------------------------------------------------------------- zero-filled plan rows


def flatten_plans(plans: DataFrame, *also: str) -> DataFrame:
    """One flat row per stored plan with 'unknown' defaults and zero-filled costs, and the columns named in ``also``."""
    ded, cop = z(_ded()), z(_cop())
    return plans.select(
        "doc_id",
        F.when(non_empty("objectId"), F.col("objectId")).otherwise(F.col("doc_id")).alias("plan_id"),
        nz("planType", "unknown").alias("plan_type"),
        nz("_org", "unknown").alias("org_id"),
        parse_date("creationDate").alias("creation_date"),
        ded.alias("deductible"),
        cop.alias("copay"),
        (ded + cop).alias("total_cost"),
        _services_count().alias("services_count"),
        *also,
    )


def explode_plan_services(plans: DataFrame) -> DataFrame:
    """One row per plan-service link with the service and the link's own costs."""
    links = _links(
        plans, "doc_id", F.when(non_empty("objectId"), F.col("objectId")).otherwise(F.col("doc_id")).alias("plan_id")
    )
    return links.select(
        "doc_id",
        F.col("position").cast("int").alias("position"),
        "plan_id",
        F.col("link.objectId").alias("link_id"),
        F.col("link.linkedService.objectId").alias("service_id"),
        nz("link.linkedService.name", "Unknown").alias("service_name"),
        nz("link.linkedService.objectType", "service").alias("service_type"),
        F.col("link.planserviceCostShares.deductible").alias("deductible"),
        F.col("link.planserviceCostShares.copay").alias("copay"),
    )


def plan_totals(plans: DataFrame) -> DataFrame:
    """Per plan: service count and plan-level costs (service costs are not included)."""
    flat = flatten_plans(plans)
    return flat.select(
        "doc_id",
        "plan_id",
        F.col("services_count").alias("total_services"),
        F.col("deductible").alias("total_deductible"),
        F.col("copay").alias("total_copay"),
        F.col("total_cost"),
    )


def plan_cost_rows(plans: DataFrame) -> DataFrame:
    """Per plan: raw id, type and organisation, zero-filled costs, parsed date, service count."""
    ded, cop = z(_ded()), z(_cop())
    return plans.select(
        "doc_id",
        F.col("objectId").alias("plan_id"),
        F.col("planType").alias("plan_type"),
        F.col("_org").alias("organization"),
        ded.alias("deductible"),
        cop.alias("copay"),
        (ded + cop).alias("total_cost"),
        parse_date("creationDate").alias("created_at"),
        _services_count().alias("services_count"),
    )


def recent_plans(plans: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest plans by creation date (ties by plan id, then doc id)."""
    if n <= 0:
        raise ValueError("n must be positive")
    rows = plans.select(
        "doc_id",
        F.col("objectId").alias("plan_id"),
        F.col("planType").alias("plan_type_name"),
        F.col("_org").alias("org_name"),
        z(_ded()).alias("deductible"),
        z(_cop()).alias("copay"),
        parse_date("creationDate").alias("creation_date"),
        _services_count().alias("services_count"),
    ).filter(F.col("creation_date").isNotNull())
    return rows.orderBy(F.desc("creation_date"), F.asc("plan_id"), F.asc("doc_id")).limit(n)


def _service_totals(plans: DataFrame, group_type: bool) -> DataFrame:
    links = _links(plans, "planType")
    keys = [nz("link.linkedService.name", "Unknown").alias("service_name")]
    if group_type:
        keys.append(nz("planType", "Unknown").alias("plan_type"))
    agg = links.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(z("link.planserviceCostShares.copay")).alias("total_copay"),
        F.sum(z("link.planserviceCostShares.deductible")).alias("total_deductible"),
    )
    return agg.withColumns(
        {
            "total_cost": F.col("total_copay") + F.col("total_deductible"),
            "avg_copay": F.col("total_copay") / F.col("__n"),
            "avg_deductible": F.col("total_deductible") / F.col("__n"),
        }
    )


def service_costs_by_type(plans: DataFrame) -> DataFrame:
    """Per service name and plan type: links, zero-filled cost totals and averages."""
    agg = _service_totals(plans, group_type=True)
    return agg.select(
        "service_name",
        "plan_type",
        F.col("__n").alias("service_count"),
        "total_copay",
        "total_deductible",
        "total_cost",
        "avg_copay",
        "avg_deductible",
    ).orderBy(F.desc("total_cost"), "service_name", "plan_type")


def top_services(plans: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` services with the largest total cost (ties by name)."""
    if limit <= 0:
        raise ValueError("limit must be positive")
    agg = _service_totals(plans, group_type=False)
    return (
        agg.select(
            "service_name",
            F.col("__n").alias("usage_count"),
            "total_copay",
            "total_deductible",
            "total_cost",
            "avg_copay",
            "avg_deductible",
        )
        .orderBy(F.desc("total_cost"), F.asc("service_name"))
        .limit(limit)
    )


def monthly_trends(plans: DataFrame, year: int | None = None, plan_type: str | None = None) -> DataFrame:
    """Per creation year and month (all types together), optionally filtered by year and type."""
    d = parse_date("creationDate")
    rows = plans.select(
        F.year(d).alias("year"), F.month(d).alias("month"), d.alias("__d"), "planType", z(_ded()).alias("__ded"), z(_cop()).alias("__cop")
    ).filter(F.col("__d").isNotNull())
    if year is not None:
        rows = rows.filter(F.col("year") == F.lit(int(year)))
    if plan_type is not None:
        rows = rows.filter(F.col("planType") == F.lit(plan_type))
    agg = rows.groupBy("year", "month").agg(
        F.min("__d").alias("__first"),
        F.count(F.lit(1)).alias("plans_count"),
        F.sum("__ded").alias("total_deductible"),
        F.sum("__cop").alias("total_copay"),
    )
    return agg.select(
        "year",
        "month",
        month_name("__first").alias("month_name"),
        "plans_count",
        "total_deductible",
        "total_copay",
        (F.col("total_deductible") / F.col("plans_count")).alias("avg_deductible"),
        (F.col("total_copay") / F.col("plans_count")).alias("avg_copay"),
    ).orderBy("year", "month")


def _headline(plans: DataFrame, with_total_cost: bool, with_services: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("total_plans"),
        F.count_distinct(F.coalesce(F.col("planType"), F.lit(""))).alias("plan_types_count"),
        F.count_distinct(F.coalesce(F.col("_org"), F.lit(""))).alias("organizations_count"),
        F.coalesce(F.avg(z(_ded())), F.lit(0.0)).alias("avg_deductible"),
        F.coalesce(F.avg(z(_cop())), F.lit(0.0)).alias("avg_copay"),
    ]
    if with_total_cost:
        aggs.append(F.coalesce(F.sum(z(_ded()) + z(_cop())), F.lit(0.0)).alias("total_cost"))
    if with_services:
        aggs.append(F.coalesce(F.sum(_services_count()), F.lit(0)).cast("bigint").alias("total_services"))
    return plans.agg(*aggs)


def plan_metrics(plans: DataFrame) -> DataFrame:
    """One headline row: plans, distinct types and organisations, average costs, total cost."""
    return _headline(plans, with_total_cost=True, with_services=False)


def dashboard_metrics(plans: DataFrame) -> DataFrame:
    """One dashboard row: as ``plan_metrics`` without total cost, plus total linked services."""
    return _headline(plans, with_total_cost=False, with_services=True)


def cost_distribution(plans: DataFrame, k: float = 2.0) -> DataFrame:
    """Spread of zero-filled plan totals: count, mean, population stddev, range,
    thresholds at mean +- k sigma and the number of plans beyond them."""
    rows = plan_cost_rows(plans).select("total_cost")
    stats = rows.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("total_cost").alias("mean"),
        F.stddev_pop("total_cost").alias("stddev"),
        F.min("total_cost").alias("min"),
        F.max("total_cost").alias("max"),
    )
    # One-row statistics: the cross join is a broadcast of exactly one row.
    beyond = (
        rows.crossJoin(F.broadcast(stats.select("mean", "stddev")))
        .agg(F.count_if((F.col("stddev") > 0) & (F.abs(F.col("total_cost") - F.col("mean")) > F.lit(k) * F.col("stddev"))).alias("anomaly_count"))
    )
    return stats.crossJoin(beyond).select(
        "count",
        "mean",
        "stddev",
        "min",
        "max",
        round_half_up(F.col("mean") - F.lit(k) * F.col("stddev")).alias("lower_threshold"),
        round_half_up(F.col("mean") + F.lit(k) * F.col("stddev")).alias("upper_threshold"),
        "anomaly_count",
    )


def cost_anomalies_global(plans: DataFrame, k: float = 2.0) -> DataFrame:
    """Plan cost rows more than ``k`` population standard deviations from the global mean."""
    rows = plan_cost_rows(plans)
    stats = rows.agg(F.avg("total_cost").alias("__mean"), F.stddev_pop("total_cost").alias("__sd"))
    return (
        rows.crossJoin(F.broadcast(stats))
        .filter((F.col("__sd") > 0) & (F.abs(F.col("total_cost") - F.col("__mean")) > F.lit(k) * F.col("__sd")))
        .drop("__mean", "__sd")
    )


def service_usage(plans: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most used services with cost per use and the number of plan types using each,
    plus the count of distinct services on every row."""
    if n <= 0:
        raise ValueError("n must be positive")
    links = _links(plans, "planType").select(
        nz("link.linkedService.name", "Unknown").alias("service_name"),
        "planType",
        (z("link.planserviceCostShares.deductible") + z("link.planserviceCostShares.copay")).alias("__cost"),
    )
    per = links.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("usage_count"),
        F.sum("__cost").alias("total_cost"),
        # A struct makes a null plan type count as one distinct value.
        F.count_distinct(F.struct("planType")).alias("plan_types_count"),
    )
    unique = per.agg(F.count(F.lit(1)).alias("unique_services"))
    top = per.orderBy(F.desc("usage_count"), F.asc("service_name")).limit(n)
    return top.crossJoin(F.broadcast(unique)).select(
        "service_name",
        "usage_count",
        "total_cost",
        (F.col("total_cost") / F.col("usage_count")).alias("avg_cost_per_use"),
        "plan_types_count",
        "unique_services",
    )


def service_bundles(plans: DataFrame) -> DataFrame:
    """Services that plans offer together: for every pair, the plans with both and with each, and the lift.

    One row per stored plan counts.  Pairs are made inside each plan from its distinct service ids, so their
    number grows with the plans, not with how many plans share a service.
    """
    ids = F.transform("linkedPlanServices", lambda link: link["linkedService"]["objectId"])
    rep = representing_rows(plans).where(non_empty("objectId"))
    baskets = rep.select(F.array_sort(F.array_distinct(F.filter(ids, non_empty))).alias("ids")).where(F.array_size("ids") > 0)
    pairs = F.flatten(F.transform("ids", lambda a, i: F.transform(
        F.slice("ids", i + 2, F.array_size("ids")), lambda b: F.struct(a.alias("service_a"), b.alias("service_b")))))
    together = baskets.select(F.inline(pairs)).groupBy("service_a", "service_b").agg(F.count(F.lit(1)).alias("plans_together"))
    each = baskets.select(F.explode("ids").alias("service")).groupBy("service").agg(F.count(F.lit(1)).alias("plans"))
    one = lambda side: each.select(F.col("service").alias(f"service_{side}"), F.col("plans").alias(f"plans_{side}"))
    total = baskets.agg(F.count(F.lit(1)).alias("total"))
    return together.join(one("a"), "service_a").join(one("b"), "service_b").crossJoin(F.broadcast(total)).select(  # one row
        "service_a", "service_b", "plans_together", "plans_a", "plans_b",
        (F.col("plans_together").cast("double") * F.col("total") / (F.col("plans_a").cast("double") * F.col("plans_b"))).alias("lift"),
    )
