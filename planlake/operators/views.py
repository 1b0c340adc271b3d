"""Warehouse views and the BI queries that read them.

Each function takes the warehouse as a dict of DataFrames (see
``planlake.operators.warehouse.build_warehouse``).  Joins to the small
dimensions go through ``broadcast_if_small``; the plan dimension is never
forced into a broadcast because it grows with the plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions.joins import broadcast_if_small
from planlake.functions.keys import number_in_order


def _mean(amount: str) -> Column:
    """Average of a decimal column at full precision (an average of decimals is cut to a few digits)."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def _types(wh: dict[str, DataFrame]) -> DataFrame:
    return broadcast_if_small(wh["dim_plan_type"]).select("plan_type_key", "plan_type_name")


def _dates(wh: dict[str, DataFrame]) -> DataFrame:
    d = broadcast_if_small(wh["dim_date"])
    return d.select(F.col("date_key").alias("__dk"), "date_value", "year", "month", "month_name")


def current_plans_analysis(wh: dict[str, DataFrame]) -> DataFrame:
    """Each current plan's cost fact with type name, organisation, creation date, year and month name."""
    plans = wh["dim_plan"].filter("is_current").select("plan_key", "plan_id", "plan_type_key", "org_key")
    orgs = broadcast_if_small(wh["dim_organization"]).select("org_key", "org_name")
    facts = wh["fact_plan_costs"].select("plan_key", "creation_date_key", "deductible", "copay", "total_cost_shares")
    rows = (
        facts.join(plans, "plan_key")
        .join(_types(wh), "plan_type_key")
        .join(orgs, "org_key")
        .join(_dates(wh), F.col("creation_date_key") == F.col("__dk"))
    )
    return rows.select(
        "plan_id",
        "plan_type_name",
        "org_name",
        "deductible",
        "copay",
        "total_cost_shares",
        F.col("date_value").alias("creation_date"),
        "year",
        "month_name",
    )


def service_cost_analysis(wh: dict[str, DataFrame]) -> DataFrame:
    """Per service name, category and plan type name (all plan versions): facts, averages, total."""
    svc = broadcast_if_small(wh["dim_service"]).select("service_key", "service_name", "service_category")
    plans = wh["dim_plan"].select("plan_key", "plan_type_key")
    facts = wh["fact_service_costs"].select("plan_key", "service_key", "deductible", "copay", "total_service_cost")
    rows = facts.join(svc, "service_key").join(plans, "plan_key").join(_types(wh), "plan_type_key")
    return rows.groupBy("service_name", "service_category", "plan_type_name").agg(
        F.count(F.lit(1)).alias("service_count"),
        _mean("copay").alias("avg_copay"),
        _mean("deductible").alias("avg_deductible"),
        F.sum("total_service_cost").cast("double").alias("total_cost"),
    )


def monthly_cost_trends(wh: dict[str, DataFrame]) -> DataFrame:
    """Per creation year, month and plan type name (all versions): distinct plans and costs."""
    plans = wh["dim_plan"].select("plan_key", "plan_id", "plan_type_key")
    facts = wh["fact_plan_costs"].select("plan_key", "creation_date_key", "deductible", "copay", "total_cost_shares")
    rows = facts.join(plans, "plan_key").join(_types(wh), "plan_type_key").join(
        _dates(wh), F.col("creation_date_key") == F.col("__dk")
    )
    return rows.groupBy("year", "month", "month_name", "plan_type_name").agg(
        F.count_distinct("plan_id").alias("plans_count"),
        _mean("deductible").alias("avg_deductible"),
        _mean("copay").alias("avg_copay"),
        F.sum("total_cost_shares").cast("double").alias("total_cost_shares"),
    )


def kpi_total_plans(wh: dict[str, DataFrame]) -> DataFrame:
    return current_plans_analysis(wh).agg(F.count(F.lit(1)).alias("total_plans"))


def kpi_avg_costs_by_type(wh: dict[str, DataFrame]) -> DataFrame:
    return current_plans_analysis(wh).groupBy("plan_type_name").agg(
        _mean("deductible").alias("avg_deductible"), _mean("copay").alias("avg_copay")
    )


def kpi_monthly_costs(wh: dict[str, DataFrame]) -> DataFrame:
    """Unweighted mean of the monthly trend rows' averages per month name."""
    return monthly_cost_trends(wh).groupBy("month_name").agg(
        F.avg("avg_deductible").alias("avg_deductible"), F.avg("avg_copay").alias("avg_copay")
    )


def kpi_service_distribution(wh: dict[str, DataFrame]) -> DataFrame:
    """Rows of the service cost view per service name, i.e. plan types per service."""
    return service_cost_analysis(wh).groupBy("service_name").agg(F.count(F.lit(1)).alias("row_count"))


def dashboard_charts(wh: dict[str, DataFrame]) -> DataFrame:
    """The dashboard's four charts in one table: ``chart, label, measure, value``."""
    charts = [
        ("kpi_total_plans", kpi_total_plans(wh), F.lit("all"), ["total_plans"]),
        ("kpi_avg_costs_by_type", kpi_avg_costs_by_type(wh), F.col("plan_type_name"), ["avg_deductible", "avg_copay"]),
        ("kpi_monthly_costs", kpi_monthly_costs(wh), F.col("month_name"), ["avg_deductible", "avg_copay"]),
        ("kpi_service_distribution", kpi_service_distribution(wh), F.col("service_name"), ["row_count"]),
    ]
    rows = [
        df.select(F.lit(name).alias("chart"), label.alias("label"), *[F.col(m).cast("double") for m in measures]).unpivot(
            ["chart", "label"], measures, "measure", "value"
        )
        for name, df, label, measures in charts
    ]
    return reduce(DataFrame.unionByName, rows)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts of the given tables, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plan_cost_ranking(wh: dict[str, DataFrame]) -> DataFrame:
    """Current plans by total cost, highest first (ties by plan id), numbered from 1."""
    rows = current_plans_analysis(wh).select(
        "plan_id", "plan_type_name", "org_name", "deductible", "copay", "total_cost_shares"
    )
    ranked = number_in_order(rows, [F.desc("total_cost_shares"), F.asc("plan_id")], "position")
    return ranked.select(
        "position", "plan_id", "plan_type_name", "org_name", "deductible", "copay", "total_cost_shares"
    ).orderBy("position")


def cost_summary_by_type(wh: dict[str, DataFrame]) -> DataFrame:
    return (
        current_plans_analysis(wh)
        .groupBy("plan_type_name")
        .agg(
            F.count(F.lit(1)).alias("plan_count"),
            _mean("deductible").alias("avg_deductible"),
            _mean("copay").alias("avg_copay"),
            F.sum("total_cost_shares").cast("double").alias("total_costs"),
        )
        .orderBy(F.desc("total_costs"), "plan_type_name")
    )


def star_join_count(wh: dict[str, DataFrame]) -> DataFrame:
    """The timing probe: plan facts joined to organisations, and on ``org_key`` to
    services' ``service_key``; it has no business meaning."""
    facts = wh["fact_plan_costs"].select("org_key")
    orgs = wh["dim_organization"].select("org_key")
    svc = wh["dim_service"].select(F.col("service_key").alias("org_key"))
    return facts.join(orgs, "org_key").join(svc, "org_key").agg(F.count(F.lit(1)).alias("row_count"))


def recent_audit_runs(log: DataFrame, status: str | None = None, limit: int = 50) -> DataFrame:
    """Newest load runs (by start time, then audit id), optionally of one status."""
    if limit <= 0:
        raise ValueError("limit must be positive")
    rows = log if status is None else log.filter(F.col("status") == F.lit(status))
    return rows.orderBy(F.desc("start_time"), F.desc("audit_id")).limit(limit)


def recent_quality_checks(log: DataFrame, status: str | None = None, table_name: str | None = None, limit: int = 5) -> DataFrame:
    """Newest quality-check results, optionally filtered by status and table."""
    if limit <= 0:
        raise ValueError("limit must be positive")
    rows = log
    if status is not None:
        rows = rows.filter(F.col("status") == F.lit(status))
    if table_name is not None:
        rows = rows.filter(F.col("table_name") == F.lit(table_name))
    return rows.orderBy(F.desc("execution_time"), F.desc("check_id")).limit(limit)
