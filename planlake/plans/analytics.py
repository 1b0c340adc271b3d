"""Cost and service reports over the plan store in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planlake.operators import analytics as A
from planlake.plans import sql_text as S
from planlake.sources.plans import read_plans


def cost_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    return A.cost_stats_by_type(read_plans(spark, root))


def service_frequency(spark: SparkSession, root: str) -> DataFrame:
    return A.service_frequency(read_plans(spark, root))


def cost_anomalies_by_type(spark: SparkSession, root: str) -> DataFrame:
    return A.cost_anomalies_by_type(read_plans(spark, root), k=2.0)


def monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_metrics(read_plans(spark, root))


def recent_plans(spark: SparkSession, root: str) -> DataFrame:
    return A.recent_plans(read_plans(spark, root), n=100)


def service_costs_by_type(spark: SparkSession, root: str) -> DataFrame:
    return A.service_costs_by_type(read_plans(spark, root))


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_trends(read_plans(spark, root))


def plan_metrics(spark: SparkSession, root: str) -> DataFrame:
    return A.plan_metrics(read_plans(spark, root))


def top_services(spark: SparkSession, root: str) -> DataFrame:
    return A.top_services(read_plans(spark, root), limit=10)


def plan_cost_rows(spark: SparkSession, root: str) -> DataFrame:
    return A.plan_cost_rows(read_plans(spark, root))


def cost_distribution(spark: SparkSession, root: str) -> DataFrame:
    return A.cost_distribution(read_plans(spark, root), k=2.0)


def cost_anomalies_global(spark: SparkSession, root: str) -> DataFrame:
    return A.cost_anomalies_global(read_plans(spark, root), k=2.0)


def service_usage(spark: SparkSession, root: str) -> DataFrame:
    return A.service_usage(read_plans(spark, root), n=5)


def dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    return A.dashboard_metrics(read_plans(spark, root))


def flatten_plans(spark: SparkSession, root: str) -> DataFrame:
    return A.flatten_plans(read_plans(spark, root))


def explode_plan_services(spark: SparkSession, root: str) -> DataFrame:
    return A.explode_plan_services(read_plans(spark, root))


def plan_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.plan_totals(read_plans(spark, root))


def service_bundles(spark: SparkSession, root: str) -> DataFrame:
    return A.service_bundles(read_plans(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the results

_DED, _COP = S.number("j", "$.planCostShares.deductible"), S.number("j", "$.planCostShares.copay")
_TYPE, _ORG, _ID = S.text("j", "$.planType"), S.text("j", "$._org"), S.text("j", "$.objectId")
_DATE = S.parse_date(S.text("j", "$.creationDate"))
_L_NAME = S.text("l", "$.linkedService.name")
_L_DED, _L_COP = S.number("l", "$.planserviceCostShares.deductible"), S.number("l", "$.planserviceCostShares.copay")

COST_STATS_BY_TYPE_SQL = f"""
WITH {S.PLANS}, r AS (SELECT {_TYPE} AS plan_type, {_DED} AS d, {_COP} AS c FROM plans)
SELECT plan_type, count(*) AS plan_count, avg(d) AS avg_deductible, avg(c) AS avg_copay,
       avg(d + c) AS avg_total_cost, min(d + c) AS min_total_cost, max(d + c) AS max_total_cost,
       stddev_samp(d + c) AS stddev_total_cost
FROM r GROUP BY plan_type
"""

SERVICE_FREQUENCY_SQL = f"""
WITH {S.PLANS}, {S.LINKS}
SELECT {_L_NAME} AS service_name, count(*) AS frequency, avg({_L_COP}) AS avg_copay, avg({_L_DED}) AS avg_deductible
FROM links GROUP BY 1
"""

MONTHLY_METRICS_SQL = f"""
WITH {S.PLANS}, r AS (SELECT {_DATE} AS d, {_TYPE} AS plan_type, {_DED} + {_COP} AS total FROM plans)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, plan_type, count(*) AS plans_created,
       avg(total) AS avg_total_cost, sum(total) AS total_revenue
FROM r GROUP BY 1, 2, 3
"""

FLATTEN_PLANS_SQL = f"""
WITH {S.PLANS}
SELECT doc_id, CASE WHEN coalesce({_ID}, '') <> '' THEN {_ID} ELSE doc_id END AS plan_id,
       {S.nz(_TYPE, 'unknown')} AS plan_type, {S.nz(_ORG, 'unknown')} AS org_id, {_DATE} AS creation_date,
       {S.zero(_DED)} AS deductible, {S.zero(_COP)} AS copay, {S.zero(_DED)} + {S.zero(_COP)} AS total_cost,
       CAST({S.links_count('j')} AS INTEGER) AS services_count
FROM plans
"""

PLAN_COST_ROWS_SQL = f"""
WITH {S.PLANS}
SELECT doc_id, {_ID} AS plan_id, {_TYPE} AS plan_type, {_ORG} AS organization,
       {S.zero(_DED)} AS deductible, {S.zero(_COP)} AS copay, {S.zero(_DED)} + {S.zero(_COP)} AS total_cost,
       {_DATE} AS created_at, CAST({S.links_count('j')} AS INTEGER) AS services_count
FROM plans
"""

PLAN_TOTALS_SQL = f"""
WITH {S.PLANS}
SELECT doc_id, CASE WHEN coalesce({_ID}, '') <> '' THEN {_ID} ELSE doc_id END AS plan_id,
       CAST({S.links_count('j')} AS INTEGER) AS total_services, {S.zero(_DED)} AS total_deductible,
       {S.zero(_COP)} AS total_copay, {S.zero(_DED)} + {S.zero(_COP)} AS total_cost
FROM plans
"""

_HEADLINE = f"""count(*) AS total_plans, count(DISTINCT coalesce({_TYPE}, '')) AS plan_types_count,
       count(DISTINCT coalesce({_ORG}, '')) AS organizations_count,
       coalesce(avg({S.zero(_DED)}), 0.0) AS avg_deductible, coalesce(avg({S.zero(_COP)}), 0.0) AS avg_copay"""

PLAN_METRICS_SQL = f"""
WITH {S.PLANS}
SELECT {_HEADLINE}, coalesce(sum({S.zero(_DED)} + {S.zero(_COP)}), 0.0) AS total_cost FROM plans
"""

DASHBOARD_METRICS_SQL = f"""
WITH {S.PLANS}
SELECT {_HEADLINE}, CAST(coalesce(sum({S.links_count('j')}), 0) AS BIGINT) AS total_services FROM plans
"""

_SERVICE_ROWS = f"""
WITH {S.PLANS}, {S.LINKS},
r AS (SELECT {S.nz(_L_NAME, 'Unknown')} AS service_name, {S.nz(_TYPE, 'Unknown')} AS plan_type,
             {S.zero(_L_COP)} AS c, {S.zero(_L_DED)} AS d FROM links)
"""

SERVICE_COSTS_BY_TYPE_SQL = _SERVICE_ROWS + """
SELECT service_name, plan_type, count(*) AS service_count, sum(c) AS total_copay, sum(d) AS total_deductible,
       sum(c) + sum(d) AS total_cost, sum(c) / count(*) AS avg_copay, sum(d) / count(*) AS avg_deductible
FROM r GROUP BY 1, 2
"""

TOP_SERVICES_SQL = _SERVICE_ROWS + """
SELECT service_name, count(*) AS usage_count, sum(c) AS total_copay, sum(d) AS total_deductible,
       sum(c) + sum(d) AS total_cost, sum(c) / count(*) AS avg_copay, sum(d) / count(*) AS avg_deductible
FROM r GROUP BY 1 ORDER BY total_cost DESC, service_name ASC LIMIT 10
"""

MONTHLY_TRENDS_SQL = f"""
WITH {S.PLANS}, r AS (SELECT {_DATE} AS d, {S.zero(_DED)} AS ded, {S.zero(_COP)} AS cop FROM plans)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, monthname(min(d)) AS month_name,
       count(*) AS plans_count, sum(ded) AS total_deductible, sum(cop) AS total_copay,
       sum(ded) / count(*) AS avg_deductible, sum(cop) / count(*) AS avg_copay
FROM r WHERE d IS NOT NULL GROUP BY 1, 2
"""

COST_DISTRIBUTION_SQL = f"""
WITH {S.PLANS}, r AS (SELECT {S.zero(_DED)} + {S.zero(_COP)} AS t FROM plans),
s AS (SELECT count(*) AS n, avg(t) AS m, stddev_pop(t) AS sd, min(t) AS lo, max(t) AS hi FROM r)
SELECT n AS count, m AS mean, sd AS stddev, lo AS min, hi AS max,
       round(m - 2 * sd, 2) AS lower_threshold, round(m + 2 * sd, 2) AS upper_threshold,
       (SELECT count(*) FROM r WHERE abs(t - m) > 2 * sd) AS anomaly_count
FROM s
"""

COST_ANOMALIES_GLOBAL_SQL = f"""
WITH {S.PLANS}, rows AS ({PLAN_COST_ROWS_SQL.split("FROM plans")[0].split(chr(10), 2)[2]} FROM plans),
s AS (SELECT avg(total_cost) AS m, stddev_pop(total_cost) AS sd FROM rows)
SELECT rows.* FROM rows, s WHERE abs(total_cost - m) > 2 * sd
"""

EXPLODE_PLAN_SERVICES_SQL = f"""
WITH {S.PLANS}, {S.LINKS}
SELECT doc_id, position, CASE WHEN coalesce({_ID}, '') <> '' THEN {_ID} ELSE doc_id END AS plan_id,
       {S.text("l", "$.objectId")} AS link_id, {S.text("l", "$.linkedService.objectId")} AS service_id,
       {S.nz(_L_NAME, 'Unknown')} AS service_name, {S.nz(S.text("l", "$.linkedService.objectType"), 'service')} AS service_type,
       {_L_DED} AS deductible, {_L_COP} AS copay
FROM links
"""

RECENT_PLANS_SQL = f"""
WITH {S.PLANS}
SELECT doc_id, {_ID} AS plan_id, {_TYPE} AS plan_type_name, {_ORG} AS org_name, {S.zero(_DED)} AS deductible,
       {S.zero(_COP)} AS copay, {_DATE} AS creation_date, CAST({S.links_count('j')} AS INTEGER) AS services_count
FROM plans WHERE {_DATE} IS NOT NULL
ORDER BY creation_date DESC, plan_id ASC, doc_id ASC LIMIT 100
"""

COST_ANOMALIES_BY_TYPE_SQL = f"""
WITH {S.PLANS},
r AS (SELECT doc_id, {_ID} AS plan_id, {_TYPE} AS plan_type, {_DED} + {_COP} AS total_cost FROM plans),
k AS (SELECT * FROM r WHERE plan_type IS NOT NULL AND total_cost IS NOT NULL),
s AS (SELECT plan_type, avg(total_cost) AS mean_cost, stddev_samp(total_cost) AS sd FROM k GROUP BY plan_type)
SELECT k.doc_id, k.plan_id, k.plan_type, k.total_cost, s.mean_cost, (k.total_cost - s.mean_cost) / s.sd AS z_score
FROM k JOIN s USING (plan_type)
WHERE s.sd > 0 AND abs((k.total_cost - s.mean_cost) / s.sd) > 2
"""

SERVICE_USAGE_SQL = f"""
WITH {S.PLANS}, {S.LINKS},
r AS (SELECT {S.nz(_L_NAME, 'Unknown')} AS service_name, {_TYPE} AS plan_type,
             {S.zero(_L_DED)} + {S.zero(_L_COP)} AS cost FROM links),
per AS (SELECT service_name, count(*) AS usage_count, sum(cost) AS total_cost,
               count(DISTINCT plan_type) + max(CASE WHEN plan_type IS NULL THEN 1 ELSE 0 END) AS plan_types_count
        FROM r GROUP BY service_name)
SELECT service_name, usage_count, total_cost, total_cost / usage_count AS avg_cost_per_use, plan_types_count,
       (SELECT count(*) FROM per) AS unique_services
FROM per ORDER BY usage_count DESC, service_name ASC LIMIT 5
"""
