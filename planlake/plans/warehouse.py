"""Warehouse tables, views and checks over the plan store in a folder of tables.

Unless a function says otherwise, the warehouse is the one a single load of the
stored plans into empty tables produces; it is evaluated lazily, without being
written.  ``load_plan_warehouse`` runs the real, writing job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions import hash_key, non_empty, nz, parse_date, z
from planlake.operators import analytics as A
from planlake.operators import views as V
from planlake.operators import warehouse as W
from planlake.operators.prices import service_price_benchmark as _benchmark
from planlake.plans import sql_text as S
from planlake.plans.warehouse_load import changed_facts, load_warehouse, read_warehouse
from planlake.session import new_run_dir
from planlake.sources.changes import (
    filter_plan_changes,
    is_json_object,
    latest_post_images,
    plan_from_export,
    read_changes,
)
from planlake.sources.plans import PLAN_FIELDS, read_plans, read_table

SNAPSHOT_DATE = dt.date(2025, 1, 1)
# The day the next plan store is loaded.
NEXT_LOAD_DATE = dt.date(2025, 2, 1)


def warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The warehouse of one load of the stored plans into empty tables (lazy)."""
    return W.build_warehouse(read_plans(spark, root))


def _facts_by_natural_key(wh: dict[str, DataFrame]) -> DataFrame:
    return wh["fact_plan_costs"].select(
        "plan_id", "plan_type_code", "org_id", "creation_date_key", "deductible", "copay", "total_cost_shares"
    )


def load_plan_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load every stored plan into a new, empty warehouse folder and return the audit row."""
    target = new_run_dir(spark, "planlake-warehouse")
    audit = load_warehouse(read_plans(spark, root), target, dt.datetime.now(dt.timezone.utc))
    return audit


def build_fact_plan_costs(spark: SparkSession, root: str) -> DataFrame:
    return _facts_by_natural_key(warehouse(spark, root))


def build_fact_service_costs(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root)["fact_service_costs"].select(
        "plan_id", "position", "service_id", "org_id", "date_key", "deductible", "copay", "total_service_cost"
    )


def snapshot_plan_metrics(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    return W.snapshot_plan_metrics(wh["fact_plan_costs"], wh["fact_service_costs"], SNAPSHOT_DATE)


def agg_daily_plan_costs(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root)["agg_daily_plan_costs"]


def agg_monthly_service_costs(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root)["agg_monthly_service_costs"]


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    return W.split_rejects(read_plans(spark, root))


def extend_calendar(spark: SparkSession, root: str) -> DataFrame:
    flat = A.flatten_plans(read_plans(spark, root))
    return W.extend_calendar(W.build_calendar(spark), flat.select(F.col("creation_date").alias("date_value")))


def upsert_organizations(spark: SparkSession, root: str) -> DataFrame:
    return W.upsert_organizations(W.seed_organizations(spark), A.flatten_plans(read_plans(spark, root)))


def upsert_plan_types(spark: SparkSession, root: str) -> DataFrame:
    return W.upsert_plan_types(W.seed_plan_types(spark), A.flatten_plans(read_plans(spark, root)))


def upsert_services(spark: SparkSession, root: str) -> DataFrame:
    return W.upsert_services(None, A.explode_plan_services(read_plans(spark, root)))


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return upsert_services(spark, root).select("service_id", "service_key")


def load_dim_plan_insert(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root)["dim_plan"].select(
        "plan_id", "plan_type_code", "org_id", "version", "is_current", "effective_date", "expiration_date"
    )


def _two_loads(spark: SparkSession, root: str) -> tuple[str, dict[str, DataFrame]]:
    """A new warehouse after the loads of two successive plan stores, and its tables as the first load left them."""
    target = new_run_dir(spark, "planlake-warehouse")
    load_warehouse(read_plans(spark, root), target, dt.datetime.combine(SNAPSHOT_DATE, dt.time()))
    first = read_warehouse(spark, target)
    second = read_plans(spark, root, table="plan_docs_next")
    load_warehouse(second, target, dt.datetime.combine(NEXT_LOAD_DATE, dt.time()), dim_plan_mode="scd2")
    return target, first


def load_dim_plan_scd2_batch(spark: SparkSession, root: str) -> DataFrame:
    """Plan versions after two loads: a plan that changed its type or organisation in between has a new one."""
    target, _ = _two_loads(spark, root)
    return read_warehouse(spark, target)["dim_plan"].select(
        "plan_id", "version", "plan_type_code", "org_id", "effective_date", "expiration_date", "is_current"
    )


def reload_plan_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Plan cost facts of every plan version after two loads, and which load last changed each."""
    target, first = _two_loads(spark, root)
    now = read_warehouse(spark, target)
    facts = now["fact_plan_costs"].drop("plan_type_code", "org_id", "plan_id")
    changed = changed_facts(first["fact_plan_costs"], now["fact_plan_costs"]).select("plan_key", F.lit(2).alias("last_load"))
    return now["dim_plan"].join(facts, "plan_key").join(changed, "plan_key", "left").select(
        "plan_id", "version", "is_current", "plan_type_code", "org_id", "creation_date_key", "deductible", "copay",
        "total_cost_shares", F.coalesce("last_load", F.lit(1)).alias("last_load"),
    )


def service_price_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return _benchmark(warehouse(spark, root)["fact_service_costs"])


def _snapshot_from_changes(changes: DataFrame) -> DataFrame:
    """Latest loadable post-image per plan from the change feed, as flat load rows."""
    latest = latest_post_images(changes)
    rows = latest.select(F.col("change_id").alias("doc_id"), *[F.col("plan").getField(n).alias(n) for n in PLAN_FIELDS])
    return W.loadable(W.plans_to_load(rows.withColumn("written_at", F.lit(None).cast("timestamp"))))


def load_dim_plan_scd1(spark: SparkSession, root: str) -> DataFrame:
    first = warehouse(spark, root)
    second = _snapshot_from_changes(read_changes(spark, root))
    types = W.upsert_plan_types(first["dim_plan_type"], second.withColumnRenamed("plan_type_code", "plan_type"))
    orgs = W.upsert_organizations(first["dim_organization"], second)
    dim = W.load_dim_plan_scd1(first["dim_plan"], second, types, orgs)
    return dim.select("plan_id", "plan_type_code", "org_id", "plan_name")


def load_dim_plan_scd2(spark: SparkSession, root: str) -> DataFrame:
    history = W.plan_history_from_changes(read_changes(spark, root))
    return W.scd2_versions(history).select(
        "plan_id", "version", "plan_type_code", "org_id", "effective_date", "expiration_date", "is_current"
    )


def hash_plan_keys(spark: SparkSession, root: str) -> DataFrame:
    plans = read_plans(spark, root)
    return plans.select("doc_id", hash_key("objectId", "planType", "_org").alias("hash_key"))


def current_plans_analysis(spark: SparkSession, root: str) -> DataFrame:
    return V.current_plans_analysis(warehouse(spark, root))


def service_cost_analysis(spark: SparkSession, root: str) -> DataFrame:
    return V.service_cost_analysis(warehouse(spark, root))


def monthly_cost_trends(spark: SparkSession, root: str) -> DataFrame:
    return V.monthly_cost_trends(warehouse(spark, root))


def kpi_total_plans(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_total_plans(warehouse(spark, root))


def kpi_avg_costs_by_type(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_avg_costs_by_type(warehouse(spark, root))


def kpi_monthly_costs(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_monthly_costs(warehouse(spark, root))


def kpi_service_distribution(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_service_distribution(warehouse(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    return V.table_counts(
        {
            "plan_docs": read_table(spark, root, "plan_docs"),
            "dim_plan": wh["dim_plan"],
            "dim_service": wh["dim_service"],
            "fact_plan_costs": wh["fact_plan_costs"],
            "fact_service_costs": wh["fact_service_costs"],
        }
    )


def plan_cost_ranking(spark: SparkSession, root: str) -> DataFrame:
    return V.plan_cost_ranking(warehouse(spark, root))


def cost_summary_by_type(spark: SparkSession, root: str) -> DataFrame:
    return V.cost_summary_by_type(warehouse(spark, root))


def star_join_count(spark: SparkSession, root: str) -> DataFrame:
    return V.star_join_count(warehouse(spark, root))


def check_null_plan_keys(spark: SparkSession, root: str) -> DataFrame:
    return W.check_null_plan_keys(warehouse(spark, root)["dim_plan"])


def check_fact_cost_ranges(spark: SparkSession, root: str) -> DataFrame:
    return W.check_fact_cost_ranges(warehouse(spark, root)["fact_plan_costs"])


def check_orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    return W.check_orphan_facts(wh["fact_plan_costs"], wh["dim_plan"])


def warehouse_checks(spark: SparkSession, root: str) -> DataFrame:
    """The three checks as one report, appended to a quality-check log; the report is returned."""
    wh = warehouse(spark, root)
    out = new_run_dir(spark, "warehouse-checks")
    W.warehouse_checks(wh["dim_plan"], wh["fact_plan_costs"]).write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    W.quality_log_rows(report, dt.datetime.now(dt.timezone.utc)).write.mode("append").parquet(f"{out}/data_quality_checks")
    return report


def check_warehouse_constraints(spark: SparkSession, root: str) -> DataFrame:
    return W.check_warehouse_constraints(warehouse(spark, root))


def latest_plan_cost(spark: SparkSession, root: str) -> DataFrame:
    """Newest cost record per plan over the change feed's post-images (by commit time)."""
    kept = filter_plan_changes(read_changes(spark, root)).filter(is_json_object(F.col("full_document")))
    plan = plan_from_export(F.col("full_document"), legacy=False)
    rows = kept.select("change_id", "cluster_time", plan.alias("p")).filter(non_empty(F.col("p.objectId")))
    latest = rows.groupBy(F.col("p.objectId").alias("plan_id")).agg(
        F.max_by(F.struct("change_id", "cluster_time", "p"), F.struct("cluster_time", "change_id")).alias("w")
    )
    ded, cop = z("w.p.planCostShares.deductible"), z("w.p.planCostShares.copay")
    return latest.select(
        "plan_id",
        F.col("w.change_id").alias("change_id"),
        F.col("w.cluster_time").alias("as_of"),
        ded.alias("deductible"),
        cop.alias("copay"),
        (ded + cop).alias("total_cost"),
    )


def recent_audit_runs(spark: SparkSession, root: str) -> DataFrame:
    return V.recent_audit_runs(read_table(spark, root, "etl_audit_log"), status=None, limit=50)


def recent_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return V.recent_quality_checks(read_table(spark, root, "quality_check_log"), limit=5)


# ---------------------------------------------------------------- DuckDB statements of the results

RECENT_AUDIT_RUNS_SQL = """
SELECT * FROM etl_audit_log ORDER BY start_time DESC, audit_id DESC LIMIT 50
"""

RECENT_QUALITY_CHECKS_SQL = """
SELECT * FROM quality_check_log ORDER BY execution_time DESC, check_id DESC LIMIT 5
"""

HASH_PLAN_KEYS_SQL = f"""
WITH {S.PLANS}
SELECT doc_id, substr(md5(concat_ws('|', coalesce({S.text("j", "$.objectId")}, 'None'),
       coalesce({S.text("j", "$.planType")}, 'None'), coalesce({S.text("j", "$._org")}, 'None'))), 1, 16) AS hash_key
FROM plans
"""

_FLAT_DATES = f"""
WITH {S.PLANS},
seen AS (SELECT DISTINCT {S.parse_date(S.text("j", "$.creationDate"))} AS d FROM plans),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2017-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
         UNION SELECT d FROM seen WHERE d IS NOT NULL)
"""

EXTEND_CALENDAR_SQL = _FLAT_DATES + """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_value, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday
FROM days
"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH {S.PLANS}, {S.LINKS},
ids AS (SELECT DISTINCT {S.text("l", "$.linkedService.objectId")} AS service_id FROM links)
SELECT service_id, row_number() OVER (ORDER BY service_id) AS service_key
FROM ids WHERE coalesce(service_id, '') <> ''
"""

UPSERT_ORGANIZATIONS_SQL = f"""
WITH {S.PLANS},
orgs AS (SELECT DISTINCT {S.nz(S.text("j", "$._org"), 'unknown')} AS org_id FROM plans),
new AS (SELECT org_id FROM orgs WHERE org_id <> 'example.com')
SELECT CAST(1 AS BIGINT) AS org_key, 'example.com' AS org_id, 'example.com' AS org_name
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY org_id), org_id, org_id FROM new
"""

_POST_IMAGES = """
c AS (SELECT change_id, cluster_time, try(json(full_document)) AS j FROM plan_changes
      WHERE operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL)
"""

LATEST_PLAN_COST_SQL = f"""
WITH {_POST_IMAGES},
k AS (SELECT {S.text("j", "$.objectId")} AS plan_id, change_id, cluster_time AS as_of,
             {S.zero(S.number("j", "$.planCostShares.deductible"))} AS deductible,
             {S.zero(S.number("j", "$.planCostShares.copay"))} AS copay
      FROM c WHERE json_type(j) = 'OBJECT')
SELECT plan_id, change_id, as_of, deductible, copay, deductible + copay AS total_cost
FROM k WHERE coalesce(plan_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY as_of DESC, change_id DESC) = 1
"""

LOAD_DIM_PLAN_SCD2_SQL = f"""
WITH {_POST_IMAGES},
s AS (SELECT {S.text("j", "$.objectId")} AS plan_id, change_id AS seq,
             {S.nz(S.text("j", "$.planType"), 'unknown')} AS t, {S.nz(S.text("j", "$._org"), 'unknown')} AS o,
             CAST(timezone('UTC', cluster_time) AS DATE) AS d
      FROM c WHERE json_type(j) = 'OBJECT'),
p AS (SELECT *, lag(t) OVER w AS pt, lag(o) OVER w AS po FROM s WHERE coalesce(plan_id, '') <> ''
      WINDOW w AS (PARTITION BY plan_id ORDER BY seq)),
v AS (SELECT * FROM p WHERE pt IS NULL OR pt <> t OR po <> o)
SELECT plan_id, CAST(row_number() OVER w AS INTEGER) AS version, t AS plan_type_code, o AS org_id, d AS effective_date,
       lead(d) OVER w AS expiration_date, lead(seq) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY plan_id ORDER BY seq)
"""

UPSERT_PLAN_TYPES_SQL = f"""
WITH {S.PLANS},
seed(plan_type_key, plan_type_code, plan_type_name, plan_type_description) AS (VALUES
  (1, 'inNetwork', 'In Network', 'Services provided by in-network providers'),
  (2, 'outOfNetwork', 'Out of Network', 'Services provided by out-of-network providers'),
  (3, 'hmo', 'HMO', 'Health Maintenance Organization'),
  (4, 'ppo', 'PPO', 'Preferred Provider Organization'),
  (5, 'epo', 'EPO', 'Exclusive Provider Organization')),
codes AS (SELECT DISTINCT {S.nz(S.text("j", "$.planType"), 'unknown')} AS code FROM plans),
new AS (SELECT code FROM codes WHERE code NOT IN (SELECT plan_type_code FROM seed))
SELECT CAST(plan_type_key AS BIGINT) AS plan_type_key, plan_type_code, plan_type_name, plan_type_description FROM seed
UNION ALL
SELECT CAST(5 + row_number() OVER (ORDER BY code) AS BIGINT), code,
       array_to_string(list_transform(string_split(replace(code, '_', ' '), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' '),
       CAST(NULL AS VARCHAR)
FROM new
"""

_LOADABLE = f"""
{S.PLANS},
keyed AS (SELECT *, {S.text("j", "$.objectId")} AS oid FROM plans),
rep AS (SELECT * FROM keyed WHERE coalesce(oid, '') <> ''
        QUALIFY row_number() OVER (PARTITION BY oid ORDER BY written_at DESC, doc_id DESC) = 1),
ok AS (SELECT oid AS plan_id, {S.nz(S.text("j", "$.planType"), 'unknown')} AS plan_type_code,
              {S.nz(S.text("j", "$._org"), 'unknown')} AS org_id, {S.parse_date(S.text("j", "$.creationDate"))} AS d,
              TRY_CAST({S.zero(S.number("j", "$.planCostShares.deductible"))} AS DECIMAL(10, 2)) AS deductible,
              TRY_CAST({S.zero(S.number("j", "$.planCostShares.copay"))} AS DECIMAL(10, 2)) AS copay
       FROM rep),
facts AS (SELECT plan_id, plan_type_code, org_id, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS creation_date_key,
                 deductible, copay, TRY_CAST(deductible + copay AS DECIMAL(12, 2)) AS total_cost_shares
          FROM ok WHERE d IS NOT NULL)
"""

BUILD_FACT_PLAN_COSTS_SQL = f"""
WITH {_LOADABLE}
SELECT * FROM facts
"""

CHECK_FACT_COST_RANGES_SQL = f"""
WITH {_LOADABLE}
SELECT count(*) FILTER (WHERE deductible < 0 OR copay < 0 OR deductible > 100000) AS invalid_count FROM facts
"""

_TYPE_NAME = """CASE plan_type_code WHEN 'inNetwork' THEN 'In Network' WHEN 'outOfNetwork' THEN 'Out of Network'
       WHEN 'hmo' THEN 'HMO' WHEN 'ppo' THEN 'PPO' WHEN 'epo' THEN 'EPO'
       ELSE array_to_string(list_transform(string_split(replace(plan_type_code, '_', ' '), ' '),
                                           lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END"""

CURRENT_PLANS_ANALYSIS_SQL = f"""
WITH {_LOADABLE},
v AS (SELECT f.plan_id, {_TYPE_NAME} AS plan_type_name, f.org_id AS org_name, f.deductible, f.copay, f.total_cost_shares,
             o.d AS creation_date, CAST(year(o.d) AS INTEGER) AS year, monthname(o.d) AS month_name
      FROM (SELECT plan_id, plan_type_code, org_id, deductible, copay, total_cost_shares FROM facts) f
      JOIN (SELECT plan_id, d FROM ok) o USING (plan_id))
SELECT * FROM v
"""

COST_SUMMARY_BY_TYPE_SQL = f"""
WITH v AS ({CURRENT_PLANS_ANALYSIS_SQL})
SELECT plan_type_name, count(*) AS plan_count, avg(deductible)::DOUBLE AS avg_deductible, avg(copay)::DOUBLE AS avg_copay,
       sum(total_cost_shares)::DOUBLE AS total_costs
FROM v GROUP BY plan_type_name
"""

KPI_TOTAL_PLANS_SQL = f"""
WITH v AS ({CURRENT_PLANS_ANALYSIS_SQL})
SELECT count(*) AS total_plans FROM v
"""

KPI_AVG_COSTS_BY_TYPE_SQL = f"""
WITH v AS ({CURRENT_PLANS_ANALYSIS_SQL})
SELECT plan_type_name, avg(deductible)::DOUBLE AS avg_deductible, avg(copay)::DOUBLE AS avg_copay
FROM v GROUP BY plan_type_name
"""

PLAN_COST_RANKING_SQL = f"""
WITH v AS ({CURRENT_PLANS_ANALYSIS_SQL})
SELECT row_number() OVER (ORDER BY total_cost_shares DESC, plan_id ASC) AS position,
       plan_id, plan_type_name, org_name, deductible, copay, total_cost_shares
FROM v
"""
