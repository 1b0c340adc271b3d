"""Star-schema warehouse built from plan documents.

Tables (all Parquet, one version folder per load): ``dim_organization``,
``dim_plan_type``, ``dim_service``, ``dim_date``, ``dim_plan``,
``fact_plan_costs``, ``fact_service_costs``, ``agg_daily_plan_costs`` and
``agg_monthly_service_costs``.  Besides their surrogate keys the plan dimension
and the facts keep their natural ids (``plan_id``, ``plan_type_code``,
``org_id``, ``service_id``, link ``position``) so reloads can be matched and
replaced without lookups.

Loading rules:

* A plan is one stored row per ``objectId`` (latest ``written_at``, ties larger
  ``doc_id``); a row without an ``objectId`` is a plan of its own.
* A plan is rejected, with its services, when it has no ``objectId`` or its
  creation date does not parse; the run continues and counts it.
* Dimensions keep existing surrogate keys; new rows are numbered in natural-key
  order after the current maximum.
* Facts are replaced per plan, so loading the same input twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions import date_key, day_name, month_name, non_empty, nz, parse_date, round_half_up, z
from planlake.functions.joins import broadcast_if_small
from planlake.functions.keys import assign_keys, number_in_order, previous_in_key
from planlake.operators.analytics import explode_plan_services, flatten_plans
from planlake.schemas import SEED_ORGANIZATION, SEED_PLAN_TYPES
from planlake.sources.plans import representing_rows, superseded_flags

CALENDAR_START = dt.date(2017, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
SERVICE_CATEGORY = "Healthcare Service"
FACT_DEDUCTIBLE_LIMIT = 100000


def money(c: Column, precision: int = 10) -> Column:
    """Money as ``decimal(precision, 2)``; a value that does not fit is null."""
    return c.try_cast(f"decimal({precision},2)")


# ---------------------------------------------------------------- plans to load


def split_rejects(plans: DataFrame) -> DataFrame:
    """Per stored row: whether it is rejected (no id, or a date that does not parse),
    superseded by a later row of the same id, and why it was rejected."""
    flags = superseded_flags(plans)
    no_id = ~non_empty("objectId")
    bad_date = parse_date("creationDate").isNull()
    reason = F.when(no_id, F.lit("missing objectId")).when(
        bad_date, F.concat(F.lit("unparseable creationDate: "), F.coalesce(F.col("creationDate"), F.lit("null")))
    )
    rows = plans.select(
        "doc_id",
        F.when(non_empty("objectId"), F.col("objectId")).otherwise(F.col("doc_id")).alias("plan_id"),
        (no_id | bad_date).alias("rejected"),
        reason.alias("reason"),
    )
    return rows.join(flags, "doc_id").select("doc_id", "plan_id", "rejected", "superseded", "reason")


def plans_to_load(plans: DataFrame) -> DataFrame:
    """The representing row of every plan, with its flat load fields and reject reason."""
    flat = flatten_plans(representing_rows(plans), "objectId")
    reason = F.when(~non_empty("objectId"), F.lit("missing objectId")).when(
        F.col("creation_date").isNull(), F.lit("unparseable creationDate")
    )
    return flat.withColumn("reject_reason", reason).withColumnRenamed("plan_type", "plan_type_code").drop("objectId")


def loadable(plans_with_reasons: DataFrame) -> DataFrame:
    return plans_with_reasons.filter(F.col("reject_reason").isNull()).drop("reject_reason")


# ---------------------------------------------------------------- dimensions


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``; Sunday is day 0, weeks are ISO weeks."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_value")
    )
    return calendar_rows(days)


def calendar_rows(days: DataFrame) -> DataFrame:
    d = F.col("date_value")
    dow = (F.dayofweek(d) - 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_value"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def extend_calendar(dim_date: DataFrame, dates: DataFrame) -> DataFrame:
    """Add a calendar row for every date of ``dates`` (column ``date_value``) that is missing."""
    missing = dates.select("date_value").filter(F.col("date_value").isNotNull()).distinct()
    missing = missing.join(dim_date.select("date_value"), "date_value", "left_anti")
    return dim_date.unionByName(calendar_rows(missing))


def seed_plan_types(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, code, name, desc) for i, (code, name, desc) in enumerate(SEED_PLAN_TYPES)]
    return spark.createDataFrame(
        rows, "plan_type_key bigint, plan_type_code string, plan_type_name string, plan_type_description string"
    )


def seed_organizations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, SEED_ORGANIZATION[0], SEED_ORGANIZATION[1])], "org_key bigint, org_id string, org_name string")


def upsert_organizations(dim: DataFrame, flat: DataFrame) -> DataFrame:
    """Add unseen org ids with new keys; every org's name becomes its id."""
    seen = flat.select("org_id").distinct()
    new = assign_keys(dim, seen, ["org_id"], "org_key")
    return dim.select("org_key", "org_id").unionByName(new.select("org_key", "org_id")).withColumn("org_name", F.col("org_id"))


def plan_type_name(code: Column) -> Column:
    """Name a new plan-type code: underscores to spaces, then each word capitalised."""
    return F.initcap(F.translate(code, "_", " "))


def upsert_plan_types(dim: DataFrame, flat: DataFrame) -> DataFrame:
    """Add plan-type codes that are not yet in the dimension (exact comparison)."""
    seen = flat.select(F.col("plan_type").alias("plan_type_code")).distinct()
    new = assign_keys(dim, seen, ["plan_type_code"], "plan_type_key").select(
        "plan_type_key",
        "plan_type_code",
        plan_type_name(F.col("plan_type_code")).alias("plan_type_name"),
        F.lit(None).cast("string").alias("plan_type_description"),
    )
    return dim.unionByName(new)


def first_services(services: DataFrame) -> DataFrame:
    """Per service id, name and type of its first occurrence by (plan_id, doc_id, position)."""
    rows = services.filter(non_empty("service_id"))
    return rows.groupBy("service_id").agg(
        F.min_by(F.struct("service_name", "service_type"), F.struct("plan_id", "doc_id", "position")).alias("__f")
    ).select("service_id", "__f.service_name", "__f.service_type")


def upsert_services(dim: DataFrame | None, services: DataFrame) -> DataFrame:
    """One row per service id; known ids keep their key and take the new first name."""
    first = first_services(services)
    cols = ["service_key", "service_id", "service_name", "service_category", "service_type"]
    if dim is None:
        keyed = assign_keys(None, first, ["service_id"], "service_key")
        return keyed.withColumn("service_category", F.lit(SERVICE_CATEGORY)).select(*cols)
    new = assign_keys(dim, first, ["service_id"], "service_key")
    kept = dim.join(first, "service_id", "left").select(
        "service_key",
        "service_id",
        F.coalesce(first["service_name"], dim["service_name"]).alias("service_name"),
        "service_category",
        F.coalesce(first["service_type"], dim["service_type"]).alias("service_type"),
    )
    return kept.unionByName(new.withColumn("service_category", F.lit(SERVICE_CATEGORY)).select(*cols))


DIM_PLAN_COLS = [
    "plan_key",
    "plan_id",
    "plan_type_key",
    "org_key",
    "plan_type_code",
    "org_id",
    "plan_name",
    "version",
    "is_current",
    "effective_date",
    "expiration_date",
]


def _with_dim_keys(rows: DataFrame, types: DataFrame, orgs: DataFrame) -> DataFrame:
    types_small = broadcast_if_small(types).select("plan_type_key", "plan_type_code")
    orgs_small = broadcast_if_small(orgs).select("org_key", "org_id")
    return rows.join(types_small, "plan_type_code", "left").join(orgs_small, "org_id", "left")


def load_dim_plan_insert(dim: DataFrame | None, plans: DataFrame, types: DataFrame, orgs: DataFrame) -> DataFrame:
    """Insert mode: unseen plans become current version 1, effective on their creation date."""
    rows = plans.select(
        "plan_id",
        "plan_type_code",
        "org_id",
        F.concat(F.col("plan_type_code"), F.lit(" Plan")).alias("plan_name"),
        F.lit(1).alias("version"),
        F.lit(True).alias("is_current"),
        F.col("creation_date").alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
    )
    new = assign_keys(dim, rows, ["plan_id"], "plan_key")
    new = _with_dim_keys(new, types, orgs).select(*DIM_PLAN_COLS)
    return new if dim is None else dim.select(*DIM_PLAN_COLS).unionByName(new)


def load_dim_plan_scd1(dim: DataFrame, plans: DataFrame, types: DataFrame, orgs: DataFrame) -> DataFrame:
    """Overwrite mode: type and organisation of known plans are replaced in place."""
    latest = plans.select("plan_id", F.col("plan_type_code").alias("__t"), F.col("org_id").alias("__o"))
    kept = (
        dim.join(latest, "plan_id", "left")
        .withColumn("plan_type_code", F.coalesce("__t", "plan_type_code"))
        .withColumn("org_id", F.coalesce("__o", "org_id"))
        .withColumn("plan_name", F.concat(F.col("plan_type_code"), F.lit(" Plan")))
        .drop("__t", "__o", "plan_type_key", "org_key")
    )
    kept = _with_dim_keys(kept, types, orgs).select(*DIM_PLAN_COLS)
    return load_dim_plan_insert(kept, plans, types, orgs)


def scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Plan versions from an ordered history of snapshots.

    ``snapshots``: ``plan_id, seq, plan_type_code, org_id, effective_date``.  A
    snapshot opens a new version when its (type, org) differs from the previous
    one; versions expire when the next one takes effect.  No step sorts one
    plan's history in a single task: the previous snapshot comes from a
    segmented scan, and versions are numbered once over (plan_id, seq), so a
    plan's versions carry consecutive numbers and the next version is the row
    numbered one higher.
    """
    prev = previous_in_key(snapshots, "plan_id", ["seq"], ["plan_type_code", "org_id"])
    before = F.struct(F.col("__prev_plan_type_code").alias("t"), F.col("__prev_org_id").alias("o"))
    now = F.struct(F.col("plan_type_code").alias("t"), F.col("org_id").alias("o"))
    first = F.col("__prev_plan_type_code").isNull() & F.col("__prev_org_id").isNull()
    opened = prev.filter(first | ~before.eqNullSafe(now)).select("plan_id", "seq", "plan_type_code", "org_id", "effective_date")
    numbered = number_in_order(opened, ["plan_id", "seq"], "__n")
    starts = numbered.groupBy("plan_id").agg(F.min("__n").alias("__first"))
    nxt = numbered.select(
        F.col("plan_id").alias("__np"), (F.col("__n") - 1).alias("__n"), F.col("effective_date").alias("expiration_date")
    )
    rows = numbered.join(starts, "plan_id").join(nxt, (numbered["__n"] == nxt["__n"]) & (F.col("plan_id") == F.col("__np")), "left")
    return rows.select(
        "plan_id",
        (numbered["__n"] - F.col("__first") + 1).cast("int").alias("version"),
        "plan_type_code",
        "org_id",
        "effective_date",
        "expiration_date",
        F.col("__np").isNull().alias("is_current"),
    )


def load_dim_plan_scd2(dim: DataFrame | None, plans: DataFrame, types: DataFrame, orgs: DataFrame, as_of: dt.date) -> DataFrame:
    """History mode for a batch load: a changed type or org expires the current
    version on ``as_of`` (or on the day it took effect, if that is later) and opens
    ``version + 1``; new plans open version 1."""
    if dim is None:
        return load_dim_plan_insert(None, plans, types, orgs)
    current = dim.filter("is_current")
    incoming = plans.select("plan_id", F.col("plan_type_code").alias("__t"), F.col("org_id").alias("__o"))
    changed = current.join(incoming, "plan_id").filter(
        ~F.struct("plan_type_code", "org_id").eqNullSafe(F.struct(F.col("__t"), F.col("__o")))
    )
    changeover = F.greatest(F.lit(as_of), "effective_date")
    expired = changed.select(*DIM_PLAN_COLS).withColumn("is_current", F.lit(False)).withColumn("expiration_date", changeover)
    opened = changed.select(
        "plan_id",
        F.col("__t").alias("plan_type_code"),
        F.col("__o").alias("org_id"),
        F.concat(F.col("__t"), F.lit(" Plan")).alias("plan_name"),
        (F.col("version") + 1).alias("version"),
        F.lit(True).alias("is_current"),
        changeover.alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
    )
    top = dim.agg(F.coalesce(F.max("plan_key"), F.lit(0)).alias("__top"))
    opened = number_in_order(opened, ["plan_id"], "__r").crossJoin(F.broadcast(top))
    opened = opened.withColumn("plan_key", F.col("__top") + F.col("__r")).drop("__top", "__r")
    opened = _with_dim_keys(opened, types, orgs).select(*DIM_PLAN_COLS)
    untouched = dim.join(changed.select("plan_key"), "plan_key", "left_anti").select(*DIM_PLAN_COLS)
    base = untouched.unionByName(expired).unionByName(opened)
    return load_dim_plan_insert(base, plans, types, orgs)


# ---------------------------------------------------------------- facts


def current_plan_keys(dim_plan: DataFrame) -> DataFrame:
    return dim_plan.filter("is_current").select("plan_id", "plan_key", "plan_type_key", "org_key")


def build_fact_plan_costs(plans: DataFrame, dim_plan: DataFrame) -> DataFrame:
    """One fact per loaded plan: zero-filled costs as money, keyed to the current plan row."""
    ded, cop = money(F.col("deductible")), money(F.col("copay"))
    rows = plans.select(
        "plan_id",
        "plan_type_code",
        "org_id",
        date_key("creation_date").alias("creation_date_key"),
        ded.alias("deductible"),
        cop.alias("copay"),
        money(ded + cop, 12).alias("total_cost_shares"),
    )
    return rows.join(current_plan_keys(dim_plan), "plan_id").select(
        "plan_key",
        "plan_id",
        "plan_type_key",
        "plan_type_code",
        "org_key",
        "org_id",
        "creation_date_key",
        "deductible",
        "copay",
        "total_cost_shares",
        F.col("plan_key").alias("fact_plan_cost_key"),
    )


def build_fact_service_costs(services: DataFrame, plans: DataFrame, dim_plan: DataFrame, dim_service: DataFrame) -> DataFrame:
    """One fact per link (with a service id) of each loaded plan's representing row,
    dated and owned like its plan."""
    owners = plans.select("doc_id", "plan_id", "org_id", date_key("creation_date").alias("date_key"))
    links = services.filter(non_empty("service_id")).select("doc_id", "position", "service_id", "deductible", "copay")
    ded, cop = money(z("deductible")), money(z("copay"))
    rows = links.join(owners, "doc_id").select(
        "plan_id",
        "position",
        "service_id",
        "org_id",
        "date_key",
        ded.alias("deductible"),
        cop.alias("copay"),
        money(ded + cop, 12).alias("total_service_cost"),
    )
    keys = current_plan_keys(dim_plan).select("plan_id", "plan_key", "org_key", "plan_type_key")
    svc = broadcast_if_small(dim_service).select("service_id", "service_key")
    facts = rows.join(keys, "plan_id").join(svc, "service_id")
    return facts.select(
        "plan_key",
        "plan_id",
        "position",
        "service_key",
        "service_id",
        "org_key",
        "org_id",
        "plan_type_key",
        "date_key",
        "deductible",
        "copay",
        "total_service_cost",
        # One fact per plan key and link position.
        F.concat_ws("-", F.col("plan_key").cast("string"), F.col("position").cast("string")).alias("fact_service_cost_key"),
    )


def replace_facts(old: DataFrame | None, new: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Facts of the plan keys in ``reloaded`` are replaced, also by none; other plans keep theirs."""
    if old is None:
        return new
    return old.join(reloaded.select("plan_key"), "plan_key", "left_anti").unionByName(new)


# ---------------------------------------------------------------- aggregates


def agg_daily_plan_costs(facts: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """Per creation date and plan type: distinct plans, rounded average costs, summed total;
    upserted on both keys."""
    new = facts.groupBy(F.col("creation_date_key").alias("date_key"), "plan_type_code").agg(
        F.count_distinct("plan_id").alias("total_plans"),
        round_half_up(F.sum("deductible") / F.count("deductible")).cast("decimal(10,2)").alias("avg_deductible"),
        round_half_up(F.sum("copay") / F.count("copay")).cast("decimal(10,2)").alias("avg_copay"),
        F.sum("total_cost_shares").cast("decimal(14,2)").alias("total_cost_shares"),
    )
    if old is None:
        return new
    return old.join(new.select("date_key", "plan_type_code"), ["date_key", "plan_type_code"], "left_anti").unionByName(new)


def agg_monthly_service_costs(service_facts: DataFrame, plan_facts: DataFrame) -> DataFrame:
    """Per year, month, service and plan type: service facts, rounded mean cost, summed costs."""
    types = plan_facts.select("plan_key", "plan_type_code")
    rows = service_facts.join(types, "plan_key")
    return rows.groupBy(
        (F.col("date_key") / 10000).cast("int").alias("year"),
        ((F.col("date_key") / 100).cast("int") % 100).cast("int").alias("month"),
        "service_id",
        "plan_type_code",
    ).agg(
        F.count(F.lit(1)).alias("total_services"),
        round_half_up(F.sum("total_service_cost") / F.count("total_service_cost")).cast("decimal(10,2)").alias("avg_service_cost"),
        F.sum("copay").cast("decimal(14,2)").alias("total_copay"),
        F.sum("deductible").cast("decimal(14,2)").alias("total_deductible"),
    )


def snapshot_plan_metrics(plan_facts: DataFrame, service_facts: DataFrame, snapshot_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per plan type and organisation, over plans created by ``snapshot_date``."""
    key = int(snapshot_date.strftime("%Y%m%d"))
    plans = plan_facts.filter(F.col("creation_date_key") <= F.lit(key))
    per_plan = service_facts.groupBy("plan_key").agg(F.count(F.lit(1)).alias("__svc"))
    rows = plans.join(per_plan, "plan_key", "left")
    return rows.groupBy("plan_type_code", "org_id").agg(
        F.count(F.lit(1)).alias("total_plans_count"),
        F.coalesce(F.sum("__svc"), F.lit(0)).cast("bigint").alias("total_services_count"),
        round_half_up(F.sum("deductible") / F.count("deductible")).cast("decimal(10,2)").alias("avg_deductible"),
        round_half_up(F.sum("copay") / F.count("copay")).cast("decimal(10,2)").alias("avg_copay"),
        F.min("deductible").alias("min_deductible"),
        F.max("deductible").alias("max_deductible"),
        F.sum("total_cost_shares").cast("decimal(14,2)").alias("total_plan_value"),
    ).select(F.lit(key).alias("snapshot_date_key"), "*")


# ---------------------------------------------------------------- checks


def check_null_plan_keys(dim_plan: DataFrame) -> DataFrame:
    return dim_plan.agg(F.count_if(F.col("plan_id").isNull() | F.col("plan_type_key").isNull()).alias("null_count"))


def check_fact_cost_ranges(facts: DataFrame, limit: int = FACT_DEDUCTIBLE_LIMIT) -> DataFrame:
    bad = (F.col("deductible") < 0) | (F.col("copay") < 0) | (F.col("deductible") > F.lit(limit))
    return facts.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("invalid_count"))


def check_orphan_facts(facts: DataFrame, dim_plan: DataFrame) -> DataFrame:
    orphans = facts.select("plan_key").join(dim_plan.select("plan_key"), "plan_key", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_count"))


def warehouse_checks(dim_plan: DataFrame, facts: DataFrame) -> DataFrame:
    """The three checks as one report; ``all_passed`` is the same on every row."""
    counts = (
        check_null_plan_keys(dim_plan)
        .crossJoin(check_fact_cost_ranges(facts))
        .crossJoin(check_orphan_facts(facts, dim_plan))
    )
    long = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("null_keys").alias("check"), F.col("null_count").alias("issue_count")),
                F.struct(F.lit("cost_ranges").alias("check"), F.col("invalid_count").alias("issue_count")),
                F.struct(F.lit("orphan_facts").alias("check"), F.col("orphan_count").alias("issue_count")),
            )
        ),
        ((F.col("null_count") + F.col("invalid_count") + F.col("orphan_count")) == 0).alias("all_passed"),
    )
    return long.select("check", "issue_count", (F.col("issue_count") == 0).alias("passed"), "all_passed")


def quality_log_rows(checks: DataFrame, run_ts: dt.datetime, table_name: str = "warehouse") -> DataFrame:
    """Check results in the quality-check log's columns, stamped with the run time."""
    return checks.select(
        F.col("check").alias("check_type"),
        F.lit(table_name).alias("table_name"),
        F.concat(F.lit("warehouse check "), F.col("check")).alias("check_description"),
        F.lit("0").alias("expected_value"),
        F.col("issue_count").cast("string").alias("actual_value"),
        F.when(F.col("passed"), F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"),
        F.lit(run_ts).cast("timestamp").alias("execution_time"),
    )


def _violations(table: str, rule: str, count: Column, df: DataFrame) -> DataFrame:
    return df.agg(count.alias("violations")).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _unique(table: str, df: DataFrame, col: str) -> DataFrame:
    dup = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    return _violations(table, f"unique:{col}", F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint"), dup)


def _foreign(table: str, df: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    missing = df.select(F.col(col).alias("__k")).join(dim.select(F.col(dim_col).alias("__k")), "__k", "left_anti")
    return _violations(table, f"foreign_key:{col}", F.count(F.lit(1)), missing)


def _not_nulls(table: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """All not-null rules of one table from a single pass over it."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = [F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("violations")) for c in cols]
    return counts.select(F.inline(F.array(*pairs))).select(F.lit(table).alias("table_name"), "rule", "violations")


def check_warehouse_constraints(wh: dict[str, DataFrame]) -> DataFrame:
    """Key, uniqueness, not-null and foreign-key violations, one row per broken rule.

    Not-null rules take one pass per table; each uniqueness and foreign-key rule
    is one aggregate or anti join.
    """
    keyed = {
        "dim_organization": ["org_key", "org_id"],
        "dim_plan_type": ["plan_type_key", "plan_type_code"],
        "dim_service": ["service_key", "service_id"],
        "dim_date": ["date_key", "date_value"],
        "dim_plan": ["plan_key"],
        "fact_plan_costs": ["fact_plan_cost_key"],
        "fact_service_costs": ["fact_service_cost_key"],
    }
    parts: list[DataFrame] = []
    for table, cols in keyed.items():
        required = cols + (["plan_id"] if table == "dim_plan" else [])
        parts.append(_not_nulls(table, wh[table], required))
        parts.extend(_unique(table, wh[table], col) for col in cols)
    for table, col, dim, dim_col in [
        ("dim_plan", "plan_type_key", "dim_plan_type", "plan_type_key"),
        ("dim_plan", "org_key", "dim_organization", "org_key"),
        ("fact_plan_costs", "plan_key", "dim_plan", "plan_key"),
        ("fact_plan_costs", "org_key", "dim_organization", "org_key"),
        ("fact_plan_costs", "plan_type_key", "dim_plan_type", "plan_type_key"),
        ("fact_plan_costs", "creation_date_key", "dim_date", "date_key"),
        ("fact_service_costs", "plan_key", "dim_plan", "plan_key"),
        ("fact_service_costs", "service_key", "dim_service", "service_key"),
        ("fact_service_costs", "org_key", "dim_organization", "org_key"),
        ("fact_service_costs", "date_key", "dim_date", "date_key"),
    ]:
        parts.append(_foreign(table, wh[table], col, wh[dim], dim_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)


# ---------------------------------------------------------------- the whole warehouse


class Warehouse(dict):
    """Warehouse tables built on first use, so a report pays only for the tables it reads."""

    def __init__(self, builders: dict, cached: dict | None = None):
        super().__init__()
        self._builders = builders
        self._cached = cached if cached is not None else {}

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._builders:
            raise KeyError(name)
        value = self._builders[name]()
        self[name] = value
        return value

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def names(self) -> list[str]:
        return list(self._builders)

    def release(self) -> None:
        """Drop the cached inputs once the tables that read them are written."""
        for name in ("flat", "services", "to_load"):
            if name in self._cached:
                self._cached[name].unpersist()


def build_warehouse(plans: DataFrame, previous: dict[str, DataFrame] | None = None, dim_plan_mode: str = "insert",
                    as_of: dt.date | None = None, to_load: DataFrame | None = None,
                    keep_old_facts: bool = True,
                    keep: Callable[[str, DataFrame], DataFrame] | None = None) -> Warehouse:
    """All warehouse tables after loading ``plans`` on top of ``previous`` (or empty tables).

    Tables are built lazily on first access; ``to_load`` holds every plan with
    its reject reason (null when it loads).  The flattened plans and their links
    are cached because several tables read them.  ``keep(name, table)`` may store a table
    as soon as it is built and return it as stored, so that the tables built from it read
    it instead of working it out again.
    """
    spark = plans.sparkSession
    prev = previous or {}
    cache: dict[str, DataFrame] = {}

    def once(name, make):
        def get():
            if name not in cache:
                cache[name] = make()
            return cache[name]
        return get

    def kept(name, make):
        return once(name, (lambda: keep(name, make())) if keep else make)

    all_flat = once("flat", lambda: flatten_plans(plans).persist())
    services = once("services", lambda: explode_plan_services(plans).persist())
    staged = once("to_load", lambda: (to_load if to_load is not None else plans_to_load(plans)).persist())
    ok = once("ok", lambda: loadable(staged()))

    orgs = kept("dim_organization", lambda: upsert_organizations(prev.get("dim_organization", seed_organizations(spark)), all_flat()))
    types = kept("dim_plan_type", lambda: upsert_plan_types(prev.get("dim_plan_type", seed_plan_types(spark)), all_flat()))
    svc = kept("dim_service", lambda: upsert_services(prev.get("dim_service"), services()))
    dates = kept("dim_date", lambda: extend_calendar(
        prev.get("dim_date", build_calendar(spark)), all_flat().select(F.col("creation_date").alias("date_value"))
    ))

    def make_dim_plan():
        old_dim = prev.get("dim_plan")
        if dim_plan_mode == "insert":
            return load_dim_plan_insert(old_dim, ok(), types(), orgs())
        if dim_plan_mode == "scd1":
            if old_dim is None:
                return load_dim_plan_insert(None, ok(), types(), orgs())
            return load_dim_plan_scd1(old_dim, ok(), types(), orgs())
        if dim_plan_mode == "scd2":
            return load_dim_plan_scd2(old_dim, ok(), types(), orgs(), as_of or dt.date.today())
        raise ValueError(f"unknown dim_plan mode {dim_plan_mode!r}")

    if dim_plan_mode not in ("insert", "scd1", "scd2"):
        raise ValueError(f"unknown dim_plan mode {dim_plan_mode!r}")
    dim_plan = kept("dim_plan", make_dim_plan)

    # Facts are replaced per plan key: a reload replaces a plan's facts, while facts
    # of an expired history version stay on that version's key.
    old_facts = prev.get("fact_plan_costs") if keep_old_facts else None
    old_svc_facts = prev.get("fact_service_costs") if keep_old_facts else None
    new_facts = (once if old_facts is None else kept)("_new_plan_facts", lambda: build_fact_plan_costs(ok(), dim_plan()))
    fact_plan = kept("fact_plan_costs", lambda: replace_facts(old_facts, new_facts(), new_facts()))

    def make_fact_svc():
        rep_links = services().join(ok().select("doc_id"), "doc_id", "left_semi")
        return replace_facts(old_svc_facts, build_fact_service_costs(rep_links, ok(), dim_plan(), svc()), new_facts())

    fact_svc = kept("fact_service_costs", make_fact_svc)
    return Warehouse(
        {
            "dim_organization": orgs,
            "dim_plan_type": types,
            "dim_service": svc,
            "dim_date": dates,
            "dim_plan": dim_plan,
            "fact_plan_costs": fact_plan,
            "fact_service_costs": fact_svc,
            "agg_daily_plan_costs": kept("agg_daily_plan_costs", lambda: agg_daily_plan_costs(fact_plan())),
            "agg_monthly_service_costs": kept(
                "agg_monthly_service_costs", lambda: agg_monthly_service_costs(fact_svc(), fact_plan())
            ),
            "to_load": staged,
        },
        cache,
    )


def plan_history_from_changes(changes: DataFrame) -> DataFrame:
    """Ordered plan snapshots from the change feed, for history-mode dimensions."""
    from planlake.sources.changes import filter_plan_changes, is_json_object, plan_from_export
    from planlake.functions import utc_date

    kept = filter_plan_changes(changes).filter(is_json_object(F.col("full_document")))
    typed = kept.select("change_id", "cluster_time", plan_from_export(F.col("full_document")).alias("p"))
    return typed.filter(non_empty(F.col("p.objectId"))).select(
        F.col("p.objectId").alias("plan_id"),
        F.col("change_id").alias("seq"),
        nz("p.planType", "unknown").alias("plan_type_code"),
        nz("p._org", "unknown").alias("org_id"),
        utc_date("cluster_time").alias("effective_date"),
    )
