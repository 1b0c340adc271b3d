"""Schema validation, model conformance and the ten data-quality rules.

Strict JSON-type checks cannot use ``from_json`` (it turns ``5`` into ``"5"``
and cannot tell a missing key from a mistyped one), so the schema checks read
each body once as a Variant and test the type of every required path.  The
checks are generated from small specs below and stay built-in expressions,
including the per-link checks, which run through ``transform`` over the array.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions import non_empty, parse_date, parse_json, strip_bom, utc_date, z
from planlake.schemas import VALID_PLAN_TYPES

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
# JSON kinds by the first word of a Variant's schema.
KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
KINDS |= dict.fromkeys(NUMERIC_TYPES, "number")
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Required keys and their JSON kinds, as the API's schemas state them.
COST_SPEC = {"deductible": "number", "_org": "string", "copay": "number", "objectId": "string", "objectType": "string"}
SERVICE_SPEC = {"_org": "string", "objectId": "string", "objectType": "string", "name": "string"}
LINK_SPEC = {
    "_org": "string",
    "objectId": "string",
    "objectType": "string",
    "linkedService": ("object", SERVICE_SPEC),
    "planserviceCostShares": ("object", COST_SPEC),
}
PLAN_SPEC = {
    "_org": "string",
    "objectId": "string",
    "objectType": "string",
    "planType": "string",
    "creationDate": "date",
    "planCostShares": ("object", COST_SPEC),
    "linkedPlanServices": ("array", LINK_SPEC),
}
PATCH_SPEC = {"objectId": "string", "objectType": "string", "linkedPlanServices": ("array", LINK_SPEC)}
PATCH_KEYS = list(PATCH_SPEC)

_ERR = "struct<path:string,message:string>"


def _kind(x: Column) -> Column:
    """JSON kind of a Variant: object, array, string, number, boolean, null; SQL null when absent."""
    return F.try_element_at(F.create_map(*[F.lit(text) for pair in KINDS.items() for text in pair]),
                            F.regexp_extract(F.schema_of_variant(x), r"^[A-Z]+", 0))


def _err(path: Column, message: str) -> Column:
    return F.array(F.struct(path.alias("path"), F.lit(message).alias("message")))


def _no_errors() -> Column:
    return F.array().cast(f"array<{_ERR}>")


def _element_check(path: Column, spec: dict):
    def check(e: Column, i: Column) -> Column:
        epath = F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))
        return F.when(_kind(e) == "object", _check_object(e, epath, spec)).otherwise(_err(epath, "must be an object"))

    return check


def _check_object(x: Column, path: Column, spec: dict) -> Column:
    """Errors of an object Variant against ``spec``; one per missing or mistyped key."""
    parts = []
    for key, kind in spec.items():
        val = F.try_variant_get(x, f"$.{key}", "variant")
        kpath = F.concat(path, F.lit(f".{key}"))
        k = _kind(val)
        if isinstance(kind, tuple):
            shape, sub = kind
            if shape == "object":
                inner = _check_object(val, kpath, sub)
            else:
                elems = F.try_variant_get(val, "$", "array<variant>")
                inner = F.flatten(F.transform(elems, _element_check(kpath, sub)))
            check = F.when(k == shape, inner).when(k.isNull(), _err(kpath, "is required")).otherwise(_err(kpath, f"must be an {shape}"))
        elif kind == "date":
            s = F.try_variant_get(val, "$", "string")
            bad_date = ~F.coalesce(s.rlike(ISO_DATE) & F.try_to_date(s, "yyyy-MM-dd").isNotNull(), F.lit(False))
            check = (
                F.when(k == "string", F.when(bad_date, _err(kpath, "must be a yyyy-MM-dd date")).otherwise(_no_errors()))
                .when(k.isNull(), _err(kpath, "is required"))
                .otherwise(_err(kpath, "must be a string"))
            )
        else:
            check = F.when(k == kind, _no_errors()).when(k.isNull(), _err(kpath, "is required")).otherwise(
                _err(kpath, f"must be a {kind}")
            )
        parts.append(check)
    return F.concat(*parts)


def _schema_report(bodies: DataFrame, spec: dict, allowed_top: Sequence[str] | None) -> DataFrame:
    v = parse_json(strip_bom(F.col("body")))
    rows = bodies.withColumn("__v", v)
    x = F.col("__v")
    root = F.lit("$")
    errors = F.when(_kind(x) != "object", _err(root, "must be an object")).otherwise(_check_object(x, root, spec))
    if allowed_top is not None:
        keys = F.map_keys(F.try_variant_get(x, "$", "map<string,variant>"))
        extra = F.filter(keys, lambda k: ~k.isin(*allowed_top))
        errors = F.when(
            _kind(x) == "object",
            F.concat(errors, F.transform(extra, lambda k: F.struct(F.concat(F.lit("$."), k).alias("path"), F.lit("is not allowed").alias("message")))),
        ).otherwise(errors)
    errors = F.when(x.isNotNull(), errors)
    return rows.withColumn("errors", errors).drop("__v").select(
        "*",
        F.size("errors").cast("int").alias("__n"),
    ).select(
        *[c for c in bodies.columns],
        F.coalesce(F.col("__n") == 0, F.lit(False)).alias("valid"),
        F.when(F.col("errors").isNotNull(), F.col("__n")).alias("error_count"),
        "errors",
    )


def validate_plan_schema(bodies: DataFrame) -> DataFrame:
    """Strict schema check of plan bodies (column ``body``): adds ``valid``,
    ``error_count`` (null for text that is not JSON) and ``errors`` (path, message)."""
    return _schema_report(bodies, PLAN_SPEC, None)


def validate_patch_schema(bodies: DataFrame) -> DataFrame:
    """Strict schema check of service-append patches; extra top-level keys are errors."""
    return _schema_report(bodies, PATCH_SPEC, PATCH_KEYS)


def schema_errors_long(report: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per schema error: key, path, message."""
    return report.select(key, F.inline_outer("errors")).filter(F.col("path").isNotNull())


# ---------------------------------------------------------------- model conformance


def conform_plans(docs: DataFrame) -> DataFrame:
    """Model-level conformance of stored documents (column ``doc``): cast numbers and the
    date, and accept a plan only when every required value is present and casts."""
    v = parse_json(strip_bom(F.col("doc")))
    rows = docs.withColumn("__v", v)

    def text(x: Column) -> Column:
        k = _kind(x)
        return F.when(k.isin("string", "number", "boolean"), F.try_variant_get(x, "$", "string"))

    def number(x: Column) -> Column:
        k = _kind(x)
        s = F.regexp_replace(F.try_variant_get(x, "$", "string"), r"^\s+|\s+$", "")
        return F.when(k == "number", F.try_variant_get(x, "$", "double")).when(
            (k == "string") & s.rlike(DECIMAL_TEXT), s.try_cast("double")
        )

    def ok_text(x: Column) -> Column:
        return non_empty(text(x))

    def ok_cost(x: Column) -> Column:
        return (
            (_kind(x) == "object")
            & ok_text(F.try_variant_get(x, "$._org", "variant"))
            & ok_text(F.try_variant_get(x, "$.objectId", "variant"))
            & ok_text(F.try_variant_get(x, "$.objectType", "variant"))
            & number(F.try_variant_get(x, "$.deductible", "variant")).isNotNull()
            & number(F.try_variant_get(x, "$.copay", "variant")).isNotNull()
        )

    def ok_service(x: Column) -> Column:
        return (_kind(x) == "object") & F.coalesce(
            ok_text(F.try_variant_get(x, "$._org", "variant"))
            & ok_text(F.try_variant_get(x, "$.objectId", "variant"))
            & ok_text(F.try_variant_get(x, "$.objectType", "variant"))
            & ok_text(F.try_variant_get(x, "$.name", "variant")),
            F.lit(False),
        )

    def ok_link(x: Column) -> Column:
        return (_kind(x) == "object") & F.coalesce(
            ok_text(F.try_variant_get(x, "$._org", "variant"))
            & ok_text(F.try_variant_get(x, "$.objectId", "variant"))
            & ok_text(F.try_variant_get(x, "$.objectType", "variant"))
            & ok_service(F.try_variant_get(x, "$.linkedService", "variant"))
            & ok_cost(F.try_variant_get(x, "$.planserviceCostShares", "variant")),
            F.lit(False),
        )

    x = F.col("__v")
    date_text = text(F.try_variant_get(x, "$.creationDate", "variant"))
    links = F.try_variant_get(x, "$.linkedPlanServices", "array<variant>")
    accepted = (
        (_kind(x) == "object")
        & ok_text(F.try_variant_get(x, "$._org", "variant"))
        & ok_text(F.try_variant_get(x, "$.objectId", "variant"))
        & ok_text(F.try_variant_get(x, "$.objectType", "variant"))
        & ok_text(F.try_variant_get(x, "$.planType", "variant"))
        & parse_date(date_text).isNotNull()
        & ok_cost(F.try_variant_get(x, "$.planCostShares", "variant"))
        & links.isNotNull()
        & F.forall(F.coalesce(links, F.array().cast("array<variant>")), ok_link)
    )
    return rows.select(
        "doc_id",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        text(F.try_variant_get(x, "$.objectId", "variant")).alias("object_id"),
        text(F.try_variant_get(x, "$.planType", "variant")).alias("plan_type"),
        parse_date(date_text).alias("creation_date"),
        number(F.try_variant_get(x, "$.planCostShares.deductible", "variant")).alias("deductible"),
        number(F.try_variant_get(x, "$.planCostShares.copay", "variant")).alias("copay"),
    )


# ---------------------------------------------------------------- quality rules


def _rule(name: str, category: str, severity: str, passed: Column, ok: str, bad: Column | str) -> Column:
    msg = F.when(passed, F.lit(ok)).otherwise(bad if isinstance(bad, Column) else F.lit(bad))
    return F.struct(
        F.lit(name).alias("rule"),
        F.lit(category).alias("category"),
        F.lit(severity).alias("severity"),
        passed.alias("passed"),
        msg.alias("message"),
    )


RULE_LIST = "array<struct<rule: string, category: string, severity: string>>"
CHANGE_LIST = "array<struct<rule: string, category: string, severity: string, change: string>>"
REQUIRED_TOP = ["objectId", "objectType", "planType", "creationDate", "_org"]


def builtin_rules(as_of: dt.date) -> list[Column]:
    """The ten row rules, each a struct(rule, category, severity, passed, message)."""
    ded, cop = F.col("planCostShares.deductible"), F.col("planCostShares.copay")
    missing = F.array_compact(F.array(*[F.when(~non_empty(c), F.lit(c)) for c in REQUIRED_TOP]))
    date = parse_date("creationDate")
    total = z(ded) + z(cop)
    links = F.coalesce(F.col("linkedPlanServices"), F.array())
    neg_service = F.exists(
        links, lambda l: (l["planserviceCostShares"]["deductible"] < 0) | (l["planserviceCostShares"]["copay"] < 0)
    )
    ids = F.filter(
        F.concat(
            F.array(F.col("objectId"), F.col("planCostShares.objectId")),
            F.transform(links, lambda l: l["objectId"]),
            F.transform(links, lambda l: l["linkedService"]["objectId"]),
        ),
        lambda i: F.coalesce(i != "", F.lit(False)),
    )
    return [
        _rule(
            "required_fields_present", "completeness", "critical", F.size(missing) == 0,
            "No required field is missing", F.concat(F.lit("Missing required fields: "), F.array_join(missing, ", ")),
        ),
        _rule("cost_shares_present", "completeness", "high", ded.isNotNull() & cop.isNotNull(),
              "Cost shares present", "Deductible and copay must both be numbers"),
        _rule("valid_plan_type", "validity", "high", F.coalesce(F.col("planType").isin(*VALID_PLAN_TYPES), F.lit(False)),
              "Plan type is valid", F.concat(F.lit("Invalid plan type: "), F.coalesce(F.col("planType"), F.lit("null")))),
        _rule("valid_date_format", "validity", "critical", date.isNotNull(),
              "Creation date is valid", F.concat(F.lit("Invalid creation date: "), F.coalesce(F.col("creationDate"), F.lit("null")))),
        _rule("object_id_format", "validity", "medium", F.coalesce(F.length("objectId") > 5, F.lit(False)),
              "Object id format is valid", "Object id must be longer than 5 characters"),
        _rule("positive_costs", "consistency", "high", (z(ded) >= 0) & (z(cop) >= 0),
              "Costs are not negative", "Deductible and copay must not be negative"),
        _rule("reasonable_cost_ranges", "consistency", "medium", total.between(0, 50000),
              "Total cost within range", F.concat(F.lit("Total cost out of range: "), total.cast("string"))),
        _rule("service_costs_consistency", "consistency", "medium", ~F.coalesce(neg_service, F.lit(False)),
              "Service costs are consistent", "A service has a negative cost"),
        _rule("unique_object_ids", "uniqueness", "high", F.size(ids) == F.size(F.array_distinct(ids)),
              "Object ids are unique", "Object ids repeat within the plan"),
        _rule("recent_creation_date", "timeliness", "high", F.coalesce(date <= F.lit(as_of), F.lit(False)),
              "Creation date is not in the future", "Creation date is missing or after the check date"),
    ]


def custom_rule(name: str, category: str, severity: str, passed: Column) -> Column:
    """A caller's rule; a null ``passed`` means the rule could not be evaluated."""
    return F.struct(
        F.lit(name).alias("rule"), F.lit(category).alias("category"), F.lit(severity).alias("severity"),
        passed.alias("passed"), F.when(passed.isNull(), F.lit("rule could not be evaluated")).alias("message"),
    )


def rule_results(plans: DataFrame, as_of: dt.date, extra_rules: Sequence[Column] = ()) -> DataFrame:
    """Every rule on every plan row, as an array column ``rules``."""
    return plans.select("doc_id", F.array(*builtin_rules(as_of), *extra_rules).alias("rules"))


def plan_rule_results(plans: DataFrame, as_of: dt.date, extra_rules: Sequence[Column] = ()) -> DataFrame:
    """Long form: one row per plan and rule."""
    return rule_results(plans, as_of, extra_rules).select("doc_id", F.inline("rules"))


def quality_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rule failures that appeared or went away between two loads, both as ``rule_results`` gives them.

    ``change`` is ``broken`` or ``mended`` for documents of both loads, ``added`` or ``removed`` for failures that came
    or left with their document.
    """

    def failures(results: DataFrame, name: str) -> DataFrame:
        failed = F.filter("rules", lambda r: r["passed"] == F.lit(False))
        return results.select("doc_id", F.transform(failed, lambda r: F.struct(r["rule"], r["category"], r["severity"])).alias(name))

    def only(here: str, there: str, changed: str, moved: str) -> Column:
        """Failures of one load that the other lacks."""
        missing = F.array_except(F.col(here), F.coalesce(there, F.array().cast(RULE_LIST)))
        change = F.when(F.col(there).isNull(), moved).otherwise(changed)
        labelled = F.transform(missing, lambda r: r.withField("change", change))
        return F.coalesce(labelled, F.array().cast(CHANGE_LIST))

    both = failures(before, "old").join(failures(after, "new"), "doc_id", "full")
    return both.select("doc_id", F.inline(F.concat(only("new", "old", "broken", "added"), only("old", "new", "mended", "removed"))))


def _category_counts(rules: Column, category: str) -> Column:
    def count(pred):
        return F.size(F.filter(rules, lambda x: (x["category"] == category) & pred(x)))

    return F.struct(
        count(lambda x: F.coalesce(x["passed"], F.lit(False))).alias("passed"),
        count(lambda x: (x["passed"] == F.lit(False)) & (x["severity"] != "medium")).alias("failed"),
        count(lambda x: (x["passed"] == F.lit(False)) & (x["severity"] == "medium")).alias("warnings"),
    )


def validate_plans(plans: DataFrame, as_of: dt.date, extra_rules: Sequence[Column] = ()) -> DataFrame:
    """Per-plan verdict: failed (a critical or high rule failed), else error (a rule could
    not be evaluated), else warning (a medium rule failed), else passed; with counts,
    per-category counts and the failed rule names."""
    r = rule_results(plans, as_of, extra_rules)
    rules = F.col("rules")
    failed = F.filter(rules, lambda x: (x["passed"] == F.lit(False)) & x["severity"].isin("critical", "high"))
    warned = F.filter(rules, lambda x: (x["passed"] == F.lit(False)) & (x["severity"] == "medium"))
    passed = F.filter(rules, lambda x: F.coalesce(x["passed"], F.lit(False)))
    errored = F.exists(rules, lambda x: x["passed"].isNull())
    cats = sorted({"completeness", "validity", "consistency", "uniqueness", "timeliness"})
    per_cat = F.struct(*[_category_counts(rules, c).alias(c) for c in cats])
    return r.select(
        "doc_id",
        F.when(F.size(failed) > 0, F.lit("failed"))
        .when(errored, F.lit("error"))
        .when(F.size(warned) > 0, F.lit("warning"))
        .otherwise(F.lit("passed"))
        .alias("status"),
        F.size(passed).cast("int").alias("passed_rules"),
        F.size(failed).cast("int").alias("failed_rules"),
        F.size(warned).cast("int").alias("warnings"),
        per_cat.alias("category_counts"),
        F.transform(F.filter(rules, lambda x: x["passed"] == F.lit(False)), lambda x: x["rule"]).alias("failed_rule_names"),
    )


CATEGORIES = ["completeness", "validity", "consistency", "uniqueness", "timeliness"]


def plan_quality_by_category(plans: DataFrame, as_of: dt.date, extra_rules: Sequence[Column] = ()) -> DataFrame:
    """Per plan row and rule category: rules passed, failed (critical or high) and failed with a warning, and
    the names of the latter two in rule order."""
    rules = rule_results(plans, as_of, extra_rules)
    names = lambda pred: F.transform(F.filter("rules", lambda x: (x["category"] == F.col("category")) & pred(x)), lambda x: x["rule"])
    severe = lambda x: x["severity"].isin("critical", "high")
    return rules.withColumn("category", F.explode(F.array(*map(F.lit, CATEGORIES)))).select(
        "doc_id",
        "category",
        names(lambda x: F.coalesce(x["passed"], F.lit(False))).alias("passed_rules"),
        names(lambda x: (x["passed"] == F.lit(False)) & severe(x)).alias("failed_rules"),
        names(lambda x: (x["passed"] == F.lit(False)) & ~severe(x)).alias("warning_rules"),
    ).select(
        "doc_id", "category", *[F.array_size(f"{c}_rules").alias(n) for c, n in (("passed", "passed"), ("failed", "failed"), ("warning", "warnings"))],
        "failed_rules", "warning_rules",
    )


def validation_summary(results: DataFrame) -> DataFrame:
    """Totals of passed, warning, failed and error verdicts."""
    s = F.col("status")
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "passed").alias("passed"),
        F.count_if(s == "warning").alias("warnings"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "error").alias("errors"),
    )


def validation_statistics(history: DataFrame) -> DataFrame:
    """Counts over a history of validated batches (column ``batch``), with the pass rate."""
    s = F.col("status")
    agg = history.agg(
        F.count_distinct("batch").alias("batches"),
        F.count(F.lit(1)).alias("total_validations"),
        F.count_if(s == "passed").alias("passed"),
        F.count_if(s == "warning").alias("warnings"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "error").alias("errors"),
    )
    rate = F.round(F.try_divide(F.col("passed") * F.lit(100.0), F.col("total_validations")), 2)
    return agg.withColumn("pass_rate", rate.cast("double"))


def validate_by_day(plans: DataFrame, as_of: dt.date) -> DataFrame:
    """The validation history with one batch per UTC day of ``written_at``."""
    batches = plans.select("doc_id", utc_date("written_at").alias("batch"))
    return validate_plans(plans, as_of).join(batches, "doc_id")


def collection_checks(plans: DataFrame) -> DataFrame:
    """COMPLETENESS (id, type and org present) and VALIDITY (deductible, null as 0, not negative)."""
    complete = non_empty("objectId") & non_empty("planType") & non_empty("_org")
    valid = z("planCostShares.deductible") >= 0
    agg = plans.agg(F.count(F.lit(1)).alias("total"), F.count_if(complete).alias("c"), F.count_if(valid).alias("v"))
    rows = agg.select(
        "total",
        F.inline(
            F.array(
                F.struct(F.lit("COMPLETENESS").alias("check_type"), F.col("c").alias("passed")),
                F.struct(F.lit("VALIDITY").alias("check_type"), F.col("v").alias("passed")),
            )
        ),
    )
    return rows.select(
        "check_type",
        "total",
        "passed",
        (F.col("total") - F.col("passed")).alias("failed"),
        F.when(F.col("total") == F.col("passed"), F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"),
    )
