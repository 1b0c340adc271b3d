"""Building blocks for DuckDB SQL that states what some queries return.

The SQL reads the raw tables (registered as views under their names) and is used
to test the Spark queries against an independent engine.  JSON fields follow the
plan reader's rule: a value of another JSON type reads as null.
"""

from __future__ import annotations

NUMBER_TYPES = "('UBIGINT','BIGINT','DOUBLE','HUGEINT','UINTEGER','INTEGER')"


def text(j: str, path: str) -> str:
    return f"(CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END)"


def number(j: str, path: str) -> str:
    return f"(CASE WHEN json_type({j}, '{path}') IN {NUMBER_TYPES} THEN CAST(json_extract_string({j}, '{path}') AS DOUBLE) END)"


def zero(expr: str) -> str:
    return f"coalesce({expr}, 0.0)"


def nz(expr: str, default: str) -> str:
    return f"coalesce(nullif({expr}, ''), '{default}')"


def parse_date(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ].*)?$') "
        f"THEN CAST(try_strptime(substr({expr}, 1, 10), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({expr}, '^\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}$') "
        f"THEN CAST(try_strptime({expr}, '%m-%d-%Y') AS DATE) END)"
    )


def links_count(j: str) -> str:
    return f"(CASE WHEN json_type({j}, '$.linkedPlanServices') = 'ARRAY' THEN json_array_length({j}, '$.linkedPlanServices') ELSE 0 END)"


PLANS = "plans AS (SELECT doc_id, written_at, doc, try(json(doc)) AS j FROM plan_docs)"
LINKS = (
    "links AS (SELECT p.doc_id, p.j, CAST(e.key AS INTEGER) AS position, e.value AS l "
    "FROM plans p, json_each(p.j, '$.linkedPlanServices') e "
    "WHERE json_type(p.j, '$.linkedPlanServices') = 'ARRAY')"
)
