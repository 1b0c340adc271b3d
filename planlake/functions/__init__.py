"""Column expressions shared by the operators; all are Spark built-ins."""

from planlake.functions.columns import (
    date_key,
    day_name,
    etag,
    hash_key,
    is_blank,
    month_name,
    non_empty,
    nz,
    parse_date,
    round_half_up,
    parse_json,
    strip_bom,
    with_json_field,
    with_value,
    utc_date,
    z,
)

__all__ = [
    "date_key",
    "day_name",
    "etag",
    "hash_key",
    "is_blank",
    "month_name",
    "non_empty",
    "nz",
    "parse_date",
    "round_half_up",
    "parse_json",
    "strip_bom",
    "with_json_field",
    "with_value",
    "utc_date",
    "z",
]
