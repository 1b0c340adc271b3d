"""Scalar column helpers.

Everything here builds a Spark ``Column`` from built-in functions, so it stays
inside whole-stage code generation.  Plan documents treat an empty string as
missing; ``nz`` and ``non_empty`` carry that rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}([T ].*)?$"
US_DATE = r"^\d{1,2}-\d{1,2}-\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once per row, whatever later steps read of it.

    Spark copies a computed column into each filter above it, so parsed text would be parsed again for
    every field that is tested; it does not do so across ``explode``.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def z(c: Column | str) -> Column:
    """The value, or 0 when it is null."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def nz(c: Column | str, default: str) -> Column:
    """The string, or ``default`` when it is null or empty."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def non_empty(c: Column | str) -> Column:
    """True when the string is neither null nor empty."""
    return F.coalesce(_col(c) != F.lit(""), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True when the string is null or empty."""
    return ~non_empty(c)


def parse_date(c: Column | str) -> Column:
    """Creation dates: a valid ``yyyy-MM-dd`` date, optionally followed by a time
    (its date part is taken as written), else ``M-d-yyyy``; anything else is null."""
    s = _col(c)
    # try_to_date keeps ANSI mode from raising on impossible dates such as 2017-02-30.
    iso = F.when(s.rlike(ISO_DATE_PREFIX), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    us = F.when(s.rlike(US_DATE), F.try_to_date(s, "M-d-yyyy"))
    return F.coalesce(iso, us)


def strip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^﻿", "")


def parse_json(text: Column | str) -> Column:
    """The text as a Variant if it is one JSON value and nothing else, or null.

    The parser ignores what follows a value, so the text is parsed as a list's first element, with a hash of
    itself as the second and last one.
    """
    mark = F.xxhash64(_col(text))
    framed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    # The one-element array has the text parsed once for all uses.
    whole = F.filter(F.array(framed), lambda v: (F.try_variant_get(v, "$[1]", "long") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull())
    return F.try_variant_get(F.get(whole, 0), "$[0]", "variant")


def with_json_field(doc: Column, name: str, value: Column) -> Column:
    """The text of a JSON object with one top-level field set to a Variant; all other keys stay."""

    def text(fields: Column) -> Column:
        replaced = F.to_json(F.transform_values(fields, lambda k, v: F.when(k == name, value).otherwise(v)))
        rest = F.when(F.size(fields) > 0, F.concat(F.lit(","), F.substring(F.to_json(fields), 2, 1 << 30))).otherwise("}")
        added = F.concat(F.lit(f'{{"{name}":'), F.to_json(value), rest)
        return F.when(F.map_contains_key(fields, name), replaced).otherwise(added)

    return F.transform(F.array(F.try_variant_get(parse_json(doc), "$", "map<string,variant>")), text)[0]


def etag(doc: Column | str) -> Column:
    """Entity tag of a stored document's exact text:
    ``"<byte length in lower-case hex>-<first 27 chars of base64 SHA-1>"``."""
    d = _col(doc)
    raw = F.encode(d, "UTF-8")
    return F.concat(
        F.lit('"'),
        F.lower(F.hex(F.octet_length(d))),
        F.lit("-"),
        F.substring(F.base64(F.unhex(F.sha1(raw))), 1, 27),
        F.lit('"'),
    )


def hash_key(*cols: Column | str) -> Column:
    """First 16 hex digits of the MD5 of the values joined by ``|``; null is written ``None``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("None")) for c in cols]
    return F.substring(F.md5(F.encode(F.concat_ws("|", *parts), "UTF-8")), 1, 16)


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English day name."""
    return F.date_format(_col(d), "EEEE")


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero; decimals are exact, doubles go through decimal text."""
    return F.round(_col(c), scale)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    local = _col(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local))
