"""Dense numbering in a sort order without funnelling rows through one task.

A global ``row_number()`` needs an unpartitioned window, which moves every row
to one task.  Instead rows are range-partitioned on the order, numbered inside
each task, and shifted by the row counts of all earlier tasks; only the table of
per-task counts (one row per task) is combined on one side.

Range bounds come from sampling rows whose arrival order after a shuffle is not
fixed, so two evaluations could split the rows differently.  The numbered rows
are therefore checkpointed (reliably, into the shared checkpoint folder) before
anything reads them: every consumer and every retried task sees one numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlake.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the task index above bit 33


def number_in_order(df: DataFrame, order: list[Column | str], out: str, offset: Column | int = 0) -> DataFrame:
    """Add ``out`` = ``offset`` + 1-based position of each row in ``order``.

    ``order`` must identify rows uniquely so that a recomputed task gives the
    same numbers.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("__mid", F.monotonically_increasing_id()).withColumns(
        {
            "__task": F.shiftright(F.col("__mid"), _ROW_BITS),
            "__row": F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("__task").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    # One row per task: the broadcast is bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), "__task")
        .withColumn(out, (base + F.col("__before") + F.col("__row") + F.lit(1)).cast("bigint"))
        .drop("__mid", "__task", "__row", "__before")
    )


def assign_keys(existing: DataFrame | None, incoming: DataFrame, natural_key: list[str], key_col: str) -> DataFrame:
    """Surrogate keys that survive reloads.

    Rows of ``existing`` keep their keys; rows of ``incoming`` whose natural key
    is new get ``max(existing key)`` + their rank among the new keys in binary
    (code point) order.  Returns only the newly keyed rows.
    """
    if existing is None:
        return number_in_order(incoming, list(natural_key), key_col)
    new = incoming.join(existing.select(*natural_key), natural_key, "left_anti")
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("__top"))
    numbered = number_in_order(new, list(natural_key), "__rank")
    return numbered.crossJoin(F.broadcast(top)).withColumn(key_col, (F.col("__top") + F.col("__rank")).cast("bigint")).drop(
        "__top", "__rank"
    )


def previous_in_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Add ``__prev_<c>`` = value of ``c`` on the previous row of the same ``key`` in ``order``
    (null on a key's first row) and ``__number``, the row's place from 1, without putting all rows
    of one key in one task.

    Rows are range-partitioned on ``(key, *order)``, so a key with many rows spans
    several tasks.  Inside each (key, task) segment a window gives the previous row;
    a segment's first row takes the last row of the nearest earlier segment of its
    key, from a table with one row per segment.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(key, *order).withColumn("__task", F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy(key, "__task").orderBy(*order)
    inner = ranged.select(
        "*", *[F.lag(c).over(w).alias(f"__prev_{c}") for c in cols], F.row_number().over(w).alias("__pos")
    )
    last = ranged.groupBy(key, "__task").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__last"), F.count(F.lit(1)).alias("__rows"))
    segments = Window.partitionBy(key).orderBy("__task")
    earlier = F.coalesce(F.sum("__rows").over(segments.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carry = last.select(key, "__task", F.lag("__last").over(segments).alias("__carry"), earlier.alias("__earlier"))
    out = inner.join(carry, [key, "__task"], "left").withColumn("__number", F.col("__pos") + F.coalesce("__earlier", F.lit(0)))
    for c in cols:
        out = out.withColumn(
            f"__prev_{c}", F.when(F.col("__pos") == 1, F.col("__carry").getField(c)).otherwise(F.col(f"__prev_{c}"))
        )
    return out.drop("__task", "__pos", "__carry", "__earlier")
