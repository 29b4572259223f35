"""Running totals over one global order, computed in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts and sums.
SLOT_ROWS = 100_000


def hashed_running_total(rows: DataFrame, group: str, key: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows of the same ``group``
    that come before this one in the order of the 64-bit hash ``key``.

    A group is cut into slots of the hash range, so even a group with most of
    the rows is summed by many tasks.  Only one sum per slot is ordered
    across slots.  Rows with equal keys are ordered by ``value``.
    """
    slots = max(1, rows.count() // SLOT_ROWS)
    slot = F.expr(f"int(floor((`{key}` / 18446744073709551616D + 0.5D) * {slots}))")
    rows = rows.withColumn("_slot", F.least(slot, F.lit(slots - 1)))
    before = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_slot")
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .select(F.col(group).alias("_group"), F.col("_slot").alias("_at"), "_start")
    )
    inside = Window.partitionBy(group, "_slot").orderBy(key, value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inner", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slot") == F.col("_at")))
        .withColumn(total, F.col("_start") + F.col("_inner"))
        .drop("_slot", "_at", "_group", "_start", "_inner")
    )


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
