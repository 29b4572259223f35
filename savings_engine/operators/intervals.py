"""Merging date intervals into continuous episodes, per key, in parallel.

Intervals of a key merge when the next start is at most ``gap_days`` after
the running maximum end.  A plain window per key would sort a key's rows in
one task, so one key holding a large share of the rows would serialise the
job.  Instead the rows are range-partitioned on (key, start, end): a hot key
spreads over many consecutive blocks.  Each block computes running values
for its own rows; a small table with one row per (block, key) carries the
running maximum end and the episode count from earlier blocks of the key
into later ones.  The rows with their block numbers and row ids are
checkpointed first, so every use of the blocks sees the same partitioning
and order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from savings_engine.session import checkpoint_root


def _same_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = F.col(f"{left}._block") == F.col(f"{right}._block")
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_days: int = 1,
    num_blocks: int | None = None,
) -> DataFrame:
    """Episodes of ``df``'s intervals per key: ``keys``, ``episode_start``,
    ``episode_end``, ``rows`` (intervals merged, repeats included).

    ``start`` and ``end`` are non-NULL date columns with start <= end.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    blocks = num_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    ranged = (
        df.select(*keys, start, end)
        .repartitionByRange(blocks, *keys, start, end)
        .withColumn("_block", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # The row id breaks ties between equal intervals, so both running passes
    # below order a block's rows identically.
    in_block = Window.partitionBy("_block", *keys).orderBy(start, end, "_row")
    before_row = in_block.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_prev_local", F.max(end).over(before_row))

    by_key = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_ends = (
        ranged.groupBy("_block", *keys)
        .agg(F.max(end).alias("_block_end"))
        .withColumn("_carry_end", F.max("_block_end").over(by_key))
    )
    with_carry = (
        local.alias("r")
        .join(block_ends.alias("b"), _same_keys("r", "b", keys))
        .select("r.*", F.col("b._carry_end"))
    )
    prev_end = F.greatest(F.col("_prev_local"), F.col("_carry_end"))
    starts = with_carry.withColumn(
        "_starts",
        F.when(prev_end.isNull() | (F.col(start) > F.date_add(prev_end, gap_days)), 1).otherwise(0),
    ).withColumn(
        "_local_episode",
        F.sum("_starts").over(in_block.rowsBetween(Window.unboundedPreceding, 0)),
    )
    block_starts = (
        starts.groupBy("_block", *keys)
        .agg(F.sum("_starts").alias("_block_starts"))
        .withColumn("_carry_starts", F.coalesce(F.sum("_block_starts").over(by_key), F.lit(0)))
    )
    numbered = (
        starts.alias("r")
        .join(block_starts.alias("b"), _same_keys("r", "b", keys))
        .select("r.*", (F.col("r._local_episode") + F.col("b._carry_starts")).alias("_episode"))
    )
    return numbered.groupBy(*keys, "_episode").agg(
        F.min(start).alias("episode_start"),
        F.max(end).alias("episode_end"),
        F.count(F.lit(1)).alias("rows"),
    ).drop("_episode")
