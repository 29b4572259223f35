"""Running streaming jobs with restart-safe sinks.

* Append-only results (joins) go to Spark's file sink, whose commit log makes
  each micro-batch visible exactly once, also after a restart from the
  checkpoint.
* Running aggregates go out in update mode through ``foreachBatch``: each
  micro-batch's changed rows are written to ``batch_id=N/attempt=<id>``.  A
  batch replayed after a restart writes a new attempt and never touches an
  old one; readers take one committed attempt per batch and the newest batch
  per key, so nothing is counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` matching ``file_pattern``.

    Files are picked up as they appear; ``files_per_batch`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_append(
    df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to a Parquet file sink with exactly-once commits."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_updates(
    df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Write a running aggregate's changed rows per micro-batch (update mode)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(
            f"{sink_dir}/batch_id={batch_id}/attempt={attempt}"
        )

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _committed_attempts(spark: SparkSession, sink_dir: str) -> list[str]:
    """One committed attempt folder per batch (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(sink_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    chosen = []
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(batch.getPath())
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(hadoop_path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            chosen.append(attempts[0])
    return chosen


def read_latest(
    spark: SparkSession, sink_dir: str, keys: Sequence[str], schema: T.StructType
) -> DataFrame:
    """The newest row per key over all committed micro-batches of a sink."""
    paths = _committed_attempts(spark, sink_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", sink_dir).parquet(*paths).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
        F.col("batch_id").cast("bigint").alias("batch_id"),
    )
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(
        *[f.name for f in schema.fields]
    )
