"""Streaming forms of the incremental jobs.

Each job reads its raw table as a file stream and keeps its result current
as files arrive, in any order and in any batches.  No watermark is used:
late rows must still count, so state keeps every key (use the RocksDB state
store provider for large state).  Each ``*_stream`` function runs its query
to completion over the table (``availableNow``) in a fresh folder under the
checkpoint root and returns the final result; the ``start_*`` functions
start the query on any source folder, sink and checkpoint, so a stopped run
resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from savings_engine.config import DEFAULT_AS_OF, DEFAULT_DAY, MARKDOWN, PERSONALIZED_SOURCES
from savings_engine.operators import catalog, pricing
from savings_engine.operators import offers as ops
from savings_engine.plans.clearance import clearance_records
from savings_engine.schemas import RAW_SCHEMAS
from savings_engine.session import fresh_folder
from savings_engine.sources.tables import Tables, path_kind, table_path
from savings_engine.streaming.runner import (
    read_latest,
    read_table_stream,
    start_append,
    start_updates,
)


def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream a table: all part files of a table
    stored as a folder, or the one file of a table stored as a file."""
    path = table_path(tables_dir, name)
    if path_kind(spark, path) == "folder":
        return path, "*.parquet"
    folder, file = path.rsplit("/", 1)
    return folder, file


# --- Clearance records -------------------------------------------------------


def clearance_record_stream(
    spark: SparkSession,
    source_dir: str,
    lookup: DataFrame,
    day: date,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clearance records of every club as price actions stream in.

    Base prices and markdowns are two streams of the same files, joined
    stream-to-stream on (item, club); each pair is emitted once, when its
    later row arrives.  ``lookup`` is the static item-to-product side.
    """
    schema = RAW_SCHEMAS["retail_actions"]
    bp = read_table_stream(spark, source_dir, schema, file_pattern, files_per_batch)
    md = read_table_stream(spark, source_dir, schema, file_pattern, files_per_batch)
    pairs = pricing.markdown_price_pairs(bp, day, None, markdown_actions=md)
    return clearance_records(pairs, lookup)


def stored_lookup(spark: SparkSession, catalog_dir: str, checkpoint_dir: str) -> DataFrame:
    """The catalogue lookup of one stream, taken when the stream first starts.

    It is kept beside the stream's checkpoint, so every micro-batch and every
    restart reads the same catalogue and none aggregates it again.
    """
    path = f"{checkpoint_dir.rstrip('/')}-catalogue"
    if path_kind(spark, f"{path}/_SUCCESS") is None:
        t = Tables(spark, catalog_dir)
        lookup = catalog.item_product_lookup(catalog.active_item_products(t.item_products, t.products))
        lookup.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def start_clearance_stream(
    spark: SparkSession,
    source_dir: str,
    catalog_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    day: date = DEFAULT_DAY,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    lookup = stored_lookup(spark, catalog_dir, checkpoint_dir)
    records = clearance_record_stream(spark, source_dir, lookup, day, file_pattern, files_per_batch)
    return start_append(records, sink_dir, checkpoint_dir, available_now)


def clearance_stream(spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Final clearance records of a price-action stream over the table."""
    folder = fresh_folder(spark, "clearance_stream")
    source, pattern = _stream_source(spark, tables_dir, "retail_actions")
    query = start_clearance_stream(
        spark,
        source,
        tables_dir,
        f"{folder}/sink",
        f"{folder}/checkpoint",
        day,
        file_pattern=pattern,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/sink")


# --- Running aggregates ------------------------------------------------------

AUDIENCE_COUNTS = T.StructType(
    [T.StructField("offer_id", T.LongType()), T.StructField("number_of_members", T.LongType())]
)
START_WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("offer_source", T.StringType()),
        T.StructField("offers", T.LongType()),
    ]
)
MARKDOWN_DAYS = T.StructType(
    [
        T.StructField("effectivedate", T.DateType()),
        T.StructField("clubnbr", T.LongType()),
        T.StructField("markdowns", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(28, 2)),
    ]
)


def audience_count_updates(
    spark: SparkSession,
    source_dir: str,
    offers_dir: str,
    as_of: datetime,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running member rows per live personalized offer (stream-static join).

    Rows are counted before they meet the offers, so a task holds one row per
    offer for the join, however large an audience is.
    """
    members = read_table_stream(
        spark, source_dir, RAW_SCHEMAS["member_offers"], file_pattern, files_per_batch
    )
    live = ops.live_offers(Tables(spark, offers_dir).offers, as_of, PERSONALIZED_SOURCES).select(
        "offer_id"
    )
    counted = members.groupBy("offer_id").agg(F.count(F.lit(1)).alias("number_of_members"))
    return counted.join(live, "offer_id")


def offer_start_updates(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running count of offers per one-hour window of their start and source."""
    offers = read_table_stream(spark, source_dir, RAW_SCHEMAS["offers"], file_pattern, files_per_batch)
    return (
        offers.filter(F.col("start_datetime").isNotNull())
        .groupBy(F.window("start_datetime", "1 hour").alias("w"), "offer_source")
        .agg(F.count(F.lit(1)).alias("offers"))
        .select(F.col("w.start").alias("window_start"), "offer_source", "offers")
    )


def markdown_day_updates(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running markdown rows and amounts per effective date and club."""
    actions = read_table_stream(
        spark, source_dir, RAW_SCHEMAS["retail_actions"], file_pattern, files_per_batch
    )
    return (
        actions.filter((F.col("retailtype") == MARKDOWN) & F.col("effectivedate").isNotNull())
        .groupBy("effectivedate", "clubnbr")
        .agg(F.count(F.lit(1)).alias("markdowns"), F.sum("retailamount").alias("amount_sum"))
    )


def _run_updates(spark: SparkSession, updates: DataFrame, purpose: str, keys, schema) -> DataFrame:
    folder = fresh_folder(spark, purpose)
    start_updates(updates, f"{folder}/sink", f"{folder}/checkpoint").awaitTermination()
    return read_latest(spark, f"{folder}/sink", keys, schema)


def audience_count_stream(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Final audience sizes of a member-row stream over the table."""
    source, pattern = _stream_source(spark, tables_dir, "member_offers")
    updates = audience_count_updates(spark, source, tables_dir, as_of, pattern)
    result = _run_updates(spark, updates, "audience_count_stream", ["offer_id"], AUDIENCE_COUNTS)
    return result.orderBy("number_of_members", "offer_id")


def offer_start_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final hourly start counts of an offer stream over the table."""
    updates = offer_start_updates(spark, *_stream_source(spark, tables_dir, "offers"))
    return _run_updates(
        spark, updates, "offer_start_windows_stream", ["window_start", "offer_source"], START_WINDOWS
    )


def markdown_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final daily markdown counts and amounts of a price-action stream."""
    updates = markdown_day_updates(spark, *_stream_source(spark, tables_dir, "retail_actions"))
    return _run_updates(
        spark, updates, "markdown_window_stream", ["effectivedate", "clubnbr"], MARKDOWN_DAYS
    )


# DuckDB statements stating the final results of the streams.
def _stream_sql():
    from savings_engine.plans import clearance as c
    from savings_engine.plans import offer_feeds as o

    return c.CLEARANCE_FEED_ALL_CLUBS_SQL, o.OFFER_AUDIENCE_SIZES_SQL


CLEARANCE_STREAM_SQL, AUDIENCE_COUNT_STREAM_SQL = _stream_sql()

OFFER_START_WINDOWS_STREAM_SQL = """
SELECT date_trunc('hour', start_datetime) AS window_start, offer_source, count(*) AS offers
FROM offers WHERE start_datetime IS NOT NULL GROUP BY ALL
"""

MARKDOWN_WINDOW_STREAM_SQL = """
SELECT effectivedate, clubnbr, count(*) AS markdowns, CAST(sum(retailamount) AS DECIMAL(28,2)) AS amount_sum
FROM retail_actions WHERE retailtype = 'MD' AND effectivedate IS NOT NULL GROUP BY ALL
"""
