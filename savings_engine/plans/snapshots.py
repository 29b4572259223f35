"""Dated snapshots of the price and catalogue tables.

The feeds of a day should all see the same prices.  The snapshot job copies
the tables from wherever the caller keeps them into one folder for the day,
from which every feed can run.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from savings_engine.config import DEFAULT_DAY
from savings_engine.schemas import TABLE_SCHEMAS, same_types
from savings_engine.session import fresh_folder
from savings_engine.sources.database import read_relation
from savings_engine.sources.sinks import daily_path
from savings_engine.sources.tables import SchemaMismatch, table_path

SNAPSHOT_TABLES = ("retail_actions", "item_products", "products")


def check_source(source: DataFrame, name: str) -> None:
    """Raise :class:`SchemaMismatch` if the columns of ``source`` or their types
    differ from those declared for table ``name``."""
    declared = TABLE_SCHEMAS[name]
    if not same_types(source.schema, declared):
        raise SchemaMismatch(
            f"{name}: the source has {source.schema.simpleString()}, declared is {declared.simpleString()}"
        )


def store_table(source: DataFrame, name: str, folder: str) -> int:
    """Store ``source`` unchanged as table ``name`` in ``folder``; return its rows."""
    seen = Observation()
    rows = source.observe(seen, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").parquet(table_path(folder, name))
    return seen.get["rows"]


def stored_counts(rows: DataFrame) -> DataFrame:
    """``stored_rows`` and ``distinct_rows``; rows equal in all columns count once."""
    each = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return each.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"), F.count(F.lit(1)).alias("distinct_rows"))


def warehouse_snapshot_load(
    spark: SparkSession,
    tables_dir: str,
    day: date = DEFAULT_DAY,
    output_prefix: str | None = None,
    source_format: str = "parquet",
    source_options: Mapping[str, str] | None = None,
    relations: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy the price and catalogue tables into the snapshot of ``day``.

    ``relations`` names each table in the source, or gives a query that
    returns it; ``source_format`` and ``source_options`` are those of Spark's
    reader (see :func:`savings_engine.sources.database.read_relation`).  By
    default the tables in ``tables_dir`` are copied.

    The snapshot is the folder ``output_prefix`` plus the day (by default in a
    new folder under the checkpoint folder); give it to any feed as its tables
    folder.  A rerun replaces it and no other.  All sources are checked before
    the first table is replaced.  Returns one row per table with the rows that
    the source gave, the rows stored and how many of those are distinct.
    """
    folder = daily_path(output_prefix or f"{fresh_folder(spark, 'warehouse-snapshot')}/", day)
    sources = {}
    for name in SNAPSHOT_TABLES:
        relation = (relations or {}).get(name) or (table_path(tables_dir, name) if relations is None else name)
        sources[name] = read_relation(spark, source_format, relation, source_options)
        check_source(sources[name], name)
    given = {name: store_table(source, name, folder) for name, source in sources.items()}
    report = None
    for name, rows in given.items():
        counts = stored_counts(spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name)))
        row = counts.select(F.lit(name).alias("table_name"), F.lit(rows).cast("long").alias("source_rows"), "*")
        report = row if report is None else report.union(row)
    return report
