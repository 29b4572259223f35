"""Readers of the operational offer database and of warehouse SQL.

The offer database is read over JDBC.  A query is pushed down as a derived
table, and the read is split into parallel range partitions of a numeric
column, so no single connection carries the whole extract.  Credentials are
reader options supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from savings_engine.config import DEFAULT_AS_OF, VALID_DISCOUNT_TYPES


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read the result of ``query`` over JDBC.

    With ``partition_column`` and its bounds, Spark issues ``num_partitions``
    range queries in parallel (the bounds only set the stride; no row is
    filtered out by them).
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS extract")
        .option("fetchsize", fetch_size)
    )
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


# How each SQL dialect tests a double for NaN: PostgreSQL orders NaN as equal
# to itself, IEEE engines (DuckDB, Spark) need isnan.
NAN_TESTS = {
    "postgresql": "discount_value <> 'NaN'",
    "duckdb": "NOT isnan(discount_value)",
}


def flat_rows_sql(offers_sql: str) -> str:
    """SQL of one row per member, item and override of the offers that
    ``offers_sql`` selects; offers without an item number have none."""
    return f"""
WITH running AS ({offers_sql}),
promoted AS (SELECT offer_id, item_number, product_id, item_type FROM offer_items WHERE item_number IS NOT NULL),
audience AS (SELECT offer_id, membership_id FROM member_offers),
windows AS (SELECT offer_id, club_number AS exclusive_club_number, start_datetime AS exclusive_club_startdate,
                   end_datetime AS exclusive_club_enddate FROM club_overrides)
SELECT * FROM running JOIN promoted USING (offer_id) LEFT JOIN audience USING (offer_id) LEFT JOIN windows USING (offer_id)
"""


def flat_offer_extract_query(
    as_of: datetime = DEFAULT_AS_OF, source: str = "BROADREACH", dialect: str = "postgresql"
) -> str:
    """SQL of the seventeen-column flat offer extract, for the source database.

    Live and valid offers of one source joined to members, items (with an
    item number) and club overrides, as :func:`savings_engine.operators.offers.flat_offer_rows`
    computes it in Spark.
    """
    types = ", ".join(f"'{t}'" for t in VALID_DISCOUNT_TYPES)
    instant = f"TIMESTAMP '{as_of:%Y-%m-%d %H:%M:%S}'"
    running = (
        f"SELECT * FROM offers WHERE {instant} BETWEEN start_datetime AND end_datetime "
        f"AND offer_source = '{source}' AND discount_type IN ({types}) "
        f"AND discount_value > 0 AND {NAN_TESTS[dialect]}"
    )
    return flat_rows_sql(running)


def read_offer_extract_jdbc(
    spark: SparkSession,
    url: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    source: str = "BROADREACH",
    offer_id_bounds: tuple[int, int] | None = None,
    num_partitions: int = 32,
) -> DataFrame:
    """The flat offer extract read from the offer database in parallel
    ranges of ``offer_id`` (when its bounds are given)."""
    query = flat_offer_extract_query(as_of, source)
    if offer_id_bounds is None:
        return read_jdbc_query(spark, url, query, user, password, driver)
    low, high = offer_id_bounds
    return read_jdbc_query(
        spark, url, query, user, password, driver, "offer_id", low, high, num_partitions
    )


# Formats whose relations are paths, read by Spark itself.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


def is_query(relation: str) -> bool:
    """Whether a relation is the text of a query rather than a name."""
    return relation.split(maxsplit=1)[0].upper() in ("SELECT", "WITH")


def read_relation(
    spark: SparkSession, source_format: str, relation: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a table or the result of a query from any source Spark can read.

    ``relation`` is a table name, a path or the text of a query.  With the
    format ``catalog`` it is looked up in the session catalog.  For file
    formats it is a path, or a query that Spark runs itself.  Every other
    format is that of a connector, which gets the name as its option
    ``dbtable``, or the text as its option ``query``, and runs it.
    """
    reader = spark.read.format(source_format).options(**(options or {}))
    if source_format == "catalog" or source_format in FILE_FORMATS:
        if is_query(relation):
            return spark.sql(relation)
        return spark.table(relation) if source_format == "catalog" else reader.load(relation)
    return reader.option("query" if is_query(relation) else "dbtable", relation).load()


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose frames as temporary views, so warehouse SQL can run over them."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)


def run_warehouse_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run warehouse SQL over the session catalog, with named parameters."""
    return spark.sql(sql, args=args or {})
