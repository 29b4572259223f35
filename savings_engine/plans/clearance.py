"""Clearance feed: live markdowns below base price, as savings records.

Plan: (1) filter base-price and live markdown rows at the scan, (2) equi-join
them on item and club, (3) left-join one aggregated catalogue lookup per item,
(4) project the savings record.  Two shuffles feed the final join (pairs by
item, catalogue by item); AQE broadcasts the lookup when it turns out small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savings_engine.config import DEFAULT_CLUBS, DEFAULT_DAY
from savings_engine.functions.savings import (
    DEFAULT_ITEM_TYPE,
    club_item_id,
    date_text,
    empty_strings,
    item_struct,
    mapping_status,
    money,
    placeholder_override,
    single_club,
)
from savings_engine.operators import catalog, pricing
from savings_engine.schemas import SAVINGS_COLUMNS
from savings_engine.sources.sinks import append_daily
from savings_engine.sources.tables import Tables

CLEARANCE = "Clearance"


def clearance_records(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Savings records of price pairs, resolved to one catalogue product each."""
    joined = pairs.join(
        lookup.select(
            F.col("item_nbr").alias("itemnbr"),
            F.col("prod_id").alias("catalog_prod_id"),
            "product_count",
        ),
        "itemnbr",
        "left",
    )
    status = mapping_status(F.col("product_count"), F.col("catalog_prod_id"))
    return joined.select(
        club_item_id(F.col("clubnbr"), F.col("itemnbr")).alias("savingsId"),
        F.lit(CLEARANCE).alias("savingsType"),
        date_text(F.col("effectivedate")).alias("startDate"),
        date_text(F.col("expirationdate")).alias("endDate"),
        F.lit("UTC").alias("timeZone"),
        F.lit("AMOUNT_OFF").alias("discountType"),
        money(F.col("originalamount")).alias("basePrice"),
        money(F.col("discountedamount")).alias("discountValue"),
        empty_strings().alias("applicableChannels"),
        single_club(F.col("clubnbr")).alias("clubs"),
        F.lit(0).alias("eventTag"),
        empty_strings().alias("members"),
        F.array(
            item_struct(
                F.col("itemnbr"),
                F.coalesce(F.col("catalog_prod_id"), F.lit("")),
                F.lit(DEFAULT_ITEM_TYPE),
                status,
            )
        ).alias("items"),
        F.array(placeholder_override()).alias("clubOverrides"),
    )


def clearance_from_tables(
    tables: Tables, day: date, clubs: Sequence[int] | None
) -> DataFrame:
    pairs = pricing.markdown_price_pairs(tables.retail_actions, day, clubs)
    active = catalog.active_item_products(tables.item_products, tables.products)
    return clearance_records(pairs, catalog.item_product_lookup(active))


def clearance_feed(
    spark: SparkSession,
    tables_dir: str,
    day: date = DEFAULT_DAY,
    clubs: Sequence[int] | None = DEFAULT_CLUBS,
) -> DataFrame:
    """The daily clearance feed of the chosen clubs."""
    return clearance_from_tables(Tables(spark, tables_dir), day, clubs)


def clearance_feed_all_clubs(
    spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """The clearance feed of every club in one job."""
    return clearance_from_tables(Tables(spark, tables_dir), day, None)


def clearance_records_as_double(
    spark: SparkSession,
    tables_dir: str,
    day: date = DEFAULT_DAY,
    clubs: Sequence[int] | None = DEFAULT_CLUBS,
) -> DataFrame:
    """The clearance feed with money as double, for readers without decimals."""
    records = clearance_feed(spark, tables_dir, day, clubs)
    return records.withColumns(
        {
            "basePrice": F.col("basePrice").cast("double"),
            "discountValue": F.col("discountValue").cast("double"),
        }
    )


def clearance_matched_records(pairs: DataFrame, active: DataFrame) -> DataFrame:
    """One row per price pair and active product of its item; unmapped items drop.

    Prices are plain decimal text with two places.
    """
    products = catalog.item_products_with_count(active).select(
        F.col("item_nbr").alias("itemnbr"), "prod_id", "product_count"
    )
    joined = pairs.join(products, "itemnbr")
    status = mapping_status(F.col("product_count"), F.col("prod_id"))
    return joined.select(
        club_item_id(F.col("clubnbr"), F.col("itemnbr")).alias("savingsId"),
        F.lit(CLEARANCE).alias("savingsType"),
        date_text(F.col("effectivedate")).alias("startDate"),
        date_text(F.col("expirationdate")).alias("endDate"),
        F.lit("UTC").alias("timeZone"),
        F.lit("AMOUNT_OFF").alias("discountType"),
        F.col("originalamount").cast("string").alias("basePrice"),
        F.col("discountedamount").cast("string").alias("discountValue"),
        empty_strings().alias("applicableChannels"),
        single_club(F.col("clubnbr")).alias("clubs"),
        F.lit(0).alias("eventTag"),
        empty_strings().alias("members"),
        F.array(
            item_struct(F.col("itemnbr"), F.col("prod_id"), F.lit(DEFAULT_ITEM_TYPE), status)
        ).alias("items"),
        F.array(placeholder_override()).alias("clubOverrides"),
        F.col("itemnbr").alias("itemId"),
        F.col("prod_id").alias("productId"),
        F.col("product_count").cast("bigint").alias("ProductCount"),
        status.alias("productItemMappingStatus"),
    )


def clearance_feed_matched(
    spark: SparkSession,
    tables_dir: str,
    day: date = DEFAULT_DAY,
    clubs: Sequence[int] | None = DEFAULT_CLUBS,
) -> DataFrame:
    """Clearance rows expanded to every active product of their item."""
    tables = Tables(spark, tables_dir)
    pairs = pricing.markdown_price_pairs(tables.retail_actions, day, clubs)
    active = catalog.active_item_products(tables.item_products, tables.products)
    return clearance_matched_records(pairs, active)


def markdown_price_pairs(
    spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """The raw price extract behind clearance, all clubs, amounts unchanged."""
    return pricing.markdown_price_pairs(Tables(spark, tables_dir).retail_actions, day, None)


def publish_clearance_feed(
    spark: SparkSession,
    tables_dir: str,
    output_prefix: str,
    day: date = DEFAULT_DAY,
    clubs: Sequence[int] | None = DEFAULT_CLUBS,
) -> dict:
    """Append the day's clearance records under ``output_prefix + day``.

    Returns the counts observed during the write: records (``total_rows``),
    records whose item has several products and records without product.
    """
    records = clearance_feed(spark, tables_dir, day, clubs).select(*SAVINGS_COLUMNS)
    return append_daily(records, output_prefix, day)


# DuckDB statements stating what the clearance jobs return, over views named
# after the raw tables, at the default day and clubs.
ACTIVE_ITEM_PRODUCTS_SQL = """
SELECT ip.prod_id, ip.item_nbr FROM item_products ip
WHERE ip.prod_id IN (SELECT prod_id FROM products WHERE prod_status_cd = 'ACTIVE')
"""

ITEM_LOOKUP_SQL = f"""
SELECT item_nbr, min(prod_id) AS prod_id, count(DISTINCT prod_id) AS product_count
FROM ({ACTIVE_ITEM_PRODUCTS_SQL}) a GROUP BY item_nbr
"""


def _price_pairs_sql(club_filter: str) -> str:
    return f"""
SELECT md.effectivedate, md.expirationdate, bp.retailamount AS originalamount,
       bp.retailamount - md.retailamount AS discountedamount, bp.itemnbr, bp.clubnbr
FROM (SELECT * FROM retail_actions WHERE retailtype = 'BP' {club_filter}) bp
JOIN (SELECT * FROM retail_actions WHERE retailtype = 'MD' {club_filter}
        AND effectivedate <= DATE '2026-03-15' AND expirationdate >= DATE '2026-03-15') md
  ON bp.itemnbr = md.itemnbr AND bp.clubnbr = md.clubnbr
WHERE bp.retailamount - md.retailamount > 0
"""


MARKDOWN_PRICE_PAIRS_SQL = _price_pairs_sql("")


def _clearance_sql(club_filter: str) -> str:
    return f"""
SELECT CAST(p.clubnbr AS VARCHAR) || CAST(p.itemnbr AS VARCHAR) AS savingsId,
       'Clearance' AS savingsType,
       strftime(p.effectivedate, '%Y-%m-%d') AS startDate,
       strftime(p.expirationdate, '%Y-%m-%d') AS endDate,
       'UTC' AS timeZone, 'AMOUNT_OFF' AS discountType,
       CAST(p.originalamount AS DECIMAL(38,9)) AS basePrice,
       CAST(p.discountedamount AS DECIMAL(38,9)) AS discountValue,
       CAST([] AS VARCHAR[]) AS applicableChannels,
       [CAST(p.clubnbr AS INTEGER)] AS clubs,
       0 AS eventTag,
       CAST([] AS VARCHAR[]) AS members,
       [{{'itemId': p.itemnbr, 'productId': coalesce(l.prod_id, ''),
          'itemType': 'DiscountedItem',
          'productItemMappingStatus': CASE WHEN l.product_count > 1 THEN '1-to-multiple'
                                           WHEN l.prod_id IS NULL THEN 'missing'
                                           ELSE 'normal' END}}] AS items,
       [{{'clubNumber': 0, 'clubStartDate': '', 'clubEndDate': ''}}] AS clubOverrides
FROM ({_price_pairs_sql(club_filter)}) p
LEFT JOIN ({ITEM_LOOKUP_SQL}) l ON p.itemnbr = l.item_nbr
"""


CLEARANCE_FEED_SQL = _clearance_sql("AND clubnbr IN (6279)")
CLEARANCE_FEED_ALL_CLUBS_SQL = _clearance_sql("")

CLEARANCE_RECORDS_AS_DOUBLE_SQL = f"""
SELECT * REPLACE (CAST(basePrice AS DOUBLE) AS basePrice,
                  CAST(discountValue AS DOUBLE) AS discountValue)
FROM ({CLEARANCE_FEED_SQL}) c
"""

CLEARANCE_FEED_MATCHED_SQL = f"""
WITH pairs AS ({_price_pairs_sql("AND clubnbr IN (6279)")}),
prods AS (SELECT DISTINCT item_nbr, prod_id FROM ({ACTIVE_ITEM_PRODUCTS_SQL}) a),
counted AS (SELECT item_nbr, prod_id, count(*) OVER (PARTITION BY item_nbr) AS product_count
            FROM prods)
SELECT CAST(p.clubnbr AS VARCHAR) || CAST(p.itemnbr AS VARCHAR) AS savingsId,
       'Clearance' AS savingsType,
       strftime(p.effectivedate, '%Y-%m-%d') AS startDate,
       strftime(p.expirationdate, '%Y-%m-%d') AS endDate,
       'UTC' AS timeZone, 'AMOUNT_OFF' AS discountType,
       CAST(p.originalamount AS VARCHAR) AS basePrice,
       CAST(p.discountedamount AS VARCHAR) AS discountValue,
       CAST([] AS VARCHAR[]) AS applicableChannels,
       [CAST(p.clubnbr AS INTEGER)] AS clubs,
       0 AS eventTag,
       CAST([] AS VARCHAR[]) AS members,
       [{{'itemId': p.itemnbr, 'productId': c.prod_id, 'itemType': 'DiscountedItem',
          'productItemMappingStatus': CASE WHEN c.product_count > 1 THEN '1-to-multiple'
                                           ELSE 'normal' END}}] AS items,
       [{{'clubNumber': 0, 'clubStartDate': '', 'clubEndDate': ''}}] AS clubOverrides,
       p.itemnbr AS itemId, c.prod_id AS productId, c.product_count AS ProductCount,
       CASE WHEN c.product_count > 1 THEN '1-to-multiple' ELSE 'normal' END
         AS productItemMappingStatus
FROM pairs p JOIN counted c ON p.itemnbr = c.item_nbr
"""
