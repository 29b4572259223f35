"""Catalogue jobs: the active mapping and the per-item lookups built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from savings_engine.operators import catalog
from savings_engine.plans.clearance import ACTIVE_ITEM_PRODUCTS_SQL, ITEM_LOOKUP_SQL
from savings_engine.sources.tables import Tables


def _active(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame]:
    tables = Tables(spark, tables_dir)
    return tables, catalog.active_item_products(tables.item_products, tables.products)


def active_item_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping rows whose product is active, repeats kept."""
    return _active(spark, tables_dir)[1]


def item_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active products per item."""
    return catalog.item_product_counts(_active(spark, tables_dir)[1])


def item_product_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active mapping rows per item, repeats included."""
    return catalog.item_product_row_counts(_active(spark, tables_dir)[1])


def item_product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-item product, count and status used by both feeds."""
    return catalog.item_product_lookup(_active(spark, tables_dir)[1])


def offer_product_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item number, the offers listing it and its active products."""
    tables, active = _active(spark, tables_dir)
    return catalog.offer_product_cogroup(tables.offer_items, active)


# DuckDB statements stating what the catalogue jobs return.
ITEM_PRODUCT_COUNTS_SQL = f"""
SELECT item_nbr, count(DISTINCT prod_id) AS product_count
FROM ({ACTIVE_ITEM_PRODUCTS_SQL}) a GROUP BY item_nbr
"""

ITEM_PRODUCT_ROW_COUNTS_SQL = f"""
SELECT item_nbr, count(*) AS mapping_rows FROM ({ACTIVE_ITEM_PRODUCTS_SQL}) a GROUP BY item_nbr
"""

ITEM_PRODUCT_LOOKUP_SQL = f"""
SELECT item_nbr, prod_id, product_count,
       CASE WHEN product_count > 1 THEN '1-to-multiple' ELSE 'normal' END AS status
FROM ({ITEM_LOOKUP_SQL}) l
"""

OFFER_PRODUCT_COGROUP_SQL = f"""
WITH o AS (SELECT item_number, list_sort(list(offer_id)) AS offer_ids
           FROM offer_items WHERE item_number IS NOT NULL GROUP BY item_number),
p AS (SELECT item_nbr AS item_number, list_sort(list(DISTINCT prod_id)) AS prod_ids
      FROM ({ACTIVE_ITEM_PRODUCTS_SQL}) a GROUP BY item_nbr)
SELECT coalesce(o.item_number, p.item_number) AS item_number,
       coalesce(o.offer_ids, CAST([] AS BIGINT[])) AS offer_ids,
       coalesce(p.prod_ids, CAST([] AS VARCHAR[])) AS prod_ids
FROM o FULL OUTER JOIN p ON o.item_number = p.item_number
"""
