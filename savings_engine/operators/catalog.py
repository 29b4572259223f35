"""Catalogue operators: which active products serve an item.

The catalogue maps items to products many-to-many.  Feeds need, per item, the
number of distinct active products and one product to publish (the smallest
id, so reruns agree).  Both come from one aggregate, so the mapping is
shuffled once per job however many feeds use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savings_engine.config import ACTIVE_STATUS
from savings_engine.functions.savings import MULTI_MAPPED, NORMAL


def active_products(products: DataFrame) -> DataFrame:
    """Product ids whose status is exactly ``ACTIVE``."""
    return products.filter(F.col("prod_status_cd") == ACTIVE_STATUS).select("prod_id")


def active_item_products(item_products: DataFrame, products: DataFrame) -> DataFrame:
    """Mapping rows whose product is active; repeated rows stay repeated.

    A semi join keeps the mapping's row count whatever the products table
    holds; NULL product ids never match.
    """
    return item_products.join(active_products(products), "prod_id", "left_semi").select(
        "prod_id", "item_nbr"
    )


def item_product_counts(active: DataFrame) -> DataFrame:
    """Distinct active products per item."""
    return active.groupBy("item_nbr").agg(F.count_distinct("prod_id").alias("product_count"))


def item_product_row_counts(active: DataFrame) -> DataFrame:
    """Active mapping rows per item, repeats included."""
    return active.groupBy("item_nbr").agg(F.count(F.lit(1)).alias("mapping_rows"))


def item_product_lookup(active: DataFrame) -> DataFrame:
    """One row per mapped item: smallest active product, product count, status.

    ``count_distinct`` with ``min`` plans as two partial aggregations, so a
    product serving very many items is combined map-side.
    """
    return (
        active.groupBy("item_nbr")
        .agg(
            F.min("prod_id").alias("prod_id"),
            F.count_distinct("prod_id").alias("product_count"),
        )
        .withColumn(
            "status",
            F.when(F.col("product_count") > 1, F.lit(MULTI_MAPPED)).otherwise(F.lit(NORMAL)),
        )
        .select("item_nbr", "prod_id", "product_count", "status")
    )


def distinct_item_products(active: DataFrame) -> DataFrame:
    """Distinct (item, product) pairs of the active mapping."""
    return active.select("item_nbr", "prod_id").distinct()


def item_products_with_count(active: DataFrame) -> DataFrame:
    """Every distinct active (item, product) pair with the item's product count.

    The count is a partial aggregate joined back on the item, rather than a
    window, so an item with very many products is split by adaptive skew
    handling instead of being counted in one task.
    """
    pairs = distinct_item_products(active)
    counts = pairs.groupBy("item_nbr").agg(F.count(F.lit(1)).alias("product_count"))
    return pairs.join(counts, "item_nbr")


def offer_product_cogroup(offer_items: DataFrame, active: DataFrame) -> DataFrame:
    """Per item number, the offers listing it and its active products.

    Each side is aggregated to one row per item before a full outer join, so
    the join is one-to-one and a popular item never fans out.
    """
    offers_side = (
        offer_items.filter(F.col("item_number").isNotNull())
        .groupBy("item_number")
        .agg(F.sort_array(F.collect_list("offer_id")).alias("offer_ids"))
    )
    products_side = active.groupBy(F.col("item_nbr").alias("item_number")).agg(
        F.sort_array(F.collect_set("prod_id")).alias("prod_ids")
    )
    return offers_side.join(products_side, "item_number", "full").select(
        "item_number",
        F.coalesce("offer_ids", F.array().cast("array<bigint>")).alias("offer_ids"),
        F.coalesce("prod_ids", F.array().cast("array<string>")).alias("prod_ids"),
    )
