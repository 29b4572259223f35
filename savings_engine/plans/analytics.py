"""Audience and catalogue analytics: approximate counts, clusters, overlaps.

The approximate jobs use Spark's mergeable sketches (the DataSketches HLL
behind ``hll_sketch_agg`` for distinct members, the Greenwald-Khanna summary
behind ``percentile_approx`` for quantiles), so each group's state is a
bounded sketch combined map-side, however large the audience.  The HLL
sketch keeps a list of hashed members while an audience is small, so small
audiences are counted essentially exactly.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savings_engine.config import DEFAULT_AS_OF, DEFAULT_DAY, PERSONALIZED_SOURCES
from savings_engine.functions.recommendation import split_product_list
from savings_engine.operators import catalog, graph
from savings_engine.operators import offers as ops
from savings_engine.plans.clearance import clearance_from_tables
from savings_engine.sources.tables import Tables

# Log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14
# Accuracy of the quantile summaries: rank error about 1 / 10,000 of the rows.
QUANTILE_ACCURACY = 10_000


def _approx_distinct(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("bigint")


def _live_personalized_audience(t: Tables, as_of: datetime) -> DataFrame:
    offers = ops.live_offers(t.offers, as_of, PERSONALIZED_SOURCES).select("offer_id", "offer_source")
    return t.member_offers.join(offers, "offer_id")


def approx_audience_sizes(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct members per live personalized offer with member rows."""
    audience = _live_personalized_audience(Tables(spark, tables_dir), as_of)
    return audience.groupBy("offer_id").agg(
        _approx_distinct("membership_id").alias("approx_members")
    )


def approx_member_reach(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct members reached per personalized source."""
    audience = _live_personalized_audience(Tables(spark, tables_dir), as_of)
    return audience.groupBy("offer_source").agg(
        _approx_distinct("membership_id").alias("approx_members")
    )


def approx_discount_quantiles(spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Approximate median and 90th percentile of markdown depth per club.

    Pairs with a base price of zero have no depth and are left out; a club
    with only such pairs gets NULLs.
    """
    records = clearance_from_tables(Tables(spark, tables_dir), day, None)
    # Dividing two decimal(38,9) values keeps only 6 decimal places; divide as doubles.
    depth = F.try_divide(F.col("discountValue").cast("double"), F.col("basePrice").cast("double"))
    return (
        records.select(F.col("clubs")[0].alias("club"), depth.alias("depth"))
        .groupBy("club")
        .agg(F.percentile_approx("depth", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
        .select("club", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_top_recommended_products(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The K products in the most recommendation rows.

    Counts are exact: tokens are de-duplicated per row, counted with map-side
    partial aggregation (one shuffle of per-partition product counts), and
    the top K are taken per partition before the final merge.  Exact counts
    meet any error bound an estimate would have to.
    """
    rows = Tables(spark, tables_dir).recommendations
    tokens = rows.select(
        F.explode(
            F.array_distinct(F.filter(split_product_list(F.col("prod_id")), lambda x: x != ""))
        ).alias("prod_id")
    )
    counts = tokens.groupBy("prod_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.orderBy(F.desc("est_rows"), "prod_id").limit(k)


def item_product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items grouped by shared active products, through chains, into clusters."""
    t = Tables(spark, tables_dir)
    edges = catalog.active_item_products(t.item_products, t.products).select(
        F.col("item_nbr").alias("item"), F.col("prod_id").alias("product")
    )
    components = graph.connected_items(edges)
    products = (
        edges.distinct()
        .join(components, "item")
        .groupBy("component")
        .agg(F.count_distinct("product").alias("cluster_products"))
    )
    items = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_items"))
    return components.join(items, "component").join(products, "component").select(
        F.col("item").alias("item_nbr"),
        F.col("component").alias("cluster_id"),
        F.col("cluster_items").cast("bigint").alias("cluster_items"),
        F.col("cluster_products").cast("bigint").alias("cluster_products"),
    )


def offer_audience_overlap(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, min_shared: int = 100
) -> DataFrame:
    """Pairs of live personalized offers sharing at least ``min_shared`` members."""
    t = Tables(spark, tables_dir)
    held = _live_personalized_audience(t, as_of).filter(F.col("membership_id").isNotNull()).select("offer_id", "membership_id")
    # Dealt by member, repeats meet in a task, and so do the offers of each member.
    audience = ops.dealt_by(held, t.member_offers, "membership_id").distinct()
    return graph.audience_overlap(audience, min_shared)


# DuckDB statements stating what the exact analytics return.
ITEM_PRODUCT_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT item_nbr, prod_id FROM item_products
  WHERE prod_id IN (SELECT prod_id FROM products WHERE prod_status_cd = 'ACTIVE')),
ii AS (SELECT DISTINCT a.item_nbr AS i, b.item_nbr AS j FROM e a JOIN e b ON a.prod_id = b.prod_id),
reach(i, j) AS (SELECT i, j FROM ii UNION SELECT r.i, ii.j FROM reach r JOIN ii ON r.j = ii.i),
comp AS (SELECT i AS item_nbr, min(j) AS cluster_id FROM reach GROUP BY i),
sizes AS (SELECT cluster_id, count(*) AS cluster_items FROM comp GROUP BY cluster_id),
prods AS (SELECT c.cluster_id, count(DISTINCT e.prod_id) AS cluster_products
          FROM comp c JOIN e ON c.item_nbr = e.item_nbr GROUP BY c.cluster_id)
SELECT c.item_nbr, c.cluster_id, s.cluster_items, p.cluster_products
FROM comp c JOIN sizes s ON c.cluster_id = s.cluster_id JOIN prods p ON c.cluster_id = p.cluster_id
"""

OFFER_AUDIENCE_OVERLAP_SQL = """
WITH o AS (SELECT offer_id FROM offers
           WHERE start_datetime <= TIMESTAMP '2026-03-15 12:00:00'
             AND end_datetime >= TIMESTAMP '2026-03-15 12:00:00'
             AND offer_source IN ('Tetris', 'TIO')),
a AS (SELECT DISTINCT offer_id, membership_id FROM member_offers
      WHERE membership_id IS NOT NULL AND offer_id IN (SELECT offer_id FROM o)),
s AS (SELECT offer_id, count(*) AS size FROM a GROUP BY offer_id),
p AS (SELECT x.offer_id AS offer_a, y.offer_id AS offer_b, count(*) AS shared
      FROM a x JOIN a y ON x.membership_id = y.membership_id AND x.offer_id < y.offer_id
      GROUP BY x.offer_id, y.offer_id HAVING count(*) >= 100)
SELECT p.offer_a, p.offer_b, p.shared,
       p.shared / (sa.size + sb.size - p.shared) AS jaccard
FROM p JOIN s sa ON p.offer_a = sa.offer_id JOIN s sb ON p.offer_b = sb.offer_id
"""

# Exact forms of the approximate jobs, which their estimates are checked against.
EXACT_AUDIENCE_SIZES_SQL = """
SELECT m.offer_id, count(DISTINCT m.membership_id) AS members FROM member_offers m
JOIN offers o ON m.offer_id = o.offer_id
WHERE o.start_datetime <= TIMESTAMP '2026-03-15 12:00:00'
  AND o.end_datetime >= TIMESTAMP '2026-03-15 12:00:00' AND o.offer_source IN ('Tetris', 'TIO')
GROUP BY m.offer_id
"""

EXACT_MEMBER_REACH_SQL = """
SELECT o.offer_source, count(DISTINCT m.membership_id) AS members FROM member_offers m
JOIN offers o ON m.offer_id = o.offer_id
WHERE o.start_datetime <= TIMESTAMP '2026-03-15 12:00:00'
  AND o.end_datetime >= TIMESTAMP '2026-03-15 12:00:00' AND o.offer_source IN ('Tetris', 'TIO')
GROUP BY o.offer_source
"""

EXACT_RECOMMENDED_PRODUCT_ROWS_SQL = """
WITH t AS (SELECT DISTINCT rid, tok FROM (
  SELECT row_number() OVER () AS rid, unnest(string_split(prod_id, ',')) AS tok
  FROM recommendations WHERE prod_id IS NOT NULL) x WHERE tok <> '')
SELECT tok AS prod_id, count(*) AS rows FROM t GROUP BY tok
"""
