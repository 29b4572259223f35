"""Reports over the feeds and raw tables, for merchandising and data checks.

Each report is one declarative plan: filters at the scan, aggregates with
partial (map-side) combination, and joins between one-row-per-key
aggregates, so no report fans rows out before it reduces them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from savings_engine.config import (
    BASE_PRICE,
    BROAD_SOURCES,
    DEFAULT_AS_OF,
    DEFAULT_CALENDAR_FROM,
    DEFAULT_CALENDAR_TO,
    DEFAULT_DAY,
    KNOWN_SOURCES,
    MARKDOWN,
    PERSONALIZED_SOURCES,
)
from savings_engine.functions.recommendation import split_product_list
from savings_engine.functions.savings import MISSING, MULTI_MAPPED, NORMAL
from savings_engine.operators import catalog, pricing
from savings_engine.operators.intervals import merge_intervals
from savings_engine.operators import offers as ops
from savings_engine.plans.clearance import clearance_from_tables
from savings_engine.sources.tables import Tables


def _lookup(t: Tables) -> DataFrame:
    return catalog.item_product_lookup(catalog.active_item_products(t.item_products, t.products))


def _clearance_rows(t: Tables, day: date) -> DataFrame:
    """Clearance records of every club, flattened to the fields reports use."""
    records = clearance_from_tables(t, day, None)
    item = F.col("items")[0]
    return records.select(
        F.col("clubs")[0].alias("club"),
        item["itemId"].alias("item_number"),
        item["productId"].alias("prod_id"),
        "basePrice",
        "discountValue",
    )


# --- Clearance reports -------------------------------------------------------


def clearance_depth_bands(spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Clearance records per club and ten-point band of markdown depth.

    The band is an exact integer division of decimals, so a depth of exactly
    30% lands in band 30.
    """
    rows = _clearance_rows(Tables(spark, tables_dir), day)
    band = F.when(
        F.col("basePrice") != 0, F.expr("(discountValue * 10) div basePrice") * 10
    ).cast("int")
    return rows.groupBy("club", band.alias("band")).agg(F.count(F.lit(1)).alias("records"))


def clearance_by_club(spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Per club: records, distinct items, discount total, mean and maximum,
    and records without a product."""
    rows = _clearance_rows(Tables(spark, tables_dir), day)
    return rows.groupBy("club").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("item_number").alias("distinct_items"),
        F.sum("discountValue").cast("decimal(38,2)").alias("total_discount"),
        # The exact decimal sum over the count, so every engine gets the same double.
        (F.sum("discountValue").cast("double") / F.count(F.lit(1))).alias("avg_discount"),
        F.max("discountValue").cast("decimal(38,2)").alias("max_discount"),
        F.count_if(F.col("prod_id") == "").alias("missing_product"),
    )


def current_base_price(spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY) -> DataFrame:
    """The base price in force per item and club: latest effective date, then
    the highest amount."""
    return pricing.base_prices_on(Tables(spark, tables_dir).retail_actions, day)


def markdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item and club's markdown rows merged into continuous episodes.

    Rows that overlap or touch (next start at most one day after the running
    end) merge.  The merge is a two-level parallel scan (see
    ``operators.intervals``), so an item and club with very many markdown
    rows is spread over many tasks.
    """
    actions = Tables(spark, tables_dir).retail_actions
    md = actions.filter(
        (F.col("retailtype") == MARKDOWN)
        & F.col("effectivedate").isNotNull()
        & F.col("expirationdate").isNotNull()
        & (F.col("effectivedate") <= F.col("expirationdate"))
    )
    episodes = merge_intervals(md, ["itemnbr", "clubnbr"], "effectivedate", "expirationdate")
    return episodes.select(
        "itemnbr", "clubnbr", "episode_start", "episode_end", F.col("rows").alias("markdown_rows")
    )


def markdown_calendar_daily(
    spark: SparkSession,
    tables_dir: str,
    start: date = DEFAULT_CALENDAR_FROM,
    end: date = DEFAULT_CALENDAR_TO,
) -> DataFrame:
    """Live markdown rows per day of the range and club.

    Each row expands only to the days of its window inside the range, so the
    expansion is bounded by the range length.
    """
    actions = Tables(spark, tables_dir).retail_actions
    lo = F.greatest(F.col("effectivedate"), F.lit(start))
    hi = F.least(F.col("expirationdate"), F.lit(end))
    # greatest/least skip NULLs, so NULL bounds are dropped first.
    md = actions.filter(
        (F.col("retailtype") == MARKDOWN)
        & F.col("effectivedate").isNotNull()
        & F.col("expirationdate").isNotNull()
    ).filter(lo <= hi)
    days = md.select("clubnbr", F.explode(F.sequence(lo, hi)).alias("day"))
    return days.groupBy("day", "clubnbr").agg(F.count(F.lit(1)).alias("markdowns"))


# --- Offer reports -----------------------------------------------------------


def offer_calendar_daily(
    spark: SparkSession,
    tables_dir: str,
    start: date = DEFAULT_CALENDAR_FROM,
    end: date = DEFAULT_CALENDAR_TO,
) -> DataFrame:
    """Running offers per day of the range and source (discounts unchecked).

    An offer runs on day d when it starts before the next midnight and ends
    at or after d's midnight, i.e. on the days of its dates.
    """
    offers = Tables(spark, tables_dir).offers
    lo = F.greatest(F.to_date("start_datetime"), F.lit(start))
    hi = F.least(F.to_date("end_datetime"), F.lit(end))
    # greatest/least skip NULLs, so NULL bounds are dropped first.
    running = offers.filter(
        F.col("start_datetime").isNotNull() & F.col("end_datetime").isNotNull()
    ).filter(lo <= hi)
    days = running.select("offer_source", F.explode(F.sequence(lo, hi)).alias("day"))
    return days.groupBy("day", "offer_source").agg(F.count(F.lit(1)).alias("offers"))


def _live_valid(t: Tables, as_of: datetime, sources=None) -> DataFrame:
    return ops.live_valid_offers(t.offers, as_of, sources)


def offer_summary(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per live valid offer (any source): audience rows, distinct members,
    item rows and override rows."""
    t = Tables(spark, tables_dir)
    offers = _live_valid(t, as_of).select("offer_id", "offer_source")
    ids = offers.select("offer_id")
    members = (
        ops.dealt_by(
            t.member_offers.join(ids, "offer_id", "left_semi"), t.member_offers, "offer_id", "membership_id"
        )
        .groupBy("offer_id")
        .agg(
            F.count(F.lit(1)).alias("member_rows"),
            F.count_distinct("membership_id").alias("distinct_members"),
        )
    )
    items = ops.item_rows(t.offer_items, ids).groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("item_rows")
    )
    overrides = t.club_overrides.join(ids, "offer_id", "left_semi").groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("override_rows")
    )
    joined = offers.join(members, "offer_id", "left").join(items, "offer_id", "left").join(
        overrides, "offer_id", "left"
    )
    return joined.select(
        "offer_id",
        "offer_source",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("member_rows", "distinct_members", "item_rows", "override_rows")
        ],
    )


def offer_item_mapping_coverage(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per live valid offer: item rows resolving normally, to several
    products, or to none."""
    t = Tables(spark, tables_dir)
    ids = _live_valid(t, as_of).select("offer_id")
    items = ops.resolved_items(ops.item_rows(t.offer_items, ids), _lookup(t))
    status = F.col("item.productItemMappingStatus")
    return items.groupBy("offer_id").agg(
        F.count_if(status == NORMAL).alias("normal"),
        F.count_if(status == MULTI_MAPPED).alias("multi"),
        F.count_if(status == MISSING).alias("missing"),
    )


def offer_channel_mix(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live valid offers per source, discount type and distinct channel; a
    NULL or empty channel list counts under channel NULL."""
    offers = _live_valid(Tables(spark, tables_dir), as_of)
    channels = offers.select(
        "offer_source",
        "discount_type",
        F.explode_outer(F.array_distinct("applicable_channel")).alias("channel"),
    )
    return channels.groupBy("offer_source", "discount_type", "channel").agg(
        F.count(F.lit(1)).alias("offers")
    )


def discount_summary_by_type(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Exact count, min, max, mean and lower median of discounts per type.

    The median is ``percentile_disc(0.5)``: the smallest value with at least
    half of the values at or below it.  Its buffer is a map of value counts,
    merged partially, so it grows with the distinct values, not the rows.
    """
    offers = _live_valid(Tables(spark, tables_dir), as_of)
    return offers.groupBy("discount_type").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min("discount_value").alias("min_value"),
        F.max("discount_value").alias("max_value"),
        # Summed as exact decimals, so the mean does not depend on summation order.
        (
            F.sum(F.col("discount_value").cast("decimal(38,9)")).cast("double") / F.count(F.lit(1))
        ).alias("mean_value"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY discount_value)").alias("median_value"),
    )


def club_offer_counts(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per listed club: live valid broad and personalized offers applying there."""
    offers = _live_valid(Tables(spark, tables_dir), as_of, KNOWN_SOURCES)
    clubs = offers.select(
        "offer_source", F.explode(F.array_distinct("club_list")).alias("club")
    ).filter(F.col("club").isNotNull())
    return clubs.groupBy("club").agg(
        F.count_if(F.col("offer_source").isin(list(BROAD_SOURCES))).alias("broad_offers"),
        F.count_if(F.col("offer_source").isin(list(PERSONALIZED_SOURCES))).alias(
            "personalized_offers"
        ),
    )


def club_offer_availability(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per live valid broad offer and listed club: the window the offer runs
    there, from its overrides (a NULL end meaning the offer's end) or its own
    bounds."""
    t = Tables(spark, tables_dir)
    return ops.club_windows(_live_valid(t, as_of, BROAD_SOURCES), t.club_overrides)


def member_offer_wallet(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per member, the live valid personalized offers with items they hold."""
    t = Tables(spark, tables_dir)
    offers = _live_valid(t, as_of, PERSONALIZED_SOURCES).select("offer_id")
    with_items = ops.item_rows(t.offer_items, offers).select("offer_id")
    held = (
        t.member_offers.filter(F.col("membership_id").isNotNull())
        .join(offers.join(with_items, "offer_id", "left_semi"), "offer_id", "left_semi")
        .groupBy("membership_id")
        .agg(F.sort_array(F.collect_set("offer_id")).alias("offer_ids"))
    )
    return held.select("membership_id", "offer_ids", F.size("offer_ids").alias("offer_count"))


# --- Item and product reports ------------------------------------------------


def unmapped_item_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Items promoted today without an active product, with their offer item
    rows and markdown pairs."""
    t = Tables(spark, tables_dir)
    offer_rows = ops.item_rows(t.offer_items, _live_valid(t, as_of).select("offer_id")).select(
        "item_number", F.lit(1).alias("o"), F.lit(0).alias("m")
    )
    md_rows = pricing.markdown_price_pairs(t.retail_actions, day, None).select(
        F.col("itemnbr").alias("item_number"), F.lit(0).alias("o"), F.lit(1).alias("m")
    )
    mapped = _lookup(t).select(F.col("item_nbr").alias("item_number"))
    unmapped = offer_rows.unionByName(md_rows).join(mapped, "item_number", "left_anti")
    return unmapped.groupBy("item_number").agg(
        F.sum("o").cast("bigint").alias("offer_rows"),
        F.sum("m").cast("bigint").alias("markdown_rows"),
    )


def multi_mapped_item_report(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Items with several active products: the products and the number of
    live valid offers listing the item."""
    t = Tables(spark, tables_dir)
    active = catalog.active_item_products(t.item_products, t.products)
    multi = (
        active.groupBy("item_nbr")
        .agg(F.sort_array(F.collect_set("prod_id")).alias("prod_ids"))
        .withColumn("product_count", F.size("prod_ids").cast("bigint"))
        .filter(F.col("product_count") > 1)
    )
    offers = (
        ops.item_rows(t.offer_items, _live_valid(t, as_of).select("offer_id"))
        .groupBy(F.col("item_number").alias("item_nbr"))
        .agg(F.count_distinct("offer_id").alias("live_offers"))
    )
    return multi.join(offers, "item_nbr", "left").select(
        "item_nbr",
        "prod_ids",
        "product_count",
        F.coalesce("live_offers", F.lit(0)).cast("bigint").alias("live_offers"),
    )


def _offered_products(t: Tables, as_of: datetime) -> DataFrame:
    """``offer_id`` and ``prod_id`` of the live offers' items; rows may repeat."""
    offers = _live_valid(t, as_of, KNOWN_SOURCES).select("offer_id")
    items = ops.resolved_items(ops.item_rows(t.offer_items, offers), _lookup(t))
    return items.select("offer_id", F.col("item.productId").alias("prod_id")).filter(F.col("prod_id") != "")


def _cleared_products(t: Tables, day: date) -> DataFrame:
    """Clearance rows whose item has a product."""
    return _clearance_rows(t, day).filter(F.col("prod_id") != "")


def product_index(t: Tables, as_of: datetime, day: date) -> DataFrame:
    """Per discounted product: live offers carrying it and clearance clubs."""
    offer_side = (
        _offered_products(t, as_of).groupBy("prod_id").agg(F.sort_array(F.collect_set("offer_id")).alias("offer_ids"))
    )
    clearance_side = (
        _cleared_products(t, day).groupBy("prod_id").agg(F.sort_array(F.collect_set("club")).alias("clearance_clubs"))
    )
    return offer_side.join(clearance_side, "prod_id", "full").select(
        "prod_id",
        F.coalesce("offer_ids", F.array().cast("array<bigint>")).alias("offer_ids"),
        F.coalesce("clearance_clubs", F.array().cast("array<int>")).alias("clearance_clubs"),
    )


def product_offer_index(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Inverse index from product to the live offers and clearance clubs."""
    return product_index(Tables(spark, tables_dir), as_of, day)


def recommended_products_on_offer(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Per recommendation row and list position: the recommended products
    discounted today, by offer or clearance, with their 1-based rank."""
    t = Tables(spark, tables_dir)
    offered = _offered_products(t, as_of).select("prod_id", F.lit(True).alias("offer"))
    cleared = _cleared_products(t, day).filter("club is not null").select("prod_id", F.lit(False).alias("offer"))
    index = (
        offered.union(cleared)
        .groupBy("prod_id")
        .agg(F.bool_or("offer").alias("on_offer"), F.bool_or(~F.col("offer")).alias("on_clearance"))
    )
    tokens = t.recommendations.select(
        "membership_nbr", F.posexplode(split_product_list(F.col("prod_id"))).alias("pos", "prod_id")
    )
    return tokens.join(index, "prod_id").select(
        "membership_nbr",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "prod_id",
        "on_offer",
        "on_clearance",
    )



# DuckDB statements stating what the reports return at the default run.
def _sql_fragments():
    from savings_engine.plans import clearance as c
    from savings_engine.plans import offer_feeds as o

    live_any = (
        "SELECT * FROM offers WHERE start_datetime <= TIMESTAMP '2026-03-15 12:00:00'"
        " AND end_datetime >= TIMESTAMP '2026-03-15 12:00:00' AND discount_value > 0"
        " AND NOT isnan(discount_value)"
        " AND discount_type IN ('DOLLAR_OFF_EACH', 'AMOUNT_OFF', 'PERCENT_OFF')"
    )
    rows = (
        "SELECT clubs[1] AS club, struct_extract(items[1], 'itemId') AS item_number,"
        " struct_extract(items[1], 'productId') AS prod_id, basePrice, discountValue"
        f" FROM ({c.CLEARANCE_FEED_ALL_CLUBS_SQL}) x"
    )
    return {
        "live_any": live_any,
        "live_known": o.live_valid_sql("'BROADREACH', 'Tetris', 'TIO'"),
        "live_broad": o.live_valid_sql("'BROADREACH'"),
        "live_personalized": o.live_valid_sql("'Tetris', 'TIO'"),
        "clearance_rows": rows,
        "lookup": c.ITEM_LOOKUP_SQL,
        "active": c.ACTIVE_ITEM_PRODUCTS_SQL,
        "pairs": c.MARKDOWN_PRICE_PAIRS_SQL,
        "days": "SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY)",
    }


_Q = _sql_fragments()

CLEARANCE_DEPTH_BANDS_SQL = f"""
SELECT club, CAST(floor(discountValue * 10 / basePrice) * 10 AS INTEGER) AS band, count(*) AS records
FROM ({_Q['clearance_rows']}) r GROUP BY ALL
"""

CLEARANCE_BY_CLUB_SQL = f"""
SELECT club, count(*) AS records, count(DISTINCT item_number) AS distinct_items,
       CAST(sum(discountValue) AS DECIMAL(38,2)) AS total_discount,
       CAST(sum(discountValue) AS DOUBLE) / count(*) AS avg_discount,
       CAST(max(discountValue) AS DECIMAL(38,2)) AS max_discount,
       count_if(prod_id = '') AS missing_product
FROM ({_Q['clearance_rows']}) r GROUP BY club
"""

CURRENT_BASE_PRICE_SQL = """
SELECT itemnbr, clubnbr, retailamount AS base_price, effectivedate FROM retail_actions
WHERE retailtype = 'BP' AND retailamount IS NOT NULL AND effectivedate <= DATE '2026-03-15'
  AND (expirationdate IS NULL OR expirationdate >= DATE '2026-03-15')
QUALIFY row_number() OVER (PARTITION BY itemnbr, clubnbr
                           ORDER BY effectivedate DESC, retailamount DESC) = 1
"""

MARKDOWN_EPISODES_SQL = """
WITH md AS (
  SELECT itemnbr, clubnbr, effectivedate, expirationdate FROM retail_actions
  WHERE retailtype = 'MD' AND effectivedate IS NOT NULL AND expirationdate IS NOT NULL
    AND effectivedate <= expirationdate),
s AS (
  SELECT *, CASE WHEN max(expirationdate) OVER w IS NULL
                   OR effectivedate > max(expirationdate) OVER w + INTERVAL 1 DAY
                 THEN 1 ELSE 0 END AS starts
  FROM md
  WINDOW w AS (PARTITION BY itemnbr, clubnbr ORDER BY effectivedate, expirationdate
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
e AS (
  SELECT *, sum(starts) OVER (PARTITION BY itemnbr, clubnbr ORDER BY effectivedate, expirationdate
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM s)
SELECT itemnbr, clubnbr, min(effectivedate) AS episode_start, max(expirationdate) AS episode_end,
       count(*) AS markdown_rows
FROM e GROUP BY itemnbr, clubnbr, episode
"""

MARKDOWN_CALENDAR_DAILY_SQL = f"""
SELECT d.day, r.clubnbr, count(*) AS markdowns
FROM ({_Q['days']}) d JOIN retail_actions r
  ON r.retailtype = 'MD' AND r.effectivedate <= d.day AND r.expirationdate >= d.day
GROUP BY d.day, r.clubnbr
"""

OFFER_CALENDAR_DAILY_SQL = f"""
SELECT d.day, o.offer_source, count(*) AS offers
FROM ({_Q['days']}) d JOIN offers o
  ON o.start_datetime < d.day + INTERVAL 1 DAY AND o.end_datetime >= d.day
GROUP BY d.day, o.offer_source
"""

OFFER_SUMMARY_SQL = f"""
WITH o AS ({_Q['live_any']}),
m AS (SELECT offer_id, count(*) AS member_rows, count(DISTINCT membership_id) AS distinct_members
      FROM member_offers GROUP BY offer_id),
i AS (SELECT offer_id, count(*) AS item_rows FROM offer_items WHERE item_number IS NOT NULL
      GROUP BY offer_id),
c AS (SELECT offer_id, count(*) AS override_rows FROM club_overrides GROUP BY offer_id)
SELECT o.offer_id, o.offer_source, coalesce(m.member_rows, 0) AS member_rows,
       coalesce(m.distinct_members, 0) AS distinct_members, coalesce(i.item_rows, 0) AS item_rows,
       coalesce(c.override_rows, 0) AS override_rows
FROM o LEFT JOIN m ON o.offer_id = m.offer_id LEFT JOIN i ON o.offer_id = i.offer_id
LEFT JOIN c ON o.offer_id = c.offer_id
"""

OFFER_ITEM_MAPPING_COVERAGE_SQL = f"""
WITH o AS ({_Q['live_any']}), l AS ({_Q['lookup']}),
r AS (SELECT oi.offer_id,
             CASE WHEN l.product_count > 1 THEN 'multi'
                  WHEN coalesce(nullif(oi.product_id, ''), l.prod_id) IS NULL THEN 'missing'
                  ELSE 'normal' END AS s
      FROM offer_items oi LEFT JOIN l ON oi.item_number = l.item_nbr
      WHERE oi.item_number IS NOT NULL AND oi.offer_id IN (SELECT offer_id FROM o))
SELECT offer_id, count_if(s = 'normal') AS normal, count_if(s = 'multi') AS multi,
       count_if(s = 'missing') AS missing
FROM r GROUP BY offer_id
"""

OFFER_CHANNEL_MIX_SQL = f"""
WITH o AS ({_Q['live_any']}),
u AS (SELECT offer_id, offer_source, discount_type,
             unnest(CASE WHEN applicable_channel IS NULL OR len(applicable_channel) = 0
                         THEN [NULL::VARCHAR] ELSE applicable_channel END) AS channel
      FROM o),
d AS (SELECT DISTINCT offer_id, offer_source, discount_type, channel FROM u)
SELECT offer_source, discount_type, channel, count(*) AS offers FROM d GROUP BY ALL
"""

DISCOUNT_SUMMARY_BY_TYPE_SQL = f"""
SELECT discount_type, count(*) AS offers, min(discount_value) AS min_value,
       max(discount_value) AS max_value,
       CAST(sum(CAST(discount_value AS DECIMAL(38,9))) AS DOUBLE) / count(*) AS mean_value,
       quantile_disc(discount_value, 0.5) AS median_value
FROM ({_Q['live_any']}) o GROUP BY discount_type
"""

CLUB_OFFER_COUNTS_SQL = f"""
WITH o AS ({_Q['live_known']}),
u AS (SELECT offer_id, offer_source, unnest(club_list) AS club FROM o),
c AS (SELECT DISTINCT offer_id, offer_source, club FROM u WHERE club IS NOT NULL)
SELECT club, count_if(offer_source = 'BROADREACH') AS broad_offers,
       count_if(offer_source IN ('Tetris', 'TIO')) AS personalized_offers
FROM c GROUP BY club
"""

def club_windows_sql(offers: str) -> str:
    """When and where the offers that the statement ``offers`` selects run."""
    return f"""
WITH o AS ({offers}),
u AS (SELECT offer_id, unnest(club_list) AS club FROM o),
c AS (SELECT DISTINCT offer_id, club FROM u WHERE club IS NOT NULL),
ov AS (SELECT co.offer_id, co.club_number AS club, min(co.start_datetime) AS ov_start,
              max(coalesce(co.end_datetime, o.end_datetime)) AS ov_end
       FROM club_overrides co JOIN o ON co.offer_id = o.offer_id
       WHERE co.club_number IS NOT NULL GROUP BY co.offer_id, co.club_number)
SELECT c.offer_id, c.club, ov.offer_id IS NOT NULL AS has_override,
       CASE WHEN ov.offer_id IS NOT NULL THEN ov.ov_start ELSE o.start_datetime END AS window_start,
       CASE WHEN ov.offer_id IS NOT NULL THEN ov.ov_end ELSE o.end_datetime END AS window_end
FROM c JOIN o ON c.offer_id = o.offer_id
LEFT JOIN ov ON c.offer_id = ov.offer_id AND c.club = ov.club
"""


CLUB_OFFER_AVAILABILITY_SQL = club_windows_sql(_Q["live_broad"])

MEMBER_OFFER_WALLET_SQL = f"""
WITH o AS (SELECT offer_id FROM ({_Q['live_personalized']}) x
           WHERE offer_id IN (SELECT offer_id FROM offer_items WHERE item_number IS NOT NULL))
SELECT membership_id, list_sort(list(DISTINCT offer_id)) AS offer_ids,
       CAST(count(DISTINCT offer_id) AS INTEGER) AS offer_count
FROM member_offers
WHERE membership_id IS NOT NULL AND offer_id IN (SELECT offer_id FROM o)
GROUP BY membership_id
"""

UNMAPPED_ITEM_REPORT_SQL = f"""
WITH o AS ({_Q['live_any']}), l AS ({_Q['lookup']}),
r AS (SELECT item_number, 1 AS o, 0 AS m FROM offer_items
      WHERE item_number IS NOT NULL AND offer_id IN (SELECT offer_id FROM o)
      UNION ALL
      SELECT itemnbr, 0, 1 FROM ({_Q['pairs']}) p)
SELECT item_number, CAST(sum(o) AS BIGINT) AS offer_rows, CAST(sum(m) AS BIGINT) AS markdown_rows
FROM r WHERE item_number NOT IN (SELECT item_nbr FROM l) GROUP BY item_number
"""

MULTI_MAPPED_ITEM_REPORT_SQL = f"""
WITH a AS ({_Q['active']}), o AS ({_Q['live_any']}),
m AS (SELECT item_nbr, list_sort(list(DISTINCT prod_id)) AS prod_ids,
             count(DISTINCT prod_id) AS product_count
      FROM a GROUP BY item_nbr HAVING count(DISTINCT prod_id) > 1),
lo AS (SELECT item_number, count(DISTINCT offer_id) AS live_offers FROM offer_items
       WHERE item_number IS NOT NULL AND offer_id IN (SELECT offer_id FROM o) GROUP BY item_number)
SELECT m.item_nbr, m.prod_ids, m.product_count, coalesce(lo.live_offers, 0) AS live_offers
FROM m LEFT JOIN lo ON m.item_nbr = lo.item_number
"""

PRODUCT_OFFER_INDEX_SQL = f"""
WITH o AS ({_Q['live_known']}), l AS ({_Q['lookup']}),
os AS (SELECT coalesce(nullif(oi.product_id, ''), l.prod_id, '') AS prod_id, oi.offer_id
       FROM offer_items oi LEFT JOIN l ON oi.item_number = l.item_nbr
       WHERE oi.item_number IS NOT NULL AND oi.offer_id IN (SELECT offer_id FROM o)),
og AS (SELECT prod_id, list_sort(list(DISTINCT offer_id)) AS offer_ids FROM os
       WHERE prod_id <> '' GROUP BY prod_id),
cs AS (SELECT prod_id, list_sort(list(DISTINCT club)) AS clearance_clubs
       FROM ({_Q['clearance_rows']}) r WHERE prod_id <> '' GROUP BY prod_id)
SELECT coalesce(og.prod_id, cs.prod_id) AS prod_id,
       coalesce(og.offer_ids, CAST([] AS BIGINT[])) AS offer_ids,
       coalesce(cs.clearance_clubs, CAST([] AS INT[])) AS clearance_clubs
FROM og FULL OUTER JOIN cs ON og.prod_id = cs.prod_id
"""

RECOMMENDED_PRODUCTS_ON_OFFER_SQL = f"""
WITH idx AS ({PRODUCT_OFFER_INDEX_SQL}),
f AS (SELECT prod_id, len(offer_ids) > 0 AS on_offer, len(clearance_clubs) > 0 AS on_clearance
      FROM idx WHERE len(offer_ids) > 0 OR len(clearance_clubs) > 0),
t AS (SELECT membership_nbr, unnest(string_split(prod_id, ',')) AS tok,
             generate_subscripts(string_split(prod_id, ','), 1) AS rank
      FROM recommendations WHERE prod_id IS NOT NULL)
SELECT t.membership_nbr, CAST(t.rank AS INTEGER) AS rank, t.tok AS prod_id, f.on_offer, f.on_clearance
FROM t JOIN f ON t.tok = f.prod_id
"""


def offers_ending_soon(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Live valid offers ending within ``days`` days of the run instant, per
    source, discount type and end day, for merchandising follow-up."""
    from savings_engine.functions.savings import timestamp_literal

    t = Tables(spark, tables_dir)
    horizon = timestamp_literal(as_of) + F.expr(f"INTERVAL {int(days)} DAYS")
    ending = _live_valid(t, as_of).filter(F.col("end_datetime") < horizon)
    return ending.groupBy(
        "offer_source", "discount_type", F.to_date("end_datetime").alias("end_day")
    ).agg(F.count(F.lit(1)).alias("offers"))


OFFERS_ENDING_SOON_SQL = f"""
SELECT offer_source, discount_type, CAST(end_datetime AS DATE) AS end_day, count(*) AS offers
FROM ({_Q['live_any']}) o
WHERE end_datetime < TIMESTAMP '2026-03-15 12:00:00' + INTERVAL 7 DAY
GROUP BY ALL
"""
