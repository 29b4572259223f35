"""What items cost at each club: today's best price, price history and deals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from savings_engine.config import BASE_PRICE, BROAD_SOURCES, DEFAULT_AS_OF, MARKDOWN, PERSONALIZED_SOURCES
from savings_engine.functions.recommendation import split_product_list
from savings_engine.functions.savings import timestamp_literal
from savings_engine.operators import offers as ops
from savings_engine.operators import pricing
from savings_engine.operators.catalog import active_item_products
from savings_engine.operators.clubs import club_field, clubs_of, holds_club, pack_clubs
from savings_engine.plans.offer_feeds import live_valid_sql
from savings_engine.plans.reports import CURRENT_BASE_PRICE_SQL, club_windows_sql
from savings_engine.sources.tables import Tables

# Item rows with these types, or none, are the items that an offer discounts.
DISCOUNTED_ITEMS = ("", "DiscountedItem", "discountedItems")

CLEARANCE = "Clearance"

# Price actions that one task turns into histories, and offer windows at single
# clubs that one task sorts.  Both are many times larger there than when shuffled.
ACTIONS_PER_TASK = 100_000
WINDOWS_PER_TASK = 500_000


def discounted_items(offer_items: DataFrame) -> DataFrame:
    """Distinct ``offer_id`` and ``item_number`` of the items that offers discount."""
    discounted = F.col("item_type").isNull() | F.col("item_type").isin(*DISCOUNTED_ITEMS)
    return offer_items.filter(discounted & F.col("item_number").isNotNull()).select("offer_id", "item_number").distinct()


def running_offers(offers: DataFrame, club_overrides: DataFrame, as_of: datetime) -> DataFrame:
    """Where each of ``offers`` runs at ``as_of``, as fields of clubs, with its discount."""
    now = timestamp_literal(as_of)
    clubs = ops.club_windows(offers, club_overrides).filter((F.col("window_start") <= now) & (F.col("window_end") >= now))
    return pack_clubs(clubs, ["offer_id"]).join(offers.select("offer_id", "discount_type", "discount_value"), "offer_id")


def offer_prices(base: DataFrame, running: DataFrame, offer_items: DataFrame) -> DataFrame:
    """What each offer makes of the base prices: ``itemnbr``, ``clubnbr``,
    ``offer_id``, ``base_price`` and ``offer_price``.

    ``running`` comes from :func:`running_offers`.  An offer meets the prices
    of an item by field of clubs, so no row is made for a club until its price
    is computed.
    """
    listed = discounted_items(offer_items).join(running, "offer_id")
    prices = base.withColumn("field", club_field(F.col("clubnbr")))
    met = prices.join(listed, (F.col("itemnbr") == F.col("item_number")) & (prices["field"] == listed["field"]))
    price = pricing.offer_price(F.col("base_price"), F.col("discount_type"), F.col("discount_value"))
    return met.filter(holds_club(F.col("clubs"), F.col("clubnbr"))).select(
        "itemnbr", "clubnbr", "offer_id", "base_price", price.alias("offer_price")
    )


def base_prices_at_clubs(tables: Tables, day: date) -> DataFrame:
    """``itemnbr``, ``clubnbr`` and ``base_price`` in force on ``day``."""
    return pricing.base_prices_on(tables.retail_actions, day).filter("clubnbr IS NOT NULL").drop("effectivedate")


def best_prices(tables: Tables, as_of: datetime) -> DataFrame:
    """The rows of :func:`best_price_by_club`."""
    day = as_of.date()
    base, keys = base_prices_at_clubs(tables, day), ["itemnbr", "clubnbr"]
    broad = ops.live_valid_offers(tables.offers, as_of, BROAD_SOURCES)
    priced = offer_prices(base, running_offers(broad, tables.club_overrides, as_of), tables.offer_items)
    lowest = priced.groupBy(keys).agg(F.min(F.struct("offer_price", "offer_id")).alias("lowest"))
    offered = lowest.select(*keys, "lowest.*")
    markdowns = pricing.live_markdowns(tables.retail_actions, day)
    cleared = markdowns.groupBy(keys).agg(F.min("retailamount").alias("cleared_price"))
    # least() skips NULLs; an offer wins only if it is cheaper than clearance.
    best = F.least("cleared_price", "offer_price")
    lower = best < F.col("base_price")
    by_clearance = F.coalesce(F.col("cleared_price") == best, F.lit(False))
    return (
        base.join(cleared, keys, "left")
        .join(offered, keys, "left")
        .select(
            *keys,
            "base_price",
            F.when(lower, best).otherwise(F.col("base_price")).alias("best_price"),
            F.when(lower & by_clearance, F.lit(CLEARANCE)).when(lower, F.lit(BROAD_SOURCES[0])).alias("savings_type"),
            F.when(lower & ~by_clearance, F.col("offer_id")).alias("offer_id"),
        )
    )


def best_price_by_club(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The lowest price of every item at every club, after clearance and broad
    offers, and the promotion that gives it (clearance first, then the
    smallest offer id)."""
    return best_prices(Tables(spark, tables_dir), as_of)


# --- Deals of a member ---------------------------------------------------------


def best_deals(deals: DataFrame, keys: list[str], top: int) -> DataFrame:
    """The ``top`` rows of each of ``keys`` by saving, then item number, as ``deal_rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("saving"), "itemnbr")
    return deals.withColumn("deal_rank", F.row_number().over(order)).filter(F.col("deal_rank") <= top)


def member_deal_digest(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, top: int = 10
) -> DataFrame:
    """Each member's best deals at their home club, from the personalized
    offers they hold and the products recommended to them.

    An offer's deals at a club, and those of a product's items there, are cut
    to the best ``top`` before they meet the members: an item that comes later
    has that many others before it in every list it is part of.  So an offer's
    audience is never multiplied by all its items.
    """
    t = Tables(spark, tables_dir)
    base = base_prices_at_clubs(t, as_of.date())
    offers = ops.live_valid_offers(t.offers, as_of, PERSONALIZED_SOURCES)
    priced = offer_prices(base, running_offers(offers, t.club_overrides, as_of), t.offer_items)
    saving = (F.col("base_price") - F.col("offer_price")).alias("saving")
    by_offer = best_deals(priced.select("offer_id", "clubnbr", "itemnbr", saving).filter("saving > 0"), ["offer_id", "clubnbr"], top)

    products = active_item_products(t.item_products, t.products).distinct()
    cheaper = best_prices(t, as_of).filter("best_price < base_price")
    saving = (F.col("base_price") - F.col("best_price")).alias("saving")
    promoted = cheaper.select("itemnbr", "clubnbr", saving, "offer_id")
    by_product = best_deals(promoted.join(products, F.col("itemnbr") == F.col("item_nbr")), ["prod_id", "clubnbr"], top)

    homes = t.members.filter("home_club IS NOT NULL").select("membership_nbr", F.col("home_club").alias("clubnbr")).distinct()
    held = t.member_offers.select("offer_id", F.col("membership_id").alias("membership_nbr")).distinct()
    tokens = F.explode(split_product_list(F.col("prod_id"))).alias("prod_id")
    advised = t.recommendations.select("membership_nbr", tokens).distinct()
    columns = ["membership_nbr", "itemnbr", "saving", "offer_id"]
    found = (
        held.join(homes, "membership_nbr").join(by_offer, ["offer_id", "clubnbr"]).select(columns)
    ).union(advised.join(homes, "membership_nbr").join(by_product, ["prod_id", "clubnbr"]).select(columns))
    # NULL, for clearance, sorts before all offers.
    best = F.min(F.struct((-F.col("saving")).alias("less"), "offer_id")).alias("best")
    one_each = found.groupBy("membership_nbr", "itemnbr").agg(best)
    deals = one_each.select("membership_nbr", "itemnbr", (-F.col("best.less")).cast("decimal(19,2)").alias("saving"), "best.offer_id")
    return best_deals(deals, ["membership_nbr"], top).select("membership_nbr", "deal_rank", "itemnbr", "saving", "offer_id")


# --- Offers that overlap -------------------------------------------------------


def most_at_once(windows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Per ``keys``: the windows in ``total``, the most that hold one instant in
    ``peak``, and the first such instant in ``peak_start``.

    Both ends belong to a window, so of events at one instant starts count
    before ends.  Events are summed in order of time within each key.
    """
    events = F.array(
        F.struct(F.col(start).alias("at"), F.lit(0).alias("ends"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("at"), F.lit(1).alias("ends"), F.lit(-1).alias("change")),
    )
    in_time = Window.partitionBy(*keys).orderBy("at", "ends").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    open_now = windows.select(*keys, F.inline(events)).withColumn("open", F.sum("change").over(in_time))
    reached = open_now.filter("ends = 0").groupBy(*keys, "at").agg(F.max("open").alias("open"), F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("open")).alias("fewer"), "at")).alias("first")
    return reached.groupBy(*keys).agg(F.sum("n").alias("total"), first).select(
        *keys, "total", (-F.col("first.fewer")).alias("peak"), F.col("first.at").alias("peak_start")
    )


def offer_stacking_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items at clubs where several broad offers run at once, past and future
    ones included: how many offers there are, the most at one instant, and the
    first instant with that many.

    Offers travel as fields of clubs and are told apart by club only after
    the shuffle, which also spreads an item with very many offers.  The number
    of tasks follows from how many rows there are then, not from what is shuffled.
    """
    t = Tables(spark, tables_dir)
    offers = t.offers.filter(ops.from_sources(BROAD_SOURCES) & ops.has_valid_discount())
    windows = ops.club_windows(offers, t.club_overrides).filter("window_start <= window_end")
    items = t.offer_items.filter("item_number IS NOT NULL").select("offer_id", "item_number").distinct()
    fields = items.join(pack_clubs(windows, ["offer_id", "window_start", "window_end"]), "offer_id")
    clubs_listed = windows.groupBy("offer_id").agg(F.count(F.lit(1)).alias("clubs"))
    items_listed = items.groupBy("offer_id").agg(F.count(F.lit(1)).alias("items"))
    total = clubs_listed.join(items_listed, "offer_id").agg(F.sum(F.col("clubs") * F.col("items"))).first()[0] or 0
    by_club = fields.repartition(total // WINDOWS_PER_TASK + 1, "item_number", "field").select(
        "item_number", "field", F.explode(clubs_of(F.col("field"), F.col("clubs"))).alias("club"), "window_start", "window_end"
    )
    peaks = most_at_once(by_club, ["item_number", "field", "club"], "window_start", "window_end").filter("peak > 1")
    return peaks.select(
        "item_number", "club", F.col("total").alias("offers_total"), F.col("peak").alias("peak_offers"), "peak_start"
    )


# --- Price history -------------------------------------------------------------


def _price_rows(actions: DataFrame) -> DataFrame:
    """Base prices and markdowns with the days on which they can matter.

    A base price without an end gives way for good to the next one without an
    end, so its last day is the day before; a long list of superseded prices
    then stays as short as its own days.
    """
    usable = F.col("clubnbr").isNotNull() & F.col("retailamount").isNotNull() & F.col("effectivedate").isNotNull()
    kinds = (F.col("retailtype") == BASE_PRICE) | ((F.col("retailtype") == MARKDOWN) & F.col("expirationdate").isNotNull())
    rows = actions.filter(usable & kinds).select(
        "itemnbr",
        "clubnbr",
        (F.col("retailtype") == BASE_PRICE).alias("is_base"),
        "retailamount",
        F.col("effectivedate").alias("first_day"),
        F.col("expirationdate").alias("last_day"),
    )
    later = Window.partitionBy("itemnbr", "clubnbr").orderBy(F.unix_date("first_day")).rangeBetween(1, Window.unboundedFollowing)
    endless = F.when(F.col("is_base") & F.col("last_day").isNull(), F.col("first_day"))
    replaced = F.date_sub(F.min(endless).over(later), 1)
    last = F.when(F.col("is_base"), F.least("last_day", replaced)).otherwise(F.col("last_day"))
    return rows.distinct().withColumn("last_day", last).filter("last_day IS NULL OR last_day >= first_day")


def price_history(actions: DataFrame) -> DataFrame:
    """The rows of :func:`offer_price_history`."""
    keys = ["itemnbr", "clubnbr"]
    rows = _price_rows(ops.dealt_by(actions, actions, *keys, rows_per_task=ACTIONS_PER_TASK))
    # Prices can only change on a row's first day or the day after its last.
    changes = rows.select(*keys, F.explode(F.array("first_day", F.date_add("last_day", 1))).alias("valid_from"))
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    spans = (
        changes.filter("valid_from IS NOT NULL")
        .distinct()
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(in_time), 1))
    )
    in_force = (F.col("first_day") <= F.col("valid_from")) & (
        F.col("last_day").isNull() | (F.col("last_day") >= F.col("valid_from"))
    )
    base = F.max(F.when(F.col("is_base"), F.struct("first_day", "retailamount")))
    markdowns = F.sort_array(F.collect_set(F.when(~F.col("is_base"), F.col("retailamount"))))
    priced = (
        spans.join(rows, keys)
        .filter(in_force)
        .groupBy(*keys, "valid_from", "valid_to")
        .agg(base["retailamount"].alias("base_price"), markdowns.alias("markdown_prices"))
    )

    def before(column: str) -> Column:
        return F.lag(column).over(in_time)

    goes_on = (
        (F.date_add(before("valid_to"), 1) == F.col("valid_from"))
        & before("base_price").eqNullSafe(F.col("base_price"))
        & (before("markdown_prices") == F.col("markdown_prices"))
    )
    run = F.sum(F.when(goes_on, 0).otherwise(1)).over(in_time)
    runs = priced.withColumn("run", run).groupBy(*keys, "run", "base_price", "markdown_prices")
    merged = runs.agg(
        F.min("valid_from").alias("valid_from"),
        F.when(F.count_if(F.col("valid_to").isNull()) == 0, F.max("valid_to")).alias("valid_to"),
    )
    saving = F.col("base_price") - F.col("markdown_prices")[0]
    return merged.select(
        *keys,
        "valid_from",
        "valid_to",
        "base_price",
        "markdown_prices",
        F.when(F.size("markdown_prices") > 0, F.when(saving > 0, saving)).cast("decimal(19,2)").alias("saving"),
    )


def offer_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and club, the base price and the markdown prices over time.

    Each row is a longest run of days on which both stay the same; ``valid_to``
    is NULL if it never ends.  ``saving`` is what the lowest markdown saves.
    """
    return price_history(Tables(spark, tables_dir).retail_actions)


# DuckDB statements of what the jobs return at the default run instant.
def _offer_price_sql(offers: str) -> str:
    """Price of every offer, item and club where the offer runs at noon of the day."""
    price = (
        "CASE WHEN discount_type = 'PERCENT_OFF'"
        " THEN base_price * (100 - CAST(least(discount_value, 100) AS DECIMAL(12,9))) * 0.01"
        " ELSE base_price - CAST(discount_value AS DECIMAL(27,9)) END"
    )
    return f"""
SELECT b.itemnbr, b.clubnbr, o.offer_id, base_price, CAST(greatest(round({price}, 2), 0) AS DECIMAL(18,2)) AS price
FROM ({club_windows_sql(offers)}) w JOIN offers o USING (offer_id)
JOIN (SELECT DISTINCT offer_id, item_number FROM offer_items
      WHERE item_type IS NULL OR item_type IN ('', 'DiscountedItem', 'discountedItems')) i USING (offer_id)
JOIN ({CURRENT_BASE_PRICE_SQL}) b ON b.itemnbr = i.item_number AND b.clubnbr = w.club
WHERE TIMESTAMP '2026-03-15 12:00:00' BETWEEN window_start AND window_end
"""


BEST_PRICE_BY_CLUB_SQL = f"""
WITH promotions AS (
  SELECT itemnbr, clubnbr, price, 'BROADREACH' AS savings_type, offer_id
  FROM ({_offer_price_sql(live_valid_sql("'BROADREACH'"))}) p
  UNION ALL
  SELECT itemnbr, clubnbr, retailamount, 'Clearance', NULL FROM retail_actions
  WHERE retailtype = 'MD' AND DATE '2026-03-15' BETWEEN effectivedate AND expirationdate AND retailamount IS NOT NULL),
best AS (SELECT * FROM promotions
         QUALIFY row_number() OVER (PARTITION BY itemnbr, clubnbr
                                    ORDER BY price, savings_type = 'BROADREACH', offer_id) = 1)
SELECT b.itemnbr, b.clubnbr, base_price, coalesce(price, base_price) AS best_price, savings_type, offer_id
FROM ({CURRENT_BASE_PRICE_SQL}) b
LEFT JOIN best p ON p.itemnbr = b.itemnbr AND p.clubnbr = b.clubnbr AND price < base_price
WHERE b.clubnbr IS NOT NULL
"""

MEMBER_DEAL_DIGEST_SQL = f"""
WITH homes AS (SELECT DISTINCT membership_nbr, home_club FROM members WHERE home_club IS NOT NULL),
tokens AS (SELECT DISTINCT membership_nbr, unnest(string_split(prod_id, ',')) AS prod_id FROM recommendations),
advised AS (SELECT DISTINCT t.membership_nbr, ip.item_nbr FROM tokens t JOIN item_products ip USING (prod_id)
            JOIN products p USING (prod_id) WHERE prod_status_cd = 'ACTIVE'),
deals AS (
  SELECT h.membership_nbr, p.itemnbr, base_price - price AS saving, p.offer_id
  FROM ({_offer_price_sql(live_valid_sql("'Tetris', 'TIO'"))}) p
  JOIN member_offers m USING (offer_id) JOIN homes h ON h.membership_nbr = m.membership_id AND h.home_club = p.clubnbr
  UNION ALL
  SELECT h.membership_nbr, b.itemnbr, base_price - best_price, offer_id
  FROM ({BEST_PRICE_BY_CLUB_SQL}) b JOIN advised a ON a.item_nbr = b.itemnbr
  JOIN homes h ON h.membership_nbr = a.membership_nbr AND h.home_club = b.clubnbr),
one_each AS (SELECT * FROM deals WHERE saving > 0
             QUALIFY row_number() OVER (PARTITION BY membership_nbr, itemnbr
                                        ORDER BY saving DESC, offer_id NULLS FIRST) = 1)
SELECT membership_nbr, CAST(row_number() OVER (PARTITION BY membership_nbr ORDER BY saving DESC, itemnbr) AS INTEGER)
       AS deal_rank, itemnbr, saving, offer_id
FROM one_each QUALIFY deal_rank <= 10
"""

OFFER_STACKING_PEAKS_SQL = f"""
WITH valid AS (SELECT * FROM offers WHERE offer_source = 'BROADREACH' AND discount_value > 0 AND NOT isnan(discount_value)
               AND discount_type IN ('DOLLAR_OFF_EACH', 'AMOUNT_OFF', 'PERCENT_OFF')),
w AS (SELECT i.item_number, club, offer_id, window_start, window_end
      FROM ({club_windows_sql("SELECT * FROM valid")}) x
      JOIN (SELECT DISTINCT offer_id, item_number FROM offer_items WHERE item_number IS NOT NULL) i USING (offer_id)
      WHERE window_start <= window_end),
-- The most offers run at once at the start of one of them.
running AS (SELECT a.item_number, a.club, a.window_start AS instant, count(DISTINCT b.offer_id) AS n
            FROM w a JOIN w b ON a.item_number = b.item_number AND a.club = b.club
                             AND a.window_start BETWEEN b.window_start AND b.window_end
            GROUP BY ALL),
total AS (SELECT item_number, club, count(*) AS offers_total FROM w GROUP BY ALL)
SELECT item_number, club, offers_total, n AS peak_offers, instant AS peak_start FROM running JOIN total USING (item_number, club)
WHERE n > 1 QUALIFY row_number() OVER (PARTITION BY item_number, club ORDER BY n DESC, instant) = 1
"""
