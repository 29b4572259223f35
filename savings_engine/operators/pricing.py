"""Price action operators: live markdowns paired with base prices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savings_engine.config import BASE_PRICE, MARKDOWN


def _at_clubs(actions: DataFrame, clubs: Sequence[int] | None) -> DataFrame:
    if clubs is None:
        return actions
    return actions.filter(F.col("clubnbr").isin([int(c) for c in clubs]))


def live_markdowns(actions: DataFrame, day: date, clubs: Sequence[int] | None = None) -> DataFrame:
    """Markdown rows whose inclusive date window holds ``day``; NULL bounds fail."""
    d = F.lit(day)
    return _at_clubs(actions, clubs).filter(
        (F.col("retailtype") == MARKDOWN)
        & (F.col("effectivedate") <= d)
        & (F.col("expirationdate") >= d)
    )


def base_prices(actions: DataFrame, clubs: Sequence[int] | None = None) -> DataFrame:
    """Base price rows, superseded ones included: their dates are not checked."""
    return _at_clubs(actions, clubs).filter(F.col("retailtype") == BASE_PRICE)


def base_prices_on(actions: DataFrame, day: date) -> DataFrame:
    """The base price in force on ``day`` per item and club: latest effective
    date, then the highest amount.  ``max`` of a struct picks it in one partial
    aggregate, with no sort of each group."""
    d = F.lit(day)
    candidates = base_prices(actions).filter(
        F.col("retailamount").isNotNull()
        & (F.col("effectivedate") <= d)
        & (F.col("expirationdate").isNull() | (F.col("expirationdate") >= d))
    )
    best = candidates.groupBy("itemnbr", "clubnbr").agg(
        F.max(F.struct("effectivedate", "retailamount")).alias("best")
    )
    return best.select(
        "itemnbr",
        "clubnbr",
        F.col("best.retailamount").alias("base_price"),
        F.col("best.effectivedate").alias("effectivedate"),
    )


def offer_price(base_price: Column, discount_type: Column, discount_value: Column) -> Column:
    """What an item costs after an offer's discount: to the cent, halves up, never below 0.

    The discount counts to nine decimal places.  All arithmetic is exact.
    """
    # Larger discounts than these give the price 0 just the same.
    percent = F.least(discount_value, F.lit(100.0)).cast("decimal(12,9)")
    amount = F.least(discount_value, F.lit(1e17)).cast("decimal(27,9)")
    hundredth = F.lit(Decimal("0.01"))
    price = F.when(discount_type == "PERCENT_OFF", base_price * (100 - percent) * hundredth).otherwise(base_price - amount)
    return F.greatest(F.round(price, 2), F.lit(0)).cast("decimal(18,2)")


def markdown_price_pairs(
    actions: DataFrame,
    day: date,
    clubs: Sequence[int] | None = None,
    markdown_actions: DataFrame | None = None,
) -> DataFrame:
    """Every (base price, live markdown) pair of an item at a club that saves money.

    The join is an equi-join on (itemnbr, clubnbr) followed by the amount test,
    so Spark picks a hash or sort-merge join and the club and type filters
    reach the Parquet scan.  Duplicate rows pair up as they are: every pair
    counts.  ``markdown_actions`` reads the markdown side from a second
    source of the same rows, as a stream-stream join needs.
    """
    bp = base_prices(actions, clubs).select(
        "itemnbr", "clubnbr", F.col("retailamount").alias("bp_amount")
    )
    md = live_markdowns(markdown_actions if markdown_actions is not None else actions, day, clubs).select(
        "itemnbr",
        "clubnbr",
        F.col("retailamount").alias("md_amount"),
        "effectivedate",
        "expirationdate",
    )
    saving = F.col("bp_amount") - F.col("md_amount")
    return (
        bp.join(md, ["itemnbr", "clubnbr"])
        .filter(saving > 0)
        .select(
            "effectivedate",
            "expirationdate",
            F.col("bp_amount").alias("originalamount"),
            saving.alias("discountedamount"),
            "itemnbr",
            "clubnbr",
        )
    )
