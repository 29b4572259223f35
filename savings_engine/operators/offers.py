"""Offer operators: selecting live offers and assembling their savings records.

A savings record lists, per offer, one entry for every flat row of the
offer x members x items x overrides join.  Building those flat rows would
shuffle ``m * i * o`` rows for each offer, and one audience can hold a tenth
of all member rows.  Instead each child table is aggregated on its own, to
one row per offer holding distinct values with their row counts (members are
first grouped by (offer, member), so a huge audience is pre-combined map-side
and spread over many tasks).  The three one-row-per-offer aggregates join the
header one-to-one, and the lists are rebuilt with ``array_repeat`` to exactly
the multiplicities the flat join would give.  Sorting the distinct values
before repeating gives the sorted lists directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savings_engine.config import VALID_DISCOUNT_TYPES
from savings_engine.functions.savings import (
    DEFAULT_ITEM_TYPE,
    blank_to_null,
    empty_strings,
    event_tag,
    formatted_override,
    item_struct,
    mapping_status,
    money,
    placeholder_override,
    timestamp_literal,
    timestamp_text,
)

# Rows that one task groups at a time.
ROWS_PER_TASK = 1_000_000


def is_live(as_of: datetime) -> Column:
    """Both bounds inclusive; a NULL bound fails."""
    t = timestamp_literal(as_of)
    return (F.col("start_datetime") <= t) & (F.col("end_datetime") >= t)


def has_valid_discount() -> Column:
    """Positive, not NaN (NaN compares above every number), and a listed type."""
    v = F.col("discount_value")
    return (v > 0) & ~F.isnan(v) & F.col("discount_type").isin(list(VALID_DISCOUNT_TYPES))


def from_sources(sources: Sequence[str] | None) -> Column:
    if sources is None:
        return F.lit(True)
    return F.col("offer_source").isin(list(sources))


def live_offers(offers: DataFrame, as_of: datetime, sources: Sequence[str] | None) -> DataFrame:
    """Offers of the sources running at ``as_of``; discounts are not checked."""
    return offers.filter(is_live(as_of) & from_sources(sources))


def live_valid_offers(
    offers: DataFrame, as_of: datetime, sources: Sequence[str] | None
) -> DataFrame:
    """Offers of the sources running at ``as_of`` with a usable discount."""
    return offers.filter(is_live(as_of) & has_valid_discount() & from_sources(sources))


def offer_header() -> list[Column]:
    """The eleven header columns of an offer's savings record, in order."""
    return [
        F.col("offer_id").cast("string").alias("savingsId"),
        F.col("offer_source").alias("savingsType"),
        timestamp_text(F.col("start_datetime")).alias("startDate"),
        timestamp_text(F.col("end_datetime")).alias("endDate"),
        F.col("time_zone").alias("timeZone"),
        F.col("discount_type").alias("discountType"),
        money(F.lit(0)).alias("basePrice"),
        money(F.col("discount_value")).alias("discountValue"),
        F.col("applicable_channel").alias("applicableChannels"),
        F.col("club_list").alias("clubs"),
        event_tag(F.col("labels")).alias("eventTag"),
    ]


def item_rows(offer_items: DataFrame, offer_ids: DataFrame) -> DataFrame:
    """Item rows with an item number, of the given offers."""
    return offer_items.filter(F.col("item_number").isNotNull()).join(
        offer_ids, "offer_id", "left_semi"
    )


def resolved_items(items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Item rows with their published product and mapping status.

    The offer's own product id wins unless NULL or ''; otherwise the
    catalogue's product.  Several active products wins over a missing one.
    """
    joined = items.join(
        lookup.select(
            F.col("item_nbr").alias("item_number"),
            F.col("prod_id").alias("catalog_prod_id"),
            "product_count",
        ),
        "item_number",
        "left",
    )
    product = F.coalesce(blank_to_null(F.col("product_id")), F.col("catalog_prod_id"))
    return joined.select(
        "offer_id",
        item_struct(
            F.col("item_number"),
            F.coalesce(product, F.lit("")),
            F.coalesce(F.col("item_type"), F.lit(DEFAULT_ITEM_TYPE)),
            mapping_status(F.col("product_count"), product),
        ).alias("item"),
    )


def dealt_by(df: DataFrame, table: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows of ``df``, taken from ``table``, dealt over tasks by ``keys``, to be
    grouped by these next.

    Audience rows are small and seldom repeat, so a file split holds tens of
    millions of them.  Grouping them where they are read would put them
    all into one task's hash table and hardly make them fewer.  Dealt first,
    with the one shuffle that grouping needs anyway, each task groups about
    ``rows_per_task`` rows, however large the table (its files know its length).
    """
    tasks = -(-table.count() // rows_per_task)
    return df.repartition(tasks, *keys) if tasks > 1 else df


def _counted_list(df: DataFrame, value: Column, rows_name: str, list_name: str) -> DataFrame:
    """Per offer: its row count, and its distinct values with their counts, sorted.

    NULL values count as rows but are left out of the list.
    """
    return (
        df.select("offer_id", value.alias("v"))
        .groupBy("offer_id", "v")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("offer_id")
        .agg(
            F.sum("n").alias(rows_name),
            F.sort_array(
                F.collect_list(F.when(F.col("v").isNotNull(), F.struct("v", "n")))
            ).alias(list_name),
        )
    )


def offer_parts(
    offers: DataFrame,
    member_offers: DataFrame,
    offer_items: DataFrame,
    club_overrides: DataFrame,
    lookup: DataFrame,
    list_members: bool = True,
) -> DataFrame:
    """One row per selected offer that has items: header and child aggregates.

    Columns: the offer's own columns, ``member_rows`` / ``member_counts``,
    ``item_rows`` / ``item_counts``, ``override_rows`` / ``override_counts``.
    Missing children give NULL counts.  Jobs that do not read the members
    themselves pass ``list_members=False``: ``member_counts`` is then NULL, and
    audience rows are only counted, not grouped by member.
    """
    ids = offers.select("offer_id")
    if list_members:
        members = _counted_list(
            member_offers.join(ids, "offer_id", "left_semi"),
            F.col("membership_id"),
            "member_rows",
            "member_counts",
        )
    else:
        members = audience_sizes(member_offers, ids).select(
            "offer_id",
            F.col("number_of_members").alias("member_rows"),
            F.lit(None).cast("array<struct<v:bigint,n:bigint>>").alias("member_counts"),
        )
    items = _counted_list(
        resolved_items(item_rows(offer_items, ids), lookup),
        F.col("item"),
        "item_rows",
        "item_counts",
    )
    overrides = _counted_list(
        club_overrides.join(ids, "offer_id", "left_semi"),
        formatted_override(
            F.col("club_number"), F.col("start_datetime"), F.col("end_datetime")
        ),
        "override_rows",
        "override_counts",
    )
    return (
        offers.join(items, "offer_id")
        .join(members, "offer_id", "left")
        .join(overrides, "offer_id", "left")
    )


def _repeat_each(counted: Column, times: Column, render=None) -> Column:
    render = render or (lambda v: v)
    return F.flatten(
        F.transform(counted, lambda x: F.array_repeat(render(x["v"]), (x["n"] * times).cast("int")))
    )


def nest_offers(
    parts: DataFrame, multiplicity: str = "product", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Savings records from :func:`offer_parts`.

    ``multiplicity="product"`` lists each member, item and override once per
    flat row, as the flat join would; ``"once"`` lists each child row once,
    the form for very large audiences.  ``keep`` names extra columns of
    ``parts`` to carry after the record's columns.
    """
    member_rows = F.coalesce(F.col("member_rows"), F.lit(0))
    override_rows = F.coalesce(F.col("override_rows"), F.lit(0))
    member_mult = F.greatest(member_rows, F.lit(1))
    override_mult = F.greatest(override_rows, F.lit(1))
    item_rows_ = F.col("item_rows")
    if multiplicity == "product":
        member_times = item_rows_ * override_mult
        item_times = member_mult * override_mult
        override_times = member_mult * item_rows_
    elif multiplicity == "once":
        member_times = item_times = override_times = F.lit(1)
    else:
        raise ValueError(f"unknown multiplicity {multiplicity!r}")
    members = F.coalesce(
        _repeat_each(F.col("member_counts"), member_times, lambda v: v.cast("string")),
        empty_strings(),
    )
    items = _repeat_each(F.col("item_counts"), item_times)
    overrides = F.when(
        override_rows == 0,
        F.array_repeat(placeholder_override(), override_times.cast("int")),
    ).otherwise(_repeat_each(F.col("override_counts"), override_times))
    return parts.select(
        *offer_header(),
        members.alias("members"),
        items.alias("items"),
        overrides.alias("clubOverrides"),
        *keep,
    )


def left_join_skew_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` written as an inner join plus the
    unmatched left rows.

    Adaptive execution splits a hot key of either side of an inner join, but
    only the left side of an outer join; here the hot audience is on the
    right.  Unmatched rows come from an anti join against the right side's
    distinct keys, which is one row per key.
    """
    matched = left.join(right, key)
    right_cols = [f for f in right.schema.fields if f.name != key]
    unmatched = left.join(right.select(key).distinct(), key, "left_anti").select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_cols]
    )
    return matched.unionByName(unmatched)


def flat_offer_rows(
    offers: DataFrame,
    member_offers: DataFrame,
    offer_items: DataFrame,
    club_overrides: DataFrame,
) -> DataFrame:
    """The seventeen-column flat join of offers to items, members and overrides.

    Offers without item numbers drop out; offers without members or
    overrides keep one row with NULLs on that side.
    """
    ids = offers.select("offer_id")
    items = item_rows(offer_items, ids).select("offer_id", "item_number", "product_id", "item_type")
    members = member_offers.join(ids, "offer_id", "left_semi").select("offer_id", "membership_id")
    overrides = club_overrides.join(ids, "offer_id", "left_semi").select(
        "offer_id",
        F.col("club_number").alias("exclusive_club_number"),
        F.col("start_datetime").alias("exclusive_club_startdate"),
        F.col("end_datetime").alias("exclusive_club_enddate"),
    )
    with_items = offers.join(items, "offer_id")
    with_members = left_join_skew_safe(with_items, members, "offer_id")
    return left_join_skew_safe(with_members, overrides, "offer_id")


def audience_sizes(member_offers: DataFrame, offers: DataFrame) -> DataFrame:
    """Member rows per offer, NULL members and repeats included."""
    return (
        member_offers.join(offers.select("offer_id"), "offer_id", "left_semi")
        .groupBy("offer_id")
        .agg(F.count(F.lit(1)).alias("number_of_members"))
    )


def club_windows(offers: DataFrame, club_overrides: DataFrame) -> DataFrame:
    """Per offer and listed club, the window in which the offer runs there.

    It comes from the club's overrides (a NULL end meaning the offer's end),
    or else from the offer's own bounds.
    """
    clubs = offers.select(
        "offer_id",
        "start_datetime",
        "end_datetime",
        F.explode(F.array_distinct("club_list")).alias("club"),
    ).filter(F.col("club").isNotNull())
    overrides = (
        club_overrides.filter(F.col("club_number").isNotNull())
        .join(offers.select("offer_id", F.col("end_datetime").alias("offer_end")), "offer_id")
        .groupBy("offer_id", F.col("club_number").alias("club"))
        .agg(
            F.min("start_datetime").alias("ov_start"),
            F.max(F.coalesce("end_datetime", "offer_end")).alias("ov_end"),
            F.lit(True).alias("has_override"),
        )
    )
    has = F.coalesce(F.col("has_override"), F.lit(False))
    return clubs.join(overrides, ["offer_id", "club"], "left").select(
        "offer_id",
        "club",
        has.alias("has_override"),
        F.when(has, F.col("ov_start")).otherwise(F.col("start_datetime")).alias("window_start"),
        F.when(has, F.col("ov_end")).otherwise(F.col("end_datetime")).alias("window_end"),
    )
