"""Column expressions of the savings record.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from savings_engine.schemas import INT_ARRAY, MONEY, STRING_ARRAY

# Status of an item's catalogue mapping.
MULTI_MAPPED = "1-to-multiple"
MISSING = "missing"
NORMAL = "normal"

# Item type given to items that carry none.
DEFAULT_ITEM_TYPE = "DiscountedItem"

# Layout of override bounds in the nested feeds: 12-hour clock, no AM/PM.
OVERRIDE_TIME_PATTERN = "yyyy-MM-dd hh:mm"
# Layout of override bounds in the flat export: 24-hour clock.
FLAT_OVERRIDE_TIME_PATTERN = "yyyy-MM-dd HH:mm"
# Layout of offer bounds.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def empty_strings() -> Column:
    return F.array().cast(STRING_ARRAY)


def money(c: Column, safe: bool = False) -> Column:
    """Money as ``decimal(38,9)``; subtract before casting to keep the scale.

    A value too large for the type raises under ANSI mode; with ``safe`` it
    becomes NULL instead.  (Spark casts an infinite double to NULL either way.)
    """
    return c.try_cast(MONEY) if safe else c.cast(MONEY)


def club_item_id(club: Column, item: Column) -> Column:
    """Clearance savings id: the club number then the item number, no separator."""
    return F.concat(club.cast("string"), item.cast("string"))


def event_tag(labels: Column) -> Column:
    """2 when the labels hold ``event``, else 1 when they hold ``ISB``, else 0."""
    return (
        F.when(F.array_contains(labels, "event"), F.lit(2))
        .when(F.array_contains(labels, "ISB"), F.lit(1))
        .otherwise(F.lit(0))
    )


def mapping_status(product_count: Column, product_id: Column) -> Column:
    """Several active products wins over a missing product."""
    return (
        F.when(product_count > 1, F.lit(MULTI_MAPPED))
        .when(product_id.isNull(), F.lit(MISSING))
        .otherwise(F.lit(NORMAL))
    )


def blank_to_null(c: Column) -> Column:
    """Only the empty string becomes NULL; no trimming."""
    return F.nullif(c, F.lit(""))


def fill_blank_or_null(c: Column, default: str) -> Column:
    return F.coalesce(blank_to_null(c), F.lit(default))


def timestamp_text(ts: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Render a zone-less timestamp in one of the feed layouts.

    The text is cut from the timestamp's own string form, so the session
    time zone never shifts it (``date_format`` would pass through it).
    """
    text = ts.cast("timestamp_ntz").cast("string")
    if pattern == TIMESTAMP_PATTERN:
        return F.substring(text, 1, 19)
    if pattern == FLAT_OVERRIDE_TIME_PATTERN:
        return F.substring(text, 1, 16)
    if pattern == OVERRIDE_TIME_PATTERN:
        hour12 = (F.hour(ts) + 11) % 12 + 1
        return F.concat(
            F.substring(text, 1, 11), F.lpad(hour12.cast("string"), 2, "0"), F.substring(text, 14, 3)
        )
    raise ValueError(f"unsupported timestamp layout {pattern!r}")


def date_text(d: Column) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return d.cast("date").cast("string")


def timestamp_literal(ts) -> Column:
    """A zone-less timestamp literal, built from text so no time zone applies."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def item_struct(item_id: Column, product_id: Column, item_type: Column, status: Column) -> Column:
    return F.struct(
        item_id.cast("bigint").alias("itemId"),
        product_id.alias("productId"),
        item_type.alias("itemType"),
        status.alias("productItemMappingStatus"),
    )


def override_struct(club: Column, start_text: Column, end_text: Column) -> Column:
    return F.struct(
        club.cast("int").alias("clubNumber"),
        start_text.alias("clubStartDate"),
        end_text.alias("clubEndDate"),
    )


def formatted_override(
    club: Column, start: Column, end: Column, pattern: str = OVERRIDE_TIME_PATTERN
) -> Column:
    """An override struct: club or 0, bounds formatted or ''."""
    return override_struct(
        F.coalesce(club.cast("int"), F.lit(0)),
        F.coalesce(timestamp_text(start, pattern), F.lit("")),
        F.coalesce(timestamp_text(end, pattern), F.lit("")),
    )


def placeholder_override() -> Column:
    """The override struct of a record that has none: ``{0, '', ''}``."""
    return override_struct(F.lit(0), F.lit(""), F.lit(""))


def single_club(club: Column) -> Column:
    return F.array(club).cast(INT_ARRAY)
