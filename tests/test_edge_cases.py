"""Hand-built tables exercising the feed rules one case at a time.

All rows here are made up for the tests.
"""

import os
from datetime import date, datetime

import pytest

from savings_engine.plans import clearance
from savings_engine.schemas import RAW_SCHEMAS

AS_OF = datetime(2026, 3, 15, 12, 0, 0)
DAY = date(2026, 3, 15)
OPEN = date(2049, 12, 31)


def write_tables(spark, folder, **tables):
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def offer(offer_id, source="BROADREACH", start=datetime(2026, 1, 1), end=datetime(2026, 6, 1),
          dtype="AMOUNT_OFF", value=5.0, labels=None, clubs=(6279,)):
    return (offer_id, source, start, end, "CST", dtype, value, ["CLUB"], list(clubs), labels)


@pytest.fixture()
def pricing_tables(spark, scratch_dir):
    from decimal import Decimal as D

    ra = [
        (55, 6279, "BP", D("10.00"), date(2020, 1, 1), OPEN),
        (55, 6279, "MD", D("7.50"), date(2026, 3, 1), date(2026, 4, 1)),
        (56, 6279, "BP", D("10.00"), date(2020, 1, 1), OPEN),
        (56, 6279, "MD", D("10.00"), date(2026, 3, 1), date(2026, 4, 1)),   # not below base
        (57, 6279, "BP", D("10.00"), date(2020, 1, 1), OPEN),
        (57, 4001, "MD", D("5.00"), date(2026, 3, 1), date(2026, 4, 1)),    # other club
        (58, 6279, "MD", D("5.00"), date(2026, 3, 1), date(2026, 4, 1)),    # no base price
        (59, 6279, "BP", D("10.00"), date(2020, 1, 1), date(2021, 1, 1)),   # expired base
        (59, 6279, "MD", D("9.00"), date(2026, 3, 15), date(2026, 3, 15)),  # bounds equal the day
        (60, 6279, "BP", D("20.00"), date(2020, 1, 1), OPEN),
        (60, 6279, "MD", D("15.00"), date(2026, 3, 1), date(2026, 4, 1)),
        (60, 6279, "MD", D("12.00"), date(2026, 3, 10), date(2026, 3, 20)),
        (61, 6279, "BP", D("10.00"), date(2020, 1, 1), OPEN),
        (61, 6279, "MD", D("5.00"), None, date(2026, 4, 1)),                # NULL bound
        (62, 6279, "BP ", D("10.00"), date(2020, 1, 1), OPEN),              # type with a space
        (62, 6279, "md", D("5.00"), date(2026, 3, 1), date(2026, 4, 1)),
    ]
    ip = [(55, "b"), (55, "a"), (59, "a"), (59, "a"), (60, "z")]
    products = [("a", "ACTIVE"), ("b", "ACTIVE"), ("z", "INACTIVE")]
    return write_tables(spark, scratch_dir, retail_actions=ra, item_products=ip, products=products)


def test_clearance_pairs(spark, pricing_tables):
    rows = clearance.clearance_feed(spark, pricing_tables).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.savingsId, []).append(r)
    assert set(by_id) == {"627955", "627959", "627960"}
    (r55,) = by_id["627955"]
    assert float(r55.basePrice) == 10 and float(r55.discountValue) == 2.5
    assert r55.items[0].productId == "a" and r55.items[0].productItemMappingStatus == "1-to-multiple"
    assert r55.startDate == "2026-03-01" and r55.clubs == [6279]
    assert [o.asDict() for o in r55.clubOverrides] == [
        {"clubNumber": 0, "clubStartDate": "", "clubEndDate": ""}
    ]
    (r59,) = by_id["627959"]
    assert r59.items[0].productId == "a" and r59.items[0].productItemMappingStatus == "normal"
    assert len(by_id["627960"]) == 2
    assert {r.items[0].productItemMappingStatus for r in by_id["627960"]} == {"missing"}
    assert {r.items[0].productId for r in by_id["627960"]} == {""}


def test_matched_rows_expand_and_drop(spark, pricing_tables):
    rows = clearance.clearance_feed_matched(spark, pricing_tables).collect()
    assert sorted((r.savingsId, r.productId, r.ProductCount) for r in rows) == [
        ("627955", "a", 2), ("627955", "b", 2), ("627959", "a", 1)
    ]
    assert {r.basePrice for r in rows} == {"10.00"}


@pytest.fixture()
def offer_tables(spark, scratch_dir):
    offers = [
        offer(1, labels=["ISB", "event"]),
        offer(2, labels=["ISB"], start=AS_OF),            # starts exactly at the run instant
        offer(3, labels=["Event"], end=None),             # NULL end
        offer(4, value=float("nan")),
        offer(5, value=0.0),
        offer(6, value=-1.0),
        offer(7, value=None),
        offer(8, dtype="BOGO"),
        offer(9),                                          # no items
        offer(10),                                         # only NULL item numbers
        offer(11, source="Tetris"),                        # personalized with audience
        offer(12, source="TIO"),                           # personalized without audience
        offer(13, source="TIO "),                          # source with a space
        offer(14, labels=None),                            # two items, nothing else
    ]
    items = [
        (1, 100, None, None), (1, 101, "x", ""), (1, 102, "", "FreeItem"),
        (2, 100, "x", "DiscountedItem"), (3, 100, None, None), (4, 100, None, None),
        (5, 100, None, None), (6, 100, None, None), (7, 100, None, None), (8, 100, None, None),
        (10, None, "x", None), (11, 100, None, None), (12, 100, None, None), (13, 100, None, None),
        (14, 103, None, None), (14, 104, None, None),
    ]
    members = [(1, 10000000001), (1, 10000000002), (11, 10000000009), (11, None), (13, 10000000003)]
    overrides = [
        (1, 4001, datetime(2020, 1, 1, 17, 5), datetime(2020, 2, 1, 0, 30)),
        (1, None, datetime(2020, 1, 1, 9, 0), None),
    ]
    ip = [(100, "a"), (101, "a"), (101, "b"), (102, "a")]
    products = [("a", "ACTIVE"), ("b", "ACTIVE")]
    return write_tables(
        spark, scratch_dir, offers=offers, offer_items=items, member_offers=members,
        club_overrides=overrides, item_products=ip, products=products,
    )

