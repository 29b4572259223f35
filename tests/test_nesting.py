"""Nested offer records against a brute-force flat join in plain Python."""

import random
from collections import Counter
from datetime import datetime

from savings_engine.operators import catalog
from savings_engine.operators import offers as ops
from savings_engine.schemas import RAW_SCHEMAS

START, END = datetime(2026, 1, 1), datetime(2026, 6, 1)


def made_up_tables(seed):
    # Made-up offers with random children: repeats, NULL members, no overrides.
    rng = random.Random(seed)
    offers, members, items, overrides = [], [], [], []
    for offer_id in range(1, 13):
        offers.append((offer_id, "BROADREACH", START, END, "CST", "AMOUNT_OFF", 1.0, ["ALL"], [1], None))
        for _ in range(rng.randrange(0, 4)):
            members.append((offer_id, rng.choice([None, 101, 102, 103])))
        for _ in range(rng.randrange(1, 4)):
            items.append((offer_id, rng.choice([7, 8, 9]), rng.choice([None, "", "own"]), rng.choice([None, "T"])))
        for _ in range(rng.randrange(0, 3)):
            overrides.append((offer_id, rng.choice([None, 5]), datetime(2026, 2, 1, rng.randrange(24), 0), None))
    return offers, members, items, overrides


def brute_force(offers, members, items, overrides, products_of):
    records = {}
    for o in offers:
        oid = o[0]
        ms = [m for m in members if m[0] == oid] or [(oid, None)]
        its = [i for i in items if i[0] == oid and i[1] is not None]
        ovs = [c for c in overrides if c[0] == oid] or [(oid, None, None, None)]
        if not its:
            continue
        rec_members, rec_items, rec_overrides = [], [], []
        for m in ms:
            for i in its:
                for c in ovs:
                    if m[1] is not None:
                        rec_members.append(m[1])
                    mapped = sorted(products_of.get(i[1], []))
                    product = i[2] if i[2] not in (None, "") else (mapped[0] if mapped else None)
                    status = "1-to-multiple" if len(mapped) > 1 else ("missing" if product is None else "normal")
                    rec_items.append((i[1], product or "", i[3] or "DiscountedItem", status))
                    if c[1] is None and c[2] is None:
                        rec_overrides.append((0, "", ""))
                    else:
                        h = c[2].hour % 12 or 12
                        rec_overrides.append((c[1] or 0, c[2].strftime("%Y-%m-%d ") + f"{h:02d}:00", ""))
        records[str(oid)] = (
            [str(m) for m in sorted(rec_members)],
            sorted(rec_items),
            sorted(rec_overrides),
        )
    return records


def test_nested_lists_equal_the_flat_join(spark):
    products = [("a", "ACTIVE"), ("b", "ACTIVE"), ("c", "INACTIVE")]
    mapping = [(7, "a"), (7, "b"), (8, "c"), (8, "a"), (8, "a")]
    products_of = {7: {"a", "b"}, 8: {"a"}}
    lookup = catalog.item_product_lookup(
        catalog.active_item_products(
            spark.createDataFrame(mapping, RAW_SCHEMAS["item_products"]),
            spark.createDataFrame(products, RAW_SCHEMAS["products"]),
        )
    )
    for seed in range(4):
        offers, members, items, overrides = made_up_tables(seed)
        frames = [
            spark.createDataFrame(rows, RAW_SCHEMAS[name])
            for rows, name in (
                (offers, "offers"), (members, "member_offers"),
                (items, "offer_items"), (overrides, "club_overrides"),
            )
        ]
        parts = ops.offer_parts(*frames, lookup)
        got = {
            r.savingsId: (
                r.members,
                [tuple(i) for i in r.items],
                [tuple(c) for c in r.clubOverrides],
            )
            for r in ops.nest_offers(parts).collect()
        }
        want = brute_force(offers, members, items, overrides, products_of)
        assert got == want, seed
        once = {r.savingsId: (len(r.members), len(r.items)) for r in ops.nest_offers(parts, "once").collect()}
        for oid, (n_members, n_items) in once.items():
            o = int(oid)
            assert n_members == sum(1 for m in members if m[0] == o and m[1] is not None)
            assert n_items == sum(1 for i in items if i[0] == o and i[1] is not None)
        assert Counter(got) == Counter(want)
