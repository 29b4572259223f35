"""Price history and offers at once, against going through every day or instant."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from support import data_dir

from savings_engine.operators.clubs import clubs_of, holds_club, pack_clubs
from savings_engine.operators.pricing import offer_price
from savings_engine.plans import prices
from savings_engine.plans.reports import current_base_price
from savings_engine.schemas import RAW_SCHEMAS

FIRST = date(2026, 1, 1)


def day_by_day(rows, days=80):
    """Price history by looking at every day; runs that reach the last day have no end."""
    keys, found = defaultdict(list), []
    for item, club, kind, amount, start, end in rows:
        if None not in (club, amount, start) and (kind == "BP" or (kind == "MD" and end)):
            keys[item, club].append((kind, amount, start, end or date.max))
    for key, actions in keys.items():
        run = None
        for day in (FIRST + timedelta(days=i) for i in range(days)):
            live = [a for a in actions if a[2] <= day <= a[3]]
            base = max(((start, amount) for kind, amount, start, _ in live if kind == "BP"), default=(None, None))[1]
            state = (base, sorted({a[1] for a in live if a[0] == "MD"})) if live else None
            if run and (run[1] != state):
                found.append((*key, run[0], day - timedelta(days=1), *run[1]))
                run = None
            if state and not run:
                run = (day, state)
        if run:
            found.append((*key, run[0], None, *run[1]))
    return sorted(found, key=str)


def test_price_history_day_by_day(spark):
    """Made-up prices: many overlaps at one club, gaps, repeats, and rows that never count."""
    rng = random.Random(3)
    rows = []
    for i in range(260):
        start = FIRST + timedelta(days=rng.randrange(50))
        end = start + timedelta(days=rng.randrange(-2, 12)) if rng.random() < 0.8 else None
        kind = rng.choice(["BP", "BP", "MD", "MD", "md", "TPR"])
        club = 1 if i % 3 else rng.choice([2, 3, 4, None])
        rows.append((7, club, kind, Decimal(rng.randrange(1, 6)), start, end))
    rows += rows[:40] + [(8, 1, "BP", None, FIRST, None), (8, 1, "BP", Decimal(1), None, None)]
    found = prices.price_history(spark.createDataFrame(rows, RAW_SCHEMAS["retail_actions"])).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == day_by_day(rows)
    for r in found:
        saved = r.base_price - r.markdown_prices[0] if r.base_price and r.markdown_prices else 0
        assert r.saving == (saved if saved > 0 else None)


def tasks_of(frame):
    """How many tasks hold rows of the result."""
    return frame.select(prices.F.spark_partition_id()).distinct().count()


def test_price_history_is_spread_by_its_rows(spark, monkeypatch):
    monkeypatch.setattr(prices, "ACTIONS_PER_TASK", 50, raising=False)
    rows = [(i, 1, "BP", Decimal(1 + i % 3), FIRST, None) for i in range(400)]
    history = prices.price_history(spark.createDataFrame(rows, RAW_SCHEMAS["retail_actions"]))
    assert history.count() == 400 and tasks_of(history) == 8


def test_stacked_offers_are_spread_by_their_windows(spark, monkeypatch, tmp_path):
    """Two made-up offers with 40 items at 64 clubs: few rows until clubs are told apart."""
    monkeypatch.setattr(prices, "WINDOWS_PER_TASK", 1000, raising=False)
    start, end = datetime(2026, 3, 1), datetime(2026, 3, 9)
    given = {"offer_source": "BROADREACH", "start_datetime": start, "end_datetime": end, "discount_type": "AMOUNT_OFF"}
    offers = [given | {"offer_id": i, "discount_value": 1.0, "club_list": list(range(64))} for i in (1, 2)]
    items = [{"offer_id": i, "item_number": n} for i in (1, 2) for n in range(40)]
    for name, rows in (("offers", offers), ("offer_items", items), ("club_overrides", [])):
        schema = RAW_SCHEMAS[name]
        rows = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = prices.offer_stacking_peaks(spark, str(tmp_path))
    assert found.filter("offers_total = 2 AND peak_offers = 2").count() == found.count() == 40 * 64
    assert tasks_of(found) > 3


def test_price_history_agrees_with_the_daily_price(spark):
    history = prices.offer_price_history(spark, data_dir("odd")).checkpoint()
    for day in (date(2025, 11, 3), date(2026, 3, 15), date(2026, 6, 1)):
        on_day = history.filter(f"valid_from <= '{day}' AND coalesce(valid_to >= '{day}', true) AND base_price IS NOT NULL")
        daily = current_base_price(spark, data_dir("odd"), day=day).filter("clubnbr IS NOT NULL")
        columns = ["itemnbr", "clubnbr", "base_price"]
        assert on_day.select(columns).exceptAll(daily.select(columns)).count() == 0
        assert on_day.count() == daily.count()


def test_touching_windows_overlap(spark):
    noon = datetime(2026, 3, 1, 12)
    hours = [(0, 2), (2, 3), (2, 2), (5, 6), (5, 9), (6, 7)]
    windows = [("a", noon + timedelta(hours=a), noon + timedelta(hours=b)) for a, b in hours] + [("b", noon, noon)]
    frame = spark.createDataFrame(windows, "item string, start timestamp_ntz, end timestamp_ntz")
    found = sorted(map(tuple, prices.most_at_once(frame, ["item"], "start", "end").collect()))
    assert found == [("a", 6, 3, noon + timedelta(hours=2)), ("b", 1, 1, noon)]


def test_offer_price_rounds_and_stops_at_zero(spark):
    cases = [
        ("10.00", "PERCENT_OFF", 33.35, "6.67"),
        ("0.05", "PERCENT_OFF", 50.0, "0.03"),
        ("10.00", "PERCENT_OFF", 250.0, "0.00"),
        ("10.00", "AMOUNT_OFF", 0.005, "10.00"),
        ("10.00", "DOLLAR_OFF_EACH", 3.0000000004, "7.00"),
        ("9999999999999999.99", "AMOUNT_OFF", 1e300, "0.00"),
    ]
    rows = [(Decimal(base), kind, value, Decimal(price)) for base, kind, value, price in cases]
    frame = spark.createDataFrame(rows, "base decimal(18,2), kind string, value double, price decimal(18,2)")
    found = frame.select(offer_price(frame.base, frame.kind, frame.value).alias("found"), "price").collect()
    assert all(r.found == r.price for r in found)


def test_club_fields_hold_their_clubs(spark):
    clubs = [(1, c) for c in (0, 1, 63, 64, 127, 4107, 6279)] + [(2, 63)]
    packed = pack_clubs(spark.createDataFrame(clubs, "offer int, club int"), ["offer"]).checkpoint()
    back = packed.selectExpr("offer", "field", "clubs").select("offer", prices.F.explode(clubs_of(packed.field, packed.clubs)))
    assert sorted(map(tuple, back.collect())) == sorted(clubs)
    assert packed.filter("field = 0 AND offer = 2").select(holds_club(packed.clubs, prices.F.lit(63))).first()[0]
