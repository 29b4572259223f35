"""Column functions on small made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from savings_engine.functions import savings as fs
from savings_engine.session import checkpoint_root, fresh_folder


def test_timestamp_layouts_at_the_edges_of_the_clock(spark):
    df = spark.createDataFrame(
        [(datetime(2020, 1, 1, 0, 30),), (datetime(2020, 1, 1, 12, 0),), (datetime(2020, 1, 1, 23, 59, 59, 500000),), (None,)],
        "t timestamp_ntz",
    )
    rows = df.select(
        fs.timestamp_text(F.col("t")).alias("full"),
        fs.timestamp_text(F.col("t"), fs.OVERRIDE_TIME_PATTERN).alias("twelve"),
        fs.timestamp_text(F.col("t"), fs.FLAT_OVERRIDE_TIME_PATTERN).alias("minute"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("2020-01-01 00:30:00", "2020-01-01 12:30", "2020-01-01 00:30"),
        ("2020-01-01 12:00:00", "2020-01-01 12:00", "2020-01-01 12:00"),
        ("2020-01-01 23:59:59", "2020-01-01 11:59", "2020-01-01 23:59"),
        (None, None, None),
    ]


def test_event_tag_and_mapping_status(spark):
    df = spark.createDataFrame(
        [(["ISB", "event"], 2, "p"), (["ISB"], 1, None), (["Event", None], None, None), (None, 1, "q")],
        "labels array<string>, n bigint, p string",
    )
    rows = df.select(
        fs.event_tag(F.col("labels")).alias("tag"),
        fs.mapping_status(F.col("n"), F.col("p")).alias("status"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (2, "1-to-multiple"), (1, "missing"), (0, "missing"), (0, "normal")
    ]


def test_blank_handling(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("x",)], "v string")
    rows = df.select(
        fs.blank_to_null(F.col("v")).alias("a"), fs.fill_blank_or_null(F.col("v"), "d").alias("b")
    ).collect()
    assert [tuple(r) for r in rows] == [(None, "d"), (" ", " "), (None, "d"), ("x", "x")]


def test_fresh_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_timestamp_layouts_match_python_on_random_instants(spark):
    import random

    rng = random.Random(11)
    instants = [
        datetime(rng.randrange(1990, 2040), rng.randrange(1, 13), rng.randrange(1, 29),
                 rng.randrange(24), rng.randrange(60), rng.randrange(60), rng.choice([0, rng.randrange(10**6)]))
        for _ in range(300)
    ]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp_ntz")
    got = df.select(
        F.col("t"),
        fs.timestamp_text(F.col("t")).alias("a"),
        fs.timestamp_text(F.col("t"), fs.OVERRIDE_TIME_PATTERN).alias("b"),
        fs.timestamp_text(F.col("t"), fs.FLAT_OVERRIDE_TIME_PATTERN).alias("c"),
    ).collect()
    for r in got:
        t = r.t
        assert r.a == t.strftime("%Y-%m-%d %H:%M:%S")
        assert r.b == t.strftime("%Y-%m-%d %I:%M")
        assert r.c == t.strftime("%Y-%m-%d %H:%M")


def test_money_casts_raise_or_null_on_request(spark):
    import pytest as _pytest

    df = spark.createDataFrame([(1.5,), (1e40,)], "v double")
    assert [r[0] for r in df.select(fs.money(F.col("v"), safe=True)).collect()][1] is None
    with _pytest.raises(Exception):
        df.select(fs.money(F.col("v"))).collect()
