"""Streams over tables stored as folders, daily republishing and long item chains."""

import json
import os
import random
from datetime import date

from savings_engine.operators import graph
from savings_engine.plans import analytics
from savings_engine.streaming import jobs as streams
from support import data_dir


def as_folders(spark, name, scratch, tables):
    """The same tables, each stored as a folder of several part files."""
    for table in tables:
        spark.read.parquet(f"{data_dir(name)}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def test_streams_read_all_part_files(spark, scratch_dir):
    tables = ["offers", "member_offers", "retail_actions", "item_products", "products"]
    folders = as_folders(spark, "sf0.001", scratch_dir, tables)
    for job in (
        streams.clearance_stream,
        streams.audience_count_stream,
        streams.offer_start_windows_stream,
        streams.markdown_window_stream,
    ):
        one_file = sorted(map(str, job(spark, data_dir("sf0.001")).collect()))
        assert one_file and sorted(map(str, job(spark, folders).collect())) == one_file


def test_long_chains_settle(spark):
    numbers = list(range(2000))
    random.Random(4).shuffle(numbers)
    for order in (range(2000, 0, -1), numbers):
        order = list(order)
        links = [(i, f"p{k}") for k in range(len(order) - 1) for i in order[k : k + 2]]
        found = graph.connected_items(spark.createDataFrame(links, "item long, product string")).collect()
        assert len(found) == 2000 and {r.component for r in found} == {min(order)}


def test_zero_base_price_has_no_depth(spark, monkeypatch):
    rows = [([1], 5.0, 0.0), ([1], 1.0, 2.0), ([2], 3.0, 0.0)]
    records = spark.createDataFrame(rows, "clubs array<int>, discountValue double, basePrice double")
    monkeypatch.setattr(analytics, "clearance_from_tables", lambda *_: records)
    found = {r.club: r.p50 for r in analytics.approx_discount_quantiles(spark, "").collect()}
    assert found == {1: 0.5, 2: None}
