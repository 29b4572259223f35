"""Streams fed in shuffled pieces, stopped and resumed, end equal to the batch jobs."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from support import data_dir
from pyspark.sql import functions as F

from savings_engine.plans import clearance
from savings_engine.streaming import jobs, runner

TABLES = data_dir("odd")


def split_table(name, target, pieces=6, seed=3):
    """Write the table's rows, shuffled, as ``pieces`` files; return their paths."""
    table = pq.read_table(os.path.join(TABLES, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = table.take(order)
    size = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(target, f"part-{i:02d}.parquet")
        pq.write_table(shuffled.slice(i * size, size), path)
        paths.append(path)
    return paths


def stage(paths, inbox, first):
    os.makedirs(inbox, exist_ok=True)
    for path in paths[:first] if first else paths:
        dest = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(dest):
            os.link(path, dest)


def rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_clearance_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    pieces = split_table("retail_actions", scratch_dir)
    inbox = os.path.join(scratch_dir, "inbox")
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    stage(pieces, inbox, 3)
    jobs.start_clearance_stream(spark, inbox, TABLES, sink, ckpt, files_per_batch=1).awaitTermination()
    partial = spark.read.parquet(sink).count()
    stage(pieces, inbox, None)
    jobs.start_clearance_stream(spark, inbox, TABLES, sink, ckpt, files_per_batch=2).awaitTermination()
    final = spark.read.parquet(sink)
    expected = clearance.clearance_feed_all_clubs(spark, TABLES)
    key = [F.to_json(F.struct(*expected.columns)).alias("k")]
    assert partial <= final.count()
    assert rows(final, key) == rows(expected, key)


@pytest.mark.parametrize("table", ["offers", "retail_actions"])
def test_window_streams_count_late_rows(spark, scratch_dir, table):
    pieces = split_table(table, scratch_dir, pieces=5, seed=11)
    inbox = os.path.join(scratch_dir, "inbox")
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    stage(pieces, inbox, None)
    if table == "offers":
        updates = jobs.offer_start_updates(spark, inbox, files_per_batch=1)
        keys, schema = ["window_start", "offer_source"], jobs.START_WINDOWS
        expected = jobs.offer_start_windows_stream(spark, TABLES)
    else:
        updates = jobs.markdown_day_updates(spark, inbox, files_per_batch=1)
        keys, schema = ["effectivedate", "clubnbr"], jobs.MARKDOWN_DAYS
        expected = jobs.markdown_window_stream(spark, TABLES)
    runner.start_updates(updates, sink, ckpt).awaitTermination()
    final = runner.read_latest(spark, sink, keys, schema)
    assert rows(final, final.columns) == rows(expected, expected.columns)


def test_audience_rows_are_counted_before_they_meet_offers(spark):
    updates = jobs.audience_count_updates(spark, TABLES, TABLES, jobs.DEFAULT_AS_OF, "member_offers.parquet")
    plan = updates._jdf.queryExecution().analyzed().toString()
    assert 0 <= plan.index("Join") < plan.index("Aggregate")
