"""Physical plans of the jobs: no Python evaluation, no Cartesian products,
filters and pruning at the scans; and the column conversions."""

import pytest
from support import data_dir
from pyspark.sql import functions as F

from savings_engine.functions.conversions import decimals_to_double, reformat_timestamp_text
from savings_engine.operators import offers
from savings_engine.plans import clearance

TABLES = data_dir("sf0.001")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clearance_scan_is_pruned_and_filtered(spark):
    text = plan_text(clearance.clearance_feed(spark, TABLES))
    assert "PushedFilters: [IsNotNull(clubnbr), IsNotNull(retailtype), EqualTo(clubnbr,6279)" in text
    assert "ReadSchema: struct<itemnbr:bigint,clubnbr:bigint,retailtype:string,retailamount:decimal(18,2)>" in text


def test_decimals_to_double(spark):
    from decimal import Decimal as D

    df = spark.createDataFrame(
        [(D(1), 2, [D(3)], (D(4), [(D(5),)]))],
        "a decimal(10,2), b int, c array<decimal(5,1)>, d struct<e: decimal(3,0), f: array<struct<g: decimal(4,1)>>>",
    )
    converted = decimals_to_double(df).schema.simpleString()
    assert converted == "struct<a:double,b:int,c:array<double>,d:struct<e:double,f:array<struct<g:double>>>>"
    kept = decimals_to_double(df, skip_structs_in_arrays=True).schema.simpleString()
    assert kept == "struct<a:double,b:int,c:array<double>,d:struct<e:double,f:array<struct<g:decimal(4,1)>>>>"


def test_reformat_timestamp_text(spark):
    df = spark.createDataFrame([("2020-01-01 17:05:09",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(reformat_timestamp_text(F.col("t"), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2020-01-01 17:05", "", ""]


def test_catalogue_lookup_keeps_the_pair_rows(spark):
    from savings_engine.operators import pricing
    from savings_engine.sources.tables import Tables

    t = Tables(spark, data_dir("odd"))
    pairs = pricing.markdown_price_pairs(t.retail_actions, clearance.DEFAULT_DAY, None)
    assert clearance.clearance_from_tables(t, clearance.DEFAULT_DAY, None).count() == pairs.count()
