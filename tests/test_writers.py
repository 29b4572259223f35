"""Writers: daily publish, appends with counts, versioned merges, quarantines."""

import os
from collections import Counter
from datetime import date

import pytest
from support import data_dir
from pyspark.sql import functions as F
from savings_engine.sources.tables import SchemaMismatch, read_table

TABLES = data_dir("sf0.001")


def ids(df):
    return Counter(r.savingsId for r in df.select("savingsId").collect())


def test_schema_mismatch_is_rejected(spark, scratch_dir):
    bad_dir = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([("x", "ACTIVE")], "prod_id string, prod_status_cd string").write.parquet(
        os.path.join(bad_dir, "products.parquet")
    )
    spark.createDataFrame([(1, 2)], "prod_id int, prod_status_cd int").write.parquet(
        os.path.join(bad_dir, "item_products.parquet")
    )
    assert read_table(spark, bad_dir, "products").count() == 1
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad_dir, "item_products")


def test_tables_can_live_in_other_places(spark, scratch_dir):
    from savings_engine.plans.clearance import clearance_from_tables, clearance_feed
    from savings_engine.sources.tables import Tables

    elsewhere = os.path.join(scratch_dir, "pricing", "actions.parquet")
    read_table(spark, TABLES, "retail_actions").write.parquet(elsewhere)
    tables = Tables(spark, TABLES, locations={"retail_actions": elsewhere})
    moved = clearance_from_tables(tables, date(2026, 3, 15), (6279,))
    assert ids(moved) == ids(clearance_feed(spark, TABLES))
