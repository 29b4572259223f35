"""Snapshots of warehouse tables, from files, queries and a connector."""

import os
import sys
from collections import Counter
from datetime import date

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader
from support import data_dir

from savings_engine.plans import clearance, snapshots
from savings_engine.sources.tables import SchemaMismatch

# Spark's workers cannot import this file, so its connector is sent whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PriceStore(DataSource):
    """A made-up connector: a table, or a query for the rows of one item."""

    @classmethod
    def name(cls):
        return "price_store"

    def schema(self):
        return {
            "prices": "itemnbr long, clubnbr long, retailtype string, retailamount decimal(18,2), effectivedate date, expirationdate date",
            "items": "item_nbr long, prod_id string",
        }.get(self.options.get("dbtable"), "prod_id string, prod_status_cd string")

    def reader(self, schema):
        return PriceReader(self.options)


class PriceReader(DataSourceReader):
    def __init__(self, options):
        self.options = options

    def read(self, partition):
        if "query" in self.options:
            yield self.options["query"], self.options["region"]
        elif self.options["dbtable"] == "items":
            yield from [(1, "a"), (1, "a"), (None, None), (None, None)]


def rows(frame):
    return Counter(map(str, frame.collect()))


def test_snapshot_serves_the_feeds(spark, scratch_dir):
    tables, prefix = data_dir("odd"), os.path.join(scratch_dir, "day-")
    for day in (date(2026, 3, 14), date(2026, 3, 15), date(2026, 3, 15)):
        found = snapshots.warehouse_snapshot_load(spark, tables, day, prefix)
    for row in found.collect():
        source = spark.read.parquet(f"{tables}/{row.table_name}.parquet")
        assert row.source_rows == row.stored_rows == source.count()
        assert row.distinct_rows == source.distinct().count()
    assert sorted(os.listdir(scratch_dir)) == ["day-2026-03-14", "day-2026-03-15"]
    stored = clearance.clearance_feed(spark, f"{prefix}2026-03-15")
    assert rows(stored) == rows(clearance.clearance_feed(spark, tables))


def test_connector_gets_names_and_queries(spark, scratch_dir):
    spark.dataSource.register(PriceStore)
    relations = {"retail_actions": "prices", "item_products": "items", "products": "SELECT * FROM products"}
    found = snapshots.warehouse_snapshot_load(
        spark, "", output_prefix=f"{scratch_dir}/", source_format="price_store", source_options={"region": "west"}, relations=relations
    )
    assert sorted(map(tuple, found.collect())) == [("item_products", 4, 4, 2), ("products", 1, 1, 1), ("retail_actions", 0, 0, 0)]
    stored = spark.read.parquet(f"{scratch_dir}/2026-03-15/products.parquet")
    assert stored.first() == ("SELECT * FROM products", "west")


def test_query_over_files_and_wrong_columns(spark, scratch_dir):
    tables = data_dir("sf0.001")
    relations = {name: f"{tables}/{name}.parquet" for name in snapshots.SNAPSHOT_TABLES}
    relations["products"] = f"SELECT prod_id, upper(prod_status_cd) AS prod_status_cd FROM parquet.`{relations['products']}`"
    prefix = f"{scratch_dir}/"
    assert snapshots.warehouse_snapshot_load(spark, "", output_prefix=prefix, relations=relations).count() == 3
    relations["products"] = f"SELECT prod_id FROM parquet.`{tables}/products.parquet`"
    with pytest.raises(SchemaMismatch):
        snapshots.warehouse_snapshot_load(spark, "", date(2026, 3, 16), prefix, relations=relations)
    assert os.listdir(scratch_dir) == ["2026-03-15"]
