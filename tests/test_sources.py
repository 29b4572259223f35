"""Stage dumps, warehouse SQL and the pushed-down offer extract."""

import json
import os

import pytest
from support import data_dir

from savings_engine.plans import stage_dumps
from savings_engine.sources import database
from savings_engine.sources.tables import SchemaMismatch, Tables, check_every_file

TABLES = data_dir("odd")


def test_stage_dumps_hold_every_row(spark, scratch_dir):
    out = os.path.join(scratch_dir, "stages")
    paths = stage_dumps.write_stage_dumps(spark, TABLES, out)
    frames = stage_dumps.feed_stages(Tables(spark, TABLES), stage_dumps.DEFAULT_AS_OF, (6279,))
    assert set(paths) == set(frames)
    for stage, path in paths.items():
        lines = [
            line
            for name in sorted(os.listdir(path))
            if name.startswith("part-")
            for line in open(os.path.join(path, name))
        ]
        assert len(lines) == frames[stage].count(), stage
        if lines:
            assert isinstance(json.loads(lines[0]), dict)


def test_one_drifted_part_file_is_named(spark, scratch_dir):
    path = os.path.join(scratch_dir, "products.parquet")
    rows = spark.createDataFrame([("p1", "ACTIVE")] * 40, "prod_id string, prod_status_cd string")
    rows.repartition(6).write.parquet(path)
    check_every_file(spark, path, "products")
    before = set(os.listdir(path))
    rows.select("prod_id").coalesce(1).write.mode("append").parquet(path)
    (drifted,) = (f for f in set(os.listdir(path)) - before if f.startswith("part-"))
    with pytest.raises(SchemaMismatch, match=drifted):
        check_every_file(spark, path, "products")


def test_warehouse_query_with_parameters(spark):
    t = Tables(spark, TABLES)
    database.register_tables(spark, {"offers": t.offers})
    got = database.run_warehouse_query(
        spark, "SELECT count(*) AS n FROM offers WHERE offer_source = :source", {"source": "TIO"}
    ).first().n
    assert got == t.offers.filter("offer_source = 'TIO'").count()
