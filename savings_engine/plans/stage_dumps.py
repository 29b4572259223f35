"""Inspection dumps: every intermediate stage of the feeds as JSON Lines.

Each stage is written by its own parallel job to ``<output_dir>/<stage>``,
one JSON object per line, so a stage can be read back with
``spark.read.json`` or any line-oriented tool.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savings_engine.config import BROAD_SOURCES, DEFAULT_AS_OF, DEFAULT_CLUBS
from savings_engine.operators import catalog, pricing
from savings_engine.operators import offers as ops
from savings_engine.plans.clearance import clearance_records
from savings_engine.session import checkpoint_root, fresh_folder
from savings_engine.sources.sinks import write_json_lines
from savings_engine.sources.tables import Tables


def feed_stages(
    tables: Tables, as_of: datetime, clubs: Sequence[int] | None, materialize: bool = False
) -> dict[str, DataFrame]:
    """The intermediate frames of the broad offer feed and the clearance feed.

    With ``materialize`` the frames that later stages build on (lookup,
    offer aggregates, price pairs) are checkpointed, so writing every stage
    computes each of them once.
    """

    def shared(frame: DataFrame) -> DataFrame:
        return frame.checkpoint() if materialize else frame

    if materialize:
        checkpoint_root(tables.spark)
    active = catalog.active_item_products(tables.item_products, tables.products)
    lookup = shared(catalog.item_product_lookup(active))
    offers = ops.live_valid_offers(tables.offers, as_of, BROAD_SOURCES)
    ids = offers.select("offer_id")
    parts = shared(
        ops.offer_parts(offers, tables.member_offers, tables.offer_items, tables.club_overrides, lookup)
    )
    pairs = shared(pricing.markdown_price_pairs(tables.retail_actions, as_of.date(), clubs))
    return {
        "active_item_products": active,
        "item_product_lookup": lookup,
        "live_broad_offers": offers,
        "broad_flat_rows": ops.flat_offer_rows(
            offers, tables.member_offers, tables.offer_items, tables.club_overrides
        ),
        "broad_resolved_items": ops.resolved_items(ops.item_rows(tables.offer_items, ids), lookup),
        "broad_offer_parts": parts,
        "broad_records": ops.nest_offers(parts),
        "clearance_price_pairs": pairs,
        "clearance_records": clearance_records(pairs, lookup),
    }


def write_stage_dumps(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    clubs: Sequence[int] | None = DEFAULT_CLUBS,
) -> dict[str, str]:
    """Write every stage under ``output_dir``; return stage name to path."""
    paths = {}
    for stage, frame in feed_stages(Tables(spark, tables_dir), as_of, clubs, materialize=True).items():
        path = f"{output_dir.rstrip('/')}/{stage}"
        write_json_lines(frame, path)
        paths[stage] = path
    return paths


def offer_feed_stage_dumps(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Dump the stages to a fresh folder and list them with their line counts.

    The dumps are read back in one job; each line is attributed to its stage
    by the folder of the file it came from.
    """
    root = fresh_folder(spark, "stage_dumps")
    paths = write_stage_dumps(spark, tables_dir, root, as_of)
    stages = spark.createDataFrame(
        [(stage, path) for stage, path in paths.items()], "stage string, path string"
    )
    lines = spark.read.text(list(paths.values())).select(
        F.regexp_extract(F.input_file_name(), r"/([^/]+)/[^/]+$", 1).alias("stage")
    )
    counts = lines.groupBy("stage").agg(F.count(F.lit(1)).alias("rows"))
    return stages.join(counts, "stage", "left").select(
        "stage", "path", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
