"""All jobs by name, each a function of ``(spark, tables_dir, ...)``."""

from __future__ import annotations

import inspect

from savings_engine.plans import (
    analytics,
    backfill,
    catalog,
    clearance,
    offer_feeds,
    prices,
    publish,
    quality,
    recommendations,
    recommender,
    reports,
    similar_products,
    snapshots,
    stage_dumps,
)
from savings_engine.streaming import jobs as streams

_MODULES = (
    clearance,
    catalog,
    offer_feeds,
    prices,
    publish,
    recommendations,
    quality,
    reports,
    analytics,
    recommender,
    stage_dumps,
    backfill,
    snapshots,
    prices,
    similar_products,
    streams,
)


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    names = list(inspect.signature(fn).parameters)
    return names[:2] == ["spark", "tables_dir"] and not fn.__name__.startswith(
        ("publish_", "write_", "export_", "start_", "merge_", "tag_parquet")
    )


JOBS = {
    name: fn
    for module in _MODULES
    for name, fn in vars(module).items()
    if _is_job(fn) and fn.__module__ == module.__name__
}

# Jobs that write their own output: ``(spark, tables_dir, output, ...)``.
WRITERS = {
    name: fn
    for module in _MODULES
    for name, fn in vars(module).items()
    if inspect.isfunction(fn)
    and fn.__module__ == module.__name__
    and name.startswith(("publish_", "write_", "export_", "merge_"))
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
}
