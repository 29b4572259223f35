"""Run DuckDB statements over the raw tables and compare them with Spark results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from savings_engine.schemas import TABLE_SCHEMAS


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TABLE_SCHEMAS:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
            )
        cur = con.execute(sql)
        columns = [d[0] for d in cur.description]
        return columns, cur.fetchall()
    finally:
        con.close()


def canon(value):
    """A hashable, engine-neutral form of a value for multiset comparison."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, tuple):
        return tuple(canon(v) for v in value)
    if isinstance(value, list):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert that ``df`` and the DuckDB statement return the same rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_canon = [canon(r) for r in s_rows]
    d_canon = [canon(r) for r in d_rows]
    if ordered:
        assert s_canon == d_canon
    else:
        s_count, d_count = Counter(s_canon), Counter(d_canon)
        if s_count != d_count:
            only_s = list((s_count - d_count).elements())[:5]
            only_d = list((d_count - s_count).elements())[:5]
            raise AssertionError(
                f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
                f"only in spark: {only_s}; only in duckdb: {only_d}"
            )
    return len(s_rows)
