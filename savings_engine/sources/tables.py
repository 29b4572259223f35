"""Readers of the raw promotion tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Readers
check the file schema against the declared one before reading, so a feed
never runs on a table whose columns changed type upstream.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pa_fs
from pyarrow import parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from savings_engine.schemas import RAW_SCHEMAS, TABLE_SCHEMAS, same_types


class SchemaMismatch(ValueError):
    """Raised when a raw file does not have its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"folder"``, ``"file"`` or None if nothing is there, in any store Spark reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(location):
        return None
    return "folder" if files.getFileStatus(location).isDirectory() else "file"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset as it is (no declared schema)."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table under its declared schema.

    With ``check`` the footer schema is compared first (a metadata read, no
    scan), and a mismatch raises :class:`SchemaMismatch`.
    """
    return read_path(spark, table_path(tables_dir, name), name, check)


def read_path(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read the Parquet dataset at ``path`` as raw table ``name``."""
    declared = TABLE_SCHEMAS[name]
    if check:
        found = spark.read.parquet(path).schema
        if not same_types(found, declared):
            raise SchemaMismatch(
                f"{path}: schema {found.simpleString()} differs from declared "
                f"{declared.simpleString()}"
            )
    return spark.read.schema(declared).parquet(path)


def _file_schema(path: str) -> T.StructType:
    """Columns of one Parquet file, from its footer."""
    if path.startswith("file:"):
        files, place = pa_fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        files, place = pa_fs.FileSystem.from_uri(path)
    return from_arrow_schema(pq.read_schema(place, filesystem=files), prefer_timestamp_ntz=True)


def check_every_file(spark: SparkSession, path: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` if any part file at ``path`` has other
    columns than raw table ``name``.

    Tasks read the footers, each those of its own files, and only one of the
    files that differ comes back.  The store must be one that Arrow can open.
    """
    declared = RAW_SCHEMAS[name]

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p, _file_schema(p)) for p in batch.column(0).to_pylist()]
            wrong = [(p, s.simpleString()) for p, s in found if not same_types(s, declared)]
            yield pa.RecordBatch.from_pylist(
                [{"path": p, "found": s} for p, s in wrong], pa.schema({"path": pa.string(), "found": pa.string()})
            )

    # Without its content column this source only lists files.
    files = spark.read.format("binaryFile").load(path).select("path")
    for file, found in files.mapInArrow(differing, "path string, found string").take(1):
        raise SchemaMismatch(f"{file}: schema {found} differs from declared {declared.simpleString()}")


@dataclass
class Tables:
    """The raw tables of one directory, read lazily on first use.

    ``locations`` maps a table name to its own Parquet path, for tables kept
    elsewhere than ``tables_dir``.
    """

    spark: SparkSession
    tables_dir: str
    check: bool = True
    locations: dict[str, str] | None = None

    def __post_init__(self) -> None:
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = (self.locations or {}).get(name)
            if path is None:
                self._cache[name] = read_table(self.spark, self.tables_dir, name, self.check)
            else:
                self._cache[name] = read_path(self.spark, path, name, self.check)
        return self._cache[name]

    @property
    def offers(self) -> DataFrame:
        return self.get("offers")

    @property
    def member_offers(self) -> DataFrame:
        return self.get("member_offers")

    @property
    def offer_items(self) -> DataFrame:
        return self.get("offer_items")

    @property
    def club_overrides(self) -> DataFrame:
        return self.get("club_overrides")

    @property
    def retail_actions(self) -> DataFrame:
        return self.get("retail_actions")

    @property
    def item_products(self) -> DataFrame:
        return self.get("item_products")

    @property
    def products(self) -> DataFrame:
        return self.get("products")

    @property
    def recommendations(self) -> DataFrame:
        return self.get("recommendations")

    @property
    def members(self) -> DataFrame:
        return self.get("members")
