"""Token ids of documents as Parquet files that can be read selectively.

Documents lie in ascending ``doc_id`` order over all files.  Ids are a list
column with dictionary encoding; row groups and pages are small, and Parquet's
page indexes let a reader fetch the ids of a few documents, or only the counts,
without reading the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2000
# Bytes of known pieces and their ids that one Python worker keeps.
CACHE_BYTES = 160 << 20
PIECE_BYTES = 190  # what Python adds to every one

_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LATIN = "0-9A-Za-zÀ-ÖØ-öø-ÿ"
_SIGNS = r"!-&(-/:-@\[-`{-~"  # ASCII punctuation but for the apostrophe
# White space and the word after it, up to the first sign after a plain word.
# Byte-level tokenizers never join a character to the white space that follows
# it, nor a letter or digit to a sign, so pieces encode on their own.
_PIECE = re.compile(f"[{_WHITE}]*+(?:[{_LATIN}]++(?![^{_SIGNS}{_WHITE}])|[^{_WHITE}]++)|[{_WHITE}]++")
# Stands between pieces that are encoded as one text; no token joins it to them.
_MARK = "\0"
_JOINS = re.compile(f"[{_WHITE}{_LATIN}][^{_MARK}]*[{_LATIN}]")
JOINED_PIECES = 10_000


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        (self.mark,) = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        """Drop all remembered pieces."""
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, most of them joined, which spares a call for each."""
        joined, others = [], []
        for piece in pieces:
            (joined if _JOINS.fullmatch(piece) else others).append(piece)
        for at in range(0, len(joined), JOINED_PIECES):
            some = joined[at : at + JOINED_PIECES]
            text = _MARK.join(some)
            (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids)).tolist()
            raw, start = ids.tobytes(), 0
            for piece, end in zip(some, ends, strict=True):
                self.known[piece] = raw[4 * start : 4 * end]
                start = end + 1
            self.held += len(text) + len(raw)
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[piece] = ids = array("I", found.ids).tobytes()
            self.held += len(piece) + len(ids)
        self.held += PIECE_BYTES * len(pieces)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        split = [_PIECE.findall(text) for text in texts]
        if self.held > CACHE_BYTES:
            self.forget()
        self._learn([p for p in set().union(*split) if p not in self.known])
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@cache
def _encoder(definition: str) -> PieceEncoder:
    """One encoder per Python worker, kept from task to task without its pieces."""
    return PieceEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write the ids to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level tokenizer's JSON file as the
    Spark driver sees it.  ``end_id`` is appended to every document.  A NULL
    text is empty; the strings of special tokens are ordinary text.

    The files have ``doc_id``, ``n_tokens`` (with the end id) and ``ids``.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            texts = batch.column(1)
            for row in range(0, len(texts), 500):
                found = [x + end for x in encoder.encode([t or "" for t in texts[row : row + 500].to_pylist()])]
                counts = np.array([len(x) // 4 for x in found], np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(found), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row : row + 500], pa.array(counts), lists], schema.names
                )
        encoder.forget()  # the worker lives on, and later jobs need its memory

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, schema)
        .write.option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every document's ids start in the whole sequence of ids.

    Reads only ids' counts.  Returns ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, and the ``file`` and ``row`` it is in.
    """
    rows = spark.read.parquet(path).select(
        "doc_id",
        "n_tokens",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    before = Window.orderBy(F.col("lowest").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = (
        rows.groupBy("file")
        .agg(F.min(F.struct("row", "doc_id"))["doc_id"].alias("lowest"), F.sum("n_tokens").alias("total"))
        .select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return (
        rows.withColumn("inner", inner)
        .join(files, "file")
        .select("doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "file", "row")
    )


def read_id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Unsigned CRC-32 of every document's ids as little-endian 32-bit integers,
    with the ``file`` and ``row`` they were read from."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values, offsets = lists.values.to_numpy(zero_copy_only=False).astype("<i4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sums, pa.int64())], ["file", "row", "ids_crc32"]
            )

    rows = spark.read.parquet(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "ids"
    )
    return rows.mapInArrow(checksum, "file string, row long, ids_crc32 long")
