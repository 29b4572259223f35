"""Web archives of pages and one ordered index over all of them.

Pages are written as WARC files; a payload that was archived before becomes a
short revisit record.  Reading an archive gives a run: its captures sorted by
URL key and time.  Runs are merged with loser trees, one per key range, into
capture histories in one global order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payloads shorter than this are always written in full.
LEAST_REVISIT_BYTES = 100
# Captures that one task merges.
RANGE_ROWS = 100_000

_MARK = "WARC/1.1\r\n"
_ID = "<urn:page:"

_CAPTURE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("refers_to", T.LongType()),
        T.StructField("url_key", T.StringType()),
        T.StructField("captured_at", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("record", T.LongType()),
        T.StructField("run_place", T.LongType()),
    ]
)


def write_archives(pages: DataFrame, path: str, captured_at: Column) -> None:
    """Write one WARC record per page to gzipped files in the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  The payload is the html in UTF-8, empty if NULL.  Of pages with
    equal payloads of at least 100 bytes that with the smallest ``page_id``
    is a response and the others revisit it; a page without an id is always
    a response.  ``captured_at`` is the capture time, a timestamp.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
        F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
    )
    # Kept as files, so that Spark knows their size when it picks the join.
    first_of = f"{path}-first-of-equal"
    (
        rows.filter(f"size >= {LEAST_REVISIT_BYTES}")
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1")
        .select("digest", "first_id")
        .write.parquet(first_of)
    )
    rows = rows.join(pages.sparkSession.read.parquet(first_of), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False)) & (
        F.col("size") >= LEAST_REVISIT_BYTES
    )
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(_MARK),
        F.lit("WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\n"),
        field("WARC-Record-ID", F.concat(F.lit(_ID), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit(_ID), F.col("first_id").cast("string"), F.lit(">")))),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Date", F.col("time")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n"),
    )
    rows.select(record).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def url_key(url: str | None) -> str:
    """Host labels from the top domain down, then the path: ``com,example)/a``."""
    rest = (url or "").split("://", 1)[-1]
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = rest[:cut].rsplit("@", 1)[-1].lower()
    return ",".join(reversed(host.split(":")[0].split("."))) + ")" + (rest[cut:] or "/")


def _records(pieces: Iterator[tuple[str, str]]) -> Iterator[tuple[str, int, dict[str, str], bytes]]:
    """File, number, header fields and block of every record.

    Pieces are what lies between record marks; a block that itself contains
    the mark is put together again by its length.
    """
    name, number, held, missing, fields = "", 0, [], -1, {}
    for file, piece in pieces:
        if file != name:
            name, number, held, missing = file, 0, [], -1
        if missing < 0:
            if not piece:
                continue
            head, _, rest = piece.partition("\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.split("\r\n"))
            held, missing = [], int(fields["Content-Length"])
        else:
            rest = _MARK + piece
        raw = rest.encode()
        held.append(raw)
        missing -= len(raw)
        if missing <= 0:
            yield name, number, fields, b"".join(held)[: int(fields["Content-Length"])]
            number, missing = number + 1, -1


def _page(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix(_ID).removesuffix(">")
    return int(digits) if digits else None


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Captures of every archive; ``run_place`` is their order by URL key and
    time within ``file``.  Digests and sizes of responses are taken from the
    payloads themselves, those of revisits from their header fields."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            pair
            for batch in batches
            for at in range(0, batch.num_rows, 256)
            for pair in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns), strict=True)
        )
        run: list[tuple] = []

        def batch_of(run: list[tuple]) -> pa.RecordBatch:
            run.sort(key=_order)
            columns = [*zip(*run, strict=True), range(len(run))]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _ARROW, strict=True)], _CAPTURE.names
            )

        for file, number, fields, block in _records(pieces):
            if run and run[0][7] != file:
                yield batch_of(run)
                run = []
            head, _, payload = block.partition(b"\r\n\r\n")
            response = fields["WARC-Type"] == "response"
            run.append(
                (
                    _page(fields["WARC-Record-ID"]),
                    len(payload) if response else int(head.rsplit(b": ", 1)[1]),
                    hashlib.sha256(payload).hexdigest()
                    if response
                    else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                    fields["WARC-Type"],
                    _page(fields.get("WARC-Refers-To")),
                    url_key(fields.get("WARC-Target-URI")),
                    fields.get("WARC-Date", ""),
                    file,
                    number,
                )
            )
        if run:
            yield batch_of(run)

    lines = spark.read.option("lineSep", _MARK).text(path)
    return lines.select(F.col("_metadata.file_name").alias("file"), "value").mapInArrow(sort, _CAPTURE)


_ARROW = [pa.int64() if isinstance(f.dataType, T.LongType) else pa.string() for f in _CAPTURE]


def _order(capture: tuple) -> tuple:
    """URL key, time and page of a capture; one without a page comes first."""
    return capture[5], capture[6], -1 if capture[0] is None else capture[0], capture[7], capture[8]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Inner node ``i`` remembers the run that lost there; the winner is taken,
    and its next capture plays only against the losers on its way up.
    """
    count = len(runs)
    cursors = [iter(run) for run in runs]
    heads: list[tuple | None] = [next(c, None) for c in cursors]
    keys = [None if h is None else _order(h) for h in heads]

    def beats(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or keys[a] < keys[b])

    losers = [-1] * count
    winner = 0
    for run in range(count - 1, -1, -1):
        winner, node = run, (run + count) // 2
        while node and losers[node] >= 0:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        if node:
            losers[node] = winner
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = head = next(cursors[winner], None)
        keys[winner] = None if head is None else _order(head)
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_histories(runs: DataFrame) -> DataFrame:
    """Merge all runs into one order by URL key, time and page.

    Every partition holds one key range and is sorted; ``place`` numbers its
    captures.  A URL with very many captures may span several ranges.
    """
    schema = T.StructType([*_CAPTURE.fields[:-1], T.StructField("place", T.LongType())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts.setdefault(capture[7], []).append(capture)
        merged = list(merge_runs(list(parts.values())))
        for at in range(0, len(merged), 10_000):
            some = merged[at : at + 10_000]
            columns = [*list(zip(*some, strict=True))[:-1], range(at, at + len(some))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ARROW, strict=True)], schema.names)

    ranges = max(1, -(-runs.count() // RANGE_ROWS))
    return (
        runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
        .sortWithinPartitions("file", "run_place")
        .mapInArrow(merge, schema)
    )
