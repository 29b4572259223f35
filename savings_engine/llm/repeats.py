"""Passages that several documents share, found with sparse suffix arrays.

Only suffixes at minimiser positions are kept: the places where the hash of
the next words is the smallest nearby.  Equal passages select equal places, so
every long enough passage keeps at least one.  Tasks sort their suffixes and
compare neighbours, and Spark merges what they found.

Repeated suffixes are then extended to the left and right, first in steps and, if
the extended ones repeat too, to their stretch: all passages that selected the
suffix.  Inside a shared text stretches are equal as a whole, so a single row
stands for many passages; only different stretches are compared passage by
passage, to find where a shared text begins and ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savings_engine.llm.sieve import build_sieve, passes
from savings_engine.llm.totals import count_words
from savings_engine.llm.words import Words, find_words, mix, text_chunks
from savings_engine.session import checkpoint_root, fresh_folder

# Suffixes that a task sorts at once.
HELD_SUFFIXES = 4_000_000


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the smallest of every run of ``size`` values, the first of equal ones."""

    def lower(at: np.ndarray, by: int) -> np.ndarray:
        left, right = at[:-by], at[by:]
        return np.where(values[right] < values[left], right, left)

    at, reach = np.arange(len(values)), 1
    while 2 * reach <= size:
        at = lower(at, reach)
        reach *= 2
    return lower(at, size - reach) if size > reach else at


def _by_start(words: Words, size: int, beyond: int = 0) -> np.ndarray:
    """Hash of the ``size`` words from every word on; the highest value where the text ends before."""
    hashes, starts = words.windows(size)
    dense = np.full(len(words.hashes) + beyond, np.uint64(0xFFFFFFFFFFFFFFFF))
    dense[starts] = hashes
    return dense


@dataclass
class Passages:
    """Runs of words: their hashes and first words, the first word of the suffix
    that each selects, and the suffix's hash.

    A suffix is known by its first words, two fifths of a passage.  A passage
    selects the one with the smallest hash of those that lie in it.
    """

    hashes: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int) -> Passages:
        hashes, starts = words.windows(size)
        if not len(starts):
            return cls(hashes, starts, starts, hashes)
        gram = max(1, size // 5 * 2)
        grams = _by_start(words, gram, beyond=size)
        suffixes = _lowest(grams, size - gram + 1)[starts]
        return cls(hashes, starts, suffixes, grams[suffixes])

    def chosen(self, hit: np.ndarray) -> Passages:
        return Passages(self.hashes[hit], self.starts[hit], self.suffixes[hit], self.known[hit])

    def extended(self, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of what each has in common with its neighbours: all
        that begin about as far to the left of the same suffix."""
        step = max(1, size // 6)
        first = self.suffixes - (self.suffixes - self.starts) // step * step
        return first, _by_start(words, size - step + 1)[first]

    def stretches(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first of every row of passages that select equal suffixes,
        and the rows' sizes; longer rows are cut after ``most`` passages."""
        new = np.ones(len(self.starts), bool)
        new[1:] = (np.diff(self.starts) != 1) | (self.known[1:] != self.known[:-1])
        at = np.flatnonzero(new)
        place = np.arange(len(new)) - np.repeat(at, np.diff(np.append(at, len(new))))
        at = np.flatnonzero(place % most == 0)
        return at, np.diff(np.append(at, len(new)))


def _changes(places: np.ndarray) -> np.ndarray:
    """Index of every value that differs from the one before it."""
    return np.flatnonzero(np.append(True, places[1:] != places[:-1])[: len(places)])


def _repeated(docs: DataFrame, hashes_of: Callable[[Words], np.ndarray], chosen: Callable) -> DataFrame:
    """The hashes that occur more than once in all documents."""

    def neighbours(held: list[np.ndarray]) -> pa.RecordBatch:
        ordered = np.sort(np.concatenate(held))
        first = np.ones(len(ordered), bool)
        first[1:] = ordered[1:] != ordered[:-1]
        at = np.flatnonzero(first)
        times = np.minimum(np.diff(np.append(at, len(ordered))), 2)
        return pa.RecordBatch.from_arrays([pa.array(ordered[at].view(np.int64)), pa.array(times)], ["hash", "times"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in map(chosen, batches):
            for _, _, data, offsets in text_chunks(batch.column(1)):
                words = find_words(data, offsets)
                held.append(hashes_of(words))
                total += len(held[-1])
            if total >= HELD_SUFFIXES:
                yield neighbours(held)
                held, total = [], 0
        if held:
            yield neighbours(held)

    found = docs.mapInArrow(sort, "hash long, times long").groupBy("hash")
    return found.agg(F.sum("times").alias("times")).filter("times > 1").select("hash")


def shared_passages(docs: DataFrame, passage: int = 50) -> DataFrame:
    """Runs of at least ``passage`` words that also occur in another document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of characters other than ASCII white space, with A-Z as a-z.

    Returns one row per run: ``doc_id``, ``first_word``, ``end_word``
    (exclusive), ``n_words`` and ``other_doc_id``, the id of another document
    that shares a part of it.  Runs that overlap are one.  Documents
    that share nothing, have a NULL text or have no id return no row;
    repeated rows of one id are one document.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    content = [F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2")]
    known = docs.select("doc_id", F.xxhash64("doc_id").alias("key"), count_words(F.col("text")).alias("n"), *content)
    known = known.filter(F.col("n") >= passage).checkpoint()
    texts = known.groupBy("h1", "h2").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min(F.struct("doc_id", "key"))["key"].alias("key")
    )
    # Of equal texts, which are shared as a whole, one is compared with the rest.
    copies = known.join(texts.filter("low < high").drop("key"), ["h1", "h2"])
    first = build_sieve(texts.select("key"))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))

    def chosen(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(passes(first.value, batch.column(2).to_numpy(zero_copy_only=False))))

    def suffixes(words: Words) -> np.ndarray:
        found = Passages.of(words, passage)
        return found.known[_changes(found.suffixes)]

    repeated = build_sieve(_repeated(docs, suffixes, chosen))

    def around_repeated(words: Words) -> Passages:
        found = Passages.of(words, passage)
        return found.chosen(passes(repeated.value, found.known))

    def extensions(words: Words) -> np.ndarray:
        first, longer = around_repeated(words).extended(words, passage)
        return longer[_changes(first)]

    still_repeated = build_sieve(_repeated(docs, extensions, chosen))
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("first_word", T.IntegerType()),
            T.StructField("stretch", T.LongType()),
            T.StructField("passages", T.ArrayType(T.LongType())),
        ]
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(chosen, batches):
            for row, _, data, offsets in text_chunks(batch.column(1)):
                words = find_words(data, offsets)
                found = around_repeated(words)
                found = found.chosen(passes(still_repeated.value, found.extended(words, passage)[1]))
                at, sizes = found.stretches(most=passage)
                # The first and the last passage hold all words of a stretch.
                known = mix(mix(found.hashes[at] + sizes.astype(np.uint64)) ^ found.hashes[at + sizes - 1])
                at = found.starts[at]
                owner = np.searchsorted(words.first, at, "right") - 1
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + owner)),
                        pa.array((at - words.first[owner]).astype(np.int32)),
                        pa.array(known.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(found.hashes.view(np.int64))),
                    ],
                    schema.names,
                )

    found = docs.mapInArrow(extend, schema)
    different = (
        found.groupBy("stretch")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.first("passages").alias("passages"))
        .checkpoint()
    )
    whole = different.filter("low < high").select(
        "stretch", F.lit(0).alias("from"), (F.size("passages") - 1).alias("to"), "low", "high"
    )
    # Stretches of one document may share some of their passages with others.
    single = different.filter("low = high").select("stretch", "passages")
    shared = (
        different.select("low", "high", F.explode("passages").alias("hash"))
        .groupBy("hash")
        .agg(F.max(F.col("low") == F.col("high")).alias("single"), F.min("low").alias("low"), F.max("high").alias("high"))
        .filter("single and low < high")
        .drop("single")
        .checkpoint()
    )
    edges = build_sieve(shared.select("hash"))

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes, hashes = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            places = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(passes(edges.value, hashes))
            owner = np.repeat(np.arange(len(sizes)), sizes)[hit]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(places[hit], pa.int32()), pa.array(hashes[hit])],
                ["stretch", "place", "hash"],
            )

    # Two passages of a stretch always overlap, so what it shares is one run.
    parts = whole.union(
        single.mapInArrow(passing, "stretch long, place int, hash long")
        .join(shared, "hash")
        .groupBy("stretch")
        .agg(F.min("place").alias("from"), F.max("place").alias("to"), F.min("low").alias("low"), F.min("high").alias("high"))
    )
    # Read from files, a stretch of very many documents can be split over tasks.
    path = fresh_folder(docs.sparkSession, "shared-stretches")
    parts.write.parquet(path)
    parts = docs.sparkSession.read.schema(parts.schema).parquet(path)
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    found = found.drop("passages").join(parts, "stretch")
    found = found.select(
        "doc_id",
        (F.col("first_word") + F.col("from")).alias("first_word"),
        (F.col("first_word") + F.col("to") + passage).alias("end_word"),
        other.alias("other"),
    )
    order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    before = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    partial = (
        found.withColumn("new", F.coalesce((F.col("first_word") > before).cast("int"), F.lit(0)))
        .withColumn("run", F.sum("new").over(order))
        .groupBy("doc_id", "run")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.min("other").alias("other_doc_id"),
        )
        .join(copies.select("doc_id"), "doc_id", "left_anti")
        .drop("run")
    )
    whole = copies.select("doc_id", F.lit(0), F.col("n").cast("int"), other).distinct()
    return partial.union(whole).select(
        "doc_id",
        "first_word",
        "end_word",
        (F.col("end_word") - F.col("first_word")).alias("n_words"),
        "other_doc_id",
    )
