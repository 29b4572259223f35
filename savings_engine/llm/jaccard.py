"""Near-duplicate documents: an exact Jaccard join on word shingles.

The join is a grouped prefix join.  All shingles have one global order, rare
ones first.  Two sets that are similar enough must share a shingle among the
first few of each (their prefixes).  Documents with equal sets form one class,
classes with equal prefixes and sizes form one group, and groups meet on the
shingles of their prefixes.  Members of groups that meet are then compared.

Only connectivity is wanted, so large groups of copies never become all their
pairs: every group first meets the most central group of each shingle, and
pairs are formed only between classes that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savings_engine.llm.sieve import build_sieve, passes
from savings_engine.llm.words import Words, find_words, mix, text_chunks
from savings_engine.operators.graph import connected_components
from savings_engine.session import checkpoint_root

# A shingle in this many documents is ordered after all rarer ones.
CROWD = 32
# A task reports a shingle once it has met it in this many of its documents.
LOCAL_CROWD = 4
# Shingles a task holds before it reports and starts anew.
HELD_SHINGLES = 4_000_000
# 64-bit words in the parity sketch of a set.
SKETCH_WORDS = 8


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle and the text it is from, in text order.

    A text of fewer than ``size`` words, but not none, has one shingle: all
    of its words.
    """
    hashes, starts = words.windows(size)
    owner = np.searchsorted(words.first, starts, "right") - 1
    counts = np.diff(words.first)
    for fewer in range(1, size):
        short = np.flatnonzero(counts == fewer)
        if len(short):
            found, at = words.windows(fewer)
            hashes = np.concatenate([hashes, found[np.searchsorted(at, words.first[short])]])
            owner = np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]


def _sets(texts: pa.Array, size: int, crowded: np.ndarray | None) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingles of every text; the top bit marks crowded ones."""
    for row, end, data, offsets in text_chunks(texts):
        hashes, owner = shingle_hashes(find_words(data, offsets), size)
        keys = hashes >> np.uint64(1)
        if crowded is not None:
            keys |= passes(crowded, hashes).astype(np.uint64) << np.uint64(63)
        cuts = np.searchsorted(owner, np.arange(end - row + 1))
        for i in range(end - row):
            yield row + i, np.unique(keys[cuts[i] : cuts[i + 1]])


def _content_hash(keys: np.ndarray) -> int:
    return int(mix(np.array([mix(keys).sum() + np.uint64(len(keys))], np.uint64)).view(np.int64)[0])


def _crowded_shingles(docs: DataFrame, size: int) -> DataFrame:
    """Hashes of the shingles found in at least ``CROWD`` different documents.

    Tasks count over all their documents and report what repeats there, so a
    shingle spread too thinly for that is missed; it costs a few more
    comparisons and changes no result.
    """

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        """Empties ``held``, and sorts in place: these are a task's largest arrays."""
        keys = np.concatenate(held)
        held.clear()
        keys.sort()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(np.append(starts, len(keys)))
        often = counts >= LOCAL_CROWD
        return pa.RecordBatch.from_arrays(
            [pa.array((keys[starts[often]] << np.uint64(1)).view(np.int64)), pa.array(counts[often])], ["hash", "docs"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, seen = [], 0, set()
        for batch in batches:
            for _, keys in _sets(batch.column(0), size, None):
                known = _content_hash(keys)
                if known in seen:
                    continue
                seen.add(known)
                held.append(keys)
                total += len(keys)
                if total >= HELD_SHINGLES:
                    yield repeated(held)
                    total, seen = 0, set()
        if held:
            yield repeated(held)

    return (
        docs.select("text")
        .mapInArrow(count, "hash long, docs long")
        .groupBy("hash")
        .agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= CROWD)
        .select("hash")
    )


def _prefix_rows(docs: DataFrame, size: int, percent: int, crowded) -> DataFrame:
    """Per document the size and content hash of its set; for the first
    document of each content in a task also the prefix and a parity sketch."""
    fields = [
        docs.schema["doc_id"],
        T.StructField("row_key", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("prefix", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.ArrayType(T.LongType())),
    ]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, ids, groups, prefixes, sketches = [], [], [], [], []
            for _, keys in _sets(batch.column(2), size, crowded.value):
                n = len(keys)
                known = _content_hash(keys) if n else None
                sizes.append(n)
                ids.append(known)
                if not n or known in seen:
                    groups.append(None)
                    prefixes.append(None)
                    sketches.append(None)
                    continue
                seen.add(known)
                prefix = keys[: n - -(-percent * n // 100) + 1]
                odd = np.bincount((mix(keys) >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                groups.append(_content_hash(np.append(prefix, np.uint64(n))))
                prefixes.append((prefix ^ np.uint64(1 << 63)).view(np.int64))  # signed order is the global order
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            long = pa.int64()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, long),
                    pa.array(ids, long),
                    pa.array(groups, long),
                    pa.array(prefixes, pa.list_(long)),
                    pa.array(sketches, pa.list_(long)),
                ],
                [f.name for f in fields],
            )

    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("row_key"), "text")
    return rows.mapInArrow(describe, T.StructType(fields))


def _passing_tokens(classes: DataFrame, shared) -> DataFrame:
    """``group_id``, ``set_id``, ``pos`` and ``token`` of the prefix shingles that
    a sieve of those of several sets lets through; most are in one set only."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            sizes, tokens = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            places = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(passes(shared.value, tokens))
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes)[hit])
            ids = [batch.column(c).take(owner) for c in ("group_id", "set_id")]
            columns = [*ids, pa.array(places[hit], pa.int32()), pa.array(tokens[hit])]
            yield pa.RecordBatch.from_arrays(columns, ["group_id", "set_id", "pos", "token"])

    rows = classes.select("group_id", "set_id", "prefix")
    return rows.mapInArrow(passing, "group_id long, set_id long, pos int, token long")


def _in_pairs(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The classes whose set id is an end of ``pairs`` (``x``, ``y``), and few others."""
    ends = build_sieve(pairs.select(F.explode(F.array("x", "y"))))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(ends.value, batch.column("set_id").to_numpy())))

    return classes.mapInArrow(chosen, classes.schema)


def _may_overlap(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` can link, given their sizes and how many
    rarer shingles come before one they share."""
    na, nb = F.col("a.n"), F.col("b.n")
    shared = F.least(na - F.col("a.pos"), nb - F.col("b.pos"))
    return 100 * shared >= percent * (na + nb - shared)


def _may_agree(percent: int, words: int) -> Column:
    """Whether rows ``a`` and ``b`` can link, given parity sketches of so many
    words: every shingle that only one of them has flips one bit."""
    flipped = sum(
        (F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(words)), F.lit(0)
    )
    return (100 + percent) * flipped <= (100 - percent) * (F.col("a.n") + F.col("b.n"))


def _folded(sketch: str) -> Column:
    """A parity sketch of two words: the even and the odd words of a larger one."""
    return F.array(
        *(
            reduce(lambda x, y: x.bitwiseXOR(y), (F.col(sketch)[i] for i in range(start, SKETCH_WORDS, 2)))
            for start in (0, 1)
        )
    )


def _prefixes_agree(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` can link, given their prefixes: up to the end
    of the one that ends first, all shingles of both sets are known."""
    end = F.least(F.element_at("a.prefix", -1), F.element_at("b.prefix", -1))
    a, b = (F.filter(f"{side}.prefix", lambda token: token <= end) for side in "ab")
    differing = F.size(a) + F.size(b) - 2 * F.size(F.array_intersect(a, b))
    return (100 + percent) * differing <= (100 - percent) * (F.col("a.n") + F.col("b.n"))


def _linked(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int, crowded) -> DataFrame:
    """The pairs of set ids (``a``, ``b``) whose whole sets are similar enough."""
    pairs = pairs.select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).distinct()

    def with_both(pairs: DataFrame, known: DataFrame) -> DataFrame:
        joined = pairs.join(known.alias("a"), F.col("x") == F.col("a.set_id"))
        return joined.join(known.alias("b"), F.col("y") == F.col("b.set_id"))

    # Sketches are short and rule out most pairs, so prefixes travel only for the rest.
    sketched = with_both(pairs, classes.select("set_id", "n", "sketch")).filter(_may_agree(percent, SKETCH_WORDS))
    pairs = sketched.select("x", "y").checkpoint()
    known = _in_pairs(classes.select("set_id", "n", "prefix"), pairs)
    pairs = (
        with_both(pairs, known)
        .filter(_prefixes_agree(percent))
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
        .checkpoint()
    )
    wanted = pairs.select("a").union(pairs.select("b")).distinct()
    keys = classes.join(wanted, F.col("set_id") == F.col("a"), "left_semi").select("row_key")
    rows = build_sieve(keys)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = passes(rows.value, batch.column(0).to_numpy(zero_copy_only=False))
            texts = batch.column(1).filter(pa.array(hit))
            ids, sets = [], []
            for _, keys in _sets(texts, size, crowded.value):
                if len(keys):
                    ids.append(_content_hash(keys))
                    sets.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"]
            )

    sets = docs.select(F.xxhash64("doc_id"), "text").mapInArrow(read, "set_id long, shingles array<long>").checkpoint()
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return (
        pairs.join(sets.toDF("a", "shingles_a"), "a")
        .join(sets.toDF("b", "shingles_b"), "b")
        .filter(100 * shared >= percent * union)
        .select("a", "b")
        .distinct()
    )


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of characters other than ASCII white space, with A-Z as a-z.  A
    document's set holds its distinct runs of ``shingle_words`` words, or all
    its words as one when it has fewer.  Two documents link when
    ``100 * shared >= percent * union``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the set's
    size) and ``component_id``, the smallest ``doc_id`` of all documents it
    is linked with, itself included.  A NULL, empty or blank text has size 0
    and links with nothing.  Repeated rows come back repeated, in one
    component; a NULL ``doc_id`` counts only if a component has no other.

    Sets are compared by 64-bit shingle hashes.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    crowded = build_sieve(_crowded_shingles(docs, shingle_words))
    rows = _prefix_rows(docs, shingle_words, percent, crowded).checkpoint()
    classes = (
        rows.filter("prefix is not null")
        .withColumnRenamed("n_shingles", "n")
        .drop("doc_id")
        .dropDuplicates(["set_id"])
        .checkpoint()
    )
    heads = classes.groupBy("group_id").agg(F.min("set_id").alias("head"), F.count(F.lit(1)).alias("members"))
    members = classes.select("group_id", "set_id", "n", _folded("sketch").alias("sketch"))
    members = members.join(heads, "group_id").checkpoint()

    # Shingles that the prefixes of several sets share, by group.
    met = classes.select(F.explode("prefix").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("sets"))
    shared = met.filter("sets > 1").select("token").checkpoint()
    tokens = (
        _passing_tokens(classes, build_sieve(shared))
        .join(heads.select("head"), F.col("set_id") == F.col("head"), "left_semi")
        .join(shared, "token")
        .select("token", "group_id", "pos")
        .checkpoint()
    )

    # Every group meets the group of each shingle that has the fewest rarer ones.
    firsts = members.filter("set_id = head").select("group_id", "set_id", "n", "sketch")
    met = tokens.join(firsts, "group_id")
    centres = tokens.groupBy("token").agg(F.min(F.struct("pos", "group_id")).alias("c")).select("token", "c.*")
    centres = centres.join(firsts, "group_id")
    met = (
        met.alias("a")
        .join(centres.alias("b"), "token")
        .filter((F.col("a.set_id") != F.col("b.set_id")) & _may_overlap(percent) & _may_agree(percent, 2))
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    )
    own = members.filter("set_id != head").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    links = _linked(docs, classes, met.union(own), shingle_words, percent, crowded).checkpoint()
    joined = connected_components(links)

    # What is still apart and shares a shingle, or a whole prefix, is compared
    # member by member.
    def labelled(df: DataFrame, components: DataFrame) -> DataFrame:
        return df.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id")
        )

    whole = heads.filter("members > 1").select(F.col("group_id").alias("token"), "group_id", F.lit(0).alias("pos"))
    narrow = labelled(members.select("group_id", "set_id"), joined)
    entries = tokens.select("token", "group_id", "pos").union(whole).join(narrow, "group_id")
    apart = (
        entries.groupBy("token")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high")
        .select("token")
    )
    entries = entries.join(apart, "token").join(members.select("set_id", "n", "sketch"), "set_id")
    rest = (
        entries.alias("a")
        .join(entries.alias("b"), "token")
        .filter((F.col("a.component") < F.col("b.component")) & _may_overlap(percent) & _may_agree(percent, 2))
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    )
    more = _linked(docs, classes, rest, shingle_words, percent, crowded)

    # The new links join whole components, so only those are connected anew.
    for end in "ab":
        more = labelled(more.withColumnRenamed(end, "set_id"), joined).drop("set_id").withColumnRenamed("component", end)
    merged = connected_components(more.select("a", "b")).toDF("component", "merged")
    found = labelled(rows.select("doc_id", "n_shingles", "set_id"), joined).join(merged, "component", "left")
    found = found.withColumn("component", F.coalesce("merged", "component"))
    smallest = found.filter("set_id is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
