"""How far the sources of a language differ in the words they use.

A source's share of a word depends only on how often it uses it, its count
level.  So two sources are compared by how many words have each pair of
levels.  These joint tables come from matrix products: one column for every
(source, level) marks the words at that level, and the product of the columns
with themselves counts the words that any two of them have in common.  Words
and sources are cut into blocks, whose products are exact and add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from savings_engine.llm.words import LOWER, Words, byte_table, find_words, mix, text_chunks
from savings_engine.session import fresh_folder

# ASCII letters, and every byte of other characters.
LETTER_BYTES = byte_table((*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)))
SHARES = 1_000_000_000

# A product has at most BLOCK_SOURCES * (BLOCK_WORDS + 1) columns on either side.
BLOCK_SOURCES, BLOCK_WORDS = 32, 64

# Texts whose words are counted at once (a longer text is still taken whole),
# and counts that a task gathers before it hands them on.
CHUNK_BYTES, HELD_COUNTS = 4 << 20, 1_000_000


def _runs_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings rows with equal keys together, and where each run starts."""
    joined = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        joined = mix(joined ^ key.view(np.uint64)) + np.uint64(1)
    order = np.argsort(joined)
    joined = joined[order]
    return order, np.flatnonzero(np.append(len(joined) > 0, joined[1:] != joined[:-1]))


def _spelled(words: Words, places: np.ndarray) -> pa.StringArray:
    """The words at ``places``, A-Z as a-z."""
    sizes = (words.ends - words.starts)[places]
    ends = np.cumsum(sizes)
    letters = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[places] - ends + sizes, sizes)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(LOWER[words.data[letters]]))


@dataclass
class Counts:
    """Occurrences of words in sources, and texts that have them, row by row."""

    lang: np.ndarray
    source: np.ndarray
    hash: np.ndarray
    count: np.ndarray
    docs: np.ndarray
    word: pa.StringArray

    @staticmethod
    def of_texts(lang: np.ndarray, source: np.ndarray, texts: pa.Array) -> Iterator[Counts]:
        for row, end, data, offsets in text_chunks(texts, CHUNK_BYTES):
            words = find_words(data, offsets, LETTER_BYTES)
            text = np.repeat(np.arange(row, end), np.diff(words.first))
            order, starts = _runs_of(words.hashes, text)
            first = order[starts]
            text, count = text[first], np.diff(np.append(starts, len(order)))
            found = Counts(lang[text], source[text], words.hashes[first], count, np.ones(len(first), np.int64), None)
            yield found.summed(lambda rows: _spelled(words, first[rows]))

    def summed(self, spell: Callable[[np.ndarray], pa.StringArray]) -> Counts:
        """One row for each word of a source; ``spell`` gives the words of chosen rows."""
        order, starts = _runs_of(self.hash, self.source)
        rows = order[starts]
        sums = [np.add.reduceat(x[order], starts) if len(rows) else x for x in (self.count, self.docs)]
        return Counts(self.lang[rows], self.source[rows], self.hash[rows], *sums, spell(rows))

    @staticmethod
    def joined(parts: list[Counts]) -> Counts:
        numbers = [np.concatenate([getattr(p, c) for p in parts]) for c in ("lang", "source", "hash", "count", "docs")]
        words = pa.concat_arrays([p.word for p in parts])
        return Counts(*numbers, words).summed(lambda rows: words.take(pa.array(rows)))

    def by_word(self) -> pa.RecordBatch:
        """One row for each word of a language, with its counts by source."""
        order, starts = _runs_of(self.hash, self.lang)
        rows, ends = order[starts], pa.array(np.append(starts, len(order)).astype(np.int32))
        columns = {
            "lang": pa.array(self.lang[rows]),
            "word": self.word.take(pa.array(rows)),
            "docs": pa.array(np.add.reduceat(self.docs[order], starts) if len(rows) else self.docs),
            "sources": pa.ListArray.from_arrays(ends, pa.array(self.source[order])),
            "counts": pa.ListArray.from_arrays(ends, pa.array(self.count[order])),
        }
        return pa.RecordBatch.from_pydict(columns)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: (lang, source, text) to the rows of :meth:`Counts.by_word`."""
    held: list[Counts] = []
    for batch in batches:
        for found in Counts.of_texts(*(batch.column(c).to_numpy() for c in ("lang", "source")), batch.column("text")):
            held.append(found)
            if sum(len(x.hash) for x in held) > HELD_COUNTS:
                held = [Counts.joined(held)]
                if len(held[0].hash) > HELD_COUNTS // 2:
                    yield held.pop().by_word()
    if held:
        yield Counts.joined(held).by_word()


def _sum_sorted(rows: pa.Table) -> pa.Table:
    """Add up neighbouring rows of the same word."""
    rows = rows.combine_chunks()
    lang, word = rows.column("lang"), rows.column("word")
    new = np.ones(len(rows), bool)
    if len(rows) > 1:
        differ = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(word[1:], word[:-1]))
        new[1:] = differ.to_numpy()
    lists = rows.column("sources").chunk(0)
    owner = np.repeat(np.cumsum(new) - 1, lists.value_lengths().to_numpy())
    source, count = lists.flatten().to_numpy(), rows.column("counts").chunk(0).flatten().to_numpy()
    order = np.lexsort((source, owner))
    owner, source = owner[order], source[order]
    starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (source[1:] != source[:-1])))
    first = np.flatnonzero(new)
    ends = pa.array(np.searchsorted(owner[starts], np.arange(len(first) + 1)).astype(np.int32))
    columns = {
        "lang": lang.take(pa.array(first)),
        "word": word.take(pa.array(first)),
        "docs": np.add.reduceat(rows.column("docs").to_numpy(), first),
        "sources": pa.ListArray.from_arrays(ends, pa.array(source[starts])),
        "counts": pa.ListArray.from_arrays(ends, pa.array(np.add.reduceat(count[order], starts))),
    }
    return pa.table(columns)


def _in_blocks(words: pa.Table, first_block: int) -> pa.Table:
    """A row for each word and source, words dealt to blocks of about equal frequency."""
    lists = words.column("sources").combine_chunks()
    count = words.column("counts").combine_chunks().flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy()
    begins = np.cumsum(sizes) - sizes
    total = np.add.reduceat(count, begins)
    lang = words.column("lang").to_numpy()
    order = np.lexsort((total, lang))
    opens = np.append(True, lang[order][1:] != lang[order][:-1])
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    block, row, members = (np.empty(len(order), np.int64) for _ in range(3))
    number = np.cumsum(place % BLOCK_WORDS == 0) - 1
    block[order], row[order], members[order] = number + first_block, place % BLOCK_WORDS, np.bincount(number)[number]
    owner = np.repeat(np.arange(len(order)), sizes)
    columns = {
        "block": block[owner],
        "row": row[owner],
        "words": members[owner],
        "word": words.column("word").take(pa.array(owner)),
        "total": total[owner],
        "source": lists.flatten(),
        "count": count,
    }
    return pa.table(columns)


def _keep_common(least_docs: int) -> Callable:
    """For ``mapInArrow`` over rows sorted by word: all counts of the words in
    at least ``least_docs`` texts."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last = TaskContext.get().partitionId() << 32, None
        for batch in _and_end(batches):
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                rows = _sum_sorted(rows if last is None else pa.concat_tables([last, rows]))
                # More rows of the last word may follow.
                whole, last = rows[:-1], rows[-1:]
            else:
                whole, last = last, None
            if whole is not None and len(common := whole.filter(pc.greater_equal(whole.column("docs"), least_docs))):
                dealt = _in_blocks(common, block)
                block = int(pc.max(dealt.column("block")).as_py()) + 1
                yield from dealt.to_batches()

    return kept


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def common_words(docs: DataFrame, least_docs: int) -> DataFrame:
    """Counts by source of the words in at least ``least_docs`` texts of a language.

    ``docs`` has ``lang`` and ``source`` as numbers, and ``text``; a source
    number belongs to one language.  Returns ``source``, ``word``, ``count``,
    ``total`` (of all sources) and the word's place in a matrix: ``block``,
    ``row`` and ``words``, the rows of the block.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count_words, "lang long, word string, docs long, sources array<long>, counts array<long>"
    )
    return (
        counted.repartition("lang", "word")
        .sortWithinPartitions("lang", "word")
        .mapInArrow(
            _keep_common(least_docs),
            "block long, row long, words long, word string, total long, source long, count long",
        )
    )


def share(count: Column, total: Column, words: Column) -> Column:
    """A word's share in billionths, as if every word had occurred twice more; above 0."""
    part = F.lit(SHARES).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    # Exact: Spark's integer division of decimals.
    return 1 + F.call_function("div", part, (total + 2 * words).cast("decimal(20,0)"))


def price(p: Column, q: Column) -> Column:
    """What one word adds to the distance of two sources."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _priced_block(block: pa.Table) -> pa.Table:
    """Distances over the words of one block, for all pairs of its sources.

    Every source has a row without a word, with its level for words that it
    does not use; the other rows are the levels of the words that it uses.
    """
    source, level, side, row = (block.column(c).to_numpy() for c in ("place", "level", "part", "row"))
    unused = row < 0
    # Columns are the levels of each source in turn, that for unused words first.
    order = np.lexsort((level, ~unused, source))
    new = np.ones(len(order), bool)
    same = (source[order][1:] == source[order][:-1]) & (level[order][1:] == level[order][:-1])
    new[1:] = ~(same & (unused[order][1:] == unused[order][:-1]))
    column = np.empty(len(order), np.int64)
    column[order] = np.cumsum(new) - 1
    columns = order[new]
    marks = np.zeros((block.column("words")[0].as_py(), len(columns)), np.float32)
    marks[row[~unused], column[~unused]] = 1
    begins = np.flatnonzero(unused[columns])
    marks[:, begins] = 1 - np.add.reduceat(marks, begins, axis=1)

    left, right = side[columns] == side.min(), side[columns] == side.max()
    joint = (marks[:, left].T @ marks[:, right]).astype(np.int64)
    p, q = level[columns][left], level[columns][right]
    first, second = (np.flatnonzero(unused[columns][x]) for x in (left, right))
    used, other_used = np.nonzero(joint)
    value = np.zeros_like(joint)
    a, b = p[used], q[other_used]
    value[used, other_used] = joint[used, other_used] * ((a - b) ** 2 // (a + b))
    value = np.add.reduceat(np.add.reduceat(value, first, axis=0), second, axis=1)
    one, other = source[columns][left][first], source[columns][right][second]
    a, b = np.nonzero(one[:, None] < other)
    lang = block.column("lang").combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    return pa.table({"lang": lang, "one": one[a], "other": other[b], "value": value[a, b]})


def _source_distances(used: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``one``, ``other`` (places of sources) and ``value`` for all pairs of sources."""
    columns = ["lang", "block", "words", "place", "parts", "row", "level"]
    blocks = used.select("lang", "block", "words").distinct().join(sources, "lang")
    unused = blocks.withColumn("row", F.lit(-1).cast("long")).withColumn("level", F.col("none"))
    pairs = (
        used.withColumn("level", F.col("p"))
        .select(columns)
        .union(unused.select(columns))
        .withColumn("part", F.floor(F.col("place") / BLOCK_SOURCES))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "with"))
        .withColumn("high", F.greatest("part", "with"))
    )
    priced = pairs.groupBy("lang", "block", "low", "high").applyInArrow(
        _priced_block, "lang string, one long, other long, value long"
    )
    return priced.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top_words: int = 10) -> DataFrame:
    """Compare the word use of all sources of each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    for part ``pair`` the distance to every other source of the language, for
    part ``term`` the ``top_words`` words that the source uses most beyond
    their share in the language.  Only words in at least ``least_docs``
    documents of a language count there.

    NULL text, language and source count as empty.  Repeated documents count
    each time.  Sources without words take part like others; in a language
    without such words all distances are 0.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "word-counts")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    number = F.xxhash64("lang", "source")
    numbered = docs.select(F.xxhash64("lang").alias("lang"), number.alias("source"), "text")
    common_words(numbered, least_docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words").withColumnRenamed("source", "number")

    none = F.lit(0).cast("long")
    by_name, in_lang = Window.partitionBy("lang").orderBy("source"), Window.partitionBy("lang")
    sizes = words.groupBy("number").agg(F.sum("count").alias("n_source"))
    names = docs.select("lang", "source").distinct().withColumn("number", number)
    # Every word of a language is counted once: at its first source there.
    by_lang = words.groupBy("block", "row").agg(F.min("number").alias("number"), F.first("total").alias("total"))
    by_lang = by_lang.groupBy("number").agg(F.count(F.lit(1)).alias("n_words"), F.sum("total").alias("n_lang"))
    (
        names.join(sizes, "number", "left")
        .join(by_lang, "number", "left")
        .na.fill(0)
        .withColumn("n_words", F.sum("n_words").over(in_lang))
        .withColumn("n_lang", F.sum("n_lang").over(in_lang))
        .withColumn("place", F.row_number().over(by_name).cast("long") - 1)
        .withColumn("parts", F.ceil(F.count(F.lit(1)).over(in_lang) / BLOCK_SOURCES))
        .withColumn("none", F.when(F.col("n_words") > 0, share(none, F.col("n_source"), F.col("n_words"))))
        .write.parquet(f"{folder}/sources")
    )
    sources = spark.read.parquet(f"{folder}/sources")
    used = words.join(sources, "number").withColumn("p", share(F.col("count"), F.col("n_source"), F.col("n_words")))

    ways = [F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in ("ab", "ba")]
    named = (
        _source_distances(used, sources.filter("n_words > 0"))
        .join(sources.select("lang", F.col("place").alias("one"), F.col("source").alias("a")), ["lang", "one"])
        .join(sources.select("lang", F.col("place").alias("other"), F.col("source").alias("b")), ["lang", "other"])
        .select("lang", "value", F.inline(F.array(*ways)))
    )
    silent = sources.filter("n_words = 0").select("lang", "source")
    apart = silent.join(silent.withColumnRenamed("source", "item"), "lang").filter("source <> item")
    pairs = named.unionByName(apart.withColumn("value", none)).withColumn("part", F.lit("pair"))

    terms = (
        used.withColumn("q", share(F.col("total"), F.col("n_lang"), F.col("n_words")))
        .filter("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), price(F.col("p"), F.col("q")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_words)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(best)
    return ranked.select("lang", "source", "part", "item", "value", "rank")
