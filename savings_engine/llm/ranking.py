"""Ranked word search: the best documents for each of many questions.

The documents' words are read once and kept as an index of those that any
question has.  Tasks then score whole blocks of documents, term at a time and
rarest first.  A document gets an accumulator only while the terms still to
come could lift it into the results; the documents that have one by then are
scored to the end exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from savings_engine.llm.sieve import build_sieve, passes
from savings_engine.llm.words import LOWER, byte_table, find_words, text_chunks
from savings_engine.session import fresh_folder

# ASCII letters and digits, and every byte of other characters.
TERM_BYTES = byte_table((*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)))

# Question terms that tasks hold at once; more questions are taken in turns.
BLOCK_TERMS = 1_000_000

# Score of a term before its weight: GAIN * tf / (tf + length / SCALE).
_GAIN, _SCALE, _LENGTH_STEPS = 1_000_000_000, 1000, 8


def _counted_terms(texts: pa.Array, keep: Callable[[np.ndarray], np.ndarray] | None) -> Iterator[tuple]:
    """Per run of texts: first and last row, terms of each text, and the places,
    hashes and counts of its distinct terms, of those that ``keep`` lets through."""
    for row, end, data, offsets in text_chunks(texts):
        words = find_words(data, offsets, TERM_BYTES)
        sizes = np.diff(words.first)
        owner = np.repeat(np.arange(end - row), sizes)
        hashes = words.hashes
        if keep is not None:
            kept = keep(hashes)
            owner, hashes = owner[kept], hashes[kept]
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        starts = np.flatnonzero(new)
        yield row, end, sizes, owner[starts], hashes[starts].view(np.int64), np.diff(np.append(starts, len(hashes)))


def _term_rows(keep: Callable[[np.ndarray], np.ndarray] | None = None) -> Callable:
    """For ``mapInArrow``: (id, text) to (id, size, terms, counts)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, sizes, owner, hashes, counts in _counted_terms(batch.column("text"), keep):
                ends = pa.array(np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column("id").slice(row, end - row),
                        "size": pa.array(sizes.astype(np.int64)),
                        "terms": pa.ListArray.from_arrays(ends, pa.array(hashes)),
                        "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64))),
                    }
                )

    return counted


def count_terms(rows: DataFrame, id_column: str, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``id``, ``size`` (terms with repeats), ``terms`` (hashes) and ``counts`` of every text."""
    kind = dict(rows.dtypes)[id_column]
    schema = f"id {kind}, size long, terms array<long>, counts array<long>"
    return rows.select(F.col(id_column).alias("id"), "text").mapInArrow(_term_rows(keep), schema)


@dataclass
class Questions:
    """A block of questions; question ``i`` has terms ``first[i]`` to ``first[i + 1]``.

    ``terms`` are places in ``vocabulary``, rarest first; ``weights`` hold
    their weight times their repeats in the question.
    """

    vocabulary: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _pack(rows: list) -> Questions:
    """Questions from rows of (key, [(documents, term, weight)]), terms sorted."""
    sizes = [len(row.terms) for row in rows]
    terms = np.array([t["term"] for row in rows for t in row.terms], np.int64)
    weights = np.array([t["weight"] for row in rows for t in row.terms], np.int64)
    vocabulary, places = np.unique(terms, return_inverse=True)
    return Questions(vocabulary, np.array([row.key for row in rows], np.int64), np.cumsum([0, *sizes]), places, weights)


def length_norms(sizes: np.ndarray, documents: int, total: int) -> np.ndarray:
    """25 for a text without words to 100 for one of average length, and so on."""
    found, back = np.unique(sizes, return_inverse=True)
    # Python's integers, for the products can pass 64 bits.
    return np.array([100 - 75 + 75 * int(n) * documents // max(total, 1) for n in found], np.int64)[back]


class Block:
    """Some documents with an index of their terms, both by document and by term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: np.ndarray, documents: int, total: int):
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
        sizes = terms.value_lengths().to_numpy()
        hashes = terms.flatten().to_numpy()
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        owner = np.repeat(np.arange(len(sizes)), sizes)[known]
        norms = length_norms(batch.column("size").to_numpy(), documents, total)[owner]
        counts = counts[known]
        self.ids = batch.column("id").to_numpy(zero_copy_only=False)
        self.terms = place[known]
        self.gains = (_GAIN * counts) // (_SCALE * counts + _LENGTH_STEPS * norms)
        self.rows = np.searchsorted(owner, np.arange(len(sizes) + 1))
        order = np.argsort(self.terms, kind="stable")
        self.listed, self.listed_gains = owner[order], self.gains[order]
        self.lists = np.searchsorted(self.terms[order], np.arange(len(vocabulary) + 1))
        # The most that a term adds to any of these documents.
        self.most = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(self.most, self.terms, self.gains)

    def finish(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What ``terms`` add to each of ``documents``, from the documents' own lists."""
        of_term = np.zeros(len(self.most), np.int64)
        of_term[terms] = weights
        begins, sizes = self.rows[documents], np.diff(self.rows)[documents]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(begins - ends + sizes, sizes)
        sums = np.zeros(ends[-1] + 1, np.int64)
        np.cumsum(of_term[self.terms[places]] * self.gains[places], out=sums[1:])
        return sums[ends] - sums[ends - sizes]

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``top`` of one question, and their scores.

        ``least`` is a score that the last of the results is known to reach.
        """
        scores = np.zeros(len(self.ids), np.int64)
        left = np.append(np.cumsum((weights * self.most[terms])[::-1])[::-1], 0)
        done, check = 0, 1
        while done < len(terms):
            if done == check:
                check *= 2
                if np.count_nonzero(scores) >= top:
                    least = max(least, int(np.partition(scores, -top)[-top]))
            if left[done] < least:
                break
            place = terms[done]
            listed = slice(self.lists[place], self.lists[place + 1])
            scores[self.listed[listed]] += weights[done] * self.listed_gains[listed]
            done += 1
        found = np.flatnonzero((scores > 0) & (scores + left[done] >= least))
        totals = scores[found]
        if len(found) and done < len(terms):
            totals = totals + self.finish(found, terms[done:], weights[done:])
        if len(found) > top:
            bar = np.partition(totals, -top)[-top]
            found, totals = found[totals >= bar], totals[totals >= bar]
        return found, totals


def _rank_blocks(questions, documents: int, total: int, top: int) -> Callable:
    """For ``mapInArrow``: index rows to the best documents of each block."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Questions = questions.value
        known = [np.empty(0, np.int64)] * len(asked.keys)
        for batch in batches:
            block = Block(batch, asked.vocabulary, documents, total)
            keys, ids, scores = [], [], []
            for i, key in enumerate(asked.keys):
                own = slice(asked.first[i], asked.first[i + 1])
                least = int(known[i][0]) if len(known[i]) == top else 1
                found, totals = block.best(asked.terms[own], asked.weights[own], top, least)
                if not len(found):
                    continue
                order = np.lexsort((block.ids[found], -totals))[:top]
                keys.append(np.full(len(order), key))
                ids.append(block.ids[found[order]])
                scores.append(totals[order])
                known[i] = np.sort(np.concatenate([known[i], totals[order]]))[-top:]
            if keys:
                columns = {"key": np.concatenate(keys), "doc_id": np.concatenate(ids), "score": np.concatenate(scores)}
                yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    return ranked


def term_weight(documents: int, holding: Column) -> Column:
    """Rare terms weigh more: 1000 times the logarithm of about documents / ``holding``."""
    return F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * holding + 1))).cast("long")


def _question_blocks(asked: DataFrame) -> Iterator[list]:
    """Rows of at most about ``BLOCK_TERMS`` terms at a time."""
    block, size = [], 0
    for row in asked.toLocalIterator():
        block.append(row)
        size += len(row.terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, questions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each row of
    ``questions`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``; equal scores are
    ordered by ``doc_id``, documents that share no term with the question are
    left out.  Terms are runs of letters and digits, A-Z taken as a-z.

    NULL and empty texts have no terms and appear nowhere.  Repeated questions
    count once; questions that share an id but not their text are ranked each
    on its own.  Documents without an id are not returned, but count in the
    statistics; repeated documents rank each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "term-index")
    asked = count_terms(questions.select("item_id", "text").distinct(), "item_id").filter("size > 0")
    asked.withColumn("key", F.monotonically_increasing_id()).write.parquet(f"{folder}/questions")
    asked = spark.read.parquet(f"{folder}/questions")
    wanted = asked.select("key", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("key", "t.terms", "t.counts")
    sieve = build_sieve(wanted.select("terms"))
    count_terms(docs, "doc_id", lambda hashes: passes(sieve.value, hashes)).write.parquet(f"{folder}/documents")
    index = spark.read.parquet(f"{folder}/documents")

    documents, total = index.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = index.select(F.explode("terms").alias("terms")).groupBy("terms").agg(F.count(F.lit(1)).alias("holding"))
    weighted = wanted.join(holding, "terms").withColumn("weight", term_weight(documents, F.col("holding")) * F.col("counts"))
    # Terms sort by the number of documents that hold them.
    entry = F.struct("holding", F.col("terms").alias("term"), "weight")
    packed = weighted.groupBy("key").agg(F.sort_array(F.collect_list(entry)).alias("terms"))
    packed.write.parquet(f"{folder}/weights")

    scored = spark.createDataFrame([], f"key long, doc_id {dict(docs.dtypes)['doc_id']}, score long")
    for block in _question_blocks(spark.read.parquet(f"{folder}/weights")):
        held = spark.sparkContext.broadcast(_pack(block))
        ranked = _rank_blocks(held, documents, total, top)
        scored = scored.union(index.filter("id is not null").mapInArrow(ranked, scored.schema))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "doc_id"))
    best = scored.withColumn("rank", rank).filter(F.col("rank") <= top)
    return best.join(asked.select("key", F.col("id").alias("item_id")), "key").select("item_id", "rank", "doc_id", "score")
