"""Mix the documents of several sources to target weights.

Every source is laid out as one stream of words, its documents in a random but
fixed order.  A source's quota is the part of the stream that the mix takes,
from the start and, past the end, once more from the start.  The quota is cut
into blocks, and a splitting tree divides the blocks of all sources among the
output shards: each node draws, without replacement, which of its blocks go
left (a multivariate hypergeometric draw), so shards get equal numbers of
blocks and every block goes to exactly one shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savings_engine.llm.totals import count_words, hashed_running_total

WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 4096
SHARD_BLOCKS = 16384


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words the mix should take from every source.

    Sources in code point order, NULL last, get ``weights`` in turn and share
    ``share`` times all words.  No target passes ``most`` times its source's
    size; what is cut off goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = np.array([weights[i % len(weights)] for i in range(len(names))], float)
    limit = most * np.array([sizes[s] for s in names], float)
    left, target, open_ = share * sum(sizes.values()), np.zeros(len(names)), np.ones(len(names), bool)
    while open_.any():
        target[open_] = left * weight[open_] / weight[open_].sum()
        full = open_ & (target >= limit)
        if not full.any():
            break
        target[full] = limit[full]
        left -= limit[full].sum()
        open_ &= ~full
    return dict(zip(names, target.tolist(), strict=True))


def split_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of every source (columns) in every shard (rows).

    Recursively halves the shards; the blocks for the left half are drawn
    without replacement from all blocks of the node.
    """
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    total = int(blocks.sum())
    draw = np.random.default_rng([seed, shards, total])
    taken = draw.multivariate_hypergeometric(blocks, total * left // shards, method="marginals")
    return np.vstack(
        [split_quotas(taken, left, 2 * seed + 1), split_quotas(blocks - taken, shards - left, 2 * seed + 2)]
    )


@dataclass(frozen=True)
class Quota:
    """One source's quota: its place in the block table, words and blocks."""

    index: int
    size: int
    target: float
    words: int
    blocks: int


def _overlap(start: Column, end: Column, limit: Column) -> Column:
    return F.greatest(F.least(end, limit) - start, F.lit(0))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    whole_documents: bool = False,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 17,
) -> DataFrame:
    """Decide how often, and into which shard, the mix takes every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Sizes are in words (runs of characters other than ASCII white
    space; a NULL text has none).  See :func:`source_targets` for the targets.

    Returns per input row ``doc_id``, ``size``, ``source_size``, ``target``
    (both its source's), ``taken`` (words taken, repeats counted, at most
    twice the size) and ``copies``, an array of 0 to 2 structs ``(shard,
    place, words)``; rows of a shard sorted by ``place`` are shuffled.  A
    source's quota ends inside one document: that one is taken in part, or
    with ``whole_documents`` taken whole if more than half of it is inside.
    Empty documents are never taken.  The same rows and seed always give the
    same mix, whatever their order.

    The driver holds one number per source and shard, so sources should be
    collections, not single documents.
    """
    rows = docs.select(
        "doc_id",
        "source",
        F.xxhash64("doc_id", F.lit(seed)).alias("key"),
        count_words(F.col("text")).alias("size"),
    ).checkpoint()
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share)
    quotas = {
        s: Quota(i, sizes[s], t, round(t), -(-round(t) // block_words)) for i, (s, t) in enumerate(targets.items())
    }
    blocks = np.array([q.blocks for q in quotas.values()], np.int64)
    shards = max(1, -(-int(blocks.sum()) // shard_blocks))
    cuts = np.cumsum(split_quotas(blocks, shards, seed), axis=0) if quotas else np.zeros((1, 0), np.int64)
    cuts = docs.sparkSession.sparkContext.broadcast(cuts)

    @F.pandas_udf("int")
    def shard_of(source: pd.Series, block: pd.Series) -> pd.Series:
        """The shard whose range of the source's permuted blocks holds the block."""
        out = np.zeros(len(source), np.int32)
        for index in source.unique():
            mine = (source == index).to_numpy()
            ends = cuts.value[:, index]
            count = int(ends[-1])
            step = next((k for k in range(int(count * 0.618) | 1, 2 * count + 3) if gcd(k, count) == 1), 1)
            permuted = (block[mine].to_numpy() * step + seed) % max(count, 1)
            out[mine] = np.searchsorted(ends, permuted, "right")
        return pd.Series(out)

    table = docs.sparkSession.createDataFrame(
        [(s, q.index, q.size, q.target, q.words) for s, q in quotas.items()],
        "from_source string, source_index int, source_size long, target double, quota long",
    )
    rows = hashed_running_total(rows, "source", "key", "size", "start")
    rows = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("from_source")))
    start, end, quota = F.col("start"), F.col("start") + F.col("size"), F.col("quota")
    again = quota - F.col("source_size")
    if whole_documents:
        words = [F.when(start + end < 2 * limit, F.col("size")).otherwise(0) for limit in (quota, again)]
    else:
        words = [_overlap(start, end, limit) for limit in (quota, again)]
    rows = rows.withColumn("first", words[0]).withColumn("second", words[1])

    def copy(number: int, taken: str) -> Column:
        at = F.least(start + number * F.col("source_size"), quota - 1)
        block = F.floor(at / block_words)
        return F.when(
            F.col(taken) > 0,
            F.struct(
                shard_of("source_index", block).alias("shard"),
                F.xxhash64("key", F.lit(number)).alias("place"),
                F.col(taken).alias("words"),
            ),
        )

    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("first") + F.col("second")).alias("taken"),
        F.array_compact(F.array(copy(0, "first"), copy(1, "second"))).alias("copies"),
    )
