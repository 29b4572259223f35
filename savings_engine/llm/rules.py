"""Quality rules: learned decision lists over text statistics.

A decision list is an ordered set of rules, each a conjunction of thresholds
such as ``symbol_share > 0.1 and mean_word > 9``.  Rules are learned one after
the other from labelled documents: a rule is grown on two thirds of the rows,
pruned on the rest, and the rows it covers are set aside before the next one.
The result is one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savings_engine.llm.words import byte_table, find_words, mix, text_chunks

# Labelled rows used to learn rules; more are sampled by a hash of their id.
SAMPLE_ROWS = 20_000
# A rule must be right this often on the rows that prune it.
LEAST_PRECISION = 0.9
LEAST_ROWS = 5

_SYMBOLS = byte_table(tuple(b"#*$%&|<>"))
_DIGITS = byte_table(tuple(b"0123456789"))
_CAPITALS = byte_table(tuple(range(0x41, 0x5B)))
_STOPS = byte_table(tuple(b".!?"))
_NO_BREAK = ~byte_table((0x0A,))

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capitals",
    "n_stops",
    "n_distinct_words",
)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _owned(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of characters other than ASCII white space, taken as written.
    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words in runs of five that the text has twice
    or more.  A NULL text has zeros.
    """
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                n = end - row
                words = find_words(data, offsets, lower=False)
                owner = np.repeat(np.arange(n), np.diff(words.first))
                known = np.unique(_owned(words.hashes, owner), return_index=True)[1]
                runs, starts = words.windows(5)
                _, back, times = np.unique(_owned(runs, owner[starts]), return_inverse=True, return_counts=True)
                again = starts[times[back] > 1]
                edges = np.bincount(again, minlength=len(owner) + 6) - np.bincount(again + 5, minlength=len(owner) + 6)
                lines = find_words(data, offsets, _NO_BREAK, lower=False)
                filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
                line_owner = np.repeat(np.arange(n), np.diff(lines.first))[filled]
                distinct = np.unique(_owned(lines.hashes[filled], line_owner), return_index=True)[1]
                n_lines = np.bincount(line_owner, minlength=n)
                letters = np.zeros(len(data) + 1, np.int32)
                letters[words.starts] += 1
                letters[words.ends] -= 1
                inside = np.cumsum(letters[:-1]) > 0
                columns = [
                    np.diff(words.first),
                    _per_text(inside & ((data & 0xC0) != 0x80), offsets),
                    _per_text(_SYMBOLS[data], offsets),
                    n_lines - np.bincount(line_owner[distinct], minlength=n),
                    _per_text(np.cumsum(edges)[: len(owner)] > 0, words.first),
                    n_lines,
                    _per_text(_DIGITS[data], offsets),
                    _per_text(_CAPITALS[data], offsets),
                    _per_text(_STOPS[data], offsets),
                    np.bincount(owner[known], minlength=n),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], *(pa.array(c.astype(np.int64)) for c in columns)], schema.names
                )

    return docs.select("doc_id", "text").mapInArrow(count, schema)


# What rules may test, as shares of the text's size so that length alone
# decides little.
FEATURES = {
    "words": "double(n_words)",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """One threshold: ``feature > value`` if ``above``, else ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] > self.value if self.above else rows[self.feature] <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        covered &= condition.holds(rows)
    return covered


def _best_condition(rows: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that gains most information about ``bad`` rows."""
    p, n = bad.sum(), (~bad).sum()
    base = np.log2(p / (p + n))
    best: tuple[float, Condition | None] = (0.0, None)
    for name, values in rows.items():
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(ordered[1:] > ordered[:-1])
        if not len(cut):
            continue
        low_p, low_all = hits[cut], cut + 1
        for above, pos, all_ in ((False, low_p, low_all), (True, p - low_p, p + n - low_all)):
            gain = np.where(pos > 0, pos * (np.log2(np.maximum(pos, 1e-9) / all_) - base), -1.0)
            at = int(gain.argmax())
            if gain[at] > best[0] + 1e-9:
                middle = float((ordered[cut[at]] + ordered[cut[at] + 1]) / 2)
                best = (float(gain[at]), Condition(name, above, middle))
    return best


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, most: int = 12, seed: int = 3) -> list[Rule]:
    """Learn an ordered list of rules that cover ``bad`` rows and few others."""
    rules: list[Rule] = []
    part = np.random.default_rng(seed).permutation(len(bad)) % 3 > 0
    open_ = np.ones(len(bad), bool)
    while len(rules) < most:
        inside, rule = open_ & part, ()
        while (bad & inside).any() and (inside & ~bad).any() and len(rule) < 5:
            _, condition = _best_condition({k: v[inside] for k, v in rows.items()}, bad[inside])
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.holds(rows)
        test = open_ & ~part

        def worth(candidate: Rule, test: np.ndarray = test) -> float:
            covered = _covers(candidate, rows) & test
            p, n = (covered & bad).sum(), (covered & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        covered = _covers(rule, rows) & open_
        checked = covered & test
        if checked.sum() < LEAST_ROWS or (checked & bad).sum() < LEAST_PRECISION * checked.sum():
            break
        rules.append(rule)
        open_ &= ~covered
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """The number of the first rule that a row of statistics meets, else NULL."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for c in rule:
            value = F.expr(FEATURES[c.feature])
            test &= (value > c.value) if c.above else (value <= c.value)
        chosen = F.when(test, F.lit(number)).otherwise(chosen)
    return chosen


def fit_quality_rules(statistics: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules for low quality from labelled documents.

    ``labels`` needs ``doc_id`` and ``quality`` (0 is low); NULLs and
    documents without a label are left out.  Of more than ``rows`` labelled
    documents about so many are used, chosen by a hash of their id.
    """
    labels = labels.select("doc_id", "quality").filter("doc_id is not null and quality is not null")
    features = [F.expr(e).alias(name) for name, e in FEATURES.items()]
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    known = statistics.join(labels, "doc_id").select(place.alias("place"), (F.col("quality") == 0).alias("bad"), *features)
    share = min(1.0, rows / max(known.count(), 1))
    found = known.filter(F.col("place") < int(share * 2**32)).toPandas()
    found = found.sort_values(list(found.columns), ignore_index=True)
    if found.empty:
        return []
    return learn_rules({k: found[k].to_numpy(float) for k in FEATURES}, found["bad"].to_numpy(bool))
