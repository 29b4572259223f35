"""Benchmark passages in documents, found with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: words of letters,
digits and non-ASCII characters, A-Z as a-z, one space between them.  Every
window of consecutive item words becomes one pattern of the automaton, which
reads each document once and reports all windows in it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savings_engine.llm.words import byte_table, runs, text_chunks

# Characters of benchmark text behind one automaton (about 200 MB in a task at
# most).  A larger benchmark is split into several, each with its own pass.
AUTOMATON_CHARS = 250_000

_SEPARATORS = (*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))
_NORMAL = bytes(0x20 if b in _SEPARATORS else b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
_WORD_BYTES = ~byte_table(_SEPARATORS)

_COVER = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_automata: dict[str, ahocorasick.Automaton | None] = {}


def normalised(raw: bytes) -> bytes:
    """Lower-case words with one space before and after each."""
    return b" " + b" ".join(raw.translate(_NORMAL).split()) + b" "


def item_windows(text: str | None, size: int) -> set[bytes]:
    """Every run of ``size`` words; all words if there are fewer, but not none."""
    words = (text or "").encode().translate(_NORMAL).split()
    if not words:
        return set()
    return {b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))}


def _parts(benchmark: DataFrame, size: int) -> Iterator[dict[bytes, list[str]]]:
    """Windows with the ids of their items, a bounded number at a time."""
    windows: dict[bytes, set[str]] = defaultdict(set)
    chars = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for window in item_windows(text, size):
            windows[window].update([] if item is None else [item])
        chars += len(text or "")
        if chars >= AUTOMATON_CHARS:
            yield {k: sorted(v) for k, v in windows.items()}
            windows, chars = defaultdict(set), 0
    yield {k: sorted(v) for k, v in windows.items()}


def _automaton(key: str, windows: dict[bytes, list[str]]) -> ahocorasick.Automaton | None:
    """The automaton of one part, built once per Python worker."""
    if key not in _automata:
        _automata.clear()
        built = ahocorasick.Automaton()
        for window, items in windows.items():
            built.add_word(window.decode("latin-1"), (len(window), items))
        if windows:
            built.make_automaton()
        _automata[key] = built if windows else None
    return _automata[key]


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint ranges covering the same places."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _spans(raw: np.ndarray, cover: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges as character offsets into the original text."""
    starts, ends = runs(_WORD_BYTES[raw], np.array([0, len(raw)]))
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return [(int(chars[starts[a]]), int(chars[ends[b - 1]])) for a, b in cover]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of every document that lie in a benchmark window.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  A window is ``window``
    consecutive words of an item; an item with fewer words, but not none, is
    one window.

    Returns per input row ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any window), ``items`` (sorted ids, as strings, of the items with a
    window in the document) and ``spans`` (where the hit words lie in the
    original text, in characters, end exclusive).  A NULL or empty text has
    no words; NULL or empty items match nothing, and an item without an id
    marks words but is not listed.
    """
    fields = [
        docs.schema["doc_id"],
        T.StructField("text", T.StringType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("cover", _COVER),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", _SPANS),
    ]
    schema = T.StructType(fields)
    rows = docs.select("doc_id", "text").select(
        "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields[2:])
    )

    def scanner(key: str, part):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(key, part.value)
            for batch in batches:
                counts, covers, lists, places = [], [], [], []
                before = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
                for _, _, data, offsets in text_chunks(batch.column(1)):
                    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                        raw = data[start:end]
                        text = normalised(raw.tobytes())
                        counts.append(max(text.count(b" ") - 1, 0) if len(text) > 2 else 0)
                        cover, items = next(before)
                        cover, items = [(c["first"], c["end"]) for c in cover or ()], set(items or ())
                        hits = list(automaton.iter(text.decode("latin-1"))) if automaton else ()
                        if hits:
                            blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
                            ends = np.array([e for e, _ in hits])
                            sizes = np.array([size for _, (size, _) in hits])
                            firsts = np.searchsorted(blanks, ends - sizes + 1).tolist()
                            cover += zip(firsts, np.searchsorted(blanks, ends).tolist(), strict=True)
                            items.update(item for _, (_, found) in hits for item in found)
                        cover = _merged(cover)
                        covers.append([{"first": a, "end": b} for a, b in cover])
                        lists.append(sorted(items))
                        places.append([{"start": a, "end": b} for a, b in _spans(raw, cover)] if cover else [])
                types = batch.schema
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        batch.column(1),
                        pa.array(counts, pa.int64()),
                        pa.array(covers, types.field(3).type),
                        pa.array(lists, types.field(4).type),
                        pa.array(places, types.field(5).type),
                    ],
                    schema.names,
                )

        return scan

    for windows in _parts(benchmark, window):
        part = docs.sparkSession.sparkContext.broadcast(windows)
        rows = rows.mapInArrow(scanner(uuid4().hex, part), schema)
    n_hit = F.aggregate("cover", F.lit(0).cast("long"), lambda total, c: total + c["end"] - c["first"])
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans")
