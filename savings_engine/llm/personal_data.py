"""Personal data in documents: exact formats plus a learned candidate filter.

Strict patterns find e-mail and IP addresses, card and phone numbers.  Looser
generators then propose many overlapping spans for other ways to write them
(``name at host dot com``, ``(0171) 555-0199``, IPv6).  Boosted trees score
the proposals from their format and surroundings, and those above a threshold
calibrated for precision are added where they touch nothing found before.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from savings_engine.llm.words import byte_table, text_chunks

KINDS = ("email", "ip", "card", "phone")

# Share of accepted proposals that must be right on held-out examples.
PRECISION = 0.98
EXAMPLES = 6000

Span = tuple[int, int, int]  # kind, start, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAY_HAVE = byte_table(tuple(b"0123456789@([{"))


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their ``@``: the longest name before it, the longest host after it."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        host = _DOMAIN.match(text, sign + 1)
        start = sign
        while host and start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < sign:
            done = host.end()
            yield start, done
        sign = text.find("@", max(sign + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict formats by kind, then start.

    Matches of one kind do not overlap.  An address with a part over 255, a
    card number without 13 to 19 digits or with a wrong check digit, and a
    phone number without 9 to 15 digits are dropped.
    """
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = digits_of(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


_AT = r"\s?(?:@|[(\[{]\s?at\s?[)\]}])\s?"
_DOT = r"\s?(?:\.|[(\[{]\s?dot\s?[)\]}])\s?"
_GENERATORS = (
    (0, re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]+(?:{_DOT}[\w-]+)+", re.IGNORECASE)),
    (1, re.compile(r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])", re.IGNORECASE)),
    (2, re.compile(r"(?<![\w.,-])[0-9]{2,6}(?:[ ./_-]{1,3}[0-9]{2,6}){2,5}(?![\w-])")),
    (3, re.compile(r"(?<![\w.,-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,3}[0-9]{2,8}){1,4}(?![\w-])")),
    (3, re.compile(r"(?<![\w.,-])[0-9]{7,15}(?![\w-])")),
)


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; they can overlap."""
    return [(kind, *m.span()) for kind, pattern in _GENERATORS for m in pattern.finditer(text)]


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal, as numbers."""
    kind, start, end = span
    part = text[start:end]
    digits = digits_of(part)
    groups = re.findall(r"[0-9]+", part)
    before, after = text[max(0, start - 16) : start], text[end : end + 16]
    year = any(len(g) == 4 and g[:2] in ("19", "20") for g in groups)
    return [
        kind,
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        len(groups[-1]) if groups else 0,
        float(len(digits) >= 13 and passes_luhn(digits)),
        float(part.startswith(("(", "0"))),
        float("(" in part),
        part.count("."),
        part.count("-") + part.count(" "),
        part.count("/"),
        part.count(":"),
        float(year),
        sum(c.isalpha() for c in part) / len(part),
        sum(c.isdigit() for c in before + after),
        float(before.rstrip().endswith((":", "=", "#"))),
        float(bool(re.search(r"[(\[{]\s?(?:at|dot)\s?[)\]}]", part, re.IGNORECASE))),
    ]


@dataclass
class BoostedTrees:
    """Small regression trees added up to a log-odds score."""

    trees: list
    threshold: float = 0.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in self.trees:
            total += _leaf_values(tree, rows)
        return total


def _leaf_values(tree, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    feature, cut, low, high = tree
    return np.where(rows[:, feature] <= cut, _leaf_values(low, rows), _leaf_values(high, rows))


def _grow(rows: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int):
    """A tree that follows the loss downhill (Newton steps in its leaves)."""
    value = 0.3 * slope.sum() / (weight.sum() + 1.0)
    best, split = 1e-6, None
    for feature in range(rows.shape[1]) if depth else ():
        for cut in np.unique(rows[:, feature])[:-1]:
            low = rows[:, feature] <= cut
            g, h = slope[low].sum(), weight[low].sum()
            gain = g**2 / (h + 1) + (slope.sum() - g) ** 2 / (weight.sum() - h + 1) - slope.sum() ** 2 / (weight.sum() + 1)
            if gain > best:
                best, split = gain, (feature, cut, low)
    if split is None:
        return value
    feature, cut, low = split
    return feature, cut, _grow(rows[low], slope[low], weight[low], depth - 1), _grow(rows[~low], slope[~low], weight[~low], depth - 1)


def fit_trees(rows: np.ndarray, right: np.ndarray, rounds: int = 25, depth: int = 3) -> BoostedTrees:
    """Boost on two thirds of the examples and set the threshold on the rest:
    the lowest one, even odds at least, at which accepted proposals are right
    often enough."""
    test = np.arange(len(rows)) % 3 == 0
    model, total = BoostedTrees([]), np.zeros((~test).sum())
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        tree = _grow(rows[~test], right[~test] - chance, chance * (1 - chance), depth)
        model.trees.append(tree)
        total += _leaf_values(tree, rows[~test])
    scores = model.score(rows[test])
    order = np.argsort(-scores)
    precision = np.cumsum(right[test][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= PRECISION)
    model.threshold = max(float(scores[order][good[-1]]), 0.0) if len(good) else np.inf
    return model


# Ways to write personal data that the strict patterns miss, and look-alikes:
# dates, times, versions, amounts, order numbers, numbers with a wrong check
# digit.  9 stands for any digit, x for a hexadecimal one, w for a word.
PERSONAL = (
    "w.w (at) w.com", "w [at] w [dot] org", "w99 (at) w (dot) net", "w @ w.com",
    "xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx", "xxxx:xxx::xx:xxxx:xxxx",
    "(999) 999-9999", "999-999-9999", "(0999) 999999", "0999 9999999", "0999/9999999", "09 99 99 99 99", "999.999.9999",
    "LLLL.LLLL.LLLL.LLLL", "LLLL/LLLL/LLLL/LLLL", "LLLL  LLLL  LLLL  LLLL",
)
LOOK_ALIKES = (
    "2099-09-09", "09.09.2099", "09/09/1999", "1999-2009", "2019 2020 2021", "09:99:99", "9:99:99", "99.99.99", "9999999",
    "99999999", "999999999999", "9999999999", "99 999 999", "999 999", "9999 9999 9999 9999", "9999999999999999",
    "9999.9999.9999.9999", "9999/9999/9999/9999", "99 - 99", "99-99", "99/99/99", "999999-99", "9999-9999", "99 99 99",
    "9999 99 99", "99 999 999 999", "999.999.999",
)


def made_examples(count: int = EXAMPLES, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Described proposals in invented text, and which are personal data."""
    rng = np.random.default_rng(seed)

    def word() -> str:
        return "".join(rng.choice(list("abdeghilmnorstu"), rng.integers(2, 9)))

    def fill(shape: str) -> str:
        out = re.sub("w", lambda _: word(), re.sub("9", lambda _: str(rng.integers(10)), shape)) if "L" not in shape else shape
        out = re.sub("x", lambda _: "0123456789abcdef"[rng.integers(16)], out)
        if "L" in out:
            body = "".join(str(d) for d in rng.integers(0, 10, 15))
            digits = iter(next(body + str(d) for d in range(10) if passes_luhn(body + str(d))))
            out = re.sub("L", lambda _: next(digits), out)
        return out

    rows, right = [], []
    for number in range(count):
        personal = number % 2 == 0
        shapes = PERSONAL if personal else LOOK_ALIKES
        middle = fill(shapes[rng.integers(len(shapes))])
        if not personal and len(digits_of(middle)) >= 13 and passes_luhn(digits_of(middle)):
            continue
        before = " ".join(word() for _ in range(3)) + (": " if rng.random() < 0.2 else " ")
        text = before + middle + " " + " ".join(word() for _ in range(3))
        for span in proposals(text):
            rows.append(describe(text, span))
            right.append(personal and (span[1], span[2]) == (len(before), len(before) + len(middle)))
    return np.array(rows, float), np.array(right, float)


@cache
def candidate_model() -> BoostedTrees:
    return fit_trees(*made_examples())


def _touches(starts: list[int], ends: list[int], start: int, end: int) -> bool:
    """Whether a span touches one of those given by ascending starts and ends."""
    at = bisect_right(ends, start)
    return at < len(starts) and starts[at] < end


def add_spans(text: str, found: list[Span], model: BoostedTrees) -> list[Span]:
    """Accepted proposals that touch no span in ``found``, best first."""
    strict = sorted((a, b) for _, a, b in found)
    # Spans of different kinds may overlap; the furthest end so far keeps the ends ascending.
    starts, ends = [a for a, _ in strict], list(accumulate((b for _, b in strict), max))
    spans = [s for s in proposals(text) if not _touches(starts, ends, s[1], s[2])]
    if not spans:
        return []
    scores = model.score(np.array([describe(text, s) for s in spans], float))
    added: list[Span] = []
    starts, ends = [], []
    for i in np.argsort(-scores, kind="stable"):
        _, start, end = spans[i]
        if scores[i] >= model.threshold and not _touches(starts, ends, start, end):
            added.append(spans[i])
            insort(starts, start)
            insort(ends, end)
    return added


def format_spans(spans: list[Span]) -> str:
    """``kind:start:end`` by kind, then start, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns per input row ``doc_id``, the number of strict matches per kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (of the
    strict spans) and ``spans`` (strict and added ones); spans are in
    characters, end exclusive.  A NULL text has none.
    """
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
            T.StructField("base_sha256", T.StringType()),
            T.StructField("spans", T.StringType()),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(candidate_model())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                sums = np.concatenate([[0], np.cumsum(_MAY_HAVE[data])])[offsets]
                counts, hashes, texts = np.zeros((4, end - row), np.int64), [], []
                for i in range(end - row):
                    strict, added = [], []
                    if sums[i + 1] > sums[i]:
                        text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                        strict = strict_spans(text)
                        added = add_spans(text, strict, shared.value)
                    for kind, _, _ in strict:
                        counts[kind, i] += 1
                    hashes.append(hashlib.sha256(format_spans(strict).encode()).hexdigest())
                    texts.append(format_spans(strict + added))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], *map(pa.array, counts), pa.array(hashes), pa.array(texts)], schema.names
                )

    return docs.select("doc_id", "text").mapInArrow(search, schema)
