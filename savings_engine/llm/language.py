"""Language of documents, word by word, with a linear-chain random field.

Every word gets a score per language from its affixes, its letter trigrams and
a lexicon entry if it has one.  Learned transitions tie neighbouring words
together, and the forward-backward algorithm turns both into probabilities, so
a text that switches language is labelled run by run.  A document's language
is the one with the highest mean probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savings_engine.llm.words import LOWER, Words, byte_table, find_words, text_chunks, text_of

UNKNOWN = "und"
# Bounds of the training sample: documents per language, and characters of each;
# of a longer text, its middle is used.
SAMPLE_DOCUMENTS = 250
SAMPLE_CHARS = 50_000
# Words that one chain links; a longer text is several chains.
CHAIN_WORDS = 64
# A word is in the lexicon if the sample has it this often.
LEXICON_COUNT = 3

_BITS = 16
_LETTERS = byte_table((*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)))


def _slot(values: np.ndarray, kind: int) -> np.ndarray:
    """Place of a feature in the weight table."""
    return ((values.astype(np.uint32) * np.uint32(8) + np.uint32(kind)) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)


def _lexicon_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BITS)).astype(np.uint32)


def _affixes(words: Words) -> list[np.ndarray]:
    """Slots of the first and last one to three letters of every word."""
    slots = []
    last = len(words.data) - 1
    sizes = words.ends - words.starts
    for kind, origin, step in ((0, words.starts, 1), (3, words.ends - 1, -1)):
        value = np.zeros(len(sizes), np.uint32)
        for k in range(3):
            letter = LOWER[words.data[np.clip(origin + step * k, 0, last)]].astype(np.uint32)
            value = value * np.uint32(256) + np.where(sizes > k, letter, 0).astype(np.uint32)
            slots.append(_slot(value, kind + k))
    return slots


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all letter trigrams inside words, and how many each word has."""
    counts = np.maximum(words.ends - words.starts - 2, 0)
    begins = np.cumsum(counts) - counts
    at = np.arange(int(counts.sum())) + np.repeat(words.starts - begins, counts)
    letters = LOWER[words.data].astype(np.uint32)
    codes = letters[:-2] * np.uint32(65536) + letters[1:-1] * np.uint32(256) + letters[2:]
    return _slot(codes, 6)[at], counts


@dataclass
class LanguageModel:
    """Weights of a trained field: features, lexicon and transitions by language."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    known: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Score of every language for every word on its own."""
        total = self.lexicon[np.where(self.known[_lexicon_slot(words.hashes)], _lexicon_slot(words.hashes), 0)]
        total = total * self.known[_lexicon_slot(words.hashes)][:, None]
        for slots in _affixes(words):
            total += self.weights[slots]
        slots, counts = _trigrams(words)
        some = counts > 0
        if len(slots):
            total[some] += np.add.reduceat(self.weights[slots], (np.cumsum(counts) - counts)[some], axis=0)
        return total


def forward_backward(
    scores: np.ndarray, first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label for every word, and expected transitions.

    Text ``t`` has words ``first[t]`` to ``first[t + 1]``.  All chains advance
    together, one word at a time.
    """
    counts = np.diff(first)
    pieces = -(-counts // CHAIN_WORDS)
    number = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(first[:-1], pieces) + number * CHAIN_WORDS
    sizes = np.minimum(np.repeat(first[1:], pieces) - starts, CHAIN_WORDS)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + 1e-30
    move = np.exp(transitions)
    ahead = np.empty_like(emit)
    pairs = np.zeros_like(move)
    longest = int(sizes[0]) if len(sizes) else 0
    active = [int(np.searchsorted(-sizes, -t, "left")) for t in range(longest)]  # chains with a word t
    state = None
    for t in range(longest):
        at = starts[: active[t]] + t
        state = (state[: len(at)] @ move) * emit[at] if t else emit[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    after = np.ones((0, emit.shape[1]))
    for t in range(longest - 1, -1, -1):
        count = active[t]
        after = np.vstack([after, np.ones((count - len(after), emit.shape[1]))])
        at = starts[:count] + t
        coming = emit[at] * after
        if t:
            before = ahead[at - 1]
            scale = ((before @ move) * coming).sum(axis=1, keepdims=True)
            pairs += before.T @ (coming / scale) * move
        joint = ahead[at] * after
        ahead[at] = joint / joint.sum(axis=1, keepdims=True)
        after = coming @ move.T
        after /= after.sum(axis=1, keepdims=True)
    return ahead, pairs


def fit_language_model(texts: list[str], labels: list[str], rounds: int = 4, seed: int = 5) -> LanguageModel:
    """Train the field on labelled texts; every word of a text has its label.

    Short runs of words from different texts are joined into chains, so the
    transitions learn that languages switch, but seldom.
    """
    languages = sorted(set(labels))
    count, size = len(languages), 1 << _BITS
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    column = pa.array([texts[i] for i in order], pa.string())
    gold = np.array([languages.index(labels[i]) for i in order])
    model = LanguageModel(
        languages,
        np.zeros((size, count), np.float32),
        np.zeros((size, count), np.float32),
        np.zeros(size, bool),
        np.zeros((count, count)),
    )
    batches = []
    seen = np.zeros(size, np.int64)
    for row, end, data, offsets in text_chunks(column, 1 << 17):
        words = find_words(data, offsets, _LETTERS)
        if len(words.hashes):
            batches.append((words, np.repeat(gold[row:end], np.diff(words.first))))
            seen += np.bincount(_lexicon_slot(words.hashes), minlength=size)
    model.known = seen >= LEXICON_COUNT
    past = [np.full(x.shape, 1e-6) for x in (model.weights, model.lexicon, model.transitions)]

    def learn(which: int, table: np.ndarray, gradient: np.ndarray) -> None:
        past[which] += gradient**2
        table += (0.3 * gradient / np.sqrt(past[which])).astype(table.dtype)

    for _ in range(rounds):
        for words, label in batches:
            n = len(label)
            run = np.arange(n) // 12
            place = np.argsort(rng.permutation(run[-1] + 1)[run], kind="stable")
            scores = model.scores(words)
            found, pairs = forward_backward(scores[place], np.array([0, n]), model.transitions)
            error = np.zeros((n, count))
            error[place] = -found
            error[np.arange(n), label] += 1
            error /= np.sqrt(n)
            shuffled = label[place]
            inner = np.arange(1, n) % CHAIN_WORDS > 0
            true = np.bincount((shuffled[:-1] * count + shuffled[1:])[inner], minlength=count * count)
            learn(2, model.transitions, (true.reshape(count, count) - pairs) / np.sqrt(n) - 0.01 * model.transitions)
            trigrams, each = _trigrams(words)
            slots = np.concatenate([*_affixes(words), trigrams])
            owner = np.concatenate([np.tile(np.arange(n), 6), np.repeat(np.arange(n), each)])
            entries = _lexicon_slot(words.hashes)
            gradient = np.empty((size, count))
            lexical = np.empty((size, count))
            for k in range(count):
                gradient[:, k] = np.bincount(slots, error[owner, k], size)
                lexical[:, k] = np.bincount(entries, error[:, k], size) * model.known
            learn(0, model.weights, gradient - 1e-4 * model.weights)
            learn(1, model.lexicon, lexical - 1e-4 * model.lexicon)
    return model


def sample_texts(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> tuple[list[str], list[str]]:
    """Texts and languages of at most ``documents`` documents of every language,
    chosen by a hash of the text.

    A text of more than ``SAMPLE_CHARS`` characters gives that many from its
    middle, as a book may begin and end with notes in another language.
    """
    start = F.greatest(F.floor((F.length("text") - SAMPLE_CHARS) / 2), F.lit(0)).cast("int") + 1
    rows = docs.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        F.col("text").substr(start, F.lit(SAMPLE_CHARS)).alias("text"),
        "lang",
        F.xxhash64("text", F.lit(5)).alias("draw"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    cuts = (
        rows.select("lang", "draw")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= documents)
        .groupBy("lang")
        .agg(F.max("draw").alias("cut"))
    )
    chosen = (
        rows.join(F.broadcast(cuts), "lang").filter("draw <= cut").dropDuplicates(["lang", "draw"]).orderBy("draw")
    )
    found = chosen.select("text", "lang").collect()
    return [r["text"] for r in found], [r["lang"] for r in found]


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Where
    whole rows should come back, ``doc_id`` can be a struct that holds the
    text, and ``text`` left out.
    Returns per input row ``doc_id``, ``lang_pred``, ``score`` (its mean
    probability over the words) and ``runs``, the languages of successive
    runs of words with their lengths.  A text that is NULL or has no letter,
    and any text if there is no model, is ``und`` with score 0 and no runs.
    """
    run_type = T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.IntegerType())])
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("runs", T.ArrayType(run_type)),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*(model.languages if model else ()), UNKNOWN], pa.string())
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_chunks(text_of(batch)):
                words = find_words(data, offsets, _LETTERS)
                first, n = words.first, end - row
                best, score = np.full(n, len(names) - 1), np.zeros(n)
                kinds, sizes, cuts = np.empty(0, np.int64), np.empty(0, np.int32), np.zeros(n + 1, np.int32)
                some = np.flatnonzero(lettered[row:end] & (np.diff(first) > 0))
                if model and len(some):
                    found, _ = forward_backward(model.scores(words), first, model.transitions)
                    sums = np.vstack([np.zeros(found.shape[1]), np.cumsum(found, axis=0)])
                    means = (sums[first[some + 1]] - sums[first[some]]) / np.diff(first)[some][:, None]
                    best[some] = means.argmax(axis=1)
                    score[some] = np.clip(means.max(axis=1), 0, 1)
                    kind = found.argmax(axis=1)
                    new = np.ones(len(kind), bool)
                    new[1:] = kind[1:] != kind[:-1]
                    new[first[:-1][np.diff(first) > 0]] = True
                    at = np.flatnonzero(new)
                    kinds, sizes = kind[at], np.diff(np.append(at, len(kind))).astype(np.int32)
                    cuts = np.searchsorted(at, first).astype(np.int32)
                runs = pa.StructArray.from_arrays([names.take(pa.array(kinds)), pa.array(sizes)], ["lang", "words"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[row:end],
                        names.take(pa.array(best)),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(cuts), runs),
                    ],
                    schema.names,
                )

    whole = "text" not in docs.columns
    lettered = F.coalesce(F.col("doc_id.text" if whole else "text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", *([] if whole else ["text"]), lettered.alias("lettered")).mapInArrow(label, schema)
