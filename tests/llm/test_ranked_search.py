"""Ranked search against scoring every document for every question."""

import math
import random
import re
from collections import Counter

import pytest

from savings_engine.llm import ranking
from savings_engine.llm.ranking import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, questions, top):
    """(question, rank) to (document, score), by scoring all documents."""
    counts = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = {}
    for item, text in questions:
        scores = []
        for i, c in counts:
            norm = 25 + 75 * c.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t in terms(text)
                if t in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return found


def ranked(frame):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in frame.collect()}


@pytest.mark.parametrize("block_terms", [1_000_000, 20])
def test_equals_scoring_all(spark, monkeypatch, block_terms):
    """Made-up words of very different frequency, equal texts, and several turns of questions."""
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block_terms)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[i][1].upper()) for i in range(50)]
    questions = [(i, "; ".join(rng.choices(words, weights, k=rng.randrange(1, 30)))) for i in range(25)]
    found = search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(questions, "item_id long, text string"),
        top=7,
    )
    assert ranked(found) == score_all(docs, questions, 7)


def test_odd_documents(spark, odd_documents):
    questions = [(1, "QUITE short, thing7"), (2, None), (3, "..."), (4, "unheard of"), (5, "nobody word1"), (1, "QUITE short, thing7")]
    asked = spark.createDataFrame([(*q, 3) for q in questions], "item_id long, text string, rank int")
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert ranked(search(odd_documents, asked)) == score_all(docs, questions[:5], 10)
    assert search(odd_documents.limit(0), asked).count() == 0
    assert search(odd_documents, asked.limit(0)).count() == 0
