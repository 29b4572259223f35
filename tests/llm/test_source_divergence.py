"""Source distances against sums over every word."""

import random
import re
from collections import Counter, defaultdict

import pytest

from savings_engine.llm import divergence
from savings_engine.llm.divergence import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def price(p, q):
    return (p - q) ** 2 // (p + q)


def sum_over_words(rows, least_docs, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    found = []
    for lang, docs in holding.items():
        kept = [w for w, n in docs.items() if n >= least_docs]

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        sources = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for s, p in sources.items():
            pairs = [(-sum(price(p[w], q[w]) for w in kept), o.encode()) for o, q in sources.items() if o != s]
            words = [(-price(p[w], whole[w]), w.encode()) for w in kept if counts[lang, s][w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                found += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(32, 64), (2, 5)])
def test_equals_sum_over_words(spark, monkeypatch, blocks):
    """Made-up texts of seven sources, also with blocks that cut words and sources."""
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", blocks[0])
    monkeypatch.setattr(divergence, "BLOCK_WORDS", blocks[1])
    rng = random.Random(7)
    words = ["Été", "über", "ПРИВЕТ", "a-b", "x1y", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnop")]
    rows = []
    for i in range(300):
        source = rng.randrange(7)
        mine = words[source * 3 : source * 3 + 40]
        text = " ".join(rng.choices(mine, [1 / (k + 1) for k in range(len(mine))], k=rng.randrange(0, 40)))
        rows.append((rng.choice(["en", "fr", None]), f"s{source}" if source else None, text))
    rows += [("en", "silent", None), ("xx", "a", "one word"), ("xx", "b", None)]
    frame = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    found = source_divergence(frame, least_docs=10, top_words=4)
    assert sorted(map(tuple, found.collect())) == sum_over_words(rows, 10, 4)


def test_odd_documents(odd_documents):
    rows = [(r.lang, r.source, r.text) for r in odd_documents.collect()]
    found = source_divergence(odd_documents, least_docs=2)
    assert sorted(map(tuple, found.collect())) == sum_over_words(rows, 2, 10)
    assert source_divergence(odd_documents.limit(0)).count() == 0
