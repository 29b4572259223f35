"""Corpus operators against plain rebuilds of their results on small, odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from savings_engine.llm import captures, jaccard, language, mixing, page_text, personal_data, repeats, rules, token_files
from savings_engine.llm.contamination import find_benchmark_passages
from savings_engine.llm.token_files import PieceEncoder
from savings_engine.session import fresh_folder
from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_documents(odd_documents):
    found = jaccard.similar_documents(odd_documents, shingle_words=3, percent=90)
    groups = Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())
    assert groups == Counter(
        [(1, 118, 1), (2, 118, 1), (3, 118, 1), (4, 1, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 1, 4)]
        + [(9, 29_998, 9)] * 2
        + [(None, 2, None)]
    )
    assert jaccard.similar_documents(odd_documents.limit(0)).count() == 0


def test_chained_near_copies_form_one_component(spark):
    """Each text differs from the next by one word, so ends link only through others."""
    text = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(40):
        text[i * 2] = f"new{i}"
        rows.append((i, " ".join(text)))
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.component_id for r in found} == {0}


def test_benchmark_passages(spark, odd_documents):
    items = [(1, " ".join(f"WORD{i}" for i in range(50, 65))), (2, "quite short"), (3, None), (4, "..."), (None, "nobody knows")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(odd_documents, benchmark).collect()}
    assert (found[1].n_hit, found[1].items) == (15, ["1"])
    assert found[3].n_hit == 10 and found[5].n_words == 0
    assert (found[4].n_hit, found[4].items, [tuple(s) for s in found[4].spans]) == (2, ["2"], [(0, 11)])
    assert (found[None].n_hit, found[None].items) == (2, [])
    assert find_benchmark_passages(odd_documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_mix_meets_targets(spark, odd_documents):
    targets = mixing.source_targets({"b": 100, "a": 100, None: 1000})
    assert list(targets) == ["a", "b", None] and targets["a"] == targets["b"] == 200 and targets[None] == 1400
    rows = mixing.mix_sources(odd_documents, block_words=64, shard_blocks=20).collect()
    taken = Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(c.words for c in r.copies)
        taken[r.source_size, r.target] += r.taken
    assert all(abs(found - target) <= 1 for (_, target), found in taken.items())
    again = mixing.mix_sources(odd_documents.repartition(5), block_words=64, shard_blocks=20).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))
    assert mixing.mix_sources(odd_documents.limit(0)).count() == 0


def test_splitting_tree_deals_every_block():
    blocks = np.array([1000, 3, 0, 421])
    shards = mixing.split_quotas(blocks, 7, seed=1)
    assert (shards.sum(axis=0) == blocks).all() and np.ptp(shards.sum(axis=1)) <= 3


def test_token_files_round_trip(spark, odd_documents):
    path, file = fresh_folder(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = spark.createDataFrame([(20, "é　 a\x1cb,\x1c c  \n\n d\xa0 e ")], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").union(more)
    token_files.write_token_files(docs, path, file, end_id=2)
    found = token_files.read_token_index(spark, path).join(token_files.read_id_checksums(spark, path), ["file", "row"])
    tokenizer, start, expected = Tokenizer.from_file(file), 0, Counter()
    for doc_id, text in sorted(map(tuple, docs.collect()), key=lambda d: -1 if d[0] is None else d[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        start += len(ids)
    assert Counter((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in found.collect()) == expected


def test_workers_drop_pieces_after_encoding(spark, odd_documents):
    path, file = fresh_folder(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(odd_documents, path, file, end_id=2)
    with open(file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    tasks = spark.sparkContext.defaultParallelism

    def held(batches):
        for batch in batches:
            yield batch.set_column(0, "id", pa.array([token_files._encoder(definition.value).held] * len(batch), pa.int64()))

    found = spark.range(0, tasks, 1, tasks).mapInArrow(held, "id long").collect()
    assert [r.id for r in found] == [0] * tasks


def test_languages_and_switches(spark, odd_documents):
    # Two invented languages with their own letters.
    rng = np.random.default_rng(1)

    def text(letters, size):
        return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(size))

    labels = ["xx", "yy"] * 40
    model = language.fit_language_model([text("abcde" if x == "xx" else "efghi", 60) for x in labels], labels)
    rows = [(1, text("abcde", 30) + " " + text("efghi", 40)), (2, "123 ..."), (3, text("abcde", 5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [r.lang for r in found[1].runs] == ["xx", "yy"] and abs(found[1].runs[0].words - 30) <= 2
    assert (found[1].lang_pred, found[2].lang_pred, found[3].lang_pred) == ("yy", "und", "xx")
    none = language.identify_languages(odd_documents, None).collect()
    assert len(none) == 11 and {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_languages_of_long_texts_are_learned(spark):
    long = "note " * 10_000 + "lang " * 20_000 + "note " * 10_000
    docs = spark.createDataFrame([("short text", "xx"), (long, "yy"), ("", "zz")], "text string, lang string")
    texts, labels = language.sample_texts(docs)
    found = dict(zip(labels, texts, strict=True))
    assert found.keys() == {"xx", "yy"} and found["xx"] == "short text"
    assert len(found["yy"]) == language.SAMPLE_CHARS and set(found["yy"].split()) == {"lang"}


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    scores, move = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    found, _ = language.forward_backward(scores, np.array([0, 4, 5]), move)
    paths = np.array(np.meshgrid(*[[0, 1]] * 4)).reshape(4, -1).T
    weight = [np.exp(sum(scores[i, p[i]] for i in range(4)) + sum(move[p[i], p[i + 1]] for i in range(3))) for p in paths]
    expected = [sum(w for w, p in zip(weight, paths, strict=True) if p[i] == 0) / sum(weight) for i in range(4)]
    assert found[:4, 0] == pytest.approx(expected)


def test_shared_passages(odd_documents):
    found = {(r.doc_id, r.first_word, r.end_word, r.other_doc_id) for r in repeats.shared_passages(odd_documents).collect()}
    assert found == {(1, 0, 120, 2), (2, 0, 120, 1), (3, 0, 60, 1), (3, 61, 120, 1)}
    assert repeats.shared_passages(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("passage", [1, 2, 7, 20])
def test_shared_passages_equal_comparing_all_runs(spark, passage):
    """Made-up texts of pieces that recur whole, cut, alone and beside others."""
    draw = random.Random(passage)
    pieces = [[f"p{i}w{draw.randrange(99 if i else 1)}" for _ in range(draw.randrange(5, 60))] for i in range(9)]
    texts = {}
    for doc_id in range(60):
        text = []
        for _ in range(draw.randrange(5)):
            piece = draw.choice(pieces)
            start = draw.choice([0, 0, draw.randrange(len(piece))])
            text += piece[start:] + [f"d{doc_id}x{i}" for i in range(draw.randrange(4))]
        texts[doc_id] = text
    texts |= {100: texts[3], 101: texts[3], 102: []}
    owners = {}
    for doc_id, text in texts.items():
        for i in range(len(text) - passage + 1):
            owners.setdefault(tuple(text[i : i + passage]), set()).add(doc_id)
    expected = set()
    for doc_id, text in texts.items():
        at = [i for i in range(len(text) - passage + 1) if len(owners[tuple(text[i : i + passage])]) > 1]
        ends = [i for i, after in zip(at, [*at[1:], 10**9], strict=False) if after > i + passage]
        starts = [i for i, before in zip(at, [-(10**9), *at], strict=False) if i > before + passage]
        expected |= {(doc_id, a, b + passage) for a, b in zip(starts, ends, strict=True)}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    found = repeats.shared_passages(docs, passage).collect()
    assert sorted((r.doc_id, r.first_word, r.end_word) for r in found) == sorted(expected)
    assert all(r.other_doc_id != r.doc_id for r in found)


def test_archives_round_trip(spark):
    # The last payload holds text that looks like the start of a record.
    long = "t" * 120
    rows = [(2, "http://b.org/x", long), (1, "http://a.org/?q", long), (3, None, "t"), (4, "", "t"), (5, "u v", None)]
    rows += [(None, "http://a.org", long), (6, "http://c.org", "WARC/1.1\r\nWARC/1.1\r\n\r\n" + long)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    path = fresh_folder(spark, "archives")
    captures.write_archives(pages, path, F.lit("2026-01-01 00:00:00").cast("timestamp"))
    found = captures.capture_histories(captures.read_runs(spark, path)).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    revisits = {2: 1}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        (record,) = (r for r in found if r.page_id == page_id)
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert record.refers_to == revisits.get(page_id)
        assert record.record_type == ("revisit" if page_id in revisits else "response")


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(2)
    for count in range(9):
        runs = [[(int(x), 0, "", "", None, f"{x:03d}", "", str(k), 0) for x in sorted(rng.integers(0, 99, size))] for k, size in enumerate(rng.integers(0, 9, count))]
        merged = [c[0] for c in captures.merge_runs(runs)]
        assert merged == sorted(c[0] for run in runs for c in run)


def test_page_text(spark):
    frame = "<p>All pages of this host say the same thing right here at the end</p>"
    rows = [(i, "http://h.org/", f"<div class='menu'>Menu</div><p>Story {i} <b>b</b>old &amp; new{frame}") for i in range(6)]
    article = "<header>Top</header><article><h1>T&eacute;</h1><p>One<br>two<p>a < b<div id=comments>No</div></article>Rest"
    rows += [(10, None, article), (11, "http://h.org/", None), (12, "x", "<script>var a='</p>'</script><!-- c")]
    found = {r.page_id: r.text for r in page_text.extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} bold & new" for i in range(6)} | {10: "Té\nOne two\na < b", 11: "", 12: ""}


def test_article_in_an_element_named_like_a_frame():
    story, more = "<p>The story of the day", "<div id=comments><article class=comment>Fine</article></div>"
    for page in (
        f"<div class='content-sidebar-wrap'><main>{story}</main></div>",
        f"<div class='content-sidebar-wrap'><div class=share>Share</div><article>{story}</article></div>{more}",
        f"<article class='has-sidebar'>{story}<div class=sidebar>Side</div></article>{more}",
        f"<main><div class='with-sidebar'><article>{story}{more}</article></div></main>",
        f"<div class=sidebar><article>Teaser</article></div><main>{story}{more}</main>",
    ):
        assert page_text.page_blocks(page) == [("The story of the day", True)]
    assert page_text.page_blocks(f"{story}{more}") == [("The story of the day", False)]


def test_small_host_is_read_whole_beside_a_large_one(spark):
    # Hashes of these two hosts agree in their last 14 bits.
    large, small = "large.example", "small40361.example"
    menu = "<div>" + " ".join(f"menu{i}" for i in range(12)) + "</div>"
    rows = [(i, f"http://{large}/{i}", f"<p>{i}") for i in range(4000)]
    rows += [(-i, f"http://{small}/{i}", f"{menu}<p>{' '.join(f's{i}w{k}' for k in range(30))}") for i in range(1, 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = page_text.extract_page_text(pages).collect()
    assert len(found) == 4006
    assert not [r for r in found if "menu" in r.text]


def test_copies_of_a_page_keep_their_text():
    def story(name, size=60):
        return [" ".join(f"{name}{line}x{i}" for i in range(size)) for line in range(4)]

    def page(lines, tag, number):
        return f"<script>session={number}</script><{tag}>{''.join(f'<p>{line}</p>' for line in lines)}</{tag}>"

    for tag in ("article", "div"):
        # Copies with other scripts, and near copies with another last line.
        for lines in ([story("a")] * 20, [[*story("a"), f"Copy number {i}"] for i in range(20)]):
            found = page_text._texts([page(text, tag, i) for i, text in enumerate(lines)])
            assert found == ["\n".join(text) for text in lines]
        # What different stories share is still left out, also next to copies.
        notice = " ".join(f"notice{i}" for i in range(12))
        lines = [story(f"s{i % 15}n") for i in range(45)]
        found = page_text._texts([page([*text, notice], tag, i) for i, text in enumerate(lines)])
        assert found == ["\n".join(text) for text in lines]


def test_personal_data(spark, odd_documents):
    # Numbers and addresses are made up.
    text = "é a.b@c.example 1.2.3.4 1.2.3.999 or 4111 1111 1111 1111 +49 30 1234567 call (030) 555-0199 or 2024-01-05"
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    found = personal_data.find_personal_data(rows).collect()
    spans = [s.split(":") for s in found[0].spans.split(",")]
    assert [text[int(a) : int(b)] for _, a, b in spans] == [
        "a.b@c.example", "1.2.3.4", "4111 1111 1111 1111", "+49 30 1234567", "(030) 555-0199",
    ]
    assert (found[0].n_email, found[0].n_ip, found[0].n_card, found[0].n_phone) == (1, 1, 1, 1)
    assert len(found) == 12 and not any(r.spans for r in found[1:])
    examples, right = personal_data.made_examples(2000, seed=77)
    chosen = personal_data.candidate_model().score(examples) >= personal_data.candidate_model().threshold
    assert right[chosen].mean() > 0.9 and right[chosen].sum() / right.sum() > 0.8


def test_text_statistics_and_rules(spark, odd_documents):
    text = "a b c d e f\nx &\na b c d e g\nx &\n\n"
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    first, *rest = rules.text_statistics(rows).collect()
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (16, 16, 2, 1, 10)
    assert [r.n_words for r in rest] == [len(words(r.text)) for r in odd_documents.collect()]
    rng = np.random.default_rng(3)
    values = {name: rng.random(3000) for name in rules.FEATURES}
    bad = (values["digit_share"] > 0.7) & (values["mean_word"] <= 0.5)
    learned = rules.learn_rules(values, bad)
    caught = np.any([rules._covers(rule, values) for rule in learned], axis=0)
    assert (caught == bad).mean() > 0.98
    assert rules.learn_rules(values, np.zeros(3000, bool)) == []


def test_pieces_encode_like_whole_texts():
    """Made-up texts of awkward neighbours: signs, marks, white space, special tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    draw = random.Random(5)
    parts = [*" \n\t\xa0'.,;!-_09abstTé×\0\x85\x1c中́²😀", "'s", "'ll", "word", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_touching_spans_are_found():
    draw = random.Random(4)
    for _ in range(500):
        spans = sorted((a, a + draw.randrange(1, 9)) for a in draw.choices(range(60), k=draw.randrange(6)))
        starts, ends = [a for a, _ in spans], [max(b for _, b in spans[: i + 1]) for i in range(len(spans))]
        start = draw.randrange(60)
        end = start + draw.randrange(1, 9)
        assert personal_data._touches(starts, ends, start, end) == any(start < b and a < end for a, b in spans)
