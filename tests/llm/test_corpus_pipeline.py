"""Each stage of the corpus pipeline on a small made-up table."""

from collections import Counter

import corpus_pipeline as pipeline
import pytest

ENGLISH = "the river ran past the old mill and then the children would walk home with their father in the evening"
FRENCH = "la maison est au bord de la rivière et les enfants rentrent le soir avec leur père dans la petite rue"


def text(sentence, number):
    """A hundred words of one language, different for every number."""
    words = sentence.split()
    return " ".join(f"{words[(i * (number + 3)) % len(words)]} {words[(i + number) % len(words)]}x{number}" for i in range(50))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(ENGLISH, i), "en", f"s{i % 3}") for i in range(1, 41)]
    rows += [(i, text(FRENCH, i), "fr", None) for i in range(41, 71)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def ids(frame):
    return Counter(r.doc_id for r in frame.collect())


def test_language_stage_drops_texts_without_words(spark, docs):
    odd = spark.createDataFrame([(100, None, "en", "a"), (101, "12 34 !", "fr", "a"), (102, "", None, None)], docs.schema)
    kept = pipeline.keep_known_languages(spark, docs.union(odd), "")
    assert kept.columns == docs.columns and ids(kept) == ids(docs)


def test_language_stage_without_labels_keeps_texts(spark, docs):
    unlabelled = docs.selectExpr("doc_id", "IF(doc_id = 1, '...', text) AS text", "CAST(NULL AS string) AS lang", "source")
    assert ids(pipeline.keep_known_languages(spark, unlabelled, "")) == ids(docs.filter("doc_id > 1"))
    assert pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs):
    copies = docs.filter("doc_id < 6").selectExpr("doc_id + 200 AS doc_id", "concat(text, ' end') AS text", "lang", "source")
    kept = pipeline.drop_near_duplicates(spark, docs.union(copies), "")
    assert kept.columns == docs.columns and ids(kept) == ids(docs)


def test_near_duplicate_stage_shuffles_only_texts_in_doubt(spark, docs):
    """Repeated rows leave one, and rows without an id all stay, as made up here."""
    unnamed = docs.filter("doc_id < 3").selectExpr("CAST(NULL AS long) AS doc_id", "concat(text, ' x y z') AS text", "lang", "source")
    given = docs.union(docs.filter("doc_id < 9")).union(unnamed).union(unnamed).checkpoint()
    kept = pipeline.drop_near_duplicates(spark, given, "")
    assert ids(kept) == ids(docs) + Counter({None: 4})
    lines = kept._jdf.queryExecution().executedPlan().toString().splitlines()
    place = lines[next(i for i, line in enumerate(lines) if "Union" in line) + 1].index(":")
    kept_as_read = [line for line in lines if line[place : place + 1] == ":"]
    assert kept_as_read and not any("Exchange" in line for line in kept_as_read)


def test_benchmark_stage_drops_passages(spark, docs, tmp_path):
    passage = " ".join(docs.filter("doc_id = 7").first().text.split()[20:40])
    items = spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and ids(kept) == ids(docs.filter("doc_id <> 7"))


def test_mixing_and_token_stages(spark, docs):
    mixed = pipeline.mix_to_weights(spark, docs, "").checkpoint()
    assert mixed.columns == docs.columns and max(ids(mixed).values()) <= 2
    assert set(ids(mixed)) <= set(ids(docs))
    tokens = pipeline.write_tokens(spark, mixed, "")
    assert ids(tokens) == ids(mixed) and all(r.n_tokens > 1 for r in tokens.collect())
