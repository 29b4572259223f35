"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

Every job runs one operator of this package over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from savings_engine.llm.captures import capture_histories, read_runs, write_archives
from savings_engine.llm.contamination import find_benchmark_passages
from savings_engine.llm.divergence import source_divergence
from savings_engine.llm.embeddings import similar_vectors
from savings_engine.llm.jaccard import similar_documents
from savings_engine.llm.language import LanguageModel, fit_language_model, identify_languages, sample_texts
from savings_engine.llm.mixing import mix_sources
from savings_engine.llm.page_text import extract_page_text
from savings_engine.llm.personal_data import find_personal_data
from savings_engine.llm.ranking import search
from savings_engine.llm.repeats import shared_passages
from savings_engine.llm.rules import fit_quality_rules, rules_column, text_statistics
from savings_engine.llm.token_files import read_id_checksums, read_token_index, write_token_files
from savings_engine.session import checkpoint_root, fresh_folder
from savings_engine.sources.tables import read_parquet, table_path


# Pages carry no capture time; all get the time of the crawl.
CRAWL_TIME = "2026-03-15 12:00:00"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, name))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def _held_out(docs: DataFrame) -> Column:
    """A fifth of the documents, by a checksum of their ids, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_language_model(docs: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``lang``; none if no training text has one."""
    texts, labels = sample_texts(docs.filter(~_held_out(docs)))
    return fit_language_model(texts, labels) if texts else None


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs, train_language_model(docs))
    return found.select("doc_id", _held_out(found).alias("held_out"), "lang_pred", "score", "runs")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in ten-word passages of the benchmark."""
    found = find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and describe them from the files."""
    return write_and_index_tokens(spark, _table(spark, tables_dir, "documents"))


def write_and_index_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of ``docs`` in a new folder under the checkpoint folder, read
    back as one row per document with its place, size and checksum."""
    path = fresh_folder(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    index = read_token_index(spark, path).join(read_id_checksums(spark, path), ["file", "row"])
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "row")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it.

    Documents of under ten words, or with over a fifth of their words in
    repeated runs, always fail; the rest is decided by rules learned from the
    labelled documents.  ``rule`` is the number of the one that a document met.
    """
    checkpoint_root(spark)
    statistics = text_statistics(_table(spark, tables_dir, "documents")).checkpoint()
    rules = fit_quality_rules(statistics, _table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & rules_column(rules).isNull()).alias("kept"),
        rules_column(rules).alias("rule"),
    )


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and order their captures."""
    path = fresh_folder(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), path, F.lit(CRAWL_TIME).cast("timestamp"))
    return capture_histories(read_runs(spark, path).checkpoint())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with another one."""
    return shared_passages(_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    found = extract_page_text(_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return find_personal_data(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of vectors of one label with a cosine of 0.93 and more."""
    found = similar_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for the words of every benchmark item."""
    return search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), top=10)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of every language differ, and the words that set each apart."""
    return source_divergence(_table(spark, tables_dir, "documents"), least_docs=10, top_words=10)
