"""Prepare a document table for training: one stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents
that the stage before it kept.  All but the last return documents with the
columns they came with; the last describes the token files it writes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from savings_engine.llm.contamination import find_benchmark_passages
from savings_engine.llm.jaccard import similar_documents
from savings_engine.llm.language import identify_languages
from savings_engine.llm.mixing import mix_sources
from savings_engine.llm.queries import train_language_model, write_and_index_tokens
from savings_engine.llm.sieve import build_sieve, passes
from savings_engine.session import fresh_folder
from savings_engine.sources.tables import read_parquet, table_path

# A text whose words agree less than this on one language is no running text.
LEAST_LANGUAGE_SCORE = 0.35


def _carried(docs: DataFrame) -> DataFrame:
    """Documents whose id is the whole row, so an operator hands every row back."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those in no language the labels know.

    If no document has a label, all documents with a letter stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = identify_languages(docs.select(F.struct("*").alias("doc_id")), model)
    return labelled.filter(F.col("score") >= LEAST_LANGUAGE_SCORE).select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group that shares
    80% of its five-word shingles.  Documents without an id stay.

    Most ids stay and stand in one row.  A sieve of all others tells those rows
    apart where they are read, so their texts are not shuffled.
    """
    leaves = F.bool_or(F.col("doc_id") != F.col("component_id")).alias("leaves")
    ids = similar_documents(docs).filter("doc_id IS NOT NULL").groupBy("doc_id").agg(leaves, F.count(F.lit(1)).alias("rows"))
    unsure = ids.filter("leaves OR rows > 1").select("doc_id", "leaves").checkpoint()
    sieve = build_sieve(unsure.select(F.xxhash64("doc_id")))

    @F.arrow_udf("boolean")
    def may_be_unsure(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(sieve.value, hashes.to_numpy(zero_copy_only=False)))

    found = may_be_unsure(F.xxhash64("doc_id"))
    copy = F.row_number().over(
        Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy("doc_id")
    )
    rows = docs.filter(found).join(unsure.filter("leaves"), "doc_id", "left_anti")
    rows = rows.select(F.struct(*docs.columns).alias("row"), "doc_id", "text").withColumn("copy", copy)
    rows = rows.filter((F.col("copy") == 1) | F.col("doc_id").isNull()).select("row.*")
    return docs.filter(~found).union(rows)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = read_parquet(spark, table_path(tables_dir, "benchmark"))
    return find_benchmark_passages(_carried(docs), benchmark).filter("n_hit = 0").select("doc_id.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until every source has its weight."""
    taken = (
        mix_sources(docs, whole_documents=True)
        .filter("taken > 0")
        .select(F.col("doc_id").alias("taken_id"), F.size("copies").alias("times"))
        .dropDuplicates(["taken_id"])
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return where every document is in them."""
    return write_and_index_tokens(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; each result is written and reread."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
