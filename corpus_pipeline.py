"""From raw documents to token files for training, in five stages.

Every stage takes the documents that the one before it kept, as Parquet, and
all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake.llm import (decontamination, jobs, language_id, mixing, similarity_join,
                           token_files)
from letralake.llm.columns import stored

# Documents whose likeliest language is less likely than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; missing labels are filled."""
    judged = language_id.predict_language(docs, language_id.train(docs))
    kept = judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.keep_one_each(docs, similarity_join.similar_documents(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.remove_documents(docs, decontamination.contamination(docs, benchmark))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out to give sources their weights, shuffled."""
    return mixing.mix_sources(docs).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and where each document's ids are."""
    segments = stored(token_files.encode_documents(docs, jobs.default_tokenizer()), "tokens")
    return token_files.document_index(segments)


STAGES = [
    ("language ID", known_language),
    ("near-copy removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("token files", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in this folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
