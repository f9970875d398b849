"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake.llm import (decontamination, html_text, language_id, lexical_search, line_dedup, mixing,
                           quality_ledger, similarity_join, substring_dedup, token_files, url_filter, warc_bundles)
from letralake.llm.columns import stored
from letralake.session import work_folder

# Listed sites and sections, with what to do with their pages.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the listed sites and sections."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"),
                                          _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated or left out so that small sources gain weight,
    in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of every document, and whether it is kept."""
    ledger = quality_ledger.quality_ledger(_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes("base")).alias("base_failed"),
        quality_ledger.passes("v1").alias("kept"), "n_lines", "failed")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without menus, notices and markup."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_token_files(spark: SparkSession, tables_dir: str,
                         tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents, and index them from the files."""
    segments = stored(token_files.encode_documents(
        _table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer()), "tokens")
    return token_files.document_index(segments)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the
    fifth of them whose id's checksum is divisible by 5."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return (language_id.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .drop("text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has too, with how many
    characters their removal takes from the document and the hash of what is left."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"), F.length("text").alias("n_before"))
    passages = stored(substring_dedup.repeated_passages(docs), "passages")
    cleaned = (substring_dedup.remove_passages(docs, passages)
               .select(F.col("doc_id").alias("cleaned_id"), F.col("text_hash").alias("cleaned_hash"),
                       (F.col("n_before") - F.length("text")).alias("n_removed"),
                       F.sha2("text", 256).alias("left_sha256"))
               .where("n_removed > 0").distinct())
    return (passages.join(cleaned, F.col("doc_id").eqNullSafe(F.col("cleaned_id"))
                          & (F.col("text_hash") == F.col("cleaned_hash")))
            .select("doc_id", "start", "n_chars", "first_doc_id", "n_removed", "left_sha256"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return line_dedup.remove_widespread_lines(
        _table(spark, tables_dir, "documents").select("doc_id", "source", "text"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity_join.similar_documents(_table(spark, tables_dir, "documents")).drop("text_hash", "first_hash")


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"),
                                         _table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, and list the records read back from them."""
    folder = work_folder(spark, "warc")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = warc_bundles.write_bundles(_table(spark, tables_dir, "pages"), folder, now)
    return warc_bundles.read_bundles(index, folder, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
