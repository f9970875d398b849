"""Callers' columns may have the names that operators use inside."""

from pyspark.sql import functions as F

from letralake.llm import decontamination, language_id, line_dedup, similarity_join, substring_dedup, url_filter
from tests.llm.rows import documents, prose

INNER = ("row", "host", "judged_by", "key", "block", "of_text", "wide_lines", "kept_lines", "judged", "language_judged",
         "bad_id", "bad_hash", "hit_words", "cut_id", "cut_hash", "cut_spans", "copy_id", "copy_hash", "row_of_copies",
         "first", "n", "text_hash", "items")


def test_columns_of_any_name_come_back_unchanged(spark):
    shared = prose(60, 1)
    texts = [f"Seen on every site\n{prose(30, 10 + i)} {shared if i % 4 == 0 else prose(40, 50 + i)}" for i in range(24)]
    plain = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), F.col("doc_id").cast("string")))
    own = plain.select("*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id")).alias(c) for c in INNER])
    benchmark = spark.createDataFrame([(1, shared)], "item_id long, text string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    model = language_id.train(plain)
    found = decontamination.contamination(plain, benchmark)
    passages, groups = substring_dedup.repeated_passages(plain), similarity_join.similar_documents(plain.union(plain))
    operators = {
        "urls": lambda d: url_filter.judge_urls(d.withColumn("url", F.lit("http://a.net/x")), rules),
        "languages": lambda d: language_id.predict_language(d, model),
        "lines": line_dedup.remove_widespread_lines,
        "documents": lambda d: decontamination.remove_documents(d, found),
        "spans": lambda d: decontamination.remove_spans(d, found),
        "passages": lambda d: substring_dedup.remove_passages(d, passages),
        "copies": lambda d: similarity_join.keep_one_each(d.union(d), groups),
    }
    for name, operator in operators.items():
        expected, got = operator(plain), operator(own)
        made = {"urls": {"host"}}.get(name, set())  # documented: columns of these names are replaced
        columns = expected.columns
        assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, expected.collect())), name
        for r in got.collect():
            assert all(r[c] == f"{c} of {r['doc_id']}" for c in INNER if c not in made), name
