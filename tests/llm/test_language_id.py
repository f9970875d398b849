from letralake.llm.jobs import document_languages
from letralake.llm.language_id import predict_language, train
from tests.llm.rows import odd_documents, prose


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, tables).collect() if r["held_out"]]
    assert len(rows) > 100 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in rows) / len(rows) > 0.97


def test_odd_rows_and_no_labels(spark):
    odd = odd_documents(spark)
    judged = predict_language(odd, train(odd)).collect()
    assert len(judged) == odd.count()
    assert {r["lang_pred"] for r in judged if r["doc_id"] in (1, 2, 3, 9)} == {"und"}
    assert train(odd.where("lang is null")) is None
    assert {r["lang_pred"] for r in predict_language(odd, None).collect()} == {"und"}
    assert predict_language(odd.limit(0), train(odd)).count() == 0


def test_copies_take_no_place_in_the_sample(spark):
    # Made-up languages that differ in their letters.
    other = str.maketrans("abcdefgh", "qrstuvwx")
    texts = [prose(12, i) for i in range(200)]
    rows = [(t, "aa") for t in texts] + [(t.translate(other), "bb") for t in texts]
    copies = spark.range(20_000).selectExpr("'zzz' as text", "'bb' as lang")
    model = train(spark.createDataFrame(rows, "text string, lang string").union(copies), sample_per_language=100)
    unseen = [prose(12, 1000 + i).translate(other) for i in range(50)]
    judged = predict_language(spark.createDataFrame([(t,) for t in unseen], "text string"), model).collect()
    assert all(r["lang_pred"] == "bb" and r["score"] > 0.5 for r in judged)
