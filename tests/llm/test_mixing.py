import math

from pyspark.sql import functions as F

from letralake.llm.mixing import copies, mix_sources, source_rates
from tests.llm.rows import SCHEMA, odd_documents


def test_copies_follow_the_poisson_distribution(spark):
    for rate in (0.3, 2.5, 150.0):
        rows = spark.range(40_000).select(copies(F.lit(rate), 3, F.col("id")).alias("k"))
        s = rows.agg(F.avg("k").alias("mean"), F.var_samp("k").alias("var"),
                     F.avg((F.col("k") == 0).cast("int")).alias("none")).first()
        assert abs(s["mean"] - rate) < 5 * math.sqrt(rate / 40_000)
        assert abs(s["var"] / rate - 1) < 0.05
        assert abs(s["none"] - math.exp(-rate)) < 0.01


def test_sources_reach_their_weights(spark):
    docs = spark.createDataFrame([(i, "abcd" * 5, "en", "big" if i % 10 else "small", 20)
                                  for i in range(20_000)], SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    share = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(share["big"] - 10_000) < 500 and abs(share["small"] - 10_000) < 1000
    assert mixed.columns == docs.columns + ["copy_no"]
    ids = [r["doc_id"] for r in mixed.select("doc_id").collect()]
    assert ids == [r["doc_id"] for r in mix_sources(docs.repartition(7), weights).select("doc_id").collect()]
    rising = sum(a < b for a, b in zip(ids, ids[1:]))
    assert 0.45 < rising / len(ids) < 0.55


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark).withColumn("rate", F.lit("text")).withColumn("copy_no", F.lit(9))
    mixed = mix_sources(odd)
    assert mixed.columns == odd.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts.get(8, 0) % 2 == 0
    assert mix_sources(odd.limit(0)).count() == 0
    rates = {r["mixed_source"]: r["rate"] for r in source_rates(odd).collect()}
    assert None in rates
