"""Streams over landed-file listings: restart without loss or repeats."""

import os
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from letralake.operators.cleaning import clean_indicator
from letralake.plans import jobs
from letralake.sources.landed import load_landing
from letralake.streaming import landed_stream as LS
from tests.compare import OPEN_COLUMNS, normalize


def _chunks(spark, data_dir, folder, n=4):
    """Write the listing in modified_at order as ``n`` files, the last one
    holding a file that landed earlier than files already seen."""
    landed = spark.read.parquet(f"{data_dir}/sf0.001/landed_files.parquet")
    rows = landed.orderBy("modified_at").collect()
    late = rows.pop(len(rows) // 3)
    parts = [rows[i::n] for i in range(n)]
    parts[-1].append(late)
    for i, part in enumerate(parts):
        spark.createDataFrame(part, landed.schema).coalesce(1).write.parquet(f"{folder}/chunk_{i}")
    return [f"{folder}/chunk_{i}" for i in range(n)]


def _stage(spark, src, dst_root, idx):
    """Land one listing chunk as a single Parquet file in ``dst_root``."""
    os.makedirs(dst_root, exist_ok=True)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    shutil.copy(f"{src}/{part}", f"{dst_root}/listing-{idx:03d}.parquet")


def test_cleaning_stream_equals_batch(spark, data_dir, scratch):
    tables = load_landing(spark, f"{data_dir}/sf0.001")
    chunks = _chunks(spark, data_dir, f"{scratch}/chunks", n=3)
    incoming, work = f"{scratch}/incoming", f"{scratch}/work"
    _stage(spark, chunks[0], incoming, 0)
    LS.cleaning_stream(spark, incoming, f"{data_dir}/sf0.001", work)
    for i, chunk in enumerate(chunks[1:], start=1):
        _stage(spark, chunk, incoming, i)
    LS.cleaning_stream(spark, incoming, f"{data_dir}/sf0.001", work)
    got = LS.read_streamed_clean(spark, work)
    expected = clean_indicator(tables)
    cols = [c for c in got.columns if c not in OPEN_COLUMNS]
    assert sorted(normalize(got.toPandas(), cols), key=repr) == sorted(
        normalize(expected.toPandas(), cols), key=repr)


@pytest.mark.parametrize("listing_first", [True, False])
def test_files_listed_before_their_rows_are_cleaned_later(spark, data_dir, scratch, listing_first):
    source, folder = f"{data_dir}/sf0.001", f"{scratch}/tables"
    tables = load_landing(spark, source)
    files = [r.source_file for r in tables.indicator_rows.select("source_file").distinct().collect()]
    late = F.col("source_file").isin(sorted(files)[::2])
    for name in ("landed_files", "archive_entries", "target_rows"):
        os.makedirs(folder, exist_ok=True)
        shutil.copy(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    chunks = _chunks(spark, data_dir, f"{scratch}/chunks", n=2)
    incoming, work = f"{scratch}/incoming", f"{scratch}/work"
    tables.indicator_rows.where(~late).write.parquet(f"{folder}/literacy_rows.parquet")
    _stage(spark, chunks[0], incoming, 0)
    LS.cleaning_stream(spark, incoming, folder, work)
    assert 0 < LS.read_streamed_clean(spark, work).count()
    tables.indicator_rows.where(late).write.mode("append").parquet(f"{folder}/literacy_rows.parquet")
    if listing_first:
        _stage(spark, chunks[1], incoming, 1)
        LS.cleaning_stream(spark, incoming, folder, work)
    else:  # a start without a new listing, then one more, then the rest
        for _ in range(2):
            LS.cleaning_stream(spark, incoming, folder, work)
        listed = spark.read.parquet(incoming).select("file_id")
        expected = clean_indicator(replace(tables, landed=tables.landed.join(listed, "file_id", "left_semi")))
        assert LS.read_streamed_clean(spark, work).count() == expected.count()
        _stage(spark, chunks[1], incoming, 1)
        LS.cleaning_stream(spark, incoming, folder, work)
    got, expected = LS.read_streamed_clean(spark, work), clean_indicator(tables)
    cols = [c for c in got.columns if c not in OPEN_COLUMNS]
    assert sorted(normalize(got.toPandas(), cols), key=repr) == sorted(
        normalize(expected.toPandas(), cols), key=repr)


def test_listing_stored_as_a_folder_of_files(spark, data_dir, scratch):
    landed = spark.read.parquet(f"{data_dir}/sf0.001/landed_files.parquet")
    landed.repartition(2).write.parquet(f"{scratch}/landed_files.parquet")
    for name in ("archive_entries", "literacy_rows", "target_rows"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    for job in (jobs.stream_landed_files, jobs.stream_clean_indicator, jobs.stream_target_verdicts):
        got, expected = job(spark, scratch), job(spark, f"{data_dir}/sf0.001")
        cols = [c for c in got.columns if c not in OPEN_COLUMNS]
        assert got.count() > 0
        assert sorted(normalize(got.toPandas(), cols), key=repr) == sorted(normalize(expected.toPandas(), cols), key=repr)
