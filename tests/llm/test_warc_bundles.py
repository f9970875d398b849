import base64
import hashlib
import io
import os

import pytest
import zstandard

from letralake.llm import warc_bundles
from letralake.llm.warc_bundles import BundleReader, read_bundles, write_bundles
from tests.llm.rows import prose

DATE = "2025-01-31T12:00:00Z"
SCHEMA = "page_id long, url string, html string"


def by_hand(pages, least=0):
    """Kind and reference of every page, by comparing contents."""
    out = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        equal = [i for i, _, h in pages if (h or "").encode() == payload and i is not None]
        first = max(equal, default=None)
        revisit = len(payload) >= least and first is not None and page_id != first
        out.append((page_id, " ".join(url.split()) if url else url, "revisit" if revisit else "response",
                    first if revisit else None, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    None if revisit else payload))
    return sorted(out, key=str)


def rows_of(df):
    return sorted([(*r[:6], None if r["payload"] is None else bytes(r["payload"])) for r in df.collect()], key=str)


PAGES = ([(i, f"https://x.example/{i}", f"<p>{prose(300, i % 40)}</p>") for i in range(120)]
         + [(200 + i, None, "same") for i in range(60)]
         + [(300, "a\r\nX: b", "日本\r\n\r\nWARC/1.1\r\n\0"), (301, "u", None), (302, "u", ""), (303, "u", prose(60_000, 9)),
            (None, "u", "alone"), (None, "v", "same"), (304, "u", "twice"), (304, "u", "twice")])


@pytest.mark.parametrize("least", [0, 5])
def test_records_come_back_as_written(spark, scratch, monkeypatch, least):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 5000)
    monkeypatch.setattr(warc_bundles, "BUNDLE_BYTES", 20_000)
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "1 as digest", "2 as slice", "3 as refers_to").repartition(3)
    index = write_bundles(pages, scratch, DATE, min_revisit_bytes=least)
    assert rows_of(read_bundles(index, scratch)) == by_hand(PAGES, least)
    assert index.count() == len(PAGES)


def test_single_records_are_read_from_their_frame(spark, scratch):
    index = write_bundles(spark.createDataFrame(PAGES, SCHEMA), f"file://{scratch}", DATE).collect()
    texts = {i: h for i, _, h in PAGES}
    for r in index[::9]:
        fields, block = BundleReader(f"{scratch}/{r['bundle']}").record(r["frame"], r["at"])
        if r["record_id"] is not None:
            assert fields["WARC-Record-ID"] == f"<urn:letralake:record:{r['record_id']}>"
            if fields["WARC-Type"] == "response":
                assert block.split(b"\r\n\r\n", 1)[1] == (texts[r["record_id"]] or "").encode()


def test_files_are_plain_zstandard_too(spark, scratch):
    write_bundles(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), scratch, DATE)
    (name,) = [n for n in os.listdir(scratch) if n.endswith(".warc.zst")]
    with open(f"{scratch}/{name}", "rb") as f:
        data = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    count, at = 0, 0
    while at < len(data):
        _, _, at = warc_bundles.read_record(data, at)
        count += 1
    assert count == len(PAGES)


def test_empty_table(spark, scratch):
    index = write_bundles(spark.createDataFrame([], SCHEMA), scratch, DATE)
    assert index.count() == 0 and read_bundles(index, scratch).count() == 0
