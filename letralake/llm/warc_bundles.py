"""Web archives whose single records can be read without the rest of the file.

Pages become WARC 1.1 records in Zstandard files (``.warc.zst``). Records are
grouped into frames of about a megabyte that are compressed independently. A
file ends with the seek table of the Zstandard seekable format: a skippable
frame with every frame's compressed and uncompressed size, which ordinary
decompressors pass over. The index maps each record to its file, its frame and
its place in the frame, so a reader fetches the table's few bytes once and then
a single frame.

Pages with equal content are stored once, by the record of the greatest id; the
others are ``revisit`` records that name it. Their HTTP headers still tell the
content's length. Smaller contents than ``min_revisit_bytes`` are always stored.

Every task writes files of its own, named anew in each attempt, and returns
their index. Only the index of attempts that succeed is kept, so files that a
lost executor left behind are never read. The folder is any that pyarrow can
open on the executors: a shared mount, HDFS, S3 or GCS.

Null contents are empty ones. Rows that repeat an id are all written, and a
record without an id is named by a random one, and read back without an id.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letralake.llm.columns import stored

FRAME_BYTES = 1_000_000
# Compressed size at which a file is closed.
BUNDLE_BYTES = 256_000_000
FRAMES_PER_TASK = 16
LEVEL = 6

# Zstandard seekable format: a skippable frame's number, and the table's last bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_ID, NO_ID = "urn:letralake:record:", "urn:uuid:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_DDL = "record_id long, bundle string, frame int, at long, n_bytes long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds this location, and the path in it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)) if ":" in uri else (fs.LocalFileSystem(), uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int | None, url: str | None, date: str, payload: bytes, digest: str,
           refers_to: int | None = None) -> bytes:
    """One WARC record: the page's response, or a revisit of an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"{RECORD_ID}{record_id}" if record_id is not None else f"{NO_ID}{uuid.uuid4()}"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        # A header is one line.
        fields["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The headers and block of the record at this place, and where the next starts."""
    stop = data.index(b"\r\n\r\n", at)
    version, *lines = data[at:stop].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no WARC record at byte {at}")
    fields = dict(line.split(": ", 1) for line in lines)
    begin = stop + 4
    end = begin + int(fields["Content-Length"])
    return fields, data[begin:end], end + 4


class BundleWriter:
    """Writes records to a seekable Zstandard file."""

    def __init__(self, sink):
        self.sink, self.compress = sink, zstandard.ZstdCompressor(LEVEL).compress
        self.sizes: list[tuple[int, int]] = []
        self.waiting, self.n_waiting, self.written = [], 0, 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame of this record and its place in it."""
        if self.n_waiting and self.n_waiting + len(data) > FRAME_BYTES:
            self.end_frame()
        self.waiting.append(data)
        self.n_waiting += len(data)
        return len(self.sizes), self.n_waiting - len(data)

    def end_frame(self) -> None:
        frame = self.compress(b"".join(self.waiting))
        self.sink.write(frame)
        self.sizes.append((len(frame), self.n_waiting))
        self.written += len(frame)
        self.waiting, self.n_waiting = [], 0

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE))
        self.sink.close()


class BundleReader:
    """Random access to the frames and records of a seekable Zstandard file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.source = store.open_input_file(path)
        size = self.source.size()
        count, _, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self.source.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for compressed, plain in struct.iter_unpack("<II", table):
            self.frames.append((at, compressed, plain))
            at += compressed

    def frame(self, number: int) -> bytes:
        at, compressed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.source.read_at(compressed, at), max_output_size=plain)

    def record(self, frame: int, at: int) -> tuple[dict[str, str], bytes]:
        return read_record(self.frame(frame), at)[:2]


def _with_first_copies(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """``pages`` with ``refers_to``: the greatest id of those with the same
    content, null for that page itself and for content that is not repeated.

    Only digests that repeat are joined. Each is there once per slice of the
    pages, so that the copies of one content are joined in many tasks.
    """
    slices = 64
    repeated = (pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("record_id").alias("greatest"), F.count("*").alias("n")).where("n > 1")
                .select(F.col("digest").alias("repeated_digest"), "greatest"))
    spread = (stored(repeated, "repeated-pages")
              .withColumn("of_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    own_slice = F.pmod(F.xxhash64("record_id", "url"), F.lit(slices))
    return (pages.withColumn("slice", own_slice)
            .join(spread, (F.col("digest") == F.col("repeated_digest")) & (F.col("slice") == F.col("of_slice")), "left")
            .select("record_id", "url", "payload",
                    F.when(~F.col("record_id").eqNullSafe(F.col("greatest")), F.col("greatest")).alias("refers_to")))


def write_bundles(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write all pages as WARC files in ``folder`` and return their index:
    ``record_id, bundle, frame, at, n_bytes``. ``date`` is the records' time of
    capture, like ``2025-01-31T12:00:00Z``. The order of records is open."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"").cast("binary"))
    rows = (pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).alias("url"),
                         payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        writer, name, index = None, "", []

        def closed() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_arrays(
                [pa.array([i[0] for i in index], pa.int64()), pa.array([name] * len(index), pa.string()),
                 pa.array([i[1] for i in index], pa.int32()), *[pa.array([i[c] for i in index], pa.int64()) for c in (2, 3)]],
                names=["record_id", "bundle", "frame", "at", "n_bytes"])

        for batch in batches:
            for record_id, url, content, refers_to in zip(*batch.columns):
                if writer is None:
                    name, index = f"{uuid.uuid4().hex}.warc.zst", []
                    writer = BundleWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                content = content.as_py()
                data = record(record_id.as_py(), url.as_py(), date, content, payload_digest(content), refers_to.as_py())
                index.append((record_id.as_py(), *writer.add(data), len(data)))
                if writer.written >= BUNDLE_BYTES:
                    yield closed()
                    writer = None
        if writer:
            yield closed()

    return stored(_with_first_copies(rows, min_revisit_bytes).mapInArrow(write, INDEX_DDL), "warc-index")


def read_bundles(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the indexed files, as the archives have it: ``record_id,
    url, record_type, refers_to, payload_bytes, payload_digest`` and
    ``payload``, null for revisits and without ``payloads``. Size and digest of a stored payload are
    computed anew, those of a revisit are in its headers. Frames are dealt out,
    so that many tasks read one file."""
    def number(name: str | None) -> int | None:
        name = (name or "").strip("<>")
        return int(name.removeprefix(RECORD_ID)) if name.startswith(RECORD_ID) else None

    columns = {"record_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
               "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, name = None, None
        for batch in batches:
            for bundle, frame in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if bundle != name:
                    reader, name = BundleReader(f"{folder.rstrip('/')}/{bundle}"), bundle
                data, at, rows = reader.frame(frame), 0, []
                while at < len(data):
                    fields, block, at = read_record(data, at)
                    head, payload = block.split(b"\r\n\r\n", 1)
                    kind = fields["WARC-Type"]
                    if kind == "response":
                        size, digest = len(payload), payload_digest(payload)
                    else:
                        size, payload = int(head.rsplit(b"Content-Length: ", 1)[1]), None
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                                 number(fields.get("WARC-Refers-To")), size, digest, payload if payloads else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())],
                                                 names=list(columns))

    frames = index.select("bundle", "frame").distinct()
    # The number is given, as Spark would merge these small rows into one task.
    tasks = max(1, -(-frames.count() // FRAMES_PER_TASK))
    dealt = frames.repartitionByRange(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame")
    return dealt.mapInArrow(read, "record_id long, url string, record_type string, refers_to long, "
                                   "payload_bytes long, payload_digest string, payload binary")
