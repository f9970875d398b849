"""Token ids in files that give any token without decoding a block.

Ids are split into chunks of 8 bits. Level 0 holds every id's lowest chunk,
and a bitmap says which ids continue; level 1 holds the next chunk of those,
and so on. The number of set bits before a position is the position one
level further up, and a directory keeps these counts for every 512 bits. Most
ids of a vocabulary of 49,000 take two bytes, the most frequent ones one.

A segment is one such sequence for the documents of one slice of the id
order. Segments are rows of a Parquet table (``shard, segment, payload`` and
what is in them), so that they can be written and read in any store, and a
lost task only repeats its own slice.

Null texts have no ids of their own, only the end id. Rows that repeat an id
are all written, next to each other. Documents without an id come first.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_BITS = 512
END_ID = 2
# Ids gathered before a segment is closed; a longer document is one segment.
SEGMENT_IDS = 2_000_000
# Entries of each table of known words, after which it starts anew.
KNOWN_WORDS = 600_000

SEGMENT_SCHEMA = ("shard int, segment int, doc_ids array<bigint>, ends array<bigint>, "
                  "n_tokens bigint, payload binary")
_SEGMENT_ARROW = pa.schema([("shard", pa.int32()), ("segment", pa.int32()),
                            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                            ("n_tokens", pa.int64()), ("payload", pa.binary())])


def pack(ids: np.ndarray) -> bytes:
    """The levels of these ids, each as sizes, chunks, bitmap, directory."""
    parts, level = [], np.asarray(ids, dtype=np.uint32)
    while True:
        more = level > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint64) \
            if len(more) else np.zeros(0, np.uint64)
        before = np.concatenate([[0], np.cumsum(counts)]).astype("<u8")
        parts += [struct.pack("<Q", len(level)), (level & 0xFF).astype(np.uint8).tobytes(),
                  bits.tobytes(), before.tobytes()]
        level = level[more] >> 8
        if not len(level):
            return b"".join([*parts, struct.pack("<Q", 0)])


class Segment:
    """Random access to the ids of a packed segment."""

    def __init__(self, payload: bytes):
        self.levels, at = [], 0
        while n := struct.unpack_from("<Q", payload, at)[0]:
            chunks = np.frombuffer(payload, np.uint8, n, at + 8)
            bits = np.frombuffer(payload, np.uint8, -(-n // 8), at + 8 + n)
            at += 8 + n + len(bits)
            before = np.frombuffer(payload, "<u8", -(-n // RANK_BITS) + 1, at)
            at += before.nbytes
            self.levels.append((chunks, bits, before))
        self.size = len(self.levels[0][0]) if self.levels else 0

    def _rank(self, level: int, position: int) -> int:
        """Ids of this level before ``position`` that continue."""
        _, bits, before = self.levels[level]
        block = position // RANK_BITS
        start = block * RANK_BITS // 8
        rest = np.unpackbits(bits[start:-(-position // 8)], bitorder="little")
        return int(before[block]) + int(rest[:position - block * RANK_BITS].sum())

    def token(self, position: int) -> int:
        """The id at this position."""
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[position]) << 8 * level
            if not bits[position >> 3] >> (position & 7) & 1:
                break
            position = self._rank(level, position)
        return value

    def tokens(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, without any others."""
        if level >= len(self.levels) or start >= stop:
            return np.zeros(0, np.uint32)
        chunks, bits, _ = self.levels[level]
        values = chunks[start:stop].astype(np.uint32)
        first = start // 8
        more = np.unpackbits(bits[first:-(-stop // 8)], bitorder="little")[start - first * 8:stop - first * 8]
        more = more.astype(bool)
        if more.any():
            at = self._rank(level, start)
            values[more] |= self.tokens(at, at + int(more.sum()), level + 1) << 8
        return values


class _Pieces(dict):
    """Ids of a pre-tokenised piece, as bytes."""

    def __init__(self, tokenizer):
        self.encode = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[piece] = array("I", [t.id for t in self.encode(piece)]).tobytes()
        return ids


class WordEncoder(dict):
    """Encodes texts word by word, remembering the words it has seen.

    The tokenizer must neither join what white space separates nor keep
    white space itself, so that a text's ids are those of its words in order.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.pieces = _Pieces(tokenizer)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        t = self.tokenizer
        if any(s in word for s in self.special):
            ids = array("I", t.encode(word, add_special_tokens=False).ids).tobytes()
        elif word.isascii() and word.isalpha():
            ids = self.pieces[word.lower()]
        else:
            found = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(word))
            ids = b"".join([self.pieces[piece] for piece, _ in found])
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer."""
    if definition not in _ENCODERS:
        from tokenizers import Tokenizer
        _ENCODERS.clear()
        _ENCODERS[definition] = WordEncoder(Tokenizer.from_str(definition))
    return _ENCODERS[definition]


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Segments with the ids of all documents in ascending id order, each
    document followed by ``end_id``; shards and segments follow that order.

    ``tokenizer_file`` is read here; executors get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        shard = TaskContext.get().partitionId()
        segment, size, ids, doc_ids, ends = 0, 0, [], [], []

        def close() -> pa.RecordBatch:
            payload = pack(np.frombuffer(b"".join(ids), np.uint32))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "segment": segment, "doc_ids": doc_ids, "ends": ends,
                "n_tokens": size, "payload": payload}], schema=_SEGMENT_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                own = encoder.encode(text.as_py() or "")
                ids += (own, end)
                size += len(own) // 4 + 1
                doc_ids.append(doc_id.as_py())
                ends.append(size)
                if size >= SEGMENT_IDS:
                    yield close()
                    segment, size, ids, doc_ids, ends = segment + 1, 0, [], [], []
        if doc_ids:
            yield close()

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(encode, SEGMENT_SCHEMA))


def document_index(segments: DataFrame) -> DataFrame:
    """Per document, read back from stored segments: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of its
    ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packed, begin, out = Segment(row["payload"]), 0, []
                for doc_id, stop in zip(row["doc_ids"], row["ends"]):
                    crc = zlib.crc32(packed.tokens(begin, stop).astype("<u4").tobytes())
                    out.append((row["shard"], row["segment"], doc_id, begin, stop - begin, crc))
                    begin = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), *[pa.int64()] * 4))],
                    names=["shard", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])

    docs = segments.select("shard", "segment", "doc_ids", "ends", "payload").mapInArrow(
        read, "shard int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return (docs.join(segment_starts(segments), ["shard", "segment"])
            .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def segment_starts(segments: DataFrame) -> DataFrame:
    """``shard, segment, first``: the ids in all segments before each. Only
    the shards' sums, a row for each, are put in order in one place."""
    from pyspark.sql import Window

    sizes = segments.select("shard", "segment", "n_tokens")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_first")))
    inside = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(shards, "shard")
            .select("shard", "segment", (F.col("shard_first") + F.col("before")).alias("first")))
