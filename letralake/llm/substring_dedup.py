"""Passages that documents share with earlier ones, to the character.

Texts are cut into chunks by their content. A gear hash rolls over the text,
and each stretch of ``min_chars`` characters takes the lowest hash in it as its
anchor; a chunk ends where the anchor changes. An insertion so only changes the
chunks around it. Chunks are variable runs of stretches, compared by digest. A
shared stretch has the same anchor in both texts, whatever stands around it, so
none is missed:

1. Runs whose anchor stands in one document only are dropped.
2. Where an earlier document has the same run, all of it is copied.
3. Where runs of one anchor differ, as at the ends of a copied passage, their
   texts are compared in one task. The few anchors with very many different
   runs are short phrases that many texts use. Their runs are cut again by longer
   anchors, and again only those in several documents are compared. Where one of
   these has very many runs too, each stretch is compared by itself, in many tasks.
4. Copied stretches that overlap join to one passage. Each of them stands whole
   in one earlier document, so shorter phrases never add up to a passage.

Documents are told apart by id and text, so rows that repeat both are one.
They are ordered by id, those without one last, and by the text's hash. The
first keeps its text. Stretches are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.columns import bound, drop_stored, packed, stored, unpacked

# Passages of fewer characters are common phrases rather than copied text.
MIN_CHARS = 100
# Characters looked at together: bounds memory for very long texts.
SLICE = 200_000
# Rows sent on together.
BATCH_ROWS = 200_000
# Different runs of one anchor that a single task compares.
GROUP_RUNS = 1000

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)), dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * _MIX
    return h ^ h >> np.uint64(29)


class _Hashes:
    """Hashes of any stretches of these characters, from running sums."""
    up, down = _powers(_BASE, 4096), _powers(pow(_BASE, -1, 2 ** 64), 4096)

    def __init__(self, chars: np.ndarray):
        if len(chars) >= len(self.up):
            _Hashes.up = _powers(_BASE, 2 * len(chars))
            _Hashes.down = _powers(pow(_BASE, -1, 2 ** 64), 2 * len(chars))
        self.sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(_mixed(chars.astype(np.uint64) + np.uint64(1)) * self.up[:len(chars)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stops] - self.sums[starts]) * self.down[starts])


def gear_hashes(chars: np.ndarray, size: int) -> np.ndarray:
    """The gear hash of every ``size`` neighbouring characters, a power of two.
    Each step to the next character shifts the older ones further up and out."""
    h, width, shift = _mixed(chars.astype(np.uint64) + np.uint64(1)), 1, 64 // size
    while width < size:
        h = h[width:] + (h[:-width] << np.uint64(shift * width))
        width *= 2
    return h


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _runs(anchors: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs start and stop, by the anchor of every stretch."""
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return starts, np.append(starts[1:], len(anchors)) + min_chars - 1


def text_runs(text: str, min_chars: int = MIN_CHARS) -> tuple[np.ndarray, ...]:
    """Each run's anchor and text, as hashes, and where it starts and stops."""
    chars = _characters(text)
    size = 1 << (max(1, min(160, min_chars) * 2 // 5).bit_length() - 1)
    found = [np.zeros((4, 0), np.int64)]
    for at in range(0, len(chars) - min_chars + 1, SLICE):
        part = chars[at:at + SLICE + min_chars - 1]
        hashes = _Hashes(part)
        lowest = _lowest(gear_hashes(part, size), min_chars - size + 1)
        starts, stops = _runs(lowest, min_chars)
        found.append(np.stack([lowest[starts].view(np.int64), hashes.of(starts, stops).view(np.int64),
                               starts + at, stops + at]))
    return tuple(np.concatenate(found, axis=1))


def finer_runs(text: str, spans: list[tuple[int, int]], min_chars: int) -> tuple[np.ndarray, ...]:
    """Anchor, start and stop of the runs in these spans, by anchors of four
    fifths of a stretch."""
    chars, width = _characters(text), max(1, min_chars * 4 // 5)
    found = [np.zeros((3, 0), np.int64)]
    for start, stop in spans:
        for at in range(start, stop - min_chars + 1, SLICE):
            part = chars[at:min(stop, at + SLICE + min_chars - 1)]
            first = np.arange(len(part) - width + 1)
            lowest = _lowest(_Hashes(part).of(first, first + width), min_chars - width + 1)
            starts, stops = _runs(lowest, min_chars)
            found.append(np.stack([lowest[starts].view(np.int64), starts + at, stops + at]))
    return tuple(np.concatenate(found, axis=1))


def text_stretches(text: str, spans: list[tuple[int, int]], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every stretch of ``min_chars`` characters in these spans."""
    chars = _characters(text)
    inside = np.zeros(len(chars) + 1, np.int64)
    starts, stops = np.array(spans, np.int64).T
    np.add.at(inside, starts, 1)
    np.add.at(inside, stops - min_chars + 1, -1)
    wanted = np.flatnonzero(np.cumsum(inside) > 0)
    found = [np.zeros(0, np.uint64)]
    for at in range(0, len(chars), SLICE):
        here = wanted[(wanted >= at) & (wanted < at + SLICE)] - at
        if len(here):
            found.append(_Hashes(chars[at:at + SLICE + min_chars]).of(here, here + min_chars))
    return np.concatenate(found).view(np.int64), wanted


def _rows_of_texts(docs: DataFrame, measure: Callable[..., tuple[np.ndarray, ...]], names: list[str],
                   *inputs: str) -> DataFrame:
    """Rows ``doc_id, text_hash`` and what ``measure`` finds in each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(keys: pa.RecordBatch, found: list[tuple[int, tuple[np.ndarray, ...]]]) -> pa.RecordBatch:
            rows = pa.array(np.repeat([i for i, _ in found], [len(f[0]) for _, f in found]), pa.int64())
            columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*[f for _, f in found])]
            return pa.RecordBatch.from_arrays([*[c.take(rows) for c in keys.columns[:2]], *columns],
                                              names=["doc_id", "text_hash", *names])

        for batch in batches:
            found, n = [], 0
            for i in range(batch.num_rows):
                found.append((i, measure(*[c[i].as_py() for c in batch.columns[2:]])))
                n += len(found[-1][1][0])
                if n >= BATCH_ROWS:
                    yield batch_of(batch, found)
                    found, n = [], 0
            if n:
                yield batch_of(batch, found)

    return (docs.select("doc_id", "text_hash", "text", *inputs)
            .mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", "text_hash", *names))))


def _document() -> Column:
    """Tells documents apart and orders them."""
    return F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash")


def _copied(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the ``first`` document that has the same keys."""
    return rows.join(rows.groupBy(*keys).agg(F.min("doc").alias("first")), keys)


def _texts_with_spans(texts: DataFrame, runs: DataFrame, name: str) -> DataFrame:
    """The texts that have these runs, with all of them as ``spans``."""
    spans = (runs.groupBy("doc").agg(F.collect_set(F.struct("start", "stop", "anchor", "many")).alias("spans"))
             .select(F.col("doc.doc_id").alias("of_id"), F.col("doc.text_hash").alias("of_hash"), "spans"))
    return stored(texts.join(spans, F.col("doc_id").eqNullSafe(F.col("of_id"))
                             & (F.col("text_hash") == F.col("of_hash")))
                  .select("doc_id", "text_hash", "text", "spans"), name)


def _of_many(texts: DataFrame) -> DataFrame:
    """These texts with only the spans whose anchor has very many runs."""
    return texts.withColumn("spans", F.filter("spans", lambda s: s["many"])).where(F.size("spans") > 0)


def _shared_in_groups(texts: DataFrame, min_chars: int) -> DataFrame:
    """Rows ``doc, start, stop, first`` of what runs of one anchor have in common,
    for anchors of few runs. These runs' texts meet in one task, in the order of
    their documents."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_py()
                runs = [(s["anchor"], s["start"], text[s["start"]:s["stop"]])
                        for s in batch.column(3)[i].as_py() if not s["many"]]
                if runs:
                    anchors, starts, parts = zip(*runs)
                    yield pa.RecordBatch.from_arrays(
                        [*[c.take(pa.array([i] * len(runs))) for c in batch.columns[:2]], pa.array(anchors, pa.int64()),
                         pa.array(starts, pa.int64()), pa.array(parts, pa.string())],
                        names=["doc_id", "text_hash", "anchor", "start", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, seen = None, {}
        for batch in batches:
            found = []
            for anchor, doc_id, text_hash, start, part in zip(*[c.to_pylist() for c in batch.columns]):
                if anchor != group:
                    group, seen = anchor, {}
                doc, before = (doc_id, text_hash), None
                for i in range(len(part) - min_chars + 1):
                    first = seen.setdefault(part[i:i + min_chars], doc)
                    if first == doc:
                        before = None
                    elif first == before:
                        found[-1][3] += 1
                    else:
                        found.append([doc_id, text_hash, start + i, start + i + min_chars, *first])
                        before = first
            yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(6)],
                                             names=["doc_id", "text_hash", "start", "stop", "first_id", "first_hash"])

    parts = (texts.select("doc_id", "text_hash", "text", "spans")
             .mapInArrow(cut, "doc_id long, text_hash long, anchor long, start long, part string"))
    found = (parts.repartition("anchor").sortWithinPartitions("anchor", _document(), "start")
             .select("anchor", "doc_id", "text_hash", "start", "part")
             .mapInArrow(compare, ", ".join(f"{c} long" for c in ("doc_id", "text_hash", "start", "stop",
                                                                  "first_id", "first_hash"))))
    first = F.struct(F.col("first_id").isNull().alias("without_id"), F.col("first_id").alias("doc_id"),
                     F.col("first_hash").alias("text_hash"))
    return found.select(_document().alias("doc"), "start", "stop", first.alias("first"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """Rows ``doc_id, text_hash, start, n_chars, first_doc_id``: passages that
    earlier documents have too. The first document with at least ``min_chars``
    characters of it is named."""
    texts = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                         F.col(text_col).alias("text")).where(F.length("text") >= min_chars))
    runs = _rows_of_texts(texts, lambda text: text_runs(text, min_chars), ["anchor", "run", "start", "stop"])
    of_document = F.xxhash64("doc_id", "text_hash")
    shared = (runs.groupBy("anchor").agg(F.min(of_document).alias("a"), F.max(of_document).alias("b"))
              .where("a <> b").select("anchor"))
    repeated = stored(runs.join(shared, "anchor", "left_semi")
                      .select("anchor", "run", _document().alias("doc"), "start", "stop"), "runs")
    marked = stored(_copied(repeated, ["anchor", "run"]), "copied-runs")
    drop_stored(repeated)

    differing = stored(marked.groupBy("anchor").agg(F.min("run").alias("a"), F.max("run").alias("b"),
                                                    F.count_if(F.col("doc") == F.col("first")).alias("n"))
                       .where("a <> b").select("anchor", (F.col("n") > GROUP_RUNS).alias("many")), "differing")
    once = _texts_with_spans(texts, marked.where("doc = first").join(differing, "anchor"), "unclear-texts")

    def places(spans: list[dict]) -> list[tuple[int, int]]:
        return [(s["start"], s["stop"]) for s in spans]

    finer = stored(_rows_of_texts(_of_many(once), lambda text, spans: finer_runs(text, places(spans), min_chars),
                                  ["anchor", "start", "stop"], "spans")
                   .select("anchor", _document().alias("doc"), "start", "stop"), "finer-runs")
    frequent = (finer.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.count("*").alias("n"))
                .where("a <> b").select("anchor", (F.col("n") > GROUP_RUNS).alias("many")))
    phrases = _texts_with_spans(_of_many(once).drop("spans"), finer.join(frequent, "anchor"), "frequent-phrases")
    stretches = stored(
        _rows_of_texts(_of_many(phrases), lambda text, spans: text_stretches(text, places(spans), min_chars),
                       ["stretch", "start"], "spans")
        .select("stretch", _document().alias("doc"), "start"), "stretches")
    columns = ["doc", "start", "stop", "first"]
    copied = (marked.select(columns)
              .union(_copied(stretches, ["stretch"]).withColumn("stop", F.col("start") + min_chars).select(columns))
              .where("doc > first")
              .union(_shared_in_groups(once, min_chars).select(columns))
              .union(_shared_in_groups(phrases, min_chars).select(columns)))

    in_text = Window.partitionBy("doc").orderBy("start", "stop")
    before = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (copied.withColumn("begins", F.coalesce((before <= F.col("start")).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("begins").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "passage")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first").alias("first"))
            .select("doc.doc_id", "doc.text_hash", F.col("start").cast("int").alias("start"),
                    (F.col("stop") - F.col("start")).cast("int").alias("n_chars"),
                    F.col("first.doc_id").alias("first_doc_id")))


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` without these passages, which stay in their first document."""
    spans = (passages.groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "n_chars"))).alias("cut_spans")))
    text = F.col("row")[text_col]
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    kept = F.aggregate("cut_spans", begin, lambda acc, s: F.struct(
        (s["start"] + s["n_chars"]).alias("at"),
        F.concat(acc["kept"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"])).alias("kept")))
    rest = bound(kept, lambda k: F.concat(k["kept"], F.substring(text, k["at"] + 1, F.length(text))))
    joined = packed(docs).join(spans, F.col("row")[id_col].eqNullSafe(F.col("cut_id"))
                               & (F.xxhash64(text) == F.col("cut_hash")), "left")
    return joined.select(*unpacked(docs.columns, **{
        text_col: F.when(F.col("cut_spans").isNull(), text).otherwise(rest)}))
