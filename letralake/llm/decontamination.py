"""Find and remove benchmark passages in training documents.

Texts are normalised to words: A-Z lower-cased, then runs of 0-9, a-z and
non-ASCII characters. Every 13 consecutive words of a benchmark item form a
window; a shorter item is one window. The windows' hashes go to every
executor as a set of bits. Each document's windows are looked up there, the
few that may be listed are checked word for word, and the document words
inside listed windows are hit.

A null text has no words. Rows that repeat both id and text give one row;
an empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.columns import (ascii_lower, bit, bound, packed, sent_if_small, stored, unpacked,
                                   text_or_empty)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A word of the text as written, and what follows up to the next one.
_WORD_AND_GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
_GAP_AT_START = r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

WINDOW = 13
# Bits per listed window, and the most bits of the set (16 MB). A longer list
# only lets more windows through to the exact comparison.
BITS_PER_WINDOW = 256
MAX_BITS = 2 ** 27
# Up to this many windows the exact comparison sends them to every executor
# (about 100 bytes each); beyond, both sides are shuffled.
MAX_BROADCAST_WINDOWS = 500_000


def normalised_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty(text)), F.lit(WORD), F.lit(0))


def _joined(words: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      width: int = WINDOW) -> DataFrame:
    """Rows ``window, length, items``: each distinct window and the sorted
    ids of the items it comes from."""
    words = items.select(F.col(id_col).cast("string").alias("item"),
                         normalised_words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(width), F.size("words"))
    windows = words.select("item", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - length),
        lambda i: _joined(F.col("words"), i, length))).alias("window"))
    return (windows.groupBy("window", "length")
            .agg(F.array_sort(F.collect_set("item")).alias("items")))


def _bit_set(windows: DataFrame, bits: int) -> DataFrame:
    """One row with ``words``, an array of 64-bit numbers that has one bit
    set for each window's hash."""
    slot = F.xxhash64("window").bitwiseAND(F.lit(bits - 1))
    used = (windows.select(F.shiftright(slot, 6).alias("at"), bit(slot.bitwiseAND(F.lit(63))).alias("b"))
            .groupBy("at").agg(F.bit_or("b").alias("b")))
    every = windows.sparkSession.range(bits // 64).withColumnRenamed("id", "at")
    return (every.join(used, "at", "left")
            .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("b", F.lit(0)).alias("b"))))
                 .alias("rows"))
            .select(F.transform("rows", lambda r: r["b"]).alias("words")))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """One row per document: ``n_words``, ``hit_words`` (sorted positions
    from 0), ``items`` (sorted ids of benchmark items with windows in it)
    and ``text_hash``, which with the id tells the row."""
    windows = benchmark_windows(benchmark, width=width).persist()
    lengths = [(r["length"], r["n"]) for r in
               windows.groupBy("length").agg(F.count("*").alias("n")).collect()]
    n_windows = sum(n for _, n in lengths)
    bits = 64
    while bits < min(MAX_BITS, BITS_PER_WINDOW * n_windows):
        bits *= 2
    listed = _bit_set(windows, bits).scalar()

    def possible(words: Column, table: Column, length: int) -> Column:
        """The windows of this length whose bit is set."""
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)) \
            .otherwise(F.array().cast("array<int>"))
        hashed = F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.xxhash64(_joined(words, i, length)).bitwiseAND(F.lit(bits - 1)).alias("slot")))
        found = F.filter(hashed, lambda h: F.getbit(
            F.get(table, F.shiftright(h["slot"], 6).cast("int")), h["slot"].bitwiseAND(F.lit(63)).cast("int")) == 1)
        return F.transform(found, lambda h: F.struct(
            h["at"].alias("at"), F.lit(length).alias("length"), _joined(words, h["at"], length).alias("window")))

    def scanned(row: Column) -> Column:
        found = [possible(row["words"], row["listed"], n) for n, _ in sorted(lengths)]
        none = F.array().cast("array<struct<at:int,length:int,window:string>>")
        return F.struct(F.size(row["words"]).cast("long").alias("n_words"),
                        F.concat(none, *found).alias("found"))

    words = F.struct(normalised_words(F.col(text_col)).alias("words"), F.col("listed").alias("listed"))
    scan = (docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"), F.col(text_col),
                        listed.alias("listed"))
            .select(id_col, "text_hash", bound(words, scanned).alias("scan"))
            .select(id_col, "text_hash", "scan.n_words", "scan.found")
            .select(id_col, "text_hash", "n_words", F.explode_outer("found").alias("found"))
            .select(id_col, "text_hash", "n_words", "found.at", "found.length",
                    # Rows without a possible window get a key that no window has.
                    F.coalesce("found.window", F.concat(F.lit("\0"), F.col("text_hash").cast("string")))
                    .alias("window")))
    exact = windows.select("window", F.col("length").alias("listed_length"), "items")
    if n_windows <= MAX_BROADCAST_WINDOWS:
        exact = F.broadcast(exact)
    hit = (scan.join(exact, "window", "left")
           .groupBy(id_col, "text_hash", "n_words")
           .agg(F.collect_set(F.when(F.col("listed_length") == F.col("length"),
                                     F.struct("at", "length"))).alias("hits"),
                F.collect_set("items").alias("items")))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1)))
    return hit.select(id_col, "text_hash", "n_words",
                      F.array_sort(F.array_distinct(covered)).alias("hit_words"),
                      F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one in ``share`` of the document's words is hit."""
    hit = F.size("hit_words")
    return (hit > 0) & (hit * share >= F.col("n_words"))


def remove_documents(docs: DataFrame, found: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones. ``found`` is their
    :func:`contamination`."""
    bad = stored(found.where(is_contaminated())
                 .select(F.col(id_col).alias("bad_id"), F.col("text_hash").alias("bad_hash")),
                 "contaminated")
    row = F.col("row")
    return (packed(docs).join(sent_if_small(bad), row[id_col].eqNullSafe(F.col("bad_id"))
                              & (F.xxhash64(row[text_col]) == F.col("bad_hash")), "left_anti")
            .select(*unpacked(docs.columns)))


def remove_spans(docs: DataFrame, found: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with the hit words, and what follows each up to the next
    word, cut from the texts."""
    bad = found.where(F.size("hit_words") > 0).select(
        F.col(id_col).alias("bad_id"), F.col("text_hash").alias("bad_hash"), "hit_words")
    text = F.col("row")[text_col]
    both = packed(docs).join(bad, F.col("row")[id_col].eqNullSafe(F.col("bad_id"))
                             & (F.xxhash64(text) == F.col("bad_hash")), "left")
    rest = bound(F.regexp_extract_all(text, F.lit(_WORD_AND_GAP), F.lit(0)), lambda p: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(p) - 1), F.col("hit_words")),
                    lambda i: F.get(p, i)), ""))
    return both.select(*unpacked(docs.columns, **{text_col: F.when(F.col("hit_words").isNull(), text).otherwise(
        F.concat(F.regexp_extract(text, _GAP_AT_START, 0), rest))}))
