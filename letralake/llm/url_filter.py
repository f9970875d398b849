"""Judge URLs by a list of canonical URL prefixes.

A listed entry is a host and a path (``example.net/en/``). It fits its host
and all subdomains when the URL's path starts with its own; of several
fitting entries the longest wins. Every URL offers the keys that could be
listed. A blocked Bloom filter of the list drops almost all keys that are
not, and an exact hash join removes the filter's false positives.

Null URLs and URLs without ``://`` have an empty host and path and fit no
entry. Repeated rows are judged alike and all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.columns import ascii_lower, bit, packed, text_or_empty, unpacked

# Bits set per key, words of 64 bits per block, and the most blocks a filter
# may have: 2**17 blocks of 256 bits are 4 MB, so the filter can always be
# broadcast. A longer list only lets more keys through to the exact join.
BITS_PER_KEY = 4
WORDS_PER_BLOCK = 4
MAX_BLOCKS = 2 ** 17
KEYS_PER_BLOCK = 16

_AUTHORITY_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _AUTHORITY_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """The path up to the query or fragment, as written."""
    return F.regexp_extract(text_or_empty(url), _AUTHORITY_AND_PATH, 2)


def _key_hash(host: Column, path: Column) -> Column:
    return F.xxhash64(host, path)


def _block_words(key: Column) -> list[Column]:
    """The words of a key's block, with the key's bits set."""
    positions = [F.shiftright(key, 8 * i).bitwiseAND(F.lit(64 * WORDS_PER_BLOCK - 1))
                 for i in range(BITS_PER_KEY)]
    words = []
    for w in range(WORDS_PER_BLOCK):
        word = F.lit(0).cast("long")
        for p in positions:
            word = word.bitwiseOR(F.when(F.shiftright(p, 6) == w, bit(p.bitwiseAND(F.lit(63))))
                                  .otherwise(F.lit(0).cast("long")))
        words.append(word)
    return words


def _block_of(key: Column, blocks: int) -> Column:
    return F.shiftright(key, 8 * BITS_PER_KEY).bitwiseAND(F.lit(blocks - 1))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter as rows ``block, w0, w1, ...``, one per block in use."""
    key = _key_hash(F.col("host"), F.col("path"))
    rows = listed.select(_block_of(key, blocks).alias("block"),
                         *[w.alias(f"w{i}") for i, w in enumerate(_block_words(key))])
    return rows.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}")
                                       for i in range(WORDS_PER_BLOCK)])


def judge_urls(pages: DataFrame, listed: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``listed`` has ``host``, ``path`` and ``verdict``; entries with a null
    host or path are ignored, and of entries for the same host and path the
    smallest verdict counts. ``rule`` is the winning entry as text, null if
    none fits; the verdict is then ``default``. Columns of ``pages`` with
    these names are replaced.
    """
    listed = (listed.where(F.col("host").isNotNull() & F.col("path").isNotNull())
              .groupBy(ascii_lower(F.col("host")).alias("host"), "path")
              .agg(F.min("verdict").alias("listed_verdict")))
    # Entries differ in a few shapes only: labels of the host, length of the path.
    shapes = [tuple(r) for r in listed.select(F.size(F.split("host", r"\.")), F.length("path"))
              .distinct().collect()]
    size = listed.count()
    blocks = 1
    while blocks * KEYS_PER_BLOCK < size and blocks < MAX_BLOCKS:
        blocks *= 2

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col("row")[url_col]
    judged = packed(pages).select("row", url_host(url).alias("host"), url_path(url).alias("path"))
    if not shapes:
        return judged.select(*unpacked(kept), "host", "path").withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    keys = F.filter(F.array(*[
        F.when(F.length("path") >= chars, F.struct(
            F.substring_index("host", ".", -labels).alias("host"),
            F.substring("path", 1, chars).alias("path")))
        for labels, chars in shapes]), lambda k: k.isNotNull())
    key = _key_hash(F.col("key.host"), F.col("key.path"))
    wanted = _block_words(key)
    passes = F.lit(True)
    for i, w in enumerate(wanted):
        passes = passes & (F.col(f"w{i}").bitwiseAND(w) == w)
    possible = (judged.select("host", "path", F.explode(F.array_distinct(keys)).alias("key"))
                .withColumn("block", _block_of(key, blocks))
                .join(F.broadcast(bloom_blocks(listed, blocks)), "block")
                .where(passes)
                .select("host", "path", "key"))
    entry = listed.select(F.struct("host", "path").alias("key"), "listed_verdict",
                          F.concat("host", "path").alias("rule"))
    best = (possible.join(entry, "key").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "listed_verdict")).alias("best"))
            .select("host", "path", F.struct("best.rule", "best.listed_verdict").alias("judged_by")))
    return (judged.join(best, ["host", "path"], "left")
            .select(*unpacked(kept), "host", "path", "judged_by.rule",
                    F.coalesce("judged_by.listed_verdict", F.lit(default)).alias("verdict")))
