"""The documents that match queries best by their words, over any corpus.

The text is read once. Every task packs its documents into shards: for each
word that a query has, the documents with it. From the shards' counts come the
words' weights and the documents' lengths relative to the average, and with
them each shard orders a word's documents by what the word adds to their score
(its impact).

A shard is then searched with the best position algorithm. Reading a document
in one list gives its whole score, by direct access to the other lists, and
marks its place in each. The best position of a list is the end of the places
seen without a gap. No unseen document can score more than the impacts just
behind these positions together, so the search ends once that sum is below the
lowest score that would be returned; on equality it goes on, as ids break ties.
Reading always continues at the best position, so no place is read twice.

A task keeps the best documents of all its shards, and only these rows are
ranked together. Queries are taken in blocks of a bounded size.

Null and empty texts match nothing. Query rows that share an id are one query
with the words of all. Every document row is ranked by itself, repeated ones
next to each other, and among equal scores those without an id come last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.columns import stored

TOP = 50
# A shard is closed at this many documents or postings.
SHARD_DOCS, SHARD_POSTINGS = 16_384, 4_000_000
# Bytes of query text that one pass over the corpus takes.
BLOCK_BYTES = 16_000_000
# Places of a list read at once, at first and at most.
STEP, MAX_STEP = 16, 1024

# Words are digits, ASCII letters (lower-cased) and everything beyond ASCII.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

_SHARD = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("words", pa.list_(pa.int32())), ("found_in", pa.list_(pa.int64())),
                    ("docs", pa.binary()), ("times", pa.binary())])
_SHARD_DDL = ("doc_ids array<bigint>, lengths array<bigint>, words array<int>, found_in array<bigint>, "
              "docs binary, times binary")


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in order."""
    return text.translate(_WORD_BYTES).split()


def _shards(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents packed for search: their ids and lengths, and per word of the
    vocabulary the documents (as places in the shard) and how often they have it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        ids, lengths, sizes, words, times = [], [], [], [], []

        def close() -> pa.RecordBatch:
            word = np.array(words, np.int32)
            order = np.argsort(word, kind="stable")
            found, counts = np.unique(word, return_counts=True)
            places = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order]
            return pa.RecordBatch.from_pylist([{
                "doc_ids": ids, "lengths": lengths, "words": found, "found_in": counts,
                "docs": places.tobytes(), "times": np.array(times, np.int32)[order].tobytes()}], schema=_SHARD)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                own = words_of(text.as_py() or b"")
                if not own:
                    continue
                counts = Counter(map(number, own))
                counts.pop(None, None)
                ids.append(doc_id.as_py())
                lengths.append(len(own))
                sizes.append(len(counts))
                words += counts.keys()
                times += counts.values()
                if len(ids) >= SHARD_DOCS or len(words) >= SHARD_POSTINGS:
                    yield close()
                    ids, lengths, sizes, words, times = [], [], [], [], []
        if ids:
            yield close()

    return docs.mapInArrow(pack, _SHARD_DDL)


@dataclass(frozen=True)
class Corpus:
    """What scores need to know about all documents."""
    n_docs: int
    n_words: int
    weights: dict[int, int]

    @classmethod
    def of(cls, shards: DataFrame) -> "Corpus":
        sizes = shards.agg(F.sum(F.size("doc_ids")).alias("docs"),
                           F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("words")).first()
        # A row for each word of the vocabulary.
        found = (shards.select(F.explode(F.arrays_zip("words", "found_in")).alias("w"))
                 .groupBy("w.words").agg(F.sum("w.found_in").alias("df")).collect())
        n = sizes["docs"] or 0
        return cls(n, sizes["words"] or 0,
                   {r["words"]: math.floor(1000 * math.log((2 * n + 2) / (2 * r["df"] + 1))) for r in found})


class Impacts:
    """One word's documents in a shard, by falling impact."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        order = np.argsort(-impacts, kind="stable")
        self.docs, self.impacts = docs[order], np.append(impacts[order], 0)
        self._by_doc, self._places = docs, np.empty(len(docs), np.int64)
        self._places[order] = np.arange(len(docs))

    def look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these documents the list has, and their places in it."""
        at = np.minimum(np.searchsorted(self._by_doc, docs), len(self._by_doc) - 1)
        has = self._by_doc[at] == docs
        return has, self._places[at[has]]


def search(lists: list[Impacts], n_docs: int, top: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores, among them all of the ``top`` best that score at
    least ``least`` and more than 0."""
    known = np.zeros(n_docs, bool)
    seen = [np.zeros(len(x.docs) + 1, bool) for x in lists]
    best = [0] * len(lists)
    found, scores, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], STEP
    while True:
        ahead = sum(int(x.impacts[b]) for x, b in zip(lists, best))
        if ahead == 0 or ahead < least:
            break
        read = np.concatenate([x.docs[b:b + step] for x, b in zip(lists, best)])
        new = np.unique(read[~known[read]])
        known[new] = True
        total = np.zeros(len(new), np.int64)
        for i, x in enumerate(lists):
            has, places = x.look_up(new)
            total[has] += x.impacts[places]
            seen[i][places] = True
            best[i] += int(np.argmin(seen[i][best[i]:]))
        found.append(new)
        scores.append(total)
        every = np.concatenate(scores)
        if len(every) >= top:
            least = max(least, int(np.partition(every, len(every) - top)[len(every) - top]))
        step = min(2 * step, MAX_STEP)
    return np.concatenate(found), np.concatenate(scores)


def _ranked_lists(row: dict, corpus: Corpus) -> dict[int, Impacts]:
    docs, times = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["times"], np.int32).astype(np.int64)
    lengths = 50 + 50 * np.array(row["lengths"], np.int64) * corpus.n_docs // corpus.n_words
    gains = 1_000_000_000 * times // (1000 * times + 20 * lengths[docs])
    ends = np.cumsum(row["found_in"])
    return {word: Impacts(docs[end - n:end], corpus.weights[word] * gains[end - n:end])
            for word, n, end in zip(row["words"], row["found_in"], ends) if corpus.weights[word] > 0}


def _best_of_shards(shards: DataFrame, queries: list[list[int]], corpus: Corpus, top: int) -> DataFrame:
    """Rows ``query, doc_id, score``: the best documents of each task's shards."""
    shared = shards.sparkSession.sparkContext.broadcast((queries, corpus))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        kept: list[list[tuple[int, bool, int]]] = [[] for _ in queries]  # score, id missing, id; best first
        for batch in batches:
            for row in batch.to_pylist():
                lists = _ranked_lists(row, corpus)
                for words, best in zip(queries, kept):
                    own = [lists[w] for w in words if w in lists]
                    if not own:
                        continue
                    least = -best[-1][0] if len(best) == top else 0
                    docs, scores = search(own, len(row["doc_ids"]), top, least)
                    good = scores >= max(least, 1)
                    ids = [row["doc_ids"][d] for d in docs[good]]
                    best += [(-s, i is None, i or 0) for s, i in zip(scores[good].tolist(), ids)]
                    best.sort()
                    del best[top:]
        rows = [(q, None if missing else i, -s) for q, best in enumerate(kept) for s, missing, i in best]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
                                         names=["query", "doc_id", "score"])

    return (shards.select("doc_ids", "lengths", "words", "found_in", "docs", "times")
            .mapInArrow(run, "query long, doc_id long, score long"))


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """Rows ``item_id, rank, doc_id, score``: the ``top`` documents of every
    query that share a word with it, best first from rank 1."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).cast("binary").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    out = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        texts: dict = {}
        for r in rows:
            texts.setdefault(r["item_id"], set()).update(words_of(r["text"] or b""))
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*texts.values())))}
        shards = stored(_shards(docs, vocabulary), "search-shards")
        found = _best_of_shards(shards, [sorted(vocabulary[w] for w in words) for words in texts.values()],
                                Corpus.of(shards), top)
        names = spark.createDataFrame(list(enumerate(texts)), f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                  .join(names, "query").select("item_id", "rank", "doc_id", "score"))
        out = ranked if out is None else out.union(ranked)
    if out is None:
        return asked.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                     F.lit(0).cast("long").alias("score"))
    return out
