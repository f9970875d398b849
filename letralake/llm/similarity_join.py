"""Link documents whose word shingles overlap, and group what is linked.

A document's set holds its distinct shingles of five words (A-Z lower-cased,
split at ASCII white space). Two documents link when their sets' Jaccard
similarity is at least 75 in 100. The join finds every such link between
different sets in these steps:

1. Equal sets are one set from here on.
2. A set can only link if other sets have enough of its shingles. Half of all
   shingles, told by a bit of their hash, are counted across the corpus. Of
   these a linked set may miss at most a quarter of its whole size. Most sets
   miss more and are done.
3. The others are partitioned into groups. Each set follows one leader, the one
   it shares most of its rare shingles with, and is compared with it at once.
   A token-group matrix has a row for every rare shingle and group that has it.
4. How many of a set's shingles a group's union has bounds its overlap with
   every member. Only groups that reach the needed overlap are opened, and
   their members compared with the set, unless links join both already.

Shingles and sets are told apart by 64-bit hashes. Null, empty and blank
texts have empty sets and link with nothing. Rows that repeat are judged
alike; a row without an id gets the component of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.columns import packed, sent_if_small, stored, unpacked
from letralake.llm.components import connected_components

SHINGLE_WORDS = 5
# Links need 100 * shared >= PERCENT * all shingles of both.
PERCENT = 75

# Counted shingles a task gathers before it deals them out, and about how
# many meet in one bucket.
CHUNK = 1_000_000
BUCKET = 4_000_000
MIN_BUCKETS = 64
SLICE = 8_000_000
# Sets of a group that are held and compared together.
BLOCK_SETS = 1000

_SPACE = b" \t\n\r\x0b\x0c"


def _word_hashes(raw: bytes) -> np.ndarray:
    """The hash of every word, taken from slices to bound memory."""
    parts, at = [], 0
    while at < len(raw):
        end = at + SLICE
        while end < len(raw) and raw[end] not in _SPACE:
            end += 1
        words = raw[at:end].split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles."""
    words = _word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    h = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        h = (h ^ words[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return np.unique(h)


def _counted(tokens: np.ndarray) -> np.ndarray:
    """The half of these shingles that is counted across the corpus."""
    return tokens[(tokens & np.uint64(1)) == 0]


def _set_id(tokens: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).view(np.int64))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))


def document_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``doc_id, text_hash, set_id, n_shingles, n_counted``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2):
                s = shingle_set(text.as_py())
                rows.append((_set_id(s), len(s), len(_counted(s))))
            columns = list(zip(*rows)) if rows else [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c, pa.int64()) for c in columns]],
                names=["doc_id", "text_hash", "set_id", "n_shingles", "n_counted"])

    return _texts(docs, id_col, text_col).mapInArrow(
        measure, "doc_id long, text_hash long, set_id long, n_shingles long, n_counted long")


def _shared_counts(docs: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """Rows ``set_id, n_shared``: counted shingles that other sets have too.

    Tasks deal their shingles out to buckets by hash, packed in arrays. A
    shingle that several sets of one task have is known to be shared at once
    and dealt out a single time, so a passage in a third of all documents
    fills no bucket.
    """
    schema = pa.schema([("bucket", pa.int32()), ("tokens", pa.binary()), ("sets", pa.binary()),
                        ("runs", pa.binary()), ("seen", pa.binary()), ("known", pa.binary())])

    def deal(found: dict[int, np.ndarray], turn: int) -> pa.RecordBatch:
        ids = np.fromiter(found, np.int64, len(found))
        tokens = np.concatenate(list(found.values()))
        owner = np.repeat(np.arange(len(ids)), [len(t) for t in found.values()])
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        first = np.append(True, tokens[1:] != tokens[:-1])
        again = ~first | ~np.append(first[1:], True)
        known = np.bincount(owner[again], minlength=len(ids))
        rows = []
        seen = tokens[again & first]
        own, owner = tokens[~again], owner[~again]
        place = lambda t: ((t >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        edges = np.arange(buckets + 1)
        own_at, seen_at = np.searchsorted(place(own), edges), np.searchsorted(place(seen), edges)
        for b in range(buckets):
            part, o = own[own_at[b]:own_at[b + 1]], owner[own_at[b]:own_at[b + 1]]
            by_owner = np.argsort(o, kind="stable")
            who, runs = np.unique(o, return_counts=True)
            rows.append({"bucket": b, "tokens": part[by_owner].astype(np.uint32).tobytes(),
                         "sets": ids[who].tobytes(), "runs": runs.astype(np.uint32).tobytes(),
                         "seen": seen[seen_at[b]:seen_at[b + 1]].astype(np.uint32).tobytes(),
                         "known": b""})
        some = np.flatnonzero(known)
        rows[turn % buckets]["known"] = np.stack([ids[some], known[some]]).tobytes()
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, turn = {}, 0, 0
        for batch in batches:
            for text in batch.column(0):
                tokens = shingle_set(text.as_py())
                counted = _counted(tokens)
                if len(counted) and (key := _set_id(tokens)) not in found:
                    found[key] = counted
                    size += len(counted)
                    turn = turn or key
                if size >= CHUNK:
                    yield deal(found, turn)
                    found, size, turn = {}, 0, turn + 1
        if found:
            yield deal(found, turn)

    def count(table: pa.Table) -> pa.Table:
        def column(name: str, kind) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])

        tokens, seen = column("tokens", np.uint32), np.unique(column("seen", np.uint32))
        owner = np.repeat(column("sets", np.int64), column("runs", np.uint32))
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        same = tokens[1:] == tokens[:-1]
        shared = np.zeros(len(tokens), bool)
        shared[1:] |= same
        shared[:-1] |= same
        if len(seen):
            at = np.minimum(np.searchsorted(seen, tokens), len(seen) - 1)
            shared |= seen[at] == tokens
        ids, n = np.unique(owner[shared], return_counts=True)
        known = [np.frombuffer(x.as_py(), np.int64).reshape(2, -1) for x in table.column("known")]
        return pa.table({"set_id": np.concatenate([ids, *[k[0] for k in known]]),
                         "n_shared": np.concatenate([n, *[k[1] for k in known]]).astype(np.int64)})

    packed = docs.select(F.col(text_col).alias("text")).mapInArrow(
        gather, "bucket int, tokens binary, sets binary, runs binary, seen binary, known binary")
    return (packed.groupBy("bucket").applyInArrow(count, "set_id long, n_shared long")
            .groupBy("set_id").agg(F.sum("n_shared").alias("n_shared")))


def _needed(n: Column) -> Column:
    """Shingles that a set of this size must share to link."""
    return F.ceil(n * PERCENT / 100)


def candidate_sets(docs: DataFrame, sets: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rows ``set_id, tokens``: the sets that may link with others."""
    distinct = (sets.where("n_shingles > 0").groupBy("set_id")
                .agg(F.min(F.struct("doc_id", "text_hash")).alias("row"),
                     F.first("n_shingles").alias("n"), F.first("n_counted").alias("n_counted")))
    total = sets.agg(F.sum("n_counted")).first()[0] or 0
    shared = _shared_counts(docs, text_col, max(MIN_BUCKETS, total // BUCKET))
    may_miss = F.col("n") - _needed(F.col("n"))
    wanted = stored(distinct.join(shared, "set_id", "left")
                    .where(F.coalesce("n_shared", F.lit(0)) >= F.col("n_counted") - may_miss)
                    .select("row.doc_id", "row.text_hash"), "may-link")
    texts, w = _texts(docs, id_col, text_col).alias("t"), sent_if_small(wanted).alias("w")
    texts = texts.join(w, (F.col("t.text_hash") == F.col("w.text_hash"))
                       & F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")), "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                s = shingle_set(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s)], pa.int64()), pa.array([s.view(np.int64)], pa.list_(pa.int64()))],
                    names=["set_id", "tokens"])

    return stored(texts.select("text").mapInArrow(read, "set_id long, tokens array<long>"), "sets")


def rare_tokens(sets: DataFrame) -> DataFrame:
    """Rows ``token, set_id, n, common``: of each set its rarest shingles, so
    many that two linked sets have at least one of them in common. Those that
    no other set has are left out; ``common`` is the number of the others."""
    tokens = sets.select("set_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    alone = F.col("n") - F.size("common")
    wanted = F.col("n") - _needed(F.col("n")) + 1 - alone
    return (tokens.join(common, "token").groupBy("set_id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("common"))
            .where(wanted > 0)
            .select("set_id", "n", F.size("common").alias("n_common"),
                    F.explode(F.slice("common", 1, wanted.cast("int"))).alias("t"))
            .select("t.token", "set_id", "n", F.col("n_common").alias("common")))


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` of sets that are similar enough."""
    one = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("of_a"))
    other = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("both")
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b", both.alias("both"))
            .where(F.col("both") * 100 >= union * PERCENT).select("a", "b").distinct())


def _size_class(n: Column) -> Column:
    """Classes of sizes that differ by a twelfth at most."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.08))).cast("int")


def _largest_partner(n: Column, common: Column) -> Column:
    """The size up to which another set can link with one of ``n`` shingles,
    ``common`` of which any other set has."""
    return F.floor(common * (100 + PERCENT) / PERCENT) - n


def leaders_of(rare: DataFrame) -> DataFrame:
    """Rows ``set_id, leader``: the leader each set shares most rare shingles
    with. The leader for a shingle is, among sets of like size, the one with
    the least of its own, as the original of many edited copies is closer to
    each than they are to one another."""
    sized = rare.withColumn("size", _size_class(F.col("n")))
    leaders = (sized.groupBy("token", "size")
               .agg(F.min(F.struct((F.col("n") - F.col("common")).alias("own"), "set_id")).alias("least"))
               .select("token", "size", F.col("least.set_id").alias("leader")))
    return (sized.join(leaders, ["token", "size"]).where("set_id <> leader")
            .groupBy("set_id", "leader").count()
            .groupBy("set_id").agg(F.max(F.struct("count", "leader")).alias("best"))
            .select("set_id", "best.leader"))


def _parts(n: Column, most: int, key: Column) -> Column:
    """The part this key falls into when ``n`` rows are split into parts of
    about ``most``."""
    return F.pmod(F.xxhash64(key), F.ceil(n / F.lit(most)).cast("long"))


def partition_sets(rare: DataFrame, leaders: DataFrame, near: DataFrame) -> DataFrame:
    """Rows ``set_id, component, rank, block``.

    Sets follow their leader into its group whether they link with it or not,
    and large groups are split into blocks. ``rank`` orders components by size.
    """
    found = connected_components(near)
    sets = (rare.select("set_id").distinct().join(leaders, "set_id", "left")
            .join(found.select(F.col("node").alias("set_id"), F.col("label").alias("component")), "set_id", "left")
            .join(found.select(F.col("node").alias("leader"), F.col("label").alias("led")), "leader", "left")
            .select("set_id", F.coalesce("component", "set_id").alias("component"),
                    F.coalesce("led", "leader", "component", "set_id").alias("group")))
    sets = stored(sets, "groups")
    sizes = sets.groupBy("component").agg(F.count("*").alias("size"))
    members = sets.groupBy("group").agg(F.count("*").alias("members"))
    part = _parts(F.col("members"), BLOCK_SETS, F.col("set_id"))
    return stored(sets.join(sizes, "component").join(members, "group")
                  .select("set_id", "component", F.struct("size", "component").alias("rank"),
                          F.xxhash64("group", part).alias("block")), "blocks")


def open_blocks(rare: DataFrame, sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Rows ``set_id, block``: blocks whose members each set must be compared
    with. Of two components the smaller one asks."""
    rows = rare.join(placed, "set_id").withColumn("largest", _largest_partner(F.col("n"), F.col("common")))
    matrix = rows.groupBy("token", F.col("block").alias("other")).agg(
        F.min("n").alias("smallest"), F.max("largest").alias("reach"), F.max("rank").alias("top"))
    meets = stored(rows.join(matrix, "token")
                   .where((F.col("rank") < F.col("top")) & (F.col("smallest") <= F.col("largest"))
                          & (F.col("n") <= F.col("reach")))
                   .groupBy("set_id", "other", "n").agg(F.min("smallest").alias("smallest")), "meets")
    # The union of each block met, and how much of the set it holds.
    union = (placed.withColumnRenamed("block", "other").join(meets.select("other").distinct(), "other", "left_semi")
             .join(sets, "set_id").select("other", F.explode("tokens").alias("token")).distinct())
    overlap = (meets.join(sets, "set_id")
               .select("set_id", "other", "n", "smallest", F.explode("tokens").alias("token"))
               .join(union, ["other", "token"])
               .groupBy("set_id", "other", "n", "smallest").agg(F.count("*").alias("overlap")))
    return (overlap.where((F.col("overlap") >= _needed(F.col("n")))
                          & (_largest_partner(F.col("n"), F.col("overlap")) >= F.col("smallest")))
            .select("set_id", F.col("other").alias("block")))


def _compare(asking: pa.Table, members: pa.Table) -> pa.Table:
    """One link of each asking set with each other component of a block."""
    own = [np.asarray(t.values).view(np.uint64) for t in members["tokens"]]
    sizes = np.array([len(t) for t in own])
    tokens, owner = np.concatenate([*own, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(own)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    ids, component = members["set_id"].to_numpy(), members["component"].to_numpy()
    links = []
    for set_id, of, wanted in zip(asking["set_id"].to_pylist(), asking["component"].to_pylist(), asking["tokens"]):
        wanted = np.asarray(wanted.values).view(np.uint64)
        first, last = np.searchsorted(tokens, wanted), np.searchsorted(tokens, wanted, "right")
        met = [owner[a:b] for a, b in zip(first, last) if b > a]
        if met:
            both = np.bincount(np.concatenate(met), minlength=len(ids))
            linked = (both * 100 >= PERCENT * (sizes + len(wanted) - both)) & (component != of)
            one_each = np.unique(component[linked], return_index=True)[1]
            links += [(set_id, other) for other in ids[linked][one_each].tolist()]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_between_components(opened: DataFrame, sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Links of sets with other components' members in the blocks they open."""
    opened = stored(opened, "opened")
    asking = opened.groupBy("block").agg(F.count("*").alias("asking"))
    parts = stored(opened.join(asking, "block")
                   .select("set_id", "block", _parts(F.col("asking"), BLOCK_SETS, F.col("set_id")).alias("part")),
                   "asking")
    of_set = placed.select("set_id", "component").join(sets, "set_id")
    left = parts.join(of_set, "set_id")
    right = (parts.select("block", "part").distinct().join(placed.select("set_id", "component", "block"), "block")
             .join(sets, "set_id"))
    right = right.toDF(*right.columns)  # columns of its own, as both sides stem from the same tables
    return (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
            .applyInArrow(_compare, "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``doc_id, text_hash, n_shingles, component_id, first_hash``, one per
    document: the smallest id that links lead to, the document's own included,
    and the hash of the text that stands under it."""
    of_docs = stored(document_sets(docs, id_col, text_col), "document-sets")
    sets = candidate_sets(docs, of_docs, id_col, text_col)
    rare = stored(rare_tokens(sets), "rare")
    leaders = stored(leaders_of(rare), "leaders")
    near = stored(linked_pairs(leaders.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), sets),
                  "links")
    placed = partition_sets(rare, leaders, near)
    links = near.union(links_between_components(open_blocks(rare, sets, placed), sets, placed))
    labels = connected_components(links).withColumnRenamed("node", "set_id")

    # Documents with empty sets are components of their own.
    labelled = (of_docs.join(labels, "set_id", "left")
                .withColumn("component", F.coalesce("label", "set_id")))
    least = (labelled.where("n_shingles > 0").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash"))
                  .alias("first")))
    linked = F.col("n_shingles") > 0
    return (labelled.join(least, "component", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(linked, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(linked, F.col("first.text_hash")).otherwise(F.col("text_hash"))
                    .alias("first_hash")))


def keep_one_each(docs: DataFrame, found: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each component, of the document with
    the smallest id. Rows without an id come last, and of rows that repeat both
    id and text one stays. ``found`` is their :func:`similar_documents`."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))
    copies = stored(found.groupBy(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash"))
                    .agg(F.count("*").alias("n"), F.bool_and(first).alias("first"))
                    .where("n > 1 or not first"), "copies")
    row, rows = F.col("row"), packed(docs)
    is_copy = row[id_col].eqNullSafe(F.col("copy_id")) & (F.xxhash64(row[text_col]) == F.col("copy_hash"))
    single = rows.join(sent_if_small(copies), is_copy, "left_anti").select(*unpacked(docs.columns))
    repeated = copies.where("first")
    if repeated.isEmpty():
        return single
    same = Window.partitionBy(row[id_col], F.xxhash64(row[text_col])).orderBy(F.xxhash64(F.to_json("row")))
    one_each = (rows.join(sent_if_small(repeated), is_copy, "left_semi")
                .withColumn("row_of_copies", F.row_number().over(same))
                .where("row_of_copies = 1").select(*unpacked(docs.columns)))
    return single.union(one_each)
