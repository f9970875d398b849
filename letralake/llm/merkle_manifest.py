"""A hash tree over a table's rows, with a proof for every row.

Rows are the leaves of one tree per group (such as the language), in the order
of their ids. Every two neighbouring nodes are hashed into their parent, a last
one without a neighbour alone, until one is left. The groups' roots, in the
order of the groups, are the leaves of one more tree, whose root stands for the
whole table. Digests are lower-case hex SHA-256, hashed as that text.

A row's proof is what its path to the root needs besides the row itself: the
sibling at each level, null where there is none. Paths of neighbouring rows
share most of these nodes, so proofs are made for blocks of rows together, as an
octopus multiproof:

1. A block works out which nodes its rows' paths need that follow neither from
   its own rows nor from each other (:func:`missing_nodes`).
2. These few nodes are fetched for the block, once.
3. The block derives all nodes on its paths (:func:`derive`) and writes out the
   proof of each row.

Blocks have a fixed number of leaves, so no task grows with a group. Levels above
the blocks are hashed in the same way, in blocks of nodes.

Null is a group and an id of its own and comes first. Rows that share group and
id are ordered by their digest. An empty table has no rows to prove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.columns import stored

# Levels that one block spans: it has two to the power of this many leaves.
BLOCK_LEVELS = 12
# The tree over the groups' roots; the groups' own trees are numbered from 0.
TOP = -1

_NODE = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("index", pa.int64()), ("size", pa.int64()),
                   ("digest", pa.string())])
_NODE_DDL = "tree long, level int, index long, size long, digest string"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row with these values; each is written with its length
    in bytes, so that values can't run into each other, and null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def digest_of(children: str) -> str:
    return hashlib.sha256(children.encode()).hexdigest()


def missing_nodes(positions: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Level and index of the fewest nodes that, with the leaves at these
    positions, give every node on their paths in a tree of ``size`` leaves."""
    found, level, known = [], 0, set(positions)
    while size > 1:
        found += [(level, i) for i in sorted({i ^ 1 for i in known} - known) if i < size]
        known = {i >> 1 for i in known}
        level, size = level + 1, (size + 1) // 2
    return found


def derive(known: dict[tuple[int, int], str], positions: Iterable[int], size: int,
           levels: int | None = None) -> tuple[int, int]:
    """Add all nodes on the paths of these positions to ``known``, up to the root
    or over so many levels; returns the last one's level and index."""
    level, at = 0, sorted(set(positions))
    while size > 1 and level != levels:
        at = sorted({i >> 1 for i in at})
        for i in at:
            right = known[level, 2 * i + 1] if 2 * i + 1 < size else ""
            known[level + 1, i] = digest_of(known[level, 2 * i] + right)
        level, size = level + 1, (size + 1) // 2
    return level, at[-1]


def siblings(known: dict[tuple[int, int], str], position: int, size: int) -> list[str | None]:
    """The siblings on the path of this leaf, from the lowest level up."""
    found, level = [], 0
    while size > 1:
        other = position ^ 1
        found.append(known[level, other] if other < size else None)
        level, position, size = level + 1, position >> 1, (size + 1) // 2
    return found


def fold(digest: str, position: int, path: list[str | None]) -> str:
    """The root that follows from this leaf and its siblings."""
    for other in path:
        digest = digest_of(digest + (other or "") if not position & 1 else other + digest)
        position >>= 1
    return digest


def _placed(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` written in order of ``group`` and ``order``, with their ``part`` and
    ``place``; and per group and part what turns places into positions in the
    group (``shift``), with the group's ``size``."""
    by = [F.asc_nulls_first(c) for c in (group, *order)]
    place = F.monotonically_increasing_id()
    written = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", place), "leaves")
    written = written.withColumn("part", F.shiftright("place", 33))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (written.groupBy(group, "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
             .select(group, "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(Window.partitionBy(group)).alias("size")))
    return written, parts


def _numbered(rows: DataFrame) -> DataFrame:
    """Leaves with the number of their tree, their position in it, its size and
    the number of trees."""
    leaves, parts = _placed(rows, "branch", "id", "leaf")
    parts = stored(parts, "leaf-parts")
    branches, starts = _placed(parts.select("branch").distinct().withColumn("all", F.lit(0)), "all", "branch")
    trees = (branches.join(starts, ["all", "part"])
             .select(F.col("branch").alias("tree_branch"), (F.col("place") + F.col("shift")).alias("tree"),
                     F.col("size").alias("n_trees")))
    parts = stored(parts.join(trees, F.col("branch").eqNullSafe(F.col("tree_branch")))
                   .select(F.col("part").alias("of_part"), "tree_branch", "shift", "size", "tree", "n_trees"), "trees")
    return (leaves.join(parts, (F.col("part") == F.col("of_part")) & F.col("branch").eqNullSafe(F.col("tree_branch")))
            .select("tree", (F.col("place") + F.col("shift")).alias("index"), "size", "n_trees", "id", "leaf", "claimed"))


def _block() -> Column:
    return F.shiftright("index", BLOCK_LEVELS).alias("block")


def _raised(nodes: DataFrame, inner: bool) -> DataFrame:
    """The nodes above these, as far as a block reaches: all of them, or only
    the block's highest."""
    levels = BLOCK_LEVELS

    def rise(rows: pa.Table) -> pa.Table:
        tree, base, whole = (rows[c][0].as_py() for c in ("tree", "level", "size"))
        at = rows["index"].to_pylist()
        known = {(0, i): d for i, d in zip(at, rows["digest"].to_pylist())}
        last = derive(known, at, -(-whole >> base), levels)
        found = [(k, d) for k, d in known.items() if k[0] > 0] if inner else [(last, known[last])]
        return pa.Table.from_pylist([{"tree": tree, "level": base + level, "index": i, "size": whole, "digest": d}
                                     for (level, i), d in found], schema=_NODE)

    return (nodes.select("tree", "level", "index", "size", "digest", _block())
            .groupBy("tree", "block").applyInArrow(rise, _NODE_DDL))


def _with_all_above(nodes: DataFrame, level: int) -> DataFrame:
    """These nodes and all above them. ``level`` is theirs, unless they are roots."""
    found, unfinished = nodes, nodes.where(F.expr("shiftleft(1L, level) < size"))
    while not unfinished.isEmpty():
        raised = stored(_raised(unfinished, inner=True), "nodes")
        found, level = found.union(raised), level + BLOCK_LEVELS
        unfinished = raised.where((F.col("level") == level) & F.expr("shiftleft(1L, level) < size"))
    return found


def _needed(blocks: DataFrame) -> DataFrame:
    """``tree, block`` and each node that the proofs of its leaves need:
    ``node_tree, node_level, node_index``."""
    width = 1 << BLOCK_LEVELS

    @F.udf("array<struct<node_tree: long, node_level: int, node_index: long>>")
    def needed(tree: int, block: int, size: int, n_trees: int) -> list[tuple[int, int, int]]:
        own = range(block * width, min(size, (block + 1) * width))
        return ([(tree, *node) for node in missing_nodes(own, size)]
                + [(TOP, *node) for node in missing_nodes([tree], n_trees)])

    return blocks.select("tree", "block", F.inline(needed("tree", "block", "size", "n_trees")))


def prove(rows: DataFrame) -> DataFrame:
    """The proof of every row and whether its claimed content is part of the table.

    ``rows`` has ``branch`` (the group), ``id``, ``leaf`` (the row's digest) and
    ``claimed`` (the digest of the content to check, as another copy has it).
    Returns ``id, leaf, subroot, root, proof, folded_root, verified``:
    ``folded_root`` follows from ``claimed`` and the proof.
    """
    leaves = _numbered(rows.select("branch", "id", "leaf", "claimed"))
    blocks = stored(_raised(leaves.select("tree", F.lit(0).alias("level"), "index", "size",
                                          F.col("leaf").alias("digest")), inner=False), "blocks")
    nodes = _with_all_above(blocks, BLOCK_LEVELS)
    roots = nodes.where(F.expr("shiftleft(1L, level) >= size")).select("tree", "digest")
    n_trees = roots.count()
    top = _with_all_above(roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"),
                                       F.col("tree").alias("index"), F.lit(n_trees).cast("long").alias("size"),
                                       "digest"), 0)
    # One digest: what the table's owner publishes.
    published = top.where(F.expr("shiftleft(1L, level) >= size")).select("digest").first()
    root = published["digest"] if published else ""
    per_block = blocks.select("tree", "index", "size", "level").withColumn("n_trees", F.lit(n_trees).cast("long"))
    per_block = per_block.withColumn("block", F.col("index"))
    fetched = (_needed(per_block)
               .join(nodes.union(top).select(F.col("tree").alias("node_tree"), F.col("level").alias("node_level"),
                                             F.col("index").alias("node_index"), "digest"),
                     ["node_tree", "node_level", "node_index"]))

    def expand(own: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, size, n_trees = (own[c][0].as_py() for c in ("tree", "size", "n_trees"))
        at, leaf = own["index"].to_pylist(), own["leaf"].to_pylist()
        known = {(0, i): d for i, d in zip(at, leaf)}
        above: dict[tuple[int, int], str] = {}
        for node_tree, level, i, digest in zip(*[fetched[c].to_pylist() for c in
                                                 ("node_tree", "node_level", "node_index", "digest")]):
            (above if node_tree == TOP else known)[level, i] = digest
        subroot = known[derive(known, at, size)]
        over = siblings(above, tree, n_trees)
        proofs = [siblings(known, i, size) for i in at]
        folded = [fold(fold(c, i, p), tree, over) for c, i, p in zip(own["claimed"].to_pylist(), at, proofs)]
        return pa.table({"id": own["id"], "leaf": own["leaf"], "subroot": pa.array([subroot] * len(at), pa.string()),
                         "proof": pa.array([p + over for p in proofs], pa.list_(pa.string())),
                         "folded_root": pa.array(folded, pa.string())})

    return (leaves.withColumn("block", F.shiftright("index", BLOCK_LEVELS)).groupBy("tree", "block")
            .cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(expand, "id long, leaf string, subroot string, proof array<string>, folded_root string")
            .select("id", "leaf", "subroot", F.lit(root).alias("root"), "proof", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))
