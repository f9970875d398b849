import hashlib
import random

import pytest
from pyspark.sql import functions as F

from letralake.llm import merkle_manifest
from letralake.llm.merkle_manifest import derive, digest_of, leaf_digest, missing_nodes, prove
from tests.llm.rows import odd_documents


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of these leaves, and every leaf's siblings on the way."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [H(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def by_hand(rows):
    """Digest, subroot, root and siblings of rows ``(branch, id, leaf)``."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    climbed = [climb([leaf for _, _, leaf in members]) for members in groups.values()]
    root, above = climb([subroot for subroot, _ in climbed])
    return sorted(((i, leaf, subroot, root, tuple(path + over)) for members, (subroot, paths), over
                   in zip(groups.values(), climbed, above) for (_, i, leaf), path in zip(members, paths)), key=str)


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    sizes = {"a": 1, "b": 77, "é": 4, "z": 16, "Z": 33, None: 5, **{f"g{i}": 2 for i in range(levels * 2)}}
    rows = [(g, i * 7 % 101, H(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    rows += [("b", None, H("x")), ("b", 3, H("y")), ("b", 3, H("y"))]
    changed = {r[2] for r in rows[::9]}
    claimed = F.when(F.col("leaf").isin(*changed), F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    df = spark.createDataFrame(rows, "branch string, id long, leaf string").repartition(5).withColumn("claimed", claimed)
    found = prove(df).collect()
    assert sorted(((r["id"], r["leaf"], r["subroot"], r["root"], tuple(p for p in r["proof"] if p)) for r in found),
                  key=str) == by_hand(rows)
    for r in found:
        assert r["verified"] == (r["leaf"] not in changed) == (r["folded_root"] == r["root"])


def test_missing_nodes_are_enough_and_needed():
    rng = random.Random(3)
    for _ in range(60):
        size = rng.randint(1, 70)
        leaves = [H(str(i)) for i in range(size)]
        full = {(0, i): leaf for i, leaf in enumerate(leaves)}
        root = derive(full, range(size), size)
        own = rng.sample(range(size), rng.randint(1, size))
        needed = missing_nodes(own, size)
        known = {(0, i): leaves[i] for i in own} | {k: full[k] for k in needed}
        assert derive(known, own, size) == root and known[root] == full[root]
        for left_out in needed:
            with pytest.raises(KeyError):
                derive({(0, i): leaves[i] for i in own} | {k: full[k] for k in needed if k != left_out}, own, size)


def test_leaf_of_a_row(spark):
    df = spark.createDataFrame([(7, "é;", None)], "a long, b string, c string")
    assert df.select(leaf_digest(*[F.col(c) for c in df.columns])).first()[0] == H("1:7", "3:é;", "-")
    assert digest_of("ab") == H("a", "b")


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    leaf = leaf_digest(*[F.col(c) for c in odd.columns])
    rows = odd.select(F.col("lang").alias("branch"), F.col("doc_id").alias("id"), leaf.alias("leaf"), leaf.alias("claimed"))
    found = prove(rows)
    assert found.count() == odd.count() and found.where("verified").count() == odd.count()
    assert prove(rows.limit(0)).count() == 0
