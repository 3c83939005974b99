"""The Merkle manifest against trees built node by node in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from epispark.llm import merkle


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(leaves):
    """Root of some digests, and for each leaf all siblings on the way up."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i // 8 * 8
            proofs[leaf] += nodes[first:i] + nodes[i + 1:first + 8]
            at[leaf] = i // 8
        nodes = [joined(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels, sizes", [(1, (9, 700, 1, 3)), (1, (64, 65, 513, 8)), (2, (129,)), (4, (1,)), (4, (9, 70))])
def test_manifest_equals_trees_built_node_by_node(spark, levels, sizes):
    # Null and repeated ids and repeated rows included; "root" clashes with a result.
    rows = [(random.Random(i).randrange(10 ** 6) if i % 50 else None, (None, "a", "é", "b")[t], f"x{i}", "old")
            for t, n in enumerate(sizes) for i in range(n)]
    rows += rows[:2]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string")
    leaves = table.withColumn("leaf", merkle.digest_of("doc_id", "lang", "text"))
    made = merkle.merkle_manifest(leaves, levels=levels)
    assert made.columns == ["doc_id", "lang", "text", "leaf", "subroot", "root", "steps"]
    found = made.select("leaf", "subroot", "root", merkle.proof_text("steps"), merkle.folded_root("leaf", "steps")).collect()

    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees: dict = {}
    for r in rows:
        trees.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, joined(map(text, r[:3]))))
    names = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    made = {name: tree([x[2] for x in sorted(trees[name])]) for name in names}
    root, above = tree([made[name][0] for name in names])
    expected = [(leaf[2], made[name][0], root, "".join(proof + above[i]), root)
                for i, name in enumerate(names) for leaf, proof in zip(sorted(trees[name]), made[name][1])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_changed_rows_and_empty_tables(spark):
    leaves = spark.range(600).selectExpr("id doc_id", "'a' lang").withColumn("leaf", merkle.digest_of("doc_id"))
    made = merkle.merkle_manifest(leaves, levels=1)
    assert made.where(merkle.folded_root(merkle.digest_of("lang"), "steps") == made["root"]).isEmpty()
    assert merkle.merkle_manifest(leaves.limit(0)).isEmpty()
