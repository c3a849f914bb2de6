"""The dataset manifest against a plain tree built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tierline.llm.merkle_manifest import GrowingTree, folded, verified_manifest, witness

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def plain_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and every node's siblings from the bottom up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [plain_hash("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_leaf(row) -> str:
    return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_manifest(rows) -> list[tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r) for r in groups[s]]) for s in order}
    if not order:
        return []
    root, above = plain_tree([trees[s][0] for s in order])
    return [
        (row[0], plain_leaf(row), trees[s][0], root, plain_hash("".join(proof + up)))
        for s, up in zip(order, above)
        for row, proof in zip(groups[s], trees[s][1])
    ]


@pytest.mark.parametrize("n", [1, 2, 16, 17, 33, 256, 257, 273, 4097])
def test_growing_tree(n):
    nodes = [plain_hash(str(i)) for i in range(n)]
    tree = GrowingTree()
    leaves = [tree.append(d) for d in nodes]
    top = tree.finish()
    root, proofs = plain_tree(nodes)
    assert top.digest == root
    for leaf, proof in list(zip(leaves, proofs))[:: max(1, n // 50)]:
        assert "".join(b + a for b, a in witness(leaf)) == "".join(proof)
        assert folded(leaf.digest, witness(leaf)) == root


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_plain_trees(spark, levels):
    # With blocks of one level, the larger sources take several rounds of block roots.
    rows = [(i * 7 % 1009, "big", "en", i, f"Text É {i}") for i in range(1009)]
    rows += [(i, "one over", "en", 0, "") for i in range(257)]
    rows += [(i, f"source {i % 20}", None, None, "x" * i) for i in range(300)]
    rows += [(1, None, "en", 0, ""), (1, None, "en", 0, None), (None, "", None, None, None)]
    rows += [(5, "Ünicode", "en", 1, "same row")] * 3 + [(6, "long", "en", 1, "Long " * 400_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("tree", "digest", "size", "part")})
    got = verified_manifest(docs, block_levels=levels).collect()
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(plain_manifest(rows), key=str)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_copies_lead_elsewhere(spark):
    rows = [(i, "a", "en", 1, "Some Text") for i in range(40)]
    found = F.when(F.col("doc_id") % 4 == 0, "some text").otherwise(F.col("text"))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("found", found)
    got = {r.doc_id: r for r in verified_manifest(docs, "found").collect()}
    assert {i for i, r in got.items() if not r.verified} == set(range(0, 40, 4))
    _, proofs = plain_tree([plain_leaf(r) for r in rows])
    changed = plain_leaf((4, "a", "en", 1, "some text"))
    run = proofs[4][:4] + [changed] + proofs[4][4:15]
    assert got[4].folded_root == plain_hash(plain_hash("".join(run)) + "".join(proofs[4][15:]))
    assert verified_manifest(docs.limit(0), "found").collect() == []
