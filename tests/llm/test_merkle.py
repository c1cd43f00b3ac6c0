"""The dataset manifest against a plain recursive hash tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from domus.llm import merkle
from pyspark.sql import functions as F
from tests.llm.odd_documents import SCHEMA, odd_rows

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """(root, siblings of each leaf from the bottom up) by going through whole levels."""
    level, proofs, owners = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for leaf in owners[node]:
                    proofs[leaf] += [level[other] for other in run if other != node]
        owners = [sum((owners[node] for node in run), []) for run in runs]
        level = [H(*[level[node] for node in run]) for run in runs]
    return level[0], proofs


def plain_manifest(rows):
    """(doc_id, leaf) -> (subroot, root, digest of the siblings)."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append((row[0] is not None, row[0] or 0, H(*map(value, row)), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda leaf: leaf[:3])
        trees[name] = plain_tree([leaf[2] for leaf in groups[name]])
    root, tops = plain_tree([trees[name][0] for name in names])
    found = defaultdict(list)
    for name, top in zip(names, tops):
        subroot, proofs = trees[name]
        for leaf, proof in zip(groups[name], proofs):
            found[leaf[3], leaf[2]].append((subroot, root, H(*proof, *top)))
    return found


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, height):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("clash"))
    fields = ["doc_id", "text", "lang", "source", "n_chars"]
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    carry = {"received": merkle.row_digest("doc_id", changed, "lang", "source", "n_chars")}
    manifest = merkle.build_manifest(docs, merkle.row_digest(*fields), carry=carry, height=height)
    want, got = plain_manifest(rows), defaultdict(list)
    for r in merkle.prove_leaves(manifest, "received").collect():
        got[r.key, r.digest].append((r.subroot, manifest.root, r.proof_sha256))
        assert (r.folded_root == manifest.root) == (r.received == r.digest)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_empty_table_has_no_root(spark):
    manifest = merkle.build_manifest(spark.createDataFrame([], SCHEMA), merkle.row_digest("doc_id", "text"))
    assert manifest.root is None and merkle.prove_leaves(manifest).isEmpty()


@pytest.mark.parametrize("levels", range(1, 9))
def test_layout_places_each_node_once_and_subtrees_together(levels):
    places = [merkle.address(d, np.arange(3**d), levels) for d in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range((3**levels - 1) // 2))
    top = levels // 2
    if top:  # the lower subtrees are stretches of equal length
        below = np.concatenate([p.reshape(3**top, -1) for p in places[top:]], axis=1)
        assert all(np.ptp(stretch) == len(stretch) - 1 for stretch in below)
