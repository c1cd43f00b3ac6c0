"""A manifest of a dataset: one digest that changes with any row, and proofs for single rows.

Each group's rows are the leaves of a hash tree in which every three neighbours have one
parent; the roots of the groups are the leaves of one more tree. A tree is stored as
aligned blocks, subtrees of a fixed height whose roots are the leaves of the next
level's blocks, so a group of any size is spread over many tasks. Within a block, nodes are laid
out by van Emde Boas: the upper half of the levels first, then each subtree below it, both cut
in halves again. A path from a leaf to the root then touches few stretches of
memory or disk, whatever their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.operators.keys import assign_ids, rank_within_groups, stage

ARITY = 3
_BLOCK = "tree string, block bigint, root string, height int, size int, nodes binary"
_PATH = "tree string, block bigint, subroot string, path string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*fields: str | Column) -> Column:
    """Digest of a row's values, each written as its UTF-8 length, a colon and the value, or ``-`` for a null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _tree_size(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` below the root in a van Emde Boas layout of ``levels`` levels."""
    place = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
        else:
            depth, levels = depth - top, levels - top
            subtree, index = np.divmod(index, ARITY**depth)
            place += _tree_size(top) + subtree * _tree_size(levels)
    return place


@lru_cache
def _places(height: int) -> list[list[int]]:
    """For each depth of a tree, its nodes' places from left to right."""
    return [address(d, np.arange(ARITY**d), height + 1).tolist() for d in range(height + 1)]


def _level_sizes(size: int, height: int) -> list[int]:
    """Nodes at each depth, the root's first, of a tree with ``size`` leaves."""
    sizes = [size]
    for _ in range(height):
        sizes.append(-(-sizes[-1] // ARITY))
    return sizes[::-1]


def build_block(leaves: list[str], height: int) -> bytes:
    """The nodes above and with ``leaves``, 32 bytes each, in their places; absent nodes are zeros."""
    nodes = np.zeros((_tree_size(height + 1), 32), np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        nodes[_places(height)[depth][: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        level = [digest("".join(level[i : i + ARITY])) for i in range(0, len(level), ARITY)]
    return nodes.tobytes()


def block_paths(nodes: bytes, size: int, height: int, above: str) -> list[str]:
    """For each leaf of a block its path to the root of the whole tree, given that of the block's root.

    A path has one step for each level: the siblings on the left, ``|``, those on the right, ``/``.
    """
    paths = [above]
    for places, n in zip(_places(height)[1:], _level_sizes(size, height)[1:]):
        level = [nodes[32 * at : 32 * at + 32].hex() for at in places[:n]]
        below = []
        for i in range(n):
            first = i - i % ARITY
            below.append(f"{''.join(level[first:i])}|{''.join(level[i + 1 : first + ARITY])}/{paths[i // ARITY]}")
        paths = below
    return paths


def fold(leaf: str, path: str) -> str:
    """The root that follows from a leaf's digest and its path."""
    for step in path.split("/")[:-1]:
        left, _, right = step.partition("|")
        leaf = digest(left + leaf + right)
    return leaf


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after the other, from rows sorted by ``tree`` and ``block``."""
    held: list[pa.RecordBatch] = []
    key = lambda batch, i: (batch.column("tree")[i].as_py(), batch.column("block")[i].as_py())
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and key(held[0], 0) != key(batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        new = np.zeros(batch.num_rows - 1, bool)
        for name in ("tree", "block"):
            new |= pc.not_equal(batch.column(name)[1:], batch.column(name)[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _builder(full: int):
    """Turns sorted nodes into one row for each block, of ``full`` levels above its leaves."""
    types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.binary()]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks_of(batches):
            tree, block, size, height = rows["tree"][0].as_py(), rows["block"][0].as_py(), rows.num_rows, full
            if not block and size < ARITY**full:  # the tree's only block is as high as its leaves need
                height = next(h for h in range(full + 1) if ARITY**h >= size)
            nodes = build_block(rows["digest"].to_pylist(), height)
            yield _rows([(tree, block, nodes[:32].hex(), height, size, nodes)], ["tree", "block", "root", "height", "size", "nodes"], types)

    return build


def build_trees(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The blocks of every tree in ``leaves`` (``tree``, ``at`` from 0, ``digest``), those with the leaves first."""
    levels = []
    while True:
        rows = leaves.withColumn("block", F.expr(f"at div {ARITY**height}"))
        rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")
        levels.append(stage(rows.select("tree", "block", "digest").mapInArrow(_builder(height), _BLOCK), "hash-blocks"))
        if levels[-1].filter("block > 0").isEmpty():
            return levels
        leaves = levels[-1].select("tree", F.col("block").alias("at"), F.col("root").alias("digest"))


def _leaf_paths(levels: list[DataFrame], top: DataFrame, height: int) -> DataFrame:
    """Paths of the leaves of ``levels``, which are the ``block`` numbers of the level below, from those of the trees' roots."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                paths = block_paths(row["nodes"], row["size"], row["height"], row["path"])
                first = row["block"] * ARITY**height
                below = [(row["tree"], first + i, row["subroot"], path) for i, path in enumerate(paths)]
                yield _rows(below, ["tree", "block", "subroot", "path"], [pa.string(), pa.int64(), pa.string(), pa.string()])

    paths = top
    for blocks in reversed(levels):
        paths = blocks.drop("root").join(paths, ["tree", "block"]).mapInArrow(descend, _PATH)
    return paths


@dataclass
class Manifest:
    height: int  # levels above the leaves of a full block
    root: str | None  # the digest of the whole dataset, null if it is empty
    leaves: DataFrame  # tree, at, digest, and the columns given to number_leaves
    groups: list[DataFrame]  # the blocks of each group's tree, level by level
    top: list[DataFrame]  # the blocks of the tree over the groups' roots
    paths: DataFrame  # of each group's root: tree, subroot, path


def build_manifest(
    documents: DataFrame, leaf: Column, group: str = "source", key: str = "doc_id", carry: dict[str, Column] | None = None, height: int = 7
) -> Manifest:
    """The hash trees over ``documents``: one leaf digest ``leaf`` a row, ordered by ``key`` within each ``group``.

    Groups follow each other by the bytes of their names, the null group first. Rows with equal
    keys are ordered by their digests, so equal rows may change places without effect; null keys come first.
    ``carry`` names more columns to keep with the leaves. A block holds up to 3 ** ``height`` leaves. Everything is written to the shared work folder.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    extra = [c.alias(n) for n, c in (carry or {}).items()]
    rows = documents.select(name, F.col(key).alias("key"), leaf.alias("digest"), *extra)
    numbered = rank_within_groups(rows, "tree", ["key", "digest"], id_col="at")
    leaves = stage(numbered.withColumn("at", F.col("at") - 1), "leaves")
    groups = build_trees(leaves.select("tree", "at", "digest"), height)
    roots = groups[-1].select(F.col("tree").alias("group"), F.col("root").alias("digest"))
    roots = stage(assign_ids(roots, ["group"], id_col="at", start=0), "group-roots")
    top = build_trees(roots.select(F.lit("").alias("tree"), "at", "digest"), height)
    end = top[-1].select("tree", "block", F.lit("").alias("subroot"), F.lit("").alias("path"))
    paths = _leaf_paths(top, end, height).select(F.col("block").alias("at"), "path")
    paths = roots.join(paths, "at").select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path")
    whole = top[-1].select("root").first()
    return Manifest(height, whole and whole.root, leaves, groups, top, paths)


def prove_leaves(manifest: Manifest, received: str = "digest") -> DataFrame:
    """The leaves with their group's ``subroot``, the digest ``proof_sha256`` of their siblings, and ``folded_root``.

    The siblings are those from the leaf to the root of the manifest, as stored. ``folded_root`` is the root that
    follows from them and the digest in the column ``received``: it equals the manifest's if the row is untouched.
    """
    start = manifest.paths.select("tree", F.lit(0).cast("bigint").alias("block"), "subroot", "path")
    paths = _leaf_paths(manifest.groups[1:], start, manifest.height)
    blocks = manifest.groups[0].drop("root").join(paths, ["tree", "block"])
    leaves = manifest.leaves.select("tree", F.expr(f"at div {ARITY**manifest.height}").alias("block"), "at", F.col(received).alias("received"), F.struct("*").alias("leaf"))
    # each block is followed by its leaves, so its nodes are sent once
    rows = leaves.unionByName(blocks, allowMissingColumns=True)
    rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", F.asc_nulls_first("at"))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks_of(batches):
            block = {c: table[c][0].as_py() for c in ("nodes", "size", "height", "path", "subroot")}
            paths = block_paths(block["nodes"], block["size"], block["height"], block["path"])
            folded = [fold(leaf, path) for leaf, path in zip(table["received"][1:].to_pylist(), paths)]
            proofs = [digest(path.replace("|", "").replace("/", "")) for path in paths]
            subroots = [block["subroot"]] * len(paths)
            columns = [table["leaf"][1:].combine_chunks(), pa.array(subroots), pa.array(proofs), pa.array(folded)]
            yield pa.RecordBatch.from_arrays(columns, names=["leaf", "subroot", "proof_sha256", "folded_root"])

    schema = f"leaf {leaves.schema['leaf'].dataType.simpleString()}, subroot string, proof_sha256 string, folded_root string"
    return rows.mapInArrow(prove, schema).select("leaf.*", "subroot", "proof_sha256", "folded_root")
