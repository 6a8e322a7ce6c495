"""A Merkle manifest of a document table: one digest for all of it, and a proof for every document.

Each language has a tree of its documents with eight children a node; the roots
of these trees are the leaves of one more tree, whose root stands for the table.

A tree is stored as aligned subtrees of a fixed height, which Spark builds side
by side; their roots are the leaves of the next tier, until one is left.  Within
a subtree the nodes lie in van Emde Boas order: the tree is split at half its
height, the upper part comes first, then the lower parts, each laid out in the
same way.  A node's place follows from its depth and number alone, and the same
arithmetic serves building and finding siblings.
"""

from __future__ import annotations

import functools
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.functions.ordinals import with_ordinal
from gridkeep.llm.common import read_documents, staged

#: Children of a node are 2 ** FAN in number.
FAN = 3
#: Levels below the root of a stored subtree: 4,096 leaves, about 300 KB.
HEIGHT = 4
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """SHA-256 of the joined parts as lower-case hex text."""
    return sha256("".join(parts).encode()).hexdigest()


def tree_size(height: int) -> int:
    """Nodes of a full tree."""
    return ((1 << FAN * (height + 1)) - 1) // ((1 << FAN) - 1)


def addresses(height: int, depth: int, numbers: np.ndarray) -> np.ndarray:
    """Where the nodes of one depth lie in the van Emde Boas order of a full tree; ``numbers`` count from the left."""
    if height == 0:
        return np.zeros(len(numbers), np.int64)
    upper = (height - 1) // 2  # the height of the upper part; the lower ones have the rest
    if depth <= upper:
        return addresses(upper, depth, numbers)
    lower, below = height - upper - 1, depth - upper - 1
    part, within = numbers >> FAN * below, numbers & ((1 << FAN * below) - 1)
    return tree_size(upper) + part * tree_size(lower) + addresses(lower, below, within)


@functools.lru_cache(maxsize=16)
def _places(height: int) -> list[np.ndarray]:
    """The addresses of all nodes, by level from the leaves (0) up."""
    return [addresses(height, height - level, np.arange(1 << FAN * (height - level))) for level in range(height + 1)]


def height_of(leaves: int) -> int:
    """Levels above that many leaves until one node remains."""
    height = 0
    while leaves > 1 << FAN * height:
        height += 1
    return height


def build_subtree(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes above the given leaves (hex digests) in storage order; places without a node stay empty."""
    nodes, places, count = np.zeros(tree_size(height), "S64"), _places(height), len(leaves)
    nodes[places[0][:count]] = leaves
    for level in range(height):
        children = nodes[places[level][:count]]
        count = -(-count >> FAN)
        parents = [sha256(children[i << FAN : (i + 1) << FAN].tobytes()).hexdigest() for i in range(count)]
        nodes[places[level + 1][:count]] = parents
    return nodes


def siblings(nodes: np.ndarray, height: int, count: int, leaf: int) -> list[str]:
    """What lies left and right of the path from a leaf to the root, in turn, from the lowest level up."""
    out, places = [], _places(height)
    for level in range(height):
        first = leaf >> FAN << FAN
        run = places[level][first : min(first + (1 << FAN), count)]
        at = leaf - first
        out += [nodes[run[:at]].tobytes().decode(), nodes[run[at + 1 :]].tobytes().decode()]
        leaf, count = leaf >> FAN, -(-count >> FAN)
    return out


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = digest(left, leaf, right)
    return leaf


_BLOCK = "tree string, size bigint, block bigint, leaves int, height int, nodes binary, root string"


def _tier(leaves: DataFrame, height: int) -> DataFrame:
    """Stored subtrees over ``leaves`` (tree, size: leaves of the tree, pos, node)."""

    def build(table: pa.Table) -> pa.Table:
        pos = table.column("pos").to_numpy()
        own = np.array(table.column("node").to_pylist(), "S64")[np.argsort(pos)]
        tree, size = table.column("tree")[0], table.column("size")[0]
        high = min(height, height_of(size.as_py()))
        nodes = build_subtree(own, high)
        row = [tree, size, int(pos[0]) >> FAN * height, len(own), high, nodes.tobytes(), nodes[0].decode()]
        columns = ["tree", "size", "block", "leaves", "height", "nodes", "root"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.string()]
        return pa.table([pa.array([getattr(v, "as_py", lambda v=v: v)()], t) for v, t in zip(row, types)], names=columns)

    block = F.shiftright("pos", FAN * height)
    return leaves.select("tree", "size", "pos", "node").groupBy("tree", block.alias("own_block")).applyInArrow(build, _BLOCK)


def build_tiers(leaves: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """The stored subtrees of all trees in ``leaves`` (tree, size, pos, node), from the leaves up."""
    tiers = []
    while True:
        tiers.append(staged(_tier(leaves, height), f"merkle-tier-{len(tiers)}"))
        above = tiers[-1].where(F.col("size") > 1 << FAN * height)
        if above.isEmpty():
            return tiers
        size = F.shiftright(F.col("size") + ((1 << FAN * height) - 1), FAN * height)
        leaves = above.select("tree", size.alias("size"), F.col("block").alias("pos"), F.col("root").alias("node"))


def tree_roots(tiers: list[DataFrame], height: int = HEIGHT) -> DataFrame:
    """One row per tree: tree, root."""
    tops = [tier.where(F.col("size") <= 1 << FAN * height).select("tree", "root") for tier in tiers]
    return functools.reduce(DataFrame.unionByName, tops)


_PATH = "tree string, block bigint, above array<string>"


def _with_path(tier: DataFrame, paths: DataFrame) -> DataFrame:
    return tier.join(paths.select("tree", "block", "above"), ["tree", "block"])


def _paths_of_leaves(blocks: DataFrame, height: int) -> DataFrame:
    """For each leaf of the subtrees its siblings up to the table's root: tree, block (the leaf's number), above."""

    def walk(batches):
        for batch in batches:
            for row in batch.to_pylist():
                nodes, leaves = np.frombuffer(row["nodes"], "S64"), range(row["leaves"])
                paths = [siblings(nodes, row["height"], row["leaves"], i) + row["above"] for i in leaves]
                numbers = [(row["block"] << FAN * height) + i for i in leaves]
                columns = [pa.array([row["tree"]] * len(leaves)), pa.array(numbers), pa.array(paths, pa.list_(pa.string()))]
                yield pa.record_batch(columns, ["tree", "block", "above"])

    return blocks.select("tree", "block", "leaves", "height", "nodes", "above").mapInArrow(walk, _PATH)


def block_paths(tiers: list[DataFrame], tops: DataFrame, height: int = HEIGHT) -> DataFrame:
    """The lowest subtrees with the siblings above each.

    ``tops`` (tree, above) has the siblings above each tree's root.
    """
    first = tops.select("tree", F.lit(0).cast("bigint").alias("block"), "above")
    paths = None
    for tier in reversed(tiers):
        own = first.join(tier.where(F.col("size") <= 1 << FAN * height).select("tree"), "tree", "left_semi")
        paths = own if paths is None else own.unionByName(paths)
        blocks = _with_path(tier, paths)
        if tier is not tiers[0]:
            paths = _paths_of_leaves(blocks, height)
    return blocks


def leaf_digest(text: Column) -> Column:
    """Digest of a document's fields, each '-' if null and else its byte count, a colon and the value."""
    values = [(text if name == "text" else F.col(name)).cast("string") for name in LEAF_FIELDS]
    spelled = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*spelled), 256)


def tampered_text() -> Column:
    """The text as someone altered it: a third of the documents, chosen by id, with A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return F.when(hit, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))


def manifest(docs: DataFrame, altered: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Every document with its place in the manifest, and whether its present text still fits.

    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of all siblings on the way to the root), folded_root
    (the root that follows from the ``altered`` text and these siblings) and verified.  Nulls in any column are part
    of a leaf.  Rows without a ``doc_id`` come first in their language and repeated rows follow each other, each with
    a leaf of its own.  Documents without a language have their own tree, the first.  An empty table gives an empty
    result; columns other than ``LEAF_FIELDS`` are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # sorts as languages do, null first
    present = leaf_digest(F.col("text") if altered is None else altered)
    leaves = docs.select(
        F.col("doc_id").cast("bigint"), tree.alias("tree"), leaf_digest(F.col("text")).alias("node"), present.alias("present")
    )
    leaves = staged(leaves, "merkle-leaves")
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    placed = with_ordinal(leaves, ["doc_id", "node"], "pos", ["tree"]).join(sizes, "tree")
    placed = staged(placed, "merkle-placed")
    tiers = build_tiers(placed, height)

    roots = staged(with_ordinal(tree_roots(tiers, height), ["tree"], "pos"), "merkle-subroots")
    top = roots.select(F.lit("").alias("tree"), F.lit(roots.count()).alias("size"), "pos", F.col("root").alias("node"))
    top_tiers = build_tiers(top, height)
    nothing = F.array().cast("array<string>").alias("above")
    top_blocks = block_paths(top_tiers, tree_roots(top_tiers, height).select("tree", nothing), height)
    paths = _paths_of_leaves(top_blocks, height).select(F.col("block").alias("pos"), "above")
    tops = roots.join(paths, "pos").select("tree", "above")
    blocks = block_paths(tiers, tops, height).join(roots.select("tree", F.col("root").alias("subroot")), "tree")
    whole = tree_roots(top_tiers, height).first()
    root = F.lit(None if whole is None else whole["root"]).cast("string")

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        own = block.to_pylist()[0]
        nodes, above, out = np.frombuffer(own["nodes"], "S64"), own["above"], []
        for row in rows.select(["doc_id", "pos", "node", "present"]).to_pylist():
            at = row["pos"] & ((1 << FAN * height) - 1)
            path = siblings(nodes, own["height"], own["leaves"], at) + above
            out.append((row["doc_id"], row["node"], own["subroot"], digest(*path), fold(row["present"], path)))
        types = [pa.int64()] + [pa.string()] * 4
        columns = [pa.array(values, kind) for values, kind in zip(zip(*out), types)]
        return pa.table(columns, names=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])

    own_block = F.shiftright("pos", FAN * height).alias("own_block")
    proved = (
        placed.groupBy("tree", own_block)
        .cogroup(blocks.groupBy("tree", F.col("block").alias("own_block")))
        .applyInArrow(prove, "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string")
    )
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, tried on texts of which a third were altered."""
    return manifest(read_documents(spark, tables_dir), tampered_text())
