"""Merkle manifest of a dataset: one root digest for all documents, and a proof for each of them.

The documents of a source are the leaves of a tree in which every three neighbours have a parent; the tops of
these trees are in turn the leaves of one tree over all sources. Trees are cut into aligned blocks of seven levels.
Each block is built in one task, and its top is a node of the blocks above, so a source of any size is spread over
the cluster.

Nodes are never changed. A document that arrives with other contents makes a new version of the tree, which copies the
ancestors of its leaf and shares every other node; above its block the version goes on from the digests beside its path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from moodflow.llm.tables import stored

FANOUT = 3
#: Levels of a block, which so has at most 2,187 leaves.
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree string, index long, total long, hash string"
PATHS = "tree string, index long, subroot string, path array<struct<left:string,right:string>>"
PROOFS = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


class Node(NamedTuple):
    hash: str
    children: tuple[Node, ...] = ()


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _parent(children: tuple[Node, ...]) -> Node:
    return Node(digest(*[c.hash for c in children]), children)


def height(leaves: int) -> int:
    """Levels above so many leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def build(leaves: list[str], levels: int) -> Node:
    nodes = [Node(x) for x in leaves]
    for _ in range(levels):
        nodes = [_parent(tuple(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return nodes[0]


def replaced(node: Node, levels: int, index: int, leaf: str) -> Node:
    """A version of the tree with another leaf at ``index``; all nodes but the leaf's ancestors are shared."""
    if not levels:
        return Node(leaf)
    at, index = divmod(index, FANOUT ** (levels - 1))
    return _parent((*node.children[:at], replaced(node.children[at], levels - 1, index, leaf), *node.children[at + 1 :]))


def siblings(node: Node, levels: int, index: int) -> list[tuple[str, str]]:
    """Digests left and right of the path from the leaf at ``index`` to the top, joined, lowest level first."""
    out = []
    for level in range(levels - 1, -1, -1):
        at, index = divmod(index, FANOUT**level)
        out.append(("".join([c.hash for c in node.children[:at]]), "".join([c.hash for c in node.children[at + 1 :]])))
        node = node.children[at]
    return out[::-1]


def _in_blocks(nodes: DataFrame, most: int) -> DataFrame:
    """The nodes of a block in one task, next to each other and in order."""
    block = F.floor(F.col("index") / FANOUT**most).cast("long")
    nodes = nodes.withColumn("block", F.coalesce("above", block) if "above" in nodes.columns else block)
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "index")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[dict]]]:
    rows = (row for b in batches for at in range(0, b.num_rows, 1000) for row in b.slice(at, 1000).to_pylist())
    for (tree, block), members in groupby(rows, key=lambda r: (r["tree"], r["block"])):
        yield tree, block, list(members)


def _tops(nodes: DataFrame, most: int) -> DataFrame:
    """The top of every block, as a node of the blocks above."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, block, rows in _blocks(batches):
            total = rows[0]["total"]
            top = build([r["hash"] for r in rows], min(most, height(total)))
            yield pa.RecordBatch.from_pylist([{"tree": tree, "index": block, "total": -(-total // FANOUT**most), "hash": top.hash}])

    return _in_blocks(nodes.select("tree", "index", "total", "hash"), most).mapInArrow(run, NODE)


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes that are leaves, then the tops of their blocks, and so on up to one node a tree."""
    layers = [nodes]
    while len(layers) == 1 or (layers[-1].agg(F.max("total")).first()[0] or 0) > 1:
        layers.append(stored(_tops(layers[-1], most), "merkle"))
    return layers


def _down(nodes: DataFrame, above: DataFrame, most: int, emit: Callable[[dict, Node, int, int, dict], dict], schema: str) -> DataFrame:
    """Bring what is known of each block's top to the nodes of the block, and return a row for each of them.

    ``above`` has a row per top: tree, index, subroot and its path to the root.
    """
    arrow = to_arrow_schema(nodes.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, (top, *rows) in _blocks(batches):
            levels = min(most, height(rows[0]["total"]))
            tree = build([r["hash"] for r in rows], levels)
            yield pa.RecordBatch.from_pylist([emit(r, tree, levels, r["index"] - block * FANOUT**most, top) for r in rows], schema=arrow)

    tops = above.select("tree", F.lit(-1).cast("long").alias("index"), F.col("index").alias("above"), "subroot", "path")
    return _in_blocks(nodes.unionByName(tops, allowMissingColumns=True), most).mapInArrow(run, schema)


def _path(row: dict, tree: Node, levels: int, index: int, top: dict) -> dict:
    inside = [{"left": a, "right": b} for a, b in siblings(tree, levels, index)]
    return {"tree": row["tree"], "index": row["index"], "subroot": top["subroot"], "path": inside + top["path"]}


def _proof(root: str) -> Callable[[dict, Node, int, int, dict], dict]:
    def emit(row: dict, tree: Node, levels: int, index: int, top: dict) -> dict:
        beside = [x for pair in siblings(tree, levels, index) for x in pair] + [x for step in top["path"] for x in (step["left"], step["right"])]
        version = tree if row["received"] == row["hash"] else replaced(tree, levels, index, row["received"])
        folded = version.hash
        for step in top["path"]:
            folded = digest(step["left"], folded, step["right"])
        return {"doc_id": row["doc_id"], "leaf": row["hash"], "subroot": top["subroot"], "root": root,
                "proof_sha256": digest(*beside), "folded_root": folded, "verified": folded == root}

    return emit


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """With ``index``, the place in its tree, and ``total``, the tree's leaves; no tree is sorted in one task."""
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "merkle")
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("total"), (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(parts, ["tree", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def leaf(text: Column) -> Column:
    """Digest of a document that holds ``text``: every field with its length in bytes, or ``-`` for null."""
    fields = [text if f == "text" else F.col(f).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields]), 256)


def manifest(docs: DataFrame, received: str = "text", levels: int = LEVELS) -> DataFrame:
    """Digests of every document, and whether its contents as received lead to the dataset's root.

    ``docs`` has the columns of ``FIELDS``; ``received`` names the column with the text to verify, and
    ``levels`` sets the size of the blocks that one task builds. Returns doc_id, leaf,
    subroot (of its source), root, proof_sha256 (of the digests beside the path from leaf to root), folded_root
    (of the text received) and verified. Rows without a source form a source of their own, ahead of the others. Rows that share
    an id stand in the order of their digests. Nulls and empty texts have digests of their own. No rows give no rows.
    """
    id_type = docs.schema["doc_id"].dataType
    read = stored(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf(F.col("text")).alias("hash"),
        F.when(~F.col("text").eqNullSafe(F.col(f"`{received}`")), leaf(F.col(f"`{received}`"))).alias("received")), "merkle")
    leaves = stored(_ranked(read, "doc_id", "hash").select(
        "tree", "index", "total", "hash", F.coalesce("received", "hash").alias("received"), F.col("doc_id").cast("string")), "merkle")
    layers = _climb(leaves, levels)
    sources = _ranked(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash"), "source")
    upper = _climb(stored(sources, "merkle"), levels)
    root = upper[-1].first()
    above = upper[-1].selectExpr("tree", "index", "string(null) AS subroot", "cast(array() AS array<struct<left:string,right:string>>) AS path")
    for nodes in reversed(upper[:-1]):
        above = _down(nodes, above, levels, _path, PATHS)
    above = upper[0].select(F.col("source").alias("tree"), "index", F.col("hash").alias("subroot")).join(above.select("index", "path"), "index").withColumn(
        "index", F.lit(0).cast("long"))
    for nodes in reversed(layers[1:-1]):
        above = _down(nodes, above, levels, _path, PATHS)
    return _down(leaves, above, levels, _proof(root and root["hash"]), PROOFS).withColumn("doc_id", F.col("doc_id").cast(id_type))
