"""A manifest that proves, document by document, whether a dataset is unchanged.

Each document is a leaf of a hash tree. The leaves of a source, in order of
``doc_id``, are hashed in runs of 16, the results again, and so on until one
digest stands for the source; the sources' digests give the root likewise. The
root and the digests beside a document's way up are enough to check that document.

A parent node keeps a copy of its hash's inner state before each child. When a
child has changed, the state before it is taken up again with the new child and
the siblings to its right; nothing to its left is hashed a second time.

Trees are built in blocks of 4096 nodes, three levels at once, so a task holds
one block, however many documents a source has. One pass goes up and hashes; a
second one comes down and gives each block the way from its top to the root.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.storage import stored

RUN = 16
LEVELS = 3
BLOCK = RUN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_ABOVE = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("path", _STEPS), ("subroot", pa.string()), ("root", pa.string())])
_NODE = "tree string, position long, held long, digest string"
_PATH = "path array<struct<left: string, right: string>>"


class Parent:
    """A node over up to 16 children that can be hashed again with one of them replaced."""

    def __init__(self, children: list[str]):
        self.children = children
        self.before = []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def replaced(self, slot: int, child: str) -> str:
        """The digest with another child in the given place."""
        return resumed(self.before[slot], child, "".join(self.children[slot + 1:]))

    def beside(self, slot: int) -> dict[str, str]:
        """The siblings to the left and to the right of a place."""
        return {"left": "".join(self.children[:slot]), "right": "".join(self.children[slot + 1:])}


def resumed(before, child: str, right: str) -> str:
    """A parent's digest from its hash's state before a child, that child and the siblings after it."""
    state = before.copy()
    state.update((child + right).encode())
    return state.hexdigest()


def fold(digest: str, path: list[dict[str, str]]) -> str:
    """The root that a leaf's digest leads to; equal to the manifest's root if the document is unchanged."""
    return reduce(lambda child, step: sha256((step["left"] + child + step["right"]).encode()).hexdigest(), path, digest)


def parents(digests: list[str], held: int) -> list[list[Parent]]:
    """The levels over a block's nodes: up to a single node if the tree ``held`` no more than these, else three."""
    levels = []
    while len(digests) > 1 if held <= BLOCK else len(levels) < LEVELS:
        levels.append([Parent(digests[i:i + RUN]) for i in range(0, len(digests), RUN)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def leaf_digest(text: Column) -> Column:
    """The digest of a document's fields with the given text; NULL and an empty text differ."""
    parts = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(part), F.lit(":"), part), F.lit("-")) for part in parts]), 256)


def _in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree`` and the number of nodes ``held`` by it, stored.

    Nodes are sorted over all tasks at once, so a tree may span many of them;
    then only each tree's number of nodes in each task is added up.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "ordered-nodes").withColumn(
        "task", F.shiftright("number", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = numbered.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("held"))
    return numbered.join(parts, ["tree", "task"]).withColumn("position", F.col("number") + F.col("shift")).drop("task", "shift", "number")


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK).cast("long")).groupBy("tree", "block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each block of ``nodes`` (tree, position, held, digest), with the same columns."""
    def run(block: pa.Table) -> pa.Table:
        held = block["held"][0].as_py()
        digests = block.sort_by("position")["digest"].to_pylist()
        levels = parents(digests, held)
        return pa.table({"tree": block["tree"].slice(0, 1), "position": block["block"].slice(0, 1),
                         "held": pa.array([-(-held // BLOCK)], pa.int64()), "digest": [levels[-1][0].digest if levels else digests[0]]})

    return _blocks(nodes.select("tree", "position", "held", "digest")).applyInArrow(run, _NODE)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, up to one node for each tree."""
    tiers = [nodes]
    while not tiers[-1].where("held > 1").isEmpty():
        tiers.append(stored(_tops(tiers[-1]), "tree-tops"))
    return tiers


def _below(nodes: DataFrame, above: DataFrame, row: Callable, kind: pa.Schema, schema: str) -> DataFrame:
    """``row(node, its parents and slots in its block, the block's row of above)`` for each node."""
    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        nodes = block.sort_by("position").to_pylist()
        if not nodes:
            return kind.empty_table()
        top = top.to_pylist()[0]
        top["before"] = [sha256(step["left"].encode()) for step in top["path"]]
        levels = parents([node["digest"] for node in nodes], nodes[0]["held"])
        ways = ([(level[at // RUN ** (up + 1)], at // RUN ** up % RUN) for up, level in enumerate(levels)] for at in range(len(nodes)))
        return pa.Table.from_pylist([row(node, way, top) for node, way in zip(nodes, ways)], kind)

    return _blocks(nodes).cogroup(above.groupBy("tree", "block")).applyInArrow(run, schema)


def _path(way: list[tuple[Parent, int]], top: dict) -> list[dict[str, str]]:
    return [parent.beside(slot) for parent, slot in way] + top["path"]


def _hand_down(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """From the ways above each tree's top, those above each block of the lowest tier."""
    def row(node: dict, way: list, top: dict) -> dict:
        return {"tree": node["tree"], "block": node["position"], "path": _path(way, top), "subroot": top["subroot"], "root": top["root"]}

    for tier in reversed(tiers[1:]):
        above = stored(_below(tier, above, row, _ABOVE, f"tree string, block long, {_PATH}, subroot string, root string"), "tree-paths")
    return above


def _checked(node: dict, way: list[tuple[Parent, int]], top: dict) -> dict:
    """What the manifest says of one leaf, and where its digest as found now leads to."""
    path = _path(way, top)
    folded = node["found"]
    for parent, slot in way:
        folded = parent.replaced(slot, folded)
    for before, step in zip(top["before"], top["path"]):
        folded = resumed(before, folded, step["right"])
    return {"doc_id": node["doc_id"], "leaf": node["digest"], "subroot": top["subroot"], "root": top["root"],
            "proof_sha256": sha256("".join(step["left"] + step["right"] for step in path).encode()).hexdigest(),
            "folded_root": folded, "verified": folded == top["root"], "path": path}


def manifest(docs: DataFrame, found: Column | None = None, with_paths: bool = False) -> DataFrame:
    """The manifest of ``docs`` (doc_id, source, lang, n_chars, text), one row for each document.

    Returns ``doc_id``, its digest ``leaf``, the digest of its source ``subroot``
    and of all documents ``root``, and ``proof_sha256``, a digest of all siblings
    on its way up; ``with_paths`` adds the siblings as ``path``, for ``fold``.
    ``found`` gives the text of each document as it is now: ``folded_root`` is the
    root with this text in the document's place, and ``verified`` whether nothing
    has changed.

    Any column may be NULL; documents without a source form one of their own, and
    those without an id come first in it. Rows that share an id are ordered by
    their digests, and equal rows are leaves like any other. An empty table has an
    empty manifest. Other columns are ignored.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaf = leaf_digest(F.col("text"))
    leaves = stored(docs.select(source.alias("tree"), "doc_id", leaf.alias("digest"), (
        leaf if found is None else leaf_digest(found)).alias("found")), "leaves")
    by_source = _tiers(_in_order(leaves, "doc_id", "digest"))
    subroots = by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("digest"))
    over_sources = _tiers(_in_order(subroots, "source"))

    top = over_sources[-1].select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("block"), F.expr(f"cast(array() as {_PATH[5:]})").alias("path"),
                                  F.lit("").alias("subroot"), F.col("digest").alias("root"))
    at_source = lambda node, way, top: {"tree": node["source"], "block": 0, "path": _path(way, top), "subroot": node["digest"], "root": top["root"]}
    above = stored(_below(over_sources[0], _hand_down(over_sources, top), at_source, _ABOVE,
                          f"tree string, block long, {_PATH}, subroot string, root string"), "source-paths")

    columns = {"doc_id": pa.int64(), "leaf": pa.string(), "subroot": pa.string(), "root": pa.string(), "proof_sha256": pa.string(),
               "folded_root": pa.string(), "verified": pa.bool_(), "path": _STEPS}
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if with_paths:
        schema += ", " + _PATH
    else:
        del columns["path"]
    return _below(by_source[0], _hand_down(by_source, above), _checked, pa.schema(list(columns.items())), schema)
