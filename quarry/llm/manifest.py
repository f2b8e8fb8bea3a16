"""A Merkle manifest of a table: one hash that stands for all of its rows.

Rows are leaves.  In each group, every three neighbouring nodes become one node
of the level above until a single one is left; these subroots form one more tree
of the same kind.  A parent keeps a copy of its hash state before each child
slot.  To see what a changed child does to the root, the matching state is
resumed with the changed hash and the siblings to its right; what lies to its
left is never hashed again.

Trees of any size are built in blocks of complete subtrees.  A task holds one
block at a time; the tops of the blocks are the nodes of the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.paging import global_rank
from quarry.session import materialize

ARITY = 3
BLOCK_LEVELS = 6
BLOCK = ARITY**BLOCK_LEVELS


class Slot:
    """The place of one child in its parent: the siblings on both sides and the
    hash state that has taken in those on the left."""

    __slots__ = ("left", "right", "state")

    def __init__(self, left: bytes, right: bytes, state=None):
        self.left, self.right, self.state = left, right, state or hashlib.sha256(left)

    def resume(self, child: bytes) -> bytes:
        """The parent's hash with `child` in this slot."""
        state = self.state.copy()
        state.update(child + self.right)
        return state.hexdigest().encode()


def parent(children: Sequence[bytes]) -> tuple[bytes, list[Slot]]:
    """The hash over `children`, and the slot of each."""
    slots, state = [], hashlib.sha256()
    for k, child in enumerate(children):
        slots.append(Slot(b"".join(children[:k]), b"".join(children[k + 1:]), state.copy()))
        state.update(child)
    return state.hexdigest().encode(), slots


def levels_over(nodes: int) -> int:
    """Levels until `nodes` nodes have become one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def subtree(nodes: list[bytes], total: int) -> tuple[bytes, list[list[Slot]]]:
    """The top over a block of a tree with `total` nodes, and the slots on the
    way from each node to it."""
    ways: list[list[Slot]] = [[] for _ in nodes]
    width = 1
    for _ in range(min(BLOCK_LEVELS, levels_over(total))):
        tops = []
        for k in range(0, len(nodes), ARITY):
            top, slots = parent(nodes[k:k + ARITY])
            tops.append(top)
            for n, slot in enumerate(slots, k):
                for way in ways[n * width:(n + 1) * width]:
                    way.append(slot)
        nodes, width = tops, width * ARITY
    return nodes[0], ways


def typed_value(column: str | Column) -> Column:
    """A value as text that keeps null, empty and neighbouring values apart:
    ``-`` for null, else its number of UTF-8 bytes, a colon and the value."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(columns: Sequence[str | Column]) -> Column:
    """The hash of a row over the values of `columns`, in their order."""
    return F.sha2(F.concat(*map(typed_value, columns)), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, key, hash, ...) with their `place` in the tree by key,
    from 0, and the `total` of the tree."""
    ranked = global_rank(nodes, ["tree", "key", "hash"], "place")
    trees = ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("total"))
    return ranked.join(trees, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _hashes(block: pa.Table, column: str = "hash") -> list[bytes]:
    return [h.encode() for h in block[column].to_pylist()]


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """`nodes`, the tops of their blocks, the tops over those, and so on until
    each tree has a single one."""

    def top(block: pa.Table) -> pa.Table:
        total = block["total"][0].as_py()
        top, _ = subtree(_hashes(block.sort_by("place")), total)
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "total": [-(-total // BLOCK)],
                         "hash": [top.decode()]})

    rounds, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while len(rounds) == 1 or most > 1:
        blocks = _in_blocks(rounds[-1]).select("tree", "block", "place", "total", "hash").groupBy("tree", "block")
        rounds.append(materialize(blocks.applyInArrow(top, "tree string, place long, total long, hash string"), "tops"))
        most = -(-most // BLOCK)
    return rounds


def _descend(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """`nodes` with their way to the root: `tops` (tree, place, proof, subroot,
    root) holds that of each block's top.  A node with a `received` hash also
    gets the root that would come of it, `folded_root`."""
    kept = [c for c in nodes.columns if c not in ("total", "received")]

    def follow(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        above = top["proof"][0].as_py()
        shared = [Slot(left.encode(), right.encode()) for left, right in zip(above[::2], above[1::2])]
        _, ways = subtree(_hashes(block), block["total"][0].as_py())
        out = block.select(kept)
        proofs = [[side.decode() for slot in way for side in (slot.left, slot.right)] + above for way in ways]
        out = out.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([top[name][0].as_py()] * len(block), pa.string()))
        if "received" in block.column_names:
            folded = []
            for way, node in zip(ways, _hashes(block, "received")):
                for slot in way + shared:
                    node = slot.resume(node)
                folded.append(node.decode())
            out = out.append_column("folded_root", pa.array(folded, pa.string()))
        return out

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.select(kept).schema]
    fields += ["proof array<string>", "subroot string", "root string"]
    fields += ["folded_root string"] * ("received" in nodes.columns)
    return (_in_blocks(nodes).groupBy("tree", "block")
            .cogroup(tops.withColumnRenamed("place", "block").groupBy("tree", "block"))
            .applyInArrow(follow, ", ".join(fields)))


def manifest(rows: DataFrame, columns: Sequence[str | Column], group: str, key: str,
             received: Sequence[str | Column] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof[, folded_root, verified]) of every row.

    `columns` are hashed to a leaf.  The leaves of a `group` ascend by `key`
    (nulls first; rows with equal keys by their hash), the groups by name (null
    first).  `proof` lists, for each level up to the root, the hashes to the left
    and to the right of the row's node.  `received` gives the same columns as they
    arrived elsewhere: `folded_root` is the root that follows from them and the
    proof, and `verified` tells whether it is the root.  Repeated rows are leaves
    each.  An empty table has no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), row_hash(columns).alias("hash"),
                         *([] if received is None else [row_hash(received).alias("received")]))
    trees = _climb(_placed(leaves))
    groups = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash")
    forest = _climb(_placed(groups))

    ways = forest[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"),
                             F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))
    for nodes in forest[-2::-1]:
        ways = _descend(nodes, ways)
    ways = ways.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                       F.col("hash").alias("subroot"), "root")
    for nodes in trees[-2::-1]:
        ways = _descend(nodes, ways)
    out = ways.select(F.col("key").alias(key), F.col("hash").alias("leaf"), "subroot", "root", "proof",
                      *([] if received is None else ["folded_root"]))
    return out if received is None else out.withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_hash(proof: str | Column) -> Column:
    """One hash over all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(proof, ""), 256)
