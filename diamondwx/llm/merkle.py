"""Merkle manifest of a dataset: a tree of digests for each source, and one over all sources.

A parent's digest is that of its children's digests in a row. While a parent is hashed, the state
before each child's slot is kept as a copy. What the parent would be with another child is then
found from that state, the replacement and the siblings to its right; nothing to its left is
hashed again.

Trees are built in bands of several levels. A task holds one small subtree of a band, so neither
a large source nor a large number of sources meets in one task.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondwx.llm.numbering import numbered
from diamondwx.llm.stored import stored

#: Children of a node, levels built together, and leaves of a subtree of so many levels.
CHILDREN, LEVELS = 3, 6
SUBTREE = CHILDREN**LEVELS

STEPS = "array<struct<left: string, right: string>>"


@dataclass
class Step:
    """A place below a parent: its siblings' digests, and the parent's hash state before it."""

    left: bytes
    right: bytes
    state: object

    def resume(self, digest: bytes) -> bytes:
        """The parent's digest with this one in the place."""
        state = self.state.copy()
        state.update(digest)
        state.update(self.right)
        return state.hexdigest().encode()


def step(left: str, right: str) -> Step:
    return Step(left.encode(), right.encode(), hashlib.sha256(left.encode()))


def subtree(leaves: list[bytes], levels: int) -> tuple[bytes, list[list[Step]]]:
    """The digest above so many levels, and each node's step on every level."""
    nodes, steps = leaves, []
    for _ in range(levels):
        parents, own = [], []
        for begin in range(0, len(nodes), CHILDREN):
            run = nodes[begin : begin + CHILDREN]
            state = hashlib.sha256()
            for place, digest in enumerate(run):
                own.append(Step(b"".join(run[:place]), b"".join(run[place + 1 :]), state.copy()))
                state.update(digest)
            parents.append(state.hexdigest().encode())
        nodes = parents
        steps.append(own)
    return nodes[0], steps


def levels_of(nodes: int) -> int:
    """Levels of a subtree at the bottom of a tree with so many nodes left."""
    levels = 0
    while nodes > 1 and levels < LEVELS:
        nodes, levels = -(-nodes // CHILDREN), levels + 1
    return levels


def steps_up(steps: list[list[Step]], place: int) -> list[Step]:
    """The steps from one leaf of a subtree to its top."""
    return [own[place // CHILDREN**level] for level, own in enumerate(steps)]


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Rows of nodes with the number of the subtree that they belong to."""
    return nodes.withColumn("above", F.floor(F.col("place") / SUBTREE))


def _in_order(nodes: pa.Table) -> tuple[pa.Table, bytes, list[list[Step]]]:
    nodes = nodes.sort_by("place")
    digests = [digest.encode() for digest in nodes.column("digest").to_pylist()]
    return nodes, *subtree(digests, levels_of(nodes.column("members")[0].as_py()))


def bands(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees at the bottom of every band, then the trees' tops.

    nodes has tree, place (from 0), members (nodes of the tree) and digest; so have the results.
    """

    def top(nodes: pa.Table) -> pa.Table:
        nodes, digest, _ = _in_order(nodes)
        first = nodes.slice(0, 1)
        members = -(-first.column("members")[0].as_py() // SUBTREE)
        rest = [first.column("above"), pa.array([members]), pa.array([digest.decode()])]
        return pa.table([first.column("tree"), *rest], ["tree", "place", "members", "digest"])

    found = [nodes.select("tree", "place", "members", "digest")]
    largest = nodes.agg(F.max("members")).first()[0] or 1
    while largest > 1:
        grown = _subtrees(found[-1]).groupBy("tree", "above").applyInArrow(top, "tree long, place long, members long, digest string")
        found.append(stored(grown, "tree-nodes"))
        largest = -(-largest // SUBTREE)
    return found


def descend(found: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each subtree's steps to the root, given those of the trees' tops.

    tops has tree, place 0, and path: the steps from a tree's top. Returns the same columns for
    the subtrees whose bottom nodes are the first ones of ``found``.
    """

    def extend(nodes: pa.Table, tops: pa.Table) -> pa.Table:
        nodes, _, steps = _in_order(nodes)
        rest = tops.column("path")[0].as_py()
        own = [steps_up(steps, place % SUBTREE) for place in nodes.column("place").to_pylist()]
        paths = [[{"left": s.left.decode(), "right": s.right.decode()} for s in path] + rest for path in own]
        kind = tops.schema.field("path").type
        return pa.table([nodes.column("tree"), nodes.column("place"), pa.array(paths, kind)], ["tree", "place", "path"])

    for nodes in found[-2:0:-1]:
        above = tops.select("tree", F.col("place").alias("above"), "path").groupBy("tree", "above")
        paths = _subtrees(nodes).groupBy("tree", "above").cogroup(above).applyInArrow(extend, f"tree long, place long, path {STEPS}")
        tops = stored(paths, "tree-paths")
    return tops


def manifest(leaves: DataFrame, group_column: str, id_column: str) -> DataFrame:
    """Digests that vouch for every leaf, and those that its replacement leads to.

    leaves has the group and id columns, leaf (a digest as lowercase hex) and replacement (a
    digest, or null for none). Trees of each group take the leaves by ascending id, and one more
    tree takes their tops by ascending group, nulls first. Returns these columns with

    * subroot and root, the tops of the group's tree and of all;
    * proof: the siblings' digests in a row, level by level from the leaf to the root, left to right;
    * folded_root: the root that the replacement, or else the leaf, gives with these siblings.

    Rows with equal ids are leaves of their own, in the order of their digests. Other columns
    are ignored. An empty table gives no rows.
    """
    narrow = leaves.select(F.col(group_column).alias("group"), F.col(id_column).alias("id"), "leaf", "replacement")
    placed = stored(numbered(narrow, "group", ["id", "leaf"], "leaves"), "placed-leaves")
    groups = placed.where("place = 0").select("group", F.lit(0).alias("all"))
    groups = stored(
        numbered(groups, "all", ["group"], "groups").select("group", F.col("place").alias("tree"), F.col("members").alias("trees")),
        "group-trees",
    )
    placed = placed.join(groups, placed["group"].eqNullSafe(groups["group"])).select(placed["*"], "tree", "trees")
    own = bands(placed.withColumn("digest", F.col("leaf")))
    tops = stored(own[-1].select("tree", F.col("digest").alias("subroot")), "subroots")
    over_all = tops.join(groups, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("members"), F.col("subroot").alias("digest")
    )
    upper = bands(stored(over_all, "upper-leaves"))
    root = upper[-1].first()
    start = upper[-1].select("tree", "place", F.array().cast(STEPS).alias("path"))
    paths = descend([upper[0], *upper], start).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    above = descend(own, paths).join(tops, "tree").withColumnRenamed("place", "above")

    def fold(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, _, steps = _in_order(nodes)
        upper = above.to_pylist()[0]
        shared = [step(**siblings) for siblings in upper["path"]]
        proofs, roots = [], []
        replaced = zip(nodes.column("digest").to_pylist(), nodes.column("replacement").to_pylist())
        for place, (leaf, replacement) in enumerate(replaced):
            digest = (replacement or leaf).encode()
            path = steps_up(steps, place) + shared
            for up in path:
                digest = up.resume(digest)
            proofs.append(b"".join(up.left + up.right for up in path).decode())
            roots.append(digest.decode())
        columns = [nodes.column(name) for name in ("group", "id", "digest", "replacement")]
        made = [[upper["subroot"]] * len(roots), proofs, roots]
        return pa.table([*columns, *(pa.array(values, pa.string()) for values in made)], names)

    names = ["group", "id", "leaf", "replacement", "subroot", "proof", "folded_root"]
    kinds = dict(narrow.dtypes)
    schema = ", ".join(f"{name} {kinds.get(name, 'string')}" for name in names)
    found = (
        _subtrees(placed.withColumnRenamed("leaf", "digest").drop("trees"))
        .groupBy("tree", "above")
        .cogroup(above.groupBy("tree", "above"))
        .applyInArrow(fold, schema)
    )
    return found.withColumn("root", F.lit(root["digest"] if root else None).cast("string")).withColumnsRenamed(
        {"group": group_column, "id": id_column}
    )


def field(value: str | Column) -> Column:
    """A value as its length in bytes and its text, which no other value or null shares."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row's values."""
    return F.sha2(F.concat(*(field(column) for column in columns)).cast("binary"), 256)
