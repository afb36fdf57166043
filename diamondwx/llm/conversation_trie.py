"""The tree of conversation beginnings, with what a cache of shared beginnings would save.

Each distinct sequence of first turns is a node. A node is known by a hash of its whole sequence,
so finding the nodes is one grouping, however deep they lie.

Sums over subtrees are rolled up by bands of depths. Within a band, every node adds its values to
its ancestors there, at most a band's height of them. The nodes at the tops of bands form a
shallower tree of the same kind, and once it is done, each top adds its total to its ancestors in
the band above. Height and number of steps are bounded so, for chains of thousands of turns, too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondwx.llm.numbering import numbered
from diamondwx.llm.stored import stored

#: Depths in a band, and turns of a conversation whose hashes are combined together.
HEIGHT = 32
PART = HEIGHT**2
#: Conversations whose ids are joined to one text before they are hashed.
IDS = 256


def _node(depth: Column, first: Column, second: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), first.alias("first"), second.alias("second"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each conversation's beginnings of one turn and more: conv_id, turns, node, parent and size.

    A beginning's hash combines its turns' hashes, each made with its place: 128 bits, so that
    different beginnings practically never share one.
    """
    placed = numbered(turns, "conv_id", ["turn", "one", "two"], "turns")
    part = F.floor(F.col("place") / PART)
    placed = placed.withColumns(
        {"part": part, "one": F.xxhash64("one", "place"), "two": F.xxhash64("two", "place")}
    )
    inside = Window.partitionBy("conv_id", "part").orderBy("place")
    hashed = stored(placed.withColumns({f"to_{x}": F.bit_xor(x).over(inside) for x in ("one", "two")}), "turn-hashes")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        hashed.where((F.col("place") % PART == PART - 1))
        .select("conv_id", (F.col("part") + 1).alias("part"), F.col("to_one").alias("p1"), F.col("to_two").alias("p2"))
    )
    before = before.withColumns({x: F.col(x).bitwiseXOR(F.coalesce(F.bit_xor(x).over(earlier), F.lit(0))) for x in ("p1", "p2")})
    first = F.col("to_one").bitwiseXOR(F.coalesce("p1", F.lit(0)))
    second = F.col("to_two").bitwiseXOR(F.coalesce("p2", F.lit(0)))
    return hashed.join(before, ["conv_id", "part"], "left").select(
        "conv_id",
        F.col("members").alias("turns"),
        _node(F.col("place") + 1, first, second).alias("node"),
        _node(F.col("place"), first.bitwiseXOR(F.col("one")), second.bitwiseXOR(F.col("two"))).alias("parent"),
        "size",
    )


def _ancestors(beginnings: DataFrame, nodes: DataFrame, span: int) -> DataFrame:
    """Nodes at every ``span``-th depth with their ancestors at such depths in one band.

    The top of a band also closes the one above, with all of its ancestors there.
    """
    depth = F.col("node.depth")
    band = F.floor(depth / (span * HEIGHT))
    closes = (depth > 0) & (depth % (span * HEIGHT) == 0)
    bands = F.explode(F.when(closes, F.array(band - 1, band)).otherwise(F.array(band)))
    above = Window.partitionBy("conv_id", "band").orderBy("node.depth").rowsBetween(Window.unboundedPreceding, -1)
    return (
        beginnings.where(depth % span == 0)
        .join(nodes.select("conv_id", "node", F.lit(True).alias("named")), ["conv_id", "node"], "left")
        .select("conv_id", "node", "named", bands.alias("band"))
        .withColumn("above", F.collect_list("node").over(above))
        .where("named and size(above) > 0")
        .select("node", (F.col("band") < band).alias("closing"), "above")
    )


def _added(values: DataFrame, more: DataFrame, links: DataFrame) -> DataFrame:
    """Values, to which each row of ``more`` adds its own at all nodes above it."""
    sums = [column for column in values.columns if column != "node"]
    passed = more.join(links, "node").select(F.explode("above").alias("node"), *sums)
    return values.unionByName(passed).groupBy("node").agg(*(F.sum(column).alias(column) for column in sums))


def subtree_sums(values: DataFrame, beginnings: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sums of all other columns of ``values`` over each node's subtree."""
    deepest = nodes.agg(F.max("node.depth")).first()[0] or 0
    levels, span = [], 1
    while True:
        links = stored(_ancestors(beginnings, nodes, span), "ancestors")
        values = stored(_added(values, values, links.where("not closing")), "band-sums")
        levels.append((values, links))
        span *= HEIGHT
        if span > deepest:
            break
        values = values.where(F.col("node.depth") % span == 0)
    totals = levels.pop()[0]
    while levels:
        values, links = levels.pop()
        totals = stored(_added(values, totals, links.where("closing")), "subtree-sums")
    return totals


def _end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's conv_ids, ascending and joined by commas.

    Ids are joined in parts of bounded size, and a node's parts pass through its hash one by one.
    """
    parts = (
        numbered(ends, "node", ["conv_id"], "ends")
        .groupBy("node", F.floor(F.col("place") / IDS).alias("part"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append({"node": node, "ends_sha256": state.hexdigest()})
                node, state = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    key = pa.struct([(name, pa.int64()) for name in ("depth", "first", "second")])
    schema = pa.schema({"node": key, "ends_sha256": pa.string()})
    in_order = parts.repartition("node").sortWithinPartitions("node", "part")
    return in_order.mapInArrow(digest, "node struct<depth: long, first: long, second: long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one all share.

    turns has conv_id (long), turn, role and text; a conversation's turns follow by turn, nulls
    first, and turns of one number by a hash. Null roles and texts are empty. ``conversations``
    may list further conv_ids, which have no turns. Other columns are ignored, rows without a
    conv_id are left out, and without conversations there is no node.

    Returns

    * conv_id and depth: the node is the first depth turns of that conversation, the smallest
      of its members; parent_conv_id: the same of the node above, null at the root;
    * n_convs and n_children: conversations that begin so, and nodes right below;
    * n_leaves: nodes without children in its subtree, itself included;
    * saved_tokens: characters of last turns that its subtree's nodes share, once a node;
    * ends_sha256: a digest of the conversations that end here.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashes = [F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two")]
    narrow = turns.where("conv_id is not null").select("conv_id", "turn", *hashes, F.length(text).cast("long").alias("size"))
    taken = stored(_beginnings(narrow), "beginnings")
    known = taken.where("node.depth = 1").select("conv_id", "turns")
    if conversations is not None:
        others = conversations.select("conv_id", F.lit(0).cast("long").alias("turns")).where("conv_id is not null")
        known = known.unionByName(others).groupBy("conv_id").agg(F.max("turns").alias("turns"))
    zero = F.lit(0).cast("long")
    root = _node(zero, zero, zero)
    no_parent = F.lit(None).cast(taken.schema["parent"].dataType)
    roots = known.select("conv_id", "turns", root.alias("node"), no_parent.alias("parent"), zero.alias("size"))
    beginnings = stored(taken.unionByName(roots), "all-beginnings")

    ends_here = F.col("turns") == F.col("node.depth")
    nodes = stored(
        beginnings.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("parent").alias("parent"),
            F.max("size").alias("size"),
            F.count_if(ends_here).alias("n_ends"),
        ),
        "nodes",
    )
    values = nodes.select(
        "node",
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(subtree_sums(values, beginnings, nodes), "node")
        .join(children, "node", "left")
        .join(_end_digests(beginnings.where(ends_here).select("node", "conv_id")), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "node.depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
