"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondwx.llm.stored import stored


#: Links that one task joins to components of its own.
TASK_LINKS = 500_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest linked node of each node, by the links of one task."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for node, label in zip(batch.column("node").to_pylist(), batch.column("label").to_pylist()):
            low, high = sorted((top(node), top(label)))
            above[high] = low
    links = [(node, top(node)) for node in list(above)]
    nodes, labels = zip(*(link for link in links if link[0] != link[1])) if links else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (nodes, labels)], ["node", "label"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
    least = both.groupBy("node").agg(F.min("label").alias("least"))
    return (
        both.join(least, "node")
        .where("label > node")
        .select(F.col("label").alias("node"), F.least("least", "node").alias("label"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("label").alias("least"))
    moved = edges.join(least, "node").where("label > least").select(F.col("label").alias("node"), "least")
    return moved.unionByName(least).distinct().withColumnRenamed("least", "label")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node's component: the smallest node that links reach.

    links has node and label, two nodes of one link, as longs. Returns node and label for all
    nodes but the smallest of each component, which is only a label. Every task joins the links
    that it holds; where there is more than one, stars around the smallest nodes then grow over
    all of them, in a few passes even along chains.
    """
    edges = links.where("node != label").select(
        F.greatest("node", "label").alias("node"), F.least("node", "label").alias("label")
    )
    before = None
    while True:
        edges = stored(edges, "links")
        tasks = edges.count() // TASK_LINKS + 1
        edges = stored(edges.coalesce(tasks).mapInArrow(_joined, "node long, label long"), "components")
        if tasks == 1:
            return edges
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
