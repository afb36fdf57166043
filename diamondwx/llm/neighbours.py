"""Approximate nearest neighbours: vectors and queries meet in the leaves of projection trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.llm.forest import Forest
from diamondwx.llm.samples import spread_sample
from diamondwx.llm.stored import stored
from diamondwx.llm.vectors import is_finite, matrix, ranked
from diamondwx.sources.tables import read_table

#: A leaf of more vectors is split into parts of about so many, one a task.
LEAF_PART = 10_000


def _nearest(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, squares: np.ndarray, k: int):
    """Places and exact distances of the k nearest, ties to smaller ids; squares are nearly exact."""
    near = np.arange(len(ids))
    if len(ids) > k:
        near = np.flatnonzero(squares <= np.partition(squares, k - 1)[k - 1] + 1e-9 * (1 + query @ query))
    distances = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
    best = np.lexsort((ids[near], distances))[:k]
    return near[best], distances[best]


def _leaf_lists(found: list[list[tuple[int, int]]]) -> pa.ListArray:
    """A list of (tree, leaf) structs for each row."""
    pairs = np.array([pair for own in found for pair in own], np.int32).reshape(-1, 2)
    ends = np.cumsum([0, *map(len, found)])
    values = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["tree", "leaf"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _in_leaves(rows: DataFrame, forest: Forest, width: int, wanted: int | None = None) -> DataFrame:
    """A row for each leaf that holds a vector or, given how many are wanted, that a query searches."""
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            if wanted is None:
                leaves = [tree.leaves(vectors) for tree in shared.value.trees]
                found = [list(enumerate(own)) for own in zip(*leaves)]
            else:
                found = [shared.value.search(vector, wanted) for vector in vectors]
            yield pa.RecordBatch.from_arrays([*batch.columns, _leaf_lists(found)], [*batch.schema.names, "leaves"])

    columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    placed = rows.mapInArrow(place, f"{columns}, leaves array<struct<tree: int, leaf: int>>")
    return placed.select(*rows.columns, F.inline("leaves"))


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_size: int = 10_000,
    trees: int = 4,
    leaf_size: int = 256,
    searched: float = 1.2,
) -> DataFrame:
    """For each row that ``queries`` selects (by its ``id``) its k nearest others by Euclidean distance.

    A forest of projection trees is grown on ``sample_size`` vectors, and every vector is put in
    its leaf of each tree. A query picks leaves, nearest first over all trees, until they held
    ``searched`` times the sample (a vector counts in every tree), and is compared exactly with
    the vectors in these leaves only.

    Returns query_id, rank (from 1), the id column and score (the distance), ties to smaller
    ids. Null, zero and non-finite vectors take no part, nor do those of another length than
    most of the sample. Rows with a query's own id aren't its neighbours, and of rows that repeat
    it the least vector is the query; other equal vectors are neighbours of their own. Other
    columns are ignored, and an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    sample = [row["vector"] for row in spread_sample(rows, sample_size).collect()]
    widths = np.bincount([len(vector) for vector in sample] or [0])
    width = max(1, int(widths.argmax()))
    forest = Forest(np.array([v for v in sample if len(v) == width]).reshape(-1, width), trees, leaf_size)
    rows = rows.where(F.size("vector") == width)

    members = stored(_in_leaves(rows.withColumn("row", F.monotonically_increasing_id()), forest, width), "leaf-members")
    leaf = ["tree", "leaf"]
    parts = members.groupBy(*leaf).agg(F.ceil(F.count("*") / LEAF_PART).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # a row for each leaf, of which the sample's size allows few
    own_part = F.pmod(F.xxhash64("id", "vector"), F.col("parts")).cast("int").alias("part")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    asked = rows.where(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = _in_leaves(asked, forest, width, int(searched * len(sample)))

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        ids, points = others.column("id").to_numpy(), matrix(others.column("vector"), width)
        lengths = (points**2).sum(axis=1)
        numbers = others.column("row").to_numpy()
        found = [(ids[:0], ids[:0], ids[:0], np.zeros(0))]
        for query, point in zip(own.column("id").to_numpy(), matrix(own.column("vector"), width)):
            at = np.flatnonzero(ids != query)
            near, scores = _nearest(point, ids[at], points[at], (lengths - 2 * points @ point)[at], k)
            found.append((np.full(len(near), query), numbers[at[near]], ids[at[near]], scores))
        return pa.table([pa.array(np.concatenate(part)) for part in zip(*found)], ["query_id", "row", "id", "score"])

    found = (
        asked.join(parts, leaf)
        .select("id", "vector", *leaf, every_part)
        .groupBy(*leaf, "part")
        .cogroup(members.join(parts, leaf).select("id", "row", "vector", *leaf, own_part).groupBy(*leaf, "part"))
        .applyInArrow(compare, "query_id long, row long, id long, score double")
        .distinct()  # a vector may share leaves of several trees with a query
    )
    return ranked(found, k, F.col("score"), F.col("id")).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("id") % 100 == 0)
