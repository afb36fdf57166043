"""Exact search for the highest inner products, with pivots to leave out most candidates.

A pivot is one of the vectors. By the triangle inequality, two vectors are at least as far apart
as their distances to any pivot differ, and the further apart they are, the lower their inner
product for their lengths. A table of distances to many pivots therefore bounds every product
from above. Candidates are looked at in the order of these bounds, until none left can be among
the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.llm.samples import spread_sample
from diamondwx.llm.stored import stored
from diamondwx.llm.vectors import is_finite, lists, matrix, ranked
from diamondwx.sources.tables import read_table

#: Rows of one task's candidates, and of the queries that it answers.
CANDIDATES, QUERIES = 8192, 2048
#: Candidates evaluated first; each further lot is twice as large.
FIRST_LOT = 256


def pivot_table(rows: DataFrame, pivots: int, k: int, width: int) -> DataFrame:
    """Rows of id and vector (whole numbers) with their distances to pivots, and ``reach``.

    reach is the k-th best product with a pivot of another id: k candidates are at least as good.
    """
    chosen = spread_sample(rows.dropDuplicates(["vector"]), pivots).collect()
    ids = np.array([row["id"] for row in chosen], np.int64)
    points = np.array([row["vector"] for row in chosen], np.int64).reshape(-1, width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width, np.int64)
            products = vectors @ points.T
            lengths = [(own.astype(float) ** 2).sum(axis=1) for own in (vectors, points)]
            squares = lengths[0][:, None] + lengths[1] - 2.0 * products
            own = batch.column("id").to_numpy()[:, None] == ids
            reach = np.full(len(vectors), np.iinfo(np.int64).min)
            if len(points) >= k:
                reach = np.sort(np.where(own, np.iinfo(np.int64).min, products), axis=1)[:, -k]
            columns = [*batch.columns, lists(np.sqrt(np.maximum(squares, 0))), pa.array(reach)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "distances", "reach"])

    return rows.select("id", "vector").mapInArrow(
        measure, "id long, vector array<long>, distances array<double>, reach long"
    )


def best_candidates(query: dict, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int):
    """Ids and products of the k best candidates, ties to smaller ids, given bounds on the products."""
    left = np.flatnonzero((bounds >= query["reach"]) & (ids != query["id"]))
    left = left[np.argsort(-bounds[left])]
    best, scores = ids[:0], np.zeros(0, np.int64)
    begin, lot = 0, FIRST_LOT
    while begin < len(left) and (len(best) < k or bounds[left[begin]] >= scores[-1]):
        now = left[begin : begin + lot]
        best, scores = np.append(best, ids[now]), np.append(scores, vectors[now] @ query["vector"])
        first = np.lexsort((best, -scores))[:k]
        best, scores = best[first], scores[first]
        begin, lot = begin + lot, 2 * lot
    return best, scores


def _blocks(frame: DataFrame, size: int) -> int:
    return max(1, -(-frame.count() // size))


def highest_products(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
    pivots: int = 64,
) -> DataFrame:
    """For each row that ``queries`` selects (by its ``id``) the k others of highest inner product.

    Components become floor(scale * x) first, so products are whole numbers and exact, as long as
    they fit 64 bits. Returns query_id, rank (from 1), the id column and score, ties to smaller ids.
    Null vectors, null ids and vectors with null or non-finite components take no part; shorter
    vectors count as ending in zeros. Of rows that repeat a query's id the least vector is the
    query, and none is its candidate; other repeated rows are candidates of their own. Other
    columns are ignored, and an empty table gives no rows.

    Queries and candidates meet in blocks of bounded size, one pair of blocks a task.
    """
    raw = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    raw = raw.where(F.col("id").isNotNull() & is_finite(F.col("vector")))
    width = raw.agg(F.max(F.size("vector"))).first()[0] or 1
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    table = stored(pivot_table(raw.withColumn("vector", F.concat(whole, padding)), pivots, k, width), "pivot-table")
    asked = table.where(queries).groupBy("id").agg(F.min_by(F.struct("*"), "vector").alias("row")).select("row.*")

    query_blocks, row_blocks = _blocks(asked, QUERIES), _blocks(table, CANDIDATES)
    own_block = F.xxhash64("id", "vector")

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return frame.select("*", F.pmod(own_block, F.lit(blocks)).cast("int").alias(own), every)

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        ids, points = others.column("id").to_numpy(), matrix(others.column("vector"), width, np.int64)
        distances = np.ascontiguousarray(matrix(others.column("distances"), -1 if len(ids) else 1).T)
        lengths = (points.astype(float) ** 2).sum(axis=1)
        found = [(ids[:0], ids[:0], np.zeros(0, np.int64))]
        for query in own.to_pylist():
            query["vector"] = np.array(query["vector"], np.int64)
            apart = np.zeros(len(ids))
            for here, there in zip(query["distances"], distances):
                np.maximum(apart, np.abs(there - here), out=apart)
            both = lengths + (query["vector"].astype(float) ** 2).sum()
            bounds = (both - apart**2) / 2 + 1e-9 * both + 1  # rounding must not lower a bound
            best, scores = best_candidates(query, ids, points, bounds, k)
            found.append((np.full(len(best), query["id"]), best, scores))
        return pa.table([pa.array(np.concatenate(part)) for part in zip(*found)], ["query_id", "id", "score"])

    found = (
        dealt(asked, "query_block", query_blocks, "row_block", row_blocks)
        .groupBy("query_block", "row_block")
        .cogroup(dealt(table, "row_block", row_blocks, "query_block", query_blocks).groupBy("query_block", "row_block"))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    return ranked(found, k, F.desc("score"), F.col("id")).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten embeddings of highest inner product with every hundredth one."""
    return highest_products(read_table(spark, base_dir, "embeddings"), F.col("id") % 100 == 0)
