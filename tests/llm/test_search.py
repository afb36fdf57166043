"""Vector searches against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from diamondwx.llm import exact_search, neighbours

SCHEMA = "vec_id long, embedding array<double>, row string, vector int"


def hundredth():
    return F.col("id") % 100 == 0


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(3)
    points = np.round(random.normal(size=(3000, 16)), 2)
    points[500:900] = points[100]  # many copies of one vector
    rows = [(i, point, None, i) for i, point in enumerate(points.tolist())]
    rows += [(3001, None, "x", 0), (3002, [float("inf")] * 16, "x", 0), (3003, [None] * 16, "x", 0), (None, [1.0] * 16, "x", 0)]
    rows += [rows[7], rows[100]]
    return points, spark.createDataFrame(rows, SCHEMA).repartition(8)


def test_exact_search_equals_brute_force(vectors):
    points, frame = vectors
    whole = np.floor(1024 * points).astype(int)
    found = exact_search.highest_products(frame, hundredth()).toPandas().sort_values(["query_id", "rank"])
    ids = np.append(np.arange(3000), [7, 100])
    for query, own in found.groupby("query_id"):
        products = whole[ids] @ whole[query]
        expected = [i for i in np.lexsort((ids, -products)) if ids[i] != query][:10]
        assert own.vec_id.tolist() == ids[expected].tolist() and own.score.tolist() == products[expected].tolist()
    assert found.query_id.nunique() == 30 and found["rank"].tolist() == list(range(1, 11)) * 30


def test_exact_search_of_few_and_uneven_vectors(spark, vectors):
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, []), (3, [0.0, -1.0])]
    found = exact_search.highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), hundredth(), scale=1)
    assert [tuple(row) for row in found.orderBy("rank").collect()] == [(0, 1, 1, 1), (0, 2, 2, 0), (0, 3, 3, -2)]
    assert exact_search.highest_products(vectors[1].where("false"), hundredth()).count() == 0


def test_neighbours_are_mostly_those_of_brute_force(vectors):
    points, frame = vectors
    found = neighbours.nearest_neighbours(frame, hundredth(), leaf_size=32).toPandas()
    ids, hits = np.append(np.arange(3000), [7, 100]), 0
    for query, own in found.groupby("query_id"):
        distances = np.sqrt(((points[ids] - points[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((ids, distances)) if ids[i] != query][:10]
        hits += len(set(own.vec_id) & set(ids[expected]))
        assert own.score.tolist() == pytest.approx(np.linalg.norm(points[own.vec_id] - points[query], axis=1).tolist())
    assert hits >= 0.9 * 300


def test_neighbours_outside_the_searched_leaves_are_not_compared(vectors):
    found = neighbours.nearest_neighbours(vectors[1], hundredth(), k=3000, leaf_size=32, searched=0.2)
    assert found.groupBy("query_id").count().agg(F.max("count")).first()[0] < 1500
