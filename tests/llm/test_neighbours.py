"""Nearest neighbours against a comparison with all vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from revsift.llm import neighbours

COLUMNS = "vec_id long, embedding array<double>, label int, list int, vector string"


def _exact(vectors, query_id, count):
    """(distance, id) of the nearest others."""
    query = np.array(vectors[query_id])
    near = sorted((float(np.sqrt(((np.array(v) - query) ** 2).sum())), i) for i, v in vectors.items() if i != query_id)
    return near[:count]


def _found(spark, rows, asks, count=10):
    df = spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows], COLUMNS)
    found = {}
    for row in neighbours.nearest_neighbours(spark, df, df.where(asks), count).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
        assert row["rank"] == len(found[row["query_id"]])
    return found


@pytest.mark.parametrize("block_rows", [neighbours.BLOCK_ROWS, 50])
def test_finds_neighbours_in_clusters(spark, monkeypatch, block_rows):
    """A third of the vectors are equal; ties go to smaller ids, also across blocks."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(41)
    rows = rng.normal(size=(12, 20))[rng.integers(0, 12, 600)] + 0.2 * rng.normal(size=(600, 20))
    rows[::3] = rows[0]
    vectors = {7 * i - 300: row.tolist() for i, row in enumerate(rows)}
    found = _found(spark, list(vectors.items()), "vec_id % 5 = 0")
    assert set(found) == {i for i in vectors if i % 5 == 0}
    hits = 0
    for query_id, near in found.items():
        exact = _exact(vectors, query_id, 10)
        hits += len(set(near) & set(exact))
        assert near == sorted(near) and all((s, i) in _exact(vectors, query_id, 600) for s, i in near)
    assert hits >= 0.95 * 10 * len(found)


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0]), (3, [2.0, 0.0]), (3, [9.0, 9.0])]
    odd = [(4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (None, [1.0, 1.0]), (10, [1.0, 1.0, 1.0])]
    root = 2**0.5
    assert _found(spark, rows + odd, "true", 2) == {
        1: [(1.0, 3), (root, 2)], 2: [(root, 1), (5**0.5, 3)], 3: [(1.0, 1), (5**0.5, 2)],
    }
    assert _found(spark, odd[:-1], "true") == {} and _found(spark, rows, "false") == {} and _found(spark, rows[:1], "true") == {}


def test_recall_on_a_table_without_clear_clusters(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    vectors = {r["vec_id"]: r["embedding"] for r in df.collect()}
    found = neighbours.nearest_neighbours(spark, df, df.where("vec_id % 100 = 0")).collect()
    exact = {(q, i) for q in vectors if q % 100 == 0 for _, i in _exact(vectors, q, 10)}
    assert len(exact & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(exact)
