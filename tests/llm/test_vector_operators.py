"""Vector operators against brute force, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotgrid.llm import vector_duplicates, vector_search

ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, list | None]]:
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 8))
    x[100:140] = x[100] + 0.05 * rng.normal(size=(40, 8))
    x[200:230] = x[200]
    return [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(ODD)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4).cache()


def test_top_k_matches_brute_force(vectors, rows):
    whole = {i: np.floor(1024 * np.array(v)) for i, v in rows[:500]}
    got: dict[int, list] = {}
    found = vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, pivots=16)
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = {}
    for q in range(0, 500, 100):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want[q] = [(i, -s) for s, i in scores]
    assert got == want
    assert vector_search.top_k(vectors.where("false"), F.lit(True)).count() == 0


def test_vector_groups_match_brute_force(vectors, rows):
    x = np.array([v for _, v in rows[:500]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(500)
    for _ in range(500):
        new = np.minimum(label, np.where(near, label[None, :], 999).min(1))
        if (new == label).all():
            break
        label = new
    got = {r["vec_id"]: r for r in vector_duplicates.vector_groups(vectors, shard_rows=200, block_rows=250).collect()}
    assert len(got) == len(rows)
    assert [got[i]["n_links"] for i in range(500)] == near.sum(1).tolist()
    assert [got[i]["component_id"] for i in range(500)] == label.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in rows[500:])


def test_graph_finds_close_vectors():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 32)).astype(np.float32)
    x[1::2] = x[::2] + 0.1 * rng.normal(size=(2000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = {(i, j) for i, j in zip(*np.nonzero(x @ x.T >= 0.9))}
    found = {(i, j) for a, b in vector_duplicates.SmallWorld(x).within(x, 0.9) for i, j in zip(a.tolist(), b.tolist())}
    assert len(true & found) >= 0.99 * len(true)


def test_rare_duplicates_are_found_where_links_are_missing():
    rng = np.random.default_rng(3)
    x, asked = (rng.normal(size=(n, 32)).astype(np.float32) for n in (1000, 3000))
    # Only ten neighbouring queries have anything near, so a sample of all queries holds none or one of them.
    asked[1:11] = x[-10:] * 1.5
    x, asked = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, asked))
    index = vector_duplicates.SmallWorld(x)
    index.links[0][:] = -1
    true = set(zip(*(i.tolist() for i in np.nonzero(asked @ x.T >= 0.9))))
    found = {pair for a, b in index.within(asked, 0.9) for pair in zip(a.tolist(), b.tolist())}
    assert len(true) >= 10 and true <= found
