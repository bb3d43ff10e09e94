"""Density clusters and outlines against plain versions that compare all points."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from hotgrid.operators.density_clusters import corners, density_clusters


def plain_clusters(points, reach, least):
    """{id: cluster} from all distances."""
    ids, xy = np.array([p[0] for p in points]), np.array([p[1:3] for p in points], float)
    d2 = ((xy[:, None] - xy[None]) ** 2).sum(-1)
    near = d2 <= reach * reach
    dense = near.sum(1) >= least
    cluster = {}
    for start in sorted(np.flatnonzero(dense), key=lambda i: ids[i]):
        if start in cluster:
            continue
        todo, cluster[start] = [start], int(ids[start])
        while todo:
            for j in np.flatnonzero(near[todo.pop()] & dense):
                if j not in cluster:
                    cluster[j] = int(ids[start])
                    todo.append(j)
    out = {}
    for i in range(len(ids)):
        options = [(d2[i, j], ids[j], j) for j in np.flatnonzero(near[i] & dense)]
        out[int(ids[i])] = cluster[i] if dense[i] else cluster[min(options)[2]] if options else None
    return out


@pytest.mark.parametrize("seed,spread,n", [(1, 60, 300), (2, 25, 300), (3, 8, 200), (4, 3, 200)])
def test_clusters_equal_those_from_all_distances(spark, seed, spread, n):
    draw = random.Random(seed)
    points = [(i, float(draw.randrange(-spread, spread)), float(draw.randrange(spread))) for i in draw.sample(range(9999), n)]
    frame = spark.createDataFrame(points, "id long, x double, y double")
    got = frame.join(density_clusters(frame, 5.0, 6), ["x", "y"]).select("id", "cluster").collect()
    assert {r.id: r.cluster for r in got} == plain_clusters(points, 5.0, 6)
    assert len(got) == n


def test_one_crowded_place_and_none(spark):
    rows = spark.range(50).select("id", F.lit(1.0).alias("x"), F.lit(2.0).alias("y"))
    assert [tuple(r) for r in density_clusters(rows, 5.0, 10).collect()] == [(1.0, 2.0, 0)]
    assert density_clusters(rows.where("id < 9"), 5.0, 10).first().cluster is None
    assert density_clusters(rows.where("false"), 5.0, 10).count() == 0


def test_corners():
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    assert corners([*square, (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (2.0, 2.0)]) == square
    assert corners([(1.0, 1.0), (3.0, 3.0), (2.0, 2.0)]) == [(1.0, 1.0), (3.0, 3.0)]
    assert corners([(5.0, 1.0)] * 3) == [(5.0, 1.0)]
    assert corners([]) == []
