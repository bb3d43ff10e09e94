"""The k-means engine returns exact local optima, checked independently with NumPy."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from hotgrid.operators import kmeans as km


def assert_local_optimum(points: np.ndarray, centres: np.ndarray, k: int, rel: float = 1e-6) -> None:
    """Every point at its nearest centre (ties to the lower index), every centre the mean
    of its non-empty cell, and min(k, distinct points) centres."""
    distinct = len(np.unique(points, axis=0))
    assert len(centres) == min(k, distinct)
    d2 = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    lab = d2.argmin(axis=1)
    counts = np.bincount(lab, minlength=len(centres))
    assert (counts > 0).all()
    for c in range(len(centres)):
        mean = points[lab == c].mean(axis=0)
        assert np.all(np.abs(mean - centres[c]) <= rel * np.maximum(1.0, np.abs(centres[c])))


def planted(seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    sites = np.array([[400000, 6700000], [400000, 6701000], [400000, 6730000], [400000, 7600000]], float)
    pts = np.vstack([s + rng.integers(0, 30, size=(150, 2)) for s in sites])
    # Odd rows: exact repeats and one far outlier.
    return np.vstack([pts, pts[:20], [[0.0, 0.0]]])


def frame(spark, pts: np.ndarray, cols=("x", "y")):
    return spark.createDataFrame([tuple(map(float, p)) for p in pts], ", ".join(f"{c} double" for c in cols))


@pytest.mark.parametrize("method", ["mllib", "batched"])
def test_fit_is_local_optimum(spark, method):
    pts = planted()
    fits = km.fit_kmeans(spark, frame(spark, pts), ["x", "y"], [2, 3, 5, 8], method=method)
    for k, f in fits.items():
        assert f.converged
        assert_local_optimum(pts, f.centres, k)
        assert f.cost == pytest.approx(
            ((pts[:, None, :] - f.centres[None]) ** 2).sum(2).min(1).sum(), rel=1e-9)


def test_fewer_distinct_points_than_k(spark):
    # Made-up points: five distinct locations, many repeats.
    pts = np.repeat(np.array([[1.0, 1.0], [5.0, 1.0], [1.0, 9.0], [7.0, 7.0], [3.0, 3.0]]), 4, axis=0)
    f = km.fit_kmeans(spark, frame(spark, pts), ["x", "y"], [8], method="batched")[8]
    assert len(f.centres) == 5
    assert_local_optimum(pts, f.centres, 8)
    assert f.cost == pytest.approx(0.0, abs=1e-12)


def test_empty_cluster_is_reseeded(spark):
    pts = planted()
    with km.Lloyd(spark, frame(spark, pts), ["x", "y"]) as engine:
        # Two identical starting centres: the second one owns nothing at first.
        start = np.array([[400000.0, 6700000.0], [400000.0, 6700000.0], [400000.0, 7600000.0]])
        fit = engine.fit({(0, 0): start}, target_k={(0, 0): 3})[(0, 0)]
    assert_local_optimum(pts, fit.centres, 3)


def test_grouped_fits(spark):
    rng = np.random.default_rng(3)
    rows = []
    # Group 1 dominates the rows; group 2 has two distinct points; null is its own group.
    for p in planted():
        rows.append((1, float(p[0]), float(p[1])))
    rows += [(2, 10.0, 10.0), (2, 10.0, 10.0), (2, 20.0, 10.0)]
    rows += [(None, float(x), float(y)) for x, y in rng.integers(0, 1000, size=(40, 2))]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    fits = km.fit_kmeans_by_group(spark, df, ["x", "y"], "g", k=4, seed=5)
    assert set(fits) == {1, 2, None}
    for g, f in fits.items():
        pts = np.array([(x, y) for gg, x, y in rows if gg == g])
        assert_local_optimum(pts, f.centres, 4)


def test_weekday_features_are_clustered_in_four_dimensions(spark):
    rng = np.random.default_rng(11)
    days = rng.integers(1, 8, size=300)
    xy = rng.integers(0, 5000, size=(300, 2)).astype(float)
    w = np.column_stack([np.sin(2 * np.pi * days / 7), np.cos(2 * np.pi * days / 7)]) * 3000.0
    pts = np.hstack([xy, w])
    cols = ["x", "y", "wx", "wy"]
    f = km.fit_kmeans(spark, frame(spark, pts, cols), cols, [6])[6]
    assert_local_optimum(pts, f.centres, 6)


def test_nearest_breaks_ties_to_lower_index():
    centres = np.array([[0.0, 0.0], [2.0, 0.0], [2.0, 0.0]])
    lab, d2 = km.nearest(np.array([[1.0, 0.0], [3.0, 0.0]]), centres)
    assert lab.tolist() == [0, 1]
    assert d2.tolist() == [1.0, 1.0]


def test_kmeanspp_returns_distinct_points():
    pts = np.array([[0.0, 0.0]] * 5 + [[1.0, 1.0]] * 5 + [[9.0, 9.0]])
    seeds = km.kmeanspp(pts, 5, seed=1)
    assert len(seeds) == 3
    assert len(np.unique(seeds, axis=0)) == 3


def test_seeds_are_drawn_from_every_part_of_the_points(spark):
    # Made-up points: one dense site and nine far single points, which a small sample would miss.
    pts = np.vstack([np.random.default_rng(2).random((3000, 2)), [[1e6 * i, 1e6] for i in range(1, 10)]])
    with km.Lloyd(spark, frame(spark, pts), ["x", "y"]) as engine:
        seeds = engine.seeds({0: [10]}, seed=1)[(0, 10)]
    assert np.sqrt(((pts[:, None, :] - seeds[None]) ** 2).sum(2).min(1)).max() < 10


def test_models_beyond_the_broadcast_bound_take_more_passes(spark, monkeypatch):
    pts = planted()
    centres = {(0, k): pts[:k] for k in (3, 4, 5)}
    with km.Lloyd(spark, frame(spark, pts), ["x", "y"]) as engine:
        whole = engine.stats(centres)
        monkeypatch.setattr(km, "MAX_BROADCAST_CENTRES", 7)
        parts = engine.stats(centres)
    for key in centres:
        assert (whole[key].counts == parts[key].counts).all() and whole[key].counts.sum() == len(pts)


def test_unfinished_model_is_an_error(spark):
    with km.Lloyd(spark, frame(spark, planted()), ["x", "y"]) as engine, pytest.raises(RuntimeError):
        engine.fit({(0, 0): planted()[:5]}, max_iter=1)


def test_many_iterations_take_few_passes(spark, monkeypatch):
    # Made-up points in which plain iterations need far more steps than passes are allowed; few may be loose at a time.
    monkeypatch.setattr(km, "LOOSE_POINTS", 2000)
    pts = np.random.default_rng(4).normal(size=(20000, 2)).round(3) * 1e5
    now, label, steps = pts[:12].copy(), None, 0
    while label is None or (label != before).any():
        before, label = label, km.nearest(pts, now)[0]
        now = np.array([pts[label == c].mean(0) for c in range(len(now))])
        before, steps = np.full(len(pts), -1) if before is None else before, steps + 1
    with km.Lloyd(spark, frame(spark, pts), ["x", "y"]) as engine:
        fit = engine.fit({(0, 0): pts[:12]}, tol=0.0, reseed=False)[(0, 0)]
    np.testing.assert_allclose(fit.centres, now, rtol=1e-9, atol=1e-4)
    assert fit.counts.tolist() == np.bincount(label).tolist()
    assert fit.iterations < steps / 3


def test_few_passes_where_most_points_are_loose(spark, monkeypatch):
    # Made-up points, of which only one in a hundred may leave a pass one by one.
    monkeypatch.setattr(km, "LOOSE_POINTS", 200)
    pts = np.random.default_rng(4).normal(size=(20000, 2)).round(3) * 1e5
    with km.Lloyd(spark, frame(spark, pts), ["x", "y"]) as engine:
        fit = engine.fit({(0, 0): pts[:12]})[(0, 0)]
    assert_local_optimum(pts, fit.centres, 12)
    assert fit.cost == pytest.approx(km.nearest(pts, fit.centres)[1].sum(), rel=1e-9)
    assert fit.iterations <= 40


def stored_blocks(pts: np.ndarray) -> pd.DataFrame:
    rows = pd.DataFrame({"x": pts[:, 0], "y": pts[:, 1], "_n": 1})
    return pd.concat(km._pack_fn(["x", "y"], False)(iter([rows])))


def test_a_task_sends_one_row_for_each_model():
    pts = planted()
    start = [(k, pts[:k], km._spacing(pts[:k]), 0.2, 1000, 0.0) for k in (3, 5)]
    sent = pd.concat(km._loose_fn(2, SimpleNamespace(value={0: start}))(iter([stored_blocks(pts)])))
    assert sent["mid"].tolist() == [3, 5]


def test_farthest_points_are_found_without_measuring_all(monkeypatch):
    # Made-up points, neighbours next to each other: squares of 8 x 8.
    pts = np.array(sorted(([x, y] for x in range(96) for y in range(96)), key=lambda p: (p[0] // 8, p[1] // 8)), float)
    centres, measured, nearest = pts[[0, 5000]], [], km.nearest
    monkeypatch.setattr(km, "nearest", lambda p, c: measured.append(len(p)) or nearest(p, c))
    found = pd.concat(km._far_fn(2, SimpleNamespace(value={0: [(0, centres, 3)]}))(iter([stored_blocks(pts)])))
    want = np.sort(nearest(pts, centres)[1])[::-1][:3]
    assert found["d2"].tolist() == want.tolist() and sum(measured) < len(pts) / 5
