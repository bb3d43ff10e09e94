"""Centres that follow a stream equal those found point by point and day by day."""

from __future__ import annotations

import random

import numpy as np

from hotgrid.functions import tiles as tl
from hotgrid.operators.follow import Centres, follow_days
from hotgrid.sources import tables as tb
from hotgrid.streaming import jobs


def day_by_day(points, centres, first, last, keep):
    """{cluster: (x, y, weight, points)} for points (day, x, y) and centres (cluster, x, y) in order of cluster."""
    state = {c: [x, y, 1.0, 0] for c, x, y in centres}
    by_day = {}
    for day, x, y in points:
        by_day.setdefault(day, []).append((x, y))
    for day in range(first, last + 1):
        joined = {c: [] for c in state}
        for x, y in by_day.get(day, []):
            joined[min(state, key=lambda c: ((state[c][0] - x) ** 2 + (state[c][1] - y) ** 2, c))].append((x, y))
        for c, own in joined.items():
            x, y, weight, n = state[c]
            new = keep * weight + len(own)
            state[c] = [(keep * weight * x + sum(p[0] for p in own)) / new, (keep * weight * y + sum(p[1] for p in own)) / new,
                        new, n + len(own)]
    return state


def assert_same_centres(got, expected):
    assert set(got) == set(expected)
    for c, values in expected.items():
        np.testing.assert_allclose(got[c], values, rtol=1e-9)


def test_days_at_once_equal_day_by_day(spark, monkeypatch):
    draw = random.Random(5)
    points = [(draw.randrange(40), float(draw.randrange(30)), float(draw.randrange(30))) for _ in range(400)]
    centres = [(2, 3.0, 3.0), (5, 20.0, 20.0), (7, 3.0, 20.0), (9, 500.0, 500.0)]
    expected = day_by_day(points, centres, 0, 45, 0.9)
    frame = spark.createDataFrame([(*p, 1) for p in points] + [(3, None, None, 4)], "day int, x double, y double, n long")
    start = Centres.start(np.array([c[0] for c in centres]), np.array([c[1:] for c in centres]))
    for positions in (1_000_000, 28):
        monkeypatch.setattr("hotgrid.operators.follow.POSITIONS", positions)
        end = follow_days(frame, start, 0, 45, 0.9).after(0.9)
        assert_same_centres({c: (*p, w, n) for c, p, w, n in zip(end.cluster, end.place, end.weight, end.points)}, expected)


def test_stream_without_arrow(spark, odd, scratch):
    acc = tb.accidents(spark, odd).where("recorded_at < '2015-05-01'")
    acc.write.parquet(f"{scratch}/landing")
    models = tb.hotspot_models(spark, odd)
    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, "false")
    try:
        jobs.hotspots_follow_stream(spark, f"{scratch}/landing", acc.schema, models, 3, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        got = jobs.read_following_hotspots(spark, f"{scratch}/out").collect()
    finally:
        spark.conf.set(arrow, before)
    assert sum(r.points for r in got) == acc.where(tl.in_grid("x", "y")).count()
