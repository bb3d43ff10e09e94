"""Jobs whose answers are checked by brute force or by their stated laws."""

from __future__ import annotations

import collections
import glob
import re

import duckdb
import numpy as np

from hotgrid.plans import files, models
from hotgrid.sources import tables as tb
from tests.test_files import NUM, split_quoted


def test_distance_quantiles_are_within_rank_error(spark, odd):
    got = {r.model_id: r for r in models.hotspot_distance_quantiles(spark, odd).collect()}
    pts = np.array(duckdb.sql(f"SELECT x, y FROM '{odd}/accidents.parquet' WHERE x IS NOT NULL AND y IS NOT NULL")
                   .fetchall())
    cen = duckdb.sql(f"SELECT DISTINCT model_id, cluster, x, y FROM '{odd}/hotspot_models.parquet' "
                     "WHERE model_id IN (1, 3, 4) ORDER BY model_id, cluster").fetchall()
    for m in (1, 3, 4):
        c = np.array([(x, y) for mm, _, x, y in cen if mm == m])
        d = np.sort(np.sqrt(((pts[:, None, :] - c[None]) ** 2).sum(2).min(1)))
        n = len(d)
        assert got[m].points == n
        for q, v in ((0.5, got[m].q50), (0.9, got[m].q90), (0.99, got[m].q99)):
            lo, hi = np.searchsorted(d, v, "left"), np.searchsorted(d, v, "right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_schema_inference_matches_brute_force(spark, small):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{small}/accident_lines.parquet' ORDER BY 1, 2").fetchall()
    heads, values = {}, collections.defaultdict(list)
    for f, n, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1:
            heads[f] = text.split(";")
            continue
        key = re.sub(r"\s", "", heads[f] and ";".join(heads[f])).lower()
        if text.strip() == "" or re.sub(r"\s", "", text).lower() == key:
            continue
        fields = split_quoted(text)
        if len(fields) == len(heads[f]):
            for i, v in enumerate(fields):
                values[(f, i + 1)].append(v)

    def kind(vals):
        filled = [v for v in vals if v != ""]
        if not filled:
            return "string"
        if all(re.match(r"^[+-]?[0-9]+$", v) and -2**31 <= int(v) < 2**31 for v in filled):
            return "int"
        if all(re.match(r"^[+-]?[0-9]+$", v) and -2**63 <= int(v) < 2**63 for v in filled):
            return "bigint"
        if all(NUM.match(v) for v in filled):
            return "double"
        return "string"

    expected = {(f, i + 1): (h.strip(), kind(values[(f, i + 1)])) for f, hs in heads.items() for i, h in enumerate(hs)}
    got = {(r.file_name, r.position): (r.name, r.type) for r in files.infer_accident_schema(spark, small).collect()}
    assert got == expected


def test_centres_export_writes_per_model_folders(spark, small, scratch):
    rows = models.centres_csv_export(spark, small, out_dir=scratch)
    assert rows.count() == 722
    header = open(sorted(glob.glob(f"{scratch}/model_2/part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert header == "x,y,dow"
    header = open(sorted(glob.glob(f"{scratch}/model_1/part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert header == "x,y"


def _check_optimum(points: np.ndarray, centres: np.ndarray, k: int) -> None:
    lab = ((points[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)
    counts = np.bincount(lab, minlength=len(centres))
    assert len(centres) == min(k, len(np.unique(points, axis=0)))
    assert (counts > 0).all()
    means = np.array([points[lab == c].mean(0) for c in range(len(centres))])
    assert np.all(np.abs(means - centres) <= 1e-6 * np.maximum(1.0, np.abs(centres)))


DAYS = ("Maanantai", "Tiistai", "Keskiviikko", "Torstai", "Perjantai", "Lauantai", "Sunnuntai")


def _points(tables: str, weight: float | None = None) -> np.ndarray:
    """Usable accident points: (x, y), or with the weighted weekday."""
    rows = duckdb.sql(f"SELECT x, y, vkpv FROM '{tables}/accidents.parquet' WHERE x IS NOT NULL AND y IS NOT NULL")
    if weight is None:
        return np.array([(x, y) for x, y, _ in rows.fetchall()])
    angle = {v: 2 * np.pi * (i + 1) / 7 for i, v in enumerate(DAYS)}
    return np.array([(x, y, weight * np.sin(angle[v]), weight * np.cos(angle[v]))
                     for x, y, v in rows.fetchall() if v in angle])


def test_refitted_model_follows_plain_iterations(spark, odd):
    pts = _points(odd)
    start = duckdb.sql(f"SELECT DISTINCT cluster, x, y FROM '{odd}/hotspot_models.parquet' WHERE model_id = 3 "
                       "ORDER BY cluster").fetchall()
    centres, before = np.array([(x, y) for _, x, y in start]), None
    while True:
        label = ((pts[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)
        if before is not None and (label == before).all():
            break
        centres = np.array([pts[label == c].mean(0) if (label == c).any() else centres[c] for c in range(len(centres))])
        before = label
    rows = models.hotspots_refit_from_model(spark, odd).orderBy("cluster").collect()
    assert np.allclose([(r.x, r.y) for r in rows], centres, rtol=1e-6)
    assert [r.points for r in rows] == np.bincount(label, minlength=len(centres)).tolist()


def test_cost_of_models_without_whole_centres(spark, odd, scratch):
    # Made-up models: one with part of the weekday only, one with a single whole 4-D centre, one 2-D.
    rows = [(1, 0, 4e5, 7e6, None, 0.5), (2, 0, 4e5, 7e6, 0.1, 0.2), (2, 1, 5e5, 7e6, None, 0.2), (3, 0, 4e5, 7e6, None, None)]
    spark.createDataFrame(rows, "model_id int, cluster int, x double, y double, wx double, wy double").write.parquet(
        f"{scratch}/hotspot_models.parquet")
    tb.accidents(spark, odd, "x", "y", "vkpv").write.parquet(f"{scratch}/accidents.parquet")
    got = {r.model_id: r for r in models.clustering_cost(spark, scratch).collect()}
    assert got[1].wssse is None and got[1].points == got[2].points < got[3].points
    acc = tb.weekday_points(tb.accidents(spark, odd, "x", "y", "vkpv")).toPandas()
    cost = ((acc.x - 4e5) ** 2 + (acc.y - 7e6) ** 2 + (acc.wx - 0.1) ** 2 + (acc.wy - 0.2) ** 2).sum()
    assert np.isclose(got[2].wssse, cost)


def test_corrected_delivery_without_points_leaves_no_old_lines(spark, scratch):
    # Made-up point files; the second delivery of "a" has no readable point left.
    def deliver(**texts):
        lines = [(f, i + 1, t) for f, ts in texts.items() for i, t in enumerate(ts)]
        return files.export_lonlat_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), scratch)

    deliver(a=["x,y,label", "385000,6672000,one"], b=["x,y", "385000,6672000"])
    deliver(a=["x,y,label", "385000,?"])
    csv = spark.read.option("header", True).csv(f"{scratch}/lonlat")
    assert csv.columns == ["LONGITUDE", "LATITUDE", "LABEL", "file_name"]
    assert [r.file_name for r in csv.collect()] == ["b"]
    assert [r.file_name for r in spark.read.parquet(f"{scratch}/rows").where("line_no > 0").collect()] == ["b"]
