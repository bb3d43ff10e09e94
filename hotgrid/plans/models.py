"""Jobs over given hotspot models: scoring, labelling, refining and exporting them.

A hotspot model is a set of k-means centres in the ``hotspot_models`` table:
2-D models have (x, y) centres, 4-D models add the weekday part (wx, wy).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotgrid.functions import tiles as tl
from hotgrid.functions import weekday as wd
from hotgrid.functions.projection import add_lonlat, lonlat_select_sql
from hotgrid.operators import kmeans as km
from hotgrid.operators.kmeans import nearest
from hotgrid.operators.nearest import collect_centres, with_nearest
from hotgrid.session import scratch_path, ship_by_value
from hotgrid.sources import tables as tb
from hotgrid.sources.csv_sink import write_centres_csv

ship_by_value(__name__)

SPATIAL = ["x", "y"]
WEEKDAY = ["x", "y", "wx", "wy"]


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.hotspot_models(spark, tables_dir).dropDuplicates(["model_id", "cluster"])


def _model_dims(models: DataFrame) -> dict[int, list[str]]:
    """model_id -> feature columns; a model is 2-D if no centre of it has any weekday part."""
    weekday = F.col("wx").isNotNull() | F.col("wy").isNotNull()
    rows = models.groupBy("model_id").agg(F.max(weekday.cast("int")).alias("w4")).collect()
    return {r["model_id"]: (WEEKDAY if r["w4"] else SPATIAL) for r in rows}


def _all_centres(models: DataFrame, ids: list[int], dims: list[str]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """(cluster ids, centres) of several models from one bounded collect.

    Centres with a null coordinate in `dims` have no position and are left out.
    """
    sel = models.where(F.col("model_id").isin(ids))
    for d in dims:
        sel = sel.where(F.col(d).isNotNull())
    n = sel.count()
    if n > km.MAX_BROADCAST_CENTRES:
        raise ValueError(f"{n} centres exceed {km.MAX_BROADCAST_CENTRES}")
    rows = sel.select("model_id", "cluster", *dims).orderBy("model_id", "cluster").collect()
    out = {}
    for m in ids:
        mine = [r for r in rows if r["model_id"] == m]
        out[m] = (np.array([r["cluster"] for r in mine], dtype=np.int64),
                  np.array([[float(r[d]) for d in dims] for r in mine], dtype=np.float64).reshape(-1, len(dims)))
    return out


def assign_nearest_hotspot(spark: SparkSession, tables_dir: str, model_id: int = 4) -> DataFrame:
    """Label every located accident with the nearest centre of a 2-D model and the distance in metres."""
    pts = tb.spatial_points(tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "x", "y"),
                            "accident_id", "recorded_at")
    out = with_nearest(pts, _models(spark, tables_dir), model_id, SPATIAL)
    return out.select("accident_id", "recorded_at", "cluster", "distance")


def hotspot_severity_profile(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """Per hotspot of a 2-D model: accident rows by severity, and the killed and injured in all."""
    models = _models(spark, tables_dir)
    pts = tb.spatial_points(tb.accidents(spark, tables_dir, "severity", "killed", "injured", "x", "y"),
                            "severity", "killed", "injured")
    severity, one = F.coalesce("severity", F.lit("")), F.lit(1)
    classes = {"damage_rows": "omaisuusvahinko", "injury_rows": "loukkaantuminen", "fatal_rows": "kuolema"}
    counts = with_nearest(pts, models, model_id, SPATIAL).groupBy("cluster").agg(
        F.count(one).alias("points"), *(F.count(F.when(severity == v, one)).alias(c) for c, v in classes.items()),
        F.count(F.when(~severity.isin(*classes.values()), one)).alias("other_rows"),
        F.sum("killed").alias("killed"), F.sum("injured").alias("injured"))
    # Hotspots without accidents are listed too.
    every = models.where(F.col("model_id") == model_id).select(F.col("cluster").cast("int").alias("cluster"))
    return every.join(counts.withColumn("cluster", F.col("cluster").cast("int")), "cluster", "left").na.fill(0)


def hotspot_cell_weekday(spark: SparkSession, tables_dir: str, model_id: int = 2) -> DataFrame:
    """Accidents per (hotspot of a 4-D model, weekday number)."""
    acc = tb.accidents(spark, tables_dir, "x", "y", "vkpv")
    pts = tb.weekday_points(acc)
    out = with_nearest(pts, _models(spark, tables_dir), model_id, WEEKDAY)
    return out.groupBy("cluster", "day_int").agg(F.count(F.lit(1)).alias("rows"))


def _model_stats(spark: SparkSession, tables_dir: str, *spaces: list[str]) -> tuple[dict, dict]:
    """One assignment pass per feature space over all given models of that space.

    Returns ({model_id: PassStats}, {model_id: (cluster ids, centres)}). A model without a
    whole centre has the number of points as its only count and null as its squared error.
    """
    models = _models(spark, tables_dir)
    dims = _model_dims(models)
    acc = tb.accidents(spark, tables_dir, "x", "y", "vkpv")
    stats: dict = {}
    cents: dict = {}
    for space in spaces:
        pts = tb.spatial_points(acc) if space == SPATIAL else tb.weekday_points(acc)
        ids = sorted(m for m, d in dims.items() if d == space)
        if not ids:
            continue
        c = _all_centres(models, ids, space)
        cents.update(c)
        bare = [m for m in ids if not len(c[m][1])]
        if len(bare) < len(ids):
            with km.Lloyd(spark, pts.select(*space), space, keep=False) as engine:
                st = engine.stats({(0, m): c[m][1] for m in ids if m not in bare})
            stats.update({m: s for (_, m), s in st.items()})
        if bare:
            alone = km.PassStats(np.array([pts.count()]), np.zeros((1, len(space))), np.array([np.nan]))
            stats.update(dict.fromkeys(bare, alone))
    return stats, cents


def clustering_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squared errors of the accidents against every given model.

    Centres without a whole position are left out; a model with none left has a null cost.
    """
    stats, _ = _model_stats(spark, tables_dir, SPATIAL, WEEKDAY)
    rows = [(int(m), int(s.counts.sum()), None if np.isnan(s.sse).any() else float(s.sse.sum()))
            for m, s in sorted(stats.items())]
    schema = "model_id int, points bigint, wssse double"
    return spark.createDataFrame(rows, schema)


def hotspot_cluster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per centre of every 2-D model: members, their mean position and squared error."""
    stats, cents = _model_stats(spark, tables_dir, SPATIAL)
    rows = []
    for m in sorted(stats):
        ids, cen = cents[m]
        s = stats[m]
        for i, cid in enumerate(ids):
            n = int(s.counts[i])
            mean = cen[i] + s.offsets[i] / n if n else (None, None)
            rows.append((int(m), int(cid), n,
                         None if not n else float(mean[0]), None if not n else float(mean[1]),
                         float(s.sse[i])))
    schema = "model_id int, cluster int, points bigint, mean_x double, mean_y double, sse double"
    return spark.createDataFrame(rows, schema)


def hotspots_refit_from_model(spark: SparkSession, tables_dir: str, model_id: int = 3,
                              max_iter: int = 1000) -> DataFrame:
    """Refine a 2-D model by Lloyd iterations from its centres until no assignment changes.

    Empty centres stay where they are, as in plain Lloyd iterations.
    """
    models = _models(spark, tables_dir)
    ids, cen = collect_centres(models, model_id, SPATIAL)
    pts = tb.spatial_points(tb.accidents(spark, tables_dir, "x", "y"))
    with km.Lloyd(spark, pts, SPATIAL) as engine:
        fit = engine.fit({(0, 0): cen}, max_iter=max_iter, tol=0.0, reseed=False)[(0, 0)]
    rows = [(int(c), *p, int(n)) for c, p, n in zip(ids, fit.centres.tolist(), fit.counts)]
    return spark.createDataFrame(rows, "cluster int, x double, y double, points bigint")


def hotspot_model_lonlat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude of the centres of all given models."""
    m = _models(spark, tables_dir)
    return add_lonlat(m, "x", "y").select("model_id", "cluster", "lon", "lat")


def hotspot_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-9 and level-5 map sheets holding each given centre (null off the grid)."""
    m = _models(spark, tables_dir)
    t9 = tl.tile_name_9("x", "y")
    return m.select("model_id", "cluster", t9.alias("tile9"), tl.shorten_name(t9, 5).alias("tile5"))


def compare_hotspot_models(spark: SparkSession, tables_dir: str, model_a: int = 3, model_b: int = 1) -> DataFrame:
    """For each centre of model a, the nearest centre of model b on (x, y) and its distance."""
    models = _models(spark, tables_dir)
    a = models.where(F.col("model_id") == model_a).select(F.col("cluster").alias("cluster_a"), "x", "y")
    out = with_nearest(a, models, model_b, SPATIAL, cluster_col="cluster_b")
    return out.select("cluster_a", "cluster_b", "distance")


def hotspot_distance_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the distance to the nearest centre, per 2-D model.

    Distances of every (point, model) pair are computed in one pass and the
    quantiles come from Spark's mergeable quantile sketch (relative rank
    error 1/accuracy), so no model's distances are ever gathered in one place.
    """
    models = _models(spark, tables_dir)
    dims = _model_dims(models)
    ids = sorted(m for m, d in dims.items() if d == SPATIAL)
    cents = _all_centres(models, ids, SPATIAL)
    bc = spark.sparkContext.broadcast({m: cents[m][1] for m in ids})
    pts = tb.spatial_points(tb.accidents(spark, tables_dir, "x", "y"))

    def distances(batches):
        payload = bc.value
        for pdf in batches:
            p = pdf[["x", "y"]].to_numpy(dtype=np.float64)
            for m, cen in payload.items():
                _, d2 = nearest(p, cen)
                yield pd.DataFrame({"model_id": np.full(len(p), m, np.int32), "d": np.sqrt(d2)})

    d = pts.mapInPandas(distances, "model_id int, d double")
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (
        d.groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("points"), q.alias("q"))
        .select("model_id", "points", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                F.col("q")[2].alias("q99"))
    )


def weekday_decode_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional weekday of every 4-D centre, in the circular and the legacy convention."""
    m = _models(spark, tables_dir).where(F.col("wx").isNotNull() & F.col("wy").isNotNull())
    return m.select("model_id", "cluster", wd.decode_dow("wx", "wy").alias("dow"),
                    wd.decode_dow_legacy("wx", "wy").alias("dow_legacy"))


def centres_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       mode: str = "overwrite") -> DataFrame:
    """Write each given model's centres as CSV (x,y or x,y,dow) and return the rows written.

    One folder per model under `out_dir` (model_<id>), one line per centre in
    cluster order.
    """
    models = _models(spark, tables_dir)
    dims = _model_dims(models)
    rows = models.select(
        "model_id", "cluster", "x", "y",
        F.when(F.col("wx").isNotNull(), wd.decode_dow("wx", "wy")).cast("double").alias("dow"),
    )
    out_dir = out_dir or scratch_path(spark, "centres_csv_export")
    for m in sorted(dims):
        cols = ["x", "y", "dow"] if dims[m] == WEEKDAY else ["x", "y"]
        write_centres_csv(rows.where(F.col("model_id") == m).orderBy("cluster").select(*cols),
                          f"{out_dir}/model_{m}", mode=mode)
    return rows


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables as views under their own names; the tests compare
# each job with the rows these statements return. Nearest centres are found by
# brute force over all (point, centre) pairs, which only suits small tables.

_DAY_INT = (
    "CASE vkpv WHEN 'Maanantai' THEN 1 WHEN 'Tiistai' THEN 2 WHEN 'Keskiviikko' THEN 3 "
    "WHEN 'Torstai' THEN 4 WHEN 'Perjantai' THEN 5 WHEN 'Lauantai' THEN 6 "
    "WHEN 'Sunnuntai' THEN 7 ELSE 999 END"
)
_DOW = (
    "CASE WHEN sqrt(wx * wx + wy * wy) >= 1e-9 THEN "
    "((round(atan2(wx, wy) * 7 / (2 * pi()), 9) - 1) % 7 + 7) % 7 + 1 END"
)
_DOW_LEGACY = "(CASE WHEN atan2(wy, wx) < 0 THEN pi() - atan2(wy, wx) ELSE atan2(wy, wx) END) * 7 / (2 * pi()) + 1"

WEEKDAY_DECODE_CENTRES_SQL = f"""
SELECT model_id, cluster, {_DOW} AS dow, {_DOW_LEGACY} AS dow_legacy
FROM (SELECT DISTINCT * FROM hotspot_models) WHERE wx IS NOT NULL AND wy IS NOT NULL
"""

_POINTS_2D = "SELECT row_number() OVER () AS pid, accident_id, recorded_at, x, y FROM accidents WHERE x IS NOT NULL AND y IS NOT NULL"
_POINTS_4D = f"""
SELECT row_number() OVER () AS pid, x, y, d AS day_int, sin(2 * pi() * d / 7) AS wx, cos(2 * pi() * d / 7) AS wy
FROM (SELECT x, y, {_DAY_INT} AS d FROM accidents WHERE x IS NOT NULL AND y IS NOT NULL) WHERE d <> 999
"""
_MODELS_2D = """
SELECT DISTINCT model_id, cluster, x, y FROM hotspot_models
WHERE model_id IN (SELECT model_id FROM hotspot_models GROUP BY model_id HAVING count(wx) = 0)
"""

# Every 2-D point with its nearest centre (ties to the lower cluster) in every 2-D model.
NEAREST_2D_SQL = f"""
SELECT p.pid, p.accident_id, p.recorded_at, p.x, p.y, m.model_id,
       arg_min(m.cluster, ((p.x - m.x) * (p.x - m.x) + (p.y - m.y) * (p.y - m.y), m.cluster)) AS cluster,
       min((p.x - m.x) * (p.x - m.x) + (p.y - m.y) * (p.y - m.y)) AS d2
FROM ({_POINTS_2D}) p, ({_MODELS_2D}) m
GROUP BY p.pid, p.accident_id, p.recorded_at, p.x, p.y, m.model_id
"""

ASSIGN_NEAREST_HOTSPOT_SQL = f"""
SELECT accident_id, recorded_at, cluster, sqrt(d2) AS distance FROM ({NEAREST_2D_SQL}) WHERE model_id = 4
"""

HOTSPOT_CLUSTER_STATS_SQL = f"""
SELECT m.model_id, m.cluster, count(n.pid) AS points, avg(n.x) AS mean_x, avg(n.y) AS mean_y,
       coalesce(sum(n.d2), 0) AS sse
FROM ({_MODELS_2D}) m LEFT JOIN ({NEAREST_2D_SQL}) n ON n.model_id = m.model_id AND n.cluster = m.cluster
GROUP BY m.model_id, m.cluster
"""

_NEAREST_4D = f"""
SELECT p.pid, p.day_int, m.model_id,
       arg_min(m.cluster, ((p.x - m.x) * (p.x - m.x) + (p.y - m.y) * (p.y - m.y)
                           + (p.wx - m.wx) * (p.wx - m.wx) + (p.wy - m.wy) * (p.wy - m.wy), m.cluster)) AS cluster,
       min((p.x - m.x) * (p.x - m.x) + (p.y - m.y) * (p.y - m.y)
           + (p.wx - m.wx) * (p.wx - m.wx) + (p.wy - m.wy) * (p.wy - m.wy)) AS d2
FROM ({_POINTS_4D}) p, (SELECT DISTINCT * FROM hotspot_models WHERE wx IS NOT NULL AND wy IS NOT NULL) m
GROUP BY p.pid, p.day_int, m.model_id
"""

HOTSPOT_CELL_WEEKDAY_SQL = f"""
SELECT cluster, day_int, count(*) AS rows FROM ({_NEAREST_4D}) WHERE model_id = 2 GROUP BY cluster, day_int
"""

CLUSTERING_COST_SQL = f"""
SELECT CAST(model_id AS INTEGER) AS model_id, count(*) AS points, sum(d2) AS wssse FROM ({NEAREST_2D_SQL}) GROUP BY model_id
UNION ALL
SELECT CAST(model_id AS INTEGER), count(*), sum(d2) FROM ({_NEAREST_4D}) GROUP BY model_id
"""

COMPARE_HOTSPOT_MODELS_SQL = """
SELECT a.cluster AS cluster_a,
       arg_min(b.cluster, ((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), b.cluster)) AS cluster_b,
       sqrt(min((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS distance
FROM (SELECT DISTINCT * FROM hotspot_models WHERE model_id = 3) a,
     (SELECT DISTINCT * FROM hotspot_models WHERE model_id = 1) b
GROUP BY a.cluster
"""

HOTSPOT_TILES_SQL = """
SELECT model_id, cluster, tile9, CASE WHEN tile9 IS NOT NULL THEN left(tile9, 4)
  || CASE WHEN substr(tile9, 5, 1) IN ('1', '2') THEN 'L' ELSE 'R' END END AS tile5
FROM (
  SELECT model_id, cluster, CASE WHEN i IS NOT NULL THEN
    substr('KLMNPQRSTUVWX', CAST(j // 32 + 1 AS INTEGER), 1) || CAST(i // 64 AS VARCHAR)
    || CAST(1 + 2 * ((i >> 5) % 2) + (j >> 4) % 2 AS VARCHAR)
    || CAST(1 + 2 * ((i >> 4) % 2) + (j >> 3) % 2 AS VARCHAR)
    || CAST(1 + 2 * ((i >> 3) % 2) + (j >> 2) % 2 AS VARCHAR)
    || substr('ABCDEFGH', CAST(2 * ((i >> 1) % 4) + (j >> 1) % 2 + 1 AS INTEGER), 1)
    || CAST(1 + 2 * (i % 2) + j % 2 AS VARCHAR) END AS tile9
  FROM (
    SELECT DISTINCT model_id, cluster,
      CASE WHEN x >= -76000 AND x < 884000 AND y >= 6570000 AND y < 7818000
           THEN CAST(floor((x + 460000) / 3000) AS BIGINT) END AS i,
      CASE WHEN x >= -76000 AND x < 884000 AND y >= 6570000 AND y < 7818000
           THEN CAST(floor((y - 6570000) / 3000) AS BIGINT) END AS j
    FROM hotspot_models
  )
)
"""

HOTSPOT_MODEL_LONLAT_SQL = (
    "SELECT model_id, cluster, lon, lat FROM ("
    + lonlat_select_sql("SELECT DISTINCT model_id, cluster, x, y FROM hotspot_models") + ")"
)

CENTRES_CSV_EXPORT_SQL = f"""
SELECT m.model_id, m.cluster, m.x, m.y, CASE WHEN d.w4 THEN {_DOW} END AS dow
FROM (SELECT DISTINCT * FROM hotspot_models) m
JOIN (SELECT model_id, count(wx) > 0 AS w4 FROM hotspot_models GROUP BY model_id) d ON d.model_id = m.model_id
"""

HOTSPOT_SEVERITY_PROFILE_SQL = """
WITH m AS (SELECT cluster, x, y FROM hotspot_models WHERE model_id = 1),
p AS (SELECT row_number() OVER () AS id, x, y, severity, killed, injured FROM accidents
      WHERE x IS NOT NULL AND y IS NOT NULL),
n AS (SELECT p.id, arg_min(m.cluster, ((p.x - m.x) ** 2 + (p.y - m.y) ** 2, m.cluster)) AS cluster FROM p, m GROUP BY p.id)
SELECT m.cluster, count(p.id) AS points,
  count(*) FILTER (WHERE severity = 'omaisuusvahinko') AS damage_rows,
  count(*) FILTER (WHERE severity = 'loukkaantuminen') AS injury_rows,
  count(*) FILTER (WHERE severity = 'kuolema') AS fatal_rows,
  count(p.id) - count(*) FILTER (WHERE severity IN ('omaisuusvahinko', 'loukkaantuminen', 'kuolema')) AS other_rows,
  coalesce(sum(killed), 0) AS killed, coalesce(sum(injured), 0) AS injured
FROM m LEFT JOIN n ON n.cluster = m.cluster LEFT JOIN p ON p.id = n.id GROUP BY m.cluster
"""
