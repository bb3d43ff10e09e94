"""Accident table jobs: revision handling, deduplication, weekday features and quality reports.

The accident table holds every report as delivered: revisions of an accident
share its accident_id with a later recorded_at, and exact repeats occur.
Rows equal in (accident_id, recorded_at) are copies, which the dedup jobs
rely on. Per-key selections use ``max_by``/``min_by`` aggregates rather than
windows: aggregates combine map-side, so an accident_id (or a municipality)
with a huge share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotgrid.functions import tiles as tl
from hotgrid.functions import weekday as wd
from hotgrid.functions.projection import add_lonlat, lonlat_select_sql
from hotgrid.session import scratch_path
from hotgrid.sources import tables as tb

ACCIDENT_COLUMNS = [
    "accident_id", "occurred_at", "vkpv", "x", "y", "municipality", "road_type", "accident_type",
    "severity", "killed", "injured", "description", "recorded_at", "source_file",
]


def current_reports(acc: DataFrame) -> DataFrame:
    """The most recently recorded report of each accident, all columns unchanged."""
    cols = [c for c in acc.columns if c != "accident_id"]
    latest = F.max_by(F.struct(*cols), F.col("recorded_at")).alias("r")
    return acc.groupBy("accident_id").agg(latest).select("accident_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def keep_first(df: DataFrame, key: list[str] | None, order: list[str]) -> DataFrame:
    """Keep, for each key, the row that comes first in `order` (keep-first deduplication).

    The key defaults to the whole row apart from the order columns.
    Deterministic and independent of partitioning when `order` plus `key`
    identifies a row up to exact copies.
    """
    key = key or [c for c in df.columns if c not in order]
    cols = [c for c in df.columns if c not in key]
    if not cols:
        return df.groupBy(*key).agg()
    first = F.min_by(F.struct(*cols), F.struct(*order)).alias("r")
    return df.groupBy(*key).agg(first).select(*key, *[F.col(f"r.{c}").alias(c) for c in cols])


def accidents_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current state of every accident, written as a Parquet table that each run replaces."""
    acc = tb.accidents(spark, tables_dir)
    cur = current_reports(acc).select(*acc.columns)
    path = out_dir or scratch_path(spark, "accidents_current")
    cur.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def first_report_per_accident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First report of each accident in recording order."""
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "vkpv", "x", "y")
    return keep_first(acc, ["accident_id"], ["recorded_at"]).select(
        "accident_id", "recorded_at", "vkpv", "x", "y")


def accident_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows stored more than once, with their copy counts.

    An accident has one report per recording time, so rows equal in both are
    copies in every column, and only these two are read.
    """
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at")
    return acc.groupBy("accident_id", "recorded_at").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def accident_sample_first_n(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first n rows in (recorded_at, accident_id) order, numbered from 1.

    The top-n is taken per partition and merged (TakeOrderedAndProject), so
    only n rows per task ever move; numbering runs on those n rows.
    """
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "x", "y", "vkpv")
    top = acc.orderBy("recorded_at", "accident_id").limit(n)
    w = Window.orderBy("recorded_at", "accident_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "accident_id", "recorded_at", "x", "y", "vkpv")


def feature_table(acc: DataFrame, weight: float = 1.0) -> DataFrame:
    """Clustering features [x, y, wx, wy] of every usable row (x, y and a known weekday)."""
    pts = tb.weekday_points(acc, "accident_id", "recorded_at", weight=weight)
    return pts.select("accident_id", "recorded_at", "day_int",
                      F.array("x", "y", "wx", "wy").alias("features"))


def accident_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clustering feature table and return it as read back."""
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "x", "y", "vkpv")
    path = out_dir or scratch_path(spark, "accident_feature_table")
    feature_table(acc).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def points_to_lonlat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude of every accident (null when x or y is null)."""
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "x", "y")
    return add_lonlat(acc, "x", "y").select("accident_id", "recorded_at", "lon", "lat")


def weekday_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accident's weekday number 1..7, or 999 when the name is not exactly recognised."""
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "vkpv")
    return acc.select("accident_id", "recorded_at", "vkpv", wd.day_int("vkpv").alias("day_int"))


def weekday_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accident's weekday as a point (wx, wy) on the unit circle; null when unknown."""
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "vkpv")
    d = acc.select("accident_id", "recorded_at", wd.day_int("vkpv").alias("day_int"))
    return d.withColumns({"wx": wd.weekday_wx("day_int"), "wy": wd.weekday_wy("day_int")})


def weekday_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weekday values that are not an exact Finnish name, with their row counts."""
    acc = tb.accidents(spark, tables_dir, "vkpv")
    return (acc.where(wd.day_int("vkpv") == wd.UNKNOWN_DAY)
            .groupBy("vkpv").agg(F.count(F.lit(1)).alias("rows")))


def accidents_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per weekday number, unrecognised names under 999."""
    acc = tb.accidents(spark, tables_dir, "vkpv")
    return acc.groupBy(wd.day_int("vkpv").alias("day_int")).agg(F.count(F.lit(1)).alias("rows"))


def mean_weekday(df: DataFrame, *keys, legacy: bool = True) -> DataFrame:
    """Circular mean weekday per group of rows with a known weekday (day_int 1..7)."""
    known = df.where(wd.is_known_day("day_int"))
    agg = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(wd.weekday_wx("day_int")).alias("wx"),
        F.avg(wd.weekday_wy("day_int")).alias("wy"),
    )
    out = agg.withColumn("dow", wd.decode_dow("wx", "wy"))
    if legacy:
        out = out.withColumn("dow_legacy", wd.decode_dow_legacy("wx", "wy"))
    return out


def weekday_mean_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circular mean weekday of accidents per municipality, both decoding conventions."""
    acc = tb.accidents(spark, tables_dir, "municipality", "vkpv")
    return mean_weekday(acc.withColumn("day_int", wd.day_int("vkpv")), "municipality")


def coordinate_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: rows with missing, zero and off-grid coordinates, and the usable rest."""
    acc = tb.accidents(spark, tables_dir, "source_file", "x", "y")
    missing = F.col("x").isNull() | F.col("y").isNull()
    zero = ~missing & (F.col("x") == 0) & (F.col("y") == 0)
    off = ~missing & ~zero & ~tl.in_grid("x", "y")

    def n(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    out = acc.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), n(missing).alias("missing"), n(zero).alias("zero"),
        n(off).alias("off_grid"))
    return out.withColumn("usable", F.col("rows") - F.col("missing") - F.col("zero") - F.col("off_grid"))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables as views under their own names; the tests compare
# each job with the rows these statements return.

DAY_INT_SQL = (
    "CASE vkpv WHEN 'Maanantai' THEN 1 WHEN 'Tiistai' THEN 2 WHEN 'Keskiviikko' THEN 3 "
    "WHEN 'Torstai' THEN 4 WHEN 'Perjantai' THEN 5 WHEN 'Lauantai' THEN 6 "
    "WHEN 'Sunnuntai' THEN 7 ELSE 999 END"
)

# Circular mean weekday of a mean point (wx, wy), and the legacy decoding.
DOW_SQL = (
    "CASE WHEN sqrt(wx * wx + wy * wy) >= 1e-9 THEN "
    "((round(atan2(wx, wy) * 7 / (2 * pi()), 9) - 1) % 7 + 7) % 7 + 1 END"
)
DOW_LEGACY_SQL = (
    "(CASE WHEN atan2(wy, wx) < 0 THEN pi() - atan2(wy, wx) ELSE atan2(wy, wx) END) * 7 / (2 * pi()) + 1"
)

WEEKDAY_INDEX_SQL = f"SELECT accident_id, recorded_at, vkpv, {DAY_INT_SQL} AS day_int FROM accidents"

WEEKDAY_ENCODE_SQL = f"""
SELECT accident_id, recorded_at, day_int,
       CASE WHEN day_int BETWEEN 1 AND 7 THEN sin(2 * pi() * day_int / 7) END AS wx,
       CASE WHEN day_int BETWEEN 1 AND 7 THEN cos(2 * pi() * day_int / 7) END AS wy
FROM (SELECT accident_id, recorded_at, {DAY_INT_SQL} AS day_int FROM accidents)
"""

ACCIDENTS_BY_WEEKDAY_SQL = f"SELECT {DAY_INT_SQL} AS day_int, count(*) AS rows FROM accidents GROUP BY 1"

WEEKDAY_QUALITY_REPORT_SQL = f"SELECT vkpv, count(*) AS rows FROM accidents WHERE {DAY_INT_SQL} = 999 GROUP BY vkpv"

WEEKDAY_MEAN_BY_MUNICIPALITY_SQL = f"""
SELECT municipality, rows, wx, wy, {DOW_SQL} AS dow, {DOW_LEGACY_SQL} AS dow_legacy
FROM (
  SELECT municipality, count(*) AS rows,
         avg(sin(2 * pi() * d / 7)) AS wx, avg(cos(2 * pi() * d / 7)) AS wy
  FROM (SELECT municipality, {DAY_INT_SQL} AS d FROM accidents)
  WHERE d BETWEEN 1 AND 7
  GROUP BY municipality
)
"""

ACCIDENTS_CURRENT_SQL = """
SELECT * FROM accidents
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY recorded_at DESC) = 1
"""

FIRST_REPORT_PER_ACCIDENT_SQL = """
SELECT accident_id, recorded_at, vkpv, x, y FROM accidents
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY recorded_at) = 1
"""

ACCIDENT_DUPLICATE_ROWS_SQL = """
SELECT accident_id, recorded_at, count(*) AS copies
FROM accidents
GROUP BY accident_id, occurred_at, vkpv, x, y, municipality, road_type, accident_type, severity,
         killed, injured, description, recorded_at, source_file
HAVING count(*) > 1
"""

ACCIDENT_SAMPLE_FIRST_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY recorded_at, accident_id) AS INTEGER) AS position,
       accident_id, recorded_at, x, y, vkpv
FROM accidents
QUALIFY position <= 1000
"""

COORDINATE_QUALITY_REPORT_SQL = """
SELECT source_file, rows, missing, zero, off_grid, rows - missing - zero - off_grid AS usable
FROM (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS missing,
         count(*) FILTER (WHERE x = 0 AND y = 0) AS zero,
         count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT (x = 0 AND y = 0)
                          AND NOT (x >= -76000 AND x < 884000 AND y >= 6570000 AND y < 7818000)) AS off_grid
  FROM accidents GROUP BY source_file
)
"""

POINTS_TO_LONLAT_SQL = (
    "SELECT accident_id, recorded_at, lon, lat FROM ("
    + lonlat_select_sql("SELECT accident_id, recorded_at, x, y FROM accidents") + ")"
)

ACCIDENT_FEATURE_TABLE_SQL = f"""
SELECT accident_id, recorded_at, d AS day_int, [x, y, sin(2 * pi() * d / 7), cos(2 * pi() * d / 7)] AS features
FROM (SELECT accident_id, recorded_at, x, y, {DAY_INT_SQL} AS d FROM accidents WHERE x IS NOT NULL AND y IS NOT NULL)
WHERE d <> 999
"""
