"""Map-sheet jobs: naming points, density maps, roll-ups and sheet geometry.

Naming is a pure projection; the counts are hash aggregations with map-side
partial aggregation, so a dense sheet (the biggest city) costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotgrid.functions import tiles as tl
from hotgrid.functions import weekday as wd
from hotgrid.functions.projection import add_lonlat, lonlat_select_sql
from hotgrid.plans.accidents import mean_weekday
from hotgrid.sources import tables as tb


#: One more than the largest id, so that ids do not run into the times put before them as digits.
ID_RANGE = "9223372036854775808"


def _sheet_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.read_table(spark, tables_dir, "sheet_refs", "ref_id", "tile", "anchor")


def tile_points(spark: SparkSession, tables_dir: str, level: int = 9) -> DataFrame:
    """The sheet at `level` holding each accident; null without coordinates or off the grid."""
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "x", "y")
    return acc.select("accident_id", "recorded_at", tl.tile_name("x", "y", level).alias("tile"))


def _tiled(spark: SparkSession, tables_dir: str, level: int, *keep: str) -> DataFrame:
    """Accident rows inside the grid, with their sheet name at `level`."""
    acc = tb.accidents(spark, tables_dir, *dict.fromkeys([*keep, "x", "y"]))
    return acc.where(tl.in_grid("x", "y")).withColumn("tile", tl.tile_name("x", "y", level))


def tiles_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct level-9 sheets with accidents, the first report in each and the row count."""
    t = _tiled(spark, tables_dir, 9, "accident_id", "recorded_at")
    # Time and id as the digits of one number: a decimal aggregates by hashing, a struct would need a sort.
    ids = F.lit(ID_RANGE).cast("decimal(20,0)")
    first = F.unix_micros("recorded_at").cast("decimal(18,0)") * ids + F.col("accident_id").cast("decimal(19,0)")
    g = t.groupBy("tile").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("rows"))
    accident = F.pmod("first", ids)
    return g.select("tile", F.timestamp_micros(((F.col("first") - accident) / ids).cast("long")).alias("first_recorded_at"),
                    accident.cast("long").alias("first_accident_id"), "rows")


def tiles_covered_at_level(spark: SparkSession, tables_dir: str, levels: tuple[int, ...] = tuple(range(10))) -> DataFrame:
    """Distinct sheets with accidents at the chosen levels, numbered in the order in which they were first touched.

    The coarser levels follow from the level-9 sheets, so the table is not read again for them.
    """
    name = F.explode(F.array(*(F.struct(F.lit(lv).alias("level"), tl.shorten_name("tile", lv).alias("name"))
                               for lv in levels))).alias("l")
    first = (tiles_covered(spark, tables_dir).select(name, F.struct("first_recorded_at", "first_accident_id").alias("f"))
             .groupBy(F.col("l.level").alias("level"), F.col("l.name").alias("tile")).agg(F.min("f").alias("f")))
    order = Window.partitionBy("level").orderBy("f")
    return first.select("level", "tile", F.row_number().over(order).cast("long").alias("seen"))


def accidents_per_tile(spark: SparkSession, tables_dir: str, level: int = 9) -> DataFrame:
    """Accident density map: rows per sheet at `level`."""
    t = _tiled(spark, tables_dir, level)
    return t.groupBy("tile").agg(F.count(F.lit(1)).alias("rows"))


def tile_hierarchy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident counts at every level 0..9 of the sheet hierarchy.

    Rows are counted once per level-9 sheet; the coarser levels roll up those
    (far fewer) counts, so the table is scanned and shuffled once.
    """
    base = accidents_per_tile(spark, tables_dir, 9)
    levels = F.explode(F.array(*[
        F.struct(F.lit(lv).alias("level"), tl.shorten_name("tile", lv).alias("name")) for lv in range(10)
    ])).alias("l")
    up = base.select(levels, "rows").select("l.level", F.col("l.name").alias("tile"), "rows")
    return up.groupBy("level", "tile").agg(F.sum("rows").cast("long").alias("rows"))


def top_tiles(spark: SparkSession, tables_dir: str, n: int = 20, level: int = 8) -> DataFrame:
    """The n sheets at `level` with the most accident rows, ties by name."""
    counts = accidents_per_tile(spark, tables_dir, level)
    top = counts.orderBy(F.desc("rows"), F.asc("tile")).limit(n)
    w = Window.orderBy(F.desc("rows"), F.asc("tile"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tile", "rows")


def accidents_in_sheet(spark: SparkSession, tables_dir: str, sheet: str = "L41") -> DataFrame:
    """Accident rows inside one named sheet (west and south edges in).

    The sheet's rectangle becomes a plain range filter on x and y, which the
    Parquet scan can use to skip row groups.
    """
    sq = spark.range(1).select(F.lit(sheet).alias("t"))
    r = sq.select(tl.tile_level("t").alias("lv"), tl.tile_sw_x("t").alias("x0"), tl.tile_sw_y("t").alias("y0"),
                  tl.tile_width_m("t").alias("w"), tl.tile_height_m("t").alias("h")).first()
    if r["lv"] < 0:
        raise ValueError(f"malformed sheet name {sheet!r}")
    x0, y0, x1, y1 = r["x0"], r["y0"], r["x0"] + r["w"], r["y0"] + r["h"]
    acc = tb.accidents(spark, tables_dir, "accident_id", "recorded_at", "x", "y")
    return acc.where((F.col("x") >= x0) & (F.col("x") < x1) & (F.col("y") >= y0) & (F.col("y") < y1))


def tile_weekday_mean(spark: SparkSession, tables_dir: str, level: int = 5) -> DataFrame:
    """Circular mean weekday of the accidents in each sheet at `level`."""
    t = _tiled(spark, tables_dir, level, "vkpv").withColumn("day_int", wd.day_int("vkpv"))
    return mean_weekday(t, "tile", legacy=False).select("tile", "rows", "wx", "wy", "dow")


def weekday_profile_per_tile(spark: SparkSession, tables_dir: str, level: int = 5) -> DataFrame:
    """Accident rows per (sheet at `level`, weekday number)."""
    t = _tiled(spark, tables_dir, level, "vkpv")
    return t.groupBy("tile", wd.day_int("vkpv").alias("day_int")).agg(F.count(F.lit(1)).alias("rows"))


def tiles_covered_approx_count(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Per municipality: exact rows and approximate distinct level-9 sheets.

    Uses DataSketches HLL sketches (2**lg_config_k registers, about 32 KB per
    group at 16), which merge map-side, so a municipality of any size
    aggregates without gathering its rows. Small sets stay in the sketch's
    exact coupon mode, so counts up to a few hundred come out exact; larger
    ones have a relative standard error of about 1.04 / 2**(lg_config_k / 2).
    Spark's HyperLogLog++ (approx_count_distinct) is not used: its linear
    counting is often off by one or two below a hundred.
    """
    t = _tiled(spark, tables_dir, 9, "municipality")
    return t.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("tile", lg_config_k)).cast("long").alias("tiles"))


def tile_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested sheet name with its level, -1 when malformed or null."""
    s = _sheet_refs(spark, tables_dir)
    return s.select("ref_id", "tile", tl.tile_level("tile").alias("level"))


def tile_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width and height in metres of each requested sheet; null when malformed."""
    s = _sheet_refs(spark, tables_dir)
    return s.select("ref_id", tl.tile_width_m("tile").alias("width_m"), tl.tile_height_m("tile").alias("height_m"))


def tile_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of the requested anchor of each requested sheet (null anchor = south-west)."""
    s = _sheet_refs(spark, tables_dir)
    x, y = tl.tile_anchor_xy("tile", "anchor")
    return s.select("ref_id", x.alias("x"), y.alias("y"))


def tile_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid requested sheet expanded to its containing sheet at each level 0..its own."""
    s = _sheet_refs(spark, tables_dir).select("ref_id", "tile", tl.tile_level("tile").alias("own"))
    s = s.where(F.col("own") >= 0)
    e = s.select("ref_id", "tile", F.explode(F.sequence(F.lit(0), F.col("own"))).alias("level"))
    return e.select("ref_id", F.col("level").cast("int").alias("level"),
                    tl.tile_ancestor("tile", F.col("level")).alias("ancestor"))


def sheet_bounds_lonlat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """South-west and north-east corners of every valid requested sheet, in degrees."""
    s = _sheet_refs(spark, tables_dir).where(tl.tile_level("tile") >= 0)
    s = s.select("ref_id", tl.tile_level("tile").alias("level"),
                 tl.tile_sw_x("tile").alias("x0"), tl.tile_sw_y("tile").alias("y0"),
                 (tl.tile_sw_x("tile") + tl.tile_width_m("tile")).alias("x1"),
                 (tl.tile_sw_y("tile") + tl.tile_height_m("tile")).alias("y1"))
    s = add_lonlat(s, "x0", "y0", "lon_sw", "lat_sw")
    s = add_lonlat(s, "x1", "y1", "lon_ne", "lat_ne")
    return s.select("ref_id", "level", "lon_sw", "lat_sw", "lon_ne", "lat_ne")


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables as views under their own names; the tests compare
# each job with the rows these statements return.

# Cell indexes (i, j) of the 3 km grid for rows inside the grid, else NULL.
CELLS_SQL = """
SELECT *,
  CASE WHEN x >= -76000 AND x < 884000 AND y >= 6570000 AND y < 7818000
       THEN CAST(floor((x + 460000) / 3000) AS BIGINT) END AS i,
  CASE WHEN x >= -76000 AND x < 884000 AND y >= 6570000 AND y < 7818000
       THEN CAST(floor((y - 6570000) / 3000) AS BIGINT) END AS j
FROM {source}
"""

# Level-9 sheet name from the cell indexes.
NAME9_SQL = """
substr('KLMNPQRSTUVWX', CAST(j // 32 + 1 AS INTEGER), 1) || CAST(i // 64 AS VARCHAR)
|| CAST(1 + 2 * ((i >> 5) % 2) + (j >> 4) % 2 AS VARCHAR)
|| CAST(1 + 2 * ((i >> 4) % 2) + (j >> 3) % 2 AS VARCHAR)
|| CAST(1 + 2 * ((i >> 3) % 2) + (j >> 2) % 2 AS VARCHAR)
|| substr('ABCDEFGH', CAST(2 * ((i >> 1) % 4) + (j >> 1) % 2 + 1 AS INTEGER), 1)
|| CAST(1 + 2 * (i % 2) + j % 2 AS VARCHAR)
"""


def name_at_level_sql(name9: str, level: int) -> str:
    """SQL for the level-`level` name derived from a level-9 name expression."""
    if level == 9:
        return name9
    keep = 2 + level // 2
    if level % 2 == 0:
        return f"left({name9}, {keep})"
    return (f"left({name9}, {keep}) || CASE WHEN substr({name9}, {keep + 1}, 1) "
            f"IN ('1', '2', 'A', 'B', 'C', 'D') THEN 'L' ELSE 'R' END")


TILED_ACCIDENTS_SQL = f"SELECT *, {NAME9_SQL} AS tile9 FROM ({CELLS_SQL.format(source='accidents')}) WHERE i IS NOT NULL"

TILE_POINTS_SQL = f"""
SELECT accident_id, recorded_at, CASE WHEN i IS NOT NULL THEN {NAME9_SQL} END AS tile
FROM ({CELLS_SQL.format(source='accidents')})
"""

ACCIDENTS_PER_TILE_SQL = f"SELECT tile9 AS tile, count(*) AS rows FROM ({TILED_ACCIDENTS_SQL}) GROUP BY 1"

TILES_COVERED_SQL = f"""
SELECT tile9 AS tile, arg_min(recorded_at, (recorded_at, accident_id)) AS first_recorded_at,
       arg_min(accident_id, (recorded_at, accident_id)) AS first_accident_id, count(*) AS rows
FROM ({TILED_ACCIDENTS_SQL}) GROUP BY 1
"""

TILE_HIERARCHY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {lv} AS level, {name_at_level_sql('tile9', lv)} AS tile, count(*) AS rows "
    f"FROM ({TILED_ACCIDENTS_SQL}) GROUP BY 2"
    for lv in range(10)
)

TOP_TILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, tile) AS INTEGER) AS rank, tile, rows
FROM (SELECT {name_at_level_sql('tile9', 8)} AS tile, count(*) AS rows FROM ({TILED_ACCIDENTS_SQL}) GROUP BY 1)
QUALIFY rank <= 20
"""

ACCIDENTS_IN_SHEET_SQL = """
SELECT accident_id, recorded_at, x, y FROM accidents
WHERE x >= 308000 AND x < 404000 AND y >= 6666000 AND y < 6714000
"""

WEEKDAY_PROFILE_PER_TILE_SQL = f"""
SELECT {name_at_level_sql('tile9', 5)} AS tile,
       CASE vkpv WHEN 'Maanantai' THEN 1 WHEN 'Tiistai' THEN 2 WHEN 'Keskiviikko' THEN 3
                 WHEN 'Torstai' THEN 4 WHEN 'Perjantai' THEN 5 WHEN 'Lauantai' THEN 6
                 WHEN 'Sunnuntai' THEN 7 ELSE 999 END AS day_int,
       count(*) AS rows
FROM ({TILED_ACCIDENTS_SQL}) GROUP BY 1, 2
"""

# A valid sheet name (RE2: $ matches only at the very end) and its level.
VALID_NAME_SQL = "regexp_full_match(tile, '[KLMNP-X][2-6]([1-4]{0,3}[LR]?|[1-4]{3}[A-H][1-4]?)')"
LEVEL_SQL = (
    f"CASE WHEN tile IS NULL OR NOT {VALID_NAME_SQL} THEN -1 WHEN length(tile) = 7 THEN 9 "
    "WHEN right(tile, 1) IN ('L', 'R') THEN 2 * (length(tile) - 2) - 1 ELSE 2 * (length(tile) - 2) END"
)

TILE_LEVELS_SQL = f"SELECT ref_id, tile, CAST({LEVEL_SQL} AS INTEGER) AS level FROM sheet_refs"

TILE_SIZES_SQL = f"""
SELECT ref_id,
  CAST(CASE WHEN lv >= 0 THEN [192, 96, 96, 48, 48, 24, 24, 12, 6, 3][lv + 1] * 1000 END AS INTEGER) AS width_m,
  CAST(CASE WHEN lv >= 0 THEN [96, 96, 48, 48, 24, 24, 12, 12, 6, 3][lv + 1] * 1000 END AS INTEGER) AS height_m
FROM (SELECT ref_id, {LEVEL_SQL} AS lv FROM sheet_refs)
"""

TILE_ANCESTORS_SQL = f"""
SELECT ref_id, CAST(l AS INTEGER) AS level,
  CASE WHEN l = lv THEN tile
       WHEN l % 2 = 0 THEN left(tile, CAST(2 + l // 2 AS INTEGER))
       ELSE left(tile, CAST(2 + l // 2 AS INTEGER))
            || CASE WHEN substr(tile, CAST(3 + l // 2 AS INTEGER), 1) IN ('1', '2', 'A', 'B', 'C', 'D', 'L')
                    THEN 'L' ELSE 'R' END END AS ancestor
FROM (SELECT ref_id, tile, {LEVEL_SQL} AS lv FROM sheet_refs), range(0, 10) AS r(l)
WHERE lv >= 0 AND l <= lv
"""

TILE_WEEKDAY_MEAN_SQL = f"""
SELECT tile, rows, wx, wy,
  CASE WHEN sqrt(wx * wx + wy * wy) >= 1e-9 THEN ((round(atan2(wx, wy) * 7 / (2 * pi()), 9) - 1) % 7 + 7) % 7 + 1 END AS dow
FROM (
  SELECT {name_at_level_sql('tile9', 5)} AS tile, count(*) AS rows,
         avg(sin(2 * pi() * d / 7)) AS wx, avg(cos(2 * pi() * d / 7)) AS wy
  FROM (SELECT tile9, CASE vkpv WHEN 'Maanantai' THEN 1 WHEN 'Tiistai' THEN 2 WHEN 'Keskiviikko' THEN 3
                      WHEN 'Torstai' THEN 4 WHEN 'Perjantai' THEN 5 WHEN 'Lauantai' THEN 6
                      WHEN 'Sunnuntai' THEN 7 ELSE 999 END AS d FROM ({TILED_ACCIDENTS_SQL}))
  WHERE d <> 999 GROUP BY 1
)
"""

# Exact distinct counts; the job's sketch estimate must equal them while counts stay small.
TILES_COVERED_EXACT_COUNT_SQL = f"""
SELECT municipality, count(*) AS rows, count(DISTINCT tile9) AS tiles FROM ({TILED_ACCIDENTS_SQL}) GROUP BY municipality
"""

# Level, south-west corner and size of every valid requested sheet.
def _offset_sql(axis: int) -> str:
    """SQL for the kilometres between a sheet's south-west corner and that of its level-0 sheet."""
    terms, width = [], tl.WIDTH_KM[0]
    for place, (cells, *size) in tl.CELLS.items():
        ch = f"substr(tile, {place}, 1)"
        number = f"(instr('{cells}', {ch}) - 1)"
        step = f"{number} // 2" if axis == 0 else f"{number} % 2"
        terms.append(f"CASE {ch} WHEN '' THEN 0 WHEN 'L' THEN 0 WHEN 'R' THEN {width // 2 if axis == 0 else 0} "
                     f"ELSE {size[axis]} * ({step}) END")
        width = size[0]
    return " + ".join(terms)


SHEET_GEOMETRY_SQL = f"""
SELECT ref_id, anchor, lv,
  -460000 + 1000 * (192 * CAST(substr(tile, 2, 1) AS INTEGER) + {_offset_sql(0)}) AS x0,
  6570000 + 1000 * (96 * (instr('KLMNPQRSTUVWX', substr(tile, 1, 1)) - 1) + {_offset_sql(1)}) AS y0,
  [192, 96, 96, 48, 48, 24, 24, 12, 6, 3][lv + 1] * 1000 AS w,
  [96, 96, 48, 48, 24, 24, 12, 12, 6, 3][lv + 1] * 1000 AS h
FROM (SELECT ref_id, tile, anchor, {LEVEL_SQL} AS lv FROM sheet_refs)
WHERE lv >= 0
"""

TILE_ANCHORS_SQL = f"""
WITH f AS (
  SELECT * FROM (VALUES ('sw', 0.0, 0.0), ('ll', 0.0, 0.0), ('nw', 0.0, 1.0), ('ul', 0.0, 1.0),
    ('ne', 1.0, 1.0), ('ur', 1.0, 1.0), ('se', 1.0, 0.0), ('lr', 1.0, 0.0), ('n', 0.5, 1.0), ('u', 0.5, 1.0),
    ('s', 0.5, 0.0), ('d', 0.5, 0.0), ('w', 0.0, 0.5), ('l', 0.0, 0.5), ('e', 1.0, 0.5), ('r', 1.0, 0.5),
    ('0', 0.5, 0.5), ('c', 0.5, 0.5)) AS t(anchor, fx, fy)
)
SELECT r.ref_id, CAST(g.x0 + f.fx * g.w AS DOUBLE) AS x, CAST(g.y0 + f.fy * g.h AS DOUBLE) AS y
FROM sheet_refs r LEFT JOIN ({SHEET_GEOMETRY_SQL}) g ON g.ref_id = r.ref_id
LEFT JOIN f ON f.anchor = coalesce(r.anchor, 'sw')
"""

SHEET_BOUNDS_LONLAT_SQL = (
    "SELECT ref_id, CAST(lv AS INTEGER) AS level, lon_sw, lat_sw, lon_ne, lat_ne FROM ("
    + lonlat_select_sql(
        lonlat_select_sql(
            "SELECT ref_id, lv, CAST(x0 AS DOUBLE) AS x0, CAST(y0 AS DOUBLE) AS y0, "
            f"CAST(x0 + w AS DOUBLE) AS x1, CAST(y0 + h AS DOUBLE) AS y1 FROM ({SHEET_GEOMETRY_SQL})",
            x="x0", y="y0", lon="lon_sw", lat="lat_sw"),
        x="x1", y="y1", lon="lon_ne", lat="lat_ne")
    + ")"
)

TILES_COVERED_AT_LEVEL_SQL = f"""
WITH t AS (SELECT accident_id, recorded_at, tile FROM ({TILE_POINTS_SQL}) WHERE tile IS NOT NULL),
s AS (SELECT lv AS level, recorded_at, accident_id,
        CASE WHEN lv = 9 THEN tile WHEN lv % 2 = 0 THEN substr(tile, 1, CAST(2 + lv // 2 AS INTEGER))
          ELSE substr(tile, 1, CAST(2 + lv // 2 AS INTEGER))
            || CASE WHEN substr(tile, CAST(3 + lv // 2 AS INTEGER), 1) IN ('1', '2', 'A', 'B', 'C', 'D') THEN 'L' ELSE 'R' END
        END AS tile
      FROM t, (SELECT unnest(range(10)) AS lv))
SELECT CAST(level AS INTEGER) AS level, tile,
  row_number() OVER (PARTITION BY level ORDER BY min((recorded_at, accident_id))) AS seen
FROM s GROUP BY level, tile
"""
