"""Known answers and properties of the weekday, sheet and projection expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hotgrid.functions import tiles as tl
from hotgrid.functions import weekday as wd

DAYS = ["Maanantai", "Tiistai", "Keskiviikko", "Torstai", "Perjantai", "Lauantai", "Sunnuntai"]


def test_weekday_known_answers(spark):
    # Made-up weekday spellings, including ones that must not match.
    names = DAYS + ["maanantai", "", None, " Maanantai", "Måndag", "Ma"]
    df = spark.createDataFrame([(n,) for n in names], "vkpv string")
    df = df.withColumn("d", wd.day_int("vkpv")).withColumns({
        "wx": wd.weekday_wx("d"), "wy": wd.weekday_wy("d")})
    df = df.withColumns({"dow": wd.decode_dow("wx", "wy"), "legacy": wd.decode_dow_legacy("wx", "wy")})
    got = {r.vkpv: r for r in df.collect()}
    legacy = [1.75, 4.75, 5.75, 6.75, 7.75, 3.75, 2.75]
    for i, n in enumerate(DAYS, start=1):
        assert got[n].d == i
        assert got[n].dow == pytest.approx(i, abs=1e-12)
        assert got[n].legacy == pytest.approx(legacy[i - 1], abs=1e-9)
    for n in names[7:]:
        assert got[n].d == 999
        assert got[n].wx is None and got[n].dow is None


def test_decode_is_scale_free_and_null_at_origin(spark):
    rows = [(0.3, -0.4), (3.0, -4.0), (0.0, 0.0), (1e-12, 0.0)]
    df = spark.createDataFrame(rows, "wx double, wy double").select(wd.decode_dow("wx", "wy").alias("d"))
    d = [r.d for r in df.collect()]
    assert d[0] == pytest.approx(d[1], abs=1e-12)
    assert d[2] is None and d[3] is None
    assert 1 <= d[0] < 8


# x, y, expected level-9 sheet (None off the grid)
POINT_TILES = [
    (353000, 6672000, "L4113H3"),
    (355999.9, 6674999.9, "L4113H3"),
    (356000, 6672000, "L4131B1"),
    (499999, 6570000, "K4333G3"),
    (500000, 6570000, "K5111A1"),
    (-76000, 6570000, "K2111A1"),
    (883999, 7817999, "X6444H4"),
    (500000, 6569999, None),
    (884000, 6570000, None),
    (None, 6570000, None),
]


def test_point_tiles(spark):
    df = spark.createDataFrame([(float(x) if x is not None else None, float(y)) for x, y, _ in POINT_TILES],
                               "x double, y double")
    got = [r.t for r in df.select(tl.tile_name_9("x", "y").alias("t")).collect()]
    assert got == [t for _, _, t in POINT_TILES]


# level, ancestor of L4113H3, south-west x, y, width, height
LINEAGE = [
    (0, "L4", 308000, 6666000, 192000, 96000),
    (1, "L4L", 308000, 6666000, 96000, 96000),
    (2, "L41", 308000, 6666000, 96000, 48000),
    (3, "L41L", 308000, 6666000, 48000, 48000),
    (4, "L411", 308000, 6666000, 48000, 24000),
    (5, "L411R", 332000, 6666000, 24000, 24000),
    (6, "L4113", 332000, 6666000, 24000, 12000),
    (7, "L4113R", 344000, 6666000, 12000, 12000),
    (8, "L4113H", 350000, 6672000, 6000, 6000),
    (9, "L4113H3", 353000, 6672000, 3000, 3000),
]


def test_sheet_lineage_and_geometry(spark):
    df = spark.createDataFrame([("L4113H3",)], "t string")
    df = df.select(F.explode(F.sequence(F.lit(0), F.lit(9))).alias("lv"), "t")
    df = df.select("lv", tl.tile_ancestor("t", F.col("lv")).alias("a"))
    df = df.select("lv", "a", tl.tile_level("a").alias("level"), tl.tile_sw_x("a").alias("x"),
                   tl.tile_sw_y("a").alias("y"), tl.tile_width_m("a").alias("w"), tl.tile_height_m("a").alias("h"))
    got = sorted((r.lv, r.a, r.x, r.y, r.w, r.h, r.level) for r in df.collect())
    assert got == [(lv, a, x, y, w, h, lv) for lv, a, x, y, w, h in LINEAGE]
    centre = spark.createDataFrame([("L4113H3", "c"), ("L4113H3", "ne"), ("L4113H3", None), ("L4113H3", "x")],
                                   "t string, a string")
    cx, cy = tl.tile_anchor_xy("t", "a")
    assert [(r.x, r.y) for r in centre.select(cx.alias("x"), cy.alias("y")).collect()] == [
        (354500.0, 6673500.0), (356000.0, 6675000.0), (353000.0, 6672000.0), (None, None)]


def test_malformed_sheet_names(spark):
    # Deliberately malformed sheet names.
    bad = ["L", "O4", "L7", "l4", "L41A", "L4131AR", "L4\n", "KL", " L4", "", None]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    got = df.select(tl.tile_level("t").alias("lv"), tl.tile_width_m("t").alias("w"),
                    tl.tile_sw_x("t").alias("x")).collect()
    assert all(r.lv == -1 and r.w is None and r.x is None for r in got)


def test_every_cell_lies_in_its_sheets(spark):
    """For every 3 km cell of the grid: its name at each level is valid and contains the cell."""
    cells = spark.range(0, 320 * 416).select((F.col("id") / 416).cast("long").alias("i"),
                                             (F.col("id") % 416).alias("j"))
    pts = cells.select(
        (F.lit(-460000.0) + F.col("i").cast("double") * 3000 + 1500 + 192000 * 2).alias("x"),
        (F.lit(6570000.0) + F.col("j").cast("double") * 3000 + 1500).alias("y"))
    names = F.array(*[tl.tile_name("x", "y", lv) for lv in range(10)])
    checks = pts.select("x", "y", F.posexplode(names).alias("want", "t")).select(
        "x", "y", "want", tl.tile_level("t").alias("lv"), tl.tile_sw_x("t").alias("x0"),
        tl.tile_sw_y("t").alias("y0"), tl.tile_width_m("t").alias("w"), tl.tile_height_m("t").alias("h"))
    bad = checks.where(
        (F.col("lv") != F.col("want")) | (F.col("x") < F.col("x0")) | (F.col("x") >= F.col("x0") + F.col("w"))
        | (F.col("y") < F.col("y0")) | (F.col("y") >= F.col("y0") + F.col("h"))).count()
    assert bad == 0
    n9 = pts.select(tl.tile_name("x", "y", 9).alias("t")).distinct().count()
    assert n9 == 320 * 416


# x, y, lon, lat from the projection's known values
PROJECTION = [
    (500000, 6651411.190240, 27, 60),
    (500000, 7765873.135364, 27, 70),
    (353000, 6672000, 24.351391951, 60.158400010),
    (650572, 6874423, 29.872818607, 61.972259680),
    (500580, 7740040, 27.015027995, 69.768345148),
]
