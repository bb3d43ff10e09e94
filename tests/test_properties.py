"""Laws: deduplication is idempotent and partition-independent; sheets lie in their ancestors."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotgrid.functions import tiles as tl
from hotgrid.plans import accidents, tiles
from hotgrid.sources import tables as tb


def test_keep_first_is_idempotent_and_partition_independent(spark, odd):
    acc = tb.accidents(spark, odd, "accident_id", "recorded_at", "vkpv", "x", "y")
    once = accidents.keep_first(acc, ["accident_id"], ["recorded_at"])
    twice = accidents.keep_first(once, ["accident_id"], ["recorded_at"])
    shuffled = accidents.keep_first(acc.repartition(7, "vkpv"), ["accident_id"], ["recorded_at"])
    cols = ["accident_id", "recorded_at", "vkpv", "x", "y"]
    base = sorted(tuple(r) for r in once.select(*cols).collect())
    assert base == sorted(tuple(r) for r in twice.select(*cols).collect())
    assert base == sorted(tuple(r) for r in shuffled.select(*cols).collect())
    assert len(base) == acc.select("accident_id").distinct().count()


def test_keep_first_keyed_by_prefix(spark):
    # The rows (1, L41), (2, K52), (3, L41), (4, L42) keyed by sheet keep positions 1, 2, 4;
    # keyed by the sheet's first two characters they keep positions 1 and 2.
    df = spark.createDataFrame([(1, "L41"), (2, "K52"), (3, "L41"), (4, "L42")], "pos int, tile string")
    by_tile = accidents.keep_first(df, ["tile"], ["pos"])
    assert sorted(r.pos for r in by_tile.collect()) == [1, 2, 4]
    by_prefix = accidents.keep_first(df.withColumn("k", F.substring("tile", 1, 2)), ["k"], ["pos"])
    assert sorted(r.pos for r in by_prefix.collect()) == [1, 2]


def test_ancestors_contain_their_sheet(spark, small):
    anc = tiles.tile_ancestors(spark, small)
    refs = tb.read_table(spark, small, "sheet_refs", "ref_id", "tile")
    j = anc.join(refs, "ref_id")
    checks = j.select(
        "level", tl.tile_level("ancestor").alias("lv"),
        tl.tile_sw_x("ancestor").alias("ax"), tl.tile_sw_y("ancestor").alias("ay"),
        (tl.tile_sw_x("ancestor") + tl.tile_width_m("ancestor")).alias("ax1"),
        (tl.tile_sw_y("ancestor") + tl.tile_height_m("ancestor")).alias("ay1"),
        tl.tile_sw_x("tile").alias("tx"), tl.tile_sw_y("tile").alias("ty"),
        (tl.tile_sw_x("tile") + tl.tile_width_m("tile")).alias("tx1"),
        (tl.tile_sw_y("tile") + tl.tile_height_m("tile")).alias("ty1"))
    bad = checks.where(
        (F.col("lv") != F.col("level")) | (F.col("tx") < F.col("ax")) | (F.col("ty") < F.col("ay"))
        | (F.col("tx1") > F.col("ax1")) | (F.col("ty1") > F.col("ay1")))
    assert anc.count() > 0
    assert bad.count() == 0
