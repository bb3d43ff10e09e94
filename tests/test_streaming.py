"""Streaming jobs equal their batch counterparts across stops and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotgrid.plans import files, models, tiles
from hotgrid.sources import tables as tb
from hotgrid.streaming import jobs
from tests.compare import assert_same_rows


def _land(df, landing, cond):
    df.where(cond).coalesce(1).write.mode("append").parquet(landing)


def test_accident_file_stream_survives_restart(spark, odd, scratch):
    lines = tb.read_table(spark, odd, "accident_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(lines, landing, F.col("file_name") == names[0])
    jobs.accident_file_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = jobs.read_loaded_accidents(spark, out).count()
    for n in names[1:]:
        _land(lines, landing, F.col("file_name") == n)
    jobs.accident_file_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    jobs.accident_file_stream(spark, landing, out, ckpt).awaitTermination()
    got = jobs.read_loaded_accidents(spark, out)
    batch, _ = files.load_accident_lines(lines, f"{scratch}/batch")
    assert 0 < first < got.count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def test_point_file_stream_equals_batch(spark, small, scratch):
    lines = tb.read_table(spark, small, "point_lines")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(lines, landing, F.lit(True))
    jobs.point_file_export_stream(spark, landing, out, ckpt).awaitTermination()
    got = jobs.read_exported_points(spark, out)
    batch = files.lonlat_rows(files.pf.kept_points(files.pf.classify_lines(lines)))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def _land_accidents_in_two_waves(spark, tables_dir, landing, run):
    acc = tb.accidents(spark, tables_dir)
    cut = acc.select(F.percentile_approx(F.unix_micros("recorded_at"), 0.5)).first()[0]
    early = F.unix_micros("recorded_at") <= cut
    acc.where(early).sortWithinPartitions("recorded_at").coalesce(1).write.mode("append").parquet(landing)
    run(acc.schema)
    acc.where(~early).sortWithinPartitions("recorded_at").coalesce(1).write.mode("append").parquet(landing)
    run(acc.schema)


def test_tile_count_stream_counts_late_rows(spark, odd, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land_accidents_in_two_waves(spark, odd, landing, lambda schema: jobs.tile_count_stream(
        spark, landing, schema, out, ckpt).awaitTermination())
    got = jobs.read_tile_counts(spark, out)
    acc = tb.accidents(spark, odd).where(F.col("occurred_at").isNotNull())
    batch = tiles._tiled(spark, odd, 9, "occurred_at").where(F.col("occurred_at").isNotNull()).groupBy(
        "tile", F.to_date("occurred_at").alias("day")).agg(F.count(F.lit(1)).alias("accidents"))
    assert acc.count() > 0
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def test_hotspot_assignment_stream_equals_batch(spark, small, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    model = tb.hotspot_models(spark, small)
    _land_accidents_in_two_waves(spark, small, landing, lambda schema: jobs.hotspot_assignment_stream(
        spark, landing, schema, model, 1, out, ckpt).awaitTermination())
    got = spark.read.parquet(out)
    batch = models.assign_nearest_hotspot(spark, small, model_id=1)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])
