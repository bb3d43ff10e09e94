"""Structured Streaming versions of the loading, labelling and counting jobs.

Every job reads new files from a landing folder, keeps its progress in a
checkpoint folder and can be stopped and restarted at any time:

* The file source records in the checkpoint which files each micro-batch
  read, so a restarted query continues with the files it has not finished.
* Outputs are idempotent per micro-batch, so a batch replayed after a
  failure changes nothing: file loads overwrite exactly their own
  file_name partitions (dynamic partition overwrite), the assignment job uses
  the exactly-once Parquet file sink, and count updates are written under
  their batch id, replacing any earlier attempt of that batch.

Landing files must hold complete delivery files (all lines of a file_name in
the same landing file), because a delivery file is parsed through its own
header line.

``trigger`` is "available_now" (process what has arrived, then stop) or a
processing-time interval such as "1 minute".
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hotgrid.functions import tiles as tl
from hotgrid.operators.follow import Centres, follow_days
from hotgrid.operators.nearest import collect_centres, nearest_centre
from hotgrid.plans.files import ACCIDENT_COLUMNS, export_lonlat_lines, load_accident_lines
from hotgrid.plans.history import utc_date
from hotgrid.sources.stored import discard, stored

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _lines_stream(spark: SparkSession, landing_dir: str, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(LINES_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(landing_dir)


def _start(writer, trigger: str, checkpoint_dir: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def accident_file_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         trigger: str = "available_now", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load accident delivery files as they land: typed rows to `out_dir/accidents`,
    rejected lines to `out_dir/quarantine`, both partitioned by file_name."""

    def load(batch: DataFrame, batch_id: int) -> None:
        load_accident_lines(batch, out_dir)

    lines = _lines_stream(spark, landing_dir, max_files_per_trigger)
    return _start(lines.writeStream.foreachBatch(load), trigger, checkpoint_dir)


def read_loaded_accidents(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/accidents").where("line_no IS NOT NULL").select(*ACCIDENT_COLUMNS)


def point_file_export_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                             trigger: str = "available_now",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Reproject point files as they land.

    Writes `out_dir/lonlat/file_name=<file>/` (LONGITUDE,LATITUDE,LABEL CSV),
    `out_dir/rows` (the same rows with file_name and line_no, Parquet) and
    `out_dir/rejects` (bad-header files and unreadable lines).
    """

    def export(batch: DataFrame, batch_id: int) -> None:
        export_lonlat_lines(batch, out_dir)

    lines = _lines_stream(spark, landing_dir, max_files_per_trigger)
    return _start(lines.writeStream.foreachBatch(export), trigger, checkpoint_dir)


def read_exported_points(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").where("line_no IS NOT NULL").select(
        "file_name", "line_no", "longitude", "latitude", "label")


def hotspot_assignment_stream(spark: SparkSession, landing_dir: str, schema: StructType, models: DataFrame,
                              model_id: int, out_dir: str, checkpoint_dir: str,
                              trigger: str = "available_now",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Label arriving accidents with the nearest centre of a 2-D model (Parquet file sink).

    The model's centres are collected once, after a size check, when the
    query starts.
    """
    ids, cen = collect_centres(models, model_id, ["x", "y"])
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    acc = r.parquet(landing_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    near = nearest_centre(ids, cen, "x", "y")
    out = acc.select("accident_id", "recorded_at", near.alias("n")).select(
        "accident_id", "recorded_at", F.col("n.cluster").alias("cluster"),
        F.sqrt(F.col("n.d2")).alias("distance"))
    return _start(out.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                  trigger, checkpoint_dir)


def tile_count_stream(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                      checkpoint_dir: str, trigger: str = "available_now",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running accident counts per level-9 sheet and UTC day of occurrence.

    A stateful streaming aggregation keeps the count of every (tile, day) in
    the state store, with no watermark: a report recorded years after the
    accident still updates its day. The key space is bounded by the sheets
    times the days covered. Each micro-batch writes the new totals of the
    keys it changed to `out_dir/batch_id=<id>`; ``read_tile_counts`` takes
    the latest total of every key.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    acc = r.parquet(landing_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros("occurred_at") / F.lit(86_400_000_000)).cast("int"))
    keyed = acc.where(F.col("occurred_at").isNotNull() & tl.in_grid("x", "y")).select(
        tl.tile_name_9("x", "y").alias("tile"), day.alias("day"))
    counts = keyed.groupBy("tile", "day").agg(F.count(F.lit(1)).alias("accidents"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _start(counts.writeStream.outputMode("update").foreachBatch(upsert), trigger, checkpoint_dir)


def read_tile_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count of every (tile, day): the total from the latest batch that changed it."""
    u = spark.read.parquet(out_dir)
    latest = F.max_by(F.col("accidents"), F.col("batch_id"))
    return u.groupBy("tile", "day").agg(latest.cast("long").alias("accidents"))


_CENTRES_SCHEMA = ("cluster int, day int, x double, y double, weight double, points long, "
                   "total_x double, total_y double, joined long")


def _write_centres(spark: SparkSession, now: Centres, out_dir: str, batch_id: int, mode: str) -> None:
    # Plain rows, since without Arrow a missing day in a pandas column does not pass as an integer.
    rows = [(int(c), now.day, *place, float(w), int(p), *total, int(n)) for c, place, w, p, total, n in zip(
        now.cluster, now.place.tolist(), now.weight, now.points, now.total.tolist(), now.joined)]
    spark.createDataFrame(rows, _CENTRES_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{out_dir}/batch_id={batch_id}")


def _read_centres(spark: SparkSession, out_dir: str, before: int | None = None) -> Centres:
    """The centres as the last batch, or the last one before batch `before`, left them."""
    kept = spark.read.schema(_CENTRES_SCHEMA + ", batch_id long").parquet(out_dir)
    if before is not None:
        kept = kept.where(F.col("batch_id") < before)
    last = kept.agg(F.max("batch_id")).first()[0]
    rows = kept.where(F.col("batch_id") == last).orderBy("cluster").toPandas()
    day = None if rows["day"].isna().all() else int(rows["day"].iloc[0])
    return Centres(rows["cluster"].to_numpy(np.int64), rows[["x", "y"]].to_numpy(float), rows["weight"].to_numpy(float), day,
                   rows[["total_x", "total_y"]].to_numpy(float), rows["joined"].to_numpy(np.int64), rows["points"].to_numpy(np.int64))


def hotspots_follow_stream(spark: SparkSession, landing_dir: str, schema: StructType, models: DataFrame, model_id: int,
                           out_dir: str, checkpoint_dir: str, half_life: float = 365.0,
                           trigger: str = "available_now", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Let a 2-D model's centres follow the accidents day by day as they are recorded, forgetting old ones.

    A report's weight halves in `half_life` days. Reports are expected in order of recorded_at; where
    micro-batches begin and end makes no difference, even within a day. Each micro-batch starts from the
    centres that the one before it wrote to `out_dir`, so a batch that is run again counts once.
    ``read_following_hotspots`` gives the centres after the last day.
    """
    _write_centres(spark, Centres.start(*collect_centres(models, model_id, ["x", "y"])), out_dir, -1, "ignore")
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    x, y = (F.when(tl.in_grid("x", "y"), F.col(c)).alias(c) for c in ("x", "y"))
    rows = r.parquet(landing_dir).select(utc_date("recorded_at").alias("date"), x, y)

    def follow(batch: DataFrame, batch_id: int) -> None:
        places = stored(batch.groupBy(F.unix_date("date").alias("day"), "x", "y").agg(F.count(F.lit(1)).alias("n")), "days")
        first, last = places.agg(F.min("day"), F.max("day")).first()
        now = _read_centres(batch.sparkSession, out_dir, batch_id)
        if last is not None:
            now = follow_days(places, now, first, last, _kept_a_day(half_life))
        _write_centres(batch.sparkSession, now, out_dir, batch_id, "overwrite")
        discard(places)

    return _start(rows.writeStream.foreachBatch(follow), trigger, checkpoint_dir)


def _kept_a_day(half_life: float) -> float:
    return 2.0 ** (-1.0 / half_life)


def read_following_hotspots(spark: SparkSession, out_dir: str, half_life: float = 365.0) -> DataFrame:
    """Centres, weights and numbers of points that ever joined, as if the last day recorded were over."""
    now = _read_centres(spark, out_dir).after(_kept_a_day(half_life))
    rows = pd.DataFrame({"cluster": now.cluster, "x": now.place[:, 0], "y": now.place[:, 1], "weight": now.weight, "points": now.points})
    return spark.createDataFrame(rows, "cluster int, x double, y double, weight double, points long")
