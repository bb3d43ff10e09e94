"""Readers for the accident tables and the columns derived from them.

Every reader selects only the columns a job needs, so the Parquet scan
prunes the rest; filters written afterwards are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions import weekday as wd

#: Text of header lines up to which they are sent to every executor, and what a row takes besides.
MAX_HEADER_BYTES = 64 << 20
HEADER_ROW_BYTES = 200


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one Parquet table from `tables_dir`, optionally keeping only `columns`."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def broadcast_headers(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """`heads`, a table derived from every file's line 1, marked for broadcast if those lines are few.

    Joining it then leaves the data lines where they are; with more headers than
    MAX_HEADER_BYTES the join shuffles both sides.
    """
    size = lines.where("line_no = 1").agg(F.sum(F.length("file_name") + F.length("line") + HEADER_ROW_BYTES)).first()[0]
    return F.broadcast(heads) if (size or 0) <= MAX_HEADER_BYTES else heads


def accidents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "accidents", *columns)


def hotspot_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hotspot_models")


def spatial_points(acc: DataFrame, *keep: str) -> DataFrame:
    """Accident rows usable for 2-D clustering: x and y both present, all rows kept."""
    return acc.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(*keep, "x", "y")


def weekday_points(acc: DataFrame, *keep: str, weight: float = 1.0) -> DataFrame:
    """Accident rows usable for 4-D clustering, with day_int, wx and wy.

    Rows need x, y and a recognised weekday name; the weekday part can be
    scaled by `weight` (metres per unit of the weekday circle).
    """
    d = wd.day_int("vkpv")
    df = (
        acc.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .withColumn("day_int", d)
        .where(F.col("day_int") != wd.UNKNOWN_DAY)
    )
    wx = wd.weekday_wx("day_int")
    wy = wd.weekday_wy("day_int")
    if weight != 1.0:
        wx = wx * F.lit(float(weight))
        wy = wy * F.lit(float(weight))
    return df.select(*keep, "day_int", "x", "y", wx.alias("wx"), wy.alias("wy"))
