"""Parse raw comma-separated point files (x, y[, label, ...]) delivered as a table of lines.

A file is accepted when its line 1, split on ',', starts with the fields x
and y (trimmed, any case). In an accepted file every later line is trimmed
and split on ','; a line with fewer than two fields, or a repeat of the x,y
header, is dropped; a line whose x or y is not a decimal number is rejected;
the rest are kept as (x, y, label) with the third field trimmed as label
(empty stays empty, absent is null). Further fields are ignored.

Everything is a native expression on each line; the verdict on each file's header
is sent to its lines, so files of any size are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.text import strip
from hotgrid.sources.tables import broadcast_headers

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

KEPT = "kept"
DROPPED = "dropped"
REJECTED = "rejected"


def _is_xy(fields: Column) -> Column:
    return (F.lower(strip(F.get(fields, 0))) == "x") & (F.lower(strip(F.get(fields, 1))) == "y")


def header_verdicts(lines: DataFrame) -> DataFrame:
    """One row per file that has a line 1: file_name, header_ok and the header line as stored."""
    h = lines.where(F.col("line_no") == 1)
    f = F.split(F.col("line"), ",", -1)
    ok = F.coalesce((F.size(f) >= 2) & _is_xy(f), F.lit(False))
    return h.select("file_name", ok.alias("header_ok"), F.col("line").alias("header_line"))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Lines 2.. of all files with header_ok, their file's verdict (null without a line 1)."""
    heads = header_verdicts(lines).select("file_name", "header_ok")
    cores = lines.sparkSession.sparkContext.defaultParallelism
    body = lines.where(F.col("line_no") > 1)
    if body.rdd.getNumPartitions() < cores:
        body = body.repartition(cores)
    return body.join(broadcast_headers(lines, heads), "file_name", "left")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines 2.. of accepted files with status kept / dropped / rejected and parsed values."""
    return _classified(judged_lines(lines).where("header_ok"))


def _classified(body: DataFrame) -> DataFrame:
    fields = F.split(strip(F.col("line")), ",", -1)
    b = body.select("file_name", "line_no", "line", "header_ok", fields.alias("f"))
    xs = strip(F.get(F.col("f"), 0))
    ys = strip(F.get(F.col("f"), 1))
    status = (
        F.when((F.size("f") < 2) | _is_xy(F.col("f")), F.lit(DROPPED))
        .when(xs.rlike(NUMBER_PATTERN) & ys.rlike(NUMBER_PATTERN), F.lit(KEPT))
        .otherwise(F.lit(REJECTED))
    )
    return b.select(
        "file_name", "line_no", "line", "header_ok", status.alias("status"),
        F.when(status == KEPT, xs.cast("double")).alias("x"),
        F.when(status == KEPT, ys.cast("double")).alias("y"),
        F.when(status == KEPT, strip(F.get(F.col("f"), 2))).alias("label"),
    )


def kept_points(classified: DataFrame) -> DataFrame:
    """Kept lines as typed rows: file_name, line_no, x, y, label."""
    return classified.where(F.col("status") == KEPT).select("file_name", "line_no", "x", "y", "label")


def rejects(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Bad-header files (as their line 1) and unreadable data lines, with the reason."""
    bad = header_verdicts(lines).where(~F.col("header_ok")).select(
        "file_name", F.lit(1).cast("long").alias("line_no"), F.col("header_line").alias("line"),
        F.lit("bad_header").alias("reason"))
    rej = classified.where(F.col("status") == REJECTED).select(
        "file_name", "line_no", "line", F.lit("bad_number").alias("reason"))
    return bad.unionByName(rej)


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: header validity, all lines, and kept / dropped / rejected counts (0 for refused files)."""
    heads = header_verdicts(lines).select("file_name", "header_ok", F.lit(1).alias("header_lines"))

    def n(s):
        return F.count_if(F.col("header_ok") & (F.col("status") == s))

    per = _classified(judged_lines(lines)).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), n(KEPT).alias("kept"), n(DROPPED).alias("dropped"), n(REJECTED).alias("rejected"))
    return heads.join(per, "file_name", "full").select(
        "file_name", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        (F.coalesce("header_lines", F.lit(0)) + F.coalesce("data_lines", F.lit(0))).alias("lines"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("kept", "dropped", "rejected")])


def format_g12(v) -> Column:
    """A number with 12 significant digits, trailing zeros dropped (printf %.12g)."""
    s = F.format_string("%.12g", v)
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    return F.regexp_replace(s, r"\.(e|$)", "$1")


def default_label(lon, lat) -> Column:
    """'(lon,lat)' at 12 significant digits: the label of a point given without one."""
    return F.concat(F.lit("("), format_g12(lon), F.lit(","), format_g12(lat), F.lit(")"))
