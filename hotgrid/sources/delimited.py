"""Read delimited text files (such as ';'-separated accident exports) with Spark's CSV reader.

Deliveries often name their columns differently, so ``read_delimited_files``
reads each file with its own header and unions the results by column name;
columns missing from a file are null. Files with the same header are read in one
scan, and large files in parts, even where quoted fields hold line breaks. Column
names are trimmed; types are inferred from the data, at the cost of an extra pass.
A column whose type differs between files gets the one that holds all its values.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, NumericType, StringType, StructType
from pyspark.sql.window import Window


def read_delimited(spark: SparkSession, path: str | list[str], sep: str = ";",
                   schema: StructType | str | None = None, encoding: str = "UTF-8",
                   multi_line: bool = True) -> DataFrame:
    """One delimited file (or files with the same header) as a DataFrame.

    Quoted fields may hold the separator, doubled quotes and, with `multi_line`,
    line breaks. Without it, large files are read in parts.
    """
    r = (spark.read.option("sep", sep).option("header", True).option("quote", '"').option("escape", '"')
         .option("multiLine", multi_line).option("encoding", encoding).option("mode", "PERMISSIVE"))
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    df = r.csv(path)
    return df.select(*[F.col(f"`{c}`").alias(c.strip()) for c in df.columns])


def common_type(a: DataType, b: DataType) -> DataType:
    """The type that holds the values of both as written: long or double for numbers, else text."""
    if a == b:
        return a
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        return DoubleType() if DoubleType() in (a, b) else LongType()
    return StringType()


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of text files with their file, the part of it that was read at once, and their order there."""
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), "value")


def data_records(lines: DataFrame) -> DataFrame:
    """Records after each file's header line, from its lines (source_path, part, place, value).

    A line continues a record if the quotes before it in its file are odd in number. Each
    part of a file counts its own; a small table of the parts then tells with how many
    each of them starts. Only records of several lines are gathered by a shuffle of their own.
    """
    here = Window.partitionBy("source_path", "part").orderBy("place")
    before = Window.partitionBy("source_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2
    body = lines.withColumn("nth", F.row_number().over(here)).where("part > 0 OR nth > 1").drop("nth")
    counted = body.withColumn("odd", odd).withColumn(
        "opened", F.coalesce(F.sum("odd").over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2)

    def last_start(opened: int):
        return F.max(F.when(F.col("opened") == opened, F.col("place")))

    parts = (counted.groupBy("source_path", "part")
             .agg(F.sum("odd").alias("odd"), last_start(0).alias("closed"), last_start(1).alias("open"))
             .withColumn("state", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
             .withColumn("start", F.when(F.col("state") == 0, F.col("closed")).otherwise(F.col("open")))
             .select("source_path", "part", "state", F.last("start", True).over(before).alias("carried")))
    starts = F.col("opened") == F.col("state")
    known = counted.join(parts, ["source_path", "part"]).withColumn("starts", starts)
    whole = F.col("starts") & (F.col("odd") == 0)
    split = known.withColumn("record", F.coalesce(
        F.last(F.when(F.col("starts"), F.col("place")), True).over(here), "carried")).where(~whole)
    joined = split.groupBy("source_path", "record").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "place", "value"))),
                                 lambda r: r["value"]), "\n").alias("value"))
    return known.where(whole).select("source_path", "value").union(joined.select("source_path", "value"))


def _column_types(records: DataFrame, width: int, sep: str) -> list[DataType]:
    """Types that Spark's CSV reader infers for the columns of headless records."""
    spark = records.sparkSession
    # A first record of empty fields sets the number of columns and has no say in their types.
    blank = spark.createDataFrame([(sep.join(['""'] * width),)], "value string")
    text = getattr(blank.union(records.select("value"))._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark.read.options(sep=sep, quote='"', escape='"', inferSchema=True)
    return [f.dataType for f in DataFrame(reader._jreader.csv(text), spark).schema]


def read_delimited_files(spark: SparkSession, paths: Iterable[str], sep: str = ";",
                         with_file_name: bool = True) -> DataFrame:
    """Files with their own headers, unioned by column name (missing columns null).

    Each file may have its own columns and order; a column that is text in one
    file is text in all.
    """
    paths = list(paths)
    if not paths:
        raise ValueError("no files given")
    first = _lines(spark, paths).where("part = 0").groupBy("source_path").agg(F.min_by("value", "place").alias("header"))
    alike = defaultdict(list)
    for row in first.collect():
        alike[row["header"].rstrip("\r")].append(unquote(row["source_path"]))
    found, types = [], {}
    for header, files in alike.items():
        names = [n.strip() for n in next(csv.reader([header], delimiter=sep), [])]
        records = data_records(_lines(spark, files)).select(
            "source_path", F.regexp_replace("value", "\r\\z", "").alias("value")).where("value <> ''")
        found.append((names, records))
        for name, kind in zip(names, _column_types(records, len(names), sep)):
            types[name] = common_type(types.get(name, kind), kind)
    parts = []
    for names, records in found:
        schema = ", ".join(f"`{n.replace('`', '``')}` {types[n].simpleString()}" for n in names)
        row = F.from_csv("value", schema, {"sep": sep, "quote": '"', "escape": '"'}).alias("r")
        parts.append(records.select("source_path", row).select("r.*", *["source_path"] * with_file_name))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
