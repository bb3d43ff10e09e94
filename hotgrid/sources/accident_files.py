"""Parse raw ';'-separated accident files delivered as a table of lines.

Each delivery file is a set of rows (file_name, line_no, line). Line 1 is the
file's own header: files name their fields in different orders and cases,
so every data line is read through its file's header. The header rows are
parsed once per file and sent to the data lines, which stay where they are, so a
single huge delivery never lands in one task.

Rules:

* one trailing carriage return is removed from every line;
* the header is split on ';'; names are compared ignoring case and outer
  white space, and must name tunnus, X, Y and Vkpv exactly once each;
* data lines are split on ';' outside double quotes; quotes are removed and
  a doubled quote inside quotes stands for one;
* blank lines and repeats of the header (ignoring case and white space) are
  skipped;
* a data line is rejected for the first of: field_count (not the header's
  number of fields), bad_id (tunnus not an integer), bad_number (X or Y
  neither empty nor a number, a decimal comma counting as a point); every
  line of a file with a bad header is rejected as bad_header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.text import is_blank, strip, without_space
from hotgrid.sources.tables import broadcast_headers

# Header names the loader maps, lower case.
REQUIRED_FIELDS = ("tunnus", "x", "y", "vkpv")
OPTIONAL_FIELDS = ("kunta", "pvm")

# One field of a data line, matched with the ';' before it (the line gets a leading ';'):
# runs of characters other than ';' and '"', double-quoted runs (with "" escapes), or a
# stray quote. Possessive quantifiers keep the match linear in the line length.
FIELD_PATTERN = r';((?:[^;"]++|"(?:[^"]++|"")*+"|")*+)'
# A quoted run within a field; what it holds is kept.
QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_FORMAT = "d.M.yyyy"

STATUS_ACCEPTED = "accepted"
STATUS_SKIPPED = "skipped"
STATUS_REJECTED = "rejected"


def strip_cr(line) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_quoted(line: Column) -> Column:
    """Fields of a ';'-separated line, honouring double quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.contains('"'), F.regexp_replace(F.regexp_replace(f, QUOTED_PATTERN, "$1"), '""', '"')).otherwise(f))


def normalise(line: Column) -> Column:
    """Lower case without any white space; used to spot repeated header lines."""
    return F.lower(without_space(line))


def _equals(value: str):
    return lambda n: n == F.lit(value)


def spread(lines: DataFrame) -> DataFrame:
    """Lines spread over at least as many partitions as the cluster has cores.

    Parsing is per line and CPU-bound; a small table scanned as one
    partition would otherwise be parsed by a single task. Large tables
    already scan as many partitions and are left as they are.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def header_info(lines: DataFrame) -> DataFrame:
    """One row per file: header validity, field count and the position of each mapped field."""
    h = lines.where(F.col("line_no") == 1).select(
        "file_name", strip_cr(F.col("line")).alias("header"))
    names = F.transform(F.split(F.col("header"), ";", -1), lambda n: F.lower(strip(n)))
    h = h.select("file_name", "header", names.alias("names"))
    once = [F.array_size(F.filter("names", _equals(f))) == 1 for f in REQUIRED_FIELDS]
    ok = once[0]
    for c in once[1:]:
        ok = ok & c
    cols = {
        "header_ok": ok,
        "n_fields": F.size("names"),
        "header_key": normalise(F.col("header")),
    }
    for f in REQUIRED_FIELDS + OPTIONAL_FIELDS:
        cols[f"pos_{f}"] = F.array_position("names", f).cast("int")
    return h.select("file_name", "names", *[v.alias(k) for k, v in cols.items()])


def _field(name: str) -> Column:
    pos = F.col(f"pos_{name}")
    return F.when(pos > 0, F.get(F.col("fields"), pos - 1))


def _number(v: Column) -> Column:
    return F.regexp_replace(strip(v), ",", ".")


def _bad_number(v: Column) -> Column:
    return (v != "") & ~v.rlike(NUMBER_PATTERN)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header, with its fields, status and reject reason.

    Columns: file_name, line_no, line, text (without the trailing CR),
    fields, status (accepted / skipped / rejected), reason, plus the header
    positions needed to type the accepted fields.
    """
    heads = header_info(lines)
    body = spread(lines.where(F.col("line_no") > 1)).select(
        "file_name", "line_no", "line", strip_cr(F.col("line")).alias("text"))
    j = body.join(broadcast_headers(lines, heads), "file_name", "left")
    j = j.withColumn("fields", split_quoted(F.col("text")))
    blank = is_blank(F.col("text"))
    repeat = _repeats_header(F.col("text"), F.col("header_key"))
    x = _number(_field("x"))
    y = _number(_field("y"))
    tunnus = strip(_field("tunnus"))
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(F.size("fields") != F.col("n_fields"), F.lit("field_count"))
        .when(~tunnus.rlike(INTEGER_PATTERN) | tunnus.try_cast("bigint").isNull(), F.lit("bad_id"))
        .when(_bad_number(x) | _bad_number(y), F.lit("bad_number"))
    )
    skipped = blank | F.coalesce(repeat, F.lit(False))
    j = j.withColumns({"_skip": skipped, "_reason": reason})
    status = (
        F.when(F.col("_skip"), F.lit(STATUS_SKIPPED))
        .when(F.col("_reason").isNotNull(), F.lit(STATUS_REJECTED))
        .otherwise(F.lit(STATUS_ACCEPTED))
    )
    return j.withColumns({
        "status": status,
        "reason": F.when(~F.col("_skip"), F.col("_reason")),
    }).drop("_skip", "_reason")


def _repeats_header(text: Column, header_key: Column) -> Column:
    """Whether a line equals its file's header, ignoring case and white space.

    The full comparison strips every white-space character, so it runs only
    for lines whose first non-blank character matches the header's.
    """
    first = F.lower(F.regexp_extract(text, r"^(?U)\s*(\S)", 1))
    return F.when(first == F.substring(header_key, 1, 1), normalise(text) == header_key).otherwise(F.lit(False))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed accident rows."""
    a = classified.where(F.col("status") == STATUS_ACCEPTED)
    x = _number(_field("x"))
    y = _number(_field("y"))
    kunta = strip(_field("kunta"))
    pvm = strip(_field("pvm"))
    return a.select(
        "file_name", "line_no",
        strip(_field("tunnus")).cast("bigint").alias("accident_id"),
        _field("vkpv").alias("vkpv"),
        F.when(x != "", x.cast("double")).alias("x"),
        F.when(y != "", y.cast("double")).alias("y"),
        F.when(kunta.rlike(INTEGER_PATTERN), kunta.try_cast("int")).alias("municipality"),
        F.when(pvm.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"),
               F.try_to_date(pvm, DATE_FORMAT)).alias("occurred_date"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines as stored, with the reason."""
    return classified.where(F.col("status") == STATUS_REJECTED).select("file_name", "line_no", "line", "reason")


def file_report(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: header validity and counts of all, accepted, skipped and rejected lines."""
    heads = header_info(lines).select("file_name", "header_ok", F.lit(1).alias("header_lines"))

    def n(s):
        return F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("long")

    per = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        n(STATUS_ACCEPTED).alias("accepted"), n(STATUS_SKIPPED).alias("skipped"),
        n(STATUS_REJECTED).alias("rejected"))
    return heads.join(per, "file_name", "full").select(
        "file_name", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        (F.coalesce("header_lines", F.lit(0)) + F.coalesce("data_lines", F.lit(0))).alias("lines"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accepted", "skipped", "rejected")])


def infer_schema(lines: DataFrame) -> DataFrame:
    """Per file and header position: the field name and a type inferred from the values.

    Values come from data lines with exactly the header's field count that
    are not blank or a repeated header. The type is int when every non-empty
    value is a 32-bit integer, else bigint for 64-bit integers, else double
    for decimal numbers with '.' as the point, else string; string also when
    every value is empty.
    """
    heads = header_info(lines)
    body = spread(lines.where(F.col("line_no") > 1)).select("file_name", strip_cr(F.col("line")).alias("text"))
    heads = heads.select("file_name", "n_fields", "header_key")
    j = body.join(broadcast_headers(lines, heads), "file_name", "left")
    j = j.withColumn("fields", split_quoted(F.col("text")))
    blank = is_blank(F.col("text"))
    repeat = F.coalesce(_repeats_header(F.col("text"), F.col("header_key")), F.lit(False))
    vals = j.where(~blank & ~repeat & (F.size("fields") == F.col("n_fields")))
    v = vals.select("file_name", F.posexplode("fields").alias("pos0", "value"))
    val = F.col("value")
    nonempty = val != ""
    is_int = val.rlike(INTEGER_PATTERN)
    agg = v.groupBy("file_name", "pos0").agg(
        F.sum(nonempty.cast("int")).alias("filled"),
        F.bool_and(~nonempty | (is_int & val.try_cast("int").isNotNull())).alias("all_int"),
        F.bool_and(~nonempty | (is_int & val.try_cast("bigint").isNotNull())).alias("all_long"),
        F.bool_and(~nonempty | val.rlike(NUMBER_PATTERN)).alias("all_double"),
    )
    typ = (
        F.when(F.coalesce(F.col("filled"), F.lit(0)) == 0, F.lit("string"))
        .when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_long"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    names = lines.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode(F.split(strip_cr(F.col("line")), ";", -1)).alias("pos0", "raw"))
    out = names.join(agg, ["file_name", "pos0"], "left")
    return out.select("file_name", (F.col("pos0") + 1).cast("int").alias("position"),
                      strip("raw").alias("name"), typ.alias("type"))
