"""Loading jobs for raw delivery files: accident files and point files.

Both kinds arrive as tables of lines (file_name, line_no, line). The loaders
write their good rows to a table and their rejects to a quarantine table;
tables are partitioned by file_name and written with dynamic partition
overwrite, so loading a file again replaces exactly that file's rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hotgrid.functions.projection import add_lonlat, lonlat_select_sql
from hotgrid.session import scratch_path
from hotgrid.sources import accident_files as af
from hotgrid.sources import point_files as pf
from hotgrid.sources import tables as tb

#: Lines of one file that go to one part file.
LINES_PER_PART = 5_000_000

ACCIDENT_COLUMNS = ["file_name", "line_no", "accident_id", "vkpv", "x", "y", "municipality", "occurred_date"]


def write_by_file(df: DataFrame, path: str) -> None:
    """Write rows partitioned by file_name, replacing only the files present in `df`."""
    (df.repartition("file_name", F.floor(F.col("line_no") / LINES_PER_PART)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("file_name").parquet(path))


def replace_files(df: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Write `df` partitioned by file_name and read it back; all of `files` lose their earlier rows.

    A file without rows gets one without line number, so that its partition is
    replaced too; reading leaves these out.
    """
    write_by_file(df.unionByName(files.select("file_name").distinct(), allowMissingColumns=True), path)
    schema = StructType([StructField(f.name, f.dataType) for f in df.schema])
    return df.sparkSession.read.schema(schema).parquet(path).where("line_no IS NOT NULL").select(*df.columns)


def load_accident_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse accident lines; write `accidents` and `quarantine` tables under `out_dir`.

    Returns the (accepted, rejected) tables as read back.
    """
    classified = af.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        acc = replace_files(af.typed_rows(classified), lines, f"{out_dir}/accidents")
        rej = replace_files(af.rejected_lines(classified), lines, f"{out_dir}/quarantine")
    finally:
        classified.unpersist()
    return acc.select(*ACCIDENT_COLUMNS), rej.select("file_name", "line_no", "line", "reason")


def load_accident_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed accident rows from the raw accident files, with rejects quarantined."""
    lines = tb.read_table(spark, tables_dir, "accident_lines")
    acc, _ = load_accident_lines(lines, out_dir or scratch_path(spark, "load_accident_files"))
    return acc


def accident_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw accident lines that loading rejects, with the reason."""
    lines = tb.read_table(spark, tables_dir, "accident_lines")
    return af.rejected_lines(af.classify_lines(lines))


def accident_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw accident file: header validity and accepted, skipped and rejected line counts."""
    lines = tb.read_table(spark, tables_dir, "accident_lines")
    return af.file_report(lines, af.classify_lines(lines))


def infer_accident_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and inferred types of every raw accident file."""
    return af.infer_schema(tb.read_table(spark, tables_dir, "accident_lines"))


def scan_xy_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (x, y, label) rows of the readable lines of accepted point files."""
    lines = tb.read_table(spark, tables_dir, "point_lines")
    return pf.kept_points(pf.classify_lines(lines))


def point_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point file: header validity and kept, dropped and rejected line counts."""
    lines = tb.read_table(spark, tables_dir, "point_lines")
    return pf.file_report(lines)


def point_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point files with a bad header and data lines with an unreadable coordinate."""
    lines = tb.read_table(spark, tables_dir, "point_lines")
    return pf.rejects(lines, pf.classify_lines(lines))


def lonlat_rows(points: DataFrame) -> DataFrame:
    """Kept points reprojected to degrees, labelled '(lon,lat)' when they have no label."""
    ll = add_lonlat(points, "x", "y", "longitude", "latitude")
    return ll.select("file_name", "line_no", "longitude", "latitude",
                     F.coalesce(F.col("label"), pf.default_label("longitude", "latitude")).alias("label"))


LONLAT_HEADER = ("LONGITUDE", "LATITUDE", "LABEL")


def write_lonlat_csv(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Write one CSV folder per file, replacing those of all `files`; a file without rows gets its header alone."""
    out = rows.select("file_name", "line_no", *(F.col(c.lower()).alias(c) for c in LONLAT_HEADER))
    (out.sortWithinPartitions("file_name", "line_no").drop("line_no")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("header", "true").partitionBy("file_name").csv(path))
    bare = files.select("file_name").distinct().join(rows.select("file_name").distinct(), "file_name", "left_anti")
    (bare.select("file_name", F.lit(",".join(LONLAT_HEADER)).alias("value"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").text(path))


def export_lonlat_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reproject point lines and write the exports and the rejects under `out_dir`.

    `lonlat/file_name=<file>/` holds one LONGITUDE,LATITUDE,LABEL CSV per
    input file, labels with commas quoted; `rows/` the same rows with
    file_name and line_no (Parquet); `rejects/` lists bad-header files and
    unreadable lines. A file that is delivered again loses all its earlier lines in
    each of them. Returns (rows, rejects) as written.
    """
    classified = pf.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = lonlat_rows(pf.kept_points(classified))
        kept = replace_files(rows, lines, f"{out_dir}/rows")
        write_lonlat_csv(rows, lines, f"{out_dir}/lonlat")
        rejected = replace_files(pf.rejects(lines, classified), lines, f"{out_dir}/rejects")
    finally:
        classified.unpersist()
    return (kept.select("file_name", "line_no", "longitude", "latitude", "label"),
            rejected.select("file_name", "line_no", "line", "reason"))


def export_lonlat_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reproject the point files to longitude/latitude and write LONGITUDE,LATITUDE,LABEL CSVs."""
    lines = tb.read_table(spark, tables_dir, "point_lines")
    rows, _ = export_lonlat_lines(lines, out_dir or scratch_path(spark, "export_lonlat_csv"))
    return rows



# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables as views under their own names; the tests compare
# each job with the rows these statements return.

def _strip_sql(expr: str) -> str:
    """SQL removing leading and trailing white space of any kind."""
    return f"regexp_replace({expr}, '^[\\s\\pZ\\x0B\\x{{85}}]+|[\\s\\pZ\\x0B\\x{{85}}]+$', '', 'g')"


_NUMBER_RE = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"

_POINT_LINES_SQL = f"""
WITH h AS (
  SELECT file_name, line AS header_line,
         coalesce(len(f) >= 2 AND lower({_strip_sql('f[1]')}) = 'x' AND lower({_strip_sql('f[2]')}) = 'y', false) AS ok
  FROM (SELECT file_name, line, string_split(line, ',') AS f FROM point_lines WHERE line_no = 1)
), b AS (
  SELECT p.file_name, p.line_no, p.line, string_split({_strip_sql('p.line')}, ',') AS f
  FROM point_lines p JOIN h ON h.file_name = p.file_name AND h.ok
  WHERE p.line_no > 1
), c AS (
  SELECT *,
    CASE WHEN len(f) < 2 OR (lower({_strip_sql('f[1]')}) = 'x' AND lower({_strip_sql('f[2]')}) = 'y') THEN 'dropped'
         WHEN regexp_full_match({_strip_sql('f[1]')}, '{_NUMBER_RE}')
              AND regexp_full_match({_strip_sql('f[2]')}, '{_NUMBER_RE}') THEN 'kept'
         ELSE 'rejected' END AS status
  FROM b
)
"""

SCAN_XY_POINTS_SQL = _POINT_LINES_SQL + f"""
SELECT file_name, line_no, CAST({_strip_sql('f[1]')} AS DOUBLE) AS x, CAST({_strip_sql('f[2]')} AS DOUBLE) AS y,
       CASE WHEN len(f) >= 3 THEN {_strip_sql('f[3]')} END AS label
FROM c WHERE status = 'kept'
"""

POINT_LINE_REJECTS_SQL = _POINT_LINES_SQL + """
SELECT file_name, CAST(1 AS BIGINT) AS line_no, header_line AS line, 'bad_header' AS reason FROM h WHERE NOT ok
UNION ALL
SELECT file_name, line_no, line, 'bad_number' FROM c WHERE status = 'rejected'
"""

POINT_FILE_REPORT_SQL = _POINT_LINES_SQL + """
SELECT t.file_name, coalesce(h.ok, false) AS header_ok, t.lines,
       coalesce(s.kept, 0) AS kept, coalesce(s.dropped, 0) AS dropped, coalesce(s.rejected, 0) AS rejected
FROM (SELECT file_name, count(*) AS lines FROM point_lines GROUP BY file_name) t
LEFT JOIN h ON h.file_name = t.file_name
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE status = 'kept') AS kept,
                  count(*) FILTER (WHERE status = 'dropped') AS dropped,
                  count(*) FILTER (WHERE status = 'rejected') AS rejected
           FROM c GROUP BY file_name) s ON s.file_name = t.file_name
"""

_ACCIDENT_LINES_SQL = f"""
WITH hdr AS (
  SELECT file_name, regexp_replace(line, '\\r$', '') AS header FROM accident_lines WHERE line_no = 1
), h AS (
  SELECT file_name, len(names) AS n_fields, lower(regexp_replace(header, '[\\s\\pZ\\x0B\\x{{85}}]', '', 'g')) AS header_key,
    coalesce(len(list_filter(names, lambda n: n = 'tunnus')) = 1 AND len(list_filter(names, lambda n: n = 'x')) = 1
             AND len(list_filter(names, lambda n: n = 'y')) = 1 AND len(list_filter(names, lambda n: n = 'vkpv')) = 1, false) AS ok,
    list_position(names, 'tunnus') AS p_tunnus, list_position(names, 'x') AS p_x, list_position(names, 'y') AS p_y,
    list_position(names, 'vkpv') AS p_vkpv, list_position(names, 'kunta') AS p_kunta, list_position(names, 'pvm') AS p_pvm
  FROM (SELECT file_name, header,
               list_transform(string_split(header, ';'), lambda n: lower({_strip_sql('n')})) AS names FROM hdr)
), b AS (
  SELECT l.file_name, l.line_no, l.line, regexp_replace(l.line, '\\r$', '') AS text FROM accident_lines l WHERE l.line_no > 1
), f AS (
  SELECT b.*, h.* EXCLUDE (file_name),
    list_transform(regexp_extract_all(';' || b.text, ';((?:"(?:[^"]|"")*"|[^;"]|")*)', 1),
                   lambda v: replace(regexp_replace(v, '"((?:[^"]|"")*)"', '\\1', 'g'), '""', '"')) AS fields
  FROM b LEFT JOIN h ON h.file_name = b.file_name
), v AS (
  SELECT *,
    {_strip_sql('fields[p_tunnus]')} AS tunnus,
    replace({_strip_sql('fields[p_x]')}, ',', '.') AS xs,
    replace({_strip_sql('fields[p_y]')}, ',', '.') AS ys
  FROM f
), c AS (
  SELECT *,
    regexp_replace(text, '[\\s\\pZ\\x0B\\x{{85}}]', '', 'g') = ''
      OR coalesce(lower(regexp_replace(text, '[\\s\\pZ\\x0B\\x{{85}}]', '', 'g')) = header_key, false) AS skipped,
    CASE WHEN NOT coalesce(ok, false) THEN 'bad_header'
         WHEN len(fields) <> n_fields THEN 'field_count'
         WHEN NOT regexp_full_match(tunnus, '[+-]?[0-9]+') OR TRY_CAST(tunnus AS BIGINT) IS NULL THEN 'bad_id'
         WHEN (xs <> '' AND NOT regexp_full_match(xs, '{_NUMBER_RE}'))
              OR (ys <> '' AND NOT regexp_full_match(ys, '{_NUMBER_RE}')) THEN 'bad_number' END AS why
  FROM v
)
"""

LOAD_ACCIDENT_FILES_SQL = _ACCIDENT_LINES_SQL + f"""
SELECT file_name, line_no, CAST(tunnus AS BIGINT) AS accident_id, fields[p_vkpv] AS vkpv,
  CASE WHEN xs <> '' THEN CAST(xs AS DOUBLE) END AS x, CASE WHEN ys <> '' THEN CAST(ys AS DOUBLE) END AS y,
  CASE WHEN regexp_full_match({_strip_sql('fields[p_kunta]')}, '[+-]?[0-9]+')
       THEN TRY_CAST({_strip_sql('fields[p_kunta]')} AS INTEGER) END AS municipality,
  CASE WHEN regexp_full_match({_strip_sql('fields[p_pvm]')}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
       THEN TRY_CAST(try_strptime({_strip_sql('fields[p_pvm]')}, '%d.%m.%Y') AS DATE) END AS occurred_date
FROM c WHERE NOT skipped AND why IS NULL
"""

ACCIDENT_LINE_REJECTS_SQL = _ACCIDENT_LINES_SQL + """
SELECT file_name, line_no, line, why AS reason FROM c WHERE NOT skipped AND why IS NOT NULL
"""

ACCIDENT_FILE_REPORT_SQL = _ACCIDENT_LINES_SQL + """
SELECT t.file_name, coalesce(h.ok, false) AS header_ok, t.lines,
  coalesce(s.accepted, 0) AS accepted, coalesce(s.skipped, 0) AS skipped, coalesce(s.rejected, 0) AS rejected
FROM (SELECT file_name, count(*) AS lines FROM accident_lines GROUP BY file_name) t
LEFT JOIN h ON h.file_name = t.file_name
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE NOT skipped AND why IS NULL) AS accepted,
                  count(*) FILTER (WHERE skipped) AS skipped,
                  count(*) FILTER (WHERE NOT skipped AND why IS NOT NULL) AS rejected
           FROM c GROUP BY file_name) s ON s.file_name = t.file_name
"""

EXPORT_LONLAT_CSV_SQL = (
    "SELECT file_name, line_no, lon AS longitude, lat AS latitude, "
    "coalesce(label, '(' || printf('%.12g', lon) || ',' || printf('%.12g', lat) || ')') AS label FROM ("
    + lonlat_select_sql("SELECT * FROM (" + SCAN_XY_POINTS_SQL + ")") + ")"
)

INFER_ACCIDENT_SCHEMA_SQL = _ACCIDENT_LINES_SQL + f""", vals AS (
  SELECT file_name, unnest(fields) AS value, generate_subscripts(fields, 1) AS pos
  FROM c WHERE NOT skipped AND len(fields) = n_fields
), agg AS (
  SELECT file_name, pos, count(*) FILTER (WHERE value <> '') AS filled,
    bool_and(value = '' OR (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL)) AS all_int,
    bool_and(value = '' OR (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)) AS all_long,
    bool_and(value = '' OR regexp_full_match(value, '{_NUMBER_RE}')) AS all_double
  FROM vals GROUP BY file_name, pos
), names AS (
  SELECT file_name, unnest(parts) AS raw, generate_subscripts(parts, 1) AS pos
  FROM (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), ';') AS parts
        FROM accident_lines WHERE line_no = 1)
)
SELECT n.file_name, CAST(n.pos AS INTEGER) AS position, {_strip_sql('n.raw')} AS name,
  CASE WHEN coalesce(a.filled, 0) = 0 THEN 'string' WHEN a.all_int THEN 'int' WHEN a.all_long THEN 'bigint'
       WHEN a.all_double THEN 'double' ELSE 'string' END AS type
FROM names n LEFT JOIN agg a ON a.file_name = n.file_name AND a.pos = n.pos
"""
