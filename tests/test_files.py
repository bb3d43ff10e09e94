"""Raw accident and point file loading, checked against a plain-Python reading of the rules."""

from __future__ import annotations

import collections
import datetime as dt
import re

import duckdb
from pyspark.sql import functions as F

from hotgrid.plans import files
from hotgrid.sources import accident_files as af
from hotgrid.sources import point_files as pf

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+$")


def split_quoted(s: str) -> list[str]:
    out, cur, quoted, i = [], [], False, 0
    while i < len(s):
        c = s[i]
        if c == '"':
            if quoted and i + 1 < len(s) and s[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            quoted = not quoted
        elif c == ";" and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    out.append("".join(cur))
    return out


def rule_accidents(rows):
    """(accepted rows, rejects, per-file counts) by the loading rules, line by line."""
    heads = {}
    for f, n, line in rows:
        if n == 1:
            text = line[:-1] if line.endswith("\r") else line
            names = [x.strip().lower() for x in text.split(";")]
            ok = all(names.count(k) == 1 for k in ("tunnus", "x", "y", "vkpv"))
            heads[f] = (names, ok, re.sub(r"\s", "", text).lower())
    acc, rej, rep = {}, {}, collections.defaultdict(lambda: [0, 0, 0, 0])
    for f, n, line in rows:
        rep[f][0] += 1
        if n == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        names, ok, key = heads[f]
        if text.strip() == "" or re.sub(r"\s", "", text).lower() == key:
            rep[f][2] += 1
            continue
        fields = split_quoted(text)
        d = dict(zip(names, fields))
        reason = None
        if not ok:
            reason = "bad_header"
        elif len(fields) != len(names):
            reason = "field_count"
        elif not INT.match(d["tunnus"].strip()):
            reason = "bad_id"
        else:
            xs, ys = (d[c].strip().replace(",", ".") for c in ("x", "y"))
            if (xs and not NUM.match(xs)) or (ys and not NUM.match(ys)):
                reason = "bad_number"
        if reason:
            rej[(f, n)] = (line, reason)
            rep[f][3] += 1
            continue
        rep[f][1] += 1
        kunta = d.get("kunta")
        mun = int(kunta.strip()) if kunta is not None and INT.match(kunta.strip()) else None
        day = None
        m = re.match(r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", (d.get("pvm") or "").strip())
        if m:
            try:
                day = dt.date(int(m[3]), int(m[2]), int(m[1]))
            except ValueError:
                day = None
        acc[(f, n)] = (int(d["tunnus"].strip()), d["vkpv"], float(xs) if xs else None,
                       float(ys) if ys else None, mun, day)
    return acc, rej, rep


# Made-up delivery files covering the loading rules.
HANDMADE = [
    ("a.csv", 1, " Tunnus ;VKPV;x;Y;kunta;pvm;kuvaus\r"),
    ("a.csv", 2, '1;Maanantai;353000;6672000;91;1.2.2016;"kaide; sumu"\r'),
    ("a.csv", 3, "2;Tiistai;353000,5;;91;31.2.2016;"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "TUNNUS;vkpv;X;Y;KUNTA;PVM;KUVAUS"),
    ("a.csv", 6, "3;Keskiviikko;N/A;6672000;91;1.1.2017;x"),
    ("a.csv", 7, "x4;Torstai;1;2;3;1.1.2017;y"),
    ("a.csv", 8, "5;Perjantai;1;2"),
    ("a.csv", 9, '6;" Lauantai";1;2;abc;1.13.2017;"say ""hi"""'),
    ("b.csv", 1, "tunnus;X;Vkpv"),
    ("b.csv", 2, "7;1;Maanantai"),
    ("b.csv", 3, ""),
]


def test_accident_rules_on_handmade_lines(spark):
    lines = spark.createDataFrame(HANDMADE, "file_name string, line_no bigint, line string")
    classified = af.classify_lines(lines)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in af.typed_rows(classified).collect()}
    rej = {(r.file_name, r.line_no): r.reason for r in af.rejected_lines(classified).collect()}
    exp_acc, exp_rej, exp_rep = rule_accidents(HANDMADE)
    assert got == exp_acc
    assert rej == {k: v[1] for k, v in exp_rej.items()}
    assert rej == {("a.csv", 6): "bad_number", ("a.csv", 7): "bad_id", ("a.csv", 8): "field_count",
                   ("b.csv", 2): "bad_header"}
    assert got[("a.csv", 2)] == (1, "Maanantai", 353000.0, 6672000.0, 91, dt.date(2016, 2, 1))
    assert got[("a.csv", 3)] == (2, "Tiistai", 353000.5, None, 91, None)
    assert got[("a.csv", 9)] == (6, " Lauantai", 1.0, 2.0, None, None)
    report = {r.file_name: tuple(r)[1:] for r in af.file_report(lines, classified).collect()}
    assert report == {"a.csv": (True, 9, 3, 2, 3), "b.csv": (False, 3, 0, 1, 1)}


def test_accident_loading_matches_rules_on_odd_tables(spark, odd, scratch):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{odd}/accident_lines.parquet'").fetchall()
    exp_acc, exp_rej, exp_rep = rule_accidents(rows)
    lines = spark.read.parquet(f"{odd}/accident_lines.parquet")
    acc, rej = files.load_accident_lines(lines, scratch)
    assert {(r.file_name, r.line_no): tuple(r)[2:] for r in acc.collect()} == exp_acc
    assert {(r.file_name, r.line_no): (r.line, r.reason) for r in rej.collect()} == exp_rej
    report = {r.file_name: (r.lines, r.accepted, r.skipped, r.rejected)
              for r in af.file_report(lines, af.classify_lines(lines)).collect()}
    assert report == {f: tuple(v) for f, v in exp_rep.items()}
    # Loading again replaces a file's rows instead of adding to them.
    acc2, _ = files.load_accident_lines(lines, scratch)
    assert acc2.count() == len(exp_acc)


def test_schema_inference(spark):
    # Made-up file: ints, a long id, decimals, text and an empty column.
    rows = [("s.csv", 1, "id;n;v;t;e"), ("s.csv", 2, "3000000000;1;1.5;a;"), ("s.csv", 3, "1;2;2;b;"),
            ("s.csv", 4, "short"), ("s.csv", 5, ""), ("s.csv", 6, "2;-3;1e3;c;")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted((r.position, r.name, r.type) for r in af.infer_schema(lines).collect())
    assert got == [(1, "id", "bigint"), (2, "n", "int"), (3, "v", "double"), (4, "t", "string"), (5, "e", "string")]


def rule_points(rows):
    ok = {}
    for f, n, line in rows:
        if n == 1:
            fs = line.split(",")
            ok[f] = len(fs) >= 2 and fs[0].strip().lower() == "x" and fs[1].strip().lower() == "y"
    kept, rej = {}, {}
    for f, n, line in rows:
        if n == 1:
            if not ok[f]:
                rej[(f, 1)] = "bad_header"
            continue
        if not ok.get(f):
            continue
        fs = line.strip().split(",")
        if len(fs) < 2 or (fs[0].strip().lower() == "x" and fs[1].strip().lower() == "y"):
            continue
        xs, ys = fs[0].strip(), fs[1].strip()
        if not (NUM.match(xs) and NUM.match(ys)):
            rej[(f, n)] = "bad_number"
            continue
        kept[(f, n)] = (float(xs), float(ys), fs[2].strip() if len(fs) > 2 else None)
    return kept, rej


def test_point_files_match_rules_on_odd_tables(spark, odd, scratch):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{odd}/point_lines.parquet'").fetchall()
    # Made-up extra files: a bad header and edge-case lines.
    rows += [("bad.csv", 1, "lon,lat,label"), ("bad.csv", 2, "1,2"),
             ("e.csv", 1, " X , y,name"), ("e.csv", 2, "353000,6672000, depot ,extra"),
             ("e.csv", 3, "353000,6672000,"), ("e.csv", 4, "353000,6672000"), ("e.csv", 5, "353000"),
             ("e.csv", 6, "abc,6672000"), ("e.csv", 7, "x,y"), ("e.csv", 8, "\t"), ("e.csv", 9, "1e,2")]
    kept, rej = rule_points(rows)
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): (r.x, r.y, r.label) for r in pf.kept_points(pf.classify_lines(lines)).collect()}
    assert got == kept
    assert got[("e.csv", 2)][2] == "depot" and got[("e.csv", 3)][2] == "" and got[("e.csv", 4)][2] is None
    classified = pf.classify_lines(lines)
    assert {(r.file_name, r.line_no): r.reason for r in pf.rejects(lines, classified).collect()} == rej
    rows_out, _ = files.export_lonlat_lines(lines, scratch)
    labels = {(r.file_name, r.line_no): r.label for r in rows_out.collect()}
    assert labels[("e.csv", 4)] == "(24.3513919509,60.1584000101)"
    csv = spark.read.option("header", True).csv(f"{scratch}/lonlat")
    assert csv.columns == ["LONGITUDE", "LATITUDE", "LABEL", "file_name"]
    assert csv.count() == len(kept)


def _accident_lines(spark, name: str, *lines: str):
    # Made-up deliveries.
    return spark.createDataFrame([(name, i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string")


def test_corrected_deliveries_replace_all_earlier_rows(spark, scratch):
    head, good, short = "tunnus;pvm;Vkpv;X;Y", "1;1.2.2016;Maanantai;353000;6672000", "2;1.2.2016"

    def load(*lines: str) -> tuple[int, int]:
        acc, rej = files.load_accident_lines(_accident_lines(spark, "2016", *lines), scratch)
        assert {r.file_name for r in acc.union(acc).select("file_name").collect()} <= {"2016"}
        return acc.count(), rej.count()

    assert load(head, good, short) == (1, 1)
    assert load(head, good, good.replace("1;", "3;", 1)) == (2, 0)
    accepted, rejected = load("something;else", good)
    assert accepted == 0 and rejected > 0


def test_point_export_without_rejects(spark, scratch):
    lines = _accident_lines(spark, "7", "x,y,label", "353000,6672000,home")
    rows, rejects = files.export_lonlat_lines(lines, scratch)
    assert [(r.file_name, r.label) for r in rows.collect()] == [("7", "home")] and rejects.count() == 0


def test_quotes_inside_a_field_are_removed(spark):
    lines = ['ab"c;d"e;"x ""y""";z', '"";a""b;"""q"""']
    got = spark.createDataFrame([(s,) for s in lines], "s string").select(af.split_quoted(F.col("s"))).collect()
    assert [r[0] for r in got] == [split_quoted(s) for s in lines] == [["abc;de", 'x "y"', "z"], ["", "ab", '"q"']]


def test_data_lines_stay_in_place_when_joined_to_headers(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, classify in (("accident_lines", af.classify_lines), ("point_lines", pf.classify_lines)):
            plan = classify(spark.read.parquet(f"{small}/{name}.parquet"))._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning(file_name" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
