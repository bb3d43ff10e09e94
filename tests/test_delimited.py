"""Delimited file reading with per-file headers."""

from __future__ import annotations

import os

from hotgrid.sources.delimited import read_delimited_files


def test_files_with_different_headers_union_by_name(spark, scratch):
    # Made-up accident exports in two column orders, one with a quoted multi-line field.
    a = os.path.join(scratch, "a.csv")
    b = os.path.join(scratch, "b.csv")
    with open(a, "w", encoding="utf-8") as fh:
        fh.write('tunnus;X;Y;kuvaus\n1;353000;6672000;"kaide; sumu"\n2;353001;6672001;"rivi\nkaksi"\n')
    with open(b, "w", encoding="utf-8") as fh:
        fh.write("Y ;tunnus;X\n7000000;3;400000\n")
    df = read_delimited_files(spark, [a, b])
    rows = sorted((r.tunnus, r.X, r.Y, r.kuvaus) for r in df.collect())
    assert rows == [(1, 353000, 6672000, "kaide; sumu"), (2, 353001, 6672001, "rivi\nkaksi"),
                    (3, 400000, 7000000, None)]
    assert {r.source_path.rsplit("/", 1)[-1] for r in df.collect()} == {"a.csv", "b.csv"}


def test_numbers_in_one_file_and_text_in_another_become_text(spark, scratch):
    # Made-up files whose columns differ in type.
    for name, body in (("a", "id;code;n\n1;007;5\n"), ("b", "id;code;n\n2;x7;2.5\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(body)
    df = read_delimited_files(spark, [os.path.join(scratch, f"{n}.csv") for n in "ab"])
    assert sorted((r.id, r.code, r.n) for r in df.collect()) == [(1, "007", 5.0), (2, "x7", 2.5)]


def test_large_file_with_line_breaks_in_quotes_is_read_in_parts(spark, scratch):
    # Made-up records whose quoted texts hold separators, doubled quotes and line breaks, also at part borders.
    path = os.path.join(scratch, "large file.csv")
    rows = [(i, "x" * (i % 7) + '"' * (i % 2) + "\n;" * (i % 5) + "z") for i in range(3000)]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id;text\n" + "".join(f'{i};"{t.replace(chr(34), chr(34) * 2)}"\n' for i, t in rows))
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "10"}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        assert sorted((r.id, r.text) for r in read_delimited_files(spark, [path]).collect()) == rows
    finally:
        for k in settings:
            spark.conf.unset(k)
