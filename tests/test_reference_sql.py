"""Jobs with a fixed answer agree with their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from hotgrid.plans import accidents, files
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_accident_load_matches_reference_sql(spark, request, tables, scratch):
    tables_dir = request.getfixturevalue(tables)
    expected = duck(tables_dir).execute(files.LOAD_ACCIDENT_FILES_SQL).fetchall()
    actual = [tuple(r) for r in files.load_accident_files(spark, tables_dir, out_dir=scratch).collect()]
    assert_same_rows(actual, expected)
