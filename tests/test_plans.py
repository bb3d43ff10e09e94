"""Physical plan shape: row-wise jobs stay in the JVM without shuffles, scans are pruned."""

from __future__ import annotations

from hotgrid.plans import accidents, tiles


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small):
    p = plan(tiles.accidents_in_sheet(spark, small))
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), GreaterThanOrEqual(x,308000.0)" in p
    assert "description" not in p and "severity" not in p


def test_dedup_aggregates_without_windows(spark, small):
    for df in (accidents.first_report_per_accident(spark, small),
               accidents.accident_duplicate_rows(spark, small)):
        p = plan(df)
        assert "Window" not in p
        assert "partial_" in p


def test_hierarchy_rolls_up_after_one_aggregation(spark, small):
    p = plan(tiles.tile_hierarchy_counts(spark, small))
    assert p.count("Exchange hashpartitioning") == 2
