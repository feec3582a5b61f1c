"""Report laws: approximate quantile ranks, strict pivots, correlation bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from epiweather import jobs
from epiweather.operators.pivot import strict_cells, strict_pivot
from epiweather.plans import reports as report_plans
from epiweather.session import work_dir


def test_approx_quantiles_are_within_one_percent_of_the_exact_rank(spark, data_root):
    tables = f"{data_root}/sf0.01"
    panel = jobs.build_panel(spark, tables).filter(F.col("population") > 0)
    values = {}
    for r in panel.select("month_start", (F.col("cases") * 100.0 / F.col("population")).alias("v")).collect():
        values.setdefault(r.month_start, []).append(r.v)
    for r in jobs.approx_incidence_quantiles(spark, tables).collect():
        xs = sorted(values[r.month_start])
        assert r.cities == len(xs)
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, math.ceil(0.01 * len(xs)))


def test_pivot_rejects_a_repeated_cell(spark):
    # Made-up cells; the second row repeats (month 1, city a).
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (2, "b", 7)], "m int, city string, cases int")
    with pytest.raises(Exception, match="repeated cell"):
        strict_cells(df, ["m", "city"], ["cases"]).collect()
    wide = strict_pivot(df.filter("cases <> 6"), ["m"], "city", ["a", "b"], ["cases"])
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 5, None), (2, None, 7)]


def test_correlations_lie_in_bounds(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for r in jobs.case_weather_correlation(spark, tables).collect():
        assert r.months >= 3
        for v in (r.corr_precip, r.corr_temp):
            assert v is None or -1.0 <= v <= 1.0


def _made_up_cells(spark, cities):
    """Made-up cells of three months; every seventh is missing."""
    cells = spark.range(3 * cities).where("id % 7 <> 3")
    return cells.selectExpr(
        "make_date(2020, cast(id % 3 as int) + 1, 1) month_start", "format_string('c%06d', id div 3) city",
        "id cases", "id / 2D cases_z", "id / 4D weather_z",
    )


def test_each_column_group_reads_only_its_own_cells(spark, monkeypatch):
    cells, read = _made_up_cells(spark, 9).localCheckpoint(), []
    pivot = report_plans.strict_pivot
    monkeypatch.setattr(report_plans, "strict_pivot", lambda df, *a: read.append(df) or pivot(df, *a))
    groups = report_plans.write_column_groups(cells, ["cases"], work_dir(spark, "wide"), most=2)
    assert len(groups) == 5 and sum(df.count() for df in read) == cells.count()
    assert not any("Join" in df._jdf.queryExecution().analyzed().toString() for df in read)
    monkeypatch.undo()
    wide = report_plans.joined_columns(cells.select("month_start").distinct(), groups)
    assert wide.columns == ["month_start", *(f"c{k:06d}" for k in range(9))]
    want = {(r.month_start, r.city): r.cases for r in cells.collect()}
    for row in wide.collect():
        assert [row[c] for c in wide.columns[1:]] == [want.get((row.month_start, c)) for c in wide.columns[1:]]


def test_side_by_side_scores_look_no_city_up_in_a_month(spark):
    cells = _made_up_cells(spark, 40)
    wide = report_plans.cases_weather_wide(cells, cells)
    assert "try_element_at" not in wide._jdf.queryExecution().analyzed().toString()
    want = {(r.month_start, r.city): (r.cases_z, r.weather_z) for r in cells.collect()}
    for row in wide.collect():
        assert row.cities == [f"c{k:06d}" for k in range(40)]
        assert list(zip(row.cases_z, row.weather_z, strict=True)) == [want.get((row.month_start, c), (None, None)) for c in row.cities]
