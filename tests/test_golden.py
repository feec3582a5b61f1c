"""Hand-worked example: two cities from raw feed rows to panel, warehouse, reports and split."""

from __future__ import annotations

import datetime as dt

import pytest

from epiweather import jobs
from epiweather.plans import reports as report_plans
from epiweather.plans import warehouse as warehouse_plans

JAN, FEB, MAR = dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)


def test_stage_sizes(spark, golden):
    assert jobs.prepare_climate(spark, golden).count() == 5
    assert jobs.prepare_cases(spark, golden).count() == 7


def test_panel(spark, golden):
    panel = jobs.monthly_panel(spark, golden)
    got = sorted((r.month_start, r.city, r.cases, r.population) for r in panel.collect())
    assert got == [(JAN, "alfa_sul", 10, 1000.0), (JAN, "beta", 5, 500.0), (FEB, "alfa_sul", 20, 1100.0), (MAR, "alfa_sul", 30, 1100.0)]
    feb = panel.filter("city = 'alfa_sul' AND month = 2").first()
    assert feb.precip_mm == 0.5 and feb.year == 2020


def test_warehouse_keys_and_star_join(spark, golden):
    panel = jobs.build_panel(spark, golden)
    dims = warehouse_plans.build_warehouse(panel)
    assert sorted(tuple(r) for r in dims["dim_city"].collect()) == [
        (1, "alfa_sul", "AA", 1000.0),
        (2, "beta", "BB", 500.0),
        (3, "alfa_sul", "AA", 1100.0),
    ]
    facts = sorted(tuple(r) for r in dims["fact_cases"].collect())
    assert facts == [(1, 10, 1, 1, 1), (2, 5, 1, 2, 2), (3, 20, 2, 1, 3), (4, 30, 3, 1, 4)]
    incidence = jobs.incidence_percent_monthly(spark, golden)
    assert sorted((r.city, r.month_start, r.incidence_pct) for r in incidence.collect()) == [
        ("alfa_sul", JAN, 1.0),
        ("alfa_sul", FEB, 2.0),
        ("alfa_sul", MAR, 3.0),
        ("beta", JAN, 1.0),
    ]


def test_zscores_use_population_deviation(spark, golden):
    z = jobs.city_zscores(spark, golden, city="alfa_sul").orderBy("month_start").collect()
    assert [round(r.cases_z, 6) for r in z] == [-1.224745, 0.0, 1.224745]
    assert [round(r.temp_mean_z, 6) for r in z] == [-1.224745, 0.0, 1.224745]
    assert [round(r.precip_z, 6) for r in z] == [1.224745, -1.224745, 0.0]


def test_case_pivot_leaves_absent_cells_empty(spark, golden):
    rows = jobs.star_rows_with_month(spark, golden)
    wide = report_plans.report_cases_by_city_wide(rows, ["alfa_sul", "beta"], "2020-01-01", "2020-12-01")
    assert [tuple(r) for r in wide.orderBy("month_start").collect()] == [(JAN, 10, 5), (FEB, 20, None), (MAR, 30, None)]


def test_minmax_and_split(spark, golden):
    scaled = sorted((r.city, r.month_start, r.label) for r in jobs.model_input_minmax(spark, golden).collect())
    assert [round(s[2], 6) for s in scaled] == [0.2, 0.6, 1.0, 0.0]
    split = [r.split for r in jobs.train_test_split(spark, golden).collect()]
    assert sorted(split) == ["test", "train", "train", "train"]


def test_empty_city_list_gives_no_rows(spark, golden):
    assert jobs.star_rows_for_cities(spark, golden, cities=[]).count() == 0
    assert jobs.star_rows_for_cities(spark, golden, cities=["alfa_sul"], lo="2020-02-01", hi="2020-03-01").count() == 2


def test_panel_file_round_trip_and_bad_text(spark, golden, tmp_path):
    from epiweather.sources.panel_csv import scan_panel_csv, write_panel_csv

    panel = jobs.build_panel(spark, golden)
    path = str(tmp_path / "panel")
    write_panel_csv(panel, path)
    lines = "".join(open(f).read() for f in sorted((tmp_path / "panel").glob("part-*.csv"))).splitlines()
    assert lines[0].startswith("month_start;precip_mm;")
    assert "2020-02-01;0,500000;31,000000;26,000000;21,000000;70,000000;alfa_sul;AA;20;1100,000000;2020;2" in lines
    back = sorted(tuple(r) for r in scan_panel_csv(spark, path).collect())
    assert back == sorted(tuple(r) for r in panel.collect())
    # A made-up corrupt file: one measure is not a number.
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part-0.csv").write_text(lines[0] + "\n" + lines[1].replace("0,", "x,", 1) + "\n")
    with pytest.raises(Exception, match="bad"):
        scan_panel_csv(spark, str(bad)).collect()
