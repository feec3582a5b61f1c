"""Warehouse versions: touched months only, pruned reads, checks and publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiweather import jobs
from epiweather.plans import warehouse as warehouse_plans
from epiweather.plans.reports import write_column_groups
from epiweather.session import materialize, work_dir
from epiweather.sources import warehouse_versions as versions
from epiweather.sources.warehouse_store import ConstraintViolation


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(tables, name="fact_cases"):
    """Files per month's folder."""
    found = {}
    for path in tables[name].inputFiles():
        found.setdefault(int(path.split("date_id=")[1].split("/")[0]), set()).add(path)
    return found


@pytest.fixture
def stored(spark, golden):
    """The warehouse of the golden panel's four facts in three months."""
    location = work_dir(spark, "warehouse")
    jobs.load_warehouse_tables(spark, golden, location)
    return location


def test_a_merge_rewrites_only_the_months_it_changes(spark, golden, stored):
    panel = jobs.build_panel(spark, golden)
    before = versions.read_version(spark, stored)
    files, facts = _files(before), {r.case_id: r for r in before["fact_cases"].collect()}
    # Made-up revisions: a new count for February, and a city that had no April.
    revised = panel.where("month = 2").withColumn("cases", F.lit(77).cast("long"))
    late = panel.where("city = 'beta'").withColumns(
        {"month_start": F.lit(dt.date(2020, 4, 1)), "month": F.lit(4), "population": F.lit(None).cast("double")}
    )
    for _ in range(2):
        after = versions.merge_changes(spark, stored, revised.unionByName(late))
        assert {month: _files(after)[month] for month in (1, 3)} == {month: files[month] for month in (1, 3)}
        assert _files(after)[2].isdisjoint(files[2]) and set(_files(after)) == {1, 2, 3, 4}
        got = {r.case_id: r for r in after["fact_cases"].collect()}
        assert set(got) == {1, 2, 3, 4, 5} and got[5].date_id == 4
        assert {k: (r.cases, r.date_id, r.city_id) for k, r in got.items() if k < 5} == {
            k: (77 if r.date_id == 2 else r.cases, r.date_id, r.city_id) for k, r in facts.items()
        }
        assert [r[1:] for r in _rows(after["dim_city"])].count(("beta", "BB", None)) == 1
        assert warehouse_plans.star_join(after).count() == 5
    assert _rows(versions.read_version(spark, stored, 1)["fact_cases"]) == sorted(map(tuple, facts.values()), key=str)
    assert versions.merge_changes(spark, stored, panel.limit(0))["fact_cases"].count() == 5
    assert versions.published_version(spark, stored).number == 3
    assert versions.key_ranges(spark, stored)["fact_cases"] == 5


def test_reports_of_a_window_read_only_its_months(spark, golden, stored):
    window = ("2020-02-01", "2020-02-01")
    report = jobs.report_cases_by_city(spark, "no feeds are read", location=stored, window=window)
    assert [tuple(r) for r in report.collect()] == [(dt.date(2020, 2, 1), "alfa_sul", 20)]
    months = warehouse_plans.months_within(versions.read_version(spark, stored), *window)
    plan = months["fact_climate"]._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "dynamicpruning" in plan
    counts = {
        jobs.star_join: 4,
        jobs.incidence_percent_monthly: 4,
        lambda *a, **k: jobs.star_rows_for_cities(*a, ["alfa_sul"], *window, **k): 1,
        lambda *a, **k: jobs.city_zscores(*a, "alfa_sul", **k): 3,
        jobs.report_cases_vs_precip: 0,
        jobs.report_cases_vs_temp: 0,
        lambda *a, **k: jobs.report_cases_weather_wide(*a, window=window, **k): 1,
        jobs.report_cases_by_city_wide: 0,
    }
    for job, rows in counts.items():
        assert job(spark, "no feeds are read", location=stored).count() == rows


def test_a_stop_before_publishing_leaves_the_last_version(spark, golden, stored, monkeypatch):
    before = {name: _rows(df) for name, df in versions.read_version(spark, stored).items()}
    changes = materialize(jobs.build_panel(spark, golden).withColumn("cases", F.lit(1).cast("long")), "panel")

    def stop(*_):
        raise KeyboardInterrupt

    # The highest keys are looked up after all tables are written.
    monkeypatch.setattr(versions, "key_ceilings", stop)
    with pytest.raises(KeyboardInterrupt):
        versions.merge_changes(spark, stored, changes)
    assert {name: _rows(df) for name, df in versions.read_version(spark, stored).items()} == before


def test_broken_merges_are_rejected(spark, golden, stored):
    month = jobs.build_panel(spark, golden).where("month = 3")
    new = month.withColumn("city", F.lit("gama"))
    with pytest.raises(ConstraintViolation, match="repeated"):
        versions.merge_changes(spark, stored, new.unionByName(new))
    with pytest.raises(ConstraintViolation, match="not_null:fact_climate.precip_mm"):
        versions.merge_changes(spark, stored, new.withColumn("precip_mm", F.lit(None).cast("double")))
    old = versions.read_version(spark, stored)
    stolen = {**old, "fact_cases": old["fact_cases"].where("date_id = 1"), "fact_climate": old["fact_climate"].where("date_id = 1")}
    highest = versions.published_version(spark, stored).highest
    none = {name: df.limit(0) for name, df in stolen.items()}
    assert _rows(warehouse_plans.reused_keys(stolen, none, highest)) == [("reused_key:fact_cases", 2), ("reused_key:fact_climate", 2)]
    assert {n for _, n in _rows(warehouse_plans.reused_keys(stolen, stolen, highest))} == {0}


def test_wide_tables_are_cut_into_groups_of_columns(spark):
    rows = [(dt.date(2020, m, 1), f"c{c}", 10 * m + c) for m in (1, 2) for c in range(5) if (m, c) != (2, 4)]
    cells = spark.createDataFrame(rows, "month_start date, city string, cases int")
    groups = write_column_groups(cells, ["cases"], work_dir(spark, "wide"), most=2)
    tables = [spark.read.parquet(folder) for folder in groups]
    assert [t.columns for t in tables] == [["month_start", "c0", "c1"], ["month_start", "c2", "c3"], ["month_start", "c4"]]
    assert _rows(tables[2]) == [(dt.date(2020, 1, 1), 14)] and _rows(tables[0])[1][1:] == (20, 21)
