"""Streams over made-up feed files: late rows, revisions, restarts, exactly-once quarantine."""

from __future__ import annotations

import datetime as dt

import pytest

from epiweather import schemas
from epiweather.plans import cases as case_plans
from epiweather.plans import climate as climate_plans
from epiweather.plans import panel as panel_plans
from epiweather.session import work_dir
from epiweather.streaming import feeds as streams
from tests.feeds import case_row, climate_lines

T1, T2 = dt.datetime(2020, 2, 10), dt.datetime(2021, 9, 1)

# Made-up feed rows: the second wave revises a week (later model run), repeats a
# row, arrives late for January and carries unusable rows.
WAVE_1 = [
    case_row(1, "alfa_sul", "2020-01-05", 4, 1000.0, fetched_at=T1),
    case_row(2, "alfa_sul", "2020-01-26", 6, 1100.0, fetched_at=T1),
    case_row(3, "beta", "2020-01-05", None, 500.0, fetched_at=T1),
    case_row(4, "beta", "03/01/2020", 9, 500.0, fetched_at=T1),
]
WAVE_2 = [
    case_row(5, "alfa_sul", "2020-01-26", 16, 1100.0, model_version="2021-08-01", fetched_at=T2),
    case_row(2, "alfa_sul", "2020-01-26", 6, 1100.0, fetched_at=T1),
    case_row(6, "alfa_sul", "2020-01-12", 1, None, fetched_at=T2),
    case_row(7, "gama", "2020-01-05", 3, 10.0, fetched_at=T2),
    case_row(8, "alfa_sul", " ", 2, 10.0, fetched_at=T2),
    case_row(9, "alfa_sul", "2020-02-02", 20, 1100.0, locality_id=5, fetched_at=T2),
]
CLIMATE_1 = climate_lines("alfa_sul", ["2020-01-31;100,5;30;25;20;80;"], fetched_at=T1)
CLIMATE_2 = climate_lines("beta", ["2020-01-31;0;20;15;10;90;"], fetched_at=T2) + [
    ("clima/alfa_sul_clima.csv", 3, "2020-02-29", ",5", "31", "26", "21", "70", None, T2)
]


def _places(spark):
    return spark.createDataFrame([(1, "alfa_sul", "AA", None), (2, "beta", "BB", None)], schemas.PLACES)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_cases_stream_matches_batch_across_restart(spark):
    landing, state = work_dir(spark, "landing"), work_dir(spark, "state")
    places = _places(spark)
    _land(spark, WAVE_1, schemas.CASE_REPORTS, landing)
    streams.stream_monthly_cases(spark, landing, places, state)
    _land(spark, WAVE_2, schemas.CASE_REPORTS, landing)
    result = streams.stream_monthly_cases(spark, landing, places, state)
    again = streams.stream_monthly_cases(spark, landing, places, state)
    everything = spark.createDataFrame(WAVE_1 + WAVE_2, schemas.CASE_REPORTS)
    expected = case_plans.prepare_cases(everything, places)
    assert _sorted(result) == _sorted(expected) == _sorted(again)
    assert {(r.city, r.month_start.month): r.cases for r in result.collect()} == {
        ("alfa_sul", 1): 21,
        ("alfa_sul", 2): 20,
        ("beta", 1): 0,
    }
    rejected = spark.read.schema(schemas.QUARANTINE).parquet(f"{state}/quarantine")
    assert sorted(r.report_id for r in rejected.collect()) == [4, 7, 8]


def test_stop_while_totals_are_replaced_loses_no_week(spark, monkeypatch):
    landing, state = work_dir(spark, "landing"), work_dir(spark, "state")
    places = _places(spark)
    _land(spark, WAVE_1, schemas.CASE_REPORTS, landing)
    streams.stream_monthly_cases(spark, landing, places, state)
    _land(spark, WAVE_2, schemas.CASE_REPORTS, landing)
    replace = streams._overwrite_partitions

    def stop_halfway(df, path):
        if not path.endswith("monthly_cases"):
            return replace(df, path)
        # What a stop may leave: the month is there, but its rows are not.
        replace(df.limit(1).selectExpr("'lost' AS city", "state", "0L AS cases", "population", "month_start"), path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(streams, "_overwrite_partitions", stop_halfway)
        with pytest.raises(Exception, match="stopped"):
            streams.stream_monthly_cases(spark, landing, places, state)
    result = streams.stream_monthly_cases(spark, landing, places, state)
    everything = spark.createDataFrame(WAVE_1 + WAVE_2, schemas.CASE_REPORTS)
    assert _sorted(result) == _sorted(case_plans.prepare_cases(everything, places))


def test_panel_stream_waits_for_both_sides(spark):
    cases_in, climate_in, state = work_dir(spark, "cases"), work_dir(spark, "climate"), work_dir(spark, "state")
    places = _places(spark)
    _land(spark, WAVE_1, schemas.CASE_REPORTS, cases_in)
    _land(spark, CLIMATE_1, schemas.CLIMATE_READINGS, climate_in)
    first = streams.stream_monthly_panel(spark, cases_in, climate_in, places, state)
    assert [(r.city, r.cases) for r in first.collect()] == [("alfa_sul", 10)]
    _land(spark, WAVE_2, schemas.CASE_REPORTS, cases_in)
    _land(spark, CLIMATE_2, schemas.CLIMATE_READINGS, climate_in)
    panel = streams.stream_monthly_panel(spark, cases_in, climate_in, places, state)
    cases_all = spark.createDataFrame(WAVE_1 + WAVE_2, schemas.CASE_REPORTS)
    climate_all = spark.createDataFrame(CLIMATE_1 + CLIMATE_2, schemas.CLIMATE_READINGS)
    expected = panel_plans.monthly_panel(
        case_plans.prepare_cases(cases_all, places), climate_plans.prepare_climate(climate_all, places)
    )
    assert _sorted(panel.select(*schemas.PANEL_COLUMNS)) == _sorted(expected)
    assert len(_sorted(panel)) == 3


def test_quarantine_stream_is_exactly_once(spark):
    landing, out, checkpoint = work_dir(spark, "landing"), work_dir(spark, "quarantine"), work_dir(spark, "ckpt")
    places = _places(spark)
    _land(spark, WAVE_1, schemas.CASE_REPORTS, landing)
    streams.stream_case_quarantine(spark, landing, places, out, checkpoint)
    _land(spark, WAVE_2, schemas.CASE_REPORTS, landing)
    streams.stream_case_quarantine(spark, landing, places, out, checkpoint)
    result = streams.stream_case_quarantine(spark, landing, places, out, checkpoint)
    assert sorted((r.report_id, r.reason) for r in result.collect()) == [
        (4, "bad_week_start"),
        (7, "unknown_city"),
        (8, "bad_week_start"),
    ]


def test_rows_of_a_micro_batch_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    cases = spark.createDataFrame(WAVE_1 + WAVE_2, schemas.CASE_REPORTS).selectExpr("*", "'cases' AS _feed")
    climate = spark.createDataFrame(CLIMATE_1, schemas.CLIMATE_READINGS).selectExpr("*", "'climate' AS _feed")
    both = cases.unionByName(climate, allowMissingColumns=True)
    state = work_dir(spark, "state")
    streams.create_state_tables(spark, state)
    streams.FeedUpserter(_places(spark), state, keep_panel=True)(both.mapInArrow(counted, both.schema), 0)
    assert read.value == len(WAVE_1 + WAVE_2 + CLIMATE_1)
    assert [(r.city, r.cases) for r in streams.read_state(spark, state, "panel").collect()] == [("alfa_sul", 21)]


def test_months_of_a_micro_batch_are_known_without_reading_its_table(spark, monkeypatch):
    state = work_dir(spark, "state")
    streams.create_state_tables(spark, state)
    handler = streams.FeedUpserter(_places(spark), state, keep_panel=True)
    monkeypatch.setattr(streams, "read_state", None)

    def months(rows):
        return handler.add_climate(spark.createDataFrame(rows, schemas.CLIMATE_READINGS), "panel-0")

    unusable = [("clima/gama_clima.csv", 2, "2020-01-31", "1", "1", "1", "1", "1", None, T1)]
    unusable += [("clima/beta_clima.csv", 2, "2020-01-31", None, "1", "1", "1", "1", None, T1)]
    assert months(CLIMATE_1 + CLIMATE_2 + CLIMATE_2 + unusable) == {dt.date(2020, 1, 1), dt.date(2020, 2, 1)}
    assert months(unusable) == months([]) == set()


def test_micro_batches_without_usable_rows_change_nothing(spark):
    cases_in, climate_in, state = work_dir(spark, "cases"), work_dir(spark, "climate"), work_dir(spark, "state")
    places = _places(spark)
    _land(spark, WAVE_1, schemas.CASE_REPORTS, cases_in)
    _land(spark, CLIMATE_1, schemas.CLIMATE_READINGS, climate_in)
    first = _sorted(streams.stream_monthly_panel(spark, cases_in, climate_in, places, state))
    _land(spark, [case_row(7, "gama", "2020-01-05", 3, 10.0), case_row(8, "beta", None, 3, 10.0)], schemas.CASE_REPORTS, cases_in)
    assert len(first) == 1 and _sorted(streams.stream_monthly_panel(spark, cases_in, climate_in, places, state)) == first
