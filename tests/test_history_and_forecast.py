"""Histories of case totals, filled weather and forecasts, by hand and against numpy.

All cities, counts and weather values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from epiweather import jobs
from epiweather.plans import forecast as forecast_plans
from epiweather.plans.panel import panel_with_filled_weather
from epiweather.schemas import MEASURES, PANEL_COLUMNS
from tests.feeds import case_row, climate_lines, write_feeds


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def fetched(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_history_keeps_revisions_and_skips_quiet_days(spark, tmp_path):
    rows = [
        case_row(1, "alfa", "2020-01-05", None, 9.0, model_version="2020-01-10", fetched_at=fetched("2020-01-10T23:59:59.999999")),
        case_row(2, "alfa", "2020-01-05", 5, 9.0, model_version="2020-01-11", fetched_at=fetched("2020-01-11T00:00:00")),
        case_row(3, "alfa", "2020-01-12", 4, 9.0, model_version="2020-01-20", fetched_at=fetched("2020-01-20T08:00:00")),
        # An older model run that arrives late changes nothing; a repeat neither.
        case_row(4, "alfa", "2020-01-12", 90, 9.0, model_version="2020-01-19", fetched_at=fetched("2020-01-25T08:00:00")),
        case_row(3, "alfa", "2020-01-12", 4, 9.0, model_version="2020-01-20", fetched_at=fetched("2020-01-20T08:00:00")),
        # Two changes on one day that cancel each other leave the total as it was.
        case_row(5, "alfa", "2020-01-05", 6, 9.0, model_version="2020-02-01", fetched_at=fetched("2020-02-01T08:00:00")),
        case_row(6, "alfa", "2020-01-12", 3, 9.0, model_version="2020-02-01", fetched_at=fetched("2020-02-01T09:00:00")),
        case_row(7, "alfa", "2020-01-12", 1, 9.0, model_version="2020-03-01", fetched_at=fetched("2020-03-01T09:00:00")),
    ]
    folder = write_feeds(spark, str(tmp_path), [("alfa", "AA")], rows, climate_lines("alfa", ["2020-01-31;1;1;1;1;1;"]))
    history = jobs.case_total_history(spark, folder).orderBy("known_from").collect()
    assert [(r.known_from, r.known_to, r.cases) for r in history] == [
        (day("2020-01-10"), day("2020-01-10"), 0),
        (day("2020-01-11"), day("2020-01-19"), 5),
        (day("2020-01-20"), day("2020-02-29"), 9),
        (day("2020-03-01"), None, 7),
    ]


def test_latest_figures_are_the_monthly_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    latest = jobs.case_total_history(spark, folder).where("known_to IS NULL").select("city", "month_start", "cases")
    totals = jobs.prepare_cases(spark, folder).select("city", "month_start", "cases")
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, totals.collect()))


def test_nowcast_divides_by_past_completeness(spark, tmp_path):
    rows = [
        # A settled month: 6 of its 8 cases were known after one month, all after two.
        case_row(1, "alfa", "2020-01-05", 6, 9.0, fetched_at=fetched("2020-01-20T00:00:00")),
        case_row(2, "alfa", "2020-01-12", 2, 9.0, fetched_at=fetched("2020-02-01T00:00:00")),
        case_row(3, "alfa", "2021-06-06", 3, 9.0, fetched_at=fetched("2021-06-20T00:00:00")),
        case_row(4, "alfa", "2021-05-02", 5, 9.0, fetched_at=fetched("2021-06-20T00:00:00")),
        # Too late to be known.
        case_row(5, "alfa", "2021-06-13", 50, 9.0, fetched_at=fetched("2021-07-01T00:00:00")),
    ]
    folder = write_feeds(spark, str(tmp_path), [("alfa", "AA")], rows, climate_lines("alfa", ["2020-01-31;1;1;1;1;1;"]))
    got = [tuple(r) for r in jobs.nowcast_state_cases(spark, folder).orderBy("month_start").collect()]
    assert got == [("AA", day("2021-05-01"), 5, 1.0, 5.0), ("AA", day("2021-06-01"), 3, 0.75, 4.0)]
    assert jobs.nowcast_state_cases(spark, folder, as_of="2019-01-01").count() == 0


def test_filled_rows_extend_the_panel(spark, data_root):
    folder = f"{data_root}/sf0.001"
    filled = jobs.panel_with_filled_weather(spark, folder)
    whole = filled.where("estimated = 0").select(*PANEL_COLUMNS)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, jobs.build_panel(spark, folder).collect()))
    assert filled.where("estimated > 0").count() > 0


def test_estimates_follow_the_state_and_stay_in_range(spark):
    cases = spark.createDataFrame(
        [("a", "AA", day("2021-01-01"), 1, 9.0), ("c", "AA", day("2021-01-01"), 1, 9.0)],
        "city string, state string, month_start date, cases long, population double",
    )
    lines = [("a", "AA", day("2020-01-01"), 10.0, 30.0, 25.0, 20.0, 99.0, True)]
    lines += [("b", "AA", day("2020-01-01"), 50.0, 30.0, 25.0, 20.0, 80.0, True)]
    lines += [("b", "AA", day("2021-01-01"), 10.0, 34.0, None, 20.0, 90.0, False)]
    columns = ", ".join(f"{m} double" for m in MEASURES)
    climate = spark.createDataFrame(lines, f"city string, state string, month_start date, {columns}, complete boolean")
    rows = panel_with_filled_weather(cases, climate).collect()
    assert [(r.city, r.estimated) for r in rows] == [("a", 5)]  # c never had any weather
    assert [rows[0][m] for m in MEASURES] == [0.0, 32.0, 25.0, 20.0, 100.0]
    assert panel_with_filled_weather(cases, climate.limit(0)).count() == 0


def test_forecast_equals_a_ridge_regression(spark):
    draw = np.random.default_rng(5)
    cases, weather = [], []
    for city in "abc":
        for k in range(40):
            month = dt.date(2015 + k // 12, k % 12 + 1, 1)
            if (city, k) != ("b", 20):
                cases.append((city, "AA", month, int(draw.integers(0, 300))))
            weather.append((city, "AA", month, float(draw.normal()), 25.0, float(draw.normal())))
    known = {(c, m.year * 12 + m.month): math.log1p(n) for c, _, m, n in cases}
    air = {(c, m.year * 12 + m.month): x for c, _, m, *x in weather}
    samples = forecast_plans.forecast_samples(
        spark.createDataFrame(cases, "city string, state string, month_start date, cases long"),
        spark.createDataFrame(
            weather, "city string, state string, month_start date, precip_mm double, temp_mean_c double, humidity_pct double"
        ),
    )
    models = forecast_plans.fit_forecasts(samples)
    got = {(r.city, r.horizon): r for r in forecast_plans.forecast_cases(samples, models).collect()}
    expected = {}
    for h in (1, 2, 3):
        inputs = {
            (c, m): [known[c, m], known[c, m + h - 12], known[c, m - 12], *air[c, m]]
            for c, m in known
            if (c, m + h - 12) in known and (c, m - 12) in known
        }
        train = [key for key in inputs if (key[0], key[1] + h) in known]
        x, y = np.array([inputs[k] for k in train]), np.array([known[c, m + h] for c, m in train])
        mean, deviation = x.mean(0), x.std(0)
        deviation[4] = np.inf  # the constant temperature
        # The penalty as six further samples; the intercept is free.
        z = np.hstack([(x - mean) / deviation, np.ones((len(x), 1))])
        z = np.vstack([z, np.eye(7)[:6]])
        w = np.linalg.lstsq(z, np.append(y, np.zeros(6)), rcond=None)[0]
        for city in "abc":
            last = max(m for c, m in known if c == city)
            if (city, last) in inputs:
                z = (np.array(inputs[city, last]) - mean) / deviation
                expected[city, h] = max(0.0, math.expm1(z @ w[:6] + w[6]))
    assert len(expected) == 9 and got.keys() == expected.keys()
    assert {k: r.predicted_cases for k, r in got.items()} == pytest.approx(expected)
    assert got["a", 3].month_start == dt.date(2018, 7, 1)


def test_no_forecast_without_training_samples(spark, golden):
    assert jobs.forecast_next_months(spark, golden).count() == 0
