"""Outbreaks, refreshed panels, the wide weather table and forecasts on worked examples.

All cities, counts and weather values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiweather import jobs
from epiweather.operators.mlp import NetworkRegressor
from epiweather.plans import cases as case_plans
from epiweather.plans import model as model_plans
from epiweather.sources.warehouse_store import read_warehouse

MONTHS = "city string, state string, month_start date, cases long"


def test_outbreaks_cross_the_new_year_and_end_at_gaps(spark):
    usual = [("a", "AA", dt.date(y, m, 1), n) for y, n in ((2010, 1), (2011, 2), (2012, 3), (2013, 9)) for m in (1, 2, 12)]
    # Levels: 3 in December 2013; of 1, 2, 3, 9 the third quartile 3 in January and February 2014.
    rows = usual + [("a", "AA", dt.date(2014, 1, 1), 9), ("a", "AA", dt.date(2014, 2, 1), 3), ("b", "BB", dt.date(2014, 1, 1), 99)]
    got = case_plans.outbreak_episodes(spark.createDataFrame(rows, MONTHS)).orderBy("first_month").collect()
    assert [tuple(r) for r in got] == [
        ("a", "AA", dt.date(2013, 1, 1), dt.date(2013, 2, 1), 2, 18, 12, dt.date(2013, 1, 1)),
        ("a", "AA", dt.date(2013, 12, 1), dt.date(2014, 1, 1), 2, 18, 12, dt.date(2013, 12, 1)),
    ]


def test_a_delivery_adds_and_revises_months_once(spark, golden, tmp_path):
    climate = tmp_path / "clima/beta_clima.csv"
    climate.parent.mkdir()
    climate.write_text(
        "Data Medicao;PRECIPITACAO TOTAL, MENSAL(mm);TEMPERATURA MAXIMA MEDIA, MENSAL(°C);"
        "TEMPERATURA MEDIA COMPENSADA, MENSAL(°C);TEMPERATURA MINIMA MEDIA, MENSAL(°C);"
        "UMIDADE RELATIVA DO AR, MEDIA MENSAL(%);\n"
        "2020-01-31;null;20;15;10;90;\n2020-02-29;7;21;16;11;80;\n",
        encoding="utf-8",
    )
    cases = tmp_path / "dengue/alfa_sul_dengue.csv"
    cases.parent.mkdir()
    cases.write_text(
        "id,data_iniSE,Localidade_id,casos,versao_modelo,pop\n"
        "90,2020-02-02,0,25.0,2022-01-01,1100\n91,2020-03-01,0,1,2020-01-01,1100\n92,02/02/2020,0,1,2022-01-01,1100\n"
    )
    quarantine = str(tmp_path / "quarantine")
    for _ in range(2):
        got = jobs.refresh_panel(spark, golden, str(tmp_path), quarantine_dir=quarantine)
        assert sorted((r.city, r.month, r.cases, r.precip_mm, r.change) for r in got.collect()) == [
            ("alfa_sul", 1, 10, 100.5, "unchanged"),
            ("alfa_sul", 2, 25, 0.5, "revised"),
            ("alfa_sul", 3, 30, 50.5, "unchanged"),
            ("beta", 1, 5, 0.0, "unchanged"),
            ("beta", 2, 8, 7.0, "new"),
        ]
        assert [r.report_id for r in spark.read.parquet(quarantine).collect()] == [92]


def test_two_scores_stand_side_by_side_per_city(spark, golden, tmp_path):
    out = str(tmp_path / "wide")
    got = jobs.report_cases_weather_wide(spark, golden, window=("2020-02-01", "2020-12-01"), out_dir=out).collect()
    assert sorted((r.month_start.month, r.cities, r.cases_z[1]) for r in got) == [
        (2, ["alfa_sul", "beta"], None),
        (3, ["alfa_sul", "beta"], None),
    ]
    assert {r.month_start.month: round(r.cases_z[0], 6) for r in got} == {2: 0.0, 3: 1.224745}
    columns = spark.read.parquet(out)
    assert columns.columns == ["month_start", "alfa_sul_cases_z", "alfa_sul_weather_z", "beta_cases_z", "beta_weather_z"]


def test_missing_months_get_the_last_known_population(spark, golden):
    quick = NetworkRegressor(hidden=(4,), epochs=2, rounds=1, shards=1, order_cols=("city", "month_start"))
    got = jobs.predict_unreported_months(spark, golden, regressor=quick).collect()
    assert [(r.city, r.month_start, r.population) for r in got] == [("beta", dt.date(2020, 3, 1), 500.0)]
    assert got[0].predicted_cases is not None


def test_forecasts_are_compared_with_the_year_before(spark):
    rows = spark.createDataFrame(
        [("a", dt.date(2019, 1, 1), 4.0), ("a", dt.date(2020, 1, 1), 7.0), ("a", dt.date(2020, 2, 1), 1.0)],
        "city string, month_start date, label double",
    )
    scored = rows.where("month_start >= '2020-01-01'").withColumn("predicted_cases", F.lit(5.0))
    assert [tuple(r) for r in model_plans.forecast_errors(scored, rows).collect()] == [(2020, 1, 2.0, 2.0, 3.0, 3.0)]


def test_each_bucket_of_a_fact_is_one_file(spark, golden, tmp_path):
    location = str(tmp_path / "warehouse")
    jobs.load_warehouse_tables(spark, golden, location, database="wh_files")
    files = read_warehouse(spark, location)["fact_cases"].inputFiles()
    buckets = {f.rpartition("_")[2] for f in files}
    assert len(files) == len(buckets)
