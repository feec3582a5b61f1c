"""Values at the edges of a result's definition, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from epiweather.functions import decimal_comma_text, parse_decimal_comma
from epiweather.jobs import build_panel
from epiweather.operators.keys import dense_keys
from epiweather.operators.scaling import zscore
from epiweather.plans.panel import case_weather_lag_correlation, pearson
from epiweather.plans.warehouse import build_warehouse, star_join
from epiweather.session import work_dir
from epiweather.sources.warehouse_store import append_load, write_validated


def test_constant_groups_have_no_spread_on_any_partitioning(spark):
    rows = [(g, 0.1 * g + 1e5) for g in range(97) for _ in range(7)]
    df = spark.createDataFrame(rows, "g int, x double").repartition(5)
    scores = zscore(df, ["x"], ["g"]).agg(F.min("x_z"), F.max("x_z")).first()
    assert tuple(scores) == (0.0, 0.0)
    values = df.withColumn("y", F.rand(1)).groupBy("g").agg(pearson(F.col("x"), F.col("y")).alias("r"))
    assert values.where("r IS NOT NULL").count() == 0


def test_words_that_casts_take_for_numbers_are_not_numbers(spark):
    texts = ["NaN", "Infinity", "12d", "1e3", ",8", "7,", "-2,5", "null", "", "1,2,3"]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_comma("t")).collect()]
    assert got == [None, None, None, 1000.0, 0.8, 7.0, -2.5, None, None, None]


@pytest.mark.parametrize("value", [1e33, float("nan")])
def test_numbers_without_decimal_text_fail(spark, value):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(value,)], "v double").select(decimal_comma_text("v")).collect()


def test_lagged_weather_counts_without_cases_in_its_own_month(spark):
    month = lambda m: dt.date(2020, m, 1)
    weather = spark.createDataFrame(
        [("a", month(m), float(m), 20.0) for m in (1, 2, 3)], "city string, month_start date, precip_mm double, temp_mean_c double"
    )
    cases = spark.createDataFrame([("a", month(m), 10 * m) for m in (2, 3, 4)], "city string, month_start date, cases long")
    got = {r.lag_months: (r.months, r.corr_precip, r.corr_temp) for r in case_weather_lag_correlation(cases, weather).collect()}
    # One month apart, January to March meet February to April, though the panel has two months only.
    assert set(got) == {1}
    assert got[1][0] == 3 and got[1][1] == pytest.approx(1.0) and got[1][2] is None


@pytest.mark.parametrize("parts", [1, 4, 7])
def test_keys_do_not_depend_on_partitions_or_a_crowded_month(spark, parts):
    df = spark.range(500).select(F.when(F.col("id") < 450, 3).otherwise(F.col("id") % 5).alias("month"), "id")
    keyed = dense_keys(df.repartition(parts), "k", order=[F.col("month"), F.col("id")]).orderBy("k").collect()
    assert [r.k for r in keyed] == list(range(1, 501))
    assert [(r.month, r.id) for r in keyed] == sorted((r.month, r.id) for r in keyed)


def test_a_repeated_append_adds_nothing(spark, golden):
    panel = build_panel(spark, golden)
    location = work_dir(spark, "plain name")
    write_validated(spark, build_warehouse(panel.where("month = 1")), location)
    first = star_join(append_load(spark, location, panel.where("month > 1"))).count()
    assert star_join(append_load(spark, location, panel.where("month > 1"))).count() == first == panel.count()
