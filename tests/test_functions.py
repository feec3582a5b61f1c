"""Column expressions on odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiweather.functions import (
    CASE_SUFFIX,
    city_from_path,
    clean_header_name,
    clean_header_text,
    decimal_comma_text,
    incidence_percent,
    parse_decimal_comma,
    strict_iso_date,
)


def test_strict_iso_date(spark):
    texts = [" 2016-01-03 ", "2016-01-03", "03/01/2016", "2016-01-03T00:00:00", "", "   ", None, "2021-02-30", "2016-1-3"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(strict_iso_date("t")).collect()]
    assert got == [dt.date(2016, 1, 3), dt.date(2016, 1, 3), None, None, None, None, None, None, None]


def test_parse_decimal_comma(spark):
    texts = ["273,6", ",8", "74", "0", "null", "NULL", " Null ", "", "abc", "1000.0", " 21,82258064516129 ", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal_comma("t")).collect()]
    assert got == [273.6, 0.8, 74.0, 0.0, None, None, None, None, None, 1000.0, 21.82258064516129, None]


def test_city_from_path_keeps_underscores(spark):
    paths = ["dengue/nova_kebilama_do_sul_dengue.csv", "dengue/area003/sao_x_dengue.csv", "x_dengue.csv.bak"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in paths], "p string").select(city_from_path("p", CASE_SUFFIX)).collect()]
    assert got == ["nova_kebilama_do_sul", "sao_x", "x_dengue.csv.bak"]


def test_clean_header_name(spark):
    raw = ["A #B, C&D@(°C)", "Data  Medicao", "UMIDADE RELATIVA DO AR, MEDIA MENSAL(%)", "", "TEMP MAX, MEDIA(°C)"]
    got = [r[0] for r in spark.createDataFrame([(h,) for h in raw], "h string").select(clean_header_name("h")).collect()]
    assert got == ["a_b_cd(°c)", "data__medicao", "umidade_relativa_do_ar_media_mensal(%)", "", "temp_max_media(°c)"]
    assert [clean_header_text(h) for h in raw] == got


def test_decimal_comma_text(spark):
    values = [273.6, 0.8, 0.0, None, 1234567.1234565, -2.5, 21.82258064516129]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(decimal_comma_text("v")).collect()]
    assert got == ["273,600000", "0,800000", "0,000000", None, "1234567,123457", "-2,500000", "21,822581"]


def test_incidence_percent_nulls_on_zero_population(spark):
    rows = [(10, 1000.0), (5, 0.0), (5, None)]
    got = [r[0] for r in spark.createDataFrame(rows, "c long, p double").select(incidence_percent("c", "p")).collect()]
    assert got == [1.0, None, None]


def test_trailing_separator_field_is_kept_empty(spark):
    got = spark.createDataFrame([("a;b;",)], "h string").select(F.split("h", ";", -1)).first()[0]
    assert got == ["a", "b", ""]
