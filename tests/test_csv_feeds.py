"""Raw CSV feeds: reordered and cosmetically different headers line up by name."""

from __future__ import annotations

import datetime as dt

from epiweather.plans import cases as case_plans
from epiweather.plans import climate as climate_plans
from epiweather.plans import panel as panel_plans
from epiweather.sources.csv_feeds import scan_case_csv, scan_climate_csv, scan_delivery

CLIMATE_HEADER = (
    "Data Medicao;PRECIPITACAO TOTAL, MENSAL(mm);TEMPERATURA MAXIMA MEDIA, MENSAL(°C);"
    "TEMPERATURA MEDIA COMPENSADA, MENSAL(°C);TEMPERATURA MINIMA MEDIA, MENSAL(°C);"
    "UMIDADE RELATIVA DO AR, MEDIA MENSAL(%);"
)
# A cosmetic variant: title case, doubled spaces and a stray "#".
CLIMATE_HEADER_VARIANT = (
    "Data  Medicao;#Precipitacao Total, Mensal(mm);Temperatura Maxima Media, Mensal(°C);"
    "Temperatura Media Compensada, Mensal(°C);Temperatura Minima Media, Mensal(°C);"
    "Umidade Relativa Do Ar, Media Mensal(%);"
)
CASE_HEADER = "data_iniSE,casos,pop,id,Localidade_id,versao_modelo"
CASE_HEADER_REORDERED = "pop,versao_modelo,id,casos,Localidade_id,data_iniSE"


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_csv_feeds_build_the_golden_panel(spark, tmp_path):
    _write(
        tmp_path / "clima/alfa_sul_clima.csv",
        [CLIMATE_HEADER, "2020-01-31;100,5;30;25;20;80;", "2020-02-29;,5;31;26;21;70;",
         "2020-03-31;50,5;32;27;22;60;", "2020-04-30;10;29;24;19;null;"],
    )
    _write(
        tmp_path / "clima/beta_clima.csv",
        [CLIMATE_HEADER_VARIANT, "2020-01-31;0;20;15;10;90;", "2020-02-29;null;null;null;null;null;",
         "2020-03-31;20;22;17;12;85;"],
    )
    _write(
        tmp_path / "dengue/alfa_sul_dengue.csv",
        [CASE_HEADER, "2019-12-29,7,1000,1,0,2021-01-01", "2020-01-05,4,1000,2,0,2021-01-01",
         "2020-01-26,6,1100,3,0,2021-01-01", "2020-02-02,20,1100,4,0,2021-01-01",
         "2020-03-01,30,1100,5,0,2021-01-01", "2020-04-05,9,1100,6,0,2021-01-01"],
    )
    # Same columns, another order: values must still land in the right columns.
    _write(
        tmp_path / "dengue/beta_dengue.csv",
        [CASE_HEADER_REORDERED, "500,2021-01-01,7,5,0,2020-01-05", "500,2021-01-01,8,8,0,2020-02-02"],
    )
    places = spark.createDataFrame([(1, "alfa_sul", "AA", None), (2, "beta", "BB", None)], "geocode long, city string, state string, display_name string")
    case_rows = scan_case_csv(spark, str(tmp_path))
    climate_rows = scan_climate_csv(spark, str(tmp_path))
    beta = sorted((r.week_start, r.cases, r.population) for r in case_rows.filter("report_id >= 7").collect())
    assert beta == [("2020-01-05", 5, 500.0), ("2020-02-02", 8, 500.0)]
    panel = panel_plans.monthly_panel(
        case_plans.prepare_cases(case_rows, places), climate_plans.prepare_climate(climate_rows, places)
    )
    got = sorted((r.month_start, r.city, r.cases, r.population, r.precip_mm) for r in panel.collect())
    assert got == [
        (dt.date(2020, 1, 1), "alfa_sul", 10, 1000.0, 100.5),
        (dt.date(2020, 1, 1), "beta", 5, 500.0, 0.0),
        (dt.date(2020, 2, 1), "alfa_sul", 20, 1100.0, 0.5),
        (dt.date(2020, 3, 1), "alfa_sul", 30, 1100.0, 50.5),
    ]


def test_odd_files_keep_lines_and_fields_in_place(spark, tmp_path):
    # Made-up files: an extra field, a missing one, short and repeated lines, blank ends.
    _write(
        tmp_path / "2023/dengue/gama_dengue.csv",
        ["casos,casprov,data_iniSE,id", "3.0,9,2022-01-02,9007199254740993", "3.0,9,2022-01-02,9007199254740993", ",1,2022-01-09", ""],
    )
    _write(
        tmp_path / "2023/clima/gama_clima.csv",
        ["PRECIPITACAO  TOTAL, MENSAL(mm);#Data Medicao;", ",8;2022-01-31;", "", "null;2022-02-28;"],
    )
    received = spark.createDataFrame(
        [("2023/dengue/gama_dengue.csv", dt.datetime(2023, 1, 5))], "file_name string, fetched_at timestamp"
    )
    rows = scan_delivery(spark, str(tmp_path), received)
    cases = rows.where("feed = 'cases'").orderBy("week_start")
    assert [tuple(r) for r in cases.select("line_no", "week_start", "cases", "report_id", "tweet").collect()] == [
        (None, "2022-01-02", 3, 9007199254740993, None),
        (None, "2022-01-02", 3, 9007199254740993, None),
        (None, "2022-01-09", None, None, None),
    ]
    assert {r[0] for r in cases.select("fetched_at").collect()} == {dt.datetime(2023, 1, 5)}
    climate = rows.where("feed = 'climate'").orderBy("line_no")
    assert [tuple(r) for r in climate.select("source_file", "line_no", "measured_on", "precip_mm", "temp_max_c").collect()] == [
        ("2023/clima/gama_clima.csv", 2, "2022-01-31", ",8", None),
        ("2023/clima/gama_clima.csv", 4, "2022-02-28", "null", None),
    ]
