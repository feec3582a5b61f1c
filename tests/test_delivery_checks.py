"""Quoted fields, header lines, reordered panels, fault reports and swapped databases.

All files and rows are made up for the tests; many are deliberately broken.
"""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F

from epiweather import jobs
from epiweather.functions import split_fields
from epiweather.sources.csv_feeds import CASE_FIELDS, scan_case_csv
from epiweather.sources.panel_csv import scan_panel_csv, write_panel_csv


def test_quotes_keep_separators_inside_fields(spark):
    lines = ["a,b,,c", '"a,1",b', ',"say ""hi"", now",', '""', 'x,"open,y', '"a"b,c', "", '"";"b"', 'a,"b"']
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in rows.select(split_fields(F.col("line"), ",")).collect()]
    assert got[:5] == [["a", "b", "", "c"], ["a,1", "b"], ["", 'say "hi", now', ""], [""], ["x", '"open', "y"]]
    assert got[6] == [""] and got[8] == ["a", "b"]
    assert rows.where("line = '\"\";\"b\"'").select(split_fields(F.col("line"), ";")).first()[0] == ["", "b"]
    long = '"' + "x," * 100_000 + '",1'
    assert spark.createDataFrame([(long,)], "line string").select(F.size(split_fields(F.col("line"), ","))).first()[0] == 2


def test_only_the_first_line_is_a_header(spark, tmp_path):
    (tmp_path / "gama_dengue.csv").write_text('casos,"versao,modelo",data_iniSE\n3,"1,5",2022-01-02\ncasos,"versao,modelo",data_iniSE\n')
    got = scan_case_csv(spark, str(tmp_path)).select("cases", "week_start").collect()
    assert sorted(map(tuple, got), key=str) == [(3, "2022-01-02"), (None, "data_iniSE")]


def test_panel_columns_are_found_by_name(spark, golden, tmp_path):
    panel = jobs.build_panel(spark, golden)
    write_panel_csv(panel, str(tmp_path / "panel"))
    text = spark.read.options(header=True, sep=";").csv(str(tmp_path / "panel"))
    turned = text.select(*reversed(text.columns), F.lit("x").alias("note"))
    turned.write.options(header=True, sep=";").csv(str(tmp_path / "turned"))
    again = scan_panel_csv(spark, str(tmp_path / "turned"))
    assert again.columns == panel.columns and sorted(again.collect()) == sorted(panel.collect())


def test_faults_of_a_delivery(spark, tmp_path):
    names = [{"data_inise": "data_iniSE"}.get(n, n) for n in CASE_FIELDS.values() if n != "tweet"]
    good = {"data_iniSE": "2022-01-02", "casos": "3.0", "pop": "1000"}
    climate = "Data Medicao;PRECIPITACAO  TOTAL, MENSAL(mm);Temperatura Maxima Media, Mensal(°C);"

    def line(**changed):
        return ",".join((good | changed).get(n, "") for n in names)

    files = {
        "2023/alfa_dengue.csv": [",".join(names), line(), line(), " ", line(casos='" x,"""'), line(pop="null", data_iniSE="2022-02-30"), "1,2"],
        "2023/beta_clima.csv": [climate, "2022-01-31;,8;-1,5;", "2022-02-28;1.5;NULL;", "2022-03-31;,;3;"],
        "notes.txt": ["not a feed"],
    }
    rows = [(name, k, text) for name, some in files.items() for k, text in enumerate(some, start=1)]
    spark.createDataFrame([*rows, rows[1]], "file_name string, line_no int, line string").write.parquet(f"{tmp_path}/delivery_lines.parquet")
    places = "geocode long, city string, state string, display_name string"
    spark.createDataFrame([(1, "alfa", "AA", None)], places).write.parquet(f"{tmp_path}/places.parquet")
    got = jobs.delivery_error_report(spark, str(tmp_path), str(tmp_path / "report"))
    a, b = "2023/alfa_dengue.csv", "2023/beta_clima.csv"
    rain, hottest = "precipitacao_total_mensal(mm)", "temperatura_maxima_media_mensal(°c)"
    want = {
        (a, 1, "missing_column", "tweet", None),
        (a, 3, "repeated_line", None, None),
        (a, 5, "bad_value", "casos", ' x,"'),
        (a, 6, "missing_value", "pop", "null"),
        (a, 6, "bad_value", "data_iniSE", "2022-02-30"),
        (a, 7, "wrong_length", None, None),
        (b, 1, "unknown_city", None, None),
        *((b, 1, "missing_column", name, None) for name in (
            "temperatura_media_compensada_mensal(°c)", "temperatura_minima_media_mensal(°c)", "umidade_relativa_do_ar_media_mensal(%)")),
        (b, 3, "bad_value", rain, "1.5"),
        (b, 3, "missing_value", hottest, "NULL"),
        (b, 4, "bad_value", rain, ","),
    }
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want
    written = [row for path in glob.glob(f"{tmp_path}/report/*.csv") for row in csv.DictReader(open(path, encoding="utf-8"))]
    assert len(written) == len(want) and ' x,"' in {row["value"] for row in written}
