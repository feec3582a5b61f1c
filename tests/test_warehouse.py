"""Warehouse loads: validation before writing, reruns, appends and upserts."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from epiweather import jobs
from epiweather.plans import warehouse as warehouse_plans
from epiweather.session import work_dir
from epiweather.sources.warehouse_store import (
    ConstraintViolation,
    append_load,
    read_warehouse,
    upsert_load,
    write_validated,
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_planted_violations_are_counted_once_each(spark):
    dates = spark.createDataFrame([(1, 1, 2020), (2, 2, 2020)], "date_id long, month int, year int")
    cities = spark.createDataFrame([(1, "a", "AA", 10.0), (1, "b", "BB", 20.0)], "city_id long, city string, state string, population double")
    climate = spark.createDataFrame(
        [(1, 1.0, 2.0, 3.0, 4.0, None, 1, 1), (2, 1.0, 2.0, 3.0, 4.0, 5.0, 9, 1)],
        "climate_id long, precip_mm double, temp_max_c double, temp_mean_c double, temp_min_c double, "
        "humidity_pct double, date_id long, city_id long",
    )
    cases = spark.createDataFrame([(1, 5, 1, 1, 1), (2, 6, 2, 1, 2)], "case_id long, cases long, date_id long, city_id long, climate_id long")
    tables = {"dim_date": dates, "dim_city": cities, "fact_climate": climate, "fact_cases": cases}
    found = {r.rule: r.violations for r in warehouse_plans.constraint_violations(tables).collect()}
    assert len(found) == 29
    assert {k: v for k, v in found.items() if v} == {
        "not_null:fact_climate.humidity_pct": 1,
        "primary_key:dim_city": 2,
        "foreign_key:fact_climate.date_id": 1,
    }
    location = work_dir(spark, "warehouse")
    with pytest.raises(ConstraintViolation):
        write_validated(spark, tables, location)
    with pytest.raises(Exception):
        spark.read.parquet(f"{location}/dim_date").count()


def test_rerun_gives_identical_tables(spark, golden):
    location = work_dir(spark, "warehouse")
    first = {t: _rows(df) for t, df in jobs.load_warehouse_tables(spark, golden, location).items()}
    second = {t: _rows(df) for t, df in jobs.load_warehouse_tables(spark, golden, location).items()}
    assert first == second
    assert len(first["fact_cases"]) == 4


def test_append_continues_keys(spark, golden):
    panel = jobs.build_panel(spark, golden)
    location = work_dir(spark, "warehouse")
    write_validated(spark, warehouse_plans.build_warehouse(panel.filter(F.col("month") == 1)), location)
    tables = append_load(spark, location, panel.filter(F.col("month") > 1))
    assert _rows(tables["dim_date"]) == [(1, 1, 2020), (2, 2, 2020), (3, 3, 2020)]
    assert [r[0] for r in _rows(tables["fact_cases"])] == [1, 2, 3, 4]
    assert _rows(tables["dim_city"]) == [(1, "alfa_sul", "AA", 1000.0), (2, "beta", "BB", 500.0), (3, "alfa_sul", "AA", 1100.0)]
    star = warehouse_plans.star_join(tables)
    assert star.count() == 4 and star.select("city", "year", "month").distinct().count() == 4


def test_upsert_updates_in_place_and_inserts(spark, golden):
    panel = jobs.build_panel(spark, golden)
    location = work_dir(spark, "warehouse")
    write_validated(spark, warehouse_plans.build_warehouse(panel.filter(F.col("month") < 3)), location)
    before = {r.case_id: r for r in read_warehouse(spark, location)["fact_cases"].collect()}
    revised = panel.withColumn("cases", F.when(F.col("month") == 1, F.col("cases") + 100).otherwise(F.col("cases")))
    tables = upsert_load(spark, location, revised.filter((F.col("month") == 1) | (F.col("month") == 3)))
    after = {r.case_id: r for r in tables["fact_cases"].collect()}
    assert set(after) == {1, 2, 3, 4}
    assert {k: after[k].cases for k in before} == {1: 110, 2: 105, 3: 20}
    assert after[4].cases == 30 and after[4].date_id == 3
    star = {(r.city, r.month): r.cases for r in warehouse_plans.star_join(tables).collect()}
    assert star == {("alfa_sul", 1): 110, ("beta", 1): 105, ("alfa_sul", 2): 20, ("alfa_sul", 3): 30}


def test_upsert_adds_a_revised_population_once(spark, golden):
    panel = jobs.build_panel(spark, golden)
    location = work_dir(spark, "warehouse")
    write_validated(spark, warehouse_plans.build_warehouse(panel), location)
    revised = panel.filter("city = 'beta'").withColumn("population", F.lit(750.0))
    for _ in range(2):
        tables = upsert_load(spark, location, revised)
        versions = [r[1:] for r in _rows(tables["dim_city"]) if r[1] == "beta"]
        assert versions == [("beta", "BB", 500.0), ("beta", "BB", 750.0)]
        assert tables["fact_cases"].count() == 4


def test_create_tables_keeps_existing_rows(spark, golden):
    location = work_dir(spark, "warehouse")
    jobs.load_warehouse_tables(spark, golden, location, database="wh_keep")
    declared = jobs.create_warehouse_tables(spark, golden, location=location, database="wh_keep")
    assert declared.count() == 20
    assert spark.table("wh_keep.fact_cases").count() == 4
    assert spark.table("wh_keep.dim_date").schema["date_id"].dataType.typeName() == "long"


def test_append_and_upsert_keep_the_catalog_bucketing(spark, golden):
    panel = jobs.build_panel(spark, golden)
    location = work_dir(spark, "warehouse")
    database = "wh_bucketed"
    staged = warehouse_plans.build_warehouse(panel.filter(F.col("month") == 1))
    write_validated(spark, staged, location, database=database, buckets=4)
    tables = append_load(spark, location, panel.filter(F.col("month") == 2), database=database)
    assert [r[0] for r in _rows(tables["fact_cases"])] == [1, 2, 3]
    tables = upsert_load(spark, location, panel.filter(F.col("month") == 3), database=database)
    assert [r[0] for r in _rows(tables["fact_cases"])] == [1, 2, 3, 4]
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {database}.fact_cases").collect()}
    assert described.get("Num Buckets") == "4"
    assert warehouse_plans.star_join(tables).count() == 4
