"""Build small feed tables for tests, in the delivered layout.

Every city, count and weather value built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from epiweather import schemas

FETCHED = dt.datetime(2021, 6, 1, 12, 0, 0)


def case_row(report_id, city, week_start, cases, population, locality_id=0, model_version="2021-01-01",
             fetched_at=FETCHED, folder="dengue", epi_week=202001):
    """One case_reports row; unused feed columns are left NULL."""
    row = {f.name: None for f in schemas.CASE_REPORTS.fields}
    row.update(
        report_id=report_id,
        source_file=f"{folder}/{city}_dengue.csv",
        week_start=week_start,
        epi_week=epi_week,
        locality_id=locality_id,
        cases=cases,
        model_version=model_version,
        population=population,
        fetched_at=fetched_at,
    )
    return tuple(row[f.name] for f in schemas.CASE_REPORTS.fields)


def climate_lines(city, lines, fetched_at=FETCHED):
    """climate_readings rows from ``;``-separated lines as the file holds them."""
    rows = []
    for line_no, line in enumerate(lines, start=2):
        fields = line.split(";")
        assert len(fields) == 7, line
        rows.append((f"clima/{city}_clima.csv", line_no, *fields[:6], None, fetched_at))
    return rows


def write_feeds(spark: SparkSession, folder: str, places, cases, climate, feed_files=()):
    """Write the four feed tables as Parquet into ``folder``."""
    spark.createDataFrame(
        [(1000 + i, c, s, c.title()) for i, (c, s) in enumerate(places)], schemas.PLACES
    ).write.parquet(f"{folder}/places.parquet")
    spark.createDataFrame(list(cases), schemas.CASE_REPORTS).write.parquet(f"{folder}/case_reports.parquet")
    spark.createDataFrame(list(climate), schemas.CLIMATE_READINGS).write.parquet(f"{folder}/climate_readings.parquet")
    spark.createDataFrame(list(feed_files), schemas.FEED_FILES).write.parquet(f"{folder}/feed_files.parquet")
    return folder
