"""Monthly climate feed: tagging, decimal-comma parsing, completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweather.functions import (
    CLIMATE_SUFFIX,
    city_from_path,
    is_missing_text,
    month_start,
    parse_decimal_comma,
)
from epiweather.operators.latest import latest_per_key
from epiweather.schemas import MEASURES


def drop_trailing_field(lines: DataFrame) -> DataFrame:
    """Drop the last field of each line by position.

    The feed table holds ``source_file`` and ``line_no``, then the line's seven
    ``;``-separated fields in file order, then ``fetched_at``. Every line ends in
    ``;``, so its seventh field is always empty and is dropped here.
    """
    line_fields = lines.columns[2:-1]
    return lines.drop(line_fields[-1])


def tag_climate_lines(climate_readings: DataFrame, places: DataFrame) -> DataFrame:
    """Climate lines of known cities with typed measures, ``complete`` and their arrival.

    Lines of unknown cities are dropped (inner join with the manifest, which
    Spark broadcasts when its measured size allows).
    """
    lines = drop_trailing_field(climate_readings)
    typed = lines.select(
        city_from_path("source_file", CLIMATE_SUFFIX).alias("city"),
        month_start(F.try_to_date("measured_on", "yyyy-MM-dd")).alias("month_start"),
        *[parse_decimal_comma(m).alias(m) for m in MEASURES],
        "fetched_at",
        "line_no",
    )
    complete = F.lit(True)
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull()
    return typed.join(places.select("city", "state"), "city", "inner").withColumn("complete", complete)


def scan_climate_readings(climate_readings: DataFrame, places: DataFrame) -> DataFrame:
    """Climate lines of known cities with typed, nullable measures and ``complete``."""
    return tag_climate_lines(climate_readings, places).select("city", "state", "month_start", *MEASURES, "complete")


def latest_complete_climate(climate_readings: DataFrame, places: DataFrame) -> DataFrame:
    """One complete row per city and month: of those fetched last, the last in its file.

    For feeds that deliver a month again; an incomplete line never replaces a complete one.
    """
    complete = tag_climate_lines(climate_readings, places).filter(F.col("complete") & F.col("month_start").isNotNull())
    return latest_per_key(
        complete, keys=["city", "state", "month_start"], order=["fetched_at", "line_no"], payload=MEASURES
    )


def prepare_climate(climate_readings: DataFrame, places: DataFrame) -> DataFrame:
    """Complete, typed and tagged monthly weather rows; incomplete lines are dropped."""
    return (
        scan_climate_readings(climate_readings, places)
        .filter(F.col("complete") & F.col("month_start").isNotNull())
        .select("city", "state", "month_start", *MEASURES)
    )


def climate_value_parse_audit(climate_readings: DataFrame) -> DataFrame:
    """Per measure: lines, missing, unparsable, parsed and zero values.

    One pass over the lines computes all five measures' counts (a single
    aggregation), then the row is unpivoted to one row per measure.
    """
    aggs = []
    for m in MEASURES:
        missing = is_missing_text(m)
        value = parse_decimal_comma(m)
        aggs += [
            F.count_if(missing).alias(f"{m}__missing"),
            F.count_if(~missing & value.isNull()).alias(f"{m}__unparsable"),
            F.count_if(value.isNotNull()).alias(f"{m}__parsed"),
            F.count_if(value == 0).alias(f"{m}__zeros"),
        ]
    wide = climate_readings.agg(F.count(F.lit(1)).alias("lines"), *aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col("lines").alias("lines"),
                    F.col(f"{m}__missing").alias("missing"),
                    F.col(f"{m}__unparsable").alias("unparsable"),
                    F.col(f"{m}__parsed").alias("parsed"),
                    F.col(f"{m}__zeros").alias("zeros"),
                )
                for m in MEASURES
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")


def climate_completeness(scanned: DataFrame) -> DataFrame:
    """Per city: lines, complete lines, month span and the longest incomplete run.

    A run is a stretch of consecutive calendar months that all have a line and
    are all incomplete. Consecutive incomplete months share
    ``month_index - rank``, so runs are found with one ranking over a city's
    distinct incomplete months: a city's window partition is bounded by the
    calendar, not by the data volume.
    """
    month_index = F.year("month_start") * 12 + F.month("month_start")
    # One row per incomplete city-month (repeated lines collapse map-side), so
    # the ranking below sees at most one row per calendar month.
    incomplete = (
        scanned.filter(~F.col("complete") & F.col("month_start").isNotNull()).select("city", "month_start").distinct()
    )
    by_city = Window.partitionBy("city").orderBy("month_start")
    runs = (
        incomplete.withColumn("run", month_index - F.row_number().over(by_city))
        .groupBy("city", "run")
        .agg(F.count(F.lit(1)).alias("length"))
        .groupBy("city")
        .agg(F.max("length").cast("int").alias("longest_gap"))
    )
    summary = scanned.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("complete").alias("complete_lines"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
    )
    return summary.join(runs, "city", "left").select(
        "city",
        "state",
        "lines",
        "complete_lines",
        "first_month",
        "last_month",
        F.coalesce("longest_gap", F.lit(0)).alias("longest_gap"),
    )
