"""Delivered files: header cleaning, layout audit and city tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweather.functions import CASE_SUFFIX, CLIMATE_SUFFIX, city_from_path, clean_header_name

# Header field separator of each feed.
FEED_SEPARATORS = {"cases": ",", "climate": ";"}


def normalize_headers(feed_files: DataFrame) -> DataFrame:
    """One row per delivered file and header field, with its cleaned name.

    Case headers split on ``,`` and climate headers on ``;``; a trailing
    separator gives a last, empty field.
    """
    separator = F.when(F.col("feed") == "climate", F.lit(";")).otherwise(F.lit(","))
    fields = F.split(F.col("header"), separator, -1)
    return feed_files.select("file_name", F.posexplode(fields).alias("pos", "raw_name")).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_header_name("raw_name").alias("clean_name"),
    )


def feed_header_audit(feed_files: DataFrame) -> DataFrame:
    """Flag files whose cleaned header differs from their feed's usual layout.

    The usual layout is the feed's most frequent ordered list of cleaned names;
    ties go to the list whose names joined by ``|`` sort first. ``same_names``
    compares the sets without the empty trailing field; ``same_order`` compares
    the ordered lists.
    """
    separator = F.when(F.col("feed") == "climate", F.lit(";")).otherwise(F.lit(","))
    names = F.transform(F.split(F.col("header"), separator, -1), lambda raw: clean_header_name(raw))
    files = feed_files.select("file_name", "feed", names.alias("names")).withColumns(
        {
            "fields": F.size("names").cast("int"),
            "name_set": F.array_sort(F.array_distinct(F.filter("names", lambda n: n != ""))),
            "joined": F.array_join("names", "|"),
        }
    )
    layouts = files.groupBy("feed", "names", "joined", "name_set").agg(F.count(F.lit(1)).alias("files"))
    rank = Window.partitionBy("feed").orderBy(F.col("files").desc(), F.col("joined").asc())
    usual = (
        layouts.withColumn("_rank", F.row_number().over(rank))
        .filter(F.col("_rank") == 1)
        .select("feed", F.col("names").alias("usual_names"), F.col("name_set").alias("usual_set"))
    )
    return files.join(usual, "feed", "left").select(
        "file_name",
        "feed",
        "fields",
        (F.col("name_set") == F.col("usual_set")).alias("same_names"),
        (F.col("names") == F.col("usual_names")).alias("same_order"),
    )


def tag_source_city(case_reports: DataFrame, climate_readings: DataFrame, places: DataFrame) -> DataFrame:
    """Every source file of both feeds with its city, state (NULL if unknown) and rows."""
    case_files = case_reports.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file", F.lit("cases").alias("feed"), city_from_path("source_file", CASE_SUFFIX).alias("city"), "rows"
    )
    climate_files = climate_readings.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file",
        F.lit("climate").alias("feed"),
        city_from_path("source_file", CLIMATE_SUFFIX).alias("city"),
        "rows",
    )
    return (
        case_files.unionByName(climate_files)
        .join(places.select("city", "state"), "city", "left")
        .select("source_file", "feed", "city", "state", "rows")
    )
