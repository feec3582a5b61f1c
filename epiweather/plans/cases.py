"""Weekly case feed: tagging, validation, quarantine, revisions and monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweather.functions import CASE_SUFFIX, city_from_path, month_start, strict_iso_date
from epiweather.operators.latest import latest_per_key

REASON_UNKNOWN_CITY = "unknown_city"
REASON_BAD_WEEK = "bad_week_start"

SCAN_COLUMNS = [
    "report_id",
    "city",
    "state",
    "locality_id",
    "week_start",
    "epi_week",
    "cases",
    "population",
    "model_version",
    "fetched_at",
]


def tag_case_rows(case_reports: DataFrame, places: DataFrame) -> DataFrame:
    """Every case row with its city, state (NULL if unknown), parsed week and reason.

    ``reason`` is NULL for usable rows, else ``unknown_city`` or
    ``bad_week_start``. The manifest is joined by city; Spark broadcasts it when
    its measured size allows and shuffles otherwise.
    """
    manifest = places.select("city", "state")
    tagged = case_reports.withColumns(
        {
            "city": city_from_path("source_file", CASE_SUFFIX),
            "week_date": strict_iso_date("week_start"),
        }
    )
    return tagged.join(manifest, "city", "left").withColumn(
        "reason",
        F.when(F.col("state").isNull(), F.lit(REASON_UNKNOWN_CITY)).when(
            F.col("week_date").isNull(), F.lit(REASON_BAD_WEEK)
        ),
    )


def scan_case_reports(case_reports: DataFrame, places: DataFrame) -> DataFrame:
    """Usable case rows, typed and tagged; repeats and revisions are kept."""
    return (
        tag_case_rows(case_reports, places)
        .filter(F.col("reason").isNull())
        .select(
            "report_id",
            "city",
            "state",
            "locality_id",
            F.col("week_date").alias("week_start"),
            "epi_week",
            "cases",
            "population",
            F.try_to_date("model_version", "yyyy-MM-dd").alias("model_version"),
            "fetched_at",
        )
    )


def quarantine_bad_case_rows(case_reports: DataFrame, places: DataFrame) -> DataFrame:
    """Case rows that cannot enter the panel, with the raw week text and a reason."""
    return (
        tag_case_rows(case_reports, places)
        .filter(F.col("reason").isNotNull())
        .select("report_id", "source_file", "week_start", "reason")
    )


def latest_weekly_reports(scanned: DataFrame) -> DataFrame:
    """One current report per city, sub-area and week, with its epidemiological week.

    The latest model run wins, then the latest fetch, then the highest report
    id; exact repeats collapse.
    """
    return latest_per_key(
        scanned,
        keys=["city", "state", "locality_id", "week_start"],
        order=["model_version", "fetched_at", "report_id"],
        payload=["cases", "population", "epi_week"],
    )


def current_weekly_reports(scanned: DataFrame) -> DataFrame:
    """One current report per city, sub-area and week (see ``latest_weekly_reports``)."""
    return latest_weekly_reports(scanned).select(
        "city", "state", "locality_id", "week_start", "report_id", "cases", "population", "model_version"
    )


def roll_up_months(current: DataFrame) -> DataFrame:
    """Monthly totals from current weekly reports.

    A week counts wholly for the month it starts in. NULL cases count 0; the
    population is the smallest non-NULL one. Sub-areas add up into the city.
    """
    return (
        current.withColumn("month_start", month_start("week_start"))
        .groupBy("city", "state", "month_start")
        .agg(
            F.sum(F.coalesce(F.col("cases"), F.lit(0).cast("long"))).alias("cases"),
            F.min("population").alias("population"),
        )
    )


def prepare_cases(case_reports: DataFrame, places: DataFrame) -> DataFrame:
    """Monthly case totals and population per city from the raw weekly feed."""
    return roll_up_months(latest_weekly_reports(scan_case_reports(case_reports, places)))


def weekly_case_series(scanned: DataFrame) -> DataFrame:
    """Current weekly cases per city, sub-areas added together.

    ``areas`` counts the sub-areas reporting that week; NULL cases count 0.
    """
    return (
        latest_weekly_reports(scanned)
        .groupBy("city", "state", "week_start")
        .agg(
            F.min("epi_week").alias("epi_week"),
            F.sum(F.coalesce(F.col("cases"), F.lit(0).cast("long"))).alias("cases"),
            F.count("locality_id").alias("areas"),
        )
    )


def repeated_report_audit(case_reports: DataFrame) -> DataFrame:
    """Per case file: rows, distinct report ids, re-delivered rows, revised weeks.

    A revised week is a (sub-area, trimmed week text) pair carrying more than
    one distinct report id. Distinct counts are computed from pre-grouped
    (file, week, report) rows, so copies collapse before any shuffle.
    """
    per_report = case_reports.groupBy(
        "source_file", "locality_id", F.trim("week_start").alias("week_text"), "report_id"
    ).agg(F.count(F.lit(1)).alias("copies"))
    per_week = per_report.groupBy("source_file", "locality_id", "week_text").agg(
        F.sum("copies").alias("rows"),
        F.count("report_id").alias("reports"),
    )
    return per_week.groupBy("source_file").agg(
        F.sum("rows").alias("rows"),
        F.sum("reports").alias("distinct_reports"),
        (F.sum("rows") - F.sum("reports")).alias("repeated_rows"),
        F.count_if(F.col("reports") > 1).alias("revised_weeks"),
    )


def outbreak_episodes(monthly_cases: DataFrame, min_years: int = 3) -> DataFrame:
    """Unbroken runs of months in which a city had more cases than usual for the season.

    The usual level of a month is the third quartile (an occurring value) of the city's
    cases in the same calendar month of all earlier years, ``min_years`` of them at
    least. Consecutive high months share their month number less their rank, which
    gives the runs. Windows hold one city's months, so the calendar bounds them.
    """
    earlier = (
        Window.partitionBy("city", "state", F.month("month_start"))
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past = F.array_sort(F.collect_list("cases").over(earlier))
    quartile = F.get("past", F.ceil(F.size("past") * 0.75).cast("int") - 1)
    high = (
        monthly_cases.withColumn("past", past)
        .withColumn("level", F.when(F.size("past") >= min_years, quartile))
        .filter(F.col("cases") > F.col("level"))
    )
    month_number = F.year("month_start") * 12 + F.month("month_start")
    in_order = Window.partitionBy("city", "state").orderBy("month_start")
    return (
        high.withColumns({"month_number": month_number, "run": month_number - F.row_number().over(in_order)})
        .groupBy("city", "state", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.sum("cases").alias("cases"),
            F.sum(F.col("cases") - F.col("level")).alias("excess_cases"),
            F.max_by("month_start", F.struct("cases", -F.col("month_number"))).alias("peak_month"),
        )
        .drop("run")
    )
