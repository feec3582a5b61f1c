"""What was known of monthly case totals on any past day, and what that says of late reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiweather.functions import month_start

NOWCAST_AGES = 6
#: Months after which a total is taken as complete.
SETTLED_AGE = 12


def utc_day(instant: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def case_total_history(scanned: DataFrame) -> DataFrame:
    """Each figure a city's monthly total ever had, with the days it was the current one.

    ``known_from`` and ``known_to`` are inclusive UTC days; the current figure has no
    ``known_to``. Reports of one week and day first collapse to the one that wins (the
    rules of ``latest_weekly_reports``), before the shuffle. A week then adds only the
    difference to its former winner on each day, so no day's total is computed anew.
    Windows hold the days on which one week or month of one city got reports.
    """
    area_week = ["city", "state", "locality_id", "week_start"]
    order = ["model_version", "fetched_at", "report_id", "cases"]
    winners = (
        scanned.withColumn("known_from", utc_day("fetched_at"))
        .groupBy(*area_week, "known_from")
        .agg(F.max(F.struct(*order)).alias("report"))
    )
    by_day = Window.partitionBy(*area_week).orderBy("known_from")
    so_far = F.max("report").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weekly = winners.withColumn("current", F.coalesce(so_far["cases"], F.lit(0).cast("long")))
    steps = (
        weekly.withColumn("step", F.col("current") - F.lag("current", 1, 0).over(by_day))
        .groupBy("city", "state", month_start("week_start").alias("month_start"), "known_from")
        .agg(F.sum("step").alias("step"))
    )
    month = Window.partitionBy("city", "state", "month_start").orderBy("known_from")
    totals = steps.withColumns({"cases": F.sum("step").over(month), "first": F.row_number().over(month) == 1})
    return totals.where("first OR step <> 0").select(
        "city",
        "state",
        "month_start",
        "known_from",
        F.date_sub(F.lead("known_from").over(month), 1).alias("known_to"),
        "cases",
    )


def known_before(day: Column) -> Column:
    """Whether a row of the history held the figure known at the end of the day before ``day``."""
    return (F.col("known_from") < day) & (F.col("known_to").isNull() | (F.col("known_to") >= F.date_sub(day, 1)))


def nowcast_state_cases(history: DataFrame, as_of: str) -> DataFrame:
    """Reported and estimated final cases per state for the six months before ``as_of``.

    Completeness at an age of k months is the share of settled totals that was known k
    months after the month's start, over all states. It is one row of sums, so joining
    it costs no shuffle. Reports fetched from ``as_of`` on change nothing.
    """
    day = F.to_date(F.lit(as_of))
    age = (F.year(day) - F.year("month_start")) * 12 + F.month(day) - F.month("month_start")
    past = history.where(F.col("known_from") < day).withColumn("age", age)
    shares = [
        F.try_divide(
            F.sum(F.when(known_before(F.add_months("month_start", k)), F.col("cases")).otherwise(0)),
            F.sum(F.when(known_before(day), F.col("cases")).otherwise(0)),
        )
        for k in range(1, NOWCAST_AGES + 1)
    ]
    settled = past.where(F.col("age") >= SETTLED_AGE).agg(F.array(*shares).alias("shares"))
    completeness = settled.select(F.posexplode("shares").alias("position", "completeness")).select(
        (F.col("position") + 1).alias("age"), "completeness"
    )
    recent = (
        past.where(F.col("age").between(1, NOWCAST_AGES) & known_before(day))
        .groupBy("state", "month_start", "age")
        .agg(F.sum("cases").alias("reported"))
    )
    return recent.join(completeness, "age", "left").select(
        "state",
        "month_start",
        "reported",
        "completeness",
        F.try_divide("reported", "completeness").alias("estimated"),
    )
