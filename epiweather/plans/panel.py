"""The monthly panel and the analyses computed directly from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.functions import incidence_percent, month_start, strict_iso_date
from epiweather.functions.columns import unix_day_micros
from epiweather.operators.keys import dense_keys
from epiweather.schemas import MEASURES, PANEL_COLUMNS


def monthly_panel(monthly_cases: DataFrame, complete_climate: DataFrame) -> DataFrame:
    """Inner join of monthly case totals and complete weather on city and month.

    A month missing or incomplete on either side is absent, and its cases are
    lost. Both inputs are already one row per (city, month), so the join is
    one-to-one; Spark broadcasts a side whose measured size is small.
    """
    # Both sides carry the manifest's state, so joining on it too changes no
    # row, and the case side's aggregation already hash-partitions on exactly
    # these keys: only the climate side is shuffled for a sort-merge join.
    joined = complete_climate.join(monthly_cases, ["city", "state", "month_start"], "inner")
    return joined.select(
        "month_start",
        *MEASURES,
        "city",
        "state",
        "cases",
        "population",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
    )


def table_shapes(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row and column counts per named stage, in one job (a union of counts)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("stage"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in stages
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def panel_preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows by (month_start, city) - a top-n, not a full sort."""
    return panel.orderBy("month_start", "city").limit(n).select(*PANEL_COLUMNS)


def panel_by_city_order(panel: DataFrame) -> DataFrame:
    """Number panel rows 1..n by city (byte order), then month.

    Keys are bucketed by city, so only the per-city row counts are ordered
    globally.
    """
    return dense_keys(
        panel.select("city", "month_start"),
        key="row_no",
        order=[F.col("city"), F.col("month_start")],
    ).select("city", "month_start", "row_no")


def population_versions(panel: DataFrame) -> DataFrame:
    """Cities whose population changes within the panel (NULL is a value too)."""
    versions = F.count_distinct("population") + F.max(F.col("population").isNull().cast("int"))
    first = F.min(F.struct("month_start", "population"))["population"]
    return (
        panel.groupBy("city", "state")
        .agg(
            versions.alias("versions"),
            F.min("population").alias("min_population"),
            F.max("population").alias("max_population"),
            first.alias("first_population"),
        )
        .filter(F.col("versions") > 1)
        .withColumn("versions", F.col("versions").cast("long"))
    )


def month_sides(monthly_cases: DataFrame, complete_climate: DataFrame) -> DataFrame:
    """Every (city, month) of either side, flagging which sides have it."""
    cases = monthly_cases.select("city", "month_start", "cases", F.lit(True).alias("has_cases"))
    climate = complete_climate.select("city", "month_start", F.lit(True).alias("has_climate"))
    return cases.join(climate, ["city", "month_start"], "full_outer").select(
        "city",
        "month_start",
        "cases",
        F.coalesce("has_cases", F.lit(False)).alias("has_cases"),
        F.coalesce("has_climate", F.lit(False)).alias("has_climate"),
    )


def unmatched_months(monthly_cases: DataFrame, complete_climate: DataFrame) -> DataFrame:
    """City-months present on exactly one side of the panel join, and which side."""
    sides = month_sides(monthly_cases, complete_climate)
    return sides.filter(F.col("has_cases") != F.col("has_climate")).select(
        "city",
        "month_start",
        F.when(F.col("has_cases"), F.lit("cases_only")).otherwise(F.lit("climate_only")).alias("side"),
        "cases",
    )


def panel_coverage(monthly_cases: DataFrame, complete_climate: DataFrame) -> DataFrame:
    """Per city: months with cases, with complete climate and in the panel, and its span."""
    sides = month_sides(monthly_cases, complete_climate)
    both = F.col("has_cases") & F.col("has_climate")
    return sides.groupBy("city").agg(
        F.count_if("has_cases").alias("case_months"),
        F.count_if("has_climate").alias("climate_months"),
        F.count_if(both).alias("panel_months"),
        F.min(F.when(both, F.col("month_start"))).alias("first_panel_month"),
        F.max(F.when(both, F.col("month_start"))).alias("last_panel_month"),
    )


def state_monthly_totals(panel: DataFrame) -> DataFrame:
    """Monthly cases, population and incidence (percent) per state."""
    totals = panel.groupBy("state", "month_start").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("cases").alias("cases"),
        F.sum("population").alias("population"),
    )
    return totals.withColumn("incidence_pct", incidence_percent("cases", "population"))


def pearson(x, y):
    """Pearson correlation aggregate: NULL when either side is constant, clamped to [-1, 1].

    Written as ``covar_pop / (sd_x * sd_y)`` with a guarded division, because
    the built-in ``corr`` raises on a constant group when ANSI mode is on.
    """
    sd_x, sd_y = F.stddev_pop(x), F.stddev_pop(y)
    value = F.try_divide(F.covar_pop(x, y), sd_x * sd_y)
    varies = (F.min(x) != F.max(x)) & (F.min(y) != F.max(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def case_weather_correlation(panel: DataFrame, min_months: int = 3) -> DataFrame:
    """Per city, Pearson correlation of cases with rainfall and with mean temperature.

    NULL when either side is constant; clamped to [-1, 1] against rounding.
    """

    cases = F.col("cases").cast("double")
    return (
        panel.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("months"),
            pearson(cases, F.col("precip_mm")).alias("corr_precip"),
            pearson(cases, F.col("temp_mean_c")).alias("corr_temp"),
        )
        .filter(F.col("months") >= min_months)
    )


def approx_incidence_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of city incidence per month.

    ``percentile_approx`` keeps a bounded sketch per month (partial
    aggregation), so a month with many cities never sorts in one task.
    """
    rows = panel.filter(F.col("population") > 0).withColumn(
        "incidence", F.col("cases") * F.lit(100.0) / F.col("population")
    )
    q = F.percentile_approx("incidence", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("cities"), q.alias("q"))
        .select("month_start", "cities", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def late_arrivals(case_reports: DataFrame, climate_readings: DataFrame, days: int = 60) -> DataFrame:
    """Rows per feed and period month, and how many arrived over ``days`` late.

    A case row's period ends 7 days after its week start; a climate line's the
    day after its month end. Comparisons use UTC instants, independent of the
    session time zone.
    """

    def counted(df: DataFrame, feed: str, start, end) -> DataFrame:
        late = F.unix_micros("fetched_at") > unix_day_micros(F.date_add(end, days))
        return (
            df.withColumns({"_start": start, "_end": end})
            .filter(F.col("_start").isNotNull())
            .groupBy(month_start("_start").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
            .select(F.lit(feed).alias("feed"), "month_start", "rows", "late_rows")
        )

    week = strict_iso_date("week_start")
    measured = F.try_to_date("measured_on", "yyyy-MM-dd")
    return counted(case_reports, "cases", week, F.date_add(week, 7)).unionByName(
        counted(climate_readings, "climate", measured, F.date_add(measured, 1))
    )


def case_weather_lag_correlation(
    monthly_cases: DataFrame, complete_climate: DataFrame, max_lag: int = 3, min_months: int = 3
) -> DataFrame:
    """Per city and lag k (0..max_lag months): correlation of cases with weather k months earlier.

    Each month's weather is shifted forward by every lag (an explode of
    a fixed, small list) and joined to the cases of the month it precedes;
    both sides are one row per (city, month), so the join stays one-to-one.
    A correlation is NULL when either side is constant; a month
    counts for its cases or its weather even if it lacks the other.
    """
    weather = complete_climate.select(
        "city",
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_months"),
        "month_start",
        "precip_mm",
        "temp_mean_c",
    ).withColumn("month_start", F.add_months("month_start", F.col("lag_months")))
    pairs = monthly_cases.select("city", "month_start", F.col("cases").cast("double").alias("cases")).join(
        weather, ["city", "month_start"], "inner"
    )
    return (
        pairs.groupBy("city", "lag_months")
        .agg(
            F.count(F.lit(1)).alias("months"),
            pearson(F.col("cases"), F.col("precip_mm")).alias("corr_precip"),
            pearson(F.col("cases"), F.col("temp_mean_c")).alias("corr_temp"),
        )
        .filter(F.col("months") >= min_months)
        .withColumn("lag_months", F.col("lag_months").cast("int"))
    )


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` with ``change``: ``new``, ``revised`` or ``unchanged`` since ``before``."""
    values = [*MEASURES, "cases", "population"]
    old = before.select("city", "state", "month_start", F.struct(*values).alias("_old"))
    same = F.struct(*values).eqNullSafe(F.col("_old"))
    change = F.when(F.col("_old").isNull(), "new").when(same, "unchanged").otherwise("revised")
    return after.join(old, ["city", "state", "month_start"], "left").select(*PANEL_COLUMNS, change.alias("change"))


def panel_with_filled_weather(monthly_cases: DataFrame, scanned_climate: DataFrame) -> DataFrame:
    """The panel with missing weather estimated; ``estimated`` counts such measures per row.

    A missing measure is the city's mean for that calendar month, plus the mean distance
    of the state's other cities from theirs in that very month. Rainfall stays at 0 or
    above, humidity at 100 or below. Months of cases whose city never had the measure
    in that calendar month are left out. Estimates never enter a mean, and a row without
    any equals the panel's. Both means are aggregated before their shuffle.
    """
    lines = scanned_climate.where("month_start IS NOT NULL").withColumn("month", F.month("month_start"))
    normals = lines.groupBy("city", "month").agg(*[F.avg(m).alias(f"normal_{m}") for m in MEASURES])
    distances = (
        lines.join(normals, ["city", "month"])
        .groupBy("state", "month_start")
        .agg(*[F.avg(F.col(m) - F.col(f"normal_{m}")).alias(f"distance_{m}") for m in MEASURES])
    )
    months = (
        monthly_cases.withColumn("month", F.month("month_start"))
        .join(lines.drop("month", "complete"), ["city", "state", "month_start"], "left")
        .join(normals, ["city", "month"], "left")
        .join(distances, ["state", "month_start"], "left")
    )
    filled, estimated = {}, F.lit(0)
    for m in MEASURES:
        estimate = F.col(f"normal_{m}") + F.coalesce(f"distance_{m}", F.lit(0.0))
        if m == "precip_mm":
            estimate = F.when(estimate < 0, 0.0).otherwise(estimate)
        elif m == "humidity_pct":
            estimate = F.when(estimate > 100, 100.0).otherwise(estimate)
        filled[m] = F.coalesce(F.col(m), estimate)
        estimated = estimated + F.col(m).isNull().cast("int")
    return (
        months.withColumn("year", F.year("month_start"))
        .withColumn("estimated", estimated)
        .withColumns(filled)
        .dropna(subset=MEASURES)
        .select(*PANEL_COLUMNS, "estimated")
    )
