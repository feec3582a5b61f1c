"""Stage-3 comparison frames and chart tables built from the star rows.

Z-scores are fitted on all of a city's rows first; chart windows only crop the
result afterwards. Pivots reshape and never aggregate: two rows for one cell
fail the job.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.functions import incidence_percent
from epiweather.operators.keys import dense_keys
from epiweather.operators.pivot import strict_cells, strict_pivot
from epiweather.operators.scaling import zscore
from epiweather.session import materialize, work_dir

Z_COLUMNS = {"cases": "cases_z", "temp_mean_c": "temp_mean_z", "precip_mm": "precip_z"}

# Chart windows of the stage-3 reports (inclusive).
CASES_WINDOW = ("2012-01-01", "2016-02-01")
PRECIP_WINDOW = ("2012-01-01", "2016-02-01")
TEMP_WINDOW = ("2012-01-01", "2016-05-01")
# Columns of one wide table; more cities go to further tables.
MOST_COLUMNS = 1000
GROUPS_AT_A_TIME = 8
DEFAULT_CITY = "sao_tiberinho_da_serra"


def city_zscores(star_rows: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's star rows with z-scores of cases, mean temperature and rainfall.

    Mean and population deviation are taken over all of the city's rows.
    ``incidence_pct`` is cases as a percentage of the dimension's population.
    """
    rows = star_rows.filter(F.col("city") == city).select(
        "month_start", "city", "state", "cases", "temp_mean_c", "precip_mm", "population"
    )
    scored = zscore(
        rows.withColumn("_cases", F.col("cases").cast("double")),
        ["_cases", "temp_mean_c", "precip_mm"],
        suffix="_z",
    )
    return scored.select(
        "month_start",
        "city",
        "state",
        "cases",
        "temp_mean_c",
        "precip_mm",
        "population",
        F.col("_cases_z").alias("cases_z"),
        F.col("temp_mean_c_z").alias("temp_mean_z"),
        F.col("precip_mm_z").alias("precip_z"),
        incidence_percent("cases", "population").alias("incidence_pct"),
    )


def city_zscores_all(panel: DataFrame) -> DataFrame:
    """Per-city z-scores of every panel row; cities are never pooled."""
    scored = zscore(
        panel.withColumn("_cases", F.col("cases").cast("double")),
        ["_cases", "temp_mean_c", "precip_mm"],
        by=["city"],
        suffix="_z",
    )
    return scored.select(
        "city",
        "state",
        "month_start",
        F.col("_cases_z").alias("cases_z"),
        F.col("temp_mean_c_z").alias("temp_mean_z"),
        F.col("precip_mm_z").alias("precip_z"),
    )


def _window(df: DataFrame, lo: str, hi: str) -> DataFrame:
    return df.filter(F.col("month_start").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))


def report_cases_by_city(star_rows: DataFrame, lo: str = CASES_WINDOW[0], hi: str = CASES_WINDOW[1]) -> DataFrame:
    """Monthly cases per city within [lo, hi], one cell per (month, city)."""
    cells = _window(star_rows, lo, hi)
    return strict_cells(cells, ["month_start", "city"], ["cases"])


def report_cases_by_city_wide(
    star_rows: DataFrame, cities: list[str], lo: str = CASES_WINDOW[0], hi: str = CASES_WINDOW[1]
) -> DataFrame:
    """The month-by-city case table in wide form: one case column per city."""
    cells = report_cases_by_city(star_rows, lo, hi)
    return strict_pivot(cells, index=["month_start"], key="city", keys=cities, values=["cases"])


def report_city_vs(
    star_rows: DataFrame, measure_z: str, city: str, lo: str, hi: str
) -> DataFrame:
    """One city's case z-score beside one measure's z-score, per month in [lo, hi]."""
    scored = _window(city_zscores(star_rows, city), lo, hi)
    return strict_cells(scored, ["month_start"], ["city", "cases_z", measure_z])


def report_cases_vs_precip(
    star_rows: DataFrame, city: str = DEFAULT_CITY, lo: str = PRECIP_WINDOW[0], hi: str = PRECIP_WINDOW[1]
) -> DataFrame:
    return report_city_vs(star_rows, "precip_z", city, lo, hi)


def report_cases_vs_temp(
    star_rows: DataFrame, city: str = DEFAULT_CITY, lo: str = TEMP_WINDOW[0], hi: str = TEMP_WINDOW[1]
) -> DataFrame:
    return report_city_vs(star_rows, "temp_mean_z", city, lo, hi)


def incidence_percent_monthly(star_rows: DataFrame) -> DataFrame:
    """Cases as a percentage (not per 100,000) of the dimension's population."""
    return star_rows.select(
        "city",
        "state",
        "month_start",
        "cases",
        "population",
        incidence_percent("cases", "population").alias("incidence_pct"),
    )


def cases_weather_cells(star_rows: DataFrame, measure: str, lo: str, hi: str) -> DataFrame:
    """Case and weather z-scores per month and city within [lo, hi], fitted on all months."""
    rows = star_rows.select("month_start", "city", F.col("cases").cast("double").alias("cases"), F.col(measure).alias("weather"))
    scored = zscore(strict_cells(rows, ["month_start", "city"], ["cases", "weather"]), ["cases", "weather"], by=["city"])
    return _window(scored, lo, hi).select("month_start", "city", "cases_z", "weather_z")


def write_column_groups(
    cells: DataFrame, values: list[str], path: str, cities: DataFrame | None = None, most: int = MOST_COLUMNS
) -> list[str]:
    """Write the month-by-city table of ``cells`` with at most ``most`` value columns a file.

    Cities, by default those in ``cells``, are dealt to the groups in order of name. One
    group is written to ``path`` itself, several to a folder each below it; they join by
    ``month_start``, of which a group has those with a cell. Returns the groups' folders.

    The cells are first stored by group, so that each group reads only its own; a few
    groups are written at a time.
    """
    spark = cells.sparkSession
    names = (cells if cities is None else cities).select("city").distinct()
    places = materialize(dense_keys(names, "place", [F.col("city")]), "city-columns")
    places = places.select("city", F.expr(f"(place - 1) div {max(1, most // len(values))}").alias("group"))
    columns = defaultdict(list)
    for row in places.orderBy("city").collect():
        columns[row["group"]].append(row["city"])
    groups = max(len(columns), 1)
    folders = [path] if groups == 1 else [f"{path.rstrip('/')}/group-{group:05}" for group in range(groups)]
    stored = work_dir(spark, "grouped-cells")
    grouped = cells.select("month_start", "city", *values).join(places, "city")
    grouped.repartitionByRange("group", "month_start").write.partitionBy("group").parquet(stored)
    schema = cells.select("month_start", "city", *values).schema

    def write(group: int) -> None:
        own = spark.read.schema(schema).parquet(f"{stored}/group={group}") if group in filled else cells.limit(0)
        wide = strict_pivot(own, ["month_start"], "city", columns[group], values)
        wide.write.mode("overwrite").parquet(folders[group])

    filled = {row["group"] for row in spark.read.schema("group long").parquet(stored).distinct().collect()}
    with ThreadPoolExecutor(GROUPS_AT_A_TIME) as writers:
        list(writers.map(write, range(groups)))
    return folders


def joined_columns(months: DataFrame, folders: list[str]) -> DataFrame:
    """The column groups in ``folders`` side by side, one row for each of ``months``.

    Neighbours are joined in pairs, then the pairs, so that no column passes many joins.
    """
    tables = [months.join(months.sparkSession.read.parquet(folder), "month_start", "left") for folder in folders]
    while len(tables) > 1:
        pairs = [a.join(b, "month_start") for a, b in zip(tables[::2], tables[1::2], strict=False)]
        tables = pairs + tables[2 * len(pairs) :]
    return tables[0]


def cases_weather_wide(cells: DataFrame, cities: DataFrame) -> DataFrame:
    """Per month, the scores of all ``cities`` side by side, NULL where a city has none."""
    names = materialize(cities.select("city").distinct(), "cities")
    every = cells.select("month_start").distinct().crossJoin(names)
    scores = every.join(cells, ["month_start", "city"], "left")
    months = scores.groupBy("month_start").agg(F.array_sort(F.collect_list(F.struct("city", "cases_z", "weather_z"))).alias("row"))
    return months.select("month_start", *(F.col(f"row.{c}").alias(name) for c, name in (("city", "cities"), ("cases_z", "cases_z"), ("weather_z", "weather_z"))))
