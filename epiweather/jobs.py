"""One entry point per job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the feed tables (``places``, ``feed_files``,
``case_reports``, ``climate_readings``) as Parquet. Jobs that write files take
an output folder; when none is given they use a fresh folder below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweather.operators.mlp import NetworkModel, NetworkRegressor
from epiweather.operators.scaling import apply_minmax, fit_minmax
from epiweather.plans import cases as case_plans
from epiweather.plans import climate as climate_plans
from epiweather.plans import deliveries as delivery_plans
from epiweather.plans import forecast as forecast_plans
from epiweather.plans import headers as header_plans
from epiweather.plans import history as history_plans
from epiweather.plans import model as model_plans
from epiweather.plans import panel as panel_plans
from epiweather.plans import reports as report_plans
from epiweather.plans import warehouse as warehouse_plans
from epiweather.session import materialize, work_dir
from epiweather.sources.csv_feeds import scan_case_csv, scan_climate_csv
from epiweather.sources.feeds import FeedTables
from epiweather.sources.jdbc import read_jdbc_query, replace_tables, table_row_counts, write_jdbc
from epiweather.sources.panel_csv import read_panel_text, write_panel_csv
from epiweather.sources.panel_csv import scan_panel_csv as read_panel_csv
from epiweather.sources.warehouse_store import create_tables, read_warehouse, stage_validated, write_validated
from epiweather.sources.warehouse_versions import load_version, merge_changes, published_version, read_version


def _feeds(spark: SparkSession, tables_dir: str) -> FeedTables:
    return FeedTables(spark, tables_dir)


# ---------------------------------------------------------------- case feed


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write quarantined case rows to ``path``; a rerun replaces them."""
    rejected.write.mode("overwrite").parquet(path)


def scan_case_reports(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed, tagged case rows; rejected rows go to the quarantine table."""
    feeds = _feeds(spark, tables_dir)
    write_quarantine(
        case_plans.quarantine_bad_case_rows(feeds.case_reports, feeds.places),
        quarantine_dir or work_dir(spark, "quarantine"),
    )
    return case_plans.scan_case_reports(feeds.case_reports, feeds.places)


def quarantine_bad_case_rows(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the quarantine of unusable case rows as its own table and return it."""
    feeds = _feeds(spark, tables_dir)
    path = quarantine_dir or work_dir(spark, "quarantine")
    case_plans.quarantine_bad_case_rows(feeds.case_reports, feeds.places).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_weekly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current report per city, sub-area and week (revisions and repeats resolved)."""
    feeds = _feeds(spark, tables_dir)
    return case_plans.current_weekly_reports(case_plans.scan_case_reports(feeds.case_reports, feeds.places))


def weekly_case_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current weekly cases per city with sub-areas added together."""
    feeds = _feeds(spark, tables_dir)
    return case_plans.weekly_case_series(case_plans.scan_case_reports(feeds.case_reports, feeds.places))


def repeated_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case file: re-delivered rows and weeks published more than once."""
    return case_plans.repeated_report_audit(_feeds(spark, tables_dir).case_reports)


def prepare_cases(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Monthly case totals per city; unparsable rows go to the quarantine table."""
    feeds = _feeds(spark, tables_dir)
    write_quarantine(
        case_plans.quarantine_bad_case_rows(feeds.case_reports, feeds.places),
        quarantine_dir or work_dir(spark, "quarantine"),
    )
    return case_plans.prepare_cases(feeds.case_reports, feeds.places)


def outbreak_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's runs of months with more cases than usual for the time of year."""
    feeds = _feeds(spark, tables_dir)
    return case_plans.outbreak_episodes(case_plans.prepare_cases(feeds.case_reports, feeds.places))


def case_total_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure a city's monthly case total ever had, and from when to when."""
    feeds = _feeds(spark, tables_dir)
    return history_plans.case_total_history(case_plans.scan_case_reports(feeds.case_reports, feeds.places))


def nowcast_state_cases(spark: SparkSession, tables_dir: str, as_of: str = "2021-07-01") -> DataFrame:
    """Each state's cases of the last six months as known before ``as_of``, with the final number expected."""
    history = materialize(case_total_history(spark, tables_dir), "case-history")
    return history_plans.nowcast_state_cases(history, as_of)


# ------------------------------------------------------------- climate feed


def scan_climate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate lines of known cities with parsed, nullable measures and a completeness flag."""
    feeds = _feeds(spark, tables_dir)
    return climate_plans.scan_climate_readings(feeds.climate_readings, feeds.places)


def prepare_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, typed, tagged monthly climate rows per city."""
    feeds = _feeds(spark, tables_dir)
    return climate_plans.prepare_climate(feeds.climate_readings, feeds.places)


def climate_value_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure: present, missing, unparsable and zero values."""
    return climate_plans.climate_value_parse_audit(_feeds(spark, tables_dir).climate_readings)


def climate_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: complete months and the longest run of incomplete months."""
    feeds = _feeds(spark, tables_dir)
    return climate_plans.climate_completeness(
        climate_plans.scan_climate_readings(feeds.climate_readings, feeds.places)
    )


# ------------------------------------------------------------ delivered files


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file's header fields with their cleaned column names."""
    return header_plans.normalize_headers(_feeds(spark, tables_dir).feed_files)


def feed_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose cleaned header differs from their feed's usual layout."""
    return header_plans.feed_header_audit(_feeds(spark, tables_dir).feed_files)


def tag_source_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source file of both feeds with its city, state and row count."""
    feeds = _feeds(spark, tables_dir)
    return header_plans.tag_source_city(feeds.case_reports, feeds.climate_readings, feeds.places)


def delivery_error_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fault in a delivery's CSV files, also written to ``out_dir`` as CSV for the sender."""
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/delivery_lines.parquet")
    faults = materialize(delivery_plans.delivery_faults(lines, _feeds(spark, tables_dir).places), "delivery-faults")
    in_order = faults.orderBy("file_name", "line_no", "fault", "field")
    as_is = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    in_order.write.mode("overwrite").options(**as_is).csv(out_dir or work_dir(spark, "delivery-report"))
    return faults


# -------------------------------------------------------------------- panel


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    feeds = _feeds(spark, tables_dir)
    return (
        case_plans.prepare_cases(feeds.case_reports, feeds.places),
        climate_plans.prepare_climate(feeds.climate_readings, feeds.places),
    )


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly panel as a lazy plan (no file written)."""
    return panel_plans.monthly_panel(*_sides(spark, tables_dir))


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts at each stage of the panel job."""
    feeds = _feeds(spark, tables_dir)
    monthly_cases, complete_climate = _sides(spark, tables_dir)
    return panel_plans.table_shapes(
        [
            ("case_reports", feeds.case_reports),
            ("climate_readings", feeds.climate_readings),
            ("monthly_cases", monthly_cases),
            ("complete_climate", complete_climate),
            ("panel", panel_plans.monthly_panel(monthly_cases, complete_climate)),
        ]
    )


def panel_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five panel rows by month, then city."""
    return panel_plans.panel_preview(build_panel(spark, tables_dir))


def panel_by_city_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows numbered in city order, as the model stage reads them."""
    return panel_plans.panel_by_city_order(build_panel(spark, tables_dir))


def population_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose population changes within the panel."""
    return panel_plans.population_versions(build_panel(spark, tables_dir))


def unmatched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-months the panel's inner join drops, and which side had them."""
    return panel_plans.unmatched_months(*_sides(spark, tables_dir))


def panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: months with cases, with complete climate and in the panel."""
    return panel_plans.panel_coverage(*_sides(spark, tables_dir))


def state_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cases, population and incidence per state."""
    return panel_plans.state_monthly_totals(build_panel(spark, tables_dir))


def case_weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, correlation of monthly cases with rainfall and with mean temperature."""
    return panel_plans.case_weather_correlation(build_panel(spark, tables_dir))


def approx_incidence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of city incidence per month."""
    return panel_plans.approx_incidence_quantiles(build_panel(spark, tables_dir))


def panel_with_filled_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with missing weather estimated from the city's normals and its state."""
    feeds = _feeds(spark, tables_dir)
    climate = materialize(climate_plans.scan_climate_readings(feeds.climate_readings, feeds.places), "climate")
    return panel_plans.panel_with_filled_weather(case_plans.prepare_cases(feeds.case_reports, feeds.places), climate)


def late_arrivals(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    """Rows per feed and month, and how many arrived more than ``days`` after their period."""
    feeds = _feeds(spark, tables_dir)
    return panel_plans.late_arrivals(feeds.case_reports, feeds.climate_readings, days)


def refresh_panel(
    spark: SparkSession,
    tables_dir: str,
    delivery_dir: str,
    received: DataFrame | None = None,
    quarantine_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Take a delivery of CSV files into the panel and tell which city-months it changes.

    Delivered rows compete with stored ones by the usual rules, so taking in a delivery
    twice changes nothing. Unusable delivered case rows go to the quarantine; the panel
    with its ``change`` column is written to ``out_dir``.
    """
    feeds = _feeds(spark, tables_dir)
    cases = materialize(scan_case_csv(spark, delivery_dir, received), "delivered-cases")
    climate = materialize(scan_climate_csv(spark, delivery_dir, received), "delivered-climate")
    write_quarantine(
        case_plans.quarantine_bad_case_rows(cases, feeds.places), quarantine_dir or work_dir(spark, "quarantine")
    )
    after = panel_plans.monthly_panel(
        case_plans.prepare_cases(feeds.case_reports.unionByName(cases), feeds.places),
        climate_plans.latest_complete_climate(feeds.climate_readings.unionByName(climate), feeds.places),
    )
    path = out_dir or work_dir(spark, "refreshed-panel")
    panel_plans.panel_changes(build_panel(spark, tables_dir), after).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------- panel file


def monthly_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly panel, also written as a semicolon CSV sorted by month and city.

    The panel is materialized once as Parquet under the work folder; the CSV
    and the returned DataFrame both read that table.
    """
    panel = materialize(build_panel(spark, tables_dir), "panel")
    write_panel_csv(panel, out_dir or work_dir(spark, "panel-csv"))
    return panel


def export_panel_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the panel file and return its fields as the text written."""
    path = out_dir or work_dir(spark, "panel-csv")
    write_panel_csv(build_panel(spark, tables_dir), path)
    return read_panel_text(spark, path)


def scan_panel_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the panel file, then read it back into typed columns."""
    path = out_dir or work_dir(spark, "panel-csv")
    write_panel_csv(build_panel(spark, tables_dir), path)
    return read_panel_csv(spark, path)


# ---------------------------------------------------------------- warehouse


def database_of(location: str) -> str:
    """The catalog database of a warehouse folder: valid for any path, one for each."""
    return "warehouse_" + md5(location.rstrip("/").encode()).hexdigest()


def create_warehouse_tables(
    spark: SparkSession, tables_dir: str, location: str | None = None, database: str | None = None
) -> DataFrame:
    """Create the four star-schema tables if absent and report their declared columns."""
    location = location or work_dir(spark, "warehouse")
    database = database or database_of(location)
    built = warehouse_plans.build_warehouse(build_panel(spark, tables_dir))
    warehouse_plans.check_declared_types(built)
    create_tables(spark, database, location)
    return catalog_columns(spark, database)


def catalog_columns(spark: SparkSession, database: str) -> DataFrame:
    """Columns of the four warehouse tables as the catalog declares them."""
    rows = [
        (table, column.name, column.dataType, position)
        for table in warehouse_plans.TABLE_NAMES
        for position, column in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, ordinal int")


def _warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four tables as plans over Parquet already written to the work folder."""
    return warehouse_plans.build_warehouse(materialize(build_panel(spark, tables_dir), "panel"), keep=materialize)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension of the panel."""
    return warehouse_plans.dim_date(build_panel(spark, tables_dir))


def dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dimension of the panel (one row per population version)."""
    return warehouse_plans.dim_city(build_panel(spark, tables_dir))


def fact_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The climate fact of the panel."""
    return _warehouse_tables(spark, tables_dir)["fact_climate"]


def fact_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case fact of the panel."""
    return _warehouse_tables(spark, tables_dir)["fact_cases"]


def panel_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel row's date key and lowest city key."""
    panel = materialize(build_panel(spark, tables_dir), "panel")
    return warehouse_plans.panel_key_lookup(
        panel, warehouse_plans.dim_date(panel), warehouse_plans.dim_city(panel)
    )


def load_warehouse_tables(
    spark: SparkSession, tables_dir: str, location: str | None = None, database: str | None = None
) -> dict[str, DataFrame]:
    """Load the panel into the four tables at ``location`` (checked first, replacing all rows).

    They become the next version of the warehouse there, with the facts stored by month.
    With ``database`` they are written as tables of that catalog database instead, with
    the facts bucketed by the climate key.
    """
    location, tables = location or work_dir(spark, "warehouse"), _warehouse_tables(spark, tables_dir)
    if database:
        return write_validated(spark, tables, location, mode="overwrite", already_staged=True, database=database)
    return load_version(spark, location, tables)


def warehouse_tables(spark: SparkSession, tables_dir: str, location: str | None = None) -> dict[str, DataFrame]:
    """The stored warehouse at ``location``, or a new load when none is given."""
    if location is None:
        return load_warehouse_tables(spark, tables_dir)
    return read_version(spark, location) if published_version(spark, location) else read_warehouse(spark, location)


def refresh_warehouse(
    spark: SparkSession, tables_dir: str, delivery_dir: str, location: str, received: DataFrame | None = None
) -> DataFrame:
    """Take a delivery of CSV files into the stored warehouse without loading it anew.

    Only months that the delivery changes are rewritten, and all keys in use stay. Returns
    every case fact with its keys, its city and month, and its ``change`` (``new``,
    ``revised`` or ``unchanged``) against the panel of ``tables_dir``.
    """
    panel = refresh_panel(spark, tables_dir, delivery_dir, received)
    tables = merge_changes(spark, location, panel.where("change <> 'unchanged'").drop("change"))
    facts = warehouse_plans.natural_fact_keys(tables).join(tables["fact_cases"].select("case_id", "cases"), "case_id")
    month_start = F.make_date("year", "month", F.lit(1)).alias("month_start")
    changes = panel.select("city", "state", "month_start", "change")
    return (
        facts.select("case_id", "date_id", "city_id", month_start, "city", "state", "cases")
        .join(changes, ["city", "state", "month_start"], "left")
        .select("case_id", "date_id", "city_id", "month_start", "city", "state", "cases", "change")
    )


def load_warehouse(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Load the warehouse and report the rows per table."""
    tables = load_warehouse_tables(spark, tables_dir, location)
    return table_shapes_of(tables)


def table_shapes_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per warehouse table, as one union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_constraint_check(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Violations per rule over the tables a warehouse load wrote."""
    return warehouse_plans.constraint_violations(warehouse_tables(spark, tables_dir, location))


def star_join(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Join the case fact of a warehouse (stored or loaded now) to climate, date and city."""
    return warehouse_plans.star_join(warehouse_tables(spark, tables_dir, location))


def star_rows_with_month(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Star rows with the first of their month in front."""
    return warehouse_plans.star_rows_with_month(star_join(spark, tables_dir, location))


def _star_rows_within(spark: SparkSession, tables_dir: str, location: str | None, lo: str, hi: str) -> DataFrame:
    """Star rows of the months from ``lo`` to ``hi``, without reading other months' facts."""
    months = warehouse_plans.months_within(warehouse_tables(spark, tables_dir, location), lo, hi)
    return warehouse_plans.star_rows_with_month(warehouse_plans.star_join(months))


def star_rows_for_cities(
    spark: SparkSession,
    tables_dir: str,
    cities: list[str] | None = None,
    lo: str = report_plans.CASES_WINDOW[0],
    hi: str = report_plans.CASES_WINDOW[1],
    location: str | None = None,
) -> DataFrame:
    """Star rows of the listed cities within an inclusive month range."""
    rows = _star_rows_within(spark, tables_dir, location, lo, hi)
    return warehouse_plans.star_rows_for_cities(rows, [report_plans.DEFAULT_CITY] if cities is None else cities, lo, hi)


def incidence_percent_monthly(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Cases as a percentage of the dimension's population for every star row."""
    return report_plans.incidence_percent_monthly(star_rows_with_month(spark, tables_dir, location))


# ------------------------------------------------------------------ reports
# Each report reads the warehouse stored at ``location``, or a new load without one.


def city_zscores(
    spark: SparkSession, tables_dir: str, city: str = report_plans.DEFAULT_CITY, location: str | None = None
) -> DataFrame:
    """One city's z-scores of cases, temperature and rainfall, with incidence."""
    return report_plans.city_zscores(star_rows_with_month(spark, tables_dir, location), city)


def city_zscores_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city z-scores for every panel row."""
    return report_plans.city_zscores_all(build_panel(spark, tables_dir))


def report_cases_by_city(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    window: tuple[str, str] = report_plans.CASES_WINDOW,
) -> DataFrame:
    """Monthly cases per city within the chart window."""
    return report_plans.report_cases_by_city(_star_rows_within(spark, tables_dir, location, *window), *window)


def report_cases_by_city_wide(
    spark: SparkSession, tables_dir: str, location: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Month-by-city table of cases: one row per month, one column per city in the window.

    Its columns are built and written below ``out_dir`` in groups of bounded width (see
    ``report_plans.write_column_groups``); the result joins the few months of all groups.
    """
    cells = materialize(report_cases_by_city(spark, tables_dir, location), "case-cells")
    groups = report_plans.write_column_groups(cells, ["cases"], out_dir or work_dir(spark, "cases-by-city-wide"))
    return report_plans.joined_columns(materialize(cells.select("month_start").distinct(), "months"), groups)


def report_cases_vs_precip(
    spark: SparkSession, tables_dir: str, city: str = report_plans.DEFAULT_CITY, location: str | None = None
) -> DataFrame:
    """One city's case and rainfall z-scores within the chart window."""
    return report_plans.report_cases_vs_precip(star_rows_with_month(spark, tables_dir, location), city)


def report_cases_vs_temp(
    spark: SparkSession, tables_dir: str, city: str = report_plans.DEFAULT_CITY, location: str | None = None
) -> DataFrame:
    """One city's case and mean-temperature z-scores within the chart window."""
    return report_plans.report_cases_vs_temp(star_rows_with_month(spark, tables_dir, location), city)


def report_cases_weather_wide(
    spark: SparkSession,
    tables_dir: str,
    measure: str = "precip_mm",
    window: tuple[str, str] = report_plans.PRECIP_WINDOW,
    out_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Case and weather z-scores of all cities side by side, one row per month.

    The same table with one column per city and score is written below ``out_dir``, its
    cities in groups of bounded width.
    """
    rows = materialize(star_rows_with_month(spark, tables_dir, location), "star-rows")
    cells = materialize(report_plans.cases_weather_cells(rows, measure, *window), "score-cells")
    report_plans.write_column_groups(cells, ["cases_z", "weather_z"], out_dir or work_dir(spark, "cases-weather-wide"), rows)
    return report_plans.cases_weather_wide(cells, rows)


# -------------------------------------------------------------------- model


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scaled rows; ranges, ranks and counts all read one written panel, not the feeds again."""
    return model_plans.model_input_minmax(materialize(build_panel(spark, tables_dir), "panel"))


def model_input_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and six features of every model row, min-max scaled."""
    return _model_rows(spark, tables_dir)


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled label and the ordered six-value feature list."""
    return model_plans.model_features(_model_rows(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model row's split, with exactly ceil(0.15 n) test rows."""
    return model_plans.train_test_split(_model_rows(spark, tables_dir))


def _fitted(spark: SparkSession, scaled: DataFrame, regressor: NetworkRegressor | None):
    rows = materialize(model_plans.split_features(scaled), "model-rows")
    return rows, model_plans.fit_network(rows, regressor)


def mlp_fit_weights(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, regressor: NetworkRegressor | None = None
) -> DataFrame:
    """Fit the network on the training split and store its weights as a table."""
    _, model = _fitted(spark, _model_rows(spark, tables_dir), regressor)
    path = model_dir or work_dir(spark, "network-weights")
    model.weights_frame(spark).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mlp_training_metrics(
    spark: SparkSession, tables_dir: str, regressor: NetworkRegressor | None = None
) -> DataFrame:
    """Train the network and report MSE, MAE and threshold accuracy per split."""
    rows, model = _fitted(spark, _model_rows(spark, tables_dir), regressor)
    return model_plans.regression_metrics(model.transform(rows))


def case_model_training(
    spark: SparkSession,
    tables_dir: str,
    panel_csv_dir: str | None = None,
    out_dir: str | None = None,
    regressor: NetworkRegressor | None = None,
) -> DataFrame:
    """Stage 4 end to end: panel file -> scaling -> split -> network -> test predictions.

    The predictions of the test rows are written beside their labels.
    """
    csv_path = panel_csv_dir or work_dir(spark, "panel-csv")
    monthly_panel(spark, tables_dir, csv_path)
    scaled = model_plans.model_input_minmax(materialize(read_panel_csv(spark, csv_path), "panel-read"))
    rows, model = _fitted(spark, scaled, regressor)
    scored = model.transform(rows.filter(F.col("split") == "test")).select(
        "city", "month_start", "label", "prediction"
    )
    path = out_dir or work_dir(spark, "test-predictions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predict_unreported_months(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, regressor: NetworkRegressor | None = None
) -> DataFrame:
    """Predict cases of city-months that have complete weather but no case report.

    The network's weights and its scaling ranges are stored together below
    ``model_dir`` and scored from there.
    """
    cases, climate = (materialize(df, "side") for df in _sides(spark, tables_dir))
    panel = materialize(panel_plans.monthly_panel(cases, climate), "panel")
    _, model = _fitted(spark, model_plans.model_input_minmax(panel), regressor)
    path = model_dir or work_dir(spark, "case-network")
    model.weights_frame(spark).write.mode("overwrite").parquet(f"{path}/weights")
    fit_minmax(model_plans.model_rows(panel), model_plans.SCALED).write.mode("overwrite").parquet(f"{path}/ranges")
    stored = NetworkModel.from_weights_frame(spark.read.parquet(f"{path}/weights"))
    months = model_plans.months_to_predict(cases, climate, panel)
    return model_plans.predict_cases(months, stored, spark.read.parquet(f"{path}/ranges")).select(
        "city", "state", "month_start", "population", "predicted_cases"
    )


def forecast_backtest(
    spark: SparkSession, tables_dir: str, cutoff: str = "2018-01-01", regressor: NetworkRegressor | None = None
) -> DataFrame:
    """Errors of the network from ``cutoff`` on, trained before it, beside last year's cases."""
    rows = materialize(model_plans.model_rows(build_panel(spark, tables_dir)), "model-rows")
    past = rows.filter(F.col("month_start") < F.to_date(F.lit(cutoff)))
    ranges = materialize(fit_minmax(past, model_plans.SCALED), "ranges")
    known = model_plans.model_features(apply_minmax(past, ranges, model_plans.SCALED)).withColumn("split", F.lit("train"))
    model = model_plans.fit_network(known, regressor)
    later = rows.filter(F.col("month_start") >= F.to_date(F.lit(cutoff)))
    return model_plans.forecast_errors(model_plans.predict_cases(later, model, ranges), rows)


def forecast_next_months(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Forecast each city's cases one to three months after its last report.

    The fitted models are stored in ``model_dir`` and read from there.
    """
    feeds = _feeds(spark, tables_dir)
    cases = materialize(case_plans.prepare_cases(feeds.case_reports, feeds.places), "monthly-cases")
    climate = materialize(climate_plans.scan_climate_readings(feeds.climate_readings, feeds.places), "climate")
    weather = panel_plans.panel_with_filled_weather(cases, climate)
    samples = materialize(forecast_plans.forecast_samples(cases, weather), "forecast-samples")
    path = model_dir or work_dir(spark, "forecast-models")
    forecast_plans.fit_forecasts(samples).write.mode("overwrite").parquet(path)
    return forecast_plans.forecast_cases(samples, spark.read.parquet(path))


# --------------------------------------------------------------------- JDBC

def _embedded_url(spark: SparkSession) -> str:
    """A new in-memory database inside this JVM (visible to local-mode tasks only)."""
    name = work_dir(spark, "jdbc").rsplit("-", 1)[-1]
    return f"jdbc:derby:memory:epiweather_{name};create=true"


def warehouse_jdbc_load_tables(
    spark: SparkSession, tables_dir: str, url: str, driver: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Validate the warehouse, write its four tables over JDBC and count them back.

    With ``overwrite`` all four replace the stored ones in one transaction.
    """
    staged = stage_validated(spark, _warehouse_tables(spark, tables_dir), already_staged=True)
    if mode == "overwrite":
        replace_tables(staged, url, driver)
    else:
        for table in warehouse_plans.TABLE_NAMES:
            write_jdbc(staged[table], url, table, mode=mode, driver=driver)
    return table_row_counts(spark, url, warehouse_plans.TABLE_NAMES, driver)


def warehouse_jdbc_load(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Load the warehouse into a database (an embedded one unless ``url`` is given)."""
    return warehouse_jdbc_load_tables(spark, tables_dir, url or _embedded_url(spark))


def jdbc_star_join(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Load the warehouse over JDBC, then run the star join inside the database."""
    url = url or _embedded_url(spark)
    warehouse_jdbc_load_tables(spark, tables_dir, url).collect()
    star = read_jdbc_query(
        spark,
        url,
        warehouse_plans.STAR_JOIN_DATABASE_SQL,
        partition_column="case_id",
        num_partitions=spark.sparkContext.defaultParallelism,
    )
    return star.select(
        F.col("month").cast("int"),
        F.col("year").cast("int"),
        "city",
        "population",
        "state",
        F.col("cases").cast("long"),
        "temp_max_c",
        "temp_mean_c",
        "temp_min_c",
        "humidity_pct",
        "precip_mm",
    )


def case_weather_lag_correlation(spark: SparkSession, tables_dir: str, max_lag: int = 3) -> DataFrame:
    """Per city and lag of 0..3 months, correlation of cases with earlier rainfall and temperature."""
    return panel_plans.case_weather_lag_correlation(*_sides(spark, tables_dir), max_lag)
