"""Explicit schemas of the raw feeds, the panel and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLACES = _struct(
    ("geocode", LongType()),
    ("city", StringType()),
    ("state", StringType()),
    ("display_name", StringType()),
)

FEED_FILES = _struct(
    ("file_name", StringType()),
    ("feed", StringType()),
    ("header", StringType()),
    ("encoding", StringType()),
    ("delivered_at", TimestampType()),
)

CASE_REPORTS = _struct(
    ("report_id", LongType()),
    ("source_file", StringType()),
    ("week_start", StringType()),
    ("epi_week", IntegerType()),
    ("locality_id", LongType()),
    ("cases", LongType()),
    ("cases_est", DoubleType()),
    ("cases_est_min", LongType()),
    ("cases_est_max", LongType()),
    ("p_rt1", DoubleType()),
    ("p_inc100k", DoubleType()),
    ("rt", DoubleType()),
    ("level", IntegerType()),
    ("level_inc", IntegerType()),
    ("receptive", IntegerType()),
    ("transmission", IntegerType()),
    ("notif_accum_year", LongType()),
    ("model_version", StringType()),
    ("tweet", LongType()),
    ("population", DoubleType()),
    ("temp_min", DoubleType()),
    ("humid_max", DoubleType()),
    ("fetched_at", TimestampType()),
)

# Climate lines stay text until the decimal commas are parsed.
CLIMATE_READINGS = _struct(
    ("source_file", StringType()),
    ("line_no", IntegerType()),
    ("measured_on", StringType()),
    ("precip_mm", StringType()),
    ("temp_max_c", StringType()),
    ("temp_mean_c", StringType()),
    ("temp_min_c", StringType()),
    ("humidity_pct", StringType()),
    ("trailing", StringType()),
    ("fetched_at", TimestampType()),
)

# The five monthly weather measures, in the order the feed delivers them.
MEASURES = ["precip_mm", "temp_max_c", "temp_mean_c", "temp_min_c", "humidity_pct"]

PANEL = _struct(
    ("month_start", DateType()),
    ("precip_mm", DoubleType()),
    ("temp_max_c", DoubleType()),
    ("temp_mean_c", DoubleType()),
    ("temp_min_c", DoubleType()),
    ("humidity_pct", DoubleType()),
    ("city", StringType()),
    ("state", StringType()),
    ("cases", LongType()),
    ("population", DoubleType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
)
PANEL_COLUMNS = [f.name for f in PANEL.fields]

# Star schema: (table, [(column, type name)]) in declaration order.
WAREHOUSE_TABLES: list[tuple[str, list[tuple[str, str]]]] = [
    ("dim_date", [("date_id", "bigint"), ("month", "int"), ("year", "int")]),
    (
        "dim_city",
        [("city_id", "bigint"), ("city", "string"), ("state", "string"), ("population", "double")],
    ),
    (
        "fact_climate",
        [("climate_id", "bigint")]
        + [(m, "double") for m in MEASURES]
        + [("date_id", "bigint"), ("city_id", "bigint")],
    ),
    (
        "fact_cases",
        [
            ("case_id", "bigint"),
            ("cases", "bigint"),
            ("date_id", "bigint"),
            ("city_id", "bigint"),
            ("climate_id", "bigint"),
        ],
    ),
]

# Primary key of each warehouse table and the foreign keys between them.
PRIMARY_KEYS = {"dim_date": "date_id", "dim_city": "city_id", "fact_climate": "climate_id", "fact_cases": "case_id"}
FOREIGN_KEYS = [
    ("fact_climate", "date_id", "dim_date", "date_id"),
    ("fact_climate", "city_id", "dim_city", "city_id"),
    ("fact_cases", "date_id", "dim_date", "date_id"),
    ("fact_cases", "city_id", "dim_city", "city_id"),
    ("fact_cases", "climate_id", "fact_climate", "climate_id"),
]

STAR_COLUMNS = [
    "month",
    "year",
    "city",
    "population",
    "state",
    "cases",
    "temp_max_c",
    "temp_mean_c",
    "temp_min_c",
    "humidity_pct",
    "precip_mm",
]

QUARANTINE = _struct(
    ("report_id", LongType()),
    ("source_file", StringType()),
    ("week_start", StringType()),
    ("reason", StringType()),
)

__all__ = [
    "BooleanType",
    "CASE_REPORTS",
    "CLIMATE_READINGS",
    "FEED_FILES",
    "FOREIGN_KEYS",
    "MEASURES",
    "PANEL",
    "PANEL_COLUMNS",
    "PLACES",
    "PRIMARY_KEYS",
    "QUARANTINE",
    "STAR_COLUMNS",
    "WAREHOUSE_TABLES",
]
