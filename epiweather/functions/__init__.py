"""Column expressions shared by the jobs; all run inside the JVM."""

from epiweather.functions.columns import (
    CASE_SUFFIX,
    CLIMATE_SUFFIX,
    city_from_path,
    clean_header_name,
    clean_header_text,
    decimal_comma_text,
    incidence_percent,
    is_missing_text,
    month_start,
    parse_decimal_comma,
    split_fields,
    strict_iso_date,
    unix_day_micros,
)

__all__ = [
    "CASE_SUFFIX",
    "CLIMATE_SUFFIX",
    "city_from_path",
    "clean_header_name",
    "clean_header_text",
    "decimal_comma_text",
    "incidence_percent",
    "is_missing_text",
    "month_start",
    "parse_decimal_comma",
    "split_fields",
    "strict_iso_date",
    "unix_day_micros",
]
