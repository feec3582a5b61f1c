"""Check the CSV files of a delivery before they are taken in."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiweather.functions import CASE_SUFFIX, CLIMATE_SUFFIX, city_from_path, clean_header_name, is_missing_text, split_fields, strict_iso_date
from epiweather.sources.csv_feeds import CASE_FIELDS, CLIMATE_FIELDS

#: Names that the senders write with capitals.
WITH_CAPITALS = {"data_inise": "data_iniSE", "se": "SE", "localidade_id": "Localidade_id", "rt": "Rt"}
#: Per feed: file suffix, separator, decimal mark, all fields, the date and the numbers to check.
FEEDS = [
    (CASE_SUFFIX, ",", ".", [*CASE_FIELDS.values()], "data_inise", ["casos", "pop"]),
    (CLIMATE_SUFFIX, ";", ",", [*CLIMATE_FIELDS.values()], "data_medicao", [*CLIMATE_FIELDS.values()][1:]),
]
FAULTS = "array<struct<fault:string,field:string,value:string>>"


def _fault(name: str, when: Column, field: str | None = None, value: Column | None = None) -> Column:
    shown = F.lit(None).cast("string") if value is None else value
    fault = F.struct(F.lit(name).alias("fault"), F.lit(WITH_CAPITALS.get(field, field)).cast("string").alias("field"), shown.alias("value"))
    return F.when(when, fault)


def _value_faults(values: Column, names: Column, date: str, numbers: list[str], mark: str) -> list[Column]:
    """Missing and bad values of the checked fields that the file has."""
    number = f"^-?(?=.*[0-9])[0-9]*{re.escape(mark)}?[0-9]*$"
    faults = []
    for field in [date, *numbers]:
        place = F.array_position(names, field)
        value = F.get(values, place.cast("int") - 1)
        missing = is_missing_text(value)
        valid = strict_iso_date(value).isNotNull() if field == date else F.trim(value).rlike(number)
        faults += [_fault("missing_value", (place > 0) & missing, field, value), _fault("bad_value", (place > 0) & ~missing & ~valid, field, value)]
    return faults


def delivery_faults(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Every fault in the files whose ``lines`` are given, for their sender.

    ``lines`` has ``file_name``, ``line_no`` (1 is the header) and ``line``; a line that is
    given twice counts once. Headers: ``unknown_city`` and ``missing_column``. Other lines:
    ``repeated_line`` (equal to an earlier one), ``wrong_length`` (not as many fields as
    the header) or, where the length is right, ``missing_value`` and ``bad_value`` of dates,
    case numbers, populations and weather measures. Blank lines and other files are skipped.
    """
    lines = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    found = []
    for suffix, separator, mark, fields, date, numbers in FEEDS:
        own = lines.where(F.col("file_name").endswith(suffix)).withColumn("values", split_fields(F.col("line"), separator))
        clean = F.transform("values", lambda raw: F.regexp_replace(clean_header_name(raw), "_+", "_"))
        headers = own.where("line_no = 1").select("file_name", clean.alias("names"))
        known = places.select("city").distinct().withColumn("known", F.lit(True))
        of_header = F.array(
            _fault("unknown_city", F.col("known").isNull()),
            *[_fault("missing_column", ~F.array_contains("names", field), field) for field in fields],
        )
        files = headers.withColumn("city", city_from_path("file_name", suffix)).join(known, "city", "left")
        found.append(files.select("file_name", F.lit(1).alias("line_no"), of_header.alias("faults")))

        earlier = Window.partitionBy("file_name", "line").orderBy("line_no")
        later = own.where((F.col("line_no") > 1) & (F.trim("line") != "")).withColumn("nth", F.row_number().over(earlier))
        right_length = F.size("values") == F.size("names")
        in_values = F.array(*_value_faults(F.col("values"), F.col("names"), date, numbers, mark))
        of_line = F.concat(
            F.array(_fault("repeated_line", F.col("nth") > 1), _fault("wrong_length", ~right_length)),
            F.when(right_length, in_values).otherwise(F.array().cast(FAULTS)),
        )
        found.append(later.join(headers, "file_name").select("file_name", "line_no", of_line.alias("faults")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    each = F.explode(F.filter("faults", lambda fault: fault.isNotNull())).alias("found")
    return rows.select("file_name", "line_no", each).select("file_name", "line_no", "found.fault", "found.field", "found.value")
