"""Raw per-city CSV files of a delivery, read into the feed-table layout the jobs use.

Case files are comma-separated with a header of source names; climate files
are ``;``-separated with a decimal comma, the text ``null`` for a missing
value and a trailing ``;`` on every line. Header layouts differ between files
(order, case, doubled spaces, stray ``#``, extra or missing fields), while a CSV
scan applies one header to all files by position. So the files are scanned as
lines: each file's first line gives the place of every known field, and one join
by file lets all lines pick their fields by name, however many layouts there are.
Fields may be quoted to hold separators, but not line ends.
"""

from __future__ import annotations

import re
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from epiweather import schemas
from epiweather.functions import CASE_SUFFIX, CLIMATE_SUFFIX, clean_header_name, parse_decimal_comma, split_fields

# Columns of the weekly case files' fields, by cleaned field name.
CASE_FIELDS = {
    "week_start": "data_inise",
    "epi_week": "se",
    "locality_id": "localidade_id",
    "cases": "casos",
    "cases_est": "casos_est",
    "cases_est_min": "casos_est_min",
    "cases_est_max": "casos_est_max",
    "p_rt1": "p_rt1",
    "p_inc100k": "p_inc100k",
    "rt": "rt",
    "level": "nivel",
    "level_inc": "nivel_inc",
    "receptive": "receptivo",
    "transmission": "transmissao",
    "notif_accum_year": "notif_accum_year",
    "report_id": "id",
    "model_version": "versao_modelo",
    "tweet": "tweet",
    "population": "pop",
    "temp_min": "tempmin",
    "humid_max": "umidmax",
}

# Columns of the monthly climate files' fields, by cleaned field name.
CLIMATE_FIELDS = {
    "measured_on": "data_medicao",
    "precip_mm": "precipitacao_total_mensal(mm)",
    "temp_max_c": "temperatura_maxima_media_mensal(°c)",
    "temp_mean_c": "temperatura_media_compensada_mensal(°c)",
    "temp_min_c": "temperatura_minima_media_mensal(°c)",
    "humidity_pct": "umidade_relativa_do_ar_media_mensal(%)",
}


def _file_lines(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Lines of all files below ``root`` that end in ``suffix``, with their place in the file."""
    folder = re.escape(unquote(urlparse(root).path).rstrip("/") + "/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}").text(root)
    return lines.select(
        F.element_at(F.split(path, folder, 2), -1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        # A long file is read in several splits; ids grow with the lines of each.
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        F.col("value").alias("line"),
    )


def _field_places(lines: DataFrame, separator: str, fields: dict[str, str]) -> DataFrame:
    """Per file: where its header line is and the index of each of ``fields`` (-1 if absent)."""
    headers = lines.groupBy("source_file").agg(F.min(F.struct("place", "line")).alias("header"))
    names = F.transform(
        split_fields(F.col("header.line"), separator), lambda raw: F.regexp_replace(clean_header_name(raw), "_+", "_")
    )
    places = F.array(*[F.array_position("names", name).cast("int") - 1 for name in fields.values()])
    return headers.withColumn("names", names).select("source_file", F.col("header.place").alias("header"), places.alias("places"))


def _typed(text: Column, dtype: DataType) -> Column:
    """Field text as ``dtype``; whole numbers may be written as ``3.0``."""
    if isinstance(dtype, StringType):
        return text
    number = parse_decimal_comma(text)
    return number if isinstance(dtype, DoubleType) else F.coalesce(F.trim(text).try_cast(dtype), number.try_cast(dtype))


def _scan(
    lines: DataFrame, separator: str, fields: dict[str, str], schema: StructType, received: DataFrame | None
) -> DataFrame:
    rows = lines.join(_field_places(lines, separator, fields), "source_file").where(
        (F.trim("line") != "") & (F.col("place") != F.col("header"))
    )
    fetched_at = F.col("modified_at")
    if received is not None:
        rows = rows.join(received.select(F.col("file_name").alias("source_file"), "fetched_at"), "source_file", "left")
        fetched_at = F.col("fetched_at")
    rows = rows.withColumn("values", split_fields(F.col("line"), separator))
    known = {"source_file": F.col("source_file"), "fetched_at": fetched_at}
    if "line_no" in rows.columns:
        known["line_no"] = F.col("line_no")
    for index, name in enumerate(fields):
        text = F.nullif(F.get("values", F.get("places", F.lit(index))), F.lit(""))
        known[name] = _typed(text, schema[name].dataType)
    return rows.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_case_csv(spark: SparkSession, root: str, received: DataFrame | None = None) -> DataFrame:
    """All case files below ``root`` as ``case_reports`` rows, repeats kept.

    ``received`` gives each ``file_name`` (relative to ``root``) its ``fetched_at``;
    without it the files' modification times count. Blank lines are skipped, and empty
    or absent fields are NULL.
    """
    return _scan(_file_lines(spark, root, CASE_SUFFIX), ",", CASE_FIELDS, schemas.CASE_REPORTS, received)


def scan_climate_csv(spark: SparkSession, root: str, received: DataFrame | None = None) -> DataFrame:
    """All climate files below ``root`` as ``climate_readings`` rows (text measures).

    ``null`` and decimal commas stay text and are parsed later. Lines are numbered
    within their file, which holds one line per calendar month. See ``scan_case_csv``
    for ``received``.
    """
    in_file = Window.partitionBy("source_file").orderBy("place")
    lines = _file_lines(spark, root, CLIMATE_SUFFIX).withColumn("line_no", F.row_number().over(in_file))
    return _scan(lines, ";", CLIMATE_FIELDS, schemas.CLIMATE_READINGS, received)


def scan_delivery(spark: SparkSession, root: str, received: DataFrame | None = None) -> DataFrame:
    """Rows of both feeds of a delivery in one table, told apart by ``feed``."""
    cases = scan_case_csv(spark, root, received).withColumn("feed", F.lit("cases"))
    climate = scan_climate_csv(spark, root, received).drop("trailing").withColumn("feed", F.lit("climate"))
    both = cases.unionByName(climate, allowMissingColumns=True)
    return both.select("source_file", "line_no", "feed", *CASE_FIELDS, *CLIMATE_FIELDS, "fetched_at")
