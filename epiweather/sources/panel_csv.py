"""The panel as a semicolon-separated text file with decimal commas.

Later stages read the panel from this file, so it is written with a header,
``;`` as separator, dates as yyyy-MM-dd and the measures and population with
exactly six decimals after a comma. Reading matches columns by header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweather.functions import decimal_comma_text
from epiweather.schemas import MEASURES, PANEL, PANEL_COLUMNS

DECIMAL_COLUMNS = [*MEASURES, "population"]


def panel_as_text(panel: DataFrame) -> DataFrame:
    """Every panel column as the text written to the file (NULL stays NULL)."""
    exprs = []
    for field in PANEL.fields:
        c = F.col(field.name)
        if field.name in DECIMAL_COLUMNS:
            exprs.append(decimal_comma_text(c).alias(field.name))
        elif field.name == "month_start":
            exprs.append(F.date_format(c, "yyyy-MM-dd").alias(field.name))
        else:
            exprs.append(c.cast("string").alias(field.name))
    return panel.select(*exprs)


def write_panel_csv(panel: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the panel to the CSV folder ``path``, sorted by month, then city.

    The sort is a range-partitioned sort, so the part files are written in
    parallel and, taken in name order, hold the rows in order.
    """
    (
        panel_as_text(panel.orderBy("month_start", "city"))
        .write.mode(mode)
        .option("header", True)
        .option("sep", ";")
        .option("emptyValue", "")
        .csv(path)
    )


def read_panel_text(spark: SparkSession, path: str) -> DataFrame:
    """The file's fields as text, matched by the names in its header line.

    Columns may come in any order, and others are ignored. Files of one folder must agree:
    one with another header fails the job.
    """
    options = {"header": True, "sep": ";"}
    names = spark.read.options(**options).csv(path).columns
    schema = ", ".join(f"`{name}` string" for name in names)
    return spark.read.schema(schema).options(**options, enforceSchema=False).csv(path).select(*PANEL_COLUMNS)


def _strict(text, parsed, what: str):
    """``parsed``, but fail the job when non-empty text does not parse."""
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"bad {what}: "), text))).otherwise(
        parsed
    )


def scan_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written panel back into typed columns, parsing decimal commas.

    ``273,600000`` -> 273.6, ``,8`` -> 0.8, ``1000.0`` -> 1000.0; empty fields are
    NULL; any other text that is not a number or date fails the job.
    """
    text = read_panel_text(spark, path)
    exprs = []
    for field in PANEL.fields:
        c = F.trim(F.col(field.name))
        if field.name in DECIMAL_COLUMNS:
            parsed = F.translate(c, ",", ".").try_cast("double")
        elif field.name == "month_start":
            parsed = F.try_to_date(c, "yyyy-MM-dd")
        elif field.name in ("city", "state"):
            exprs.append(F.col(field.name).alias(field.name))
            continue
        else:
            parsed = c.try_cast(field.dataType)
        exprs.append(_strict(c, parsed, field.name).alias(field.name))
    return text.select(*exprs)
