"""Reshaping that never aggregates: a repeated cell fails the job.

Spark's ``pivot`` merges rows that land in one cell; the chart tables must
instead reject them, so cells are counted first and a count above one raises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def strict_cells(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` carrying ``values``; two rows for one key raise an error."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.first(v, ignorenulls=False).alias(v) for v in values]
    grouped = df.groupBy(*keys).agg(*aggs)
    message = F.concat(F.lit("repeated cell: "), F.to_json(F.struct(*keys)))
    checked = grouped.withColumn("_ok", F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.filter(F.col("_ok")).select(*keys, *values)


def strict_pivot(
    df: DataFrame, index: Sequence[str], key: str, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Wide table: one row per ``index``, one column per key (and value).

    ``keys`` are passed explicitly so Spark does not collect them. With one
    value the columns are named after the keys; with several they are
    ``<key>_<value>``. Absent cells are NULL.
    """
    cells = strict_cells(df, [*index, key], values)
    aggs = [F.first(v).alias(v) for v in values]
    return cells.groupBy(*index).pivot(key, list(keys)).agg(*aggs)
