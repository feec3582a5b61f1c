"""Standard and min-max scaling as column expressions over fitted statistics.

Fitting is an aggregation (partial aggregation before any shuffle); applying
is a join of the small statistics table back onto the rows, or a cross join
with a one-row table when there is no grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_standard(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and population standard deviation (divides by n) of each column."""
    aggs = []
    for c in columns:
        # Merged partial sums leave a constant column a tiny deviation, so its
        # ends tell whether it is constant.
        spread = F.when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(F.stddev_pop(c))
        aggs += [F.avg(c).alias(f"_mean_{c}"), spread.alias(f"_sd_{c}")]
    return df.groupBy(*by).agg(*aggs)


def apply_standard(
    df: DataFrame, stats: DataFrame, columns: Sequence[str], by: Sequence[str] = (), suffix: str = "_z"
) -> DataFrame:
    """Add ``(x - mean) / sd`` per column; a zero deviation gives 0."""
    joined = df.join(stats, list(by), "inner") if by else df.crossJoin(stats)
    out = joined
    for c in columns:
        sd = F.col(f"_sd_{c}")
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_mean_{c}")) / sd),
        )
    return out.drop(*[f"_{k}_{c}" for c in columns for k in ("mean", "sd")])


def zscore(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), suffix: str = "_z") -> DataFrame:
    """Standardize ``columns`` within each ``by`` group (pooled when ``by`` is empty)."""
    return apply_standard(df, fit_standard(df, columns, by), columns, by, suffix)


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-row table of each column's minimum and maximum."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    return df.agg(*aggs)


def apply_minmax(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by ``(x - min) / (max - min)``; a constant column gives 0.

    ``stats`` is the one-row result of ``fit_minmax``; it is cross-joined onto
    every row (a broadcast of one row).
    """
    out = df.crossJoin(F.broadcast(stats))
    for c in columns:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        span = hi - lo
        out = out.withColumn(
            c, F.when(span == 0, F.lit(0.0)).otherwise((F.col(c) - lo) / span).cast("double")
        )
    return out.drop(*[f"_{k}_{c}" for c in columns for k in ("lo", "hi")])
