"""Forecast a city's cases some months ahead from its own past and the latest weather.

One linear model per horizon serves all cities. Spark reduces the samples to one row of
means and covariances per horizon; only these few numbers reach the driver, which solves
for six coefficients. The models are a table, so later forecasts need no training.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZONS = (1, 2, 3)
INPUTS = ["latest", "season", "year_before", "precip_mm", "temp_mean_c", "humidity_pct"]
MODEL_SCHEMA = (
    "horizon int, samples long, intercept double, means array<double>, deviations array<double>, coefficients array<double>"
)


def forecast_samples(monthly_cases: DataFrame, weather: DataFrame) -> DataFrame:
    """Inputs (and ``target``, where known) per city, last known month and horizon.

    Cases count as ln(1 + cases): of the month itself, of the forecast month a year before,
    and of the month itself a year before. Samples that lack an input are left out. All
    earlier and later months come from one window over a city's months.
    """
    months = Window.partitionBy("city", "state").orderBy("month_number")

    def at(offset: int):
        return F.max("level").over(months.rangeBetween(offset, offset))

    levels = monthly_cases.select(
        "city",
        "state",
        "month_start",
        (F.year("month_start") * 12 + F.month("month_start")).alias("month_number"),
        F.log1p("cases").alias("level"),
    )
    horizons = [
        F.struct(F.lit(h).alias("horizon"), at(h - 12).alias("season"), at(h).alias("target")) for h in HORIZONS
    ]
    last = F.max("month_number").over(Window.partitionBy("city", "state"))
    samples = (
        levels.select(
            "city",
            "state",
            "month_start",
            F.col("level").alias("latest"),
            at(-12).alias("year_before"),
            (F.col("month_number") == last).alias("is_last"),
            F.array(*horizons).alias("horizons"),
        )
        .where("year_before IS NOT NULL")
        .join(weather.select("city", "state", "month_start", *INPUTS[3:]), ["city", "state", "month_start"])
    )
    return (
        samples.select("*", F.inline("horizons"))
        .dropna(subset=INPUTS)
        .select("city", "state", "month_start", "is_last", "horizon", *INPUTS, "target")
    )


def fit_forecasts(samples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """One ridge regression per horizon, over the samples whose target is known.

    Inputs are standardized by their mean and population deviation; a constant one counts 0.
    The squared coefficients, times ``penalty``, add to the squared errors.
    """
    pairs = [(i, j) for i in range(len(INPUTS)) for j in range(i, len(INPUTS))]
    sums = (
        samples.where("target IS NOT NULL")
        .groupBy("horizon")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("target").alias("intercept"),
            F.array(*[F.avg(x) for x in INPUTS]).alias("means"),
            F.array(*[F.min(x) == F.max(x) for x in INPUTS]).alias("constant"),
            F.array(*[F.covar_pop(INPUTS[i], INPUTS[j]) for i, j in pairs]).alias("inputs"),
            F.array(*[F.covar_pop(x, "target") for x in INPUTS]).alias("targets"),
        )
    )
    models = []
    for row in sums.collect():
        covariance = np.zeros((len(INPUTS), len(INPUTS)))
        for (i, j), value in zip(pairs, row.inputs, strict=True):
            covariance[i, j] = covariance[j, i] = value
        deviations = np.where(row.constant, 0.0, np.sqrt(np.diag(covariance)))
        scale = np.divide(1.0, deviations, out=np.zeros(len(INPUTS)), where=deviations > 0)
        gram = row.samples * covariance * np.outer(scale, scale) + penalty * np.eye(len(INPUTS))
        coefficients = np.linalg.solve(gram, row.samples * np.array(row.targets) * scale)
        models.append(
            (row.horizon, row.samples, row.intercept, row.means, deviations.tolist(), coefficients.tolist())
        )
    return samples.sparkSession.createDataFrame(models, MODEL_SCHEMA)


def forecast_cases(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Forecasts from each city's last month; horizons without a model give none."""
    output = F.col("intercept")
    for k, name in enumerate(INPUTS):
        standardized = F.try_divide(F.col(name) - F.col("means")[k], F.col("deviations")[k])
        output = output + F.col("coefficients")[k] * F.coalesce(standardized, F.lit(0.0))
    return (
        samples.where("is_last")
        .join(models, "horizon")
        .select(
            "city",
            "state",
            F.add_months("month_start", F.col("horizon")).alias("month_start"),
            "horizon",
            F.greatest(F.expm1(output), F.lit(0.0)).alias("predicted_cases"),
        )
    )
