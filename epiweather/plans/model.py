"""Stage 4: scale the panel, split it, train the case network and score it.

The model relates same-month weather and population to cases; it has no lag
or time feature. Scaling is fitted on all rows (test rows included) before
the split and is never inverted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweather.operators.mlp import NetworkModel, NetworkRegressor
from epiweather.operators.scaling import apply_minmax, fit_minmax
from epiweather.operators.split import hashed_split
from epiweather.schemas import MEASURES

FEATURES = [*MEASURES, "population"]
SCALED = ["label", *FEATURES]
KEYS = ["city", "month_start"]
TEST_SHARE = 0.15
SPLIT_SEED = 42


def model_rows(panel: DataFrame) -> DataFrame:
    """Label (cases) and six features of each panel row with a population, not yet scaled."""
    return panel.filter(F.col("population").isNotNull()).select(
        "city",
        "state",
        "month_start",
        F.col("cases").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
    )


def model_input_minmax(panel: DataFrame) -> DataFrame:
    """Label and six features of each model row, scaled to [0, 1]."""
    rows = model_rows(panel)
    return apply_minmax(rows, fit_minmax(rows, SCALED), SCALED)


def model_features(scaled: DataFrame) -> DataFrame:
    """Label plus the ordered six-value feature list."""
    return scaled.select(*KEYS, "label", F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def train_test_split(scaled: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Each model row's split: exactly ceil(test_share * n) ``test`` rows."""
    return hashed_split(scaled.select(*KEYS), KEYS, test_share, seed)


def split_features(scaled: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Features and label with the split of each row."""
    return hashed_split(model_features(scaled), KEYS, test_share, seed)


def fit_network(rows: DataFrame, regressor: NetworkRegressor | None = None) -> NetworkModel:
    """Fit the case network on the ``train`` rows of ``rows``."""
    regressor = regressor or NetworkRegressor(order_cols=tuple(KEYS))
    return regressor.fit(rows.filter(F.col("split") == "train"), n_inputs=len(FEATURES))


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Per split: rows, MSE, MAE and the share of rows where label == (prediction > 0.5)."""
    err = F.col("prediction") - F.col("label")
    hit = F.col("label") == F.when(F.col("prediction") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(hit.cast("double")).alias("threshold_accuracy"),
    )


def predict_cases(rows: DataFrame, model: NetworkModel, ranges: DataFrame) -> DataFrame:
    """Add ``predicted_cases`` to unscaled rows with the six features.

    ``ranges`` (one row, from ``fit_minmax`` over the rows trained on) scales the features and
    turns the network's output back into cases; nothing is clipped or rounded.
    """
    inputs = rows.select(F.struct(*rows.columns).alias("row"), *FEATURES)
    scaled = apply_minmax(inputs, ranges, FEATURES).withColumn("features", F.array(*FEATURES)).drop(*FEATURES)
    low, high = F.col("_lo_label"), F.col("_hi_label")
    return model.transform(scaled).select("row.*", (F.col("prediction") * (high - low) + low).alias("predicted_cases"))


def months_to_predict(monthly_cases: DataFrame, complete_climate: DataFrame, panel: DataFrame) -> DataFrame:
    """City-months with complete weather but no case report, with the city's last known population.

    Before a city's first known population that first one counts; cities without any
    are left out. Windows hold one city's months.
    """
    missing = complete_climate.join(monthly_cases, ["city", "month_start"], "left_anti")
    known = panel.filter(F.col("population").isNotNull()).select("city", "month_start", "population")
    months = Window.partitionBy("city").orderBy("month_start")
    before = F.last("population", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("population", ignorenulls=True).over(months.rowsBetween(1, Window.unboundedFollowing))
    both = missing.withColumn("wanted", F.lit(True)).unionByName(known, allowMissingColumns=True)
    return (
        both.withColumn("population", F.coalesce(before, after))
        .filter(F.col("wanted") & F.col("population").isNotNull())
        .select("city", "state", "month_start", *FEATURES)
    )


def forecast_errors(scored: DataFrame, rows: DataFrame) -> DataFrame:
    """Errors per year of ``predicted_cases`` and of the city's cases a year earlier.

    Only months whose city has a row in ``rows`` twelve months before are compared.
    """
    earlier = rows.select("city", F.add_months("month_start", 12).alias("month_start"), F.col("label").alias("last_year"))
    errors = []
    for name, value in (("network", "predicted_cases"), ("last_year", "last_year")):
        miss = F.col(value) - F.col("label")
        errors += [F.avg(F.abs(miss)).alias(f"{name}_mae"), F.sqrt(F.avg(miss * miss)).alias(f"{name}_rmse")]
    compared = scored.join(earlier, ["city", "month_start"])
    return compared.groupBy(F.year("month_start").alias("year")).agg(F.count(F.lit(1)).alias("rows"), *errors)
