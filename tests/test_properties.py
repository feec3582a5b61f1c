"""Properties over generated inputs (Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiweather import schemas
from epiweather.operators.keys import dense_keys
from epiweather.operators.scaling import zscore
from epiweather.plans import cases as case_plans
from tests.feeds import case_row

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

weeks = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=60),  # week offset
        st.integers(min_value=0, max_value=2),  # sub-area
        st.one_of(st.none(), st.integers(min_value=0, max_value=500)),  # cases
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)


@SETTINGS
@given(weeks)
def test_monthly_totals_preserve_the_weekly_sum(spark, rows):
    start = dt.date(2019, 12, 29)
    places = spark.createDataFrame([(1, "alfa_sul", "AA", None)], schemas.PLACES)
    feed = [
        case_row(i, "alfa_sul", (start + dt.timedelta(weeks=w)).isoformat(), c, 100.0, locality_id=a)
        for i, (w, a, c) in enumerate(rows)
    ]
    monthly = case_plans.prepare_cases(spark.createDataFrame(feed, schemas.CASE_REPORTS), places)
    assert monthly.agg(F.sum("cases")).first()[0] == sum(c or 0 for _, _, c in rows)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60), st.sampled_from([1, 3, 7]))
def test_dense_keys_ignore_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "bucket int, tie int")
    keyed = dense_keys(df.repartition(parts), "k", order=[F.col("bucket"), F.col("tie")])
    got = sorted((r.bucket, r.tie, r.k) for r in keyed.collect())
    expected = [(b, t, k) for k, (b, t) in enumerate(sorted((v, i) for i, v in enumerate(values)), start=1)]
    assert got == expected


@SETTINGS
@given(st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=2, max_size=30))
def test_zscores_have_mean_zero_and_unit_deviation(spark, xs):
    df = spark.createDataFrame([("c", x) for x in xs], "city string, x double")
    z = [r.x_z for r in zscore(df, ["x"], by=["city"]).collect()]
    n = len(z)
    mean = sum(z) / n
    sd = (sum((v - mean) ** 2 for v in z) / n) ** 0.5
    assert abs(mean) < 1e-9
    assert abs(sd - 1.0) < 1e-9 or all(v == 0.0 for v in z)
