"""The case network: gradients, scoring, learning a nonlinear signal, exact splits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epiweather.operators import mlp
from epiweather.operators.split import hashed_split


def test_gradient_matches_finite_differences():
    shapes = mlp.layer_shapes(6, (100, 50, 50))
    assert mlp.parameter_count(shapes) == 8351
    params = mlp.glorot_init(shapes, 7)
    rng = np.random.default_rng(3)
    x, y = rng.random((40, 6)), rng.random(40)
    _, grad = mlp.loss_gradient(params, shapes, x, y)
    for i in rng.choice(len(params), 25, replace=False):
        up, down = params.copy(), params.copy()
        up[i] += 1e-6
        down[i] -= 1e-6
        numeric = (mlp.loss_gradient(up, shapes, x, y)[0] - mlp.loss_gradient(down, shapes, x, y)[0]) / 2e-6
        assert abs(numeric - grad[i]) < 1e-6


def test_scoring_uses_the_given_weights(spark):
    shapes = [(2, 1)]
    params = np.array([2.0, -1.0, 0.5])  # prediction = 2 a - b + 0.5
    model = mlp.NetworkModel(shapes, params)
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, [0.0, 3.0])], "id int, features array<double>")
    got = {r.id: r.prediction for r in model.transform(df).collect()}
    assert got == {1: 1.5, 2: -2.5}
    rebuilt = mlp.NetworkModel.from_weights_frame(model.weights_frame(spark))
    assert rebuilt.shapes == shapes and np.allclose(rebuilt.params, params)


def _uniform_rows(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 6))
    y = np.abs(x[:, 0] - x[:, 1])
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, features array<double>, label double"), x, y


def test_multi_shard_network_beats_a_linear_fit(spark):
    train, x, y = _uniform_rows(spark, 1200, 1)
    test, xt, yt = _uniform_rows(spark, 400, 2)
    regressor = mlp.NetworkRegressor(epochs=40, rounds=4, shards=4, order_cols=("id",))
    model = regressor.fit(train, n_inputs=6)
    scored = model.transform(test).select(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0]
    design = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    linear = float(np.mean((np.hstack([xt, np.ones((len(xt), 1))]) @ coef - yt) ** 2))
    assert scored < 0.5 * linear


def test_fit_repeats_exactly(spark):
    train, _, _ = _uniform_rows(spark, 300, 5)
    regressor = mlp.NetworkRegressor(epochs=4, rounds=2, shards=3, order_cols=("id",))
    a = regressor.fit(train, n_inputs=6).params
    b = regressor.fit(train.repartition(5), n_inputs=6).params
    assert np.array_equal(a, b)


def test_shards_keep_their_size_as_rows_grow():
    assert mlp.shard_count(1000, 4) == 4
    for rows in (1_000_000, 10_000_000):
        assert rows / mlp.shard_count(rows, 4) <= 40_000


def test_training_takes_the_steps_of_plain_adam():
    shapes = mlp.layer_shapes(3, (8, 5))
    rng = np.random.default_rng(4)
    x, y = rng.random((70, 3)), rng.random(70)
    params = mlp.glorot_init(shapes, 1)
    start = mlp.AdamState(params, np.zeros_like(params), np.zeros_like(params), 0)
    got = mlp.adam_epochs(start, shapes, x, y, 3, 32, np.random.default_rng(9))
    m, v, step, order_rng = np.zeros_like(params), np.zeros_like(params), 0, np.random.default_rng(9)
    for _ in range(3):
        order = order_rng.permutation(70)
        for rows in (order[:32], order[32:64], order[64:]):
            step += 1
            _, grad = mlp.loss_gradient(params, shapes, x[rows], y[rows])
            m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
            params = params - 0.001 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    assert got.step == 9
    for ours, plain in ((got.params, params), (got.m, m), (got.v, v)):
        assert np.allclose(ours, plain, rtol=1e-3, atol=1e-5)


@pytest.mark.parametrize("n", [1, 4, 7, 100, 1001])
def test_split_size_and_partition_independence(spark, n):
    df = spark.range(n).select(F.col("id").cast("string").alias("city"), F.lit("2020-01-01").alias("month_start"))
    splits = []
    for parts in (1, 4, 7):
        out = hashed_split(df.repartition(parts), ["city", "month_start"])
        splits.append(sorted((r.city, r.split) for r in out.collect()))
    assert splits[0] == splits[1] == splits[2]
    assert sum(1 for _, s in splits[0] if s == "test") == math.ceil(0.15 * n)


def test_training_metrics_obey_their_laws(spark, data_root):
    from epiweather import jobs
    from epiweather.plans import model as model_plans

    tables = f"{data_root}/sf0.001"
    metrics = {r.split: r for r in jobs.mlp_training_metrics(spark, tables).collect()}
    rows = model_plans.split_features(model_plans.model_input_minmax(jobs.build_panel(spark, tables)))
    train_var = rows.filter("split = 'train'").agg(F.var_pop("label")).first()[0]
    assert set(metrics) == {"train", "test"}
    assert metrics["train"].mse < train_var
    for m in metrics.values():
        assert m.mae <= math.sqrt(m.mse) + 1e-12
        assert 0.0 <= m.threshold_accuracy <= 1.0
    assert metrics["test"].rows == math.ceil(0.15 * (metrics["train"].rows + metrics["test"].rows))


def test_model_rows_come_from_one_written_panel(spark, golden):
    """Ranges, split and counts read the panel several times, and never the feeds behind it."""
    from epiweather import jobs

    files = jobs.model_input_minmax(spark, golden).inputFiles()
    assert files and not [name for name in files if golden in name]


def test_training_streams_through_chunks_and_merges_in_a_tree(spark, monkeypatch):
    parts = [pd.DataFrame({"v": range(a, b)}) for a, b in ((0, 3), (3, 3), (3, 14), (14, 20))]
    chunks = [c["v"].tolist() for c in mlp._chunks(iter(parts), 8)]
    assert chunks == [[*range(0, 8)], [*range(8, 16)], [*range(16, 20)]]
    rows = [(k, k + 1, 5 * k, [float(k), 1.0]) for k in range(40)]
    packed, step = mlp._merge_all(spark.createDataFrame(rows, mlp.TRAINED).repartition(6), 40)
    n = sum(k + 1 for k in range(40))
    assert step == 195 and np.allclose(packed, [sum(k * (k + 1) for k in range(40)) / n, 1.0])
