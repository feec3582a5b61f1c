"""Dense ReLU regression network trained data-parallel on executors.

Architecture and optimizer follow the case model: inputs -> dense ReLU layers
-> one linear output, mean-squared-error loss, Adam (learning rate 0.001,
beta1 0.9, beta2 0.999, epsilon 1e-7), mini-batches of 32, Glorot-uniform
weights and zero biases. Every random choice is seeded.

Training is federated averaging (McMahan et al., 2017): the rows are hashed
into shards, one shard per partition of a checkpointed table; each round
broadcasts the parameters and Adam moments, every shard runs a few local
epochs of mini-batch Adam inside one ``mapInPandas`` task, and the shards'
results are averaged (weighted by rows) on the executors: one row per shard, merged in
a tree. Only the averaged parameter vector reaches the driver, so a round is one Spark
job, never one job per mini-batch. A task streams through its shard and runs the epochs
on one chunk of rows after the other, so none holds more than a chunk. More rows make more
shards of the same size, so a round's time depends on the rows per core and not on the
rows alone. With one shard and chunk this is plain mini-batch Adam.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Ship this module's functions to the Python workers by value, so executors
# need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADAM_LR = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7
#: Training computes in single precision, as the case model does; scoring in double.
PRECISION = np.float32

#: Rows that a task trains on at a time, most rows of a shard on average, and vectors
#: merged in one task.
CHUNK_ROWS, SHARD_ROWS, MERGED = 65_536, 32_768, 16
TRAINED = "shard long, n long, step long, packed array<double>"


def layer_shapes(n_inputs: int, hidden: Sequence[int]) -> list[tuple[int, int]]:
    sizes = [n_inputs, *hidden, 1]
    return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def parameter_count(shapes: Sequence[tuple[int, int]]) -> int:
    return sum(a * b + b for a, b in shapes)


def unpack(flat: np.ndarray, shapes: Sequence[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the flat parameter vector as (weights, bias) per layer."""
    layers, at = [], 0
    for a, b in shapes:
        w = flat[at : at + a * b].reshape(a, b)
        at += a * b
        layers.append((w, flat[at : at + b]))
        at += b
    return layers


def glorot_init(shapes: Sequence[tuple[int, int]], seed: int) -> np.ndarray:
    """Glorot-uniform weights, zero biases, as one flat vector."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(parameter_count(shapes))
    for w, _ in unpack(flat, shapes):
        limit = math.sqrt(6.0 / (w.shape[0] + w.shape[1]))
        w[...] = rng.uniform(-limit, limit, size=w.shape)
    return flat


def predict_array(flat: np.ndarray, shapes: Sequence[tuple[int, int]], x: np.ndarray) -> np.ndarray:
    layers = unpack(flat, shapes)
    h = x
    for i, (w, b) in enumerate(layers):
        h = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def _biased_layers(flat: np.ndarray, shapes: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """Views of the flat parameter vector as one matrix per layer, whose last row is the bias."""
    layers, at = [], 0
    for a, b in shapes:
        layers.append(flat[at : at + (a + 1) * b].reshape(a + 1, b))
        at += (a + 1) * b
    return layers


def _biased_inputs(x: np.ndarray, dtype) -> np.ndarray:
    """One column per row of ``x``, with a last input of 1 that the bias multiplies."""
    return np.vstack([x.T, np.ones(len(x))]).astype(dtype)


def _batch_space(shapes: Sequence[tuple[int, int]], size: int, dtype) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Arrays that batches of ``size`` rows reuse: each hidden layer's output and each layer's error."""
    return [np.ones((b + 1, size), dtype) for _, b in shapes[:-1]], [np.empty((b, size), dtype) for _, b in shapes]


def _backprop(
    layers: list[np.ndarray],
    grad_layers: list[np.ndarray],
    space: tuple[list[np.ndarray], list[np.ndarray]],
    x: np.ndarray,
    y: np.ndarray,
) -> None:
    """Fill ``grad_layers`` with the MSE gradient of one batch (see ``_biased_inputs``)."""
    outputs, errors = space
    inputs = [x, *outputs]
    for layer, given, output in zip(layers, inputs, outputs, strict=False):
        np.matmul(layer.T, given, out=output[:-1])
        np.maximum(output, 0.0, out=output)
    delta = np.matmul(layers[-1].T, inputs[-1], out=errors[-1])
    delta -= y
    delta *= 2.0 / len(y)
    for i in range(len(layers) - 1, 0, -1):
        np.matmul(inputs[i], delta.T, out=grad_layers[i])
        delta = np.matmul(layers[i][:-1], delta, out=errors[i - 1])
        # An output is 0 or more; cut at 1 and rounded up, it is the slope of the ReLU.
        slope = np.minimum(inputs[i], 1.0, out=inputs[i])
        delta *= np.ceil(slope, out=slope)[:-1]
    np.matmul(x, delta.T, out=grad_layers[0])


def loss_gradient(
    flat: np.ndarray, shapes: Sequence[tuple[int, int]], x: np.ndarray, y: np.ndarray
) -> tuple[float, np.ndarray]:
    """Mean squared error of a batch and its gradient by back-propagation."""
    grad = np.zeros_like(flat)
    space = _batch_space(shapes, len(y), flat.dtype)
    _backprop(_biased_layers(flat, shapes), _biased_layers(grad, shapes), space, _biased_inputs(x, flat.dtype), y)
    return float(np.mean((predict_array(flat, shapes, x) - y) ** 2)), grad


@dataclass
class AdamState:
    params: np.ndarray
    m: np.ndarray
    v: np.ndarray
    step: int

    def pack(self) -> np.ndarray:
        return np.concatenate([self.params, self.m, self.v])

    @classmethod
    def unpack(cls, packed: np.ndarray, step: int) -> AdamState:
        n = len(packed) // 3
        return cls(packed[:n].copy(), packed[n : 2 * n].copy(), packed[2 * n :].copy(), step)


def adam_epochs(
    state: AdamState,
    shapes: Sequence[tuple[int, int]],
    x: np.ndarray,
    y: np.ndarray,
    epochs: int,
    batch_size: int,
    rng: np.random.Generator,
) -> AdamState:
    """Run ``epochs`` of shuffled mini-batch Adam over (x, y), in single precision."""
    params, step, n = state.params.astype(PRECISION), state.step, len(y)
    # Both moments lack their factors (1 - beta), which the step size makes up for.
    moments = np.stack([state.m / (1 - ADAM_BETA1), state.v / (1 - ADAM_BETA2)]).astype(PRECISION)
    decay = np.array([[ADAM_BETA1], [ADAM_BETA2]], PRECISION)
    powers, change = np.zeros_like(moments), np.empty_like(params)
    (m, v), (grad, squared) = moments, powers
    layers, grad_layers = _biased_layers(params, shapes), _biased_layers(grad, shapes)
    spaces = {size: _batch_space(shapes, size, PRECISION) for size in {min(batch_size, n), n % batch_size} if size}
    inputs, labels = _biased_inputs(x, PRECISION), y.astype(PRECISION)
    for _ in range(epochs):
        order = rng.permutation(n)
        shuffled, wanted = inputs[:, order], labels[order]
        for start in range(0, n, batch_size):
            batch = wanted[start : start + batch_size]
            _backprop(layers, grad_layers, spaces[len(batch)], shuffled[:, start : start + batch_size], batch)
            step += 1
            np.multiply(grad, grad, out=squared)
            moments *= decay
            moments += powers
            # params -= lr * m_hat / (sqrt(v_hat) + eps), with the bias corrections
            root = math.sqrt((1 - ADAM_BETA2) / (1 - ADAM_BETA2**step))
            np.sqrt(v, out=change)
            change += ADAM_EPSILON / root
            np.divide(m, change, out=change)
            change *= ADAM_LR * (1 - ADAM_BETA1) / (1 - ADAM_BETA1**step) / root
            params -= change
            if step % 128 == 0:
                # Moments of idle weights would fade into numbers that processors handle slowly.
                moments[np.abs(moments) < 1e-30] = 0.0
    m, v = moments.astype(np.float64)
    return AdamState(params.astype(np.float64), m * (1 - ADAM_BETA1), v * (1 - ADAM_BETA2), step)


def _features_matrix(pdf: pd.DataFrame, column: str) -> np.ndarray:
    return np.stack([np.asarray(f, dtype=np.float64) for f in pdf[column]]) if len(pdf) else np.zeros((0, 0))


@dataclass
class NetworkModel:
    """Fitted parameters plus what is needed to score rows."""

    shapes: list[tuple[int, int]]
    params: np.ndarray
    features_col: str = "features"
    prediction_col: str = "prediction"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction column; a map-only pass with broadcast parameters."""
        spark = df.sparkSession
        weights = spark.sparkContext.broadcast((self.shapes, self.params))
        features_col, prediction_col = self.features_col, self.prediction_col
        schema = StructType([*df.schema.fields, StructField(prediction_col, DoubleType(), True)])

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shapes, params = weights.value
            for pdf in batches:
                x = _features_matrix(pdf, features_col)
                pdf[prediction_col] = predict_array(params, shapes, x) if len(pdf) else []
                yield pdf

        return df.mapInPandas(score, schema)

    def weights_frame(self, spark) -> DataFrame:
        """Parameters as rows: layer, kind (weight or bias), shape and values."""
        rows = []
        for i, (w, b) in enumerate(unpack(self.params, self.shapes), start=1):
            rows.append((i, "weight", w.shape[0], w.shape[1], [float(v) for v in w.ravel()]))
            rows.append((i, "bias", 1, b.shape[0], [float(v) for v in b]))
        return spark.createDataFrame(rows, "layer int, kind string, n_rows int, n_cols int, values array<double>")

    @classmethod
    def from_weights_frame(cls, weights: DataFrame) -> NetworkModel:
        """Rebuild a model from ``weights_frame`` output (a few rows per layer)."""
        rows = sorted(weights.collect(), key=lambda r: (r["layer"], r["kind"] != "weight"))
        shapes, parts = [], []
        for r in rows:
            if r["kind"] == "weight":
                shapes.append((r["n_rows"], r["n_cols"]))
            parts.append(np.asarray(r["values"], dtype=np.float64))
        return cls(shapes, np.concatenate(parts))


def _chunks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in order, cut anew into pieces of ``rows``."""
    held, size = [], 0
    for batch in batches:
        while len(batch):
            part, batch = batch.iloc[: rows - size], batch.iloc[rows - size :]
            held.append(part)
            size += len(part)
            if size == rows:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def shard_count(rows: int, least: int) -> int:
    """Shards for ``rows`` rows: ``least``, or more so that none has over ``SHARD_ROWS`` on average."""
    return max(least, -(-rows // SHARD_ROWS))


def _local_trainer(current, shapes, seed: int, round_no: int, epochs: int, batch_size: int):
    """The training function of one round; each partition holds one shard, in order."""

    def local_train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed, step = current.value
        state, rng, n, shard = AdamState.unpack(packed, step), None, 0, 0
        for data in _chunks(batches, CHUNK_ROWS):
            if rng is None:
                shard = int(data["_shard"].iloc[0])
                rng = np.random.default_rng([seed, round_no, shard])
            x, y = _features_matrix(data, "_x"), data["_y"].to_numpy(dtype=np.float64)
            state = adam_epochs(state, shapes, x, y, epochs, batch_size, rng)
            n += len(y)
        if n:
            yield pd.DataFrame({"shard": [shard], "n": [n], "step": [state.step], "packed": [state.pack()]})

    return local_train


def _merge(pdf: pd.DataFrame) -> pd.DataFrame:
    """Average whole parameter vectors, weighted by rows, in the order of their shards."""
    pdf = pdf.sort_values("shard")
    n = int(pdf["n"].sum())
    packed = sum(np.asarray(vector) * rows for vector, rows in zip(pdf["packed"], pdf["n"], strict=True)) / n
    return pd.DataFrame({"shard": [int(pdf["shard"].iloc[0]) // MERGED], "n": [n], "step": [int(pdf["step"].max())], "packed": [packed]})


def _merge_all(trained: DataFrame, shards: int) -> tuple[np.ndarray, int]:
    """The average of all shards' vectors: one row each, merged in a tree."""
    while True:
        trained = trained.groupBy(F.expr(f"shard div {MERGED}")).applyInPandas(_merge, TRAINED)
        shards = -(-shards // MERGED)
        if shards == 1:
            result = trained.first()
            return np.asarray(result["packed"], dtype=np.float64), result["step"]


@dataclass
class NetworkRegressor:
    """Estimator for the dense ReLU regression network (see module docstring)."""

    hidden: tuple[int, ...] = (100, 50, 50)
    epochs: int = 250
    batch_size: int = 32
    rounds: int = 5
    shards: int = 4
    seed: int = 42
    features_col: str = "features"
    label_col: str = "label"
    order_cols: tuple[str, ...] = ()

    def fit(self, df: DataFrame, n_inputs: int) -> NetworkModel:
        """Train on ``df`` (features array, label) and return the fitted model.

        ``order_cols`` identify rows; they fix each shard's row order so the
        seeded shuffles, and so the fit, repeat exactly.
        """
        spark = df.sparkSession
        shapes = layer_shapes(n_inputs, self.hidden)
        keys = list(self.order_cols) or [self.label_col]
        rows = df.select(*keys, F.col(self.features_col).alias("_x"), F.col(self.label_col).alias("_y"))
        # Shard i goes to partition i, in order; the lineage is cut once, so every round
        # trains all shards at once with a map-only pass over the checkpoint.
        shards = shard_count(rows.count(), self.shards)
        shard = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(self.seed)), F.lit(shards)).cast("int")
        placed = rows.withColumn("_shard", shard).repartitionById(shards, F.col("_shard"))
        sharded = placed.sortWithinPartitions(*keys).checkpoint()

        rounds = max(1, min(self.rounds, self.epochs))
        per_round = [self.epochs // rounds + (1 if r < self.epochs % rounds else 0) for r in range(rounds)]
        n_params = parameter_count(shapes)
        state = AdamState(glorot_init(shapes, self.seed), np.zeros(n_params), np.zeros(n_params), 0)
        batch_size, seed = self.batch_size, self.seed

        for r, epochs in enumerate(per_round):
            current = spark.sparkContext.broadcast((state.pack(), state.step))
            local_train = _local_trainer(current, shapes, seed, r, epochs, batch_size)
            packed, step = _merge_all(sharded.mapInPandas(local_train, TRAINED), shards)
            state = AdamState.unpack(packed, step)
            current.unpersist()
        return NetworkModel(shapes, state.params, self.features_col)
