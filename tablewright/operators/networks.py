"""Layered networks: scoring with saved weights, and training of dense classifiers.

A network is a table with one row per output unit: layer (from 1), kind ('conv' or 'dense'), relu
and pool (what follows the sum), unit (from 0), shape and values of the unit's weights, and bias.
Weights are sized by the model, not by the data, so the driver may hold and broadcast them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import StorageLevel
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tablewright.operators.partials import added_up

NETWORK_SCHEMA = ("layer int, kind string, relu boolean, pool boolean, unit int, shape array<int>, "
                  "weights array<double>, bias double")
#: Images scored at a time by a worker.
BATCH = 16


@dataclass
class Layer:
    """Weights are (units, inputs) for a dense layer and (units, channels, height, width) for a convolution."""
    kind: str
    weights: np.ndarray
    bias: np.ndarray
    relu: bool = True
    pool: bool = False


def save_network(spark: SparkSession, layers: Sequence[Layer], path: str) -> None:
    rows = [(i, x.kind, x.relu, x.pool, unit, list(w.shape), w.ravel().tolist(), float(b))
            for i, x in enumerate(layers, 1) for unit, (w, b) in enumerate(zip(x.weights, x.bias))]
    spark.createDataFrame(rows, NETWORK_SCHEMA).write.parquet(path)


def load_network(spark: SparkSession, path: str) -> list[Layer]:
    table = spark.read.parquet(path).orderBy("layer", "unit").toArrow()
    layer = table["layer"].to_numpy()
    layers = []
    for i in np.unique(layer):
        rows = table.slice(int(np.searchsorted(layer, i)), int((layer == i).sum())).combine_chunks()
        first = rows.slice(0, 1).to_pylist()[0]
        weights = rows["weights"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, *first["shape"])
        layers.append(Layer(first["kind"], weights, rows["bias"].to_numpy(), first["relu"], first["pool"]))
    return layers


def _convolve(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over odd-sized windows at stride 1, with a zero border that keeps height and width."""
    units, channels, high, wide = weights.shape
    padded = np.pad(x, ((0, 0), (0, 0), (high // 2, high // 2), (wide // 2, wide // 2)))
    windows = sliding_window_view(padded, (high, wide), axis=(2, 3)).transpose(0, 2, 3, 1, 4, 5)
    out = windows.reshape(-1, channels * high * wide) @ weights.reshape(units, -1).T
    return out.reshape(len(x), x.shape[2], x.shape[3], units).transpose(0, 3, 1, 2)


def forward(layers: Sequence[Layer], x: np.ndarray) -> np.ndarray:
    """Outputs of the last layer for a batch; convolutions read (batch, channel, row, column)."""
    for layer in layers:
        if layer.kind == "conv":
            x = _convolve(x, layer.weights) + layer.bias[:, None, None]
        else:
            x = x.reshape(len(x), -1) @ layer.weights.T + layer.bias
        if layer.relu:
            x = np.maximum(x, 0.0)
        if layer.pool:
            n, c, h, w = x.shape
            x = x[:, :, :h // 2 * 2, :w // 2 * 2].reshape(n, c, h // 2, 2, w // 2, 2).max(axis=(3, 5))
    return x


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def class_probabilities(spark: SparkSession, layers: Sequence[Layer], values: str | Column, shape: Sequence[int]) -> Column:
    """Softmax of the network's outputs for an array column of ``shape`` values, scored in batches."""
    shared = spark.sparkContext.broadcast(list(layers))

    def make_predict():
        network = shared.value
        return lambda x: softmax(forward(network, x.reshape(-1, *shape)))

    return predict_batch_udf(make_predict, return_type=ArrayType(DoubleType()), batch_size=BATCH, input_tensor_shapes=[list(shape)])(values)


def fit_dense_classifier(df: DataFrame, pixels: str, target: str, held: str, n_classes: int, hidden: int = 100, epochs: int = 30,
                         rate: float = 3e-4, seed: int = 42) -> tuple[list[Layer], list[tuple[int, str, float, float]]]:
    """One hidden layer and softmax outputs on bytes / 255, trained with Adam on the mean cross-entropy.

    Every epoch is one pass over the rows: tasks return summed gradients of rows that are not ``held``, the executors add
    them up and the driver takes the step. Returns the layers of the epoch with the lowest held-out loss (fitted loss if
    nothing is held out) and (epoch, 'fit' or 'held', loss, accuracy), both measured before the epoch's step.
    """
    size = df.agg(F.count("*").alias("n"), F.max(F.octet_length(pixels)).alias("d")).first()
    parts = max(1, math.ceil(size["n"] * size["d"] / (32 * 1024 * 1024)))
    data = df.select(F.col(pixels).alias("pixels"), F.col(target).cast("int").alias("target"), F.col(held).alias("held"))
    data = data.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    rng, widths = np.random.default_rng(seed), [size["d"], hidden, n_classes]
    params = [p for a, b in zip(widths, widths[1:]) for p in (rng.normal(0, math.sqrt(2 / a), (b, a)), np.zeros(b))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    layers = lambda p: [Layer("dense", p[0], p[1]), Layer("dense", p[2], p[3], relu=False)]
    sc, history, best = df.sparkSession.sparkContext, [], (math.inf, layers(params))

    for epoch in range(1, epochs + 1):
        shared = sc.broadcast(params)

        def step(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            w1, b1, w2, b2 = shared.value
            gradient, sums = [np.zeros_like(p) for p in shared.value], np.zeros((2, 3))
            for batch in batches:
                if batch.empty:
                    continue
                x = np.stack([np.frombuffer(p, np.uint8) for p in batch["pixels"]]) / 255.0
                y, part = batch["target"].to_numpy(), batch["held"].to_numpy(dtype=int)
                inner = np.maximum(x @ w1.T + b1, 0)
                p = softmax(inner @ w2.T + b2)
                at = np.arange(len(y))
                loss, right = -np.log(np.maximum(p[at, y], 1e-300)), p.argmax(axis=1) == y
                np.add.at(sums, part, np.stack([np.ones(len(y)), loss, right], axis=1))
                p[at, y] -= 1
                p[part == 1] = 0
                back = (p @ w2) * (inner > 0)
                for total, g in zip(gradient, (back.T @ x, back.sum(axis=0), p.T @ inner, p.sum(axis=0))):
                    total += g
            yield pd.DataFrame({"sums": [sums.ravel()], "gradient": [np.concatenate([g.ravel() for g in gradient])]})

        partials = data.mapInPandas(step, "sums array<double>, gradient array<double>")
        found = (added_up(partials) if parts > 1 else partials).toArrow()
        sums = found["sums"].combine_chunks().flatten().to_numpy().reshape(2, 3)
        flat = found["gradient"].combine_chunks().flatten().to_numpy() / max(sums[0, 0], 1)
        shared.unpersist()
        for name, (n, loss, right) in zip(("fit", "held"), sums):
            if n:
                history.append((epoch, name, float(loss / n), float(right / n)))
        if history[-1][2] < best[0]:
            best = history[-1][2], layers(params)
        updated = []
        for i, p in enumerate(params):
            g, flat = flat[:p.size].reshape(p.shape), flat[p.size:]
            first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
            updated.append(p - rate * first[i] / (1 - 0.9 ** epoch) / (np.sqrt(second[i] / (1 - 0.999 ** epoch)) + 1e-8))
        params = updated
    data.unpersist()
    return best[1], history
