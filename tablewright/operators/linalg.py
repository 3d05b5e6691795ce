"""Distributed second-moment sums for least squares and principal components.

Each partition adds up X'X, X'Y, column sums and its row count with NumPy, and the
executors add up the partitions' blocks. The driver receives one d x d (and d x e)
block, so what it holds depends on the number of columns alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.partials import added_up


def moment_sums(df: DataFrame, x: str, y: str | None = None) -> dict[str, np.ndarray | int]:
    """n, sum x, X'X and (when ``y`` is given) sum y and X'Y over all rows of array columns."""
    cols = [x] + ([y] if y else [])
    data = df.select(*[F.col(c).cast("array<double>").alias(c) for c in cols])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, np.ndarray] = {}
        n = 0
        for b in batches:
            if b.empty:
                continue
            X = np.stack(b[x].to_numpy())
            n += X.shape[0]
            parts = {"sx": X.sum(axis=0), "xtx": X.T @ X}
            if y:
                Y = np.stack(b[y].to_numpy())
                parts.update({"sy": Y.sum(axis=0), "xty": X.T @ Y})
            for k, v in parts.items():
                acc[k] = acc[k] + v if k in acc else v
        if n:
            yield pd.DataFrame({"n": [n], **{k: [v.ravel().tolist()] for k, v in acc.items()}})

    fields = "n long, sx array<double>, xtx array<double>" + (", sy array<double>, xty array<double>" if y else "")
    total = added_up(data.mapInPandas(partial, fields)).first()
    if total is None:
        return {"n": 0}
    d = len(total["sx"])
    out: dict[str, np.ndarray | int] = {"n": total["n"], "sx": np.array(total["sx"]),
                                        "xtx": np.array(total["xtx"]).reshape(d, d)}
    if y:
        out |= {"sy": np.array(total["sy"]), "xty": np.array(total["xty"]).reshape(d, len(total["sy"]))}
    return out


def least_squares_map(df: DataFrame, x: str, y: str) -> np.ndarray:
    """R minimising the mean of |x R - y|^2 over rows (normal equations, least-norm if singular)."""
    m = moment_sums(df, x, y)
    return np.linalg.lstsq(m["xtx"], m["xty"], rcond=None)[0]


def principal_components(df: DataFrame, x: str, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Column means, top-k unit eigenvectors of the covariance (divisor n - 1) as columns, and
    their eigenvalues. Each component's largest-magnitude entry is made positive."""
    m = moment_sums(df, x)
    n = m["n"]
    mean = m["sx"] / n
    cov = (m["xtx"] - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order]
    for j in range(comps.shape[1]):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] = -comps[:, j]
    return mean, comps, vals[order]


def project(vector: Column | str, matrix: np.ndarray, offset: np.ndarray | None = None) -> list[Column]:
    """Dot products of (vector - offset) with each column of ``matrix``, as JVM expressions."""
    v = F.col(vector) if isinstance(vector, str) else vector
    off = np.zeros(matrix.shape[0]) if offset is None else offset
    outs = []
    for j in range(matrix.shape[1]):
        terms = [(v[i] - F.lit(float(off[i]))) * F.lit(float(matrix[i, j])) for i in range(matrix.shape[0])]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        outs.append(total)
    return outs


def moment_sums_by(df: DataFrame, x: str, y: str, key: str) -> dict:
    """Per value of ``key`` (e.g. a fold): n, X'X, X'Y and Y'Y as NumPy arrays.

    Each partition returns one block per key it holds; the executors add them up,
    so the driver holds one small block per key, never rows.
    """
    data = df.select(F.col(key).alias("k"), F.col(x).cast("array<double>").alias("x"),
                     F.col(y).cast("array<double>").alias("y"))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for b in batches:
            for k, g in b.groupby("k"):
                X, Y = np.stack(g["x"].to_numpy()), np.stack(g["y"].to_numpy())
                a = acc.setdefault(k, [0, 0.0, 0.0, 0.0])
                a[0] += X.shape[0]
                a[1] = a[1] + X.T @ X
                a[2] = a[2] + X.T @ Y
                a[3] = a[3] + Y.T @ Y
        for k, (n, xtx, xty, yty) in acc.items():
            yield pd.DataFrame({"k": [k], "n": [n], "xtx": [np.ravel(xtx).tolist()], "xty": [np.ravel(xty).tolist()],
                                "yty": [np.ravel(yty).tolist()]})

    schema = f"k {df.schema[key].dataType.simpleString()}, n long, xtx array<double>, xty array<double>, yty array<double>"
    out: dict = {}
    for r in added_up(data.mapInPandas(partial, schema), ["k"]).collect():
        d = int(round(len(r["xtx"]) ** 0.5))
        e = len(r["xty"]) // d
        out[r["k"]] = {"n": r["n"], "xtx": np.array(r["xtx"]).reshape(d, d), "xty": np.array(r["xty"]).reshape(d, e),
                       "yty": np.array(r["yty"]).reshape(e, e)}
    return out


def lasso(gram: np.ndarray, target: np.ndarray, penalty: float, start: np.ndarray | None = None, tolerance: float = 1e-10,
          sweeps: int = 100_000) -> np.ndarray:
    """Coefficients b that minimise b'Gb / 2 - c'b + penalty sum |b|, by coordinate descent on G and c.

    With centred moments G = X'X / n and c = X'y / n this is the lasso of y on X. Columns without spread stay 0.
    """
    b = np.zeros(len(target)) if start is None else start.copy()
    spread = np.diag(gram)
    usable = np.flatnonzero(spread > 1e-12 * max(spread.max(initial=0.0), 1e-300))
    slope = target - gram @ b
    for _ in range(sweeps):
        worst = 0.0
        for j in usable:
            pull = slope[j] + spread[j] * b[j]
            new = np.sign(pull) * max(abs(pull) - penalty, 0.0) / spread[j]
            if new != b[j]:
                worst = max(worst, abs(new - b[j]) * spread[j])
                slope -= gram[:, j] * (new - b[j])
                b[j] = new
        if worst <= tolerance * max(penalty, 1e-300):
            break
    return b


def leading_components(df: DataFrame, blob: str, k: int = 2, block: int = 8, tolerance: float = 1e-11, passes: int = 60
                       ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Mean, top-``k`` unit eigenvectors (columns), eigenvalues and total variance of long byte vectors / 255.

    For vectors of d values no d x d matrix is formed. Each pass over the rows multiplies the covariance (divisor
    n - 1) with a block of directions; what is new in the products is the next block, and the eigenvectors are sought in
    all directions so far (block Krylov iteration) until they no longer leave a remainder. The driver holds d x block numbers
    a pass. The largest entry of each component is positive. Fewer than two rows have no components.
    """
    data = df.select(F.col(blob).alias("v")).where(F.col(blob).isNotNull())

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        return (np.stack([np.frombuffer(v, np.uint8) for v in b["v"]]) / 255.0 for b in batches if len(b))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for X in rows(batches):
            yield pd.DataFrame({"n": [len(X)], "s": [X.sum(axis=0)], "ss": [float((X * X).sum())]})

    total = added_up(data.mapInPandas(sums, "n long, s array<double>, ss double")).toArrow()
    if not total.num_rows or total["n"][0].as_py() < 2:
        return np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
    n = total["n"][0].as_py()
    mean = total["s"].combine_chunks().flatten().to_numpy() / n
    variance = (total["ss"][0].as_py() - n * mean @ mean) / (n - 1)
    sc = df.sparkSession.sparkContext

    def times_covariance(directions: np.ndarray) -> np.ndarray:
        shared = sc.broadcast((mean, directions))

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            centre, V = shared.value
            out = np.zeros_like(V)
            for X in rows(batches):
                X -= centre
                out += X.T @ (X @ V)
            yield pd.DataFrame({"p": [out.ravel()]})

        found = added_up(data.mapInPandas(multiply, "p array<double>")).toArrow()
        shared.unpersist()
        return found["p"].combine_chunks().flatten().to_numpy().reshape(directions.shape) / (n - 1)

    fresh = np.linalg.qr(np.random.default_rng(42).normal(size=(len(mean), min(block, len(mean)))))[0]
    basis, products = np.zeros((len(mean), 0)), np.zeros((len(mean), 0))
    for _ in range(passes):
        basis, products = np.hstack([basis, fresh]), np.hstack([products, times_covariance(fresh)])
        inner = basis.T @ products
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1][:k], mix[:, ::-1][:, :k]
        vectors = basis @ mix
        left_over = np.linalg.norm(products @ mix - vectors * values, axis=0)
        fresh = products[:, -fresh.shape[1]:]
        for _ in range(2):
            fresh = fresh - basis @ (basis.T @ fresh)
        directions, sizes, _ = np.linalg.svd(fresh, full_matrices=False)
        fresh = directions[:, sizes > 1e-12 * max(variance, 1e-300)]
        if left_over.max() <= tolerance * variance or not fresh.shape[1]:
            break
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    return mean, vectors * np.where(largest < 0, -1.0, 1.0), values, variance
