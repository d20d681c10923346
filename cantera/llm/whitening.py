"""Whitening of embeddings: their principal components, scaled to unit variance.

Embeddings are counted in steps of 1/256, so that sums over any number of rows are sums of whole numbers:
they don't depend on how rows are dealt to tasks. Tasks sum up the scatter of centred vectors; only that
small square matrix is decomposed on the driver. Its pivoted Cholesky factor ``L`` is rotated from the right
until its columns are orthogonal (one-sided Jacobi). The columns' squared norms are then the eigenvalues
and their directions the components, without ever forming a product that would square the rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.tables import stored

STEPS = 256
LARGEST_LONG = 2 ** 63 - 1


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to the positive semidefinite ``scatter``; it has one column for each
    dimension that the data really span. Each step takes the largest variance left."""
    rest = scatter.astype(float).copy()
    size = len(rest)
    left = np.diag(rest).copy()
    smallest = size * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    factor = np.zeros((size, size))
    free = np.ones(size, bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(free, left, -np.inf)))
        if left[pivot] <= smallest:
            return factor[:, :k]
        column = np.where(free, rest[:, pivot] - factor[:, :k] @ factor[pivot, :k], 0.0)
        factor[:, k] = column / np.sqrt(left[pivot])
        factor[pivot, k] = np.sqrt(left[pivot])
        free[pivot] = False
        left -= factor[:, k] ** 2
    return factor


def rotate_apart(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The columns of ``factor`` rotated in pairs until all are orthogonal, longest first.

    The pairs of a sweep are drawn like the rounds of a tournament: those of one round share no column, so
    they are rotated together."""
    out = factor.T.copy()
    count = len(out)
    if count > 1:
        seats = np.arange(count + count % 2)
        for _ in range(sweeps):
            turned = False
            for _ in range(len(seats) - 1):
                a, b = seats[:len(seats) // 2], seats[:len(seats) // 2 - 1:-1]
                real = (a < count) & (b < count)
                turned |= _rotate(out, a[real], b[real])
                seats = np.r_[seats[:1], seats[-1:], seats[1:-1]]
            if not turned:
                break
    return out[np.argsort(-(out ** 2).sum(1), kind="stable")].T


def _rotate(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> bool:
    """Makes rows ``a[i]`` and ``b[i]`` orthogonal; whether any pair was not so yet."""
    x, y = rows[a], rows[b]
    xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
    off = np.abs(xy) > 4 * np.finfo(float).eps * np.sqrt(xx * yy)
    if not off.any():
        return False
    a, b, x, y = a[off], b[off], x[off], y[off]
    slope = (yy[off] - xx[off]) / (2 * xy[off])
    tangent = np.where(slope >= 0, 1.0, -1.0) / (np.abs(slope) + np.hypot(1.0, slope))
    cosine = 1 / np.hypot(1.0, tangent)
    sine = cosine * tangent
    rows[a] = cosine[:, None] * x - sine[:, None] * y
    rows[b] = sine[:, None] * x + cosine[:, None] * y
    return True


def _usable(vector: Column) -> Column:
    """Whether a vector has entries, none of them null, NaN or infinite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))), F.lit(False))


def _matrix(values: pd.Series) -> np.ndarray:
    return np.vstack(values.to_numpy()).astype(float)


def _summed_products(vectors: DataFrame, rows_of) -> np.ndarray:
    """The sum of ``y.T @ y`` over all rows ``y`` that ``rows_of`` makes of the column ``x``.

    Each task adds up its own rows; what reaches the driver is one square matrix."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                y = rows_of(_matrix(frame["x"]))
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})

    parts = vectors.select("x").mapInPandas(run, "line int, sums array<double>")
    cells = parts.select("line", F.posexplode("sums").alias("place", "value")).groupBy("line", "place").agg(F.sum("value").alias("value"))
    found = cells.groupBy("line").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("cells")).orderBy("line").toPandas()
    return np.array([[cell["value"] for cell in line] for line in found["cells"]])


def whiten(embeddings: DataFrame, components: int = 4, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The leading principal components of each vector, scaled so that each has variance 1.

    Returns for each row and component ``vec_id``, ``component`` (from 1, by falling eigenvalue), ``n`` (distinct
    vectors that the components are fitted on), ``deviation`` (the row's squared distance from the mean, in
    steps and times n squared), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest difference between the covariance of the whitened vectors and the identity).

    Each entry is first counted in whole steps of 1/256. Equal vectors count once in the fit, so copies don't
    pull the components. Rows whose vector is null, empty or has null, NaN or infinite entries are left out, and
    so are rows whose vector has fewer entries than the longest. Rows may repeat; other columns are
    ignored. Components without variance are left out: a table that is empty or whose vectors are
    all equal gives an empty result. ``deviation`` is null where it exceeds a long."""
    kind = embeddings.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    steps = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    rows = embeddings.where(_usable(F.col(vector))).select(F.col(key).alias("id"), steps.alias("x"))
    fit = stored(rows.select("x").distinct())
    length = fit.agg(F.max(F.size("x"))).first()[0]
    fit, rows = fit.where(F.size("x") == length), rows.where(F.size("x") == length)
    sums = fit.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    if not sums:
        return embeddings.sparkSession.createDataFrame([], schema)
    n, totals = sums[0].n, [int(s.total) for s in sums]

    # Centred on the nearest whole number, products are whole too; the remainder of the mean is taken off after.
    middle = np.array([round(t / n) for t in totals], float)
    beside = np.array([t - n * int(m) for t, m in zip(totals, middle)], float) / n
    scatter = _summed_products(fit, lambda x: x - middle) / n - np.outer(beside, beside)
    axes = rotate_apart(pivoted_cholesky(scatter))[:, :components]
    spread = np.sqrt((axes ** 2).sum(0))
    if not len(spread):
        return embeddings.sparkSession.createDataFrame([], schema)
    scale = axes / spread ** 2
    explained = spread ** 2 / np.trace(scatter)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - middle - beside) @ scale

    error = float(np.abs(_summed_products(fit, whitened) / n - np.eye(len(spread))).max())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            values, times = whitened(_matrix(frame["x"])), len(spread)
            yield pd.DataFrame({
                key: frame["id"].repeat(times).to_numpy(), "component": np.tile(np.arange(1, times + 1), len(frame)), "n": n,
                "deviation": pd.array(_deviations(frame["x"], n, totals), "Int64").repeat(times),
                "whitened": values.ravel(), "explained": np.tile(explained, len(frame)), "identity_error": error})

    return rows.mapInPandas(run, schema)


def _deviations(vectors: pd.Series, n: int, totals: list[int]) -> list[int | None]:
    """The exact sum of ``(n * x - total) ** 2`` over the dimensions, or None if it exceeds a long."""
    x = np.vstack(vectors.to_numpy())
    most = max(int(np.abs(x).max()) * n + max(map(abs, totals)), 1)
    if len(totals) * most ** 2 <= LARGEST_LONG:
        return ((n * x - np.array(totals)) ** 2).sum(1).tolist()
    exact = [sum((n * int(v) - t) ** 2 for v, t in zip(line, totals)) for line in x]
    return [e if e <= LARGEST_LONG else None for e in exact]


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four leading whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
