"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance matrix, which is never
formed: all that is asked of the data is its product with a few vectors, one
distributed pass over the centred rows each. The Jacobi-Davidson method finds
the leading eigenpairs from such products. In every round the best
eigenvectors within the search space (Rayleigh-Ritz) are taken, those whose
residual is at double precision are locked, and for the others a correction
is sought at right angles to all of them. The correction equations are solved
roughly by a few MINRES steps, all components in one pass per step, and the
corrections widen the search space.

Vectors are read as integers, so counts, sums and deviations are exact. Each
different vector counts once in all statistics, so copies don't bend the axes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .vectors import as_integers, is_finite, longest, matrix, pieces

COMPONENTS = 4
SCALE = 256
INNER_STEPS = 3
SEARCH_SPACE = 48  # directions kept at most, beyond four for each component
MOST_ROUNDS = 500
PRECISION = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def _packed(distinct: DataFrame, dims: int) -> DataFrame:
    """Vectors as blocks of raw integers, which later passes read without decoding lists."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, dims):
            rows = matrix(batch.column(0), dims, np.int64)
            small = rows.astype(np.int16)
            held = small if (small == rows).all() else rows
            yield pa.RecordBatch.from_pydict({"bytes": [held.tobytes()],
                                              "width": pa.array([held.itemsize], pa.int32())})

    return distinct.mapInArrow(pack, "bytes binary, width int")


def _total(blocks: DataFrame, dims: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of ``of(rows)``, an array with one row per dimension.

    Each task adds up its blocks and Spark adds up the tasks, so the driver
    gets one row per dimension, however many tasks there are.
    """
    width = of(np.zeros((1, dims), np.int64)).shape[1]
    names = [f"c{i}" for i in range(width)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for held, size in zip(batch["bytes"], batch["width"]):
                own = of(np.frombuffer(held, f"<i{size}").reshape(-1, dims))
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame(total, columns=names).assign(dim=range(dims))

    parts = blocks.mapInPandas(run, ", ".join(f"{n} {kind}" for n in names) + ", dim int")
    rows = parts.groupBy("dim").agg(*[F.sum(n).alias(n) for n in names]).collect()
    return np.array([[r[n] for n in names] for r in sorted(rows, key=lambda r: r["dim"])])


def minres(apply: Product, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Columns ``x`` for which ``apply(x)`` comes near ``wanted``, by ``steps`` MINRES steps.

    ``apply`` is symmetric for each column. All columns advance together, so a
    step costs one call. A column that is solved already stays as it is.
    """
    def unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.linalg.norm(x, axis=0)
        return size, np.divide(x, size, out=np.zeros_like(x), where=size > 0)

    size, v = unit(wanted)
    left, beta = size.copy(), np.zeros_like(size)
    found, before, way, way_before = (np.zeros_like(wanted) for _ in range(4))
    cos, cos_before = np.ones_like(size), np.ones_like(size)
    sin, sin_before = np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = apply(v)
        alpha = (v * image).sum(axis=0)
        size, after = unit(image - alpha * v - beta * before)
        turned = cos * alpha - cos_before * sin * beta
        length = np.hypot(turned, size)
        scale = np.divide(1.0, length, out=np.zeros_like(length), where=length > 0)
        step = (v - (sin * alpha + cos_before * cos * beta) * way - sin_before * beta * way_before) * scale
        way_before, way = way, step
        cos_before, cos, sin_before, sin = cos, turned * scale, sin, size * scale
        found = found + cos * left * way
        left = -sin * left
        before, v, beta = v, after, size
    return found


def leading_eigenpairs(product: Product, dims: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, of a symmetric matrix, their unit eigenvectors and images.

    The matrix is known only by ``product``. Rounds go on until every residual
    is at double precision relative to the largest eigenvalue.
    """
    count = min(count, dims)
    start = np.random.default_rng(dims).standard_normal((dims, count))
    space = np.linalg.qr(start)[0]
    images = product(space)
    for _ in range(MOST_ROUNDS):
        values, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, values = space @ turn[:, :count], values[:count]
        ritz_images = images @ turn[:, :count]
        residuals = ritz_images - ritz * values
        wrong = np.linalg.norm(residuals, axis=0)
        unlocked = np.flatnonzero(wrong > max(dims, 64) * PRECISION * abs(values[0]))
        room = dims - space.shape[1]
        if not len(unlocked) or not room:
            return values, ritz, ritz_images
        unlocked = unlocked[:room]

        def corrected(x: np.ndarray) -> np.ndarray:
            x = x - ritz @ (ritz.T @ x)
            image = product(x) - x * values[unlocked]
            return image - ritz @ (ritz.T @ image)

        added = minres(corrected, -residuals[:, unlocked], INNER_STEPS)
        if space.shape[1] + len(unlocked) > SEARCH_SPACE + 4 * count:
            space, images = space @ turn[:, :4 * count], images @ turn[:, :4 * count]
        added /= np.maximum(np.linalg.norm(added, axis=0), np.finfo(float).tiny)
        for _ in range(2):
            added = np.linalg.qr(np.hstack([space, added]))[0][:, space.shape[1]:]
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])
    raise RuntimeError(f"no eigenvectors at double precision after {MOST_ROUNDS} rounds")


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Each vector's place along the leading principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Rows whose vector is null or holds a null, NaN or infinite entry are
    dropped. Entries times ``scale`` are rounded down. A vector shorter than
    the longest one ends in zeros. Repeated rows are all returned, but each
    different vector counts once in the statistics.

    Returns one row per vector and component: ``vec_id, component`` (from 1),
    ``n`` (different vectors), ``deviation`` (squared distance from the mean
    times n squared, exact; null where a long can't hold it), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of the
    whitened values and the identity). There are fewer components where the
    vectors have no further variance, and no rows without any: for an empty
    table and for copies of one vector.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(is_finite("embedding")).select("vec_id", as_integers("embedding", scale).alias("x"))
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    dims = longest(rows, "x")
    if dims == 0:
        return spark.createDataFrame([], schema)
    padded = rows.select(F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x"))).alias("x"))
    blocks = stored(_packed(padded.distinct(), dims), "vectors")
    counted = _total(blocks, dims, lambda x: np.stack([x.sum(axis=0, dtype=np.int64),
                                                       np.full(dims, len(x))], axis=1), "long")
    sums, n = counted[:, 0], int(counted[0, 1])
    mean = sums / n
    variance = _total(blocks, dims, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None], "double").sum() / n
    if variance == 0:
        return spark.createDataFrame([], schema)

    def product(w: np.ndarray) -> np.ndarray:
        def centred(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ w)

        return _total(blocks, dims, centred, "double") / n

    values, axes, _ = leading_eigenpairs(product, dims, components)
    held = values > variance * dims * PRECISION
    values, axes = values[held], axes[:, held] / np.sqrt(values[held])
    error = float(np.abs(axes.T @ product(axes) - np.eye(len(values))).max())
    count = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, dims):
            x = matrix(batch.column("x"), dims, np.int64)
            away = n * x - sums
            fits = ((n * x.astype(float) - sums) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-12)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                pa.array(np.full(len(x) * count, n), pa.int64()),
                pa.array(np.repeat((away ** 2).sum(axis=1), count), pa.int64(), mask=~np.repeat(fits, count)),
                pa.array(((x - mean) @ axes).ravel()), pa.array(np.tile(values / variance, len(x))),
                pa.array(np.full(len(x) * count, error))], names=[part.split()[0] for part in schema.split(", ")])

    return rows.mapInArrow(project, schema)
