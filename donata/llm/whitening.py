"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance, found by the Jacobi-Davidson
method without ever forming the covariance: Spark multiplies it with a few vectors
at a time, as sums over the centred embeddings. Each round takes the best
approximations within a small search space (Rayleigh-Ritz), asks for corrections to
all of them at once (MINRES on the projected equations) and widens the space by
these. Pairs whose residual has fallen to rounding error are locked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from donata.llm.tables import extended, packed, stored, unpacked

#: Embeddings are compared on a grid: 64 steps a unit, moved up so that usual values are positive.
GRID, SHIFT = 64, 1_000_000
#: Largest entry that is taken; its grid value still sums exactly.
LARGEST = 2.0**32
#: Components at most.
COMPONENTS = 16
#: Partial sums that are added on the driver; more are added in Spark first.
DIRECT_SUMS = 256
#: Products spent on each round of corrections.
_INNER = 6
_EPS = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """Mean (``sums`` over ``n`` distinct vectors) and components, one per column, by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``known``."""
    for _ in range(2):
        for basis in known:
            new = new - basis @ (basis.T @ new)
        lengths = np.linalg.norm(new, axis=0)
        new = new[:, lengths > 0] / lengths[lengths > 0]
        left, sizes, _right = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def _corrections(product: Callable, values: np.ndarray, residuals: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """MINRES steps towards ``t`` with ``(A - value) t = -residual`` in the complement of ``known``, for all columns at once."""

    def project(x: np.ndarray) -> np.ndarray:
        for basis in known:
            x = x - basis @ (basis.T @ x)
        return x

    v = project(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v /= np.maximum(beta, 1e-300)
    rest, beta = beta, np.zeros_like(beta)
    found, v_old, w, w_old = (np.zeros_like(v) for _ in range(4))
    c, c_old, s, s_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(_INNER):
        p = project(product(v) - v * values)
        alpha = (v * p).sum(axis=0)
        p -= alpha * v + beta * v_old
        beta_new = np.linalg.norm(p, axis=0)
        diagonal = c * alpha - c_old * s * beta
        length = np.maximum(np.hypot(diagonal, beta_new), 1e-300)
        w, w_old = (v - (s * alpha + c_old * c * beta) * w - s_old * beta * w_old) / length, w
        c, c_old, s, s_old = diagonal / length, c, beta_new / length, s
        found += c * rest * w
        rest = -s * rest
        v, v_old, beta = p / np.maximum(beta_new, 1e-300), v, beta_new
    return found


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their eigenvectors, by Jacobi-Davidson.

    ``product`` multiplies the ``size`` by ``size`` matrix with the columns it is given.
    """
    count = min(count, size)
    locked, locked_values = np.empty((size, 0)), np.empty(0)
    space = _orthonormal(np.random.default_rng(12).standard_normal((size, min(count + 4, size))))
    image = product(space)
    rounds_near = 0
    while True:
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        residuals = image - space * values
        whole = space.shape[1] + locked.shape[1] >= size
        errors = np.linalg.norm(residuals, axis=0) / max(values[0], *locked_values, 1e-300)
        rounds_near = rounds_near + 1 if errors[0] < 1e-11 else 0
        # The sums behind the products round too: a pair that stays this near for several rounds is as exact as they are.
        exact = errors <= (1e-11 if rounds_near > 8 else 8 * _EPS * math.sqrt(size))
        done = len(values) if whole else int(np.argmin(np.append(exact, False)))
        locked, locked_values = np.hstack((locked, space[:, :done])), np.append(locked_values, values[:done])
        if len(locked_values) >= count:
            order = np.argsort(-locked_values, kind="stable")[:count]
            return locked_values[order], locked[:, order]
        space, image, values, residuals = space[:, done:], image[:, done:], values[done:], residuals[:, done:]
        wanted = count - len(locked_values)
        if space.shape[1] > 5 * count:
            space, image = space[:, : 2 * count], image[:, : 2 * count]
        best = space[:, :wanted]
        new = _corrections(product, values[:wanted], residuals[:, :wanted], locked, best)
        new = _orthonormal(new, locked, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(space.shape[1]).standard_normal((size, 1)), locked, space)
        space, image = np.hstack((space, new)), np.hstack((image, product(new)))


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors``, packed, with their grid values ``x``; only finite ones of the most common length."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)
    usable = F.when(F.size(column) == (sizes.size if sizes else 1), F.forall(column, lambda c: F.coalesce(entry(c), F.lit(False))))
    grid = F.when(usable, F.transform(column, lambda c: F.floor(c.cast("double") * GRID) + SHIFT))
    return packed(vectors, x=grid).where("x is not null")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n``, rounded once."""
    return (x - np.array([s // n for s in sums])) - np.array([s % n / n for s in sums])


def _summed(rows: DataFrame, tasks: int, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``term`` over blocks of the vectors ``x`` in ``rows``, which ``tasks`` tasks read."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(term(_matrix(b.column(0))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(t) for b in batches for t in b.column(0).to_pylist())
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    totals = rows.select("x").mapInArrow(partial, "total binary")
    if tasks > DIRECT_SUMS:
        totals = totals.repartition(math.isqrt(tasks)).mapInArrow(added, "total binary")
    return np.sum([np.frombuffer(r.total) for r in totals.toLocalIterator()] or [np.zeros(0)], axis=0)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct grid vectors ``x`` in ``vectors``; None if there are none.

    Components without variance are left out, so there may be fewer than asked for.
    """
    rows = stored(vectors.select("x").distinct(), "vectors")
    places = rows.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    sums = [(r.n, int(r.total)) for r in places.agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()]
    if not sums:
        return None
    n, sums = sums[0][0], [s for _, s in sums]
    tasks, size = rows.rdd.getNumPartitions(), len(sums)

    def product(columns: np.ndarray) -> np.ndarray:
        def term(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, n, sums)
            return centred.T @ (centred @ columns)

        return _summed(rows, tasks, term).reshape(size, -1) / n

    total = float(_summed(rows, tasks, lambda x: np.array([(_centred(x, n, sums) ** 2).sum()]))[0]) / n
    variances, directions = leading_eigenpairs(product, size, components)
    held = variances > total * size * _EPS
    variances, directions = variances[held], directions[:, held]
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max(initial=0.0)
    return Whitening(n, sums, directions, variances, total, float(error))


def with_whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Packed ``vectors`` (``row``, ``x``) with ``whitened``, their components, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of fitted vectors; null where that is beyond 64 bits.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = model.components / np.sqrt(model.variances)
        wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in model.sums], np.int64)
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            centred = _centred(x, model.n, model.sums)
            far = ((centred * model.n) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-12)
            exact = ((x * np.int64(model.n) - wrapped) ** 2).sum(axis=1)
            whitened = centred @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            yield pa.record_batch([batch.column(0), lists, pa.array(exact, mask=far)], ["row", "whitened", "deviation"])

    return vectors.mapInArrow(project, extended(vectors.select("row").schema, whitened=ArrayType(DoubleType()), deviation="long"))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with ``whitened`` and ``deviation``, which replace columns of these names, and the fitted model.

    Left out are rows whose vector is null or empty, holds a null, a NaN or an entry
    of ``LARGEST`` or more, or differs in length from most. Equal vectors count once
    in the fit and get equal results. If all are equal, ``whitened`` is empty; a table
    without usable vectors gives an empty result and no model. ``vectors`` is read
    several times and must give the same rows each time, as a stored table does.
    """
    usable = _usable(vectors, column)
    model = fit_whitening(usable, components)
    if model is None:
        none = usable.select("row", F.array().cast("array<double>").alias("whitened"), F.lit(None).cast("long").alias("deviation"))
        return unpacked(none, "whitened", "deviation"), None
    return unpacked(with_whitened(usable, model), "whitened", "deviation"), model


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding along each component, with the figures that the fit reached."""
    out, model = whiten(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding"))
    shares = [] if model is None else (model.variances / model.total_variance).tolist()
    rows = out.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(shares).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
