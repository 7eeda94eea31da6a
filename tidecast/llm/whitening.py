"""Whitened embeddings: the leading principal components found by a block Jacobi-Davidson method.

The covariance matrix is never built. Spark multiplies it with a few directions at a time, and
the driver only holds as many directions as components are wanted, a few times over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.tables import saved
from tidecast.session import make_importable

EPS = np.finfo(float).eps
# Numbers in one stored block of vectors (8 MB).
BLOCK_NUMBERS = 1 << 20
# Tables of sums that reach the driver for one product, however many tasks there are.
MERGED_SUMS = 8
# Steps of the inner solver between two looks at the whole subspace.
INNER_STEPS = 6
MOST_ROUNDS = 500


@dataclass(frozen=True)
class Components:
    """Principal components by falling variance. ``sums / rows`` is the mean; ``directions`` has one unit column each."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance if len(self.variances) else self.variances


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, dims)


def _blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """The vectors as a written table of dense blocks, which every product reads again."""
    rows = max(BLOCK_NUMBERS // dims, 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(0), dims)
            for at in range(0, len(matrix), rows):
                yield pa.RecordBatch.from_pydict({"block": [matrix[at:at + rows].tobytes()]})

    return saved(vectors.mapInArrow(packed, "block binary"), "vectors")


def _summed(blocks: DataFrame, dims: int, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum ``part(block)``, a table of ``width`` columns, over all blocks: within tasks, then in a few merging tasks."""
    def total(batches: Iterator[pa.RecordBatch], read: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        summed = None
        for batch in batches:
            for cell in batch.column(0):
                value = read(np.frombuffer(cell.as_buffer()))
                summed = value if summed is None else summed + value
        if summed is not None:
            yield pa.RecordBatch.from_pydict({"sums": [summed.tobytes()]})

    in_tasks = blocks.mapInArrow(lambda batches: total(batches, lambda b: part(b.reshape(-1, dims))), "sums binary")
    merged = in_tasks.repartition(MERGED_SUMS).mapInArrow(lambda batches: total(batches, lambda b: b), "sums binary")
    return sum((np.frombuffer(r.sums) for r in merged.collect()), np.zeros(1)).reshape(-1, width)


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal base of what ``new`` adds to ``basis``; directions that add nothing are left out."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """A few MINRES steps (Paige and Saunders, 1975) for several right-hand sides at once, one column each."""
    safe = lambda x: np.where(x > 0, x, 1.0)
    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), right / safe(beta)
    w_old, w, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    eta, c_old, c, s_old, s = beta, 1.0, 1.0, 0.0, 0.0
    last = np.zeros_like(beta)
    for _ in range(steps):
        z = apply(v)
        alpha = (v * z).sum(axis=0)
        z = z - alpha * v - last * v_old
        following = np.linalg.norm(z, axis=0)
        delta = c * alpha - c_old * s * last
        rho = np.hypot(delta, following)
        upper, far = s * alpha + c_old * c * last, s_old * last
        c_old, s_old = c, s
        c, s = np.where(rho > 0, delta / safe(rho), 1.0), following / safe(rho)
        w_old, w = w, (v - far * w_old - upper * w) / safe(rho)
        x = x + np.where(rho > 0, c * eta, 0.0) * w
        eta = -s * eta
        v_old, v, last = v, z / safe(following), following
    return x


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors of a symmetric matrix known by its products.

    Block Jacobi-Davidson (Sleijpen and Van der Vorst, 1996): the best approximations in a
    growing subspace are corrected by a few MINRES steps on the equation projected away from
    them. An eigenvector is locked, and left out of all further work, once its residual is
    down to rounding. Every use of ``product`` covers all unfinished eigenvectors.
    """
    wanted = min(wanted, dims)
    block = min(wanted + 8, dims)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(1).standard_normal((dims, block)), locked)
    image = product(basis)
    for _ in range(MOST_ROUNDS):
        theta, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image - basis * theta
        residual -= locked @ (locked.T @ residual)
        scale = max(values[0] if len(values) else theta[0], 0.0)
        complete = locked.shape[1] + basis.shape[1] == dims
        done = (np.linalg.norm(residual, axis=0) <= dims * EPS * scale) | complete
        ready = min(int(np.argmin(np.append(done, False))), wanted - len(values))
        locked, values = np.hstack([locked, basis[:, :ready]]), np.append(values, theta[:ready])
        if len(values) == wanted:
            return values, locked
        basis, image, theta, residual = basis[:, ready:], image[:, ready:], theta[ready:], residual[:, ready:]
        open_ = min(wanted - len(values) + 8, basis.shape[1])
        if basis.shape[1] >= 4 * block:
            basis, image = basis[:, :2 * block], image[:, :2 * block]
        near = np.hstack([locked, basis[:, :open_]])
        away = lambda t: t - near @ (near.T @ t)
        correction = _minres(lambda t: away(product(t) - t * theta[:open_]), -away(residual[:, :open_]), INNER_STEPS)
        new = _orthonormal(np.hstack([correction, residual[:, :open_]]), np.hstack([locked, basis]))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise RuntimeError("the eigenvectors did not settle")


def principal_components(vectors: DataFrame, most: int = 32, column: str = "embedding") -> Components:
    """The leading principal components of all usable vectors in ``column``, at most ``most``.

    The mean is taken off before anything is multiplied, so a large common offset costs no
    precision. Unusable vectors (null, empty, or with a null or non-finite entry) are left
    out, and so are those not of the most common length. Directions without variance are
    no components: equal vectors, or no vectors, give none. Repeated vectors count each time.
    """
    make_importable(vectors.sparkSession)
    kept = vectors.where(usable(F.col(column))).select(F.col(column).cast("array<double>").alias("vector"))
    length = kept.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if length is None:
        return Components(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    dims, rows = length.dims, length["count"]
    blocks = _blocks(kept.where(F.size("vector") == dims), dims)
    sums = _summed(blocks, dims, dims, lambda b: b.sum(axis=0))[0]
    mean = sums / rows
    total = float(_summed(blocks, dims, 1, lambda b: np.array([np.square(b - mean).sum()]))[0, 0]) / rows

    def product(directions: np.ndarray) -> np.ndarray:
        def part(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            return centred.T @ (centred @ directions)

        return _summed(blocks, dims, directions.shape[1], part) / rows

    if total <= 0:
        return Components(rows, sums, np.zeros((dims, 0)), np.zeros(0), total, 0.0)
    values, directions = leading_eigenpairs(product, dims, most)
    varied = values > dims * EPS * values[0]
    values, directions = values[varied], directions[:, varied]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(values))])
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return Components(rows, sums, directions, values, total, error)


def whitened(vector: Column, components: Components) -> Column:
    """A vector's components, each scaled to variance one; null for a vector that the components do not fit."""
    dims = len(components.sums)
    mean, scaled = components.sums / max(components.rows, 1), components.directions / np.sqrt(components.variances)

    @F.pandas_udf("array<double>")
    def projected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            fits = batch.notna()
            values = iter((np.stack(batch[fits]) - mean) @ scaled if fits.any() else ())
            yield pd.Series([next(values) if fit else None for fit in fits], dtype=object)

    return projected(F.when(usable(vector) & (F.size(vector) == dims), vector.cast("array<double>")))
