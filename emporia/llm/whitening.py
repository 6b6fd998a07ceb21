"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors, centred, are the rows of a matrix X that stays in Spark. Each step
makes one pass over them: a direction v gives Xv, and that gives the next direction
through X'. Directions are as short as a vector and are kept on the driver, together with
the small bidiagonal matrix whose singular values and vectors give the components.
The long vectors Xv are never stored: each is X times a known short vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import stored

GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
# Up to this many directions all are followed; with longer vectors, until the components stand still.
LEAST_STEPS = 64
CONVERGED = 1e-14
NOTHING_LEFT = 1e-10
# Partial sums that reach the driver in a pass; each is as long as two vectors or so.
PARTIAL_SUMS = 4_096


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, cell): each usable vector as whole numbers, ``floor(64 * entry) + 1000000``.

    On the grid, equal vectors can be told and sums are exact. Left out are null vectors,
    those with a null or non-finite entry or one too large for the grid, and those of
    another length than most. ``cell`` holds little-endian 64-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            entry = pc.cast(lists.values, pa.float64()).to_numpy(zero_copy_only=False)
            with np.errstate(invalid="ignore", over="ignore"):
                scaled = np.floor(GRID * entry)
                bad = ~(np.abs(scaled) < 1 << 53)
            upto, at = np.append(0, np.cumsum(bad)), lists.offsets.to_numpy()
            whole = np.where(bad, 0, scaled).astype("<i8") + ORIGIN
            usable = lists.is_valid().to_numpy(zero_copy_only=False) & (upto[at[1:]] == upto[at[:-1]])
            rows = np.flatnonzero(usable & (at[1:] > at[:-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)),
                 pa.array([whole[at[r]:at[r + 1]].tobytes() for r in rows], pa.binary())], ["vec_id", "cell"])

    cells = stored(vectors.select("vec_id", column).mapInArrow(run, "vec_id long, cell binary"), "vector-cells")
    lengths = cells.groupBy(F.octet_length("cell").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return cells.where(F.octet_length("cell") == (usual or 0))


def _matrix(cells: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    _, offsets, data = cells.buffers()
    at = np.frombuffer(offsets, np.int32)[cells.offset:cells.offset + len(cells) + 1]
    return np.frombuffer(data, "<i8", (at[-1] - at[0]) // 8, int(at[0])).reshape(len(cells), -1)


@dataclass
class Whitening:
    """Count and sums of the distinct vectors, their main axes (columns), and the variance along each."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, cells: np.ndarray) -> np.ndarray:
        return (self.n * cells - self.sums) / self.n

    def project(self, cells: np.ndarray) -> np.ndarray:
        return self.centred(cells) @ self.axes / np.sqrt(self.variance)


def _summed(distinct: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors; each task adds up its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch.column(0)))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], ["sums", "kind"])

    parts = distinct.mapInArrow(run, "sums binary, kind string").collect()
    return np.sum([np.frombuffer(r["sums"], r["kind"]) for r in parts], axis=0)


def _bidiagonalise(distinct: DataFrame, start: Whitening, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and singular values of the centred vectors, largest first."""
    size, draw = len(start.sums), np.random.default_rng(13)
    scale = np.sqrt(start.total_variance * start.n)
    v = np.zeros((size, 0))         # directions, orthonormal
    short = np.zeros((size, 0))     # u = X @ short, orthonormal too
    back = np.zeros((size, 0))      # X' @ u
    diagonal, above = [], []

    def fresh() -> np.ndarray:
        new = draw.standard_normal(size)
        for _ in range(2):
            new -= v @ (v.T @ new)
        return new / np.linalg.norm(new)

    new, restarted = fresh(), True
    while True:
        v = np.column_stack([v, new])
        p = new - short @ (back.T @ new)

        def products(cells: np.ndarray, p: np.ndarray = p, short: np.ndarray = short) -> np.ndarray:
            x = start.centred(cells)
            u = x @ p
            return np.concatenate([[u @ u], (x @ short).T @ u, x.T @ u])

        sums = _summed(distinct, products)
        norm, overlap, along = sums[0], sums[1:1 + short.shape[1]], sums[1 + short.shape[1]:]
        alpha = np.sqrt(max(0.0, norm - overlap @ overlap))
        if alpha > NOTHING_LEFT * scale:
            p, along = (p - short @ overlap) / alpha, (along - back @ overlap) / alpha
        elif restarted:
            v = v[:, :-1]
            break
        else:
            alpha, p, along = 0.0, np.zeros(size), np.zeros(size)
        short, back = np.column_stack([short, p]), np.column_stack([back, along])
        diagonal.append(alpha)
        if v.shape[1] == size:
            break
        for _ in range(2):
            along = along - v @ (v.T @ along)
        beta = np.linalg.norm(along)
        restarted = beta <= NOTHING_LEFT * scale
        if not restarted and v.shape[1] >= LEAST_STEPS:
            left, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
            if (beta * np.abs(left[-1, :components])).max() <= CONVERGED * values[0]:
                break
        above.append(0.0 if restarted else beta)
        new = fresh() if restarted else along / beta
    if not diagonal:
        return np.zeros((size, 0)), np.zeros(0)
    count = len(diagonal)
    _, values, right = np.linalg.svd(np.diag(diagonal) + np.diag(above[:count - 1], 1))
    return v @ right.T, values


def fit_whitening(cells: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the main axes of the distinct vectors in ``cells`` (see :func:`on_grid`).

    Each distinct vector counts once, however often it is repeated. There are fewer
    components if the vectors span fewer directions, and none if all are equal.
    """
    distinct = stored(cells.select("cell").distinct(), "distinct-vectors").coalesce(PARTIAL_SUMS)
    distinct.persist(StorageLevel.MEMORY_AND_DISK)
    sums = _summed(distinct, lambda x: np.append(len(x), x.sum(0)))
    if not sums.ndim:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    found = Whitening(int(sums[0]), sums[1:], np.zeros((len(sums) - 1, 0)), np.zeros(0), 0.0)
    found.total_variance = float(_summed(distinct, lambda x: np.array([(found.centred(x) ** 2).sum()]))[0]) / found.n
    if found.total_variance:
        axes, values = _bidiagonalise(distinct, found, components)
        kept = np.flatnonzero(values > NOTHING_LEFT * values[0])[:components]
        found.axes, found.variance = axes[:, kept], values[kept] ** 2 / found.n

        def moments(x: np.ndarray) -> np.ndarray:
            white = found.project(x)
            return np.append(white.sum(0), white.T @ white)

        sums = _summed(distinct, moments) / found.n
        mean, square = sums[:len(kept)], sums[len(kept):].reshape(len(kept), -1)
        found.identity_error = float(np.abs(square - np.outer(mean, mean) - np.eye(len(kept))).max())
    distinct.unpersist()
    return found


def whiten(cells: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector of ``cells`` and component, repeated vectors included.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (squared distance from the mean times n squared, exact; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the whitened distinct vectors are from unit covariance).
    Without components, as for an empty table or equal vectors, there are no rows.
    """
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    shared, count = cells.sparkSession.sparkContext.broadcast(model), len(model.variance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if not (batch.num_rows and count):
                continue
            x = _matrix(batch.column(1))
            far, rows = m.n * x - m.sums, len(x) * count
            fits = (far.astype(float) ** 2).sum(1) < 9.2e18
            deviation = pa.array((far ** 2).sum(1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(rows, m.n)), deviation.take(each), pa.array(m.project(x).ravel()),
                 pa.array(np.tile(m.variance / m.total_variance, len(x))),
                 pa.array(np.full(rows, m.identity_error))], names)

    return cells.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, "
                                 "explained double, identity_error double")
