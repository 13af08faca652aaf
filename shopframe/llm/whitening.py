"""Whitened embeddings: projections on the leading components that are uncorrelated and have variance one.

Vectors are first put on a grid of 1/64, as whole numbers, so that equal vectors are told apart from near ones and sums are
exact. The covariance of all different vectors is added up by the tasks around their exact mean; it has as many rows as
a vector has entries, whatever the number of vectors, and its leading components are worked out from it in one place:
Householder reflections make it tridiagonal, bisection on Sturm counts finds the largest eigenvalues, and inverse iteration their
vectors. The small projection is then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.batches import map_batches
from shopframe.session import new_run_dir

GRID = 64
ORIGIN = 1_000_000
COMPONENTS = 16
#: Eigenvalues closer than this share of the largest entry sum are a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3


def grid_vectors(vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of the vectors that are finite throughout (of ``size`` entries, if given), and their entries on the grid."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    values = vectors.values.to_numpy(zero_copy_only=False)
    offsets = vectors.offsets.to_numpy()
    broken = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    lengths = np.diff(offsets)
    whole = vectors.is_valid().to_numpy(zero_copy_only=False) & (broken[offsets[1:]] == broken[offsets[:-1]])
    whole &= lengths > 0 if size is None else lengths == size
    entries = np.floor(np.where(np.isfinite(values), values, 0) * GRID).astype(np.int64) + ORIGIN
    rows = np.flatnonzero(whole)
    return rows, [entries[offsets[i]:offsets[i + 1]] for i in rows]


def different_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Each different grid vector once, as 64-bit integers in a binary column ``vector``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {entries.tobytes() for entries in grid_vectors(batch.column(0))[1]}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.binary())], ["vector"])

    return map_batches(rows.select(vector), convert, "vector binary").distinct()


def summed(vectors: DataFrame, size: int, block_sum: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of ``vectors`` of a matrix that ``block_sum`` makes of each.

    Every task adds up its own blocks; the lines of their matrices are then added up by other tasks, each line in one of them.
    """
    def lines(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                          ["line", "entries"])

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                block = block_sum(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, size))
                total = block if total is None else total + block
        if total is not None:
            yield lines(dict(enumerate(total)))

    def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[line] = total.get(line, 0) + np.frombuffer(entries, kind)
        yield lines(total)

    kind, schema = block_sum(np.zeros((0, size), np.int64)).dtype, "line int, entries binary"
    found = map_batches(map_batches(vectors.select("vector"), add_blocks, schema).repartition("line"), add_lines, schema)
    return np.stack([np.frombuffer(x, kind) for x in found.toArrow().sort_by("line")["entries"].to_pylist()])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a symmetric matrix after Householder reflections, and the reflections' unit vectors."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v) or 1.0
        rest = a[k + 1:, k + 1:]
        p = 2 * rest @ v
        w = p - (v @ p) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        side = a[k + 1:, k] - 2 * v * (v @ a[k + 1:, k])
        a[k + 1:, k] = a[k, k + 1:] = side
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def eigenvalues_below(diagonal: np.ndarray, side: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each limit: the sign changes of its Sturm sequence."""
    least = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - limits
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], side):
        pivot = d - limits - e * e / np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, by bisection until the bounds are neighbouring numbers."""
    around = np.abs(np.concatenate([side, [0]])) + np.abs(np.concatenate([[0], side]))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    rank = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        under = eigenvalues_below(diagonal, side, middle) <= rank
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""
    diagonal, side, mirrors = tridiagonal(matrix)
    found = leading_eigenvalues(diagonal, side, count)
    flat = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    scale = np.abs(flat).sum(axis=1).max()
    starts = np.random.default_rng(0).standard_normal((count, len(matrix)))
    vectors: list[np.ndarray] = []
    for k, value in enumerate(found):
        near = [v for v, other in zip(vectors, found) if other - value <= CLUSTER * scale]
        shifted = flat - (value + (k + 1) * np.finfo(float).eps * scale) * np.eye(len(matrix))
        y = starts[k]
        for _ in range(4):
            y = np.linalg.solve(shifted, y / np.linalg.norm(y))
            for v in (*near, *near):
                y = y - (v @ y) * v
        vectors.append(y / np.linalg.norm(y))
    components = np.stack(vectors, axis=1)
    for k, v in reversed(list(enumerate(mirrors))):
        components[k + 1:] -= 2 * np.outer(v, v @ components[k + 1:])
    return found, components


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` different grid vectors; ``sums`` has their sum for each entry."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray       # one column for each eigenvalue
    explained: np.ndarray        # each eigenvalue's share of the whole variance
    identity_error: float        # largest difference of the whitened vectors' measured covariance from the identity

    def from_mean(self, entries: np.ndarray) -> np.ndarray:
        """Distance of grid vectors from the mean, without rounding the large part both have in common."""
        whole, rest = np.divmod(self.sums, self.n)
        return (entries - whole) - rest / self.n

    def whiten(self, entries: np.ndarray) -> np.ndarray:
        return self.from_mean(entries) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, entries: np.ndarray) -> np.ndarray:
        """Squared distance of grid vectors from the mean, times ``n`` squared, as exact 64-bit integers."""
        if len(entries) and (self.from_mean(entries) ** 2).sum(axis=1).max() * float(self.n) ** 2 >= 2.0**62:
            raise OverflowError("squared distances from the mean, times n squared, do not fit in 64 bits")
        whole, rest = np.divmod(self.sums, self.n)
        return ((self.n * (entries - whole) - rest) ** 2).sum(axis=1)


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn a whitening from the different vectors of ``rows``; None where there are none.

    Vectors that are null or empty or hold nulls or non-finite entries are left out, as are those of another length than most. There are
    fewer components than asked for where the vectors do not vary in as many directions.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "whitening")
    different_vectors(rows, vector).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    lengths = vectors.groupBy(F.octet_length("vector").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    if lengths is None:
        return None
    size, n = lengths["bytes"] // 8, lengths["count"]
    vectors = vectors.where(F.octet_length("vector") == lengths["bytes"])
    sums = summed(vectors, size, lambda x: x.sum(axis=0, keepdims=True))[0]
    start = Whitening(n, sums, np.zeros(0), np.zeros((size, 0)), np.zeros(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = start.from_mean(x)
        return centred.T @ centred

    covariance = summed(vectors, size, products) / n
    covariance = (covariance + covariance.T) / 2
    if not np.trace(covariance):
        return start
    values, directions = leading_components(covariance, min(components, size))
    varied = values > 1e-12 * np.trace(covariance)
    values, directions = values[varied], directions[:, varied]
    model = Whitening(n, sums, values, directions, values / np.trace(covariance), 0.0)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return white.T @ white

    error = np.abs(summed(vectors, size, whitened_products) / n - np.eye(len(values))).max()
    return Whitening(n, sums, values, directions, model.explained, float(error))


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) of the rows with a usable vector, with ``_deviation`` and the array ``_whitened``."""
    keep = keep or rows.columns

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = grid_vectors(batch.column(len(keep)), len(model.sums))
            entries = np.array(found, np.int64).reshape(-1, len(model.sums))
            white = model.whiten(entries)
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            kept = pa.array(places)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(kept) for i in range(len(keep))), pa.array(model.deviations(entries)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))], [*keep, "_deviation", "_whitened"])

    schema = rows.select(*keep, F.lit(0).cast("long").alias("_deviation"), F.array(F.lit(0.0)).alias("_whitened")).schema
    return map_batches(rows.select(*keep, F.col(vector).alias("_vector")), project, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """One row for each vector of the ``embeddings`` table and leading component, with the model's figures."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    model = fit_whitening(rows)
    if model is None:
        model = Whitening(1, np.zeros(1, np.int64), np.zeros(0), np.zeros((1, 0)), np.zeros(0), 0.0)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(rows, model, keep=["vec_id"])
            .select("vec_id", "_deviation", F.posexplode(F.arrays_zip(F.col("_whitened").alias("whitened"), explained.alias("explained"))))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("_deviation").alias("deviation"),
                    "col.whitened", "col.explained", F.lit(model.identity_error).alias("identity_error")))
