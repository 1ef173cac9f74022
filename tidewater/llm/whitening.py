"""Whitening of embedding vectors by shifted CholeskyQR.

Vectors are put on a grid of whole numbers first, so that counts, sums and
distances from the mean are exact.  The different grid vectors, each once, are
the rows that the whitening is fitted to.

Fitting never gathers rows.  One pass over the centred rows sums their products
(the Gram matrix), the driver takes its Cholesky factor, and the next pass
solves the rows through that factor, which makes them more nearly orthogonal.
The first factor is shifted, so that it exists however uneven the variances
are.  The product of all factors has the same singular values and right
singular vectors as the rows themselves, and is only as large as a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from tidewater.llm.common import staged, where_computed
from tidewater.session import ensure_session_defaults

#: Steps of the grid per unit.
GRID = 256
COMPONENTS = 4
#: Passes that sum products; the first one's factor is shifted.
PASSES = 3
#: Directions whose deviation is a smaller share of the greatest one count as constant.
LEAST_SHARE = 1e-9
_LIMIT = 2.0**63
_RESULT = StructType([StructField("whitened", ArrayType(DoubleType())), StructField("deviation", DecimalType(38, 0))])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.  ``base`` and ``part`` add up to the mean: whole grid steps, and ``part / count`` of one."""

    count: int
    base: np.ndarray
    part: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.base) - np.array([p / self.count for p in self.part])

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.components / np.sqrt(self.variances)

    def deviations(self, grid: np.ndarray) -> list[Decimal | None]:
        """The sums over all dimensions of (count * x - sum of x)^2; None beyond 38 digits."""
        steps = grid - self.base
        widest = (int(np.abs(steps).max(initial=0)) + 1) * self.count
        if widest**2 * max(1, grid.shape[1]) >= 2**63:
            steps = steps.astype(object)
        found = ((steps * self.count - np.array(self.part, steps.dtype)) ** 2).sum(1).tolist()
        return [Decimal(d) if d < 10**38 else None for d in found]


def _grids(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector, the rows with usable vectors and these on the grid."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        steps = np.floor(values[starts[rows, None] + np.arange(length)] * GRID)
        usable = (np.abs(steps) < _LIMIT).all(1)
        yield rows[usable], steps[usable].astype(np.int64)


def grid_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Every different usable vector once, as ``grid``: the floor of ``GRID`` times each entry."""
    def convert(batches):
        for batch in batches:
            for _, grid in _grids(batch.column(0)):
                offsets = np.arange(len(grid) + 1, dtype=np.int32) * grid.shape[1]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(grid.ravel()))], ["grid"])

    return vectors.select(column).mapInArrow(convert, "grid array<bigint>").distinct()


def _summed(grids: DataFrame, size: int, cells: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the numbers that ``cells`` gives for a block of rows.

    Tasks add up their own rows; Spark adds up the tasks' numbers, cell by cell.
    """
    def add(batches):
        total = 0
        for batch in batches:
            total = total + cells(batch.column(0).flatten().to_numpy().reshape(-1, size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel(), pa.float64())], ["cell", "value"])

    rows = grids.mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    found = np.zeros(len(rows))
    for row in rows:
        found[row.cell] = row.value
    return found


def _mean(grids: DataFrame, size: int, count: int) -> tuple[np.ndarray, list[int]]:
    """The exact mean of each dimension: whole steps, and the remainder over ``count``."""
    def add(batches):
        total = np.zeros(size, object)
        for batch in batches:
            grid = batch.column(0).flatten().to_numpy().reshape(-1, size)
            # Halves of 32 bits can't overflow in one batch.
            total += (grid >> 32).sum(0).astype(object) * 2**32 + (grid & 0xFFFFFFFF).sum(0).astype(object)
        sums = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), sums], ["cell", "total"])

    rows = grids.mapInArrow(add, "cell int, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()
    whole = [divmod(int(r.total), count) for r in rows]
    return np.array([w for w, _ in whole], np.int64), [rest for _, rest in whole]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit to the different usable vectors; NULL vectors and those with a NULL, infinite or too large entry are left out.

    Of vectors of different lengths the commonest length counts (of equally
    common ones the longest).  Constant directions have no component, so there
    may be fewer than asked for.  Without a usable vector the result is None.
    """
    grids = staged(grid_vectors(vectors, column))
    lengths = grids.groupBy(F.size("grid").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if not lengths:
        return None
    size, count = lengths["size"], lengths["n"]
    grids = grids.where(F.size("grid") == size)
    base, part = _mean(grids, size, count)
    plain = Whitening(count, base, part, np.eye(size), np.ones(size), 0.0)
    factors: list[np.ndarray] = []

    def products(grid):
        rows = plain.centred(grid)
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows.T @ rows

    combined = np.eye(size)
    for nth in range(PASSES):
        gram = _summed(grids, size, products).reshape(size, size)
        shift = 11 * size * (size + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
        if not shift:
            break
        if nth < PASSES - 1:
            try:
                factor = np.linalg.cholesky(gram + (0 if nth else shift) * np.eye(size)).T
            except np.linalg.LinAlgError:
                factor = np.linalg.cholesky(gram + shift * np.eye(size)).T
            factors.append(factor)
            combined = factor @ combined
    # The last pass's products say how far the rows still are from orthogonal; their root is the last factor.
    weights, turned = np.linalg.eigh(gram)
    _, deviations, directions = np.linalg.svd(np.sqrt(np.maximum(weights, 0))[:, None] * turned.T @ combined)
    kept = int((deviations[:components] > LEAST_SHARE * deviations[0]).sum())
    # A component's greatest entry is positive, so that every fit gives the same signs.
    directions = directions[:kept]
    signs = np.sign(directions[np.arange(kept), np.abs(directions).argmax(1)])
    fitted = Whitening(count, base, part, (directions * signs[:, None]).T, deviations[:kept] ** 2 / count, float((deviations**2).sum() / count))
    if not kept:
        return fitted

    def squares(grid):
        rows = fitted.whitened(grid)
        return rows.T @ rows

    covariance = _summed(grids, size, squares).reshape(kept, kept) / count
    return Whitening(**{**vars(fitted), "identity_error": float(np.abs(covariance - np.eye(kept)).max())})


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number per component) and ``deviation`` (see :meth:`Whitening.deviations`).

    Rows whose vector can't be used, or has another length than the fitted
    ones, get NULL in both.  Columns of these names are replaced.
    """
    @F.arrow_udf(_RESULT)
    def apply(column: pa.Array) -> pa.Array:
        whitened, deviation = [None] * len(column), [None] * len(column)
        for rows, grid in _grids(column):
            if grid.shape[1] == len(fitted.base) and len(rows):
                for row, values, own in zip(rows.tolist(), fitted.whitened(grid).tolist(), fitted.deviations(grid)):
                    whitened[row], deviation[row] = values, own
        return pa.StructArray.from_arrays([pa.array(whitened, pa.list_(pa.float64())), pa.array(deviation, pa.decimal128(38, 0))], ["whitened", "deviation"])

    both = vectors.withColumn("_both", apply(column))
    return both.withColumn("whitened", F.col("_both.whitened")).withColumn("deviation", F.col("_both.deviation")).drop("_both")


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable landed vector and component."""
    ensure_session_defaults(spark)
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit_whitening(vectors)
    if fitted is None:
        fitted = Whitening(0, np.zeros(0, np.int64), [], np.zeros((0, 0)), np.zeros(0), 0.0)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    rows = where_computed(whiten(vectors, fitted), "whitened is not null").select("vec_id", "deviation", F.posexplode("whitened").alias("nth", "whitened"))
    return rows.select("vec_id", (F.col("nth") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"),
                       F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
                       F.get(shares, F.col("nth")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
