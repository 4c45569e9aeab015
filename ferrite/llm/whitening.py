"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on a grid of whole numbers first, so equal ones can be told
exactly and sums have no rounding. The whitening is fitted to each distinct
vector once, which keeps repeated vectors from bending it.

The fit is a shifted CholeskyQR. With the centred vectors as the rows of a
matrix X, each pass adds up the Gram matrix of the rows as they stand, takes
its Cholesky factor and divides the rows by it. The first pass shifts the
diagonal, so nearly dependent dimensions don't stop it, and the passes after it
mend what the shift and rounding left. X then equals orthonormal rows times the
product R of all factors, and the singular values and vectors of R, a matrix of
``dims x dims``, are those of X. Covariances are never formed from uncentred
numbers, nor is a component read off a squared condition number.

Every pass is one scan: tasks add up their own rows, a second round adds up the
tasks, and the driver gets at most ``FAN_IN`` small matrices.

Left out are vectors that are NULL or hold a NULL, a NaN or an infinity, and
those of another length than most. Directions in which the vectors don't vary
give no component. Repeated rows and ids come back as often as they came in;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrite.session import work_dir

#: Steps of the grid in one unit of an entry, and what is added to every step number.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Partial sums that the driver adds up.
FAN_IN = 16
PASSES = 3
#: Bits of a deviation that are squared apart from the rest, so sums of squares fit 64 bits.
LOW_BITS = 24


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``axes`` holds one unit vector a column, ``variances`` what the vectors vary along it."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times the difference from the mean, in whole numbers."""
        return self.count * vectors - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened components of vectors given as rows."""
        return self.deviations(vectors) / self.count @ (self.axes / np.sqrt(self.variances))


def on_grid(vector: Column, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """The vector in whole grid steps, ``array<bigint>``; NULL if an entry is missing or isn't finite."""
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~unusable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def _as_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _added_up(vectors: DataFrame, dims: int, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(rows)``, a flat array, over all batches of vectors."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (measure(_as_rows(batch.column(0), dims)) for batch in batches if batch.num_rows)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (part for batch in batches for part in _as_rows(batch.column(0), len(batch.column(0)[0])))

    def folded(read: Callable) -> Callable:
        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for part in read(batches):
                total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_pydict({"part": pa.array([total])})
        return fold

    schema = f"part array<{kind}>"
    by_task = vectors.mapInArrow(folded(own), schema)
    few = by_task.repartition(FAN_IN).mapInArrow(folded(parts), schema).toArrow()
    return np.sum([part.values.to_numpy() for part in few["part"]], axis=0)


def _divided(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for n in range(len(upper)):
        out[:, n] = (rows[:, n] - out[:, :n] @ upper[:n, n]) / upper[n, n]
    return out


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor; a matrix that rounding left indefinite is shifted in any case."""
    shift = 11 * len(gram) * np.finfo(float).eps * max(np.trace(gram), 1e-30)
    for size in (shift if shifted else 0.0, shift, 1000 * shift):
        try:
            return np.linalg.cholesky(gram + size * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            continue
    raise ValueError("the Gram matrix holds numbers that aren't finite")


def fit(vectors: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Fit a whitening to the distinct grid vectors of a column.

    The distinct vectors are written under ``spark.checkpoint.dir`` once, and
    every pass reads them from there.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "distinct-vectors")
    vectors.select(F.col(f"`{vector_col}`").alias("x")).where("size(x) > 0").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    common = distinct.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    dims = common.dims
    fitted = distinct.where(F.size("x") == dims)
    count, *sums = _added_up(fitted, dims, "bigint", lambda x: np.concatenate([[len(x)], x.sum(axis=0)])).tolist()
    sums = np.array(sums, np.int64)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = (count * x - sums) / count
        for factor in factors:
            rows = _divided(rows, factor)
        return (rows.T @ rows).ravel()

    product = np.eye(dims)
    for number in range(PASSES):
        factor = _factor(_added_up(fitted, dims, "double", gram).reshape(dims, dims), shifted=number == 0)
        factors.append(factor)
        product = factor @ product
    _, sizes, axes = np.linalg.svd(product)
    # Grid vectors that differ at all differ by a whole step.
    varied = min(components, int((sizes > max(0.1, sizes[0] * dims * np.finfo(float).eps)).sum()))
    variances = sizes**2 / count
    found = Whitening(count, sums, axes[:varied].T, variances[:varied], float(variances.sum()), 0.0)
    if not varied:
        return found
    moments = _added_up(fitted, dims, "double", lambda x: (lambda w: (w.T @ w).ravel())(found.apply(x)))
    error = np.abs(moments.reshape(varied, varied) / count - np.eye(varied)).max()
    return Whitening(count, sums, found.axes, found.variances, found.total_variance, float(error))


def whiten(vectors: DataFrame, whitening: Whitening, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``id_col, deviation, whitened`` for every vector of the fitted length.

    ``whitened`` is an array of doubles, one a component. ``deviation`` is the
    exact sum over all dimensions of (count * x - sum)^2, a ``decimal(38,0)``.
    """
    dims = len(whitening.sums)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _as_rows(batch.column(1), dims)
            far, components = whitening.deviations(x), whitening.apply(x)
            high, low = far >> LOW_BITS, far & ((1 << LOW_BITS) - 1)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * components.shape[1]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "high": (high * high).sum(axis=1), "cross": (high * low).sum(axis=1), "low": (low * low).sum(axis=1),
                "whitened": pa.ListArray.from_arrays(offsets, components.ravel()),
            })

    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("x")).where((F.size("x") == dims) & (F.size("x") > 0))
    kind = rows.schema["id"].dataType.simpleString()
    parts = rows.mapInArrow(applied, f"id {kind}, high long, cross long, low long, whitened array<double>")
    scaled = [F.col(part).cast("decimal(19,0)") * F.lit(1 << bits).cast("decimal(15,0)")
              for part, bits in (("high", 2 * LOW_BITS), ("cross", LOW_BITS + 1), ("low", 0))]
    return parts.select(F.col("id").alias(id_col), sum(scaled[1:], scaled[0]).cast("decimal(38,0)").alias("deviation"), "whitened")


def whitened_components(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``id_col, component, n, deviation, whitened, explained, identity_error``.

    ``explained`` is the component's share of all variance, ``identity_error``
    the largest difference between the whitened vectors' covariance and the
    identity. A ``deviation`` beyond 64 bits is NULL here.
    """
    grid = embeddings.select(F.col(f"`{id_col}`").alias("id"), on_grid(F.col(f"`{vector_col}`")).alias("x")).where("x is not null")
    whitening = fit(grid, "x", components)
    rows = whiten(grid, whitening, "id", "x")
    shares = F.array(*[F.lit(float(v / whitening.total_variance)) for v in whitening.variances]).cast("array<double>")
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).cast("int").alias("component"), F.lit(whitening.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(shares, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )
