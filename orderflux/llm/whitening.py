"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Spark sums up the covariance of the distinct vectors. Its eigenvectors are first found in single
precision and then corrected by the iterations of Ogita and Aishima, which need only matrix
products in higher precision and double the number of right digits each time. Eigenvalues too
close to be told apart at that stage are solved on their own, within the space they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import free_name, read_table, saved

#: Embedding entries become whole numbers, in steps of 1/64 and around this value.
STEPS, ORIGIN = 64, 1_000_000

#: Whole numbers beyond this are not exact in double precision.
EXACT = 2.0**53

#: The most correction steps; four or five are enough, as each doubles the number of right digits.
CORRECTIONS = 30


class Whitening(NamedTuple):
    """A fitted transformation: vectors fitted on, their sums by dimension, and components by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one column each
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``, split in whole and fraction so that no digits are lost."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole).astype(float) - rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Sum over dimensions of ``(n * x - sums) ** 2``; masked where 64 bits can't hold it."""
        about = ((x.astype(float) * self.n - self.sums) ** 2).sum(1)
        with np.errstate(over="ignore"):
            return np.ma.MaskedArray(((x * self.n - self.sums) ** 2).sum(1), about > 9.2e18)


def correct_eigenvectors(a: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns) of a symmetric matrix to double precision, from approximate eigenvectors."""
    a, x = a.astype(np.longdouble), vectors.astype(np.longdouble)
    size = np.abs(a).sum(1).max()
    last = np.inf
    for _ in range(CORRECTIONS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values)
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        # eigenvalues closer than this can't be told apart yet, or not at all in double precision
        unclear = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + float(size) * np.linalg.norm(r.astype(float)))
        unclear = max(unclear, float(size) * len(a) * np.finfo(float).eps)
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= unclear
        e = np.where(near, r / 2, (s + values * r) / np.where(near, 1, gaps))
        x = x + x @ e
        change = np.abs(e).max()
        starts = np.flatnonzero(np.concatenate([[True], -np.diff(values) > unclear]))
        clusters = [c for c in np.split(np.arange(len(a)), starts[1:]) if len(c) > 1]
        for cluster in clusters:
            basis = x[:, cluster]
            inner = basis.T @ a @ basis
            inner -= np.eye(len(cluster)) * values[cluster].mean()  # what is left tells the values apart
            x[:, cluster] = basis @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1][:, ::-1]
        if change < 1e-17 or (change < 1e-13 and change >= last):
            break
        last = change
    for _ in range(2):
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # the same step for orthogonality alone
    values = ((a @ x) * x).sum(0)
    order = np.argsort(-values)
    x = x[:, order]
    x = x * np.where(x[np.abs(x).argmax(0), np.arange(len(a))] < 0, -1, 1)  # the largest entry of each is positive
    return values[order].astype(float), x.astype(float)


def whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Which vectors are usable, and those as lists of whole numbers.

    Null vectors, and those with an entry that is null, not finite or too large to be exact, are not usable.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(vectors)), lengths)
    entries = vectors.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False)
    good = np.abs(entries) < (EXACT - ORIGIN) / STEPS  # false for what is not a number, too
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(owner[~good], minlength=len(vectors)) == 0)
    x = np.floor(STEPS * entries[usable[owner]]).astype(np.int64) + ORIGIN
    return usable, pa.ListArray.from_arrays(np.cumsum([0, *lengths[usable]]).astype(np.int32), pa.array(x))


def _matrix(lists: pa.Array, dimensions: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _summed(vectors: DataFrame, dimensions: int, shape: tuple[int, ...], kind: type, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``add(block of x)`` over all rows: one array per task, added up in a tree on the executors."""

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            total += add(_matrix(batch.column(0), dimensions))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = vectors.select("x").mapInArrow(one_task, "total binary").rdd.map(lambda row: np.frombuffer(row[0], kind).reshape(shape))
    return parts.treeReduce(np.add)


def distinct_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Each usable vector once as whole numbers ``x``, and the number of dimensions that most of them have."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([whole_numbers(batch.column(0))[1]], ["x"])

    distinct = saved(vectors.select(column).mapInArrow(convert, "x array<bigint>").distinct(), "whitening")
    sizes = distinct.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    common = sizes.where("d > 0").orderBy(F.desc("n"), "d").first()
    dimensions = common["d"] if common else 0
    return distinct.where(F.size("x") == dimensions), dimensions


def fit(distinct: DataFrame, dimensions: int, components: int = 16) -> Whitening | None:
    """Fit on distinct vectors; None if they are all the same or there are none.

    A direction in which all vectors agree has no variance to scale to one, so there is no component for it.
    """
    if not dimensions:
        return None
    counted = _summed(distinct, dimensions, (dimensions + 1,), np.int64, lambda x: np.array([len(x), *x.sum(0)]))
    plain = Whitening(int(counted[0]), counted[1:], None, None, None)

    def products(x: np.ndarray) -> np.ndarray:
        c = plain.centred(x)
        return c.T @ c

    covariance = _summed(distinct, dimensions, (dimensions, dimensions), float, products) / plain.n
    _, rough = np.linalg.eigh(covariance.astype(np.float32))
    values, vectors = correct_eigenvectors(covariance, rough)
    kept = min(components, int((values > values[0] * dimensions * np.finfo(float).eps).sum())) if values[0] > 0 else 0
    if not kept:
        return None
    return plain._replace(components=vectors[:, :kept], eigenvalues=values[:kept], explained=values[:kept] / np.trace(covariance))


def identity_error(distinct: DataFrame, dimensions: int, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    kept = len(model.eigenvalues)

    def moments(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)
        return np.vstack([w.sum(0), w.T @ w])

    found = _summed(distinct, dimensions, (kept + 1, kept), float, moments) / model.n
    return float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(kept)).max())


def apply(vectors: DataFrame, model: Whitening, column: str = "embedding", into: str = "white") -> DataFrame:
    """``vectors`` with a struct ``into`` of ``whitened`` and ``deviation``, null where the vector isn't usable.

    ``deviation`` is null where it is beyond 64 bits. ``into`` replaces a column of that name.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def transform(found: pa.Array) -> pa.Array:
        model, dimensions = shared.value, len(shared.value.sums)
        usable, lists = whole_numbers(found)
        fitting = lists.value_lengths().to_numpy(zero_copy_only=False) == dimensions
        usable[usable] = fitting
        x = _matrix(lists.filter(pa.array(fitting)), dimensions)
        whitened, deviations = model.whitened(x), model.deviations(x)
        width = whitened.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(whitened.ravel()))
        rows = pa.StructArray.from_arrays(
            [lists, pa.array(deviations.data, pa.int64(), mask=np.ma.getmaskarray(deviations))], ["whitened", "deviation"]
        )
        places = pa.array(np.cumsum(usable) - 1, mask=~usable)
        return rows.take(places)

    return vectors.withColumn(into, transform(F.col(column)))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 16) -> DataFrame:
    """The usable rows of ``vectors`` with a column for each component's number, value and share of the variance.

    Adds ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``, one row per vector and
    component; columns of ``vectors`` with these names are replaced. Vectors that are null or have entries that are null
    or not finite are left out, as are those of another length than most. Copies count once in the fit, but each gets
    its rows. If all vectors are the same, or there are none, the result is empty.
    """
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    distinct, dimensions = distinct_vectors(vectors, column)
    model = fit(distinct, dimensions, components)
    into, place, value = (free_name(vectors, name) for name in ("white", "place", "value"))
    kept = [F.col(c) for c in vectors.columns if c.lower() not in added]
    if model is None:
        empty = "int component, bigint n, bigint deviation, double whitened, double explained, double identity_error"
        return vectors.limit(0).select(*kept, *[F.lit(None).cast(c.split()[0]).alias(c.split()[1]) for c in empty.split(", ")])
    error = identity_error(distinct, dimensions, model)
    # vectors that aren't usable have no list of values and so give no rows
    found = apply(vectors, model, column, into).select(*kept, F.col(into), F.posexplode(F.col(into).whitened).alias(place, value))
    return found.select(
        *kept,
        (F.col(place) + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col(into).deviation.alias("deviation"),
        F.col(value).alias("whitened"),
        F.get(F.array(*map(F.lit, model.explained.tolist())), F.col(place)).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and component: the whitened value, the component's share of the variance, and how exact the fit is."""
    return whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).drop("embedding")
