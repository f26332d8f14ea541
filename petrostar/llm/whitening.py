"""Whitening of embedding vectors by their principal components.

Entries become integers first, so the sums over all rows are exact whatever
the order and number of tasks that add them up.  Only these sums, one per pair
of dimensions, reach the session; the components follow from them exactly (see
``exact_spectrum``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.exact_spectrum import characteristic_polynomial, eigenvectors, largest_roots
from petrostar.llm.tables import read_table, write_and_reread
from petrostar.session import fresh_dir

SCALE = 64
COMPONENTS = 32

_HALF = 1 << 64
_ROWS_PER_SUM = 4_096
# Products of entries below this, over so many rows, add up exactly in float64.
_SMALL = 1 << 20
_LIMIT = float(1 << 62)

SUMS_SCHEMA = "size INT, i INT, j INT, high DECIMAL(38,0), low DECIMAL(38,0)"
WHITENED_SCHEMA = "vec_id BIGINT, component INT, deviation DECIMAL(38,0), whitened DOUBLE"


def integer_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer vectors ``floor(64 * entry)`` of a batch whose
    second column holds vectors, once per length of vector.

    Left out are null vectors, those holding a null or non-finite entry, and
    those with an entry too large for a 64-bit integer.
    """
    vectors = batch.column(1)
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        scaled = np.floor(flat.astype(np.float64).reshape(-1, size) * SCALE)
        usable = (np.abs(scaled) < _LIMIT).all(axis=1)
        if usable.any():
            yield rows[usable], scaled[usable].astype(np.int64)


def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of its columns and
    of the columns themselves; row and column 0 stand for the number one."""
    total = 0
    for start in range(0, len(x), _ROWS_PER_SUM):
        part = x[start:start + _ROWS_PER_SUM]
        part = np.hstack([np.ones((len(part), 1), np.int64), part])
        small = np.abs(part).max() < _SMALL
        part = part.astype(np.float64 if small else object)
        total = total + (part.T @ part).astype(np.int64 if small else object).astype(object)
    return total


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in integer_vectors(batch):
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + _products(x)
    for size, total in totals.items():
        i, j = np.triu_indices(size + 1)
        high, low = zip(*(divmod(value, _HALF) for value in total[i, j].tolist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             *(pa.array(map(Decimal, part), pa.decimal128(38)) for part in (high, low))],
            names=["size", "i", "j", "high", "low"])


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` integer vectors with the given ``sums``:
    unit ``vectors``, largest variance first, the ``variances`` and the share
    of all variance that each explains."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the components on the vectors in the second column of ``vectors``.

    Where vectors differ in length, those of the most common length count,
    the longest of equally common ones.  Directions without any variance give
    no component, so there can be fewer than asked for.  None without rows.
    """
    partial = vectors.mapInArrow(_sum_products, SUMS_SCHEMA)
    stored = write_and_reread(partial.groupBy("size", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")),
                              f"{fresh_dir(vectors.sparkSession, 'whitening')}/sums")
    common = stored.where("i = 0 AND j = 0").orderBy(F.desc("high"), F.desc("low"), F.desc("size")).first()
    if common is None:
        return None
    products = np.zeros((common["size"] + 1,) * 2, object)
    for row in stored.where(F.col("size") == common["size"]).collect():
        products[row.i, row.j] = products[row.j, row.i] = int(row.high) * _HALF + int(row.low)
    n, sums = products[0, 0], products[0, 1:]
    scatter = n * products[1:, 1:] - np.outer(sums, sums)
    values = largest_roots(characteristic_polynomial(scatter), components)
    found = eigenvectors(scatter, values)
    variances = np.array([float(v / n / n) for v in values])
    return Whitening(n, sums.tolist(), found, variances, np.array([float(v / int(scatter.trace())) for v in values]),
                     _identity_error(scatter, n, found, variances))


def _identity_error(scatter: np.ndarray, n: int, vectors: np.ndarray, variances: np.ndarray) -> float:
    """How far the whitened vectors' covariance is from the identity at most,
    from the exact scatter and the components as they are applied."""
    if not len(vectors):
        return 0.0
    with localcontext(prec=60):
        exact = np.vectorize(Decimal, otypes=[object])
        scaled = exact(vectors / np.sqrt(variances)[:, None])
        covariance = scaled @ exact(scatter) @ scaled.T / (n * n)
        return float(np.abs(covariance - np.eye(len(vectors), dtype=int)).max())


def _whiten_batches(model: Whitening):
    sums, size = np.array(model.sums, object), len(model.sums)
    scaled = (model.vectors / np.sqrt(model.variances)[:, None]).T / model.n
    count = scaled.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in integer_vectors(batch):
                if x.shape[1] != size:
                    continue
                largest = model.n * int(np.abs(x).max()) + max(map(abs, model.sums))
                if size * largest * largest < 1 << 63:
                    centred = model.n * x - sums.astype(np.int64)
                else:
                    centred = model.n * x.astype(object) - sums
                deviation = (centred * centred).sum(axis=1).tolist()
                whitened = centred.astype(np.float64) @ scaled
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(rows, count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(map(Decimal, deviation), pa.decimal128(38)).take(pa.array(np.repeat(np.arange(len(rows)), count))),
                    pa.array(whitened.ravel()),
                ], names=["vec_id", "component", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, *, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the principal components, every one
    with mean 0 and variance 1 over all vectors.

    One row per vector and component: ``vec_id``, ``component`` from 1,
    ``n`` (vectors fitted on), ``deviation`` (``n`` squared times the squared
    distance from the mean), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (see ``Whitening``).

    Entries are rounded down to 1/64.  Vectors that are null or empty, that
    hold a null, non-finite or too large entry, or that have another length
    than most take no part.  Repeated and null ids pass through, repeated
    vectors count each time, and other columns are ignored.  Where all vectors
    are equal there is no component and no row.
    """
    columns = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    model = fit(columns.select("vec_id", "vector"), components)
    if model is None or not len(model.vectors):
        rows, shares, n, error = columns.limit(0).selectExpr(
            "vec_id", "0 AS component", "CAST(0 AS DECIMAL(38,0)) AS deviation", "CAST(0 AS DOUBLE) AS whitened"), [0.0], 0, 0.0
    else:
        rows, shares, n, error = (columns.mapInArrow(_whiten_batches(model), WHITENED_SCHEMA), model.explained.tolist(),
                                  model.n, model.identity_error)
    return rows.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.element_at(F.array(*map(F.lit, shares)), F.col("component")).alias("explained"),
                       F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``embeddings`` along their 32 widest components."""
    return (whiten(read_table(spark, data_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").cast("bigint")))
