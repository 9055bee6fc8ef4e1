"""Embeddings rotated and scaled so that their leading directions are uncorrelated and vary alike.

Entries are first turned into integers. Sums of their products are then exact, whatever the number of
vectors and the order in which tasks finish, and so are the eigenvalues derived from them
(``exact_eigen``). Only as many numbers as a vector has pairs of entries reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.llm.exact_eigen import BITS, combine, eigenvectors, largest_roots, polynomial_modulo, primes
from listingmesh.session import stage_table

COMPONENTS = 8
STEPS = 1024
SHIFT = 100_000
LARGEST_ENTRY = 2.0**40
_EXACT_DOUBLE = 2**53
_EXACT_LONG = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """What a fit found: the number of vectors, entry sums (without the shift), components, and each one's deviation and share."""

    n: int
    sums: list[int]
    components: np.ndarray
    deviations: list[float]
    explained: list[float]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector is not NULL and holds only numbers below 2 ** 40 in size."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST_ENTRY, F.lit(False)))
    return embeddings.select("vec_id", "embedding").where(usable)


def _steps(column: pa.ListArray, size: int) -> np.ndarray:
    """Entries as whole numbers of steps, one row a vector; vectors shorter than ``size`` end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    entries = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS).astype(np.int64)
    rows = np.zeros((len(column), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = entries
    return rows


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python integers. Doubles do it exactly while all sums stay below 2 ** 53."""
    largest = int(np.abs(rows).max(initial=0))
    if largest**2 * len(rows) < _EXACT_DOUBLE:
        exact = rows.astype(np.float64)
        return (exact.T @ exact).astype(np.int64).astype(object)
    return rows.astype(object).T @ rows.astype(object)


def _product_sums(vectors: DataFrame, size: int) -> np.ndarray:
    """Sums over all vectors of the products of any two entries, with a 1 put before each vector's entries."""
    i, j = np.triu_indices(size + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            rows = _steps(batch.column(0), size)
            total += _products(np.column_stack([np.ones(len(rows), np.int64), rows]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(x) for x in total[i, j]])], ["i", "j", "total"]
        )

    parts = vectors.select("embedding").mapInArrow(partial, "i int, j int, total string")
    sums = np.zeros((size + 1, size + 1), object)
    for row in parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.i, row.j] = sums[row.j, row.i] = int(row.total)
    return sums


def _characteristic_polynomial(vectors: DataFrame, scatter: np.ndarray) -> list[int]:
    """Its images modulo each prime are computed in tasks: their number grows with the matrix."""
    spark, size = vectors.sparkSession, len(scatter)
    moduli = primes(2 * (int(np.trace(scatter)) // size + 2) ** size)  # no coefficient is larger than half of that
    entries = scatter.tolist()

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.array(entries, object)
        for batch in batches:
            moduli = batch.column(0).to_pylist()
            found = [polynomial_modulo((matrix % p).astype(np.int64), p) for p in moduli]
            yield pa.RecordBatch.from_arrays([pa.array(moduli), pa.array(found, pa.list_(pa.int64()))], ["p", "coefficients"])

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    work = spark.createDataFrame([(p,) for p in moduli], "p bigint").repartition(tasks)
    found = {row.p: row.coefficients for row in work.mapInArrow(images, "p bigint, coefficients array<bigint>").collect()}
    return combine([found[p] for p in moduli], moduli)


def fit_whitening(vectors: DataFrame, n_components: int = COMPONENTS) -> Whitening | None:
    """Directions of the largest variance of ``usable_vectors``, at most ``n_components``.

    Directions without variance are left out. Without vectors there is nothing to fit: None.
    """
    size = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not size:
        return None
    sums = _product_sums(vectors, size)
    n, totals = sums[0, 0], sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(totals, totals)  # the covariance times n squared
    roots = largest_roots(_characteristic_polynomial(vectors, scatter), n_components)
    trace = int(np.trace(scatter)) << BITS
    return Whitening(
        n, totals.tolist(), np.array(list(eigenvectors(scatter, roots))).reshape(len(roots), size),
        [sqrt(root / (n * n << BITS)) for root in roots], [root / trace for root in roots],
    )


def _square_sums(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row, the sum of ``(n * x - sum) ** 2`` over its entries; None where it doesn't fit in 64 bits."""
    largest = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
    if largest**2 * len(sums) <= _EXACT_LONG:
        return ((n * rows - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * rows.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [int(x) if x <= _EXACT_LONG else None for x in exact]


def apply_whitening(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """vec_id, deviation and whitened, an array with a number for each component, of ``usable_vectors``."""
    size, means = len(fit.sums), np.array([total / fit.n for total in fit.sums])
    weights = fit.components.T / np.array(fit.deviations)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _steps(batch.column(1), size)
            found = (rows - means) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_square_sums(rows, fit.n, fit.sums), pa.int64()), pa.array(list(found), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(whiten, f"vec_id {vec_id}, deviation bigint, whitened array<double>")


def _identity_error(whitened: DataFrame, n_components: int) -> float:
    """How far the covariance of the whitened numbers is from the identity, at most."""
    number = [F.get("whitened", F.lit(k)) for k in range(n_components)]
    errors = [F.abs(F.covar_pop(number[i], number[j]) - float(i == j)) for i in range(n_components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0]


def whitened_embeddings(embeddings: DataFrame, n_components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    An entry c becomes the integer x = floor(1024 * c) + 100000. Columns: vec_id; component; n, the number of
    usable vectors; deviation, the sum over entries of (n * x - sum of x) squared, NULL beyond 64 bits;
    whitened, x less its mean, projected on the component and divided by the standard deviation there;
    explained, the component's share of all variance; identity_error, one measure of the whole result: the
    largest entry of the whitened numbers' covariance less the identity.

    Rows whose vector is NULL or holds NULL, NaN, infinite or huge entries (2 ** 40 or more) are left out. Shorter
    vectors count as if zeros followed. Equal rows count each. Directions without variance have no component, so
    equal vectors alone, or an empty table, give no rows. Other columns of ``embeddings`` are ignored.
    """
    vectors = usable_vectors(embeddings)
    fit = fit_whitening(vectors, n_components)
    kept = len(fit.explained) if fit else 0
    schema = "vec_id bigint, deviation bigint, whitened array<double>"
    whitened = stage_table(apply_whitening(vectors, fit), "whitened") if kept else embeddings.sparkSession.createDataFrame([], schema)
    explained: Column = F.array(*[F.lit(share) for share in fit.explained]) if kept else F.array().cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(_identity_error(whitened, kept) if kept else 0.0).alias("identity_error"),
    )
