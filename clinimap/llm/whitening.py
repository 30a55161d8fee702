"""Whitening of embeddings by their principal components, with exact sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.llm.characteristic import characteristic_polynomial, eigenvectors, largest_roots
from clinimap.llm.vectors import clean_vectors, matrix

LARGEST = 2.0 ** 50  # entries of this size and more count as not finite
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _products(x: np.ndarray) -> np.ndarray:
    """Exact ``x.T @ x`` of integers, as Python integers."""
    largest = max(1, int(np.abs(x).max(initial=0)))
    rows = (1 << 53) // largest ** 2  # so many can be summed in doubles without rounding
    if not rows:
        x = x.astype(object)
        return x.T @ x
    total = np.zeros((x.shape[1],) * 2, dtype=object)
    for start in range(0, len(x), rows):
        part = x[start:start + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def _summed(rows: DataFrame, of_batch, kind: str) -> dict[tuple[int, int], object]:
    """Sum the square matrices that ``of_batch`` makes of all batches; as many values reach the driver as one has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_batch(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            i, j = (at.ravel() for at in np.indices(total.shape))
            values = pa.array(total.ravel().tolist(), pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])

    sums = rows.mapInArrow(run, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(row.i, row.j): row.value for row in sums.collect()}


def whiten(rows: DataFrame, components: int = 8, scale: int = 1024) -> DataFrame:
    """Project every vector on the strongest principal components and bring each to variance 1.

    ``rows`` has ``vec_id`` and ``embedding``.  Entries are rounded down to
    multiples of 1/``scale`` and counted in them, so that all sums are exact
    and results don't depend on how rows are dealt to tasks.

    Returns ``vec_id``; ``component``, from 1 by falling variance; ``n``, the
    number of vectors; ``deviation``, the exact sum of squares of n times the
    vector less the sum of all (null if it exceeds a long); ``whitened``;
    ``explained``, the component's share of the total variance; and
    ``identity_error``, by how much the covariance of the results differs from
    the identity at most.

    Null vectors, those with a null, NaN or infinite entry (or one of 2**50
    or more) and those without the table's usual length are dropped.  Only
    components with a variance have rows, so an empty table, a single vector
    or equal ones give none.  Repeated rows and ids count each time and have
    results each.  Other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = clean_vectors(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), "embedding", LARGEST)
    scaled = lambda batch: np.floor(matrix(batch, "embedding").astype(np.float64) * scale).astype(np.int64)
    sums = _summed(vectors.select("embedding"), lambda batch: _products(np.insert(scaled(batch), 0, 1, axis=1)), "decimal(38,0)")
    if not sums:
        return spark.createDataFrame([], RESULT)
    size = max(i for i, _ in sums)
    every = np.array([[int(sums[i, j]) for j in range(size + 1)] for i in range(size + 1)], dtype=object)
    n, total = every[0, 0], every[0, 1:]
    scatter = n * every[1:, 1:] - np.outer(total, total)  # n**2 times the covariance
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if size and scatter.trace() else []
    if not roots:
        return spark.createDataFrame([], RESULT)
    onto = eigenvectors(scatter, roots) / np.array([float(root.sqrt()) for root in roots])
    explained = np.array([float(root / int(scatter.trace())) for root in roots])

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        """n times each vector, less the sum of all; exact."""
        x = scaled(batch)
        largest = n * max(1, int(np.abs(x).max(initial=0))) + int(np.abs(total).max())
        return n * x - total.astype(np.int64) if size * largest ** 2 < 1 << 63 else n * x.astype(object) - total

    # Dividing by the square root of a root of the scatter matrix makes up for the factor n.
    project = lambda x: x.astype(np.float64) @ onto
    moments = _summed(vectors.select("embedding"), lambda batch: (y := np.insert(project(centred(batch)), 0, 1, axis=1)).T @ y, "double")
    mean = np.array([moments[0, k + 1] for k in range(len(roots))]) / n
    covariance = np.array([[moments[i + 1, j + 1] for j in range(len(roots))] for i in range(len(roots))]) / n - np.outer(mean, mean)
    identity_error = float(np.abs(covariance - np.eye(len(roots))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = centred(batch)
            deviation = [d if d < 1 << 63 else None for d in (x * x).sum(axis=1).tolist()]
            count, each = batch.num_rows, len(roots)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(count), each))),
                pa.array(np.tile(np.arange(1, each + 1), count), pa.int32()),
                pa.array(np.full(count * each, n)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(count), each))),
                pa.array(project(x).ravel()),
                pa.array(np.tile(explained, count)),
                pa.array(np.full(count * each, identity_error)),
            ], [field.split()[0] for field in RESULT.split(", ")])

    return vectors.mapInArrow(run, RESULT)
