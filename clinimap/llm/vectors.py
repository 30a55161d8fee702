"""Embedding vectors as numpy arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_vectors(rows: DataFrame, column: str, below: float) -> DataFrame:
    """Rows whose vector has the table's usual length and only finite entries smaller in size than ``below``.

    The usual length is the commonest one, the longest of equally common ones.
    Null vectors and those with a null, infinite or NaN entry are dropped.
    """
    small = lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(below), F.lit(False))
    sound = rows.where(F.coalesce(F.forall(column, small), F.lit(False)))
    usual = sound.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return sound.where(F.size(column) == (usual.width if usual else 0))


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
