"""Product quantization of embeddings, with codebooks found by ball k-means.

An entry and the parts nearest to it form a ball.  Another entry can be as near
to a part only if it lies within twice the part's distance to its own entry.
So balls farther apart than twice a radius aren't neighbours, parts in a ball's
core keep their entry without a search, and those in each ring around it are
compared with as many neighbours as reach that far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.llm.storage import stored
from clinimap.llm.vectors import clean_vectors, matrix

LARGEST = 2.0 ** 20  # entries of this size and more count as not finite, so that squared distances fit 64 bits


def nearest(points: np.ndarray, entries: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the lowest of equally near ones, and its squared distance.

    ``ball`` is the entry that each point had; any will do, near ones spare work.
    """
    apart = ((entries[:, None] - entries) ** 2).sum(axis=2)
    own = ((points - entries[ball]) ** 2).sum(axis=1)
    best, error = ball.copy(), own.copy()
    order = np.lexsort((own, ball))
    bounds = np.searchsorted(ball[order], np.arange(len(entries) + 1))
    for i in range(len(entries)):
        members = order[bounds[i]:bounds[i + 1]]
        if not len(members):
            continue
        around = np.argsort(apart[i], kind="stable")
        around = around[apart[i][around] <= 4 * own[members[-1]]]  # the ball's neighbours and itself
        rings = np.searchsorted(apart[i][around], 4 * own[members], side="right")
        at = int(np.searchsorted(rings, 1, side="right"))  # up to here lies the core
        while at < len(members):
            reach = min(2 * int(rings[at]), len(around))
            end = int(np.searchsorted(rings, reach, side="right"))
            ring, able = members[at:end], np.sort(around[:reach])
            far = ((points[ring][:, None] - entries[able]) ** 2).sum(axis=2)
            least = far.argmin(axis=1)
            best[ring], error[ring] = able[least], far[np.arange(len(ring)), least]
            at = end
    return best, error


def _assigned(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Give every part its codebook's nearest entry; starts from the codes that rows have, if any."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch, "point").reshape(batch.num_rows, parts, -1)
            codes = np.frombuffer(b"".join(code or bytes(parts) for code in batch.column("code").to_pylist()), dtype=np.uint8)
            codes = codes.reshape(-1, parts).astype(np.int64)
            error = np.zeros(len(points), dtype=np.int64)
            for part in range(parts):
                codes[:, part], far = nearest(points[:, part], books[part], codes[:, part])
                error += far
            code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), batch.column("point"), code, pa.array(error)],
                                             ["vec_id", "label", "point", "code", "error"])

    return rows.select("vec_id", "label", "point", "code").mapInArrow(run, "vec_id long, label int, point array<long>, code binary, error long")


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of its parts; as many sums reach the driver as the codebooks have numbers."""
    parts, count, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, count, width + 1), dtype=np.int64)
        for batch in batches:
            points = matrix(batch, "point").reshape(batch.num_rows, parts, -1)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, parts)
            for part in range(parts):
                np.add.at(total[part], codes[:, part], np.insert(points[:, part], width, 1, axis=1))
        used = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([*(pa.array(at, pa.int32()) for at in used), pa.array(total[used])], ["part", "entry", "at", "value"])

    sums = np.zeros((parts, count, width + 1), dtype=np.int64)
    found = rows.select("point", "code").mapInArrow(run, "part int, entry int, at int, value long")
    for row in found.groupBy("part", "entry", "at").agg(F.sum("value").alias("value")).collect():
        sums[row.part, row.entry, row.at] = row.value
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def encode_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Replace each of a vector's ``parts`` equal parts by the number of the nearest entry of that part's codebook.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  Entries are rounded
    down to multiples of 1/``scale`` and counted in them.  Codebooks start as
    the parts of the vectors with the smallest ids (of equal ids, those with
    the smallest vectors) and are fitted to all rows in ``rounds`` rounds.

    Returns ``vec_id``, ``code`` (two hexadecimal digits a part), ``error``
    (squared distances summed over the parts), ``label_error`` (errors summed
    over the rows of the same label, null being one) and ``codebooks_sha256``.

    Null vectors, those with a null, NaN or infinite entry (or one of 2**20
    or more) and those without the table's usual length are dropped; a length
    that can't be cut into equal parts is an error.  With fewer vectors than
    entries the codebooks are smaller.  An empty table gives no rows; repeated
    rows have a result each.  Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hexadecimal digits a part: 1 to 256 entries")
    vectors = clean_vectors(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "embedding"),
                            "embedding", LARGEST)
    counted = vectors.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"),
                             F.lit(None).cast("binary").alias("code"))
    first = [row.point for row in counted.orderBy("vec_id", "point").limit(entries).collect()]
    if not first:
        return rows.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    if not first[0] or len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} entries can't be cut into {parts} equal parts")
    books = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        counted = stored(_assigned(counted, books), "vector-codes")
        books = _moved(counted, books)
    final = stored(_assigned(counted, books).drop("point"), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = final.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return final.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
