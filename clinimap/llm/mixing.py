"""Source mixing by balanced sampling with the cube method.

Each source gets a target number of words.  A document is taken
``target / source size`` times on average: the whole part for certain, the
fraction by a balanced draw.  The draw's flight phase moves the fractions of a
few documents at a time along a direction in which the sums of documents and
words don't change, until each fraction is 0 or 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.llm.storage import stored

BLOCKS = 512  # parts that fly by themselves; fixed, so a rerun on other machines agrees
LAST = 40  # about so many documents of each source are settled together in the end
EDGE = 1e-9  # fractions this near to 0 or 1 count as settled
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (3, 1, 2),
                   share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take of each source.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share ``share`` times all words.  A target stops at ``most`` times its
    source's size; the excess goes to the others by weight until none is above.
    """
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, budget, targets = set(names), share * sum(sizes.values()), {}
    while left:
        unit = budget / sum(weight[n] for n in left)
        over = [n for n in names if n in left and unit * weight[n] > most * sizes[n]]
        if not over:
            return targets | {n: unit * weight[n] for n in left}
        for n in over:
            targets[n] = most * sizes[n]
            budget -= targets[n]
            left.remove(n)
    return targets


def fly(active: list, unit: tuple, draw: np.random.Generator, settled: list) -> None:
    """Add a unit ``(id, size, fraction)`` to at most two others and settle one of the three.

    Three fractions and two sums to keep (documents, words) leave one free
    direction; the step goes to either end of it with the odds that keep
    each fraction's expected value.
    """
    active.append(unit)
    if len(active) < 3:
        return
    (_, a, x), (_, b, y), (_, c, z) = active
    step = (b - c, c - a, a - b)
    if step == (0, 0, 0):
        step = (1, -1, 0)
    at = (x, y, z)
    ahead = min((1 - p) / s if s > 0 else p / -s for p, s in zip(at, step, strict=True) if s)
    back = min(p / s if s > 0 else (1 - p) / -s for p, s in zip(at, step, strict=True) if s)
    move = ahead if draw.random() * (ahead + back) < back else -back
    kept = []
    for (name, size, _), p, s in zip(active, at, step, strict=True):
        p += move * s
        if EDGE < p < 1 - EDGE:
            kept.append((name, size, p))
        else:
            settled.append((name, round(p)))
    active[:] = kept


def _fly_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Flight within each block and source; fractions still open keep their ``size`` and are passed on."""
    columns = {"source": "object", "row": "int64", "size": "float64", "fraction": "float64"}

    def flush(active: dict) -> list:
        return [(source, *unit) for source, units in active.items() for unit in units]

    block, active, draw = None, {}, None
    for batch in batches:
        out = []
        for row_block, source, row, size, fraction in batch.itertuples(index=False, name=None):
            if row_block != block:
                out += flush(active)
                block, active, draw = row_block, {}, np.random.default_rng(int(row_block))
            settled = []
            fly(active.setdefault(source, []), (row, size, fraction), draw, settled)
            out += [(source, name, None, taken) for name, taken in settled]
        yield pd.DataFrame(out, columns=list(columns)).astype(columns)
    yield pd.DataFrame(flush(active), columns=list(columns)).astype(columns)


def nearest_sum(sizes: list[int], want: float) -> list[int]:
    """Which of the sizes to take (1) or not (0) so that their sum comes nearest ``want``.

    Sizes of many million words are counted in larger units.
    """
    unit = 1 + sum(sizes) // (1 << 23)
    sizes, want = [round(size / unit) for size in sizes], want / unit
    reached = [1]  # bit t of entry k: some of the first k sizes add up to t
    for size in sizes:
        reached.append(reached[-1] | reached[-1] << size)
    low = reached[-1] & ((1 << int(want) + 1) - 1)
    high = reached[-1] >> int(want) + 1
    sums = [low.bit_length() - 1] + ([int(want) + (high & -high).bit_length()] if high else [])
    at, taken = min(sums, key=lambda t: abs(t - want)), []
    for size, before in zip(reversed(sizes), reversed(reached[:-1]), strict=True):
        taken.append(0 if before >> at & 1 else 1)
        at -= size * taken[-1]
    return taken[::-1]


def _land(units: pd.DataFrame) -> pd.DataFrame:
    """Fly on over one source's leftovers, but for some that are settled in the end so that its words come nearest.

    Those are the longest documents, which are hardest to make up for, and others of all sizes.
    """
    units = units.sort_values(["size", "row"], ascending=[False, True])[["row", "size", "fraction"]]
    held = np.zeros(len(units), dtype=bool)
    held[:LAST // 2] = held[np.linspace(0, len(units) - 1, LAST // 2).astype(int)] = True
    active, settled, draw = [], [], np.random.default_rng(len(units))
    for unit in units[~held].itertuples(index=False, name=None):
        fly(active, unit, draw, settled)
    active += units[held].itertuples(index=False, name=None)
    taken = nearest_sum([int(size) for _, size, _ in active], sum(size * p for _, size, p in active))
    settled += [(row, x) for (row, _, _), x in zip(active, taken, strict=True)]
    return pd.DataFrame(settled, columns=["row", "extra"])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often to take each document so that sources meet their target sizes.

    Returns ``doc_id, size, source, source_size, target, copies, taken``:
    ``size`` is the document's number of words, ``taken`` = ``copies * size``.
    One total per source is gathered on the driver (sources are few, their
    documents aren't).  Null texts have size 0; null is a source like any
    other.  Documents of size 0 are taken like others and add no words;
    those of a source without words aren't taken.  Repeated rows are drawn
    as one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size")), "mix-rows")
    sizes = {r.source: r.total for r in rows.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    targets = source_targets(sizes, weights, share, most)
    table = spark.createDataFrame(
        [(s, sizes[s], float(targets[s]), float(targets[s] / sizes[s]) if sizes[s] else 0.0) for s in sizes],
        "own_source string, source_size long, target double, rate double")
    rated = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("own_source"))).drop("own_source")
    whole = F.floor(F.col("rate") + EDGE)
    part = F.col("rate") - whole
    units = (
        rated.where(part > EDGE).dropDuplicates(["doc_id"])
        .select(F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("block"), "source", F.col("doc_id").alias("row"),
                F.col("size").cast("double").alias("size"), part.alias("fraction"))
    )
    flown = stored(
        units.repartition("block").sortWithinPartitions("block", "source", "row")
        .mapInPandas(_fly_blocks, "source string, row long, size double, fraction double"),
        "mix-flight")
    landed = flown.where("size is not null").groupBy("source").applyInPandas(_land, "row long, extra long")
    drawn = flown.where("size is null").select("row", F.col("fraction").cast("long").alias("extra")).union(landed)
    return (
        rated.join(drawn, F.col("doc_id") == F.col("row"), "left")
        .withColumn("copies", (whole + F.coalesce("extra", F.lit(0))).cast("long"))
        .select("doc_id", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
