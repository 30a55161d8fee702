"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is a window.  In each window the ``SEED``-byte
string with the smallest hash is its anchor; equal windows have equal anchors
at equal places, so it is enough to index suffixes that start at anchors: a
sparse suffix array, ordered by the fingerprint of each suffix's first ``SEED``
bytes.  Successive windows with one anchor form a span.

The index is a family of levels of doubling size.  A new batch gets its own
array, is merge-scanned against every level, and then becomes a level; levels
of equal rank merge.  Documents are read again only where an anchor was found
twice: equal spans are repeated as a whole, spans that differ are compared
window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimap.llm.membership import with_likely
from clinimap.llm.storage import new_folder, remove_folder, stored
from clinimap.llm.tokens import slices
from clinimap.llm.words import BASE, INVERSE, flat_bytes, mix, powers

SEED = 50
BATCHES = 4
GROUP_SPANS = 4096  # spans that one task compares at once; larger groups are split by window
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = np.uint64((1 << 32) - 1)


class RollingHash:
    """Hashes of any substring of some bytes from sums over their prefixes."""

    def __init__(self, data: np.ndarray):
        count = len(data) + 1
        self.back = powers(INVERSE, count)[:count]
        self.sums = np.zeros(count, dtype=np.uint64)
        np.cumsum(BYTES[data] * powers(BASE, count)[:count - 1], out=self.sums[1:])

    def of(self, start, stop) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])

    def all_of(self, length: int) -> np.ndarray:
        """One for each place where a string of ``length`` bytes can start."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[:len(self.back) - length])


def spans(texts: list[str | None], length: int) -> dict[str, np.ndarray]:
    """Every window of the texts, as spans: ``text`` number, ``at`` its first window, ``windows``, ``seed`` and ``span`` hashes."""
    data, bounds = flat_bytes(texts)
    names = ("text", "at", "windows", "seed", "span")
    if len(data) < length:
        return {name: np.zeros(0, dtype=np.int64) for name in names}
    rolling, reach = RollingHash(data), length - SEED + 1
    seeds = rolling.all_of(SEED)
    least = (seeds & ~PLACE) | np.arange(len(seeds), dtype=np.uint64)  # ties go to the first
    size = 1
    while size * 2 <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < reach:
        least = np.minimum(least[:len(least) - (reach - size)], least[reach - size:])
    anchors = (least & PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(anchors)]
    whole = np.flatnonzero(np.arange(len(anchors)) + length <= bounds[text + 1])
    anchors, text = anchors[whole], text[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(whole)))
    begin = whole[first]
    span = mix(rolling.of(begin, begin + windows - 1 + length) + windows.astype(np.uint64))
    found = (text[first], begin - bounds[text[first]], windows, seeds[anchors[first]].view(np.int64), span.view(np.int64))
    return dict(zip(names, found, strict=True))


class SuffixIndex:
    """Levels of anchor fingerprints; level ``r`` holds ``2**r`` batches."""

    def __init__(self, spark: SparkSession):
        self.spark, self.levels = spark, []  # (rank, folder), oldest and largest first

    def _write(self, seeds: DataFrame) -> str:
        folder = new_folder(self.spark, "suffix-level")
        seeds.write.parquet(folder)
        return folder

    def add(self, suffixes: DataFrame, last: bool = False) -> DataFrame:
        """Index a batch (column ``seed``); returns the seeds that now occur more than once because of it.

        The ``last`` batch is only matched, not kept for later ones.
        """
        counted = stored(suffixes.groupBy("seed").count(), "suffix-array")
        found = counted.where("count > 1").select("seed")
        own = counted.select("seed")
        for _, folder in self.levels:
            found = found.union(own.join(self.spark.read.schema("seed long").parquet(folder), "seed", "left_semi"))
        found = stored(found, "suffix-matches")
        rank, merged = 0, own
        if not last:
            old = []
            while self.levels and self.levels[-1][0] == rank:
                old.append(self.levels.pop()[1])
                rank += 1
            for folder in old:
                merged = merged.union(self.spark.read.schema("seed long").parquet(folder))
            self.levels.append((rank, self._write(merged.distinct() if old else merged)))
            for folder in old:
                remove_folder(folder)
        return found


def _window_rows(length: int):
    """Windows of listed spans, as hashes; those of a large seed group are dealt to several parts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["seed", "part", "span", "places", "hashes"]
        for batch in batches:
            rows, held = [], 0
            for text, wanted in zip(batch.text, batch.wanted, strict=True):
                if held > 1 << 20:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
                rolling = RollingHash(np.frombuffer(text.encode(), dtype=np.uint8))
                for want in wanted:
                    start = want["at"] + np.arange(want["windows"])
                    hashes = rolling.of(start, start + length)
                    held += want["windows"]
                    parts = -(-want["kinds"] // GROUP_SPANS)
                    part = hashes % np.uint64(parts)
                    for k in range(parts) if parts == 1 else np.unique(part).tolist():
                        own = np.flatnonzero(part == k)
                        rows.append((want["seed"], int(k), want["span"], own.astype(np.uint8).tobytes(), hashes[own].tobytes()))
            yield pd.DataFrame(rows, columns=names)

    return run


def _shared_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows found in more than one span of a group; rows come sorted by group."""

    def compare(rows: list[tuple]) -> list[tuple]:
        every = np.frombuffer(b"".join(row[4] for row in rows), dtype=np.uint64)
        values, counts = np.unique(every, return_counts=True)
        twice = values[counts > 1]
        if not len(twice):
            return []
        ends = np.cumsum([len(row[3]) for row in rows])
        shared = np.isin(every, twice)
        found = []
        for row, end in zip(rows, ends, strict=True):
            own = shared[end - len(row[3]):end]
            if own.any():
                found.append((row[2], np.frombuffer(row[3], dtype=np.uint8)[own].tobytes()))
        return found

    group, rows = None, []
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False, name=None):
            if row[:2] != group:
                out += compare(rows) if len(rows) > 1 else []
                group, rows = row[:2], []
            rows.append(row)
        yield pd.DataFrame(out, columns=["span", "places"])
    yield pd.DataFrame(compare(rows) if len(rows) > 1 else [], columns=["span", "places"])


def repeated_windows(rows: DataFrame, length: int, batches: int = BATCHES) -> DataFrame:
    """Where repeated windows start in ``row, text``: a list ``repeats`` of ``at, windows, places`` for each row that has any.

    All ``windows`` from ``at`` on are repeated, or with ``places`` only those so many bytes on.
    """
    spark = rows.sparkSession

    def find(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            texts = chunk.text.tolist()
            for start, stop in slices(texts):
                found = spans(texts[start:stop], length)
                yield pd.DataFrame({"row": chunk.row.to_numpy()[start:stop][found.pop("text")], **found})

    folder = new_folder(spark, "suffixes")
    schema = "row long, at long, windows long, seed long, span long"
    (rows.mapInPandas(find, schema).withColumn("batch", F.pmod(F.xxhash64("row"), F.lit(batches)).cast("int"))
     .write.partitionBy("batch").parquet(folder))
    suffixes = spark.read.schema(f"{schema}, batch int").parquet(folder)

    index, matched = SuffixIndex(spark), None
    for batch in range(batches):
        found = index.add(suffixes.where(F.col("batch") == batch), last=batch + 1 == batches)
        matched = found if matched is None else matched.union(found)
    matched = stored(matched.distinct(), "repeated-seeds")  # a plain table, so that the join can split a common seed
    hits = stored(suffixes.drop("batch").join(matched, "seed"), "suffix-hits")

    kinds = stored(hits.groupBy("seed", "span").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at", "windows")).alias("home")), "spans")
    groups = kinds.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = stored(kinds.join(groups, "seed").groupBy(F.col("home.row").alias("row")).agg(
        F.collect_list(F.struct("seed", "span", "kinds", "home.at", "home.windows")).alias("wanted")), "spans-to-compare")
    texts = with_likely(rows, "row", wanted.select("row"), "likely").where("likely").select("row", "text")
    windows = texts.join(wanted, "row").dropDuplicates(["row"]).select("text", "wanted").mapInPandas(
        _window_rows(length), "seed long, part long, span long, places binary, hashes binary")
    shared = windows.repartition("seed", "part").sortWithinPartitions("seed", "part").mapInPandas(
        _shared_windows, "span long, places binary")
    # A span found twice is repeated as a whole; what its windows share with others adds nothing.
    whole = kinds.where("copies > 1").select("span", F.lit(None).cast("binary").alias("places"))
    partial = shared.join(kinds.where("copies = 1").select("span"), "span")
    return stored(hits.join(whole.union(partial), "span").groupBy("row").agg(
        F.collect_list(F.struct("at", "windows", "places")).alias("repeats")), "repeats")


def covered_bytes(size: int, length: int, repeats: list) -> np.ndarray:
    """Which of ``size`` bytes lie in a repeated window."""
    change = np.zeros(size + 1, dtype=np.int32)
    for repeat in repeats:
        if repeat["places"] is None:
            change[repeat["at"]] += 1
            change[repeat["at"] + repeat["windows"] - 1 + length] -= 1
        else:
            starts = repeat["at"] + np.frombuffer(repeat["places"], dtype=np.uint8).astype(np.int64)
            change[starts] += 1
            change[starts + length] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = 200, with_text: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    All strings are judged on the input, copies in the same document
    included, and every copy goes.  Returns ``doc_id, n_bytes, n_removed,
    n_spans, kept_sha256`` and, if asked for, ``kept_text``; a character cut
    through by a removed string is dropped from it whole.  ``length`` is 51 to
    305.  Null texts are empty; texts under ``length`` bytes stay as they are.
    Repeated rows are copies of each other.  Columns named in ``carry`` are
    returned as well, the others ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *carry).withColumn("row", F.xxhash64("doc_id", "text"))
    repeats = repeated_windows(rows.where(F.octet_length("text") >= length).select("row", "text"), length)
    likely = with_likely(rows, "row", repeats.select("row"), "likely")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text
    carried = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in carry)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, whole, found in zip(batch.doc_id, batch.text, batch.repeats, strict=True):
                data = np.frombuffer(whole.encode(), dtype=np.uint8)
                gone = covered_bytes(len(data), length, found if found is not None else [])
                kept = data[~gone].tobytes()
                starts = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((doc, len(data), int(gone.sum()), starts, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))[:5 + with_text])
            frame = pd.DataFrame(out, columns=[part.split(" ")[0] for part in schema.split(", ")])
            yield frame.assign(**{name: batch[name] for name in carry})

    untouched = likely.where("not likely").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), *[F.col("text").alias("kept_text")] * with_text, *carry)
    changed = likely.where("likely").join(repeats, "row", "left").select("doc_id", "text", "repeats", *carry).mapInPandas(
        cut, schema + carried)
    return untouched.union(changed)
