"""Bulk-synchronous best-fit packing of token pieces into fixed-length sequences.

Lengths are whole numbers up to the sequence length, so pieces and gaps sort
into at most that many classes.  Spark counts the pieces of each length and
ranks them within it.  Supersteps over the classes then match runs of ranks to
runs of sequences, longest pieces first: a run goes to the smallest gap that
holds it, ranks decide which piece gets which sequence, and the gaps shrink.
The schedule depends on lengths and counts, never on single documents; tasks
look their own pieces up in it.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.llm.numbering import number_within
from clinimap.llm.storage import stored
from clinimap.llm.tokens import encoder, slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut those longer than ``capacity``.

    All pieces of a cut document but the first have ``capacity`` ids.  A null
    text is an empty one: just the end id.  ``ids_crc32`` is the checksum of a
    piece's ids as little-endian unsigned 32-bit integers.
    """
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            texts = batch.text.tolist()
            for first, last in slices(texts):
                rows = []
                for doc, ids in zip(batch.doc_id[first:last].tolist(), encode(texts[first:last]), strict=True):
                    ids += end
                    count, at = len(ids) // 4, 0
                    for piece in range(-(-count // capacity)):
                        length = capacity if piece or count % capacity == 0 else count % capacity
                        rows.append((doc, piece, at, length, zlib.crc32(ids[4 * at:4 * (at + length)])))
                        at += length
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(cut, PIECES)


def match_runs(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Match pieces, given as counts by length, to sequences.

    Returns runs ``length, rank, count, sequence, offset``: pieces of
    ``length`` ranked ``rank`` to ``rank + count - 1`` go to as many
    sequences in a row, at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, count) with that gap
    order: list[int] = []  # the gaps that have runs, ascending
    opened, runs = 0, []

    def add(gap: int, run: tuple[int, int]) -> None:
        if gap not in gaps:
            gaps[gap] = []
            bisect.insort(order, gap)
        gaps[gap].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(order, length)  # the successor: smallest gap that holds the piece
            if at == len(order):
                new = -(-left // (capacity // length))
                add(capacity, (opened, new))
                opened += new
                continue
            gap = order[at]
            first, count = gaps[gap].pop()
            taken = min(left, count)
            if taken < count:
                gaps[gap].append((first + taken, count - taken))
            if not gaps[gap]:
                del gaps[gap], order[at]
            runs.append((length, rank, taken, first, capacity - gap))
            if gap > length:
                add(gap - length, (first, taken))
            rank, left = rank + taken, left - taken
    return pd.DataFrame(runs, columns=["length", "rank", "count", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    A sequence's pieces lie side by side from offset 0.  ``pieces`` has the
    columns of ``token_pieces``; repeated rows are packed as pieces of their
    own.  An empty table gives no rows.
    """
    rows = stored(pieces, "pieces")
    counts = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = match_runs(counts, capacity)
    keys = (runs["length"].to_numpy() << 40) + runs["rank"].to_numpy()
    order = np.argsort(keys)
    keys, sequences, offsets = keys[order], runs["sequence"].to_numpy()[order], runs["offset"].to_numpy()[order]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = (batch["length"].to_numpy() << 40) + batch["rank"].to_numpy()
            at = np.searchsorted(keys, own, side="right") - 1
            yield batch.drop(columns="rank").assign(sequence_id=sequences[at] + own - keys[at], offset=offsets[at])

    ranked = number_within(rows, "length", ["doc_id", "piece", "ids_crc32"], "rank")
    columns = [name.partition(" ")[0] for name in PIECES.split(", ")]
    return ranked.select(*columns, F.col("rank").cast("long").alias("rank")).mapInPandas(
        place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize documents and pack their pieces into as few sequences as best fit finds."""
    return pack(token_pieces(docs, tokenizer, capacity, end_id), capacity)
