"""Token archives: a corpus as compressed ids in document order, decodable block by block.

A task writes one or more files.  A file starts with a frequency table that all
its blocks share; each block holds whole documents and is preceded by their ids
and lengths.  The archive's ``blocks`` table says where each block lies and how
many ids of the file come before it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinimap.llm.rans import FrequencyTable, decode_block, encode_block
from clinimap.llm.storage import dealt, new_folder, open_folder
from clinimap.llm.tokens import encoder, slices

MAGIC = b"TOKRANS1"
BLOCK_IDS = 1 << 20  # a block ends with the document that reaches this many ids
FILE_IDS = 1 << 24  # so does a file; a task holds this many ids in memory
BLOCKS = "part long, path string, first_id long, ids long, at long, bytes long"


def _write_file(system, folder: str, base: str, part: int, docs: list[tuple[int, bytes]]) -> pd.DataFrame:
    """Write documents (id, token ids as bytes) as one file; returns its rows of the blocks table."""
    name = f"{part:012d}-{uuid.uuid4().hex}.tok"
    table = FrequencyTable.of(np.frombuffer(b"".join(ids for _, ids in docs), dtype=np.uint32))
    rows, first, start, held = [], 0, 0, 0
    with system.open_output_stream(f"{base}/{name}", compression=None) as out:
        out.write(MAGIC + table.to_bytes())
        for i, (_, ids) in enumerate(docs):
            held += len(ids) // 4
            if held < BLOCK_IDS and i + 1 < len(docs):
                continue
            group = docs[start:i + 1]
            index = zlib.compress(np.array([doc for doc, _ in group], dtype="<i8").tobytes()
                                  + np.array([len(ids) // 4 for _, ids in group], dtype="<i8").tobytes())
            body = encode_block(np.frombuffer(b"".join(ids for _, ids in group), dtype=np.uint32), table)
            data = struct.pack("<II", len(group), len(index)) + index + body
            rows.append((part, f"{folder}/{name}", first, held, out.tell(), len(data)))
            out.write(data)
            first, start, held = first + held, i + 1, 0
    return pd.DataFrame(rows, columns=["part", "path", "first_id", "ids", "at", "bytes"])


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in ascending doc_id order.

    Returns the archive's blocks table.  A null text is an empty one, which
    leaves just the end id.  Repeated doc_ids are written one after the
    other.  An empty table gives no blocks.  Other columns are ignored.
    Files of tasks that were lost aren't in the table and are never read.
    """
    folder, end = new_folder(docs.sparkSession, "tokens"), np.uint32(end_id).tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        encode, files, held, waiting = encoder(tokenizer).encode, 0, 0, []
        part = TaskContext.get().partitionId() << 20
        for batch in batches:
            texts = batch.text.tolist()
            for start, stop in slices(texts):
                for doc, ids in zip(batch.doc_id[start:stop], encode(texts[start:stop]), strict=True):
                    waiting.append((doc, ids + end))
                    held += len(ids) // 4 + 1
                    if held >= FILE_IDS:
                        yield _write_file(system, folder, base, part + files, waiting)
                        files, held, waiting = files + 1, 0, []
        if waiting:
            yield _write_file(system, folder, base, part + files, waiting)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                          ).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, BLOCKS).write.parquet(f"{folder}/blocks")
    return docs.sparkSession.read.schema(BLOCKS).parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    """Decode an archive in parallel by block.

    Returns ``doc_id, start, ids``: ``start`` counts the ids of all documents
    before; ``ids`` are little-endian unsigned 32-bit integers.
    """
    # One row a file here: files hold FILE_IDS ids, so even a very large archive has few.
    files = blocks.groupBy("part").agg(F.sum("ids").alias("file_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("file_ids").over(before), F.lit(0)).alias("file_start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = {}
        for row in (row for batch in batches for row in batch.itertuples()):
            system, path = open_folder(row.path)
            with system.open_input_file(path) as source:
                if path not in tables:
                    head = source.read_at(len(MAGIC) + 12, 0)
                    if head[:len(MAGIC)] != MAGIC:
                        raise ValueError(f"{path} isn't a token archive")
                    size = struct.unpack_from("<III", head, len(MAGIC))[2]
                    tables = {path: FrequencyTable.from_bytes(source.read_at(12 + size, len(MAGIC)))}
                data = source.read_at(row.bytes, row.at)
            count, size = struct.unpack_from("<II", data)
            index = np.frombuffer(zlib.decompress(data[8:8 + size]), dtype="<i8")
            ids = decode_block(data[8 + size:], tables[path]).tobytes()
            ends = np.cumsum(index[count:])
            begins = ends - index[count:]
            yield pd.DataFrame({
                "doc_id": index[:count], "start": begins + (row.file_start + row.first_id),
                "ids": [ids[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]})

    return (dealt(blocks.join(starts, "part"), "path", "at").sortWithinPartitions("path", "at")
            .mapInPandas(read, "doc_id long, start long, ids binary"))
