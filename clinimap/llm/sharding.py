"""Longest-processing-time assignment of document groups to shards."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from clinimap.llm.numbering import number_within
from clinimap.llm.storage import stored

ROW_OVERHEAD = 8  # bytes that each row takes besides its text


def longest_first(items: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Give each (name, size), largest first, to the shard with the least so far.

    Ties go to the lower name and the lower shard.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(items, key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 24, units_per_shard: int = 256) -> DataFrame:
    """Deal documents into shards of nearly equal size; equal texts stay together.

    Returns ``doc_id, size, text_crc32, shard, slot``.  A document's size is
    its UTF-8 bytes plus ``ROW_OVERHEAD``.  The scheduler's heap sees at most
    ``2 * shards * units_per_shard`` units whatever the corpus: each group of
    equal texts larger than one such share of all bytes is a unit; smaller
    groups are first bundled by a hash of their text.  The spread between
    shards is at most about one unit, unless one group exceeds a whole shard.

    Null and empty texts form one group.  Repeated rows are separate rows of
    one group.  Other columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("text_key"),
        ),
        "shard-rows",
    )
    units = shards * units_per_shard
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("group_size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(units)).cast("string")
    unit = F.when(F.col("group_size") * units > total, F.col("text_key")).otherwise(bundle)
    sizes = groups.groupBy(unit.alias("unit")).agg(F.sum("group_size").alias("unit_size")).collect()
    placed = longest_first([(row.unit, row.unit_size) for row in sizes], shards)
    # Both tables have at most `units` rows.
    schema = StructType([StructField("unit", StringType()), StructField("unit_shard", IntegerType())])
    alone = spark.createDataFrame([(k, v) for k, v in placed.items() if len(k) == 32], schema)
    bundled = spark.createDataFrame([(k, v) for k, v in placed.items() if len(k) < 32], schema)
    dealt = (
        rows.join(F.broadcast(alone.toDF("text_key", "own_shard")), "text_key", "left")
        .withColumn("unit", bundle)
        .join(F.broadcast(bundled), "unit", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "unit_shard").alias("shard"))
    )
    return number_within(dealt, "shard", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast(LongType()).alias("slot"))
