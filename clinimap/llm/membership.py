"""A bounded broadcast filter that spares most rows a shuffle before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23  # the filter has 2**BITS bits, in at most 2**BITS / 64 broadcast rows


def with_likely(rows: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false only if ``key`` (a long) is surely not in the single column of ``keys``.

    The filter's size is fixed, so with very many keys it lets more other rows
    through; a join must still decide.
    """
    at = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << BITS))
    own = keys.toDF("_key").select(at("_key").alias("_at"))
    one = F.lit(1).cast("long")
    words = own.groupBy(F.shiftright("_at", 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", one, F.pmod("_at", F.lit(64)).cast("int"))).alias("_bits"))
    bit = F.call_function("shiftright", F.col("_bits"), F.pmod(at(key), F.lit(64)).cast("int")).bitwiseAND(one) == 1
    return (rows.withColumn("_word", F.shiftright(at(key), 6)).join(F.broadcast(words), "_word", "left")
            .withColumn(name, F.coalesce(bit, F.lit(False))).drop("_word", "_bits"))
