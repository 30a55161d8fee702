"""Hourly search traffic from the request log stream.

Copies of a request are dropped with streaming deduplication on
``request_id`` and requests are counted per (hour, channel) with a stateful
aggregation in update mode, so a late-logged request still lands in its own
hour.  Without a lateness bound the deduplication state keeps every request
id; ``late_tolerance`` bounds it with a watermark for deployments that can
accept dropping rows later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinimap.functions.text import strip_whitespace
from clinimap.schemas import SEARCH_REQUESTS
from clinimap.streaming.sinks import BATCH_COL, BatchLog, read_stream

COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("channel", T.StringType()),
    T.StructField("requests", T.LongType()), T.StructField("with_origin", T.LongType()),
    T.StructField("with_text", T.LongType()),
])


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Distinct requests per hour and channel, with an origin, and with search text."""
    origin = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    text = F.col("q").isNotNull() & (strip_whitespace("q") != "")
    # The UTC hour, whatever the session time zone: epoch seconds floored to whole hours.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / 3600) * 3600)
    return (requests.groupBy(hour.alias("window_start"), "channel")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(origin, 1)).alias("with_origin"),
                 F.count(F.when(text, 1)).alias("with_text")))


def search_counts_stream(spark: SparkSession, source: str, out: str, pattern: str = "*.parquet",
                         max_files: int | None = None, late_tolerance: str | None = None) -> DataFrame:
    """Run the hourly counts stream over everything available; return the final counts."""
    updates = BatchLog(spark, f"{out}/updates", COUNTS)
    stream = read_stream(spark, SEARCH_REQUESTS, source, pattern, max_files)
    if late_tolerance:
        unique = stream.withWatermark("requested_at", late_tolerance).dropDuplicatesWithinWatermark(["request_id"])
    else:
        unique = stream.dropDuplicates(["request_id"])
    counts = hourly_counts(unique)

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch_id, batch.select(*[f.name for f in COUNTS.fields]))

    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    log = updates.read()
    latest = log.groupBy("window_start", "channel").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return log.join(latest, ["window_start", "channel", BATCH_COL]).select(*[f.name for f in COUNTS.fields])
