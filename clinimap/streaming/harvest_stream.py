"""Streaming record extraction from harvest pages as they are captured.

Pages of a shard may arrive in any order and more than once, and a late
error page cuts pages that were already emitted.  Each micro-batch therefore
lands its pages, recomputes the records of just the (run, shard) pairs it
touched from every landed page, and replaces those pairs' records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinimap.operators.harvest import MAX_RECORDS, SHARD, page_records
from clinimap.schemas import HARVEST_PAGES, HARVEST_RECORD
from clinimap.streaming.sinks import BucketedLanding, ReplacingSink, read_stream

RECORD_ROW = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("shard_rank", T.IntegerType()),
    T.StructField("skip", T.IntegerType()), T.StructField("position", T.IntegerType()),
    *HARVEST_RECORD.fields,
])


def page_records_stream(spark: SparkSession, source: str, out: str, pattern: str = "*.parquet",
                        max_files: int | None = None, max_records: int = MAX_RECORDS) -> DataFrame:
    """Run the page stream over everything available; return the records of all kept pages."""
    landing = BucketedLanding(spark, f"{out}/landing", HARVEST_PAGES, list(SHARD))
    records = ReplacingSink(spark, f"{out}/records", RECORD_ROW, SHARD)

    def sink(batch: DataFrame, batch_id: int) -> None:
        landing.write(batch_id, batch)
        touched = batch.select(*SHARD).distinct()
        pages = landing.rows_for(touched)
        records.write(batch_id, page_records(pages, max_records), touched)

    query = (read_stream(spark, HARVEST_PAGES, source, pattern, max_files).writeStream
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    return records.read()
