"""Streaming jobs over arriving registry records.

* :func:`current_registry` keeps the current record of every provider with
  a stateful streaming aggregation (``max_by`` on the extract time), so a
  late row of an older extract never replaces a newer one.
* :func:`silver_upsert` maintains silver from the stream.  Silver rows of a
  provider depend only on that provider's rows across extracts, so each
  micro-batch lands its rows (bucketed by provider number), replays the
  history of just the providers it touched, and replaces their silver and
  quarantine rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinimap.operators.registry import filter_primary_specialty, latest_per_key
from clinimap.plans.layers import QUARANTINE
from clinimap.plans.refine_flow import history_from_registry
from clinimap.schemas import REGISTRY_RECORD, SILVER
from clinimap.streaming.sinks import BatchLog, BucketedLanding, ReplacingSink, read_stream

RECORD_COLUMNS = [f.name for f in REGISTRY_RECORD.fields]


def current_registry(spark: SparkSession, source: str, out: str, pattern: str = "*.parquet",
                     max_files: int | None = None) -> DataFrame:
    """Run the current-records stream over everything available; return the current records."""
    updates = BatchLog(spark, f"{out}/updates", REGISTRY_RECORD)
    latest = (read_stream(spark, REGISTRY_RECORD, source, pattern, max_files)
              .groupBy("number")
              .agg(F.max_by(F.struct(*RECORD_COLUMNS), "extracted_at").alias("r"))
              .select("r.*"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch_id, batch)

    query = (latest.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_per_key(updates.read(), ("number",), "extracted_at").select(*RECORD_COLUMNS)


def silver_upsert(spark: SparkSession, source: str, out: str, pattern: str = "*.parquet",
                  max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Maintain silver and its quarantine from the stream; return both after all available input."""
    landing = BucketedLanding(spark, f"{out}/landing", REGISTRY_RECORD, ["number"])
    silver_sink = ReplacingSink(spark, f"{out}/silver", T.StructType([
        T.StructField("number", T.StringType()), *SILVER.fields]), ["number"])
    quarantine_sink = ReplacingSink(spark, f"{out}/quarantine", T.StructType([
        T.StructField("number", T.StringType()), *QUARANTINE.fields]), ["number"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Records outside the specialty never change silver, which keeps what it once accepted.
        batch = filter_primary_specialty(batch)
        landing.write(batch_id, batch)
        touched = batch.select("number").distinct()
        rows = landing.rows_for(touched)
        hist = history_from_registry(rows).pinned()
        silver_rows = hist.silver().withColumn("number", F.col("npi"))
        rejected = hist.rejected.withColumn("number", F.col("npi"))
        silver_sink.write(batch_id, silver_rows, touched)
        quarantine_sink.write(batch_id, rejected, touched)

    query = (read_stream(spark, REGISTRY_RECORD, source, pattern, max_files).writeStream
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    return silver_sink.read().drop("number"), quarantine_sink.read().drop("number")
