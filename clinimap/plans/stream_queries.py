"""Streaming queries run to completion over the tables available now.

Each stream keeps its checkpoint and outputs in a folder derived from its
source path below the shared checkpoint folder, so running a query again
resumes from its checkpoint: nothing is lost or repeated, and the final
result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinimap.session import durable_dir
from clinimap.streaming.harvest_stream import page_records_stream
from clinimap.streaming.registry_stream import current_registry, silver_upsert
from clinimap.streaming.search_stream import search_counts_stream


def stream_current_registry(spark: SparkSession, root: str) -> DataFrame:
    return current_registry(spark, f"{root}/registry_records.parquet", durable_dir(spark, "stream-current_registry", root))


def stream_silver_upsert(spark: SparkSession, root: str) -> DataFrame:
    return silver_upsert(spark, f"{root}/registry_records.parquet", durable_dir(spark, "stream-silver_upsert", root))[0]


def stream_harvest_page_records(spark: SparkSession, root: str) -> DataFrame:
    return page_records_stream(spark, f"{root}/harvest_pages.parquet", durable_dir(spark, "stream-harvest_pages", root))


def stream_search_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    return search_counts_stream(spark, f"{root}/search_requests.parquet", durable_dir(spark, "stream-search_counts", root))


STREAM_SEARCH_COUNTS_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests)
SELECT date_trunc('hour', requested_at) AS window_start, channel, count(*) AS requests,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS with_origin,
       count(*) FILTER (WHERE q IS NOT NULL AND trim(q) <> '') AS with_text
FROM r GROUP BY ALL
"""
