"""Explicit schemas of the inputs and layers.

Reading with a declared schema avoids inference jobs, keeps column order
stable and lets a JSON file holding ``[]`` still produce every column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
COORD = T.DecimalType(9, 6)

BASIC = T.StructType([
    T.StructField("first_name", S), T.StructField("last_name", S),
    T.StructField("middle_name", S), T.StructField("credential", S),
    T.StructField("organization_name", S), T.StructField("last_updated", S),
])

TAXONOMY = T.StructType([
    T.StructField("code", S), T.StructField("desc", S),
    T.StructField("primary", T.BooleanType()), T.StructField("state", S),
    T.StructField("license", S),
])

ADDRESS = T.StructType([
    T.StructField("address_1", S), T.StructField("address_2", S),
    T.StructField("city", S), T.StructField("state", S),
    T.StructField("postal_code", S), T.StructField("address_purpose", S),
    T.StructField("telephone_number", S),
    T.StructField("latitude", COORD), T.StructField("longitude", COORD),
])

# One nested registry record per provider and monthly extract.
REGISTRY_RECORD = T.StructType([
    T.StructField("number", S), T.StructField("enumeration_type", S),
    T.StructField("basic", BASIC),
    T.StructField("taxonomies", T.ArrayType(TAXONOMY)),
    T.StructField("addresses", T.ArrayType(ADDRESS)),
    T.StructField("extracted_at", T.TimestampType()),
])

# The record shape kept from a harvested search page.
HARVEST_BASIC = T.StructType([T.StructField("first_name", S), T.StructField("last_name", S)])
HARVEST_TAXONOMY = T.StructType([
    T.StructField("code", S), T.StructField("desc", S), T.StructField("primary", T.BooleanType()),
])
HARVEST_ADDRESS = T.StructType([
    T.StructField("address_1", S), T.StructField("address_2", S),
    T.StructField("city", S), T.StructField("state", S),
    T.StructField("postal_code", S), T.StructField("address_purpose", S),
])
HARVEST_RECORD = T.StructType([
    T.StructField("number", S), T.StructField("enumeration_type", S),
    T.StructField("basic", HARVEST_BASIC),
    T.StructField("taxonomies", T.ArrayType(HARVEST_TAXONOMY)),
    T.StructField("addresses", T.ArrayType(HARVEST_ADDRESS)),
])

# A page body: {"result_count": n, "results": [record, ...]}.
HARVEST_BODY = T.StructType([
    T.StructField("result_count", T.LongType()),
    T.StructField("results", T.ArrayType(HARVEST_RECORD)),
])

HARVEST_SHARDS = T.StructType([
    T.StructField("shard_rank", T.IntegerType()), T.StructField("state", S),
    T.StructField("city", S),
])

HARVEST_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("shard_rank", T.IntegerType()),
    T.StructField("state", S), T.StructField("city", S),
    T.StructField("skip", T.IntegerType()), T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("body", S),
])

DIRECTORY_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("exported_at", T.TimestampType()),
    T.StructField("source", S), T.StructField("body", S),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("channel", S), T.StructField("q", S),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("radius", T.DoubleType()), T.StructField("page_limit", T.IntegerType()),
    T.StructField("page_offset", T.LongType()), T.StructField("max_miles", S),
    T.StructField("export_id", T.LongType()),
])

TABLE_SCHEMAS = {
    "registry_records": REGISTRY_RECORD,
    "harvest_shards": HARVEST_SHARDS,
    "harvest_pages": HARVEST_PAGES,
    "directory_exports": DIRECTORY_EXPORTS,
    "search_requests": SEARCH_REQUESTS,
}

# Staging, bronze and silver layouts.
STAGE_TAXONOMY = T.StructType([
    T.StructField("number", S), T.StructField("first_name", S), T.StructField("last_name", S),
    T.StructField("taxonomy_code", S), T.StructField("specialty", S),
    T.StructField("is_primary", T.BooleanType()),
])

STAGE_ADDRESS = T.StructType([
    T.StructField("number", S), T.StructField("address_1", S), T.StructField("address_2", S),
    T.StructField("city", S), T.StructField("state", S), T.StructField("postal_code", S),
    T.StructField("address_purpose", S),
    T.StructField("latitude", COORD), T.StructField("longitude", COORD),
])

BRONZE = T.StructType([
    T.StructField("npi", S), T.StructField("first_name", S), T.StructField("last_name", S),
    T.StructField("address_1", S), T.StructField("address_2", S), T.StructField("city", S),
    T.StructField("state", S), T.StructField("postal_code", S),
    T.StructField("latitude", COORD), T.StructField("longitude", COORD),
    T.StructField("ingested_at", T.TimestampType()),
])

SILVER = T.StructType([
    T.StructField("npi", S), T.StructField("first_name", S), T.StructField("last_name", S),
    T.StructField("addr1", S), T.StructField("addr2", S), T.StructField("city", S),
    T.StructField("state", S), T.StructField("zip5", S), T.StructField("address_key", S),
    T.StructField("lat", COORD), T.StructField("lon", COORD),
    T.StructField("source_hash", T.BinaryType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType()),
])

DIRECTORY = T.StructType([
    *[T.StructField(c, S) for c in ("first_name", "last_name", "name", "addr1", "city", "state", "zip")],
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
])

# Rows of every layer after each extract.
REFRESH_REPORT = T.StructType([
    T.StructField("extracted_at", T.TimestampType()),
    *[T.StructField(c, T.LongType()) for c in
      ("staged_taxonomies", "staged_addresses", "bronze_rows", "silver_rows", "directory_rows")],
])

SILVER_COLUMNS = [f.name for f in SILVER.fields]
