"""Bronze reload, address refinement into silver candidates, and data-quality rules.

Functions accept ``batch`` key columns (for instance ``extracted_at``) so
that every monthly extract can be refined side by side in one job; rules
such as key uniqueness are then checked within each batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinimap.functions.hashing import address_key, source_hash
from clinimap.functions.text import clean_address_text, rtrim_spaces, zip5

BRONZE_FIELDS = ("npi", "first_name", "last_name", "address_1", "address_2", "city", "state",
                 "postal_code", "latitude", "longitude")
CANDIDATE_FIELDS = ("npi", "first_name", "last_name", "addr1", "addr2", "city", "state", "zip5",
                    "address_key", "lat", "lon", "source_hash")

# Declared column widths (characters, trailing spaces ignored) of each layer.
STAGE_TAXONOMY_WIDTHS = {"number": 20, "first_name": 200, "last_name": 200, "taxonomy_code": 20,
                         "specialty": 255}
STAGE_ADDRESS_WIDTHS = {"number": 20, "address_1": 255, "address_2": 255, "city": 120, "state": 10,
                        "postal_code": 20, "address_purpose": 20}
BRONZE_WIDTHS = {"npi": 12, "first_name": 64, "last_name": 64, "address_1": 128, "address_2": 128,
                 "city": 64, "state": 2, "postal_code": 10}
SILVER_WIDTHS = {"npi": 10, "first_name": 64, "last_name": 64, "addr1": 128, "addr2": 128, "city": 64,
                 "state": 2, "zip5": 5, "address_key": 256}
SILVER_REQUIRED = ("npi", "addr1", "city", "state", "zip5", "address_key", "source_hash")


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(microsecond=0)).cast("timestamp")


def reload_bronze_rows(taxonomies: DataFrame, addresses: DataFrame, run_ts,
                       batch: Sequence[str] = ()) -> DataFrame:
    """Primary taxonomies (any code) joined to practice locations in any state.

    One row per distinct provider and address, stamped ``ingested_at = run_ts``
    (a timestamp, or a column such as the extract time when batched).  The
    taxonomy side is reduced to distinct (number, names) before the join, so
    a provider with two primary codes does not fan out.
    """
    people = (taxonomies.filter(F.col("is_primary"))
              .select(*batch, "number", "first_name", "last_name").distinct())
    places = addresses.filter(F.col("address_purpose") == "LOCATION").select(
        *batch, "number", "address_1", "address_2", "city", "state", "postal_code", "latitude", "longitude")
    joined = people.join(places, [*batch, "number"]).withColumnRenamed("number", "npi")
    return joined.select(*batch, *BRONZE_FIELDS).distinct().withColumn("ingested_at", _ts(run_ts))


def refine_bronze(bronze: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Silver candidates: cleaned address text, five-digit ZIP, address key and source hash.

    Rows without a street are dropped (an empty street passes) and the rest
    are made distinct over every column but the load time.  The hash covers
    the original address fields, before cleaning.
    """
    src = bronze.filter(F.col("address_1").isNotNull()).select(*batch, *BRONZE_FIELDS).distinct()
    clean = src.select(
        *batch, "npi", "first_name", "last_name",
        clean_address_text("address_1").alias("addr1"),
        clean_address_text("address_2").alias("addr2"),
        clean_address_text("city").alias("city_clean"),
        F.upper(F.trim("state")).alias("state_clean"),
        zip5("postal_code").alias("zip5"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        source_hash("address_1", "address_2", "city", "state", "postal_code").alias("source_hash"))
    return clean.select(
        *batch, "npi", "first_name", "last_name", "addr1", "addr2",
        F.col("city_clean").alias("city"), F.col("state_clean").alias("state"), "zip5",
        address_key("addr1", "city_clean", "state_clean", "zip5").alias("address_key"),
        "lat", "lon", "source_hash")


def with_rule_violations(candidates: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Add ``rules``: the silver rules each candidate breaks (empty when accepted).

    'required', 'width', 'coordinates', and 'duplicate_key' for every
    candidate of a (batch, npi, address_key) group but its survivor: the
    lowest source hash bytewise, then the lowest remaining columns, nulls last.
    """
    required = F.lit(False)
    for c in SILVER_REQUIRED:
        required = required | F.col(c).isNull()
    width = F.lit(False)
    for c, n in SILVER_WIDTHS.items():
        width = width | F.coalesce(F.length(rtrim_spaces(c)) > n, F.lit(False))
    lat, lon = F.col("lat"), F.col("lon")
    coords = (lat.isNotNull() & ~lat.between(-90, 90)) | (lon.isNotNull() & ~lon.between(-180, 180))
    survivor_order = [F.col(c).asc_nulls_last() for c in
                      ("source_hash", "first_name", "last_name", "addr1", "addr2", "city", "state", "zip5",
                       "lat", "lon")]
    w = Window.partitionBy(*batch, "npi", "address_key").orderBy(*survivor_order)
    duplicate = F.row_number().over(w) > 1
    rules = F.array_compact(F.array(
        F.when(required, F.lit("required")), F.when(width, F.lit("width")),
        F.when(coords, F.lit("coordinates")), F.when(duplicate, F.lit("duplicate_key"))))
    return candidates.withColumn("rules", rules)


def rejected_rows(flagged: DataFrame) -> DataFrame:
    """One row per (candidate, broken rule)."""
    return flagged.select(*[c for c in flagged.columns if c != "rules"], F.explode("rules").alias("rule"))


def accepted_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.size("rules") == 0).drop("rules")


def validate_candidates(candidates: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Every candidate that breaks a silver rule, once per rule broken."""
    return rejected_rows(with_rule_violations(candidates, batch))


def layer_width_violations(layer: str, df: DataFrame, widths: dict[str, int], number_col: str) -> DataFrame:
    """Values longer than their declared width, one row per (row, column).

    ``length`` is what the width limits: the characters before any trailing spaces.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in widths])
    limits = F.create_map(*[x for c, n in widths.items() for x in (F.lit(c), F.lit(n))])
    exploded = df.select(F.col(number_col).alias("number"), F.explode(cells).alias("cell"))
    length = F.length(rtrim_spaces(F.col("cell.value")))
    return (exploded.filter(F.col("cell.value").isNotNull() & (length > limits[F.col("cell.column_name")]))
            .select(F.lit(layer).alias("layer"), "number", "cell.column_name", "cell.value",
                    length.cast("int").alias("length")))


def check_layer_widths(taxonomies: DataFrame, addresses: DataFrame, bronze: DataFrame) -> DataFrame:
    return (layer_width_violations("taxonomy", taxonomies, STAGE_TAXONOMY_WIDTHS, "number")
            .unionByName(layer_width_violations("address", addresses, STAGE_ADDRESS_WIDTHS, "number"))
            .unionByName(layer_width_violations("bronze", bronze, BRONZE_WIDTHS, "npi")))


def distinct_ignore_case(bronze: DataFrame) -> DataFrame:
    """Bronze rows deduplicated as a case-insensitive, trailing-blank-insensitive collation would.

    Names and street lines group on ``upper(rtrim(c))``; the least row by all
    columns (binary, nulls last) represents each group.
    """
    folded = [F.upper(rtrim_spaces(c)) for c in ("first_name", "last_name", "address_1", "address_2")]
    keys = [F.col("npi"), *folded, *[F.col(c) for c in ("city", "state", "postal_code", "latitude", "longitude")]]
    order = [F.col(c).asc_nulls_last() for c in (*BRONZE_FIELDS, "ingested_at")]
    w = Window.partitionBy(*keys).orderBy(*order)
    return bronze.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
