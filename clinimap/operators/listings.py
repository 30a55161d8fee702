"""Registry numbers for listings that carry only a name and an address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinimap.functions.text import clean_address_text, full_name, zip5
from clinimap.operators.staging import flatten_addresses

# What a listing and a provider must share besides the name, strictest first.
LEVELS = {"address": ("addr1", "city", "state", "zip5"), "zip": ("zip5",), "city": ("city", "state")}


def _first_filled(first: Column, second: Column) -> Column:
    return F.when(F.coalesce(first, F.lit("")) != "", first).otherwise(second)


def _cleaned(name: Column, street: str, postal_code: str) -> list[Column]:
    return [clean_address_text(name).alias("name"), clean_address_text(street).alias("addr1"), clean_address_text("city").alias("city"),
            F.upper(F.trim("state")).alias("state"), zip5(postal_code).alias("zip5")]


def known_practices(registry: DataFrame) -> DataFrame:
    """Every name and practice address a provider number ever had, cleaned; malformed numbers are left out."""
    records = registry.where(F.col("number").rlike(r"^[0-9]{10}\z")).withColumn(
        "name", _first_filled(full_name("basic.first_name", "basic.last_name"), F.col("basic.organization_name")))
    addresses = flatten_addresses(records, ("name",)).where("address_purpose = 'LOCATION'")
    return addresses.select("number", *_cleaned(F.col("name"), "address_1", "postal_code")).distinct()


def identify_listings(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """``export_id, position, level, candidates, number`` for every harmonized listing.

    ``level`` is the strictest one at which any provider fits, else 'none'.
    The number is given only if a single provider fits there.  Null and empty values fit nothing.
    """
    known = known_practices(registry)
    found = listings.select("export_id", "position", *_cleaned(_first_filled(F.col("name"), F.col("org")), "addr1", "zip"))
    for level, shared in LEVELS.items():
        keys = ["name", *shared]
        filled = F.lit(True)
        for key in keys:
            filled = filled & (F.col(key) != "")
        # One row for each name and place, so that common names don't multiply the listings.
        fits = known.where(filled).groupBy(*keys).agg(
            F.struct(F.lit(level).alias("level"), F.countDistinct("number").alias("candidates"), F.min("number").alias("number")).alias(f"_{level}"))
        found = found.join(fits, keys, "left")
    best = F.coalesce(*[F.col(f"_{level}") for level in LEVELS])
    return found.withColumn("best", best).select(
        "export_id", "position", F.coalesce("best.level", F.lit("none")).alias("level"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.number")).alias("number"))
