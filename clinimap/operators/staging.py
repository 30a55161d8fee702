"""Flatten nested registry records into the staging taxonomy and address tables.

Each function takes records that are unique per provider number within a
batch; ``batch`` names extra key columns (such as ``extracted_at``) so that
many extracts can be staged side by side in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinimap.functions.text import standardize_text

TAXONOMY_KEY = ("number", "taxonomy_code", "is_primary")
ADDRESS_KEY = ("number", "address_1", "postal_code", "address_purpose")
ADDRESS_FIELDS = ("address_1", "address_2", "city", "state", "postal_code", "address_purpose")
UPPER_FIELDS = {"city", "state", "address_purpose"}


def keep_first_position(df: DataFrame, keys: Sequence[str], position: str = "position") -> DataFrame:
    """One row per key (nulls grouping together): the lowest array position.

    The keys always include the provider number, so rows are already
    clustered by number after flattening one record; the window adds no
    data-dependent skew since a key never spans providers.
    """
    w = Window.partitionBy(*keys).orderBy(position)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def flatten_taxonomies(records: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """One row per taxonomy element with its 0-based position; empty arrays give none."""
    # The provider's names ride inside each exploded element rather than
    # beside the generator, which keeps nested-field pruning of ``basic``
    # stable when later filters are pushed through staging windows.
    elements = F.transform("taxonomies", lambda t, i: F.struct(
        i.alias("position"), F.col("basic.first_name").alias("first_name"),
        F.col("basic.last_name").alias("last_name"), t["code"].alias("code"), t["desc"].alias("desc"),
        t["primary"].alias("primary"), t["state"].alias("state"), t["license"].alias("license")))
    exploded = records.select(*batch, "number", "enumeration_type", F.explode(elements).alias("t"))
    return exploded.select(*batch, "number", "t.position", "enumeration_type", "t.first_name", "t.last_name",
                           "t.code", "t.desc", "t.primary", "t.state", "t.license")


def stage_taxonomies(cohort: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Staging taxonomy rows: one per (number, code, primary flag), untrimmed."""
    flat = flatten_taxonomies(cohort, batch).select(
        *batch, "number", "position", "first_name", "last_name",
        F.col("code").alias("taxonomy_code"), F.col("desc").alias("specialty"),
        F.col("primary").alias("is_primary"))
    return (keep_first_position(flat, [*batch, *TAXONOMY_KEY])
            .select(*batch, "number", "first_name", "last_name", "taxonomy_code", "specialty", "is_primary"))


NAME_FIELDS = ("first_name", "last_name")


def flatten_addresses(records: DataFrame, batch: Sequence[str] = (), extra: Sequence[str] = (),
                      names: bool = False) -> DataFrame:
    """One row per address element, standardized: spaces trimmed, city/state/purpose upper-cased.

    ``extra`` lists further address fields carried unchanged; ``names``
    carries the record's first and last name into every row.
    """
    carried_names = [F.col(f"basic.{n}").alias(n) for n in NAME_FIELDS] if names else []
    elements = F.transform("addresses", lambda a, i: F.struct(
        i.alias("position"), *carried_names,
        *[standardize_text(a[f], upper=f in UPPER_FIELDS).alias(f) for f in ADDRESS_FIELDS],
        *[a[f].alias(f) for f in (*extra, "latitude", "longitude")]))
    exploded = records.select(*batch, "number", F.explode(elements).alias("a"))
    return exploded.select(*batch, "number", "a.*")


def stage_addresses(cohort: DataFrame, batch: Sequence[str] = (), names: bool = False) -> DataFrame:
    """Staging address rows: one per (number, street, postal code, purpose).

    Suite, city, state and coordinates are outside the key, so a second
    suite at one street is dropped; the survivor is the earliest element.
    ``names`` keeps the provider's names on each row (for the directory).
    """
    flat = flatten_addresses(cohort, batch, names=names)
    kept = [*NAME_FIELDS] if names else []
    return (keep_first_position(flat, [*batch, *ADDRESS_KEY])
            .select(*batch, "number", *ADDRESS_FIELDS, "latitude", "longitude", *kept))


def registry_taxonomies(current: DataFrame) -> DataFrame:
    """Every taxonomy element of the given records, unchanged and not deduplicated."""
    return flatten_taxonomies(current).select(
        "number", "position", "enumeration_type", "code", "desc", "primary", "state", "license")


def registry_addresses(current: DataFrame) -> DataFrame:
    """Every address element of the given records, standardized, not deduplicated."""
    return flatten_addresses(current, extra=("telephone_number",)).select(
        "number", "position", *ADDRESS_FIELDS, "telephone_number", "latitude", "longitude")
