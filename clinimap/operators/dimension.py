"""The provider dimension: each provider's attributes as periods of validity.

A registry row says how a provider was described in one extract.  Consecutive
rows with equal attributes form a period, which lasts until the next begins.
The stored table keeps the extracts that each period was seen in, so a late row
can split a period or join two without the registry being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinimap.functions.text import standardize_text
from clinimap.operators.registry import distinct_records

ADDRESS = ("address_1", "city", "state", "postal_code")
ATTRIBUTES = ("enumeration_type", "first_name", "last_name", "organization_name", "primary_code", *ADDRESS)
COLUMNS = ("number", "version", *ATTRIBUTES, "valid_from", "valid_to")


def provider_attributes(registry: DataFrame) -> DataFrame:
    """``number, extracted_at`` and the attributes of every registry row, copies once.

    The specialty is the first that is marked primary, the address the first
    practice location; without one they are null.
    """
    primary = F.get(F.filter("taxonomies", lambda t: F.coalesce(t["primary"], F.lit(False))), F.lit(0))
    practice = F.get(F.filter("addresses", lambda a: standardize_text(a["address_purpose"], upper=True) == "LOCATION"), F.lit(0))
    rows = distinct_records(registry).withColumn("practice", practice)
    return rows.select(
        "number", "extracted_at", "enumeration_type", "basic.first_name", "basic.last_name", "basic.organization_name",
        primary["code"].alias("primary_code"),
        *[standardize_text(F.col("practice")[c], upper=c in ("city", "state")).alias(c) for c in ADDRESS])


def validity_periods(rows: DataFrame) -> DataFrame:
    """Periods of the attributes in ``rows``, with the extracts ``seen`` in each; one row per number and extract is expected."""
    in_order = Window.partitionBy("number").orderBy("extracted_at")
    now = F.struct(*ATTRIBUTES)
    begins = F.lag(F.lit(True)).over(in_order).isNull() | ~now.eqNullSafe(F.lag(now).over(in_order))
    numbered = rows.withColumn("begins", begins.cast("int")).withColumn("version", F.sum("begins").over(in_order).cast("int"))
    periods = numbered.groupBy("number", "version", *ATTRIBUTES).agg(
        F.min("extracted_at").alias("valid_from"), F.sort_array(F.collect_list("extracted_at")).alias("seen"))
    next_begin = F.lead("valid_from").over(Window.partitionBy("number").orderBy("version"))
    return periods.withColumn("valid_to", next_begin).select(*COLUMNS, "seen")


def apply_rows(dimension: DataFrame, rows: DataFrame) -> DataFrame:
    """The dimension after further rows of any extract, late ones included; only the providers they name are derived anew.

    A row for an extract that the provider already has is a copy and changes nothing.
    """
    touched = rows.select("number").distinct()
    known = dimension.join(touched, "number", "left_semi").select("number", F.explode("seen").alias("extracted_at"), *ATTRIBUTES)
    new = rows.select("number", "extracted_at", *ATTRIBUTES).join(known, ["number", "extracted_at"], "left_anti")
    return dimension.join(touched, "number", "left_anti").unionByName(validity_periods(known.unionByName(new)))
