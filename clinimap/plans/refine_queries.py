"""Refine and silver queries: bronze reload, candidates, rules, silver history and its audits.

Every function takes ``(spark, root)``, ``root`` being the folder holding the
input tables.  The current-records queries reload bronze at the time of the
newest extract; the history queries replay every extract in time order, each
stamped with its own extract time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimap.operators import refine, silver
from clinimap.operators.graph import connected_components
from clinimap.operators.ranking import with_global_rank
from clinimap.plans import refine_job
from clinimap.plans.layers import Layers
from clinimap.plans.refine_flow import history, latest_extract
from clinimap.plans.staging_flow import staged

# Default as-of time of the silver time-travel query: the end of the first year of extracts.
AS_OF = "2024-12-31T23:59:59Z"


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    s = staged(spark, root)
    return refine.reload_bronze_rows(s.taxonomies, s.addresses, latest_extract(s.registry))


def reload_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of bronze: committed as the bronze table's new version and returned."""
    layers = Layers.of(spark, root)
    layers.prepare()
    table = layers.table("bronze/provider")
    version = table.write(bronze_rows(spark, root))
    return table.read(version)


def refine_bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    return refine.refine_bronze(bronze_rows(spark, root))


def validate_silver_candidates(spark: SparkSession, root: str) -> DataFrame:
    return refine.validate_candidates(refine.refine_bronze(bronze_rows(spark, root)))


def check_layer_widths(spark: SparkSession, root: str) -> DataFrame:
    s = staged(spark, root)
    bronze = refine.reload_bronze_rows(s.taxonomies, s.addresses, latest_extract(s.registry))
    return refine.check_layer_widths(s.taxonomies, s.addresses, bronze)


def distinct_bronze_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    return refine.distinct_ignore_case(bronze_rows(spark, root))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every flattened and refined layer, zero-count stages included."""
    s = staged(spark, root)
    bronze = refine.reload_bronze_rows(s.taxonomies, s.addresses, latest_extract(s.registry))
    flagged = refine.with_rule_violations(refine.refine_bronze(bronze))
    stages = [("cohort", s.cohort), ("taxonomy", s.taxonomies), ("address", s.addresses),
              ("bronze", bronze), ("candidates", flagged), ("accepted", refine.accepted_rows(flagged)),
              ("directory", s.directory())]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
              for name, df in stages]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def merge_silver_history(spark: SparkSession, root: str) -> DataFrame:
    """The refine job over every landed extract; silver after the last committed one."""
    return refine_job.run(spark, root)


def silver_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Silver after the last extract at or before ``as_of``, read from the stored extracts."""
    return refine_job.run(spark, root, as_of=as_of)


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    h = history(spark, root)
    return h.rejected.select("extracted_at", "npi", "address_key", "source_hash", "rule")


def merge_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    h = history(spark, root).pinned()
    return silver.outcome_counts(h.accepted, h.flagged, h.extracts)


def provider_address_history(spark: SparkSession, root: str) -> DataFrame:
    return silver.address_history(history(spark, root).accepted)


def silver_stale_addresses(spark: SparkSession, root: str) -> DataFrame:
    h = history(spark, root).pinned()
    return silver.stale_addresses(h.silver(), h.candidates, h.accepted)


def shared_practice_addresses(spark: SparkSession, root: str) -> DataFrame:
    shared = silver.shared_addresses(history(spark, root).silver())
    ranked = with_global_rank(shared, [F.col("providers").desc(), F.col("address_key").asc()], "rank")
    return ranked.select("address_key", "providers", F.col("rank").cast("int").alias("rank"))


def practice_groups(spark: SparkSession, root: str) -> DataFrame:
    return connected_components(history(spark, root).silver())


def quarantine_counts_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return (history(spark, root).rejected.groupBy("extracted_at", "rule")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("npi").alias("providers")))
