"""The refresh job: bring all stored layers up to date after a delivery of registry rows.

Deliveries add files to the registry table.  Each load writes the staging,
bronze, silver and directory tables to a folder of its own and its report last,
so all layers change at once: readers take the newest load that has a report,
and a load that fails leaves them as they were.  A run without new files finds
its load and writes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinimap import schemas
from clinimap.operators import refine, silver
from clinimap.operators.directory import build_directory
from clinimap.operators.insights import directory_changes
from clinimap.operators.registry import NEUROLOGY_CODE, cohort_periods
from clinimap.operators.staging import stage_addresses, stage_taxonomies
from clinimap.plans import refine_job
from clinimap.plans.layers import Layers
from clinimap.plans.refine_flow import latest_extract
from clinimap.plans.staging_flow import staged

TABLES = {
    "taxonomies": schemas.STAGE_TAXONOMY, "addresses": schemas.STAGE_ADDRESS, "bronze": schemas.BRONZE,
    "silver": schemas.SILVER, "directory": schemas.DIRECTORY, "report": schemas.REFRESH_REPORT,
}


def layer_sizes_by_extract(registry: DataFrame, accepted: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """Rows of every layer once each extract is applied, from when rows enter and leave the layers.

    A provider's staged and bronze rows last from the extract of its record to
    that of its next one.  Silver keeps every (provider, address) it has once
    accepted.
    """
    batch = ("extracted_at", "valid_to")
    cohort = cohort_periods(registry, code)
    taxonomies, addresses = stage_taxonomies(cohort, batch), stage_addresses(cohort, batch)
    # A record without a successor has no end; joins on the end need a value.
    open_end = F.coalesce("valid_to", F.lit("9999-12-31").cast("timestamp"))
    bronze = refine.reload_bronze_rows(taxonomies.withColumn("valid_to", open_end), addresses.withColumn("valid_to", open_end),
                                       F.col("extracted_at"), batch)
    first_kept = accepted.groupBy(*silver.KEY).agg(F.min("extracted_at").alias("extracted_at")).withColumn("valid_to", F.lit(None).cast("timestamp"))
    per_extract = registry.select("extracted_at").distinct()
    so_far = Window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, 0)
    for name, rows in {"staged_taxonomies": taxonomies, "staged_addresses": addresses, "bronze_rows": bronze, "silver_rows": first_kept}.items():
        moves = F.array(F.struct(F.col("extracted_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("change")))
        changes = rows.select(F.explode(moves).alias("move")).groupBy(F.col("move.at").alias("extracted_at")).agg(F.sum("move.change").alias(name))
        # One row per extract on both sides.
        per_extract = per_extract.join(F.broadcast(changes), "extracted_at", "left")
    directory = directory_changes(registry.select("extracted_at").distinct(), cohort).select("extracted_at", F.col("listed").alias("directory_rows"))
    running = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(so_far).cast("long").alias(name)
    return per_extract.join(F.broadcast(directory), "extracted_at").select(
        "extracted_at", running("staged_taxonomies"), running("staged_addresses"), running("bronze_rows"), running("silver_rows"), "directory_rows")


def _complete_loads(layers: Layers) -> list[str]:
    """Names of the loads that have a report, oldest first."""
    jvm = layers.spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{layers.root}/refresh/load-*/report/_SUCCESS")
    found = pattern.getFileSystem(layers.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getParent().getName() for status in found)


def stored_table(layers: Layers, name: str) -> DataFrame | None:
    """A layer as the newest complete load left it; None before the first load."""
    loads = _complete_loads(layers)
    return layers.spark.read.schema(TABLES[name]).parquet(f"{layers.root}/refresh/{loads[-1]}/{name}") if loads else None


def refresh(spark: SparkSession, registry_root: str, layers: Layers | None = None) -> DataFrame:
    """Bring all layers up to date with the registry table; return the rows each extract left in them."""
    layers = layers or Layers.of(spark, registry_root)
    s = staged(spark, registry_root)
    content = hashlib.sha1(repr(refine_job.input_versions(s.registry)).encode()).hexdigest()[:16]
    loads = _complete_loads(layers)
    if not loads or not loads[-1].endswith(content):
        candidates = refine_job.validated_candidates(spark, registry_root, layers)
        accepted = refine.accepted_rows(candidates)
        # Attempts that failed keep their folder; this one begins a new one.
        folder = f"{layers.root}/refresh/load-{layers.next_number('refresh'):010d}-{content}"
        s.taxonomies.write.parquet(f"{folder}/taxonomies")
        s.addresses.write.parquet(f"{folder}/addresses")
        taxonomies, addresses = (spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}") for name in ("taxonomies", "addresses"))
        refine.reload_bronze_rows(taxonomies, addresses, latest_extract(s.registry)).write.parquet(f"{folder}/bronze")
        silver.replay_history(accepted).write.parquet(f"{folder}/silver")
        build_directory(taxonomies, addresses).write.parquet(f"{folder}/directory")
        layer_sizes_by_extract(s.registry, accepted).write.parquet(f"{folder}/report")
    return stored_table(layers, "report")
