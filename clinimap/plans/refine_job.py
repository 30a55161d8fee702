"""The refine job: apply landed registry extracts to silver.

Run after each new extract lands.  An extract's candidates depend on its own
rows only, so each extract is staged, cleaned and validated once and stored as a
table of its own: accepted and rejected candidates, with the rules they broke.
Silver, now or as of any extract, follows from the stored candidates in extract
order.

A stored extract is named by its time and by the input files that hold it.  A
rerun finds it and does nothing; a stopped run goes on with the first extract
that is missing; late rows or a replaced input table mean other files, so just
the extracts in them are stored anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimap.operators import refine, silver
from clinimap.plans.layers import Layers
from clinimap.plans.refine_flow import history_from_registry
from clinimap.session import working_dir
from clinimap.sources.tables import read_registry


def input_versions(registry: DataFrame) -> dict[int, str]:
    """For each extract (in microseconds) a name for the files that hold its rows; ``registry`` must be a file scan."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    held = registry.select(F.unix_micros("extracted_at").alias("extract"), file.alias("file")).distinct()
    # One row per extract.
    rows = held.groupBy("extract").agg(F.hex(F.xxhash64(F.sort_array(F.collect_list("file")))).alias("files")).collect()
    return {row.extract: row.files for row in sorted(rows, key=lambda row: row.extract)}


def validated_candidates(spark: SparkSession, registry_root: str, layers: Layers | None = None) -> DataFrame:
    """Every extract's candidates with the ``rules`` they broke; extracts not stored yet are stored first, in time order."""
    layers = layers or Layers.of(spark, registry_root)
    layers.prepare()
    registry = read_registry(spark, registry_root)
    table = layers.table("silver/candidates")
    wanted = {f"{extract:020d}-{files}": extract for extract, files in input_versions(registry).items()}
    stored = set(table.versions())
    pending = {name: extract for name, extract in wanted.items() if name not in stored}
    if pending:
        # All missing extracts are refined side by side, then each is committed by itself.
        refined = working_dir(spark, f"refined-{uuid.uuid4().hex}")
        rows = registry.where(F.col("extracted_at").isin([F.timestamp_micros(F.lit(extract)) for extract in pending.values()]))
        flagged = history_from_registry(rows).flagged.withColumn("extract", F.unix_micros("extracted_at"))
        flagged.write.partitionBy("extract").parquet(refined)
        for name, extract in pending.items():
            part = spark.read.schema(flagged.schema).parquet(refined).where(F.col("extract") == extract)
            table.write(part.select(*[field.name for field in table.schema]), name)
    paths = table.committed_paths(set(wanted))
    return spark.read.schema(table.schema).parquet(*paths.values()) if paths else spark.createDataFrame([], table.schema)


def run(spark: SparkSession, registry_root: str, layers: Layers | None = None, as_of=None) -> DataFrame:
    """Apply every extract that isn't stored yet; return silver after the last one, or after the last by ``as_of``."""
    accepted = refine.accepted_rows(validated_candidates(spark, registry_root, layers))
    if as_of is not None:
        accepted = accepted.where(F.col("extracted_at") <= F.lit(as_of).cast("timestamp"))
    return silver.replay_history(accepted)


def quarantine(spark: SparkSession, registry_root: str, layers: Layers | None = None) -> DataFrame:
    """Rejected candidates of every stored extract, once per rule broken."""
    rejected = refine.rejected_rows(validated_candidates(spark, registry_root, layers))
    return rejected.select("extracted_at", "npi", "address_key", "source_hash", "rule")
