"""The persisted layers (staging, bronze, silver, quarantine, directory) and the staging load.

Each layer is a :class:`VersionedTable` with a fixed definition (schema).
Preparing the layers creates their folders and records each definition once;
loads replace a layer's contents by committing a new version, so a failed
load leaves the previous rows readable.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinimap import schemas
from clinimap.operators.registry import NEUROLOGY_CODE, primary_specialty_cohort
from clinimap.operators.staging import stage_addresses, stage_taxonomies
from clinimap.session import durable_dir
from clinimap.sources.json_arrays import sink_json_lines
from clinimap.sources.tables import read_registry
from clinimap.sources.versioned import VersionedTable

# Silver candidates of an extract, with the rules that each broke.
CANDIDATES = T.StructType([
    T.StructField("extracted_at", T.TimestampType()),
    *[f for f in schemas.SILVER.fields if f.name not in ("ingested_at", "updated_at")],
    T.StructField("rules", T.ArrayType(T.StringType())),
])

QUARANTINE = T.StructType([
    T.StructField("extracted_at", T.TimestampType()), T.StructField("npi", T.StringType()),
    T.StructField("address_key", T.StringType()), T.StructField("source_hash", T.BinaryType()),
    T.StructField("rule", T.StringType()),
])

LAYER_SCHEMAS = {
    "stg/taxonomy": schemas.STAGE_TAXONOMY,
    "stg/address": schemas.STAGE_ADDRESS,
    "bronze/provider": schemas.BRONZE,
    "silver/candidates": CANDIDATES,
}


class Layers:
    """Locations and definitions of every persisted layer below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, source: str) -> "Layers":
        """The layers made from the input folder ``source``; later applications find the same ones."""
        return cls(spark, durable_dir(spark, "layers", source))

    def next_number(self, folder: str) -> int:
        """One more than the highest number in the names of what a folder holds, failed attempts included."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return 1 + max([0, *(int(name.split("-")[1]) for name in names)])

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", LAYER_SCHEMAS.get(name))

    def prepare(self) -> None:
        """Create every layer folder and its definition file if absent; never drop anything."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for name, schema in LAYER_SCHEMAS.items():
            folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            fs = folder.getFileSystem(conf)
            if not fs.exists(folder):
                fs.mkdirs(folder)
            definition = jvm.org.apache.hadoop.fs.Path(folder, "_definition.json")
            if not fs.exists(definition):
                out = fs.create(definition, False)
                out.write(bytearray(json.dumps(schema.jsonValue()).encode("utf-8")))
                out.close()

    def json_copy_path(self, name: str, version: str) -> str:
        return f"{self.root}/json/{name}/v={version}"


def staging_load(spark: SparkSession, registry_root: str, layers: Layers | None = None,
                 code: str = NEUROLOGY_CODE) -> tuple[DataFrame, DataFrame]:
    """The staging load: flatten the cohort's current records into both staging tables.

    Reads the registry with its explicit schema, commits a new version of each
    staging table (contents replaced, definition kept) and writes a JSON
    Lines copy of each.  Returns the committed tables.
    """
    layers = layers or Layers.of(spark, registry_root)
    layers.prepare()
    cohort = primary_specialty_cohort(read_registry(spark, registry_root), code)
    out = []
    for name, frame in (("stg/taxonomy", stage_taxonomies(cohort)), ("stg/address", stage_addresses(cohort))):
        table = layers.table(name)
        version = table.write(frame)
        committed = table.read(version)
        sink_json_lines(committed, layers.json_copy_path(name, version))
        out.append(committed)
    return out[0], out[1]
