"""Idempotent micro-batch sinks for ``foreachBatch``.

Every micro-batch writes into folders named by its batch id, through
:class:`VersionedTable`, so a batch replayed after a restart finds its
committed output and writes nothing twice, while a partial attempt is
ignored.  Together with the query's checkpoint this gives exactly-once
results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinimap.sources.versioned import VersionedTable

BATCH_COL = "_batch"


def read_stream(spark: SparkSession, schema: T.StructType, source: str, pattern: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a table: the files of folder ``source`` matching ``pattern``, or one file.

    A table stored as one file is watched through its folder, as streams read folders only.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        source, pattern = path.getParent().toString(), path.getName()
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


class BatchLog:
    """Append-only rows, one committed folder per micro-batch, tagged with the batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.schema = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
        self.table = VersionedTable(spark, path, self.schema)

    def committed(self) -> list[str]:
        return self.table.versions()

    def write(self, batch_id: int, df: DataFrame) -> None:
        self.table.write(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), batch_version(batch_id))

    def read(self, versions: Sequence[str] | None = None) -> DataFrame:
        versions = self.committed() if versions is None else list(versions)
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [self.table.version_path(v) for v in versions]
        return self.spark.read.schema(self.schema).parquet(*paths)


class BucketedLanding:
    """Landed stream rows partitioned by a hash bucket of their key columns.

    Reading back the rows of the keys a micro-batch touched then scans only
    the touched buckets, instead of rescanning every landed row each batch.  A batch
    is visible once its commit marker exists; if a stop falls between the
    row write and the marker, the replayed batch lands its rows again, which
    readers absorb because landed copies are deduplicated downstream.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 buckets: int = 64):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.buckets = buckets
        self.columns = [f.name for f in schema.fields]
        self.schema = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType()),
                                    T.StructField("_bucket", T.IntegerType())])
        self.commits = VersionedTable(spark, f"{path}/_commits",
                                      T.StructType([T.StructField(BATCH_COL, T.LongType())]))

    def _bucket(self):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def write(self, batch_id: int, df: DataFrame) -> None:
        version = batch_version(batch_id)
        if version in self.commits.versions():
            return
        rows = (df.select(*self.columns).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
                .withColumn("_bucket", self._bucket()))
        # One writer per bucket: a batch adds one file per bucket, not one per task and bucket.
        rows.repartition(self.buckets, "_bucket").write.mode("append").partitionBy("_bucket").parquet(
            f"{self.path}/rows")
        self.commits.write(self.spark.createDataFrame([(batch_id,)], f"{BATCH_COL} long"), version)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Landed rows of the given keys, from committed batches only."""
        committed = [int(v) for v in self.commits.versions()]
        if not committed:
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        landed = self.spark.read.schema(self.schema).parquet(f"{self.path}/rows")
        wanted = keys.select(*self.keys).distinct()
        touched = [row[0] for row in wanted.select(self._bucket()).distinct().collect()]  # at most one row per bucket
        # Joined by the keys alone, the rows of a key stay together for what follows.
        return (landed.filter(F.col(BATCH_COL).isin(committed) & F.col("_bucket").isin(touched))
                .join(wanted, self.keys, "left_semi")
                .select(*self.columns))


class ReplacingSink:
    """Result rows grouped by key; each key's rows are those of the latest batch that touched it.

    A batch writes the full recomputed rows of every key it touches, then the
    list of touched keys (the commit of the batch).  Keys whose new result is
    empty are thus cleared too.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        self.keys = list(keys)
        key_schema = T.StructType([schema[k] for k in self.keys])
        self.rows = BatchLog(spark, f"{root}/rows", schema)
        self.touched = BatchLog(spark, f"{root}/keys", key_schema)
        self.columns = [f.name for f in schema.fields]

    def write(self, batch_id: int, rows: DataFrame, keys: DataFrame) -> None:
        self.rows.write(batch_id, rows.select(*self.columns))
        self.touched.write(batch_id, keys.select(*self.keys).distinct())

    def read(self) -> DataFrame:
        committed = self.touched.committed()
        latest = self.touched.read(committed).groupBy(*self.keys).agg(F.max(BATCH_COL).alias(BATCH_COL))
        rows = self.rows.read([v for v in self.rows.committed() if v in set(committed)])
        return rows.join(latest, [*self.keys, BATCH_COL]).select(*self.columns)
