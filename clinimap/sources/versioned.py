"""Tables kept as a series of immutable, committed version folders.

Parquet tables cannot be overwritten while being read, and a failed
overwrite would lose the previous rows.  Each write therefore goes to a new
folder ``<table>/v=<name>``; Spark's committer writes ``_SUCCESS`` only when
the whole job succeeded, and readers take the newest folder that has it.
Replacing a table is thus one atomic step, and old versions stay readable
for as-of queries.  A single writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v="
_RETRY = "-retry"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _folders(self) -> list[tuple[str, str, bool]]:
        """(version, folder name, committed) for every version folder present."""
        jvm, path, fs = self._fs()
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(_PREFIX):
                committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((name[len(_PREFIX):].split(_RETRY)[0], name, committed))
        return found

    def versions(self) -> list[str]:
        """Committed version names in ascending order."""
        return sorted({v for v, _, committed in self._folders() if committed})

    def version_path(self, version: str) -> str:
        for v, name, committed in self._folders():
            if v == version and committed:
                return f"{self.path}/{name}"
        raise FileNotFoundError(f"{self.path} has no committed version {version}")

    def next_version(self) -> str:
        numbers = [int(v) for v, _, _ in self._folders() if v.isdigit()]
        return f"{(max(numbers) + 1) if numbers else 1:010d}"

    def write(self, df: DataFrame, version: str | None = None) -> str:
        """Write ``df`` as a new committed version and return its name.

        Re-writing an already committed version is refused, so a rerun of a
        committed step changes nothing.  Folders left by failed attempts are
        never reused or removed; a retry writes beside them.
        """
        version = version or self.next_version()
        folders = self._folders()
        if any(v == version and committed for v, _, committed in folders):
            return version
        attempts = sum(1 for v, _, _ in folders if v == version)
        name = f"{_PREFIX}{version}" + (f"{_RETRY}{attempts}" if attempts else "")
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        return version

    def committed_paths(self, versions=None) -> dict[str, str]:
        """Version name to folder for every committed version (or the given ones), from one listing."""
        found = {}
        for v, name, committed in self._folders():
            if committed and (versions is None or v in versions):
                found[v] = f"{self.path}/{name}"
        return dict(sorted(found.items()))

    def read(self, version: str | None = None) -> DataFrame | None:
        """The given or newest committed version; None when nothing is committed."""
        versions = self.versions()
        if version is None:
            if not versions:
                return None
            version = versions[-1]
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(version))

    def read_or_empty(self) -> DataFrame:
        current = self.read()
        if current is not None:
            return current
        if self.schema is None:
            raise ValueError(f"{self.path} has no committed version and no schema")
        return self.spark.createDataFrame([], self.schema)
