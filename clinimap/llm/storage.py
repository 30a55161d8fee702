"""Shared-folder tables and files that operators write while they run.

Everything lies below the session's checkpoint folder, which all executors
and the driver share, in a folder of its own for each run.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from clinimap.session import working_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other run uses; it is created by the first write."""
    return working_dir(spark, f"{name}-{uuid.uuid4().hex}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a shared Parquet table and read it back.

    Later jobs start from the table, so a lost executor costs no
    recomputation of what led to it.
    """
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal few rows that stand for much work to as many tasks as a shuffle has.

    Without a stated number Spark would join them to one task, as they are small.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for files that tasks write themselves."""
    if re.match(r"file:/", uri) or "://" not in uri:
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def remove_folder(uri: str) -> None:
    """Delete a folder that this run made with ``new_folder`` and no longer reads."""
    system, path = open_folder(uri)
    system.delete_dir(path)
