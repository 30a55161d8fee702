"""Spark session construction and the shared working folder.

Jobs that persist layers or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``.  A private folder is created only for a
local-mode session that has none, as in tests and single-machine runs.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that suit every job in this package: UTC session time, AQE with
# partition coalescing and skew-join splitting, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "clinimap", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with this package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session
    runs in local mode, a private folder is created and registered; on a
    cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return str(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="clinimap-")
    sc.setCheckpointDir(folder)
    return folder


def working_dir(spark: SparkSession, *parts: str) -> str:
    """A path for persisted layers below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "clinimap", *parts])


def durable_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder for tables that later applications go on from, one for each input folder ``source``.

    Spark keeps checkpoints in a new folder for every application; this one
    lies beside them, directly below ``spark.checkpoint.dir``.  A local
    session without that setting has only its private folder.
    """
    base = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{base}/clinimap/{name}-{tag}"
