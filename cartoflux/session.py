"""Session construction and shared-folder helpers."""

from __future__ import annotations

import importlib.util
import io
import os
import re
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clock, adaptive execution (runtime join
# strategy, partition coalescing and skew splitting) and Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cartoflux",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the defaults above; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage intermediate tables
    write below it, so every executor can read what another one wrote.  When
    the setting is absent, a ``_checkpoints`` folder below the SQL warehouse
    is used instead; on a cluster, that must not be a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Unset: fall back to a folder below the session's warehouse, which a
        # cluster keeps on shared storage, and register it for RDD checkpoints.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        one_machine = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if not one_machine and re.match(r"file:|(?!\w+:)", warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; the warehouse is a local folder")
        root = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path below the checkpoint root."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back, which cuts its lineage."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED_KEY = "cartoflux.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    The package is zipped into the checkpoint root, through Hadoop's file systems, so any
    kind of shared storage will do, and added with ``addPyFile`` once per session.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    folder = os.path.dirname(importlib.util.find_spec("cartoflux").origin)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for base, _dirs, files in os.walk(folder):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(folder)))
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{shared_path(spark, 'py')}/cartoflux.zip")
    system = path.getFileSystem(context._jsc.hadoopConfiguration())
    out = system.create(path)
    out.write(packed.getvalue())
    out.close()
    context.addPyFile(system.makeQualified(path).toString())
    spark.conf.set(_SHIPPED_KEY, "true")
