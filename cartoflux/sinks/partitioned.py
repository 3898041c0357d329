"""Run-stamped, class-partitioned result folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_stamp(start: dt.datetime) -> str:
    """``yyyy-MM-ddTHH:mm:ss-CC``, CC being the hundredths of a second."""
    return start.strftime("%Y-%m-%dT%H:%M:%S") + f"-{start.microsecond // 10000:02d}"


def stamped_prefix(prefix: str, start: dt.datetime) -> str:
    """``prefix/<run stamp>``."""
    return f"{prefix.rstrip('/')}/{run_stamp(start)}"


def write_partitioned(
    df: DataFrame, path: str, by: str, fmt: str = "parquet", writers_per_value: int | None = None
) -> None:
    """Write one folder per value of ``by`` below ``path``; an existing run folder is an error.

    Rows are clustered by the partition value and a salt, so each task writes
    one folder while a value holding a large share of the rows is still split
    over ``writers_per_value`` tasks (by default as many as the input has
    partitions).  The salt is a hash of the row, so a retried task writes the
    same rows.
    """
    salts = writers_per_value or max(1, df.rdd.getNumPartitions())
    hashable = [
        f.name for f in df.schema.fields
        if not isinstance(f.dataType, T.MapType) and f.name != by
    ]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in hashable]), F.lit(salts)) if hashable and salts > 1 else F.lit(0)
    clustered = df.repartition(by, salt) if salts > 1 else df.repartition(by)
    clustered.write.mode("errorifexists").partitionBy(by).format(fmt).save(path)


def read_partitioned(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by :func:`write_partitioned`; the partition value comes from the folder names."""
    return spark.read.format(fmt).load(path)
