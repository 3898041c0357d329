"""Rank rows within groups without sorting any group's rows in one task.

``rank()`` over a window partitioned by group sorts every group inside a single
task; with few groups (fifteen countries) only that many tasks work, and a hot
group must fit in one.  Here the rank of a row is computed from a histogram:

1. count rows per ``(group, value)`` - combined map-side, so the shuffle carries
   one row per distinct pair per task - and write that histogram once;
2. a running sum over the histogram gives, for every distinct pair, the number
   of rows of the group with a strictly lower (or higher) value, as a distributed
   prefix sum over range partitions;
3. rows join the histogram on ``(group, value)``.

The histogram is as small as the number of distinct pairs; adaptive execution
broadcasts it when its measured size allows and splits hot keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartoflux.session import shared_path


def value_ranks(df: DataFrame, group: str, value: str, descending: bool = False) -> DataFrame:
    """Histogram ``(group, value, rank)``: 1 + rows of the group strictly before ``value``.

    The histogram is range-partitioned on ``(group, value)`` and written with its
    partition number, so each partition holds a contiguous run of values.
    Per-partition totals (a small table) give each partition's offset within its
    group; a running sum inside the partition adds the rest.  No task ever holds
    more than one partition of one group.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    path = shared_path(df.sparkSession, "rank_histogram")
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    hist.repartitionByRange(F.col(group), order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    totals = ranged.groupBy("_pid", group).agg(F.sum("_n").alias("_t"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", group, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("_pid", group, value, F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_in"))
    return local.join(offsets, ["_pid", group]).select(group, value, (F.col("_off") + F.col("_in") + 1).cast("int").alias("rank"))


def with_rank(df: DataFrame, group: str, value: str, descending: bool = False) -> DataFrame:
    """Every row with its rank within ``group`` by ``value``: ties share a rank and leave gaps."""
    ranks = value_ranks(df, group, value, descending)
    return df.join(ranks, [group, value], "inner")


def top_ranks(df: DataFrame, group: str, value: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose rank is at most ``k``; ties at the cut are all kept.

    The cut is applied to the histogram first, so only qualifying rows are joined.
    """
    ranks = value_ranks(df, group, value, descending).where(F.col("rank") <= k)
    return df.join(ranks, [group, value], "inner")


def highest_ranked(ranked: DataFrame, n: int = 20, tie: str = "id") -> DataFrame:
    """The ``n`` rows of highest rank, ties by ``tie`` ascending, planned as a top-k."""
    return ranked.orderBy(F.col("rank").desc(), F.col(tie).asc()).limit(n)


def sign_label(normal: str, bignormal: str, temperature: str) -> F.Column:
    """``Positive``, ``Zero`` or ``Negative`` for normal * bignormal + temperature squared, in doubles."""
    t = F.col(temperature).cast("double")
    v = F.col(normal) * F.col(bignormal) + t * t
    return F.when(v > 0, F.lit("Positive")).when(v == 0, F.lit("Zero")).otherwise(F.lit("Negative"))
