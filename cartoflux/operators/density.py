"""Per-region counts and equal-width colour classes for a choropleth map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_CLASSES = 9


def count_by_region(assigned: DataFrame, key: str = "region_id", name: str = "number_of_hospitals") -> DataFrame:
    """Points per region, including a null group for unassigned points.

    Partial counts are taken map-side before the shuffle, so a region holding a
    large share of the points costs one partial row per task.
    """
    return assigned.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_entities_by_region(assigned: DataFrame, key: str = "region_id", name: str = "facilities") -> DataFrame:
    """Distinct ``(type, id)`` per assigned region; unassigned points drop out.

    Duplicates are removed by shuffling on ``(region, type, id)`` first, which
    spreads evenly even when one region is hot; the final count per region is
    then combined map-side.
    """
    pairs = assigned.where(F.col(key).isNotNull()).select(key, "type", "id").distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def attach_regions(counts: DataFrame, regions: DataFrame, columns: tuple[str, ...], key: str = "region_id") -> DataFrame:
    """Inner join of counts to region attributes; the null group and empty regions vanish."""
    return regions.select(key, *columns).join(counts, key, "inner")


def _bounds(counts: DataFrame, value: str) -> DataFrame:
    return counts.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")).withColumn("_k", F.lit(1))


def colour_classes(counts: DataFrame, value: str = "number_of_hospitals", n_classes: int = N_CLASSES) -> DataFrame:
    """Add ``colour_class``: 1 + floor(n (v - lo) / (hi - lo)), capped at n; 1 when hi = lo.

    lo and hi come from a one-row aggregate joined on a constant key, so the
    plan stays lazy and no row list reaches the driver.  Integer division keeps
    the bin edges exact.
    """
    stats = _bounds(counts, value)
    v = F.col(value).cast("long")
    span = F.col("_hi") - F.col("_lo")
    cls = F.when(span <= 0, F.lit(1)).otherwise(
        F.least(F.lit(n_classes).cast("long"), F.lit(1) + F.expr(f"({n_classes} * ({value} - _lo)) div (_hi - _lo)"))
    )
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(stats), "_k")
        .withColumn("colour_class", cls.cast("int"))
        .drop("_k", "_lo", "_hi")
        .withColumn(value, v)
    )


def colour_legend(
    spark: SparkSession, counts: DataFrame, value: str = "number_of_hospitals", n_classes: int = N_CLASSES
) -> DataFrame:
    """The bins' bounds: ``(colour_class, lower, upper)`` for classes 1..n, contiguous over [lo, hi]."""
    stats = _bounds(counts, value)
    classes = spark.range(1, n_classes + 1).select(F.col("id").cast("int").alias("colour_class"), F.lit(1).alias("_k"))
    lo = F.col("_lo").cast("double")
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    return classes.join(F.broadcast(stats), "_k").select(
        "colour_class",
        (lo + (F.col("colour_class") - 1) * span / F.lit(float(n_classes))).alias("lower"),
        (lo + F.col("colour_class") * span / F.lit(float(n_classes))).alias("upper"),
    )
