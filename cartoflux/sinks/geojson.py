"""GeoJSON features and feature-collection files, built with native JSON functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ring_coords(ring: Column) -> Column:
    return F.transform(ring, lambda v: F.array(v["x"], v["y"]))


def geometry_json(geometry: Column) -> Column:
    """GeoJSON geometry text: ``Polygon`` for one polygon, else ``MultiPolygon``."""
    polygon = F.to_json(
        F.struct(
            F.lit("Polygon").alias("type"),
            F.transform(geometry.getItem(0), _ring_coords).alias("coordinates"),
        )
    )
    multi = F.to_json(
        F.struct(
            F.lit("MultiPolygon").alias("type"),
            F.transform(geometry, lambda poly: F.transform(poly, _ring_coords)).alias("coordinates"),
        )
    )
    return F.when(F.size(geometry) == 1, polygon).otherwise(multi)


def feature_json(properties: list[str], geometry: str = "geometry") -> Column:
    """A GeoJSON ``Feature`` text with the given property columns."""
    return F.format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        F.to_json(F.struct(*properties)),
        geometry_json(F.col(geometry)),
    )


def write_feature_collection(features: DataFrame, path: str, column: str = "feature", order_by: str | None = None) -> None:
    """Write ``features`` as one FeatureCollection file in folder ``path``, one feature per line.

    One file means one writer task, which sorts the features and spills if need be:
    use it for region-level outputs whose size is bounded by the boundary table.
    """
    spark = features.sparkSession
    key = (F.col(order_by) if order_by else F.lit("")).cast("string")
    frame = spark.createDataFrame(
        [(0, None, '{"type":"FeatureCollection","features":['), (2, None, "]}")], "part int, key string, value string"
    )
    lines = features.select(F.lit(1).alias("part"), key.alias("key"), F.col(column).alias("value")).unionAll(frame)
    ordered = lines.repartition(1).sortWithinPartitions("part", "key", "value").withColumn("line", F.monotonically_increasing_id())
    comma = F.when((F.col("part") == 1) & (F.col("line") > 1), ",").otherwise("")
    ordered.select(F.concat(comma, "value").alias("value")).write.mode("errorifexists").text(path)
