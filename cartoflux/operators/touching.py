"""Boxes and the regions they touch, as an equi-join on grid cells of several sizes.

A box is looked up on the grid whose cells are just larger than the box, so it lies
in at most four cells however large it is; regions are listed on every grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflux.operators.spatial import covers, polygon_edges, polygon_parts

GRIDS = 10  # cell sides of 1, 2, 4, ... 512 degrees
SHAPE_LIMIT = 128 * 1024 * 1024  # estimated bytes of region edges that are sent to every executor
_EDGE_BYTES = 48


def _cells(low: Column, high: Column, side: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / side).cast("long"), F.floor(high / side).cast("long")))


def _cut(e: Column) -> Column:
    """True when edge ``e`` has a point in common with the box ``minx .. maxy``, its border included."""
    sides = [
        (e["x2"] - e["x1"]) * (F.col(y) - e["y1"]) - (e["y2"] - e["y1"]) * (F.col(x) - e["x1"])
        for x in ("minx", "maxx")
        for y in ("miny", "maxy")
    ]
    return (
        (F.least(e["x1"], e["x2"]) <= F.col("maxx"))
        & (F.greatest(e["x1"], e["x2"]) >= F.col("minx"))
        & (F.least(e["y1"], e["y2"]) <= F.col("maxy"))
        & (F.greatest(e["y1"], e["y2"]) >= F.col("miny"))
        & (F.least(*sides) <= 0)
        & (F.greatest(*sides) >= 0)
    )


def boxes_touching_regions(boxes: DataFrame, regions: DataFrame, box_key: str, key: str = "region_id") -> DataFrame:
    """Distinct ``(box_key, key)`` of every box and region that have at least one point in common.

    ``boxes`` has ``minx``, ``maxx``, ``miny`` and ``maxy``, borders included; a box may be
    a line or a point.  One with a null bound or a minimum above its maximum touches
    nothing.  A polygon covers its first ring without the inside of its later ones.
    """
    parts = polygon_parts(regions, key)
    side = F.pow(F.lit(2.0), "grid")
    listed = parts.select("ordinal", key, "part", *[F.col(c).alias(f"p{c}") for c in ("minx", "maxx", "miny", "maxy")])
    listed = listed.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))))
    listed = listed.withColumn("cx", _cells(F.col("pminx"), F.col("pmaxx"), side)).withColumn("cy", _cells(F.col("pminy"), F.col("pmaxy"), side))

    extent = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"), F.lit(1.0))
    valid = boxes.where("minx <= maxx AND miny <= maxy").select(box_key, "minx", "maxx", "miny", "maxy")
    placed = valid.withColumn("grid", F.least(F.ceil(F.log2(extent)).cast("int"), F.lit(GRIDS - 1)))
    placed = placed.withColumn("cx", _cells(F.col("minx"), F.col("maxx"), side)).withColumn("cy", _cells(F.col("miny"), F.col("maxy"), side))
    # A pair meets once: in the cell that holds the lower left corner of what both boxes share.
    near = placed.join(listed, ["grid", "cx", "cy"]).where(
        "minx <= pmaxx AND pminx <= maxx AND miny <= pmaxy AND pminy <= maxy"
    ).where((F.floor(F.greatest("minx", "pminx") / side) == F.col("cx")) & (F.floor(F.greatest("miny", "pminy") / side) == F.col("cy")))
    near = near.withColumn("whole", F.expr("minx <= pminx AND pmaxx <= maxx AND miny <= pminy AND pmaxy <= maxy"))

    # Only a box that holds part of a polygon's own box needs the polygon's edges.
    edges = polygon_edges(parts, key).groupBy("ordinal", "part").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2", "ring")).alias("edges"))
    corners = regions.agg(F.sum(F.size(F.flatten(F.flatten("geometry"))))).first()[0] or 0
    if corners * _EDGE_BYTES <= SHAPE_LIMIT:
        edges = F.broadcast(edges)
    tested = near.where("NOT whole").join(edges, ["ordinal", "part"]).where(
        F.exists("edges", _cut) | covers(F.col("edges"), F.col("minx"), F.col("miny"))
    )
    return near.where("whole").select(box_key, key).unionAll(tested.select(box_key, key)).distinct()
