"""Outlines with fewer vertices whose common borders stay common.

Borders are cut at anchors: vertices where several borders meet, and a few of each ring
that has too few of those.  What lies between two anchors is the same line in every ring
that holds it, and is simplified alike there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflux.functions.projection import project_geometry
from cartoflux.operators.spatial import polygon_edges, polygon_parts
from cartoflux.session import ship_package, stage

VERTICES = pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))
SHAPE = "array<array<array<struct<x:double,y:double>>>>"


def simplify_line(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a line stay, by Douglas and Peucker; both ends always do."""
    keep = np.zeros(len(points), bool)
    keep[[0, -1]] = True
    open_parts = [(0, len(points) - 1)]
    while open_parts:
        a, b = open_parts.pop()
        if b - a < 2:
            continue
        way, off = points[b] - points[a], points[a + 1 : b] - points[a]
        length = way @ way
        share = np.clip(off @ way / length, 0, 1) if length else np.zeros(len(off))
        away = np.hypot(*(off - share[:, None] * way).T)
        far = int(away.argmax())
        if away[far] > tolerance:
            keep[a + 1 + far] = True
            open_parts += [(a, a + 1 + far), (a + 1 + far, b)]
    return keep


def simplify_ring(stored: list[tuple], projected: list[tuple], anchors: set[tuple], tolerance: float) -> list[tuple]:
    """The kept projected vertices of a ring, closed.  ``anchors`` are stored vertices that stay."""
    own = [i for i, v in enumerate(stored) if v != stored[i - 1]] or [0][: len(stored)]
    first = next((n for n, i in enumerate(own) if stored[i] in anchors), None)
    if first is not None:
        own = own[first:] + own[: first + 1]
        cuts = [n for n, i in enumerate(own) if stored[i] in anchors]
        kept = []
        for a, b in zip(cuts, cuts[1:]):
            line = own[a : b + 1]
            # The same direction in every ring, so that rounding can't tell them apart.
            turned = [stored[i] for i in line] > [stored[i] for i in reversed(line)]
            ordered = line[::-1] if turned else line
            keep = simplify_line(np.array([projected[i] for i in ordered]), tolerance)
            kept += [i for i, k in zip(line, keep[::-1] if turned else keep) if k][:-1]
        own = kept or own[:1]
    return [projected[i] for i in [*own, *own[:1]]]


def border_anchors(regions: DataFrame, key: str = "region_id") -> DataFrame:
    """Distinct ``(x, y)`` of the vertices that no simplification may drop.

    These are all with other than two neighbours, and three of each ring that has fewer
    than three of them.
    """
    edges = polygon_edges(polygon_parts(regions, key), key).where("x1 <> x2 OR y1 <> y2")
    ahead = edges.select(F.col("x1").alias("x"), F.col("y1").alias("y"), F.struct("x2", "y2").alias("next"))
    behind = edges.select(F.col("x2").alias("x"), F.col("y2").alias("y"), F.struct("x1", "y1").alias("next"))
    meeting = ahead.unionAll(behind).distinct().groupBy("x", "y").count().where("count <> 2").select("x", "y", F.lit(True).alias("meets"))
    meeting = stage(meeting, "border_meetings")

    corners = edges.select("ordinal", key, "part", "ring", F.col("x1").alias("x"), F.col("y1").alias("y")).distinct()
    rings = corners.join(meeting, ["x", "y"], "left").groupBy("ordinal", key, "part", "ring").agg(
        F.count("meets").alias("meetings"), F.array_sort(F.collect_list(F.struct("x", "y"))).alias("v")
    )
    low, high = F.get("v", F.lit(0)), F.try_element_at("v", F.lit(-1))
    between = F.slice("v", 2, F.greatest(F.size("v") - 2, F.lit(0)))
    aside = F.array_max(
        F.transform(
            between,
            lambda p: F.struct(
                F.abs((high["x"] - low["x"]) * (p["y"] - low["y"]) - (high["y"] - low["y"]) * (p["x"] - low["x"])).alias("away"), p.alias("p")
            ),
        )
    )["p"]
    more = rings.where("meetings < 3").select(F.explode(F.array(low, high, aside)).alias("p")).where("p IS NOT NULL").select("p.x", "p.y")
    return meeting.select("x", "y").unionAll(more).distinct()


def simplify_regions(regions: DataFrame, tolerance: float, key: str = "region_id") -> DataFrame:
    """``regions`` with ``geometry`` projected and reduced, each dropped vertex within ``tolerance`` metres of the new border.

    Polygons and rings keep their order.  A vertex stays in all rings that hold it or in
    none, so neighbours still meet.  Rings keep three different vertices, or all they have.
    """
    ship_package(regions.sparkSession)
    corners = regions.select(key, F.explode(F.flatten(F.flatten("geometry"))).alias("v")).select(key, "v.x", "v.y").distinct()
    fixed = corners.join(border_anchors(regions, key), ["x", "y"]).groupBy(key).agg(F.collect_list(F.struct("x", "y")).alias("anchors"))

    def points(vertices) -> list[tuple]:
        return [(v["x"], v["y"]) for v in vertices]

    @F.arrow_udf(SHAPE)
    def reduce(stored: pa.Array, projected: pa.Array, anchors: pa.Array) -> pa.Array:
        out = []
        for shape, flat, own in zip(stored.to_pylist(), projected.to_pylist(), anchors.to_pylist()):
            stay = set(points(own or []))
            out.append(shape and [
                [[{"x": x, "y": y} for x, y in simplify_ring(points(a), points(b), stay, tolerance)] for a, b in zip(*polygons)]
                for polygons in zip(shape, flat)
            ])
        return pa.array(out, VERTICES)

    reduced = reduce("geometry", project_geometry(F.col("geometry")), "anchors").alias("geometry")
    return regions.join(fixed, key, "left").select(*[reduced if c == "geometry" else c for c in regions.columns])
