"""Closed outlines of map relations, joined from loose ways.

A relation names its outline as ways in any order and direction.  Ways that share end
nodes form a group; a group whose ends all meet in pairs is one closed ring.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflux.operators.spatial import covers
from cartoflux.session import ship_package, stage

RING = ("id", "hole", "ring_id")
_JOINED = "id bigint, hole boolean, ring_id bigint, ways bigint, joined boolean, way bigint, step int, back boolean"


def join_ends(ways: list[tuple[int, int | None, int | None]]) -> list[tuple[int, int, bool, int, int, bool]]:
    """Join ``(way, first, last)`` end to end.

    Returns ``(ring_id, ways, joined, way, step, back)`` for each way: its group's lowest
    way and size, whether the group's ends all meet in pairs, and for such groups the
    way's place along the ring and whether it runs backwards there.  A way that ends where
    it begins is a group of its own, as is one without ends.
    """
    at_end: dict[int, list[int]] = {}
    ends = {way: (first, last) for way, first, last in ways}
    for way, (first, last) in ends.items():
        if first != last:
            at_end.setdefault(first, []).append(way)
            at_end.setdefault(last, []).append(way)
    out, seen = [], set()
    for start in sorted(ends):
        if start in seen:
            continue
        first, last = ends[start]
        if first == last:
            out.append((start, 1, first is not None, start, 0, False))
            continue
        seen.add(start)
        group, joined = [start], True
        for way in group:  # grows while it is read
            for end in ends[way]:
                joined &= len(at_end[end]) == 2
                new = [other for other in at_end[end] if other not in seen]
                seen.update(new)
                group.extend(new)
        if not joined:
            out.extend((start, len(group), False, way, 0, False) for way in group)
            continue
        way, node = start, first
        for step in range(len(group)):
            back = ends[way][0] != node
            out.append((start, len(group), True, way, step, back))
            node = ends[way][0 if back else 1]
            one, two = at_end[node]
            way = two if one == way else one
    return out


def _edges(ring: Column) -> Column:
    """The edges of a closed ring, in the form that :func:`covers` takes."""
    return F.transform(
        F.slice(ring, 1, F.size(ring) - 1),
        lambda v, i: F.struct(
            v["x"].alias("x1"), v["y"].alias("y1"), ring[i + 1]["x"].alias("x2"), ring[i + 1]["y"].alias("y2"), F.lit(0).alias("ring")
        ),
    )


def relation_outlines(relations: DataFrame, ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per group of joined ways of each relation: ``id, hole, ring_id, ways, closed, geometry, outer_id``.

    Members of role ``inner`` are holes and join only holes.  A group is closed if its
    ends meet in pairs and it has at least three different nodes, all with coordinates;
    only then it has a ``geometry``, whose last point repeats the first.  ``outer_id`` is the lowest
    closed outline of the relation that covers all points of a closed hole.

    Repeated rows count once and missing refs are skipped.  A way that is missing or
    empty is a group of its own that isn't closed.  Ends are joined per relation, whose
    members come as one row already; nodes are only looked up for rings that join up.
    """
    ship_package(relations.sparkSession)
    members = relations.select("id", F.explode("members").alias("m")).where("m.type = 'way' AND m.ref IS NOT NULL")
    members = members.select("id", (F.coalesce("m.role", F.lit("")) == "inner").alias("hole"), F.col("m.ref").alias("way")).distinct()
    used = ways.join(members.select(F.col("way").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    used = stage(used.select(F.col("id").alias("way"), F.filter("nds.ref", lambda r: r.isNotNull()).alias("refs")), "outline_ways")
    ends = members.join(used, "way", "left").select("id", "hole", "way", F.get("refs", F.lit(0)).alias("first"), F.try_element_at("refs", F.lit(-1)).alias("last"))

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        columns = [[None if pd.isna(v) else int(v) for v in group[c]] for c in ("way", "first", "last")]
        rows = [(int(key[0]), bool(key[1]), *row) for row in join_ends(list(zip(*columns)))]
        return pd.DataFrame(rows, columns=["id", "hole", "ring_id", "ways", "joined", "way", "step", "back"])

    # Missing ends travel as text, so that large ids keep all digits beside nulls.
    texts = ends.withColumns({"first": F.col("first").cast("string"), "last": F.col("last").cast("string")})
    joined = stage(texts.groupBy("id", "hole").applyInPandas(join, _JOINED), "outline_groups")

    # Each way's last node is the next one's first.
    along = F.when(F.col("back"), F.reverse("refs")).otherwise(F.col("refs"))
    points = joined.where("joined").join(used, "way").select(
        *RING, "step", F.posexplode(F.when(F.size("refs") > 1, F.slice(along, 1, F.size("refs") - 1)).otherwise(along)).alias("pos", "ref")
    )
    needed = points.select(F.col("ref").alias("id")).distinct()
    at = nodes.join(needed, "id", "left_semi").dropDuplicates(["id"]).where("lat IS NOT NULL AND lon IS NOT NULL")
    at = at.select(F.col("id").alias("ref"), F.struct(F.col("lon").cast("double").alias("x"), F.col("lat").cast("double").alias("y")).alias("v"))
    rings = points.join(at, "ref", "left").groupBy(*RING).agg(
        F.array_sort(F.collect_list(F.struct("step", "pos", "ref", "v"))).alias("p")
    )
    whole = (F.size(F.array_distinct("p.ref")) >= 3) & F.forall("p", lambda p: p["v"].isNotNull())
    rings = rings.where(whole).select(*RING, F.concat("p.v", F.slice("p.v", 1, 1)).alias("geometry"))
    rings = stage(rings, "outline_rings")

    outer = rings.where("NOT hole").select("id", F.col("ring_id").alias("outer_id"), _edges(F.col("geometry")).alias("edges"))
    inside = rings.where("hole").join(outer, "id").where(F.forall("geometry", lambda v: covers(F.col("edges"), v["x"], v["y"])))
    inside = inside.groupBy(*RING).agg(F.min("outer_id").alias("outer_id"))
    groups = joined.select(*RING, "ways").distinct()
    return groups.join(rings, list(RING), "left").join(inside, list(RING), "left").select(
        *RING, "ways", F.col("geometry").isNotNull().alias("closed"), "geometry", "outer_id"
    )
