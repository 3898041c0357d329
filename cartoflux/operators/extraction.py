"""Facility extraction: map entities to medical facility points.

The extraction has two branches that are unioned as a bag:

* way branch - every medical way, unnested to one row per node reference, joined
  to the node rows by id, taking the way's id, type and tags and the node's
  coordinates;
* node branch - every node inside a fixed longitude/latitude box.

By default the node branch has no tag test, ways are not clipped to the box,
ways resolve only through medical nodes and nothing is deduplicated.  Each of
those choices is a keyword option of :func:`extract_facilities`.

The snapshot is scanned for medical ways and for nodes, the kind filter pushed into the
Parquet scan.  Nodes in the box pass straight from a scan with the box pushed down; only
medical nodes are joined with the medical ways' references.  No broadcast is forced:
adaptive execution chooses by measured size and splits hot ids otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartoflux.functions.tags import MEDICAL_KEY, MEDICAL_VALUES, tag_value_in
from cartoflux.sources.tables import LAT, LON

EXTRACT_COLUMNS = ("id", "type", "tags", "lat", "lon")


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive longitude/latitude box, kept as exact decimal text."""

    west: str = "-161.75583"
    east: str = "-68.01197"
    south: str = "19.50139"
    north: str = "64.85694"

    def contains(self, lon: str | Column = "lon", lat: str | Column = "lat") -> Column:
        """Exact inclusive test; null coordinates fail.

        The bounds are literals of the coordinate columns' own decimal types so
        the comparison needs no cast on the column and reaches the Parquet scan
        as a pushed filter.
        """
        lon_c = F.col(lon) if isinstance(lon, str) else lon
        lat_c = F.col(lat) if isinstance(lat, str) else lat
        w, e = (F.lit(Decimal(v)).cast(LON) for v in (self.west, self.east))
        s, n = (F.lit(Decimal(v)).cast(LAT) for v in (self.south, self.north))
        return (lon_c >= w) & (lon_c <= e) & (lat_c >= s) & (lat_c <= n)


# The fixed box of the contiguous states, Alaska and Hawaii used by the extraction.
DEFAULT_BOX = BoundingBox()


def node_rows(entities: DataFrame) -> DataFrame:
    """Rows of kind ``node`` with the columns a point job needs."""
    return entities.where(F.col("type") == "node").select("id", "tags", "lat", "lon")


def way_rows(entities: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows of kind ``way`` with their tags and node lists."""
    return entities.where(F.col("type") == "way").select("id", "tags", "nds", *extra)


def medical_nodes(
    entities: DataFrame, key: str = MEDICAL_KEY, values: Sequence[str] = MEDICAL_VALUES
) -> DataFrame:
    """Node rows whose tag ``key`` has one of ``values``."""
    return node_rows(entities).where(tag_value_in("tags", key, values))


def medical_ways(
    entities: DataFrame,
    key: str = MEDICAL_KEY,
    values: Sequence[str] = MEDICAL_VALUES,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Way rows whose tag ``key`` has one of ``values``."""
    return way_rows(entities, extra).where(tag_value_in("tags", key, values))


def way_refs(ways: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``nds``, repeats kept; null or empty lists give none."""
    return ways.select("id", "tags", *extra, F.explode("nds").alias("nd")).select(
        "id", "tags", *extra, F.col("nd.ref").alias("ref")
    )


def medical_way_refs(entities: DataFrame) -> DataFrame:
    """``(way id, ref)`` for every node reference of every medical way."""
    return way_refs(medical_ways(entities)).select("id", "ref")


def nodes_in_box(entities: DataFrame, box: BoundingBox = DEFAULT_BOX, extra: Sequence[str] = ()) -> DataFrame:
    """Node rows inside ``box``, whatever their tags."""
    return (
        entities.where((F.col("type") == "node") & box.contains())
        .select(*EXTRACT_COLUMNS, *extra)
    )


def resolve_way_points(ways: DataFrame, nodes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Join way references to node rows: the way's id, tags and ``extra``, the node's coordinates."""
    refs = way_refs(ways, extra)
    points = nodes.select(
        F.col("id").alias("node_id"), F.col("lat"), F.col("lon")
    )
    return refs.join(points, refs["ref"] == points["node_id"], "inner").select(
        "id", F.lit("way").alias("type"), "tags", "lat", "lon", *extra
    )


def way_node_join(entities: DataFrame) -> DataFrame:
    """Medical ways resolved through their references to medical nodes."""
    return resolve_way_points(medical_ways(entities), medical_nodes(entities))


def extract_facilities(
    entities: DataFrame,
    box: BoundingBox = DEFAULT_BOX,
    *,
    tagged_nodes_only: bool = False,
    clip_ways: bool = False,
    resolve_all_nodes: bool = False,
    distinct_entities: bool = False,
    key: str = MEDICAL_KEY,
    values: Sequence[str] = MEDICAL_VALUES,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Facility points ``(id, type, tags, lat, lon, *extra)`` from a map entity table.

    ``tagged_nodes_only`` keeps only medical nodes in the node branch;
    ``clip_ways`` applies the box to way points too; ``resolve_all_nodes`` lets
    medical ways resolve through nodes of any tags; ``distinct_entities`` keeps
    one row per ``(type, id)``.  ``extra`` columns come from the row that names
    the facility: the way for way points, the node itself for node points.
    """
    ways = medical_ways(entities, key, values, extra)
    targets = node_rows(entities) if resolve_all_nodes else medical_nodes(entities, key, values)
    way_points = resolve_way_points(ways, targets, extra)
    if clip_ways:
        way_points = way_points.where(box.contains())
    # Node points pass straight from a scan that the box is pushed into.
    node_points = nodes_in_box(entities, box, extra)
    if tagged_nodes_only:
        node_points = node_points.where(tag_value_in("tags", key, values))
    points = way_points.unionByName(node_points)
    return one_row_per_entity(points) if distinct_entities else points


def one_row_per_entity(points: DataFrame) -> DataFrame:
    """Keep one row per ``(type, id)``.

    Map columns cannot be grouped or compared, so the first row per key by
    coordinates is kept with a window; rows equal in ``(type, id)`` carry the
    same tags.  The window shuffles on ``(type, id)`` only, which spreads evenly.
    """
    w = Window.partitionBy("type", "id").orderBy(F.col("lat").asc_nulls_last(), F.col("lon").asc_nulls_last())
    return (
        points.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def capped(points: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` rows by ``(type, id, lat, lon)``, ascending, nulls last.

    Planned as a top-k: each partition keeps its best ``n`` rows before the
    single final merge, so only ``n`` rows per partition cross the network.
    """
    return points.orderBy(
        F.col("type").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lon").asc_nulls_last(),
    ).limit(n)


def coordinates_to_float(points: DataFrame) -> DataFrame:
    """Round ``lat`` and ``lon`` to the nearest 32-bit floats and move them last."""
    others = [c for c in points.columns if c not in ("lat", "lon")]
    return points.select(
        *others, F.col("lat").cast("float").alias("lat"), F.col("lon").cast("float").alias("lon")
    )
