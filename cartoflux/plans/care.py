"""Access to care: the nearest facility of every place, and facilities grouped into sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflux.functions.tags import tag_value_in
from cartoflux.operators import extraction as ex
from cartoflux.operators.components import connected_components
from cartoflux.operators.sphere import close_links, nearest, on_sphere
from cartoflux.operators.spatial import assign_regions
from cartoflux.session import stage
from cartoflux.sources import tables

WAY_OFFSET = 1 << 62  # puts ways after all nodes when both are numbered together


def _nearest_with_place(spark: SparkSession, root: str) -> DataFrame:
    nodes = ex.node_rows(tables.map_entities(spark, root)).where("lat IS NOT NULL AND lon IS NOT NULL")
    medical = tag_value_in("tags")
    places = nodes.where(~medical).select("id", "lat", "lon").dropDuplicates(["id"])
    return nearest(places, nodes.where(medical).select("id", "lat", "lon"))


def nearest_facility(spark: SparkSession, root: str) -> DataFrame:
    """The nearest medical node of every other node, with its great-circle distance in kilometres."""
    return _nearest_with_place(spark, root).select("id", F.col("target_id").alias("facility_id"), "distance_km")


def region_care_access(spark: SparkSession, root: str) -> DataFrame:
    """Mean and greatest distance from each county's mapped nodes to the nearest medical node."""
    counties = tables.county_shapes(spark, root)
    placed = assign_regions(_nearest_with_place(spark, root), counties).where("region_id IS NOT NULL")
    access = placed.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("nodes"), F.avg("distance_km").alias("mean_km"), F.max("distance_km").alias("max_km")
    )
    return counties.select("region_id", "name").join(access, "region_id")


def facility_sites(spark: SparkSession, root: str, metres: float = 100.0) -> DataFrame:
    """Medical nodes and ways with the site they belong to.

    A way is linked with the medical nodes it refers to, and nodes at most ``metres`` apart
    with each other; a site is everything that links connect.  It is named by its first
    member, nodes before ways, then by id.  Ids must lie within 2^61 of zero.
    """
    entities = tables.map_entities(spark, root)
    nodes = stage(ex.medical_nodes(entities).select(F.col("id").alias("node"), "lat", "lon").dropDuplicates(["node"]), "medical_nodes")
    ways = ex.medical_ways(entities).select("id", "nds").dropDuplicates(["id"])
    number = F.col("id") + F.lit(WAY_OFFSET)
    drawn = ways.select(number.alias("a"), F.explode("nds").alias("nd")).select("a", F.col("nd.ref").alias("node"))
    drawn = drawn.join(nodes.select("node"), "node").select("a", F.col("node").alias("b"))
    close = close_links(nodes.where("lat IS NOT NULL AND lon IS NOT NULL").select("node", *on_sphere("lat", "lon")), metres / 1000)
    sites = connected_components(drawn.unionAll(close))
    members = nodes.select("node").unionAll(ways.select(number.alias("node"))).join(sites, "node", "left")
    members = stage(members.select("node", F.coalesce("label", "node").alias("site")), "sites")
    sizes = members.groupBy("site").agg(F.count(F.lit(1)).alias("site_size"))

    def entity(code: str, prefix: str = "") -> list:
        way = F.col(code) >= F.lit(WAY_OFFSET >> 1)
        return [
            F.when(way, "way").otherwise("node").alias(f"{prefix}type"),
            F.when(way, F.col(code) - F.lit(WAY_OFFSET)).otherwise(F.col(code)).alias(f"{prefix}id"),
        ]

    return members.join(sizes, "site").select(*entity("node"), *entity("site", "site_"), "site_size")
