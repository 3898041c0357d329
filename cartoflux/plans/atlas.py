"""Reports on mapped facilities: directory, footprints, hot spots, edits and tag usage.

Each job takes ``(spark, root)`` and returns a DataFrame; the ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartoflux.functions.projection import albers_xy
from cartoflux.functions.tags import MEDICAL_KEY, MEDICAL_VALUES
from cartoflux.operators import extraction as ex
from cartoflux.operators import spatial as sp
from cartoflux.operators.lookup import with_lookup
from cartoflux.plans.density import REGION_DENSITY_DISTINCT_SQL, assignment_sql, region_density_distinct
from cartoflux.plans.facilities import FACILITY_EXTRACTION_TAGGED_NODES_SQL
from cartoflux.sources import tables

EARTH_RADIUS_KM = 6371.0088


def facility_directory(spark: SparkSession, root: str) -> DataFrame:
    """Medical facilities with name, kind and position, and their county and state.

    One row per facility and position: a way has a row for each of its medical nodes.
    """
    points = ex.extract_facilities(tables.map_entities(spark, root), tagged_nodes_only=True)
    named = points.select(
        "type", "id", F.col("tags")["name"].alias("name"), F.col("tags")[MEDICAL_KEY].alias("amenity"), "lat", "lon"
    ).dropDuplicates(["type", "id", "lat", "lon"])
    counties, states = tables.county_shapes(spark, root), tables.state_shapes(spark, root)
    placed = sp.assign_regions(named, counties)
    placed = with_lookup(placed, counties, "region_id", {"county": "name", "state_id": "state_id"}, "ordinal")
    return with_lookup(placed, states, "state_id", {"state": "stusps"}, "ordinal").drop("state_id")


FACILITY_DIRECTORY_SQL = f"""
WITH placed AS ({assignment_sql(
    "SELECT row_number() OVER () AS rid, *, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y FROM ("
    "SELECT DISTINCT type, id, tags['name'] AS name, tags['amenity'] AS amenity, lat, lon "
    f"FROM ({FACILITY_EXTRACTION_TAGGED_NODES_SQL}))")}),
state AS (SELECT state_id, arg_min(stusps, ordinal) AS stusps FROM state_shapes GROUP BY state_id)
SELECT p.type, p.id, p.name, p.amenity, p.lat, p.lon, p.region_id, c.name AS county, s.stusps AS state
FROM placed p LEFT JOIN county_shapes c ON p.region_id = c.region_id LEFT JOIN state s ON c.state_id = s.state_id
"""


def tag_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many nodes, ways and relations carry each tag key, and how many values it has.

    Counts are taken per key and value first, so a very common key costs each task
    one row per value, not one per entity.
    """
    entries = tables.map_entities(spark, root).select("type", "id", F.explode("tags").alias("key", "value"))
    per_value = entries.dropDuplicates(["type", "id", "key"]).groupBy("key", "value").agg(
        *[F.count_if(F.col("type") == kind).alias(f"{kind}s") for kind in ("node", "way", "relation")]
    )
    return per_value.groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("nodes", "ways", "relations")], F.count("value").alias("distinct_values")
    )


TAG_USAGE_SQL = """
WITH e AS (SELECT DISTINCT type, id, unnest(map_entries(tags)) AS t FROM map_entities)
SELECT t.key AS key, count(*) FILTER (type = 'node') AS nodes, count(*) FILTER (type = 'way') AS ways,
  count(*) FILTER (type = 'relation') AS relations, count(DISTINCT t.value) AS distinct_values
FROM e GROUP BY t.key
"""


def facility_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every version that added, removed, moved or edited a medical facility, with its changeset's comment.

    Only the history of entities that were medical at some time is shuffled and ordered.
    """
    medical = F.col("visible") & F.coalesce(F.col("amenity").isin(*MEDICAL_VALUES), F.lit(False))
    versions = tables.map_history(spark, root).select(
        "type", "id", "version", "timestamp", "changeset", "visible", "lat", "lon", F.col("tags")[MEDICAL_KEY].alias("amenity")
    )
    ever = versions.where(medical).select("type", "id").distinct()
    rows = versions.join(ever, ["type", "id"], "left_semi").dropDuplicates(["type", "id", "version"])
    before = Window.partitionBy("type", "id").orderBy("version")
    now = F.struct(medical.alias("medical"), "amenity", "lat", "lon")
    rows = rows.withColumn("now", now).withColumn("old", F.lag("now").over(before))
    is_now, was = F.col("now.medical"), F.coalesce(F.col("old.medical"), F.lit(False))
    same_place = F.col("now.lat").eqNullSafe(F.col("old.lat")) & F.col("now.lon").eqNullSafe(F.col("old.lon"))
    change = F.when(~was, "added").when(~is_now, "removed").when(~same_place, "moved").otherwise("edited")
    log = rows.where(is_now | was).select(
        "type", "id", "version", "timestamp", change.alias("change"),
        F.when(is_now, F.col("now.amenity")).otherwise(F.col("old.amenity")).alias("amenity"), "changeset",
    )
    sessions = tables.map_changesets(spark, root).select(
        F.col("id").alias("changeset"), F.col("tags")["comment"].alias("comment"), F.col("tags")["created_by"].alias("created_by")
    )
    return with_lookup(log, sessions, "changeset", {"comment": "comment", "created_by": "created_by"})


FACILITY_CHANGE_LOG_SQL = """
WITH v AS (
  SELECT DISTINCT type, id, version, timestamp, changeset, lat, lon, tags['amenity'] AS amenity,
    visible AND coalesce(tags['amenity'] IN ('hospital', 'doctors', 'clinic'), false) AS medical
  FROM map_history),
p AS (
  SELECT *, coalesce(lag(medical) OVER w, false) AS was, lag(amenity) OVER w AS old_amenity,
    lag(lat) OVER w AS old_lat, lag(lon) OVER w AS old_lon
  FROM v WINDOW w AS (PARTITION BY type, id ORDER BY version))
SELECT p.type, p.id, p.version, p.timestamp,
  CASE WHEN NOT was THEN 'added' WHEN NOT medical THEN 'removed'
    WHEN lat IS DISTINCT FROM old_lat OR lon IS DISTINCT FROM old_lon THEN 'moved' ELSE 'edited' END AS change,
  CASE WHEN medical THEN amenity ELSE old_amenity END AS amenity,
  p.changeset, c.tags['comment'] AS comment, c.tags['created_by'] AS created_by
FROM p LEFT JOIN map_changesets c ON p.changeset = c.id
WHERE medical OR was
"""


def density_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Getis-Ord Gi* score of each county's facility count together with its neighbours'.

    Counties are neighbours when their outlines share a vertex.  High scores mark
    clusters of many facilities, low ones clusters of few.  The map-wide mean and
    deviation come from exact integer sums.
    """
    counties = tables.county_shapes(spark, root)
    counts = with_lookup(
        counties.select("region_id", "name"), region_density_distinct(spark, root), "region_id", {"found": "facilities"}
    ).select("region_id", "name", F.coalesce("found", F.lit(0)).cast("long").alias("facilities"))
    corner = F.explode(F.flatten(F.flatten("geometry"))).alias("v")
    corners = counties.select("region_id", corner).select("region_id", "v.x", "v.y").distinct()
    pairs = corners.join(corners.withColumnRenamed("region_id", "other"), ["x", "y"]).where("region_id <> other")
    pairs = pairs.select("region_id", "other").distinct()
    around = pairs.join(counts.select(F.col("region_id").alias("other"), F.col("facilities").alias("theirs")), "other")
    around = around.groupBy("region_id").agg(F.count(F.lit(1)).alias("neighbours"), F.sum("theirs").alias("theirs"))
    total = counts.agg(
        F.count(F.lit(1)).alias("n"), F.sum("facilities").alias("total"), F.sum(F.col("facilities") * F.col("facilities")).alias("squares")
    ).withColumn("k", F.lit(1))
    rows = counts.join(around, "region_id", "left").fillna(0, ["neighbours", "theirs"]).withColumn("k", F.lit(1))
    n, weight = F.col("n"), F.col("neighbours") + 1
    spread = F.sqrt((n * F.col("squares") - F.col("total") * F.col("total")).cast("double")) / n
    below = spread * F.sqrt((n * weight - weight * weight) / F.nullif(n - 1, F.lit(0)))
    score = (F.col("facilities") + F.col("theirs") - weight * F.col("total") / n) / F.nullif(below, F.lit(0.0))
    return rows.join(F.broadcast(total), "k").select("region_id", "name", "facilities", "neighbours", score.alias("z_score"))


DENSITY_HOTSPOTS_SQL = f"""
WITH c AS (
  SELECT s.region_id, s.name, CAST(coalesce(d.facilities, 0) AS BIGINT) AS facilities
  FROM county_shapes s LEFT JOIN ({REGION_DENSITY_DISTINCT_SQL}) d ON s.region_id = d.region_id),
v AS (SELECT DISTINCT region_id, v.x AS x, v.y AS y
  FROM (SELECT region_id, unnest(flatten(flatten(geometry))) AS v FROM county_shapes)),
p AS (SELECT DISTINCT a.region_id, b.region_id AS other FROM v a JOIN v b ON a.x = b.x AND a.y = b.y AND a.region_id <> b.region_id),
a AS (SELECT p.region_id, count(*) AS neighbours, sum(c.facilities) AS theirs FROM p JOIN c ON p.other = c.region_id GROUP BY ALL),
t AS (SELECT count(*) AS n, avg(facilities) AS m, stddev_pop(facilities) AS s FROM c),
r AS (SELECT c.*, coalesce(a.neighbours, 0) AS neighbours, coalesce(a.theirs, 0) AS theirs FROM c LEFT JOIN a USING (region_id))
SELECT region_id, name, facilities, neighbours,
  (facilities + theirs - (neighbours + 1) * m)
    / nullif(s * sqrt((n * (neighbours + 1) - (neighbours + 1) ** 2) / nullif(n - 1, 0)), 0) AS z_score
FROM r, t
"""


def _path_km(points: Column) -> Column:
    """Great-circle length of a list of ``(x, y)`` positions in degrees."""

    def step(to: Column, i: Column) -> Column:
        start = F.get(points, i - 1)
        lat1, lat2 = F.radians(start["y"]), F.radians(to["y"])
        half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(to["x"] - start["x"]) / 2), 2)
        return F.when(i > 0, 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))).otherwise(0.0)

    return F.aggregate(F.transform(points, step), F.lit(0.0), lambda a, b: a + b)


def _ring_m2(ring: Column) -> Column:
    """Area inside a list of ``(x, y)`` positions in metres, measured from its first one to keep all digits."""

    def cross(a: Column, i: Column) -> Column:
        first, b = F.get(ring, F.lit(0)), F.get(ring, F.pmod(i + 1, F.size(ring)))
        return (a["x"] - first["x"]) * (b["y"] - first["y"]) - (b["x"] - first["x"]) * (a["y"] - first["y"])

    return F.abs(F.aggregate(F.transform(ring, cross), F.lit(0.0), lambda a, b: a + b)) / 2


def facility_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Outline, length and ground area of every medical way, from its nodes in order.

    Only the nodes that medical ways refer to are kept, so the joined side is small
    and the node table stays where it is when that side can be broadcast.
    """
    entities = tables.map_entities(spark, root)
    medical = F.col("tags")[MEDICAL_KEY].isin(*MEDICAL_VALUES)
    ways = entities.where((F.col("type") == "way") & medical).select("id", "nds").dropDuplicates(["id"])
    refs = ways.select(F.col("id").alias("way"), F.posexplode("nds").alias("pos", "nd")).select("way", "pos", F.col("nd.ref").alias("ref"))
    nodes = entities.where("type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL").select(
        F.col("id").alias("ref"), F.col("lon").cast("double").alias("x"), F.col("lat").cast("double").alias("y")
    )
    met = nodes.join(refs, "ref").dropDuplicates(["way", "pos"])
    outlines = met.groupBy(F.col("way").alias("id")).agg(F.array_sort(F.collect_list(F.struct("pos", "x", "y"))).alias("met"))
    size = F.coalesce(F.size("nds"), F.lit(0))
    first, last = F.get("nds", F.lit(0))["ref"], F.get("nds", size - 1)["ref"]
    drawn = ways.join(outlines, "id", "left").select(
        "id",
        F.coalesce(F.transform("met", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))), F.array().cast("array<struct<x:double,y:double>>")).alias("geometry"),
        F.greatest(size, F.lit(0)).cast("long").alias("elements"),
        F.coalesce((size >= 4) & (first == last), F.lit(False)).alias("closed"),
    )
    flat = F.transform("geometry", lambda p: albers_xy(p["x"], p["y"]))
    return drawn.withColumn("flat", flat).select(
        "id", "geometry", (F.col("elements") - F.size("geometry")).alias("missing"), "closed",
        _path_km(F.col("geometry")).alias("length_km"), F.when(F.col("closed"), _ring_m2(F.col("flat"))).alias("area_m2"),
    )
