"""Region density jobs: points to counties, counts, colour classes, projection, GeoJSON.

Each job takes ``(spark, root)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL (a brute-force ring test per
point and county) over views named after the tables; the tests compare them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflux.functions.projection import project_geometry
from cartoflux.operators import density as dn
from cartoflux.operators import extraction as ex
from cartoflux.operators import spatial as sp
from cartoflux.operators.simplify import simplify_regions
from cartoflux.plans.facilities import FACILITY_EXTRACTION_SQL, FACILITY_EXTRACTION_TAGGED_NODES_SQL
from cartoflux.session import shared_path, stage
from cartoflux.sinks.geojson import feature_json, write_feature_collection
from cartoflux.sinks.partitioned import stamped_prefix
from cartoflux.sources import tables
from cartoflux.sources.shapefile import COUNTY_ATTRIBUTES, read_shapefile_archives


def _nodes_as_points(spark: SparkSession, root: str, float32: bool) -> DataFrame:
    nodes = ex.node_rows(tables.map_entities(spark, root))
    kind = "float" if float32 else "double"
    return nodes.select("id", F.col("lon").cast(kind).alias("lon"), F.col("lat").cast(kind).alias("lat"))


def point_in_region(spark: SparkSession, root: str, cell_degrees: float = sp.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Every node row with the first county, by ordinal, that covers it."""
    counties = tables.county_shapes(spark, root)
    return sp.assign_regions(_nodes_as_points(spark, root, False), counties, cell_degrees=cell_degrees)


def point_in_region_float(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`point_in_region` after rounding coordinates to 32-bit floats."""
    counties = tables.county_shapes(spark, root)
    return sp.assign_regions(_nodes_as_points(spark, root, True), counties)


def facility_points(spark: SparkSession, root: str) -> DataFrame:
    """The extraction's rows with float coordinates, each assigned to a county."""
    points = ex.coordinates_to_float(ex.extract_facilities(tables.map_entities(spark, root)))
    return sp.assign_regions(points, tables.county_shapes(spark, root))


def facility_count_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Facility points per county, unassigned points as a null group."""
    return dn.count_by_region(facility_points(spark, root))


def county_facility_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts attached to county attributes; empty counties and the null group drop out."""
    counts = facility_count_by_region(spark, root)
    counties = tables.county_shapes(spark, root)
    return dn.attach_regions(counts, counties, ("state_id", "name")).select(
        "region_id", "state_id", "name", "number_of_hospitals"
    )


def choropleth_classes(spark: SparkSession, root: str) -> DataFrame:
    """Nine equal-width colour classes of the county counts."""
    counts = county_facility_counts(spark, root)
    return dn.colour_classes(counts).select("region_id", "number_of_hospitals", "colour_class")


def choropleth_legend(spark: SparkSession, root: str) -> DataFrame:
    """Lower and upper bounds of the nine colour classes."""
    return dn.colour_legend(spark, county_facility_counts(spark, root))


def county_boundary_archives(spark: SparkSession, root: str) -> DataFrame:
    """County polygons from the zipped shapefile archives in folder ``root``, in record order."""
    shapes = read_shapefile_archives(spark, root, COUNTY_ATTRIBUTES)
    return shapes.select("ordinal", "region_id", "state_id", "name", "aland", "awater", "geometry")


def county_albers(spark: SparkSession, root: str) -> DataFrame:
    """County shapes projected to Albers equal-area."""
    counties = tables.county_shapes(spark, root)
    return counties.select("region_id", project_geometry(F.col("geometry")).alias("geometry"))


def state_albers(spark: SparkSession, root: str) -> DataFrame:
    """State outlines projected to Albers equal-area."""
    states = tables.state_shapes(spark, root)
    return states.select("state_id", "name", project_geometry(F.col("geometry")).alias("geometry"))


def density_table(spark: SparkSession, root: str) -> DataFrame:
    """``(region_id, name, number_of_hospitals, colour_class, geometry)``, geometry projected."""
    counties = tables.county_shapes(spark, root)
    counts = dn.count_by_region(facility_points(spark, root))
    classed = dn.colour_classes(dn.attach_regions(counts, counties, ("name", "geometry")))
    return classed.select(
        "region_id",
        "name",
        "number_of_hospitals",
        "colour_class",
        project_geometry(F.col("geometry")).alias("geometry"),
    )


def county_features(density: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per row of a density table."""
    return density.select(
        "region_id",
        feature_json(["region_id", "name", "number_of_hospitals", "colour_class"]).alias("feature"),
    )


def state_features(spark: SparkSession, root: str) -> DataFrame:
    """One GeoJSON Feature text per projected state outline."""
    states = tables.state_shapes(spark, root).select(
        "state_id", "stusps", "name", project_geometry(F.col("geometry")).alias("geometry")
    )
    return states.select("state_id", feature_json(["state_id", "stusps", "name"]).alias("feature"))


def write_density_outputs(
    spark: SparkSession, root: str, density: DataFrame, prefix: str, start: dt.datetime
) -> str:
    """Write the density table, the county and the state feature collections below a stamped folder.

    The density table is staged once as Parquet; the two file outputs are built
    from that written table, so the extraction and the join run only once.
    """
    out = stamped_prefix(prefix, start)
    density.write.mode("errorifexists").parquet(f"{out}/density")
    staged = spark.read.parquet(f"{out}/density")
    write_feature_collection(county_features(staged), f"{out}/counties_geojson", order_by="region_id")
    write_feature_collection(state_features(spark, root), f"{out}/states_geojson", order_by="state_id")
    return out


def region_density(
    spark: SparkSession,
    root: str,
    prefix: str | None = None,
    start: dt.datetime | None = None,
) -> DataFrame:
    """The whole density job: writes its outputs and returns the written density table."""
    prefix = prefix or shared_path(spark, "region_density")
    start = start or dt.datetime.now(dt.timezone.utc)
    out = write_density_outputs(spark, root, density_table(spark, root), prefix, start)
    return spark.read.parquet(f"{out}/density")


def region_geojson_export(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """One GeoJSON Feature per county of the density result; also written as one collection."""
    features = county_features(density_table(spark, root))
    path = f"{prefix or shared_path(spark, 'region_geojson')}/counties_geojson"
    write_feature_collection(features, path, order_by="region_id")
    return features


def region_density_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tagged medical facilities per county, exact coordinates, no rounding."""
    entities = tables.map_entities(spark, root)
    points = ex.extract_facilities(entities, tagged_nodes_only=True)
    assigned = sp.assign_regions(points, tables.county_shapes(spark, root))
    counts = dn.distinct_entities_by_region(assigned)
    counties = tables.county_shapes(spark, root)
    return dn.attach_regions(counts, counties, ("name",)).select("region_id", "name", "facilities")


def assignment_sql(points_sql: str) -> str:
    """Brute-force assignment: ``points_sql`` yields ``(rid, x, y, ...)``; adds ``region_id``."""
    return f"""
WITH pts AS ({points_sql}),
poly AS (
  SELECT ordinal, region_id, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS part
  FROM county_shapes
),
ring AS (SELECT ordinal, region_id, part, unnest(rings) AS vs FROM poly),
edge AS (
  SELECT ordinal, region_id, part,
         vs[i].x AS x1, vs[i].y AS y1, vs[i % len(vs) + 1].x AS x2, vs[i % len(vs) + 1].y AS y2
  FROM ring, range(1, len(vs) + 1) t(i)
),
bbox AS (
  SELECT ordinal, region_id, part, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
         min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
  FROM edge GROUP BY ALL
),
cand AS (
  SELECT p.rid, p.x, p.y, b.ordinal, b.region_id, b.part
  FROM pts p JOIN bbox b ON p.x BETWEEN b.minx AND b.maxx AND p.y BETWEEN b.miny AND b.maxy
),
test AS (
  SELECT c.rid, c.ordinal, c.region_id,
    bool_or(least(e.x1, e.x2) <= c.x AND c.x <= greatest(e.x1, e.x2)
        AND least(e.y1, e.y2) <= c.y AND c.y <= greatest(e.y1, e.y2)
        AND (e.x2 - e.x1) * (c.y - e.y1) = (e.y2 - e.y1) * (c.x - e.x1)) AS on_edge,
    sum(CASE WHEN (e.y1 > c.y) <> (e.y2 > c.y)
              AND c.x < (e.x2 - e.x1) * (c.y - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS crossings
  FROM cand c JOIN edge e ON e.ordinal = c.ordinal AND e.part = c.part
  GROUP BY c.rid, c.ordinal, c.region_id, c.part
),
best AS (
  SELECT rid, arg_min(region_id, ordinal) AS region_id
  FROM test WHERE on_edge OR crossings % 2 = 1 GROUP BY rid
)
SELECT pts.*, best.region_id FROM pts LEFT JOIN best USING (rid)
"""


POINT_IN_REGION_SQL = f"""
SELECT id, x AS lon, y AS lat, region_id FROM ({assignment_sql(
    "SELECT row_number() OVER () AS rid, id, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y "
    "FROM map_entities WHERE type = 'node'")})
"""

POINT_IN_REGION_FLOAT_SQL = f"""
SELECT id, CAST(x AS FLOAT) AS lon, CAST(y AS FLOAT) AS lat, region_id FROM ({assignment_sql(
    "SELECT row_number() OVER () AS rid, id, CAST(CAST(lon AS FLOAT) AS DOUBLE) AS x, "
    "CAST(CAST(lat AS FLOAT) AS DOUBLE) AS y FROM map_entities WHERE type = 'node'")})
"""

_FACILITY_POINTS_SQL = assignment_sql(
    "SELECT row_number() OVER () AS rid, id, type, CAST(CAST(lon AS FLOAT) AS DOUBLE) AS x, "
    f"CAST(CAST(lat AS FLOAT) AS DOUBLE) AS y FROM ({FACILITY_EXTRACTION_SQL})"
)

FACILITY_COUNT_BY_REGION_SQL = f"""
SELECT region_id, count(*) AS number_of_hospitals FROM ({_FACILITY_POINTS_SQL}) GROUP BY region_id
"""

COUNTY_FACILITY_COUNTS_SQL = f"""
SELECT c.region_id, c.state_id, c.name, f.number_of_hospitals
FROM county_shapes c JOIN ({FACILITY_COUNT_BY_REGION_SQL}) f ON c.region_id = f.region_id
"""

CHOROPLETH_CLASSES_SQL = f"""
WITH cc AS ({COUNTY_FACILITY_COUNTS_SQL}),
s AS (SELECT min(number_of_hospitals) AS lo, max(number_of_hospitals) AS hi FROM cc)
SELECT region_id, number_of_hospitals,
  CAST(CASE WHEN hi = lo THEN 1
       ELSE least(9, 1 + (9 * (number_of_hospitals - lo)) // (hi - lo)) END AS INTEGER) AS colour_class
FROM cc, s
"""

CHOROPLETH_LEGEND_SQL = f"""
WITH cc AS ({COUNTY_FACILITY_COUNTS_SQL}),
s AS (SELECT min(number_of_hospitals) AS lo, max(number_of_hospitals) AS hi FROM cc)
SELECT CAST(k AS INTEGER) AS colour_class,
  lo + (k - 1) * CAST(hi - lo AS DOUBLE) / 9.0 AS lower,
  lo + k * CAST(hi - lo AS DOUBLE) / 9.0 AS upper
FROM s, range(1, 10) t(k)
"""

_DISTINCT_POINTS_SQL = assignment_sql(
    "SELECT row_number() OVER () AS rid, id, type, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y "
    f"FROM ({FACILITY_EXTRACTION_TAGGED_NODES_SQL})"
)

REGION_DENSITY_DISTINCT_SQL = f"""
SELECT c.region_id, c.name, f.facilities
FROM county_shapes c JOIN (
  SELECT region_id, count(DISTINCT (type, id)) AS facilities
  FROM ({_DISTINCT_POINTS_SQL}) WHERE region_id IS NOT NULL GROUP BY region_id
) f ON c.region_id = f.region_id
"""


def simplified_county_map(spark: SparkSession, root: str, tolerance: float = 5000.0, prefix: str | None = None) -> DataFrame:
    """Projected counties with far fewer border points, for quick drawing; also written as one GeoJSON collection.

    No dropped point lies more than ``tolerance`` metres from the new border, and neighbours still meet.
    """
    counties = simplify_regions(tables.county_shapes(spark, root), tolerance).select("region_id", "name", "geometry")
    counties = stage(counties, "simplified_counties")
    features = counties.select("region_id", feature_json(["region_id", "name"]).alias("feature"))
    write_feature_collection(features, f"{prefix or shared_path(spark, 'simplified_map')}/counties_geojson", order_by="region_id")
    return counties


def _albers_sql(column: str) -> str:
    """DuckDB expression projecting a geometry column with the same formulas."""
    from cartoflux.functions.projection import CONUS_ALBERS, albers_constants

    p = CONUS_ALBERS
    n, c, rho0 = albers_constants(p)
    e2 = p.ecc2
    e = e2 ** 0.5
    s = "sin(radians(v.y))"
    q = f"({1 - e2!r} * ({s} / (1.0 - {e2!r} * {s} * {s}) - ln((1.0 - {e!r} * {s}) / (1.0 + {e!r} * {s})) / {2 * e!r}))"
    rho = f"({p.a!r} * sqrt({c!r} - {n!r} * {q}) / {n!r})"
    theta = f"({n!r} * radians(((v.x - ({p.lon0!r}) + 180.0) % 360.0 + 360.0) % 360.0 - 180.0))"
    vertex = f"{{'x': {rho} * sin({theta}), 'y': {rho0!r} - {rho} * cos({theta})}}"
    return (
        f"list_transform({column}, lambda poly: list_transform(poly, lambda ring: "
        f"list_transform(ring, lambda v: {vertex})))"
    )


COUNTY_ALBERS_SQL = f"SELECT region_id, {_albers_sql('geometry')} AS geometry FROM county_shapes"
STATE_ALBERS_SQL = f"SELECT state_id, name, {_albers_sql('geometry')} AS geometry FROM state_shapes"

REGION_DENSITY_SQL = f"""
WITH cls AS ({CHOROPLETH_CLASSES_SQL})
SELECT c.region_id, c.name, cls.number_of_hospitals, cls.colour_class, {_albers_sql('c.geometry')} AS geometry
FROM county_shapes c JOIN cls ON c.region_id = cls.region_id
"""


def facility_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Facility points per state, through their county, for the state layer of the map.

    Points are counted per county first (combined map-side), so only one row
    per county reaches the state roll-up; points outside every county drop out.
    """
    counties = tables.county_shapes(spark, root).select("region_id", "state_id")
    per_county = dn.count_by_region(facility_points(spark, root)).where(F.col("region_id").isNotNull())
    per_state = per_county.join(counties, "region_id").groupBy("state_id").agg(
        F.sum("number_of_hospitals").cast("long").alias("number_of_hospitals")
    )
    states = tables.state_shapes(spark, root).select("state_id", "stusps", "name")
    return states.join(per_state, "state_id").select("state_id", "stusps", "name", "number_of_hospitals")


FACILITY_COUNTS_BY_STATE_SQL = f"""
SELECT s.state_id, s.stusps, s.name, CAST(sum(f.number_of_hospitals) AS BIGINT) AS number_of_hospitals
FROM ({FACILITY_COUNT_BY_REGION_SQL}) f
JOIN county_shapes c ON c.region_id = f.region_id
JOIN state_shapes s ON s.state_id = c.state_id
GROUP BY s.state_id, s.stusps, s.name
"""


def facility_density_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Facility points per 1,000 km² of land in each county with points, for an area-normalised map.

    Counties without land area get a null density.
    """
    counts = facility_count_by_region(spark, root).where(F.col("region_id").isNotNull())
    counties = tables.county_shapes(spark, root).select("region_id", "name", "aland")
    joined = counties.join(counts, "region_id")
    per_area = F.when(F.col("aland") > 0, F.col("number_of_hospitals") * F.lit(1e9) / F.col("aland"))
    return joined.select("region_id", "name", "number_of_hospitals", "aland", per_area.alias("per_1000_km2"))


FACILITY_DENSITY_BY_AREA_SQL = f"""
SELECT c.region_id, c.name, f.number_of_hospitals, c.aland,
  CASE WHEN c.aland > 0 THEN f.number_of_hospitals * 1e9 / c.aland END AS per_1000_km2
FROM county_shapes c JOIN ({FACILITY_COUNT_BY_REGION_SQL}) f ON c.region_id = f.region_id
"""
