"""Jobs on the map's history: snapshot rebuild, yearly growth, reverts and edit sessions by county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartoflux.functions.tags import tag_value_in
from cartoflux.operators.density import attach_regions
from cartoflux.operators.extraction import DEFAULT_BOX
from cartoflux.operators.history import latest_versions
from cartoflux.operators.lookup import with_lookup
from cartoflux.operators.spatial import assign_regions
from cartoflux.operators.touching import boxes_touching_regions
from cartoflux.session import shared_path, stage
from cartoflux.sources import tables


def history_latest_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the snapshot from history, write it as a Parquet table and return the written table."""
    out = out or shared_path(spark, "snapshot")
    latest_versions(tables.map_history(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


HISTORY_LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC) AS rn FROM map_history)
WHERE rn = 1 AND visible
"""


def history_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per changeset: its editor, comment and what it changed in the history.

    Re-delivered history rows are removed first by shuffling on the full version
    key, which spreads evenly even when one changeset holds many rows; the
    per-changeset counts are then combined map-side.  Changesets without
    history rows report zeros.
    """
    history = tables.map_history(spark, root).select("changeset", "type", "id", "version", "visible")
    versions = history.dropDuplicates(["changeset", "type", "id", "version"])
    per_changeset = versions.groupBy("changeset").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("type", "id").alias("entities"),
        F.sum(F.when(~F.col("visible"), 1).otherwise(0)).cast("long").alias("deletions"),
        F.sum(F.when(F.col("type") == "node", 1).otherwise(0)).cast("long").alias("node_versions"),
        F.sum(F.when(F.col("type") == "way", 1).otherwise(0)).cast("long").alias("way_versions"),
        F.sum(F.when(F.col("type") == "relation", 1).otherwise(0)).cast("long").alias("relation_versions"),
    )
    changesets = tables.map_changesets(spark, root).select(
        "id", "user", "created_at", F.col("tags").getItem("comment").alias("comment")
    )
    joined = changesets.join(per_changeset, changesets["id"] == per_changeset["changeset"], "left")
    counts = ["versions", "entities", "deletions", "node_versions", "way_versions", "relation_versions"]
    return joined.select(
        F.col("id").alias("changeset"), "user", "created_at", "comment",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


HISTORY_CHANGE_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT changeset, type, id, version, visible FROM map_history),
p AS (
  SELECT changeset, count(*) AS versions, count(DISTINCT (type, id)) AS entities,
    sum(CASE WHEN NOT visible THEN 1 ELSE 0 END) AS deletions,
    sum(CASE WHEN type = 'node' THEN 1 ELSE 0 END) AS node_versions,
    sum(CASE WHEN type = 'way' THEN 1 ELSE 0 END) AS way_versions,
    sum(CASE WHEN type = 'relation' THEN 1 ELSE 0 END) AS relation_versions
  FROM v GROUP BY changeset)
SELECT c.id AS changeset, c.user, c.created_at, c.tags['comment'] AS comment,
  CAST(coalesce(p.versions, 0) AS BIGINT) AS versions, CAST(coalesce(p.entities, 0) AS BIGINT) AS entities,
  CAST(coalesce(p.deletions, 0) AS BIGINT) AS deletions, CAST(coalesce(p.node_versions, 0) AS BIGINT) AS node_versions,
  CAST(coalesce(p.way_versions, 0) AS BIGINT) AS way_versions,
  CAST(coalesce(p.relation_versions, 0) AS BIGINT) AS relation_versions
FROM map_changesets c LEFT JOIN p ON c.id = p.changeset
"""


def facility_growth_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct medical facilities per county at the end of every year (UTC) of the history.

    A version counts from its own year until the year before a higher one was made.  Ways
    meet the nodes whose years overlap theirs, so no year's snapshot is rebuilt.  Only the
    history of entities that were medical at some time is put in order.
    """
    year = F.year(F.to_utc_timestamp("timestamp", F.current_timezone()))
    history = tables.map_history(spark, root).withColumn("year", year)
    latest = history.agg(F.max("year")).first()[0]
    medical = F.col("visible") & tag_value_in("tags")
    versions = history.where("type <> 'relation'").select("type", "id", "version", "year", medical.alias("medical"), "lat", "lon", "nds")
    ever = versions.where("medical").select("type", "id").distinct()
    later = Window.partitionBy("type", "id").orderBy(F.desc("version")).rangeBetween(Window.unboundedPreceding, -1)
    spans = versions.join(ever, ["type", "id"], "left_semi").dropDuplicates(["type", "id", "version"])
    spans = spans.withColumn("last", F.coalesce(F.min("year").over(later) - 1, F.lit(latest)))
    spans = stage(spans.where("medical AND year <= last").select("type", "id", "year", "last", "lat", "lon", "nds"), "facility_years")

    nodes = spans.where("type = 'node'").drop("nds")
    refs = spans.where("type = 'way'").select("id", "year", "last", F.explode(F.array_distinct("nds.ref")).alias("ref"))
    at = nodes.select(F.col("id").alias("ref"), F.col("year").alias("from"), F.col("last").alias("to"), "lat", "lon")
    drawn = refs.join(at, "ref").select(
        F.lit("way").alias("type"), "id", F.greatest("year", "from").alias("year"), F.least("last", "to").alias("last"), "lat", "lon"
    )
    points = nodes.where(DEFAULT_BOX.contains()).unionByName(drawn.where("year <= last"))
    counties = tables.county_shapes(spark, root)
    placed = assign_regions(points, counties).where("region_id IS NOT NULL")
    yearly = placed.select("region_id", "type", "id", F.explode(F.sequence("year", "last")).alias("year")).distinct()
    counts = yearly.groupBy("year", "region_id").agg(F.count(F.lit(1)).alias("facilities"))
    return attach_regions(counts, counties, ("name",)).select("year", "region_id", "name", "facilities")


def edit_reverts(spark: SparkSession, root: str) -> DataFrame:
    """Edits that put an entity back to an earlier state, with what they undid.

    States are compared by a digest, so tags, node lists and members never reach the
    shuffle.  Both windows use the partitioning by entity.
    """
    state = F.struct(
        "visible",
        F.array_sort(F.coalesce(F.map_entries("tags"), F.array())).alias("tags"),
        "lat",
        "lon",
        F.coalesce("nds", F.array()).alias("nds"),
        F.coalesce("members", F.array()).alias("members"),
    )
    versions = tables.map_history(spark, root).select(
        "type", "id", "version", "timestamp", "changeset", "uid",
        F.unhex(F.sha2(F.to_json(state, {"ignoreNullFields": "false"}), 256)).alias("state"),
    )
    in_order = Window.partitionBy("type", "id").orderBy("version")
    alike = Window.partitionBy("type", "id", "state").orderBy("version")
    rows = versions.repartition("type", "id").dropDuplicates(["type", "id", "version"]).withColumns(
        {"place": F.row_number().over(in_order), "same_user": F.coalesce(F.col("uid") == F.lag("uid").over(in_order), F.lit(False))}
    )
    # Where the unbroken run of edits by this version's user begins.
    rows = rows.withColumn("run", F.max(F.when(~F.col("same_user"), F.col("place"))).over(in_order)).withColumns(
        {"restored_version": F.lag("version").over(alike), "restored": F.lag("place").over(alike)}
    )
    return rows.where("restored < place - 1").select(
        "type", "id", "version", "timestamp", "changeset", "uid", "restored_version",
        (F.col("place") - F.col("restored") - 1).cast("long").alias("undone"),
        (F.col("run") <= F.col("restored") + 1).alias("self_revert"),
    )


EDIT_REVERTS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version) AS n
  FROM (SELECT DISTINCT ON (type, id, version) type, id, version, timestamp, changeset, uid,
      md5(CAST({'v': visible, 't': list_sort(coalesce(map_entries(tags), [])), 'y': lat, 'x': lon, 'n': coalesce(nds, []),
        'm': coalesce(members, [])} AS JSON)::VARCHAR) AS state
    FROM map_history)),
r AS (
  SELECT b.type, b.id, b.n, max(a.n) AS back FROM v a JOIN v b ON a.type = b.type AND a.id = b.id AND a.n < b.n AND a.state = b.state
  GROUP BY b.type, b.id, b.n HAVING max(a.n) < b.n - 1)
SELECT b.type, b.id, b.version, b.timestamp, b.changeset, b.uid, a.version AS restored_version, r.n - r.back - 1 AS undone,
  (SELECT bool_and(coalesce(m.uid = b.uid, false)) FROM v m WHERE m.type = r.type AND m.id = r.id AND m.n > r.back AND m.n < r.n) AS self_revert
FROM r JOIN v b ON b.type = r.type AND b.id = r.id AND b.n = r.n JOIN v a ON a.type = r.type AND a.id = r.id AND a.n = r.back
"""


def changeset_counties(spark: SparkSession, root: str) -> DataFrame:
    """The counties that each edit session's bounding box touches."""
    boxes = tables.map_changesets(spark, root).select(
        F.col("id").alias("changeset"),
        *[F.col(f"{end}_{axis}").cast("double").alias(f"{end}{to}") for axis, to in (("lon", "x"), ("lat", "y")) for end in ("min", "max")],
    )
    counties = tables.county_shapes(spark, root)
    touched = boxes_touching_regions(boxes, counties, "changeset")
    return with_lookup(touched, counties, "region_id", {"name": "name"}, "ordinal")


CHANGESET_COUNTIES_SQL = """
WITH b AS (
  SELECT id AS changeset, min_lon::DOUBLE AS x0, max_lon::DOUBLE AS x1, min_lat::DOUBLE AS y0, max_lat::DOUBLE AS y1
  FROM map_changesets WHERE min_lon <= max_lon AND min_lat <= max_lat),
p AS (SELECT region_id, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS part FROM county_shapes),
r AS (SELECT region_id, part, unnest(rings) AS ring, generate_subscripts(rings, 1) AS n FROM p),
e AS (SELECT region_id, part, n, unnest(list_zip(ring, list_concat(ring[2:], ring[1:1]))) AS e FROM r),
s AS (SELECT region_id, part, n, e[1].x AS ax, e[1].y AS ay, e[2].x AS bx, e[2].y AS ey FROM e),
t AS (
  SELECT changeset, region_id, part, n,
    bool_or(least(ax, bx) <= x1 AND greatest(ax, bx) >= x0 AND least(ay, ey) <= y1 AND greatest(ay, ey) >= y0
      AND least((bx - ax) * (y0 - ay) - (ey - ay) * (x0 - ax), (bx - ax) * (y1 - ay) - (ey - ay) * (x0 - ax),
                (bx - ax) * (y0 - ay) - (ey - ay) * (x1 - ax), (bx - ax) * (y1 - ay) - (ey - ay) * (x1 - ax)) <= 0
      AND greatest((bx - ax) * (y0 - ay) - (ey - ay) * (x0 - ax), (bx - ax) * (y1 - ay) - (ey - ay) * (x0 - ax),
                   (bx - ax) * (y0 - ay) - (ey - ay) * (x1 - ax), (bx - ax) * (y1 - ay) - (ey - ay) * (x1 - ax)) >= 0) AS cut,
    count(*) FILTER ((ay > y0) <> (ey > y0) AND x0 < (bx - ax) * (y0 - ay) / (ey - ay) + ax) % 2 = 1 AS inside
  FROM b, s GROUP BY ALL),
h AS (
  SELECT changeset, region_id, part, bool_or(cut) OR (bool_or(inside AND n = 1) AND NOT bool_or(inside AND n > 1)) AS hit
  FROM t GROUP BY ALL)
SELECT DISTINCT changeset, region_id, name FROM h JOIN county_shapes USING (region_id) WHERE hit
"""
