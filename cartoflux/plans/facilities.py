"""Facility extraction jobs over a table folder, with DuckDB reference SQL.

Every job takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns a DataFrame.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflux.functions.tags import matching_entries, tag_count, tags_empty, tag_value_in
from cartoflux.operators import extraction as ex
from cartoflux.operators.outlines import relation_outlines
from cartoflux.session import shared_path, stage
from cartoflux.sinks.preview import preview
from cartoflux.sources import tables

_MEDICAL = "tags['amenity'] IN ('hospital', 'doctors', 'clinic')"
_BOX = "lon BETWEEN -161.75583 AND -68.01197 AND lat BETWEEN 19.50139 AND 64.85694"


def entities_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with its full nested schema, as stored."""
    return tables.map_entities(spark, root)


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every full-history row, all versions and deletions, as stored."""
    return tables.map_history(spark, root)


def changeset_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every changeset row as stored."""
    return tables.map_changesets(spark, root)


ENTITIES_SCAN_SQL = "SELECT * FROM map_entities"
HISTORY_SCAN_SQL = "SELECT * FROM map_history"
CHANGESET_SCAN_SQL = "SELECT * FROM map_changesets"


def node_rows(spark: SparkSession, root: str) -> DataFrame:
    """Node rows with the columns a point job needs."""
    return ex.node_rows(tables.map_entities(spark, root))


NODE_ROWS_SQL = "SELECT id, tags, lat, lon FROM map_entities WHERE type = 'node'"


def way_rows(spark: SparkSession, root: str) -> DataFrame:
    """Way rows with their tags and node lists."""
    return ex.way_rows(tables.map_entities(spark, root))


WAY_ROWS_SQL = "SELECT id, tags, nds FROM map_entities WHERE type = 'way'"


def medical_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node rows whose amenity tag is exactly hospital, doctors or clinic."""
    return ex.medical_nodes(tables.map_entities(spark, root))


MEDICAL_NODES_SQL = f"SELECT id, tags, lat, lon FROM map_entities WHERE type = 'node' AND {_MEDICAL}"


def medical_ways(spark: SparkSession, root: str) -> DataFrame:
    """Way rows whose amenity tag is exactly hospital, doctors or clinic, node lists unchanged."""
    return ex.medical_ways(tables.map_entities(spark, root))


MEDICAL_WAYS_SQL = f"SELECT id, tags, nds FROM map_entities WHERE type = 'way' AND {_MEDICAL}"


def medical_way_refs(spark: SparkSession, root: str) -> DataFrame:
    """One row per node reference of every medical way, repeats kept."""
    return ex.medical_way_refs(tables.map_entities(spark, root))


MEDICAL_WAY_REFS_SQL = f"""
SELECT id, nd.ref AS ref
FROM (SELECT id, unnest(nds) AS nd FROM map_entities WHERE type = 'way' AND {_MEDICAL})
"""


def nodes_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Node rows inside the fixed box, whatever their tags."""
    return ex.nodes_in_box(tables.map_entities(spark, root))


NODES_IN_BOX_SQL = f"SELECT id, type, tags, lat, lon FROM map_entities WHERE type = 'node' AND {_BOX}"


def way_node_join(spark: SparkSession, root: str) -> DataFrame:
    """Medical ways resolved to coordinates through their medical nodes."""
    return ex.way_node_join(tables.map_entities(spark, root))


_WAY_BRANCH = f"""
SELECT w.id, 'way' AS type, w.tags, n.lat, n.lon
FROM (SELECT id, tags, unnest(nds) AS nd FROM map_entities WHERE type = 'way' AND {_MEDICAL}) w
JOIN (SELECT id, lat, lon FROM map_entities WHERE type = 'node' AND {{node_rule}}) n
  ON w.nd.ref = n.id
"""
WAY_NODE_JOIN_SQL = _WAY_BRANCH.format(node_rule=_MEDICAL)


def medical_amenity_entries(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, the sub-map of tags that satisfies the medical rule."""
    entities = tables.map_entities(spark, root)
    return entities.select(
        "id",
        "type",
        matching_entries("tags").alias("medical_amenity"),
        tag_value_in("tags").alias("is_medical"),
    )


MEDICAL_AMENITY_ENTRIES_SQL = f"""
SELECT id, type,
  CASE WHEN tags IS NULL THEN NULL
       WHEN {_MEDICAL} THEN MAP {{'amenity': tags['amenity']}}
       ELSE MAP {{}}::MAP(VARCHAR, VARCHAR) END AS medical_amenity,
  coalesce({_MEDICAL}, false) AS is_medical
FROM map_entities
"""


def tag_emptiness(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, the number of tag entries and whether the map is empty or missing."""
    entities = tables.map_entities(spark, root)
    return entities.select("id", "type", tag_count("tags").alias("tag_count"), tags_empty("tags").alias("is_empty"))


TAG_EMPTINESS_SQL = """
SELECT id, type, CAST(cardinality(tags) AS INTEGER) AS tag_count,
  (tags IS NULL OR cardinality(tags) = 0) AS is_empty
FROM map_entities
"""


def facility_extraction(spark: SparkSession, root: str, preview_rows: int = 20) -> DataFrame:
    """The whole extraction job with the default options.

    Opens the history and changeset tables as well (schema checks only; no
    column of theirs is used) and prints the first ``preview_rows`` result rows
    untruncated (none when 0).
    """
    entities = tables.map_entities(spark, root)
    tables.map_history(spark, root)
    tables.map_changesets(spark, root)
    result = ex.extract_facilities(entities)
    if preview_rows:
        preview(result, preview_rows, truncate=False)
    return result


_NODE_BRANCH = f"SELECT id, type, tags, lat, lon FROM map_entities WHERE type = 'node' AND {_BOX}"
FACILITY_EXTRACTION_SQL = f"{WAY_NODE_JOIN_SQL} UNION ALL {_NODE_BRANCH}"


def facility_extraction_tagged_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Extraction with only medical nodes in the node branch."""
    return ex.extract_facilities(tables.map_entities(spark, root), tagged_nodes_only=True)


FACILITY_EXTRACTION_TAGGED_NODES_SQL = f"{WAY_NODE_JOIN_SQL} UNION ALL {_NODE_BRANCH} AND {_MEDICAL}"


def facility_extraction_clipped_ways(spark: SparkSession, root: str) -> DataFrame:
    """Extraction with way points limited to the box as well."""
    return ex.extract_facilities(tables.map_entities(spark, root), clip_ways=True)


FACILITY_EXTRACTION_CLIPPED_WAYS_SQL = (
    f"SELECT * FROM ({WAY_NODE_JOIN_SQL}) WHERE {_BOX} UNION ALL {_NODE_BRANCH}"
)


def facility_extraction_all_way_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Extraction where medical ways resolve through nodes of any tags."""
    return ex.extract_facilities(tables.map_entities(spark, root), resolve_all_nodes=True)


FACILITY_EXTRACTION_ALL_WAY_NODES_SQL = (
    f"{_WAY_BRANCH.format(node_rule='true')} UNION ALL {_NODE_BRANCH}"
)


def facility_extraction_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Extraction reduced to one row per (type, id)."""
    return ex.extract_facilities(tables.map_entities(spark, root), distinct_entities=True)


def facility_extraction_capped(spark: SparkSession, root: str, n: int = 10000) -> DataFrame:
    """The first n extraction rows by (type, id, lat, lon)."""
    return ex.capped(ex.extract_facilities(tables.map_entities(spark, root)), n)


FACILITY_EXTRACTION_CAPPED_SQL = f"""
SELECT * FROM ({FACILITY_EXTRACTION_SQL})
ORDER BY type NULLS LAST, id NULLS LAST, lat NULLS LAST, lon NULLS LAST
LIMIT 10000
"""


def coordinates_to_float(spark: SparkSession, root: str) -> DataFrame:
    """Extraction rows with coordinates rounded to 32-bit floats, moved last."""
    return ex.coordinates_to_float(ex.extract_facilities(tables.map_entities(spark, root)))


COORDINATES_TO_FLOAT_SQL = f"""
SELECT id, type, tags, CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon
FROM ({FACILITY_EXTRACTION_SQL})
"""


def facility_counts_by_editor(spark: SparkSession, root: str) -> DataFrame:
    """Extraction rows per editing account, with the account's share of all rows.

    A way point is attributed to the way's editor, a node point to the node's.
    Counts are combined map-side, so an account holding a large share of the
    rows costs one partial row per task.  They are written once, and the total is
    their sum, joined on a constant key.
    """
    points = ex.extract_facilities(tables.map_entities(spark, root), extra=("uid", "user"))
    per_editor = points.groupBy("uid", "user").agg(
        F.count(F.lit(1)).alias("facility_rows"),
        F.count_distinct("type", "id").alias("facilities"),
    )
    path = shared_path(spark, "facility_editors")
    per_editor.write.parquet(path)
    per_editor = spark.read.parquet(path)
    total = per_editor.agg(F.sum("facility_rows").alias("_total")).withColumn("_k", F.lit(1))
    return (
        per_editor.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select(
            "uid", "user", "facility_rows", "facilities",
            (F.col("facility_rows") / F.col("_total")).alias("share"),
        )
    )


FACILITY_COUNTS_BY_EDITOR_SQL = f"""
WITH p AS (
  SELECT w.id, 'way' AS type, w.uid, w.user
  FROM (SELECT id, uid, user, unnest(nds) AS nd FROM map_entities WHERE type = 'way' AND {_MEDICAL}) w
  JOIN (SELECT id FROM map_entities WHERE type = 'node' AND {_MEDICAL}) n ON w.nd.ref = n.id
  UNION ALL
  SELECT id, type, uid, user FROM map_entities WHERE type = 'node' AND {_BOX}
)
SELECT uid, user, count(*) AS facility_rows, count(DISTINCT (type, id)) AS facilities,
  count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY uid, user
"""


def facility_complete_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Medical entities of every kind with all they refer to, however deep, written as a table.

    Only relations can refer to relations, so only those are followed round by round, from
    the newly found ones alone; circles end because nothing new comes in.
    """
    entities = tables.map_entities(spark, root).select("type", "id", "tags", "lat", "lon", "nds", "members")
    medical = entities.where(tag_value_in("tags")).select("type", "id")
    members = entities.where("type = 'relation'").select("id", F.explode("members").alias("m")).select(
        "id", F.col("m.type").alias("kind"), F.col("m.ref").alias("ref")
    )
    members = stage(members.where("ref IS NOT NULL").distinct(), "relation_members")
    new = stage(medical.where("type = 'relation'").select("id").distinct(), "relations")
    chosen = new
    while not new.isEmpty():
        below = members.where("kind = 'relation'").join(new, "id", "left_semi").select(F.col("ref").alias("id")).distinct()
        new = stage(below.join(chosen, "id", "left_anti"), "relations")
        chosen = stage(chosen.unionAll(new), "relations")
    parts = members.join(chosen, "id", "left_semi").select(F.col("kind").alias("type"), F.col("ref").alias("id"))
    keys = stage(medical.unionAll(parts).unionAll(chosen.select(F.lit("relation").alias("type"), "id")).distinct(), "extract_keys")
    ways = entities.where("type = 'way'").join(keys, ["type", "id"], "left_semi")
    refs = ways.select(F.lit("node").alias("type"), F.explode("nds.ref").alias("id")).where("id IS NOT NULL")
    rows = entities.join(keys.unionAll(refs).distinct(), ["type", "id"], "left_semi").dropDuplicates(["type", "id"])
    out = out or shared_path(spark, "facility_extract")
    rows.write.parquet(out)
    return spark.read.parquet(out)


FACILITY_COMPLETE_EXTRACT_SQL = f"""
WITH RECURSIVE link AS (
  SELECT type, id, 'node' AS kind, unnest(nds).ref AS ref FROM map_entities WHERE type = 'way'
  UNION SELECT type, id, m.type, m.ref FROM (SELECT type, id, unnest(members) AS m FROM map_entities WHERE type = 'relation')),
chosen AS (
  SELECT DISTINCT type, id FROM map_entities WHERE {_MEDICAL}
  UNION SELECT l.kind, l.ref FROM chosen c JOIN link l ON c.type = l.type AND c.id = l.id WHERE l.ref IS NOT NULL)
SELECT DISTINCT type, id, tags, lat, lon, nds, members FROM map_entities e SEMI JOIN chosen c ON e.type = c.type AND e.id = c.id
"""


def facility_relation_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Outlines and holes of medical facilities that are mapped as relations; open ones have no geometry."""
    entities = tables.map_entities(spark, root)
    relations = entities.where((F.col("type") == "relation") & tag_value_in("tags")).select("id", "members").dropDuplicates(["id"])
    ways = entities.where("type = 'way'").select("id", "nds")
    return relation_outlines(relations, ways, entities.where("type = 'node'").select("id", "lat", "lon"))
