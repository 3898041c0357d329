"""Extraction queries against DuckDB, hand-made edge cases and plan checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import Row

from cartoflux.operators import extraction as ex
from cartoflux.plans import facilities as fa
from cartoflux.sources import tables
from cartoflux.sources.tables import MAP_ENTITY_SCHEMA, SchemaMismatch, check_schema
from oracle import assert_same

CASES = [
    "entities_scan", "history_scan", "changeset_scan", "node_rows", "way_rows", "medical_nodes",
    "medical_ways", "medical_way_refs", "nodes_in_box", "way_node_join", "medical_amenity_entries",
    "tag_emptiness", "facility_extraction", "facility_extraction_tagged_nodes",
    "facility_extraction_clipped_ways", "facility_extraction_all_way_nodes",
    "facility_extraction_capped", "coordinates_to_float", "facility_counts_by_editor",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb(spark, sf001, name):
    df = getattr(fa, name)(spark, sf001)
    assert_same(df, sf001, getattr(fa, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["facility_extraction", "medical_amenity_entries", "nodes_in_box"])
def test_odd_tables(spark, odd_dir, name):
    odd = odd_dir
    assert_same(getattr(fa, name)(spark, odd), odd, getattr(fa, name.upper() + "_SQL"))


def test_minimum_slice_counts(spark, sf001):
    points = fa.facility_extraction(spark, sf001)
    assert points.count() > 0
    assert set(points.columns) == {"id", "type", "tags", "lat", "lon"}
    assert points.where("type = 'relation'").count() == 0


def _entity(id_, kind, tags=None, lat=None, lon=None, nds=None):
    return Row(
        id=id_, type=kind, tags=tags, lat=None if lat is None else Decimal(lat),
        lon=None if lon is None else Decimal(lon), nds=None if nds is None else [Row(ref=r) for r in nds],
        members=[], changeset=1, timestamp=dt.datetime(2020, 1, 1), uid=1, user="u", version=1, visible=True,
    )


@pytest.fixture(scope="module")
def handmade(spark):
    # Made-up entities for the test: edge cases of tags, refs and the box.
    rows = [
        _entity(1, "node", {"amenity": "hospital"}, "40.0000000", "-100.0000000"),
        _entity(2, "node", {"amenity": "Hospital"}, "40.0000000", "-100.0000000"),
        _entity(3, "node", {}, "19.5013900", "-161.7558300"),
        _entity(4, "node", None, "19.5013899", "-100.0000000"),
        _entity(5, "node", {"amenity": "clinic"}, "10.0000000", "10.0000000"),
        _entity(6, "node", {"building": "hospital"}, "64.8569400", "-68.0119700"),
        _entity(7, "node", {"amenity": "doctors"}, None, None),
        _entity(10, "way", {"amenity": "clinic"}, nds=[1, 5, 99, 1]),
        _entity(11, "way", {"amenity": "hospital"}, nds=None),
        _entity(12, "way", {"amenity": "doctors"}, nds=[]),
        _entity(13, "way", {"amenity": "hospital"}, nds=[3, 6]),
        _entity(1, "relation", {"amenity": "hospital"}),
    ]
    return spark.createDataFrame(rows, MAP_ENTITY_SCHEMA)


def _bag(df):
    return sorted((r["type"], r["id"], str(r["lat"]), str(r["lon"])) for r in df.collect())


def test_edge_cases_default(handmade):
    got = _bag(ex.extract_facilities(handmade))
    assert got == sorted([
        ("node", 1, "40.0000000", "-100.0000000"),
        ("node", 2, "40.0000000", "-100.0000000"),
        ("node", 3, "19.5013900", "-161.7558300"),
        ("node", 6, "64.8569400", "-68.0119700"),
        ("way", 10, "40.0000000", "-100.0000000"),
        ("way", 10, "10.0000000", "10.0000000"),
        ("way", 10, "40.0000000", "-100.0000000"),
    ])


def test_edge_case_options(handmade):
    tagged = _bag(ex.extract_facilities(handmade, tagged_nodes_only=True))
    assert [r for r in tagged if r[0] == "node"] == [("node", 1, "40.0000000", "-100.0000000")]
    clipped = _bag(ex.extract_facilities(handmade, clip_ways=True))
    assert ("way", 10, "10.0000000", "10.0000000") not in clipped
    resolved = _bag(ex.extract_facilities(handmade, resolve_all_nodes=True))
    assert ("way", 13, "19.5013900", "-161.7558300") in resolved
    distinct = ex.extract_facilities(handmade, distinct_entities=True)
    assert distinct.groupBy("type", "id").count().where("count > 1").count() == 0
    assert distinct.count() == 5


def test_medical_entries_null_and_empty(handmade):
    from cartoflux.functions.tags import matching_entries, tag_value_in

    got = {(r["type"], r["id"]): (r["e"], r["m"]) for r in handmade.select(
        "id", "type", matching_entries("tags").alias("e"), tag_value_in("tags").alias("m")).collect()}
    assert got[("node", 4)] == (None, False)
    assert got[("node", 3)] == ({}, False)
    assert got[("node", 2)] == ({}, False)
    assert got[("node", 1)] == ({"amenity": "hospital"}, True)


def explain_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_box_filter_reaches_scan(spark, sf001):
    plan = explain_text(fa.nodes_in_box(spark, sf001))
    assert "GreaterThanOrEqual(lon,-161.7558300)" in plan
    assert "LessThanOrEqual(lat,64.8569400)" in plan


def test_schema_check_rejects_missing_and_mistyped():
    from pyspark.sql import types as T

    bad = T.StructType([f for f in MAP_ENTITY_SCHEMA.fields if f.name != "nds"])
    with pytest.raises(SchemaMismatch):
        check_schema(bad, MAP_ENTITY_SCHEMA)
    retyped = T.StructType([T.StructField(f.name, T.StringType() if f.name == "id" else f.dataType) for f in MAP_ENTITY_SCHEMA.fields])
    with pytest.raises(SchemaMismatch):
        check_schema(retyped, MAP_ENTITY_SCHEMA)


def test_orc_round_trip(spark, sf001, scratch_dir):
    entities = tables.map_entities(spark, sf001)
    path = os.path.join(scratch_dir, "map_entities.orc")
    entities.write.orc(path)
    back = tables.read_table(spark, scratch_dir, "map_entities", fmt="orc")
    assert back.count() == entities.count()
    left = back.select("id", "type", "lat", "lon", "nds", "version").exceptAll(
        entities.select("id", "type", "lat", "lon", "nds", "version"))
    assert left.count() == 0


def test_distinct_extraction_laws(spark, sf001):
    from oracle import duck

    got = fa.facility_extraction_distinct(spark, sf001).collect()
    keys = [(r["type"], r["id"]) for r in got]
    assert len(keys) == len(set(keys))
    con = duck(sf001)
    rows = con.execute(f"SELECT type, id, lat, lon FROM ({fa.FACILITY_EXTRACTION_SQL})").fetchall()
    allowed: dict[tuple, set] = {}
    for kind, id_, lat, lon in rows:
        allowed.setdefault((kind, id_), set()).add((lat, lon))
    assert set(keys) == set(allowed)
    assert all((r["lat"], r["lon"]) in allowed[(r["type"], r["id"])] for r in got)


def _nearest_float32(value: Decimal) -> float:
    """The float32 nearest to ``value``, ties to even, found with exact fractions."""
    import numpy as np
    from fractions import Fraction

    exact = Fraction(value)
    guess = np.float32(float(value))
    best = None
    for cand in (np.nextafter(guess, np.float32(-np.inf)), guess, np.nextafter(guess, np.float32(np.inf))):
        dist = abs(Fraction(float(cand)) - exact)
        even = int(np.array(cand, dtype=np.float32).view(np.uint32)) % 2 == 0
        key = (dist, not even)
        if best is None or key < best[0]:
            best = (key, float(cand))
    return best[1]


def test_float_rounding_is_exact(spark, sf001):
    exact = fa.facility_extraction(spark, sf001, preview_rows=0).collect()
    floats = fa.coordinates_to_float(spark, sf001).collect()
    want = sorted((r["id"], r["type"], _nearest_float32(r["lat"]), _nearest_float32(r["lon"])) for r in exact)
    got = sorted((r["id"], r["type"], float(r["lat"]), float(r["lon"])) for r in floats)
    assert got == want


def test_box_nodes_pass_without_a_shuffle(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fa.facility_extraction(spark, sf001, preview_rows=0)._jdf.queryExecution().sparkPlan()
        branches = [str(b) for b in (plan.children().apply(0), plan.children().apply(1))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joined, passed = sorted(branches, key=lambda b: "Join" not in b)
    assert "Join" in joined and "Join" not in passed
    assert "GreaterThanOrEqual(lon" in passed.partition("PushedFilters")[2]
