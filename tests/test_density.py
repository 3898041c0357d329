"""Point-in-region, counts, colour classes, projection and GeoJSON."""

from __future__ import annotations

import contextlib
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from cartoflux.functions.projection import CONUS_ALBERS, AlbersParams, albers_point, albers_xy
from cartoflux.operators import density as dn
from cartoflux.operators import spatial as sp
from cartoflux.plans import density as de
from oracle import assert_same

CASES = [
    "point_in_region", "point_in_region_float", "facility_count_by_region", "county_facility_counts",
    "choropleth_classes", "choropleth_legend", "county_albers", "state_albers", "region_density_distinct",
    "facility_counts_by_state", "facility_density_by_area",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb(spark, sf001, name):
    assert_same(getattr(de, name)(spark, sf001), sf001, getattr(de, name.upper() + "_SQL"), digits=7)


def test_region_density_and_outputs(spark, sf001, scratch_dir):
    import datetime as dt

    start = dt.datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=dt.timezone.utc)
    df = de.region_density(spark, sf001, prefix=scratch_dir, start=start)
    assert_same(df, sf001, de.REGION_DENSITY_SQL, digits=7)
    out = os.path.join(scratch_dir, "2024-05-06T07:08:09-12")
    for name in ("counties_geojson", "states_geojson"):
        files = [f for f in os.listdir(os.path.join(out, name)) if f.startswith("part-")]
        assert len(files) == 1
        doc = json.loads(open(os.path.join(out, name, files[0])).read())
        assert doc["type"] == "FeatureCollection"
    counties = json.loads(open(os.path.join(out, "counties_geojson", [
        f for f in os.listdir(os.path.join(out, "counties_geojson")) if f.startswith("part-")][0])).read())
    assert len(counties["features"]) == df.count()


def test_geojson_features(spark, sf001, scratch_dir):
    features = de.region_geojson_export(spark, sf001, prefix=scratch_dir)
    dens = {r["region_id"]: r for r in de.density_table(spark, sf001).collect()}
    for row in features.collect():
        doc = json.loads(row["feature"])
        want = dens[row["region_id"]]
        assert doc["type"] == "Feature"
        assert doc["properties"]["number_of_hospitals"] == want["number_of_hospitals"]
        assert doc["properties"]["colour_class"] == want["colour_class"]
        geom = want["geometry"]
        if len(geom) == 1:
            assert doc["geometry"]["type"] == "Polygon"
            assert doc["geometry"]["coordinates"][0][0] == pytest.approx([geom[0][0][0]["x"], geom[0][0][0]["y"]])
        else:
            assert doc["geometry"]["type"] == "MultiPolygon"
            assert len(doc["geometry"]["coordinates"]) == len(geom)


def _square(x0, y0, x1, y1, clockwise=True):
    ring = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    if not clockwise:
        ring = ring[::-1]
    return [{"x": float(x), "y": float(y)} for x, y in ring]


@pytest.fixture(scope="module")
def regions(spark):
    # Made-up regions for the test: a square with a hole, its neighbour sharing an
    # edge, a two-part region, an overlapping region and a concave shape.
    concave = [{"x": float(x), "y": float(y)} for x, y in [(20, 0), (20, 10), (25, 5), (30, 10), (30, 0), (20, 0)]]
    rows = [
        (0, "A", [[_square(0, 0, 10, 10), _square(4, 4, 6, 6, clockwise=False)]]),
        (1, "B", [[_square(10, 0, 20, 10)]]),
        (2, "C", [[_square(-10, -10, -5, -5)], [_square(40, 40, 45, 45)]]),
        (3, "D", [[_square(5, 5, 15, 15)]]),
        (4, "E", [[concave]]),
        (5, "H", [[_square(4, 4, 6, 6)]]),
    ]
    return spark.createDataFrame(
        rows, "ordinal long, region_id string, geometry array<array<array<struct<x:double,y:double>>>>"
    )


POINTS = [
    (1, 2.0, 2.0, "A"), (2, 10.0, 5.0, "A"), (3, 15.0, 2.0, "B"), (4, 4.5, 4.5, "H"),
    (5, 4.0, 5.0, "A"), (6, -7.0, -7.0, "C"), (7, 42.0, 42.0, "C"), (8, 12.0, 12.0, "D"),
    (9, 25.0, 7.0, None), (10, 25.0, 3.0, "E"), (11, 0.0, 0.0, "A"), (12, 100.0, 100.0, None),
    (13, None, 3.0, None), (14, 7.0, 7.0, "A"), (15, 25.0, 5.0, "E"), (16, 22.5, 7.5, "E"),
]


@pytest.mark.parametrize("cell", [0.25, 1.0, 5.0, 40.0])
def test_handmade_regions(spark, regions, cell):
    pts = spark.createDataFrame([p[:3] for p in POINTS], "id long, lon double, lat double")
    got = {r["id"]: r["region_id"] for r in sp.assign_regions(pts, regions, cell_degrees=cell).collect()}
    assert got == {p[0]: p[3] for p in POINTS}


def test_duplicate_points_keep_rows(spark, regions):
    pts = spark.createDataFrame([(1, 2.0, 2.0)] * 3 + [(2, None, None)], "id long, lon double, lat double")
    assert sp.assign_regions(pts, regions).count() == 4


def test_plan_is_equi_join_without_python(spark, sf001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        de.point_in_region(spark, sf001).explain("formatted")
    plan = buf.getvalue()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashJoin" in plan


def test_colour_classes_edges(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 10), ("c", 5), ("d", 9)], "region_id string, number_of_hospitals long")
    got = {r["region_id"]: r["colour_class"] for r in dn.colour_classes(counts).collect()}
    assert got == {"a": 1, "b": 9, "c": 5, "d": 9}
    same = spark.createDataFrame([("a", 4), ("b", 4)], "region_id string, number_of_hospitals long")
    assert {r["colour_class"] for r in dn.colour_classes(same).collect()} == {1}
    legend = dn.colour_legend(spark, counts).orderBy("colour_class").collect()
    assert legend[0]["lower"] == 1.0 and legend[-1]["upper"] == 10.0
    assert all(a["upper"] == pytest.approx(b["lower"]) for a, b in zip(legend, legend[1:]))


def test_albers_known_values(spark):
    assert albers_point(-96.0, 37.5) == pytest.approx((0.0, 0.0), abs=1e-6)
    assert albers_point(-75.0, 35.0) == pytest.approx((1885428.4, -70817.0), abs=0.1)
    clarke = AlbersParams(a=6378206.4, e2=0.00676866, lat0=23.0)
    assert albers_point(-75.0, 35.0, clarke) == pytest.approx((1885472.7, 1535925.0), abs=0.1)
    row = spark.range(1).select(albers_xy(F.lit(-75.0), F.lit(35.0), CONUS_ALBERS).alias("p")).first()["p"]
    assert (row["x"], row["y"]) == pytest.approx((1885428.4, -70817.0), abs=0.1)


def _corner_square(low, high):
    low, high = float(low), float(high)
    return [(low, low), (low, high), (high, high), (high, low), (low, low)]


def test_overlapping_holes_and_replaced_boundaries(spark, scratch_dir):
    schema = "ordinal long, region_id string, geometry array<array<array<struct<x:double,y:double>>>>"
    points = spark.createDataFrame([(0, 4.6, 4.6), (1, 1.2, 1.2), (2, 3.0, 3.5), (3, 20.5, 20.5)], "id int, lon double, lat double")
    path = f"{scratch_dir}/regions"

    def found():
        rows = sp.assign_regions(points, spark.read.parquet(path)).collect()
        return {r["id"]: r["region_id"] for r in rows}

    # Two holes overlap between 4 and 5; a point there is in both and stays outside the region.
    spark.createDataFrame([(0, "a", [[_corner_square(0, 10), _corner_square(3, 5), _corner_square(4, 6)]])], schema).write.parquet(path)
    assert found() == {0: None, 1: "a", 2: "a", 3: None}
    spark.createDataFrame([(0, "b", [[_corner_square(20, 21)]])], schema).write.mode("overwrite").parquet(path)
    assert found() == {0: None, 1: None, 2: None, 3: "b"}
