"""Reverts and the counties of edit sessions against brute force."""

from __future__ import annotations

import pytest

from cartoflux.operators.touching import boxes_touching_regions
from cartoflux.plans import history
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_edit_reverts(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(history.edit_reverts(spark, root), root, history.EDIT_REVERTS_SQL)


def test_reverts_by_hand(spark, scratch_dir):
    # Made-up versions: (version, user, name tag); the map's other columns stay equal.
    versions = [(1, 7, "a"), (2, 8, "b"), (3, 8, "a"), (4, 8, "a"), (5, 8, "b"), (9, None, "a"), (9, None, "a"), (10, 7, "c"), (11, None, "a")]
    rows = [
        (1, "node", {"name": name, "x": "y"} if version % 2 else {"x": "y", "name": name}, version, user) for version, user, name in versions
    ]
    frame = spark.createDataFrame(rows, "id bigint, type string, tags map<string,string>, version bigint, uid bigint")
    frame.selectExpr(
        "id", "type", "tags", "cast(1 as decimal(9,7)) lat", "cast(1 as decimal(10,7)) lon",
        "if(version % 2 = 0, null, cast(array() as array<struct<ref:bigint>>)) nds",
        "cast(null as array<struct<type:string,ref:bigint,role:string>>) members", "version changeset",
        "timestamp'2020-01-01' timestamp", "uid", "'u' user", "version", "true visible",
    ).write.parquet(f"{scratch_dir}/map_history.parquet")
    got = history.edit_reverts(spark, scratch_dir).orderBy("version").collect()
    found = [(r.version, r.restored_version, r.undone, r.self_revert) for r in got]
    assert found == [(3, 1, 1, True), (5, 2, 2, True), (9, 4, 1, False), (11, 9, 1, False)]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_changeset_counties(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert assert_same(history.changeset_counties(spark, root), root, history.CHANGESET_COUNTIES_SQL) > 0


def test_boxes_by_hand(spark):
    def square(low, high):
        return [(low, low), (high, low), (high, high), (low, high), (low, low)]

    shapes = [(1, "ring", [[square(0.0, 10.0), square(2.0, 8.0)]]), (2, "twice", [[square(4.0, 5.0)], [square(4.5, 6.0)]])]
    regions = spark.createDataFrame(shapes, "ordinal int, region_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    boxes = {
        "in the hole": ((3.0, 3.5, 3.0, 3.5), set()),
        "on the hole's border": ((2.0, 2.0, 3.0, 3.0), {"ring"}),
        "inside the land": ((0.5, 1.0, 0.5, 1.0), {"ring"}),
        "over everything": ((-400.0, 700.0, -90.0, 90.0), {"ring", "twice"}),
        "corner": ((10.0, 12.0, 10.0, 12.0), {"ring"}),
        "across the hole": ((1.0, 9.0, 3.0, 3.1), {"ring"}),
        "both parts": ((4.6, 4.7, 4.6, 4.7), {"twice"}),
        "turned round": ((1.0, 0.0, 1.0, 2.0), set()),
        "no bound": ((None, 5.0, 1.0, 2.0), set()),
    }
    frame = spark.createDataFrame([(k, *v[0]) for k, v in boxes.items()], "box string, minx double, maxx double, miny double, maxy double")
    got = [tuple(r) for r in boxes_touching_regions(frame, regions, "box").collect()]
    assert sorted(got) == sorted((k, region) for k, v in boxes.items() for region in v[1])
