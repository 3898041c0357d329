"""Outlines of relations and the simplified county map."""

from __future__ import annotations

import json
import math
import os

import pytest

from cartoflux.operators.outlines import join_ends, relation_outlines
from cartoflux.operators.simplify import simplify_regions
from cartoflux.plans import density, facilities

SHAPE = "array<array<array<struct<x:double,y:double>>>>"


def test_join_ends():
    ways = [(5, 1, 2), (3, 3, 2), (9, 3, 1), (7, 4, 4), (8, None, None), (10, 20, 21), (11, 21, 22), (12, 21, 23)]
    got = {way: rest for *rest, way, step, back in join_ends(ways)}
    assert got == {3: [3, 3, True], 5: [3, 3, True], 9: [3, 3, True], 7: [7, 1, True], 8: [8, 1, False], 10: [10, 3, False], 11: [10, 3, False], 12: [10, 3, False]}


def _turns(ring):
    """A closed ring from its lowest point, in the direction of the lower neighbour."""
    own = ring[:-1]
    at = own.index(min(own))
    own = own[at:] + own[:at]
    return min(own, own[:1] + own[:0:-1])


def test_relation_outlines(spark):
    # Made-up map: a square of side 10 from three ways, a hole in it, a second square, a gap and odd members.
    big = 1 << 60
    places = {1: (0, 0), 2: (10, 0), 3: (10, 10), 4: (0, 10), 11: (2, 2), 12: (4, 2), 13: (4, 4), 21: (20, 0), 22: (30, 0), 23: (30, 9), 99: None}
    nodes = [(i, p and float(p[1]), p and float(p[0])) for i, p in places.items()]
    ways = {
        big: [1, 2], 102: [3, 2], 103: [3, None, 4, 1], 110: [11, 12, 13, 11], 120: [21, 22, 23, 21], 130: [1, 99, 2, 1], 140: [1, 2],
        150: [], 160: [3], 170: [1, 1234, 2, 1],
    }
    outer = [("way", w, "outer") for w in (big, 102, 103, 120, 130, 150, 160, 170, 180, None)]
    relations = [
        (1, [*outer, ("way", 110, "inner"), ("way", 110, "inner"), ("node", 1, "inner"), ("way", 120, "inner")]),
        (2, [("way", 140, None), ("way", 110, "inner")]),
        (3, None),
        (4, []),
    ]
    r = spark.createDataFrame(relations, "id bigint, members array<struct<type:string,ref:bigint,role:string>>")
    w = spark.createDataFrame([(i, [(n,) for n in refs]) for i, refs in [*ways.items(), (102, [3, 2])]], "id bigint, nds array<struct<ref:bigint>>")
    n = spark.createDataFrame(nodes + nodes[:3], "id bigint, lat double, lon double")
    rows = relation_outlines(r, w, n).collect()
    got = {(x.id, x.hole, x.ring_id): (x.ways, x.closed, x.outer_id) for x in rows}
    lone = {(1, False, i): (1, False, None) for i in (130, 150, 160, 170, 180)}
    assert len(rows) == len(got) and got == lone | {
        (1, False, 102): (3, True, None),
        (1, False, 120): (1, True, None),
        (1, True, 110): (1, True, 102),
        (1, True, 120): (1, True, 120),
        (2, False, 140): (1, False, None),
        (2, True, 110): (1, True, None),
    }
    ring = next(x.geometry for x in rows if (x.id, x.ring_id) == (1, 102))
    assert ring[0] == ring[-1] and _turns([tuple(v) for v in ring]) == [(0, 0), (0, 10), (10, 10), (10, 0)]
    assert all((x.geometry is not None) == x.closed for x in rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_outlines_of_the_map(spark, folder, request):
    rows = facilities.facility_relation_outlines(spark, request.getfixturevalue(folder)).collect()
    assert len({(r.id, r.hole, r.ring_id) for r in rows}) == len(rows)
    assert all(r.geometry[0] == r.geometry[-1] and len(r.geometry) > 3 for r in rows if r.closed)


def _away(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0.0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def _open(ring):
    """A ring's vertices without repeats in a row."""
    points = [tuple(v) for v in ring]
    return [p for i, p in enumerate(points) if p != points[i - 1]] or points[:1]


def check_simplified(before, after, tolerance):
    """All rules of the map: order, closed rings, size, distance, common borders and meeting points."""
    rings = [
        (_open(old), [tuple(v) for v in new])
        for key, shape in before.items()
        for polygons in zip(shape, after[key], strict=True)
        for old, new in zip(*polygons, strict=True)
    ]
    near, kept, dropped = {}, set(), set()
    for old, new in rings:
        assert new[0] == new[-1]
        own, at = new[:-1], 0
        assert len(set(own)) >= min(3, len(set(old)))
        for i, p in enumerate(old):
            near.setdefault(p, set()).update({old[i - 1], old[(i + 1) % len(old)]} - {p})
        start = old.index(own[0])
        old = old[start:] + old[:start] + [own[0]]
        places = []
        for p in new:
            at = old.index(p, at)
            places.append(at)
            at += 1
        for a, b in zip(places, places[1:]):
            assert all(_away(p, old[a], old[b]) <= tolerance * (1 + 1e-9) for p in old[a + 1 : b])
            dropped.update(old[a + 1 : b])
        kept.update(own)
    assert not kept & dropped
    assert all(len(near[p]) <= 2 for p in dropped)
    return sum(len(new) - 1 for _, new in rings) / sum(len(old) for old, _ in rings)


def test_simplified_county_map(spark, sf0001, scratch_dir):
    before = {r.region_id: r.geometry for r in density.county_albers(spark, sf0001).collect()}
    got = density.simplified_county_map(spark, sf0001, prefix=scratch_dir)
    after = {r.region_id: r.geometry for r in got.collect()}
    assert check_simplified(before, after, 5000.0) <= 0.6
    folder = os.path.join(scratch_dir, "counties_geojson")
    (part,) = [f for f in os.listdir(folder) if f.endswith(".txt")]
    with open(os.path.join(folder, part)) as file:
        assert len(json.load(file)["features"]) == len(before)


def test_simplified_odd_shapes(spark):
    def circle(x, y, size, n=60):
        return [(x + size * math.cos(2 * math.pi * i / n), y + size * math.sin(2 * math.pi * i / n)) for i in range(n)]

    inner = circle(-100.0, 40.0, 0.5)
    wavy = [(-90.0 + 0.01 * math.sin(i), 40.0 + i / 50) for i in range(51)]
    shapes = {
        "around": [[circle(-100.0, 40.0, 2.0) + circle(-100.0, 40.0, 2.0)[:1], inner + inner[:1]]],
        "enclave": [[inner[20:] + inner[:21]]],
        "west": [[wavy + [(-91.0, 41.0), (-91.0, 40.0), wavy[0]]]],
        "east": [[wavy[::-1] + [(-89.0, 40.0), (-89.0, 41.0), wavy[-1]]]],
        "spike": [[[(-80.0, 40.0), (-80.0, 40.1), (-80.0, 40.2), (-80.0, 40.1), (-80.0, 40.0), (-79.0, 40.0), (-79.0, 41.0), (-80.0, 40.0)]]],
        "point": [[[(-70.0, 40.0), (-70.0, 40.0)]]],
        "empty": [[[]]],
        "none": None,
    }
    frame = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(shapes.items())], f"ordinal int, region_id string, geometry {SHAPE}")
    from cartoflux.functions.projection import project_geometry

    before = {r.region_id: r.geometry for r in frame.select("region_id", project_geometry(frame.geometry).alias("geometry")).collect()}
    after = {r.region_id: r.geometry for r in simplify_regions(frame, 3000.0).collect()}
    assert before.pop("none") is None and after.pop("none") is None
    assert before.pop("empty") == after.pop("empty") == [[[]]]
    assert check_simplified(before, after, 3000.0) < 0.5
