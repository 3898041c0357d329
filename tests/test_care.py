"""Nearest facilities, sites, complete extracts and yearly counts against brute force."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from cartoflux.operators.components import connected_components
from cartoflux.operators.sphere import close_links, nearest, on_sphere
from cartoflux.plans import care, density, facilities, history
from cartoflux.sources import tables
from oracle import assert_same, canon, duck

RADIUS_KM = 6371.0088


def _km(a, b):
    """Great-circle distances between two lists of (lat, lon), by the haversine formula."""
    a, b = np.radians(np.array(a, float))[:, None], np.radians(np.array(b, float))[None]
    half = np.sin((b - a)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b - a)[..., 1] / 2) ** 2
    return 2 * RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(half)))


def _scattered(rng, n):
    """Positions all over the sphere, at the poles, on both sides of the 180th meridian and in a crowd."""
    anywhere = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)]
    special = [(90.0, 12.0), (-90.0, 0.0), (0.0, 0.0), (10.0, 180.0), (10.0, -179.9999), (10.00001, 179.9999)]
    crowd = [(47.0 + rng.uniform(0, 0.01), 8.0 + rng.uniform(0, 0.01)) for _ in range(n)]
    return anywhere + special + crowd


@pytest.mark.parametrize("candidates", [3, 64])
def test_nearest_equals_brute_force(spark, candidates):
    rng = random.Random(candidates)
    points, targets = _scattered(rng, 300), _scattered(rng, 100)
    targets.append(points[5])
    p = spark.createDataFrame([(i, *v) for i, v in enumerate(points)], "id bigint, lat double, lon double")
    t = spark.createDataFrame([(i, *v) for i, v in enumerate(targets)] + [(9999, *targets[3])], "id bigint, lat double, lon double")
    got = {r.id: r for r in nearest(p, t, candidates).collect()}
    away = _km(points, targets)
    assert len(got) == len(points)
    for i in range(len(points)):
        assert abs(got[i].distance_km - away[i].min()) < 1e-6
        assert away[i][got[i].target_id] < away[i].min() + 1e-6
    assert got[5].distance_km == 0


def test_no_target(spark):
    p = spark.createDataFrame([(1, 2.0, 3.0)], "id bigint, lat double, lon double")
    assert [tuple(r) for r in nearest(p, p.where("id > 1")).select("id", "target_id", "distance_km").collect()] == [(1, None, None)]


def test_nearest_facility_and_access(spark, sf0001):
    got = care.nearest_facility(spark, sf0001).toPandas().set_index("id")
    con = duck(sf0001)
    medical = "coalesce(tags['amenity'] IN ('hospital', 'doctors', 'clinic'), false)"
    rows = con.execute(f"SELECT DISTINCT id, lat, lon, {medical} FROM map_entities WHERE type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL").fetchall()
    near, far = [r for r in rows if r[3]], [r for r in rows if not r[3]]
    best = _km([r[1:3] for r in far], [r[1:3] for r in near]).min(axis=1)
    assert len(got) == len(far)
    assert np.allclose(got.loc[[r[0] for r in far], "distance_km"].to_numpy(), best, atol=1e-6)
    counties = {r.region_id: r for r in care.region_care_access(spark, sf0001).collect()}
    spots = density.point_in_region(spark, sf0001).select("id", "region_id").distinct().toPandas()
    spots = spots[spots["id"].isin(got.index)].dropna()
    spots["km"] = got.loc[spots["id"], "distance_km"].to_numpy()
    want = spots.groupby("region_id")["km"].agg(["count", "mean", "max"])
    assert set(counties) == set(want.index)
    for region, row in want.iterrows():
        assert counties[region].nodes == row["count"]
        assert np.allclose([counties[region].mean_km, counties[region].max_km], row[["mean", "max"]].astype(float))


@pytest.mark.parametrize("pairs", [1, 4096])
def test_links_connect_like_all_pairs(spark, pairs):
    rng = random.Random(1)
    points = _scattered(rng, 60) + [(20 + i * 0.0008, 30.0) for i in range(40)] + [(50.0, 5.0)] * 30
    rows = spark.createDataFrame([(i, *v) for i, v in enumerate(points)], "node bigint, lat double, lon double")
    links = close_links(rows.select("node", *on_sphere("lat", "lon")), 0.1, pairs)
    got = {r.node: r.label for r in connected_components(links).collect()}
    label, close = list(range(len(points))), _km(points, points) <= 0.1
    for _ in points:
        label = [min(label[j] for j in np.flatnonzero(close[i])) for i in range(len(points))]
    assert [got.get(i, i) for i in range(len(points))] == label


def _sites(root):
    con = duck(root)
    medical = "tags['amenity'] IN ('hospital', 'doctors', 'clinic')"
    nodes = con.execute(f"SELECT DISTINCT id, lat, lon FROM map_entities WHERE type = 'node' AND {medical}").fetchall()
    ways = con.execute(f"SELECT DISTINCT id, nds FROM map_entities WHERE type = 'way' AND {medical}").fetchall()
    keys = [("node", n[0]) for n in nodes] + [("way", w[0]) for w in ways]
    site = {k: k for k in keys}
    links = [(("way", w), ("node", nd["ref"])) for w, nds in ways for nd in nds or [] if nd and ("node", nd["ref"]) in site]
    located = [n for n in nodes if n[1] is not None and n[2] is not None]
    close = _km([n[1:] for n in located], [n[1:] for n in located]) <= 0.1
    links += [(("node", located[i][0]), ("node", located[j][0])) for i, j in zip(*np.nonzero(close)) if i < j]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(site[a], site[b])
            changed |= site[a] != low or site[b] != low
            site[a] = site[b] = low
    sizes = {}
    for s in site.values():
        sizes[s] = sizes.get(s, 0) + 1
    return {(*k, *s, sizes[s]) for k, s in site.items()}


def test_facility_sites(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        got = care.facility_sites(spark, root).collect()
        assert {tuple(r) for r in got} == _sites(root) and len(got) == len(_sites(root))


def test_complete_extract(spark, sf001, odd_dir, scratch_dir):
    for root in (sf001, odd_dir):
        assert_same(facilities.facility_complete_extract(spark, root), root, facilities.FACILITY_COMPLETE_EXTRACT_SQL)
    # Made-up relations that hold each other, a missing one and a null member.
    rows = tables.map_entities(spark, sf001).where("type = 'relation'").limit(3).collect()
    chain = {0: [("relation", 2), ("relation", 77)], 1: [("relation", 0), None], 2: [("relation", 0), ("relation", 1), ("node", None)]}
    made = [
        {**row.asDict(), "id": i, "tags": {"amenity": "clinic"} if i == 0 else {},
         "members": [m and {"type": m[0], "ref": m[1], "role": ""} for m in chain[i]]}
        for i, row in enumerate(rows)
    ]
    spark.createDataFrame(made, tables.SCHEMAS["map_entities"]).write.parquet(os.path.join(scratch_dir, "map_entities.parquet"))
    assert sorted(r.id for r in facilities.facility_complete_extract(spark, scratch_dir).collect()) == [0, 1, 2]


def test_growth_equals_yearly_snapshots(spark, sf001):
    got = {tuple(canon(v) for v in r) for r in history.facility_growth_by_region(spark, sf001).collect()}
    con, want = duck(sf001), set()
    first, last = con.execute("SELECT year(min(timestamp)), year(max(timestamp)) FROM map_history").fetchone()
    for year in range(first, last + 1):
        con.execute(f"""CREATE OR REPLACE VIEW map_entities AS SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC) AS rn
            FROM map_history WHERE timestamp < make_timestamp({year + 1}, 1, 1, 0, 0, 0)) WHERE rn = 1 AND visible""")
        want |= {(year, *row) for row in con.execute(density.REGION_DENSITY_DISTINCT_SQL).fetchall()}
    assert got == want and want
