"""Facility reports against DuckDB SQL, and footprints against plain arithmetic."""

from __future__ import annotations

import pytest

from cartoflux.functions.projection import albers_point
from cartoflux.plans import atlas
from oracle import assert_same


@pytest.mark.parametrize("name", ["facility_directory", "tag_usage", "facility_change_log", "density_hotspots"])
def test_matches_duckdb(spark, sf001, odd_dir, name):
    for root in (sf001, odd_dir):
        assert_same(getattr(atlas, name)(spark, root), root, getattr(atlas, name.upper() + "_SQL"), digits=7)


def test_footprints(spark, sf001):
    entities = spark.read.parquet(f"{sf001}/map_entities.parquet").where("type <> 'relation'").select("type", "id", "tags", "lat", "lon", "nds").collect()
    nodes = {r["id"]: (float(r["lon"]), float(r["lat"])) for r in entities if r["type"] == "node" and r["lat"] is not None}
    medical = ("hospital", "doctors", "clinic")
    ways = {r["id"]: [n and n["ref"] for n in r["nds"] or []] for r in entities if r["type"] == "way" and (r["tags"] or {}).get("amenity") in medical}
    rows = atlas.facility_footprints(spark, sf001).collect()
    assert sorted(r["id"] for r in rows) == sorted(ways)
    for row in rows:
        refs = ways[row["id"]]
        points = [nodes[ref] for ref in refs if ref in nodes]
        assert [(p["x"], p["y"]) for p in row["geometry"]] == points and row["missing"] == len(refs) - len(points)
        assert row["closed"] == (len(refs) >= 4 and refs[0] is not None and refs[0] == refs[-1])
        assert (row["length_km"] > 0) == (len(set(points)) > 1)
        if row["closed"]:
            flat = [albers_point(*p) for p in points]
            area = abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(flat, flat[1:] + flat[:1]))) / 2
            assert row["area_m2"] == pytest.approx(area, rel=1e-6, abs=1)
        else:
            assert row["area_m2"] is None
