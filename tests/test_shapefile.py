"""Zipped shapefile decoding: ring grouping, record order and attribute text."""

from __future__ import annotations

import io
import os
import struct
import zipfile

import pytest
from pyspark.sql import types as T

from cartoflux.sources.shapefile import read_shapefile_archives, read_shp


def _record(rings, kind: int = 5) -> bytes:
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    parts, n = [], 0
    for r in rings:
        parts.append(n)
        n += len(r)
    body = struct.pack("<i4d2i", kind, min(xs), min(ys), max(xs), max(ys), len(rings), n)
    body += struct.pack(f"<{len(parts)}i", *parts) + b"".join(struct.pack("<2d", *p) for p in pts)
    return body


def _archive(records, names) -> bytes:
    shp = b""
    for i, rings in enumerate(records):
        body = _record(rings)
        shp += struct.pack(">2i", i + 1, len(body) // 2) + body
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(shp) // 2) + struct.pack("<2i8d", 1000, 5, *([0.0] * 8))
    width = 12
    dbf = struct.pack("<4BIHH20x", 3, 126, 1, 1, len(names), 32 + 32 + 1, 1 + width)
    dbf += b"NAME".ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width, 0]) + b"\x00" * 14 + b"\x0d"
    for name in names:
        dbf += b" " + name.encode("utf-8").ljust(width, b" ")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("x.shp", header + shp)
        zf.writestr("x.dbf", dbf + b"\x1a")
    return buf.getvalue()


def test_rings_group_into_polygons(spark, scratch_dir):
    # Made-up shapes for the test: a square with a hole, and a two-part record.
    outer = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (3.0, 1.0), (3.0, 3.0), (1.0, 3.0), (1.0, 1.0)]
    island = [(10.0, 10.0), (10.0, 11.0), (11.0, 11.0), (11.0, 10.0), (10.0, 10.0)]
    with open(os.path.join(scratch_dir, "shapes.zip"), "wb") as f:
        f.write(_archive([[outer, hole], [outer, island]], ["Île  ", "007"]))
    rows = read_shapefile_archives(spark, scratch_dir, {"name": ("NAME", T.StringType())}).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in rows] == [0, 1]
    assert [r["name"] for r in rows] == ["Île", "007"]
    first = [[[(v["x"], v["y"]) for v in ring] for ring in poly] for poly in rows[0]["geometry"]]
    assert first == [[outer, hole]]
    second = [[[(v["x"], v["y"]) for v in ring] for ring in poly] for poly in rows[1]["geometry"]]
    assert second == [[outer], [island]]


def test_shape_types():
    # A made-up square, once with the trailing heights that type 15 adds.
    ring = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]

    def file(*bodies: bytes) -> bytes:
        records = b"".join(struct.pack(">2i", i + 1, len(b) // 2) + b for i, b in enumerate(bodies))
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(records) // 2).ljust(100, b"\0") + records

    heights = struct.pack("<7d", *[1.0] * 7)
    assert read_shp(file(_record([ring], 15) + heights, struct.pack("<i", 0), _record([ring], 25))) == [[[ring]], [], [[ring]]]
    with pytest.raises(ValueError, match="shape type 3"):
        read_shp(file(_record([ring], 3)))
