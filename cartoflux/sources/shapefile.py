"""Zipped polygon shapefiles to a polygon table, decoded on the executors.

Each archive is read whole as one ``binaryFile`` row (an archive cannot be
split) and decoded in a ``mapInPandas`` task: the ``.shp`` main file gives the
polygon records, the ``.dbf`` table their attributes.  Archives spread over
tasks, so the ingest scales with the number of archives.

A record's rings are grouped into polygons by orientation: a clockwise ring
starts a new polygon (outer boundary) and the anticlockwise rings that follow
are its holes.  Vertices keep their stored order; rings stay closed.  Record
order is kept as ``ordinal`` (0-based).
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartoflux.sources.tables import GEOMETRY

NO_SHAPE = 0
POLYGONS = (5, 15, 25)  # plain, with heights, with measures; x and y lie alike in all three

# Attribute-table fields of a county boundary archive and the columns they fill.
COUNTY_ATTRIBUTES = {
    "region_id": ("REGION_ID", T.StringType()),
    "state_id": ("STATE_ID", T.StringType()),
    "name": ("NAME", T.StringType()),
    "aland": ("ALAND", T.LongType()),
    "awater": ("AWATER", T.LongType()),
}


def _ring_area2(xs: list[float], ys: list[float]) -> float:
    """Twice the signed area (positive when anticlockwise)."""
    return sum(xs[i] * ys[i + 1] - xs[i + 1] * ys[i] for i in range(len(xs) - 1))


def read_shp(blob: bytes) -> list[list[list[list[tuple[float, float]]]]]:
    """Polygon records of a ``.shp`` file: per record, polygons of rings of ``(x, y)``."""
    out = []
    pos = 100
    end = struct.unpack(">i", blob[24:28])[0] * 2
    while pos + 8 <= end:
        _num, words = struct.unpack(">ii", blob[pos : pos + 8])
        body = blob[pos + 8 : pos + 8 + words * 2]
        pos += 8 + words * 2
        shape_type = struct.unpack("<i", body[:4])[0]
        if shape_type == NO_SHAPE:
            out.append([])
            continue
        if shape_type not in POLYGONS:
            raise ValueError(f"record {len(out)} has shape type {shape_type}, which is no polygon")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", body[44 : 44 + 4 * n_parts]))
        start = 44 + 4 * n_parts
        coords = struct.unpack(f"<{2 * n_points}d", body[start : start + 16 * n_points])
        bounds = parts + [n_points]
        polygons: list[list[list[tuple[float, float]]]] = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            xs, ys = coords[2 * a : 2 * b : 2], coords[2 * a + 1 : 2 * b : 2]
            ring = list(zip(xs, ys))
            if _ring_area2(list(xs), list(ys)) <= 0 or not polygons:
                polygons.append([ring])
            else:
                polygons[-1].append(ring)
        out.append(polygons)
    return out


def read_dbf(blob: bytes, encoding: str = "utf-8") -> tuple[list[str], list[list[object]]]:
    """Field names and typed records of a ``.dbf`` table; text loses its space padding."""
    n_records, header_len, record_len = struct.unpack("<IHH", blob[4:12])
    fields = []
    pos = 32
    while blob[pos] != 0x0D:
        name = blob[pos : pos + 11].split(b"\x00")[0].decode("ascii")
        kind = chr(blob[pos + 11])
        length, decimals = blob[pos + 16], blob[pos + 17]
        fields.append((name, kind, length, decimals))
        pos += 32
    records = []
    for r in range(n_records):
        rec = blob[header_len + r * record_len : header_len + (r + 1) * record_len]
        off = 1
        values: list[object] = []
        for _name, kind, length, decimals in fields:
            raw = rec[off : off + length]
            off += length
            text = raw.decode(encoding).rstrip(" ")
            if kind == "N":
                stripped = text.strip()
                values.append(None if not stripped else (int(stripped) if decimals == 0 else float(stripped)))
            else:
                values.append(text)
        records.append(values)
    return [f[0] for f in fields], records


def _members(names: list[str], suffix: str) -> str | None:
    for n in names:
        if n.lower().endswith(suffix):
            return n
    return None


def decode_archive(content: bytes, attributes: dict[str, str]) -> pd.DataFrame:
    """One row per shape record of a zipped shapefile, with the requested attributes."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = zf.namelist()
        shp = zf.read(_members(names, ".shp"))
        dbf = zf.read(_members(names, ".dbf"))
        cpg = _members(names, ".cpg")
        encoding = zf.read(cpg).decode("ascii").strip() if cpg else "utf-8"
    shapes = read_shp(shp)
    fields, records = read_dbf(dbf, encoding)
    col = {name: i for i, name in enumerate(fields)}
    rows = {"ordinal": list(range(len(shapes)))}
    for out_name, field in attributes.items():
        rows[out_name] = [rec[col[field]] for rec in records]
    rows["geometry"] = [
        [[[{"x": x, "y": y} for x, y in ring] for ring in poly] for poly in polygons] for polygons in shapes
    ]
    return pd.DataFrame(rows)


def read_shapefile_archives(
    spark: SparkSession,
    folder: str,
    attributes: dict[str, tuple[str, T.DataType]],
) -> DataFrame:
    """Every ``*.zip`` shapefile archive under ``folder`` as ``(source, ordinal, *attributes, geometry)``.

    ``attributes`` maps output column to ``(dbf field, Spark type)``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    schema = T.StructType(
        [T.StructField("source", T.StringType()), T.StructField("ordinal", T.LongType())]
        + [T.StructField(name, dtype) for name, (_f, dtype) in attributes.items()]
        + [T.StructField("geometry", GEOMETRY)]
    )
    fields = {name: f for name, (f, _dtype) in attributes.items()}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                frame = decode_archive(bytes(content), fields)
                frame.insert(0, "source", path)
                yield frame[schema.fieldNames()]

    from cartoflux.session import ship_package

    ship_package(spark)
    return files.select("path", "content").mapInPandas(decode, schema)
