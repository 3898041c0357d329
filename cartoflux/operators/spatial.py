"""Point-in-region assignment as a grid-cell equi-join.

A point belongs to a region when it lies inside or on the boundary of any of
the region's polygons.  A polygon covers the points inside its first ring minus
those strictly inside a later ring (a hole); points on any ring count as
covered.  Each point takes the covering region of lowest ordinal, or null.

Plan:

1. Region rings are flattened to edges.  Each polygon part lists the grid cells
   its bounding box touches.
2. For each cell a part keeps only the edges that can decide a point in that
   cell: edges overlapping the cell's latitude band and reaching east of the
   cell's west side (a horizontal ray cast eastwards meets no other edge).
3. A part that no edge touches inside a cell covers all of it or none of it;
   that is decided once at the cell centre, the outside case is dropped and the
   inside case is kept as a ``full`` candidate without edges.
4. The index has one row per cell holding its candidate parts sorted by ordinal.
5. Points join the index on their cell.  One index row per cell keeps the point
   count unchanged.  The index depends on the boundaries only, never on the
   number of points; it is written once per application as a table in the
   shared folder, and broadcast when its measured size is under a limit,
   otherwise both sides shuffle on the cell and adaptive execution splits hot
   cells.
6. A native higher-order-function test per point picks the first candidate that
   is full or whose edges contain the point or are crossed an odd number of times by the ray
   (even-odd handles holes and multi-part shapes).

No Python runs per point: the whole test is Catalyst expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEGREES = 0.5
# Largest index, in estimated bytes, that is shipped to every executor.
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
_EDGE_BYTES = 48
_EDGE_LIST = "array<struct<x1:double,y1:double,x2:double,y2:double,ring:int>>"
_CANDIDATE_BYTES = 96


def polygon_parts(regions: DataFrame, key: str = "region_id") -> DataFrame:
    """One row per polygon part with its rings and bounding box."""
    parts = regions.select(
        "ordinal", key, F.posexplode("geometry").alias("part", "rings")
    )
    verts = F.flatten("rings")
    return parts.select(
        "ordinal",
        key,
        "part",
        "rings",
        F.array_min(F.transform(verts, lambda v: v["x"])).alias("minx"),
        F.array_max(F.transform(verts, lambda v: v["x"])).alias("maxx"),
        F.array_min(F.transform(verts, lambda v: v["y"])).alias("miny"),
        F.array_max(F.transform(verts, lambda v: v["y"])).alias("maxy"),
    )


def _ring_edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.transform(
        ring,
        lambda v, i: F.struct(
            v["x"].alias("x1"),
            v["y"].alias("y1"),
            ring[F.pmod(i + 1, n)]["x"].alias("x2"),
            ring[F.pmod(i + 1, n)]["y"].alias("y2"),
        ),
    )


def polygon_edges(parts: DataFrame, key: str = "region_id") -> DataFrame:
    """One row per edge of every ring; a ring's last vertex connects to its first."""
    rings = parts.select("ordinal", key, "part", F.posexplode("rings").alias("n", "ring"))
    return rings.select("ordinal", key, "part", "n", F.explode(_ring_edges(F.col("ring"))).alias("e")).select(
        "ordinal", key, "part", "e.x1", "e.y1", "e.x2", "e.y2", F.col("n").alias("ring")
    )


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def build_region_index(
    regions: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES, key: str = "region_id"
) -> DataFrame:
    """One row per grid cell: ``(cx, cy, candidates)``, candidates sorted by ordinal."""
    size = float(cell_degrees)
    parts = polygon_parts(regions, key)
    part_cells = parts.select(
        "ordinal",
        key,
        "part",
        "minx",
        "maxx",
        "miny",
        "maxy",
        F.explode(F.sequence(_cell(F.col("minx"), size), _cell(F.col("maxx"), size))).alias("cx"),
        F.explode(F.sequence(_cell(F.col("miny"), size), _cell(F.col("maxy"), size))).alias("cy"),
    )
    edges = polygon_edges(parts, key)
    edge_bands = edges.select(
        "ordinal",
        "part",
        F.struct("x1", "y1", "x2", "y2", "ring").alias("edge"),
        F.greatest("x1", "x2").alias("edge_maxx"),
        F.explode(
            F.sequence(_cell(F.least("y1", "y2"), size), _cell(F.greatest("y1", "y2"), size))
        ).alias("cy"),
    )
    cell_edges = (
        part_cells.join(edge_bands, ["ordinal", "part", "cy"])
        .where(F.col("edge_maxx") >= F.col("cx") * F.lit(size))
        .groupBy("cx", "cy", "ordinal", key, "part", "minx", "maxx", "miny", "maxy")
        .agg(F.collect_list("edge").alias("edges"))
    )
    # A cell that no edge of the part touches is wholly inside or wholly outside
    # it: decide once at the cell centre and drop the edges (and the outside
    # candidates), so points there need no ring test at all.
    x0, y0 = F.col("cx") * F.lit(size), F.col("cy") * F.lit(size)
    x1, y1 = x0 + F.lit(size), y0 + F.lit(size)
    touches = F.exists(
        "edges",
        lambda e: (F.least(e["x1"], e["x2"]) <= x1)
        & (F.greatest(e["x1"], e["x2"]) >= x0)
        & (F.least(e["y1"], e["y2"]) <= y1)
        & (F.greatest(e["y1"], e["y2"]) >= y0),
    )
    centre_inside = covers(F.col("edges"), x0 + F.lit(size / 2), y0 + F.lit(size / 2))
    resolved = (
        cell_edges.withColumn("_touches", touches)
        .withColumn("full", ~F.col("_touches") & centre_inside)
        .where(F.col("_touches") | F.col("full"))
        .withColumn("edges", F.when(F.col("full"), F.array().cast(_EDGE_LIST)).otherwise(F.col("edges")))
    )
    return resolved.groupBy("cx", "cy").agg(
        F.sort_array(
            F.collect_list(
                F.struct("ordinal", "part", key, "minx", "maxx", "miny", "maxy", "full", "edges")
            )
        ).alias("candidates")
    )


def index_size_bytes(index: DataFrame) -> int:
    """Estimated in-memory size of an index; runs one small aggregate job."""
    row = index.select(
        F.count(F.lit(1)).alias("cells"),
        F.sum(F.size("candidates")).alias("cands"),
        F.sum(
            F.aggregate("candidates", F.lit(0).cast("long"), lambda acc, c: acc + F.size(c["edges"]))
        ).alias("edges"),
    ).first()
    cells, cands, edges = (row["cells"] or 0), (row["cands"] or 0), (row["edges"] or 0)
    return int(cells * 32 + cands * _CANDIDATE_BYTES + edges * _EDGE_BYTES)


# Indexes written by this application, by the content of their boundaries.
_INDEXES: dict[tuple, tuple[str, int]] = {}


def stored_region_index(
    regions: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES, key: str = "region_id"
) -> tuple[DataFrame, int]:
    """The region index, written as a table, and its size.

    The index lies below the shared checkpoint folder and is measured from there,
    so the broadcast side is a plain scan.  It is used again only for boundaries
    with the same content, which one pass over them tells by a hash; a table that
    was replaced in place gets a new index.
    """
    from cartoflux.session import shared_path

    spark = regions.sparkSession
    used = regions.select("ordinal", key, "geometry")
    content = used.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    sig = (spark.sparkContext.applicationId, *content, float(cell_degrees), key)
    if sig not in _INDEXES:
        path = shared_path(spark, "region_index")
        build_region_index(regions, cell_degrees, key).write.mode("errorifexists").parquet(path)
        _INDEXES[sig] = (path, index_size_bytes(spark.read.parquet(path)))
    path, size = _INDEXES[sig]
    return spark.read.parquet(path), size


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    return (
        (F.least(e["x1"], e["x2"]) <= x)
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (F.least(e["y1"], e["y2"]) <= y)
        & (y <= F.greatest(e["y1"], e["y2"]))
        & ((e["x2"] - e["x1"]) * (y - e["y1"]) == (e["y2"] - e["y1"]) * (x - e["x1"]))
    )


def _crosses(e: Column, x: Column, y: Column) -> Column:
    return ((e["y1"] > y) != (e["y2"] > y)) & (
        x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    )


def covers(edges: Column, x: Column, y: Column) -> Column:
    """True when the point is on an edge, or inside the first ring and no later one.

    A point is inside a ring when the eastward ray crosses it an odd number of times.
    """

    def inside(crossed: Column) -> Column:
        odd = lambda ring: F.size(F.filter(crossed, lambda e: e["ring"] == ring)) % 2 == 1
        return odd(F.lit(0)) & ~F.exists(crossed, lambda e: (e["ring"] > 0) & odd(e["ring"]))

    # The one-element array makes the crossed edges a value that is computed once.
    crossed = F.array(F.filter(edges, lambda e: _crosses(e, x, y)))
    return F.exists(edges, lambda e: _on_edge(e, x, y)) | F.transform(crossed, inside)[0]


def _first_covering(candidates: Column, x: Column, y: Column) -> Column:
    hits = F.filter(
        candidates,
        lambda c: c["full"]
        | (
            (c["minx"] <= x)
            & (x <= c["maxx"])
            & (c["miny"] <= y)
            & (y <= c["maxy"])
            & covers(c["edges"], x, y)
        ),
    )
    return F.get(hits, 0)


def assign_regions(
    points: DataFrame,
    regions: DataFrame,
    x: str = "lon",
    y: str = "lat",
    *,
    key: str = "region_id",
    cell_degrees: float = DEFAULT_CELL_DEGREES,
    broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT,
    index: DataFrame | None = None,
) -> DataFrame:
    """``points`` with column ``key`` added: the covering region of lowest ordinal, or null.

    ``x`` and ``y`` are read as doubles.  Every input row gives exactly one
    output row.  With ``broadcast_limit`` set, the index size is measured first
    and the index is broadcast only below it; ``None`` leaves the choice to the
    planner.
    """
    size = float(cell_degrees)
    if index is not None:
        idx, measured = index, (index_size_bytes(index) if broadcast_limit is not None else 0)
    else:
        idx, measured = stored_region_index(regions, size, key)
    if broadcast_limit is not None and measured <= broadcast_limit:
        idx = F.broadcast(idx)
    px, py = F.col(x).cast("double"), F.col(y).cast("double")
    cells = points.withColumns({"_px": px, "_py": py}).withColumns(
        {"_cx": _cell(F.col("_px"), size), "_cy": _cell(F.col("_py"), size)}
    )
    joined = cells.join(
        idx.withColumnsRenamed({"cx": "_cx", "cy": "_cy"}), ["_cx", "_cy"], "left"
    )
    hit = _first_covering(F.col("candidates"), F.col("_px"), F.col("_py"))
    return joined.withColumn(key, hit[key]).drop("_cx", "_cy", "_px", "_py", "candidates")
