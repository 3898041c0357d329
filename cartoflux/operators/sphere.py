"""Searches by distance on the sphere, without trouble at the 180th meridian or the poles.

Positions are points on the unit sphere in space, and cells are cubes of that space: level
``l`` cuts it into 2^l steps along each axis.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflux.operators.lookup import broadcast_if_small
from cartoflux.session import stage

EARTH_RADIUS_KM = 6371.0088
CELL = ["cx", "cy", "cz"]
AXES = ["x", "y", "z"]
CANDIDATES = 64  # a cell with no more candidates needs no further cut
LEVEL_STEP = 2
LAST_LEVEL = 30  # cells of about a centimetre
_ROUNDING = 1e-15


def on_sphere(lat: str | Column, lon: str | Column) -> list[Column]:
    """``x``, ``y`` and ``z`` of positions in degrees."""
    phi, lam = (F.radians((F.col(c) if isinstance(c, str) else c).cast("double")) for c in (lat, lon))
    return [(F.cos(phi) * F.cos(lam)).alias("x"), (F.cos(phi) * F.sin(lam)).alias("y"), F.sin(phi).alias("z")]


def cell_at(level: int) -> list[Column]:
    """The cell of ``x``, ``y`` and ``z`` at a level; a coordinate of 1 belongs to the last cell."""
    steps = [F.floor((F.col(a) + 1) * F.lit(2.0 ** (level - 1))).cast("bigint") for a in AXES]
    return [F.least(s, F.lit(2**level - 1)).alias(c) for s, c in zip(steps, CELL)]


def chord_km(squared_chord: Column) -> Column:
    """Great-circle distance of two positions from the square of their distance in space."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(squared_chord) / 2))


def _gap(a: Column, b: Column) -> Column:
    return sum(((a[c] - b[c]) * (a[c] - b[c]) for c in AXES[1:]), (a["x"] - b["x"]) * (a["x"] - b["x"]))


def _possible(rows: DataFrame, level: int) -> DataFrame:
    """Drop targets that another one beats everywhere in a cell.

    For a position p of the cell, target f is nearer than g if p·(f - g) > 0.  That differs
    from its value at the cell's centre by at most half the cell's diagonal times |f - g|.
    """
    side = 2.0 / 2**level
    at_centre = sum(((F.col(c) + 0.5) * side - 1) * F.col("target")[a] for a, c in zip(AXES, CELL))
    best = rows.groupBy(*CELL).agg(F.max_by("target", at_centre).alias("best"))
    lead = sum(((F.col(c) + 0.5) * side - 1) * (F.col("target")[a] - F.col("best")[a]) for a, c in zip(AXES, CELL))
    reach = side * math.sqrt(3) / 2 * F.sqrt(_gap(F.col("target"), F.col("best")))
    return rows.join(best, CELL).where(lead + reach >= -_ROUNDING).drop("best")


def nearest(points: DataFrame, targets: DataFrame, candidates: int = CANDIDATES) -> DataFrame:
    """``points`` with the nearest of ``targets`` and its distance: ``target_id`` and ``distance_km``.

    Both tables have ``lat`` and ``lon`` in degrees, never null; ``targets`` has ``id``.  Of
    targets in the same place the lowest id is given; both columns are null if there is no
    target at all.

    Space is cut into ever smaller cells until each cell that holds points has at most
    ``candidates`` targets that can be the nearest anywhere in it.  Points meet only those.
    The search goes by cells, so its work depends on where points are, not on how many.
    """
    q = stage(points.select("*", *on_sphere("lat", "lon")), "search_points")
    places = targets.groupBy("lat", "lon").agg(F.min("id").alias("id")).select("id", *on_sphere("lat", "lon"))
    rows = stage(places.select(*[F.lit(0).cast("bigint").alias(c) for c in CELL], F.struct("id", *AXES).alias("target")), "targets")
    level, found = 0, None
    while True:
        sizes = rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"))
        sizes = broadcast_if_small(stage(sizes, "cell_sizes"), 48)
        last = level >= LAST_LEVEL
        closed = rows.join(sizes.where(F.lit(last) | (F.col("n") <= candidates)), CELL)
        leaves = stage(closed.groupBy(*CELL).agg(F.collect_list("target").alias("targets")), "search_cells")
        if not leaves.isEmpty():
            met = q.withColumns(dict(zip(CELL, cell_at(level)))).join(broadcast_if_small(leaves, 48 + 40 * candidates), CELL)
            place = F.struct(*AXES)
            best = F.array_min(F.transform("targets", lambda t: F.struct(_gap(t, place).alias("gap"), t["id"].alias("id"))))
            met = met.withColumn("best", best).select(*points.columns, F.col("best.id").alias("target_id"), chord_km(F.col("best.gap")).alias("distance_km"))
            found = met if found is None else found.unionByName(met)
        still = sizes.where(F.col("n") > candidates)
        if last or still.isEmpty():
            break
        level += LEVEL_STEP
        inner = q.select(*cell_at(level)).distinct().withColumnsRenamed({c: f"i{c}" for c in CELL})
        inner = inner.select("*", *[F.shiftright(f"i{c}", LEVEL_STEP).alias(c) for c in CELL])
        split = rows.join(still.drop("n"), CELL).join(broadcast_if_small(stage(inner, "inner_cells"), 64), CELL)
        rows = stage(_possible(split.select(*[F.col(f"i{c}").alias(c) for c in CELL], "target"), level), "targets")
    if found is None:
        return points.select("*", F.lit(None).cast(targets.schema["id"].dataType).alias("target_id"), F.lit(None).cast("double").alias("distance_km"))
    return found


def _cube_gap(side: float, far: bool) -> Column:
    """Square of the smallest or largest distance between the cells ``a`` and ``b`` of a pair."""
    steps = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in CELL]
    steps = [s + 1 if far else F.greatest(s - 1, F.lit(0)) for s in steps]
    return sum((s * s for s in steps[1:]), steps[0] * steps[0]) * (side * side)


def close_links(points: DataFrame, km: float, pairs: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect the same points as linking all pairs at most ``km`` apart.

    ``points`` has ``node`` (bigint), ``x``, ``y`` and ``z``.  Pairs of neighbouring cells
    are cut until all their points are within reach, which takes a single link, or none are,
    or they hold at most ``pairs`` pairs, which are compared.  Crowded places so never give
    all their pairs.
    """
    reach = 2 * math.sin(km / EARTH_RADIUS_KM / 2)
    level = max(1, math.floor(math.log2(2 / reach)))  # cells at least as wide as the reach
    points = stage(points, "link_points")

    def cells(at: int) -> DataFrame:
        found = points.groupBy(*cell_at(at)).agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"))
        return stage(found.select(F.struct(*CELL).alias("cell"), "n", "first"), "link_cells")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("cell").alias(name), F.col("n").alias(f"n_{name}"), F.col("first").alias(f"first_{name}"))

    steps = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    own = cells(level)
    near = side(own, "a").withColumn("dx", steps).withColumn("dy", steps).withColumn("dz", steps)
    near = near.withColumn("b", F.struct(*[(F.col(f"a.{c}") + F.col(d)).alias(c) for c, d in zip(CELL, ("dx", "dy", "dz"))]))
    open_pairs = near.where("a <= b").join(side(own, "b"), "b")
    links = None
    while True:
        width = 2.0 / 2**level
        open_pairs = stage(open_pairs.where(_cube_gap(width, False) <= reach * reach).select("a", "b", "n_a", "n_b", "first_a", "first_b"), "cell_pairs")
        within = (_cube_gap(width, True) <= reach * reach) | F.lit(level >= LAST_LEVEL)
        few = F.col("n_a") * F.col("n_b") <= pairs
        placed = points.select("node", *AXES, F.struct(*cell_at(level)).alias("cell"))
        left, right = (placed.select(F.col("cell").alias(c), F.struct("node", *AXES).alias(f"p_{c}")) for c in "ab")
        met = open_pairs.where(~within & few).select("a", "b").join(left, "a").join(right, "b")
        found = met.where((F.col("p_a.node") != F.col("p_b.node")) & (_gap(F.col("p_a"), F.col("p_b")) <= reach * reach)).select(
            F.col("p_a.node").alias("a"), F.col("p_b.node").alias("b")
        )
        # Points of one cell that are all within reach hang on its first point.
        stars = open_pairs.where(within & (F.col("a") == F.col("b"))).select("a", "first_a").join(left, "a")
        found = found.unionAll(stars.select("first_a", "p_a.node")).unionAll(open_pairs.where(within & (F.col("a") != F.col("b"))).select("first_a", "first_b"))
        links = found if links is None else links.unionAll(found)
        rest = open_pairs.where(~within & ~few).select("a", "b")
        if rest.isEmpty():
            return links.where("a <> b").distinct()
        level += 1
        inner = cells(level)
        up = F.struct(*[F.shiftright(F.col(f"cell.{c}"), 1).alias(c) for c in CELL])
        inner = inner.withColumn("up", up)
        split = rest
        for name in "ab":
            part = inner.select(F.col("up").alias(name), F.col("cell").alias(f"i{name}"), F.col("n").alias(f"n_{name}"), F.col("first").alias(f"first_{name}"))
            split = split.join(part, name)
        open_pairs = split.where((F.col("a") != F.col("b")) | (F.col("ia") <= F.col("ib"))).select(
            F.col("ia").alias("a"), F.col("ib").alias("b"), "n_a", "n_b", "first_a", "first_b"
        )
