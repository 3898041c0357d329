"""Albers equal-area conic projection as native Column expressions.

Ellipsoidal formulas from Snyder (1987), *Map Projections: A Working Manual*,
chapter 14.  The constants that depend only on the projection parameters are
computed once in Python; per-vertex work is ``sin``, ``ln`` and ``sqrt`` inside
nested ``transform`` calls, so whole geometry columns are projected without
leaving the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlbersParams:
    """Ellipsoid, standard parallels and origin, in metres and degrees."""

    a: float = 6378137.0
    inv_f: float = 298.257222101
    lat1: float = 29.5
    lat2: float = 45.5
    lat0: float = 37.5
    lon0: float = -96.0
    e2: float | None = None

    @property
    def ecc2(self) -> float:
        if self.e2 is not None:
            return self.e2
        f = 1.0 / self.inv_f
        return f * (2.0 - f)


# Equal-area conic for the contiguous United States on GRS80.
CONUS_ALBERS = AlbersParams()


def _q(phi: float, e2: float) -> float:
    e = math.sqrt(e2)
    s = math.sin(phi)
    return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))


def _m(phi: float, e2: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - e2 * s * s)


def albers_constants(p: AlbersParams = CONUS_ALBERS) -> tuple[float, float, float]:
    """``(n, C, rho0)`` for the given parameters."""
    e2 = p.ecc2
    phi1, phi2, phi0 = (math.radians(v) for v in (p.lat1, p.lat2, p.lat0))
    m1, m2 = _m(phi1, e2), _m(phi2, e2)
    q1, q2, q0 = _q(phi1, e2), _q(phi2, e2), _q(phi0, e2)
    n = (m1 * m1 - m2 * m2) / (q2 - q1)
    c = m1 * m1 + n * q1
    rho0 = p.a * math.sqrt(c - n * q0) / n
    return n, c, rho0


def albers_point(lon: float, lat: float, p: AlbersParams = CONUS_ALBERS) -> tuple[float, float]:
    """Plain-Python projection of one point, for checks and small lookups."""
    n, c, rho0 = albers_constants(p)
    e2 = p.ecc2
    rho = p.a * math.sqrt(c - n * _q(math.radians(lat), e2)) / n
    dlon = (lon - p.lon0 + 180.0) % 360.0 - 180.0
    theta = n * math.radians(dlon)
    return rho * math.sin(theta), rho0 - rho * math.cos(theta)


def albers_xy(lon: Column, lat: Column, p: AlbersParams = CONUS_ALBERS) -> Column:
    """``struct(x, y)`` in metres for longitude/latitude columns in degrees."""
    n, c, rho0 = albers_constants(p)
    e2 = p.ecc2
    e = math.sqrt(e2)
    s = F.sin(F.radians(lat))
    q = F.lit(1 - e2) * (
        s / (F.lit(1.0) - F.lit(e2) * s * s)
        - F.ln((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s)) / F.lit(2 * e)
    )
    rho = F.lit(p.a) * F.sqrt(F.lit(c) - F.lit(n) * q) / F.lit(n)
    dlon = F.pmod(lon - F.lit(p.lon0) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    theta = F.lit(n) * F.radians(dlon)
    return F.struct(
        (rho * F.sin(theta)).alias("x"), (F.lit(rho0) - rho * F.cos(theta)).alias("y")
    )


def project_geometry(geometry: Column, p: AlbersParams = CONUS_ALBERS) -> Column:
    """Project every vertex of a polygons/rings/vertices column, keeping nesting and order."""
    return F.transform(
        geometry,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda v: albers_xy(v["x"], v["y"], p))
        ),
    )
