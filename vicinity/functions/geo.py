"""Distance measures and grid keys for proximity joins.

Two distances are in use.  The great-circle (haversine) distance on a sphere of
radius 6371 km, and a planar figure that treats degrees as a flat grid and
multiplies the Euclidean distance in degrees by 100.  The planar figure is not
a true distance (it is about 10% low north-south and 4% high east-west at
30 degrees north) but it is what the distance export and the dashboard use.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

#: Kilometres per degree of the planar measure.
PLANAR_KM_PER_DEGREE = 100.0


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance 2R·asin(√h) between two points given in degrees.

    h = sin²(Δφ/2) + cos φ₁·cos φ₂·sin²(Δλ/2), clamped at 1 against rounding.
    Any NULL coordinate gives NULL.
    """
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(h))


def planar_km(lat1, lon1, lat2, lon2, km_per_degree: float = PLANAR_KM_PER_DEGREE) -> Column:
    """100 × √(Δlongitude² + Δlatitude²) in degrees, with no wrap at longitude 180."""
    return F.lit(km_per_degree) * F.hypot(_c(lon2) - _c(lon1), _c(lat2) - _c(lat1))


def with_point(lon, lat) -> Column:
    """A point struct ``(x = longitude, y = latitude)``; NULL coordinates stay NULL fields."""
    return F.struct(_c(lon).cast("double").alias("x"), _c(lat).cast("double").alias("y"))


def chord_for_arc_km(arc_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Chord length of a great-circle arc; never longer than the arc."""
    return 2 * radius_km * math.sin(min(arc_km / (2 * radius_km), math.pi / 2))


def grid_side(radius: float, minimum: float = 1e-6) -> float:
    """A cell side slightly above ``radius`` so two matching points differ by
    at most one cell per axis, with a positive minimum for radius 0."""
    return max(radius, minimum) * (1 + 1e-9) + 1e-12


def sphere_xyz(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian coordinates (km) of a point on the sphere."""
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    return (
        F.lit(radius_km) * F.cos(phi) * F.cos(lmb),
        F.lit(radius_km) * F.cos(phi) * F.sin(lmb),
        F.lit(radius_km) * F.sin(phi),
    )


def sphere_cell(lat, lon, side_km: float) -> list[Column]:
    """Integer cell of a point in a cubic grid over 3-D space (km).

    A chord is never longer than its arc, so two points within an arc of
    ``side_km`` lie in the same or adjacent cells.  The grid has no seam at
    longitude 180 and no singularity at the poles.
    """
    return [F.floor(v / F.lit(side_km)).cast("long") for v in sphere_xyz(lat, lon)]


def planar_cell(lat, lon, side_deg: float) -> list[Column]:
    """Integer cell of a point in a square grid over degrees."""
    return [
        F.floor(_c(lon) / F.lit(side_deg)).cast("long"),
        F.floor(_c(lat) / F.lit(side_deg)).cast("long"),
    ]
