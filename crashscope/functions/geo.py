"""Coordinate checks and the spherical Web Mercator projection (EPSG:3857).

All distances in the route check are projected metres, not ground metres:
the projection stretches lengths by about 1 / cos(latitude), and nothing here
corrects for that, so a corridor of radius 100 reaches about 84 m on the
ground at 33 degrees north.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the spherical Web Mercator projection, in metres.
EARTH_RADIUS = 6378137.0

# Map centre and opening zooms used by the explore and route views.
NATIONAL_CENTER_LAT = 39.5
NATIONAL_CENTER_LON = -96.5
NATIONAL_ZOOM = 5
STATE_ZOOM = 7
ROUTE_ZOOM = 13

# Map clusters gather points within this many screen pixels.
CLUSTER_CELL_PX = 80
DEFAULT_ZOOMS = tuple(range(0, 19))


def valid_point(lat: Column | str, lon: Column | str) -> Column:
    """True when both degrees are present, not NaN and on the globe.

    Latitude must be strictly inside (-90, 90) because the projection goes to
    infinity at the poles; longitude may touch +-180. Sentinel codes such as
    999.9999 fall outside and are rejected; 0, 0 is a real place and is kept.
    """
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (F.abs(lat) < 90)
        & (F.abs(lon) <= 180)
    )


def mercator_x(lon: Column | str) -> Column:
    """Projected x in metres: R * radians(lon)."""
    return F.lit(EARTH_RADIUS) * F.radians(_col(lon))


def mercator_y(lat: Column | str) -> Column:
    """Projected y in metres: R * ln(tan(pi / 4 + radians(lat) / 2))."""
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))


def cluster_cell_side(zoom: Column | int, cell_px: int = CLUSTER_CELL_PX) -> Column:
    """Side in projected metres of a cell_px-wide screen square at a zoom level."""
    world = cell_px * 2 * math.pi * EARTH_RADIUS / 256
    return F.lit(world) / F.pow(F.lit(2.0), _col(zoom) if not isinstance(zoom, int) else F.lit(zoom))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
