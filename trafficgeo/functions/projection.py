"""Coordinate conversions between lon/lat degrees and planar metres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficgeo.config import EARTH_RADIUS_M, MERCATOR_RADIUS_M, ORIGIN_LAT, ORIGIN_LON
from trafficgeo.functions.geometry import col_

_COS0 = math.cos(math.radians(ORIGIN_LAT))


def lonlat_to_local(lon, lat, origin_lon: float = ORIGIN_LON, origin_lat: float = ORIGIN_LAT):
    """Local equirectangular plane around the origin, in metres: returns (x, y) columns."""
    cos0 = math.cos(math.radians(origin_lat))
    x = F.radians(col_(lon) - F.lit(origin_lon)) * F.lit(EARTH_RADIUS_M) * F.lit(cos0)
    y = F.radians(col_(lat) - F.lit(origin_lat)) * F.lit(EARTH_RADIUS_M)
    return x, y


def local_to_lonlat(x, y, origin_lon: float = ORIGIN_LON, origin_lat: float = ORIGIN_LAT):
    """Inverse of :func:`lonlat_to_local`: returns (lon, lat) columns."""
    cos0 = math.cos(math.radians(origin_lat))
    lon = F.lit(origin_lon) + F.degrees(col_(x) / F.lit(EARTH_RADIUS_M * cos0))
    lat = F.lit(origin_lat) + F.degrees(col_(y) / F.lit(EARTH_RADIUS_M))
    return lon, lat


def lonlat_to_mercator(lon, lat):
    """Web Mercator metres (EPSG:3857): returns (mx, my) columns."""
    mx = F.lit(MERCATOR_RADIUS_M) * F.radians(col_(lon))
    my = F.lit(MERCATOR_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(col_(lat)) / 2.0))
    return mx, my


def project_path(path: Column, lon: str = "lon", lat: str = "lat") -> Column:
    """Map an array of lon/lat structs to an array of local-plane ``(x, y)`` structs."""
    def one(p):
        x, y = lonlat_to_local(p[lon], p[lat])
        return F.struct(x.alias("x"), y.alias("y"))
    return F.transform(path, one)
