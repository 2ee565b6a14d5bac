"""Address and distance expressions.

The distance is the great-circle (haversine) distance on a sphere, in
kilometres, written with built-in math functions so it stays inside
generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatlens.schema import HOUSING


def build_address(city: str, parts: Sequence[Column]) -> Column:
    """``'<city>, '`` followed by the non-NULL parts joined by ``', '``.

    Empty strings are kept as parts; with no parts the trailing separator stays.
    """
    return F.concat(F.lit(f"{city}, "), F.concat_ws(", ", *parts))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = HOUSING.earth_radius_km) -> Column:
    """Great-circle distance in kilometres; NULL when any coordinate is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push h a hair above 1; clamp without turning NULL into 1.
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return 2 * F.lit(radius_km) * F.asin(F.sqrt(h))


def distance_to_point(lat: Column, lon: Column, centre: tuple[float, float] | None = None,
                      digits: int = 3, radius_km: float = HOUSING.earth_radius_km) -> Column:
    """Distance to ``centre`` (lat, lon), rounded half away from zero to ``digits`` places."""
    c_lat, c_lon = centre if centre is not None else (HOUSING.centre_lat, HOUSING.centre_lon)
    return F.round(haversine_km(lat, lon, F.lit(c_lat), F.lit(c_lon), radius_km), digits)


def parse_position(pos: Column) -> tuple[Column, Column]:
    """Split a ``"<lon> <lat>"`` position on one space; returns (lat, lon) as doubles."""
    parts = F.split(pos, " ")
    lat = F.get(parts, 1).try_cast("double")
    lon = F.get(parts, 0).try_cast("double")
    both = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat), F.when(both, lon)
