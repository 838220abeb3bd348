"""Coordinates: parsing text pairs and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_010.0

_PAIR = r"^\s*([+-]?\d+(?:\.\d+)?)°\s*,\s*([+-]?\d+(?:\.\d+)?)°\s*$"


def parse_coordinates(col: Column | str) -> Column:
    """``'35.12°, 139.5°'`` to ``{lat, lng}``; NULL fields when the text is malformed."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(_PAIR)
    return F.struct(
        F.when(ok, F.regexp_extract(c, _PAIR, 1).try_cast("double")).alias("lat"),
        F.when(ok, F.regexp_extract(c, _PAIR, 2).try_cast("double")).alias("lng"),
    )


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
