"""Places near each other on the globe, found without comparing every place with every other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
WHOLE_GLOBE = 2.0  # no two points of a sphere of radius 1 are farther apart, straight through it


def half_chord_squared(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The square of half the straight line between two points (in degrees) of a sphere of radius 1."""
    north, east = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    return F.least(F.lit(1.0), north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east)


def neighbours(places: DataFrame, key: str, reach: float, beyond: float = 0.0) -> DataFrame:
    """Pairs (``key``, ``other_<key>``, ``distance_km``) of different places up to ``reach`` apart.

    ``places`` has ``latitude`` and ``longitude`` in degrees. ``reach`` and ``beyond`` are
    straight lines in earth radii; with ``beyond``, pairs up to that far apart are left out.
    Places are dealt into cubes as wide as ``reach``, so partners lie in the same or a
    touching cube, also across the poles and the date line.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = reach * 1.000001  # rounding must not part two places at exactly this distance
    cube = [F.floor(x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    names = ["__x", "__y", "__z"]
    here = places.select(F.col(key), F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon"), *[c.alias(n) for c, n in zip(cube, names)])
    around = here
    for name in names:
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    others = here.select(F.col(key).alias(f"other_{key}"), F.col("__lat").alias("__lat2"), F.col("__lon").alias("__lon2"), *names)
    square = half_chord_squared(F.col("__lat"), F.col("__lon"), F.col("__lat2"), F.col("__lon2"))
    pairs = around.join(others, names).where(F.col(key) != F.col(f"other_{key}")).withColumn("__square", square)
    near = F.lit(True) if reach >= WHOLE_GLOBE else F.col("__square") <= (reach / 2) ** 2
    far = F.col("__square") > (beyond / 2) ** 2 if beyond else F.lit(True)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt("__square"))
    return pairs.where(near & far).select(key, f"other_{key}", distance.alias("distance_km"))


def reaches(places: int) -> list[float]:
    """Growing distances for a search that begins with a few neighbours of each of so many places and ends with all."""
    steps = [math.sqrt(0.5 / max(places, 1))]
    while steps[-1] * 4 < WHOLE_GLOBE:
        steps.append(steps[-1] * 4)
    return [*steps, WHOLE_GLOBE]
