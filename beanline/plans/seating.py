"""Where guests can go when a store has no room for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.operators.asof import as_of_join
from beanline.operators.nearest import neighbours, reaches
from beanline.session import stage_table
from beanline.sources.tables import read_table


def placed_stores(stores: DataFrame) -> DataFrame:
    """Stores with a capacity and a position in degrees."""
    finite = [(F.col(c) > float("-inf")) & (F.col(c) < float("inf")) for c in ("latitude", "longitude")]
    degrees = [F.col(f"location.{c}").try_cast("double").alias(c) for c in ("latitude", "longitude")]
    return stores.select("store_id", "capacity", *degrees).where(F.col("capacity").isNotNull() & finite[0] & finite[1])


def nearest_with_room(stores: DataFrame, readings: DataFrame, party_size: int) -> DataFrame:
    """For each reading with fewer free seats than ``party_size``, the nearest other store with that many at the time.

    The search asks the closest stores first; only readings for which none of them had
    room are compared with stores farther away. Stores are asked only about times after
    their first reading with room.
    """
    places = stage_table(placed_stores(stores), "placed-stores")
    seats = stage_table(readings.where("occupants >= 0").join(places, "store_id").select(
        "reading_id", "store_id", "read_at", (F.col("capacity") - F.col("occupants")).alias("free_seats")), "free-seats")
    last = seats.select(F.col("store_id").alias("other_store_id"), F.col("read_at").alias("seen_at"), F.col("reading_id").alias("seen_id"), "free_seats")
    roomy = last.where(F.col("free_seats") >= party_size).groupBy("other_store_id").agg(F.min("seen_at").alias("room_from"))
    waiting = seats.where(F.col("free_seats") < party_size).select("reading_id", "store_id", "read_at")
    answers, beyond = [], 0.0
    for reach in reaches(places.count()):
        pairs = neighbours(places, "store_id", reach, beyond).join(roomy, "other_store_id")
        asked = waiting.join(pairs, "store_id").where("room_from <= read_at").select("reading_id", "read_at", "other_store_id", "distance_km")
        state = as_of_join(asked, last, "other_store_id", "read_at", "seen_at", ["seen_id"], "seen").where(F.col("seen.free_seats") >= party_size)
        nearest = state.groupBy("reading_id").agg(F.min(F.struct("distance_km", "other_store_id", "seen.free_seats")).alias("found"))
        searched = stage_table(waiting.join(nearest, "reading_id", "left"), "nearest-with-room")
        answers.append(searched.where("found IS NOT NULL"))
        waiting, beyond = searched.where("found IS NULL").drop("found"), reach
        if waiting.isEmpty():
            break
    result = answers[0]
    for more in [*answers[1:], searched.where("found IS NULL")]:
        result = result.unionByName(more)
    return result.select("reading_id", "store_id", "read_at", "found.other_store_id", "found.free_seats", "found.distance_km")


def nearest_store_with_room(spark: SparkSession, folder: str, party_size: int = 4) -> DataFrame:
    """Name the nearest other store that had room whenever a store was too full for a party."""
    readings = read_table(spark, folder, "occupancy").select("reading_id", "store_id", "read_at", "occupants")
    return nearest_with_room(read_table(spark, folder, "stores"), readings, party_size)


NEAREST_STORE_WITH_ROOM_SQL = """
WITH s AS (
  SELECT * FROM (SELECT store_id, capacity, TRY_CAST(location.latitude AS DOUBLE) AS lat, TRY_CAST(location.longitude AS DOUBLE) AS lon FROM stores)
  WHERE capacity IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), r AS (
  SELECT reading_id, store_id, read_at, capacity - occupants AS free, lat, lon FROM occupancy JOIN s USING (store_id) WHERE occupants >= 0
), l AS (
  SELECT DISTINCT ON (store_id, read_at) store_id, read_at, free FROM r ORDER BY store_id, read_at, reading_id DESC
), p AS (
  SELECT r.reading_id, r.read_at, s.store_id AS other, 2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - r.lat) / 2) ** 2
         + cos(radians(r.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - r.lon) / 2) ** 2))) AS km
  FROM r JOIN s ON s.store_id <> r.store_id WHERE r.free < 4
), q AS (
  SELECT DISTINCT ON (reading_id) reading_id, other, l.free, km
  FROM p ASOF JOIN l ON p.other = l.store_id AND p.read_at >= l.read_at WHERE l.free >= 4 ORDER BY reading_id, km, other
)
SELECT r.reading_id, r.store_id, r.read_at, q.other AS other_store_id, q.free AS free_seats, q.km AS distance_km
FROM r LEFT JOIN q USING (reading_id) WHERE r.free < 4
"""
