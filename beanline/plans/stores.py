"""Store capacity questions: each join type between stores and occupancy readings, and store reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.operators import joins
from beanline.operators.asof import as_of_join
from beanline.sources.tables import read_table

PAIR_COLUMNS = ("store_id", "name", "capacity", "reading_id", "read_at", "occupants")


def _stores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stores").select("store_id", "name", "capacity")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "occupancy").select("store_id", "reading_id", "read_at", "occupants")


def _reading_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct store ids of the readings: aggregated (map-side first) before any semi or anti join."""
    return _readings(spark, folder).select("store_id").distinct()


def _pair(spark: SparkSession, folder: str, how: str) -> DataFrame:
    return _stores(spark, folder).join(_readings(spark, folder), "store_id", how).select(*PAIR_COLUMNS)


def store_occupancy_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of known stores with the store's name and capacity."""
    return _pair(spark, folder, "inner")


def _lonely_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores without readings, with null reading columns."""
    return stores_without_readings(spark, folder).select(
        "store_id", "name", "capacity", F.lit(None).cast("bigint").alias("reading_id"),
        F.lit(None).cast("timestamp").alias("read_at"), F.lit(None).cast("int").alias("occupants"))


def store_occupancy_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every store with its readings; stores without readings appear once with null reading columns.

    Written as the matches plus the stores without readings: an inner join can deal a
    store with a huge share of readings to several tasks.
    """
    return _pair(spark, folder, "inner").unionByName(_lonely_stores(spark, folder))


def store_occupancy_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading, with store details where the store is known."""
    return _pair(spark, folder, "right")


def store_occupancy_full(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched rows of both sides kept; the key comes from whichever side is present.

    Written as every reading with its store (outer on the readings side) plus
    the stores without readings. Both parts split a store with a huge share of
    readings across tasks, which a single full outer join cannot do.
    """
    readings = _readings(spark, folder)
    with_store = readings.join(_stores(spark, folder), "store_id", "left").select(*PAIR_COLUMNS)
    return with_store.unionByName(_lonely_stores(spark, folder))


_PAIR_TEMPLATE = """
SELECT coalesce(s.store_id, o.store_id) AS store_id, s.name, s.capacity, o.reading_id, o.read_at, o.occupants
FROM stores s {how} JOIN occupancy o ON s.store_id = o.store_id
"""
STORE_OCCUPANCY_INNER_SQL = _PAIR_TEMPLATE.format(how="INNER")
STORE_OCCUPANCY_LEFT_SQL = _PAIR_TEMPLATE.format(how="LEFT")
STORE_OCCUPANCY_RIGHT_SQL = _PAIR_TEMPLATE.format(how="RIGHT")
STORE_OCCUPANCY_FULL_SQL = _PAIR_TEMPLATE.format(how="FULL")


def boutique_stores_semi(spark: SparkSession, folder: str, max_capacity: int = 20) -> DataFrame:
    """Small stores (capacity below 20) with at least one reading, each once."""
    small = _stores(spark, folder).where(F.col("capacity") < max_capacity)
    return small.join(_reading_stores(spark, folder), "store_id", "left_semi")


BOUTIQUE_STORES_SEMI_SQL = """
SELECT store_id, name, capacity FROM stores
WHERE capacity < 20 AND store_id IN (SELECT store_id FROM occupancy)
"""


def stores_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stores that appear in no reading."""
    return _stores(spark, folder).join(_reading_stores(spark, folder), "store_id", "left_anti")


STORES_WITHOUT_READINGS_SQL = """
SELECT store_id, name, capacity FROM stores s
WHERE NOT EXISTS (SELECT 1 FROM occupancy o WHERE o.store_id = s.store_id)
"""


def crowded_stores_in(spark: SparkSession, folder: str, min_occupants: int = 40) -> DataFrame:
    """Stores whose id is among the stores of readings above 40 occupants (an IN subquery)."""
    view_s, view_o = "stores_for_in", "occupancy_for_in"
    _stores(spark, folder).createOrReplaceTempView(view_s)
    _readings(spark, folder).createOrReplaceTempView(view_o)
    return spark.sql(
        f"SELECT store_id, name, capacity FROM {view_s} "
        f"WHERE store_id IN (SELECT DISTINCT store_id FROM {view_o} WHERE occupants > {int(min_occupants)})")


CROWDED_STORES_IN_SQL = """
SELECT store_id, name, capacity FROM stores
WHERE store_id IN (SELECT store_id FROM occupancy WHERE occupants > 40)
"""


def stores_not_in_low_ratings(spark: SparkSession, folder: str, rating: int = 1) -> DataFrame:
    """Stores not among the store ids of one-star ratings, with SQL NOT IN null semantics."""
    low = read_table(spark, folder, "rating_events").where(F.col("rating") == rating).select("store_id")
    return joins.not_in_null_aware(_stores(spark, folder), "store_id", low, "store_id")


STORES_NOT_IN_LOW_RATINGS_SQL = """
SELECT store_id, name, capacity FROM stores
WHERE store_id NOT IN (SELECT store_id FROM rating_events WHERE rating = 1)
"""


def store_availability(spark: SparkSession, folder: str, party_size: int = 4) -> DataFrame:
    """Readings of known stores with at least ``party_size`` seats left."""
    return joins.store_availability(read_table(spark, folder, "stores"), _readings(spark, folder), party_size)


STORE_AVAILABILITY_SQL = """
SELECT s.store_id, o.reading_id, o.read_at, s.capacity, o.occupants, s.capacity - o.occupants AS available
FROM stores s JOIN occupancy o ON s.store_id = o.store_id
WHERE s.capacity - o.occupants >= 4
"""


def store_name_pattern(spark: SparkSession, folder: str, prefix: str = "Ka", text: str = "Roast") -> DataFrame:
    """Stores whose name starts with ``prefix`` or contains ``text`` (case-sensitive, exact characters)."""
    name = F.col("name")
    flags = read_table(spark, folder, "stores").select(
        "store_id", "name", name.startswith(prefix).alias("starts_with_prefix"),
        name.contains(text).alias("contains_text"))
    return flags.where(F.col("starts_with_prefix") | F.col("contains_text"))


STORE_NAME_PATTERN_SQL = """
SELECT store_id, name, starts_with(name, 'Ka') AS starts_with_prefix, contains(name, 'Roast') AS contains_text
FROM stores WHERE starts_with(name, 'Ka') OR contains(name, 'Roast')
"""


def store_hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and peak occupancy per store and UTC hour of day, and load relative to capacity.

    Readings are aggregated first; the store table meets only one row per
    store and hour.
    """
    readings = _readings(spark, folder).where(F.col("occupants") >= 0)
    per_hour = readings.groupBy("store_id", F.hour("read_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("occupants").alias("avg_occupants"),
        F.max("occupants").alias("max_occupants"))
    cap = _stores(spark, folder).select("store_id", "capacity")
    joined = per_hour.join(cap, "store_id", "left")
    load = F.when(F.col("capacity") != 0, F.col("avg_occupants") / F.col("capacity"))
    return joined.select("store_id", "hour", "readings", "avg_occupants", "max_occupants", load.alias("load"))


STORE_HOURLY_OCCUPANCY_SQL = """
SELECT r.store_id, r.hour, r.readings, r.avg_occupants, r.max_occupants,
       CASE WHEN s.capacity <> 0 THEN r.avg_occupants / s.capacity END AS load
FROM (SELECT store_id, CAST(hour(read_at) AS INT) AS hour, count(*) AS readings, avg(occupants) AS avg_occupants,
             max(occupants) AS max_occupants
      FROM occupancy WHERE occupants >= 0 GROUP BY ALL) r
LEFT JOIN stores s ON r.store_id = s.store_id
"""


def store_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: rating count, mean rating and five-star share, each event counted once, with the name."""
    events = (read_table(spark, folder, "rating_events")
              .where((F.col("rating_type") == "rating.store") & F.col("store_id").isNotNull()
                     & F.col("rating").between(1, 5))
              .select("event_id", "store_id", "rating")
              .dropDuplicates(["event_id"]))
    per_store = events.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("avg_rating"),
        F.avg(F.when(F.col("rating") == 5, 1.0).otherwise(0.0)).alias("five_star_share"))
    names = _stores(spark, folder).select("store_id", "name")
    return per_store.join(names, "store_id", "left").select(
        "store_id", "name", "ratings", "avg_rating", "five_star_share")


STORE_RATING_SUMMARY_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, store_id, rating FROM rating_events
  WHERE rating_type = 'rating.store' AND store_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT e.store_id, any_value(s.name) AS name, count(*) AS ratings, avg(rating) AS avg_rating,
       avg(CASE WHEN rating = 5 THEN 1.0 ELSE 0.0 END) AS five_star_share
FROM e LEFT JOIN stores s ON e.store_id = s.store_id GROUP BY e.store_id
"""


def order_occupancy_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """How full the store was when each order was placed, from its last reading at or before that instant."""
    orders = read_table(spark, folder, "coffee_orders").select("entry_id", "store_id", F.timestamp_millis("ts_ms").alias("event_time"))
    readings = _readings(spark, folder).where("occupants >= 0")
    seen = as_of_join(orders, readings, "store_id", "event_time", "read_at", ["reading_id"], "reading")
    load = F.when(F.col("capacity") != 0, F.col("reading.occupants") / F.col("capacity"))
    return seen.join(_stores(spark, folder), "store_id", "left").select(
        "entry_id", "store_id", "reading.reading_id", "reading.read_at", "reading.occupants", load.alias("load"))


ORDER_OCCUPANCY_AS_OF_SQL = """
WITH r AS (SELECT DISTINCT ON (store_id, read_at) * FROM occupancy WHERE occupants >= 0 ORDER BY store_id, read_at, reading_id DESC)
SELECT o.entry_id, o.store_id, r.reading_id, r.read_at, r.occupants, CASE WHEN s.capacity <> 0 THEN r.occupants / s.capacity END AS load
FROM coffee_orders o ASOF LEFT JOIN r ON o.store_id = r.store_id AND epoch_ms(o.ts_ms) >= r.read_at
LEFT JOIN stores s ON o.store_id = s.store_id
"""


def store_full_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The periods during which each store was full, up to its next reading with room.

    A period begins where a full reading follows one with room. Beginnings are counted
    along each store's readings, hour by hour with a table of the counts of earlier
    hours, so a busy store is spread over many tasks. Readings with the same count are
    one period and the time with room after it.
    """
    stores = _stores(spark, folder).where("capacity IS NOT NULL").select("store_id", "capacity")
    readings = _readings(spark, folder).where("occupants >= 0").join(stores, "store_id").select(
        "*", (F.col("occupants") >= F.col("capacity")).alias("full"), F.date_trunc("hour", "read_at").alias("hour"))
    within = Window.partitionBy("store_id", "hour").orderBy("read_at", "reading_id")
    by_hour = Window.partitionBy("store_id").orderBy("hour")
    starts = F.col("full") & ~F.coalesce("was_full", F.lit(False))
    # The first reading of an hour follows the last one of the store's hour before.
    last = readings.groupBy("store_id", "hour").agg(F.max_by("full", F.struct("read_at", "reading_id")).alias("last"))
    carried = last.select("store_id", "hour", F.lag("last").over(by_hour).alias("carried"))
    marked = (readings.withColumn("previous", F.lag("full").over(within)).join(carried, ["store_id", "hour"])
              .withColumn("was_full", F.coalesce("previous", "carried")).withColumn("start", starts.cast("int")))
    begun = marked.groupBy("store_id", "hour").agg(F.sum("start").alias("n"))
    before = begun.select("store_id", "hour", F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    period = F.sum("start").over(within.rowsBetween(Window.unboundedPreceding, 0)) + F.coalesce("before", F.lit(0))
    numbered = marked.join(before, ["store_id", "hour"]).withColumn("period", period.cast("int")).where("period > 0")
    return numbered.groupBy("store_id", "period").agg(
        F.min(F.when(F.col("full"), F.col("read_at"))).alias("full_from"), F.min(F.when(~F.col("full"), F.col("read_at"))).alias("full_until"),
        F.count_if("full").alias("readings"), F.max(F.when(F.col("full"), F.col("occupants"))).alias("peak_occupants"))


STORE_FULL_PERIODS_SQL = """
WITH r AS (SELECT o.*, occupants >= capacity AS f FROM occupancy o JOIN stores USING (store_id) WHERE occupants >= 0 AND capacity IS NOT NULL),
m AS (SELECT *, f AND NOT coalesce(lag(f) OVER w, false) AS s FROM r WINDOW w AS (PARTITION BY store_id ORDER BY read_at, reading_id)),
n AS (SELECT *, count(*) FILTER (s) OVER (PARTITION BY store_id ORDER BY read_at, reading_id) AS period FROM m)
SELECT store_id, CAST(period AS INT) AS period, min(read_at) FILTER (f) AS full_from, min(read_at) FILTER (NOT f) AS full_until,
       count(*) FILTER (f) AS readings, max(occupants) FILTER (f) AS peak_occupants
FROM n WHERE period > 0 GROUP BY ALL
"""
