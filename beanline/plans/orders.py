"""Row-level order jobs: event time, calendar parts, rounding, filters, labels, ordering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.functions import labels, time
from beanline.functions.numeric import cents, unit_price
from beanline.operators.ordering import global_position, top_k
from beanline.operators.windows import group_fingerprint, time_window
from beanline.sources.tables import read_table

ORDER_COLUMNS = ("entry_id", "arrived_at", "ts_ms", "order_id", "store_id", "customer_id", "num_items", "price")


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coffee_orders")


# Event time ------------------------------------------------------------------

def order_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-millisecond order times as timestamps (milliseconds kept) and UTC dates."""
    ts = time.event_time("ts_ms")
    return orders(spark, folder).select("entry_id", ts.alias("event_time"), F.to_date(ts).alias("event_date"))


ORDER_EVENT_TIME_SQL = """
SELECT entry_id, epoch_ms(ts_ms) AS event_time, CAST(epoch_ms(ts_ms) AS DATE) AS event_date
FROM coffee_orders
"""


def order_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, day, weekday (Sunday = 1), day of year and hour of each order's UTC event time."""
    parts = time.calendar_parts(time.event_time("ts_ms"))
    return orders(spark, folder).select("entry_id", *(c.alias(n) for n, c in parts.items()))


ORDER_CALENDAR_PARTS_SQL = """
SELECT entry_id,
       CAST(year(t) AS INT) AS year, CAST(month(t) AS INT) AS month, CAST(day(t) AS INT) AS day,
       CAST(dayofweek(t) + 1 AS INT) AS weekday, CAST(dayofyear(t) AS INT) AS day_of_year,
       CAST(hour(t) AS INT) AS hour
FROM (SELECT entry_id, epoch_ms(ts_ms) AS t FROM coffee_orders)
"""


def order_day_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Midnight (UTC) of the day before, the same day and the day after each order."""
    bounds = time.day_boundaries(time.event_date("ts_ms"))
    return orders(spark, folder).select("entry_id", *(c.alias(n) for n, c in bounds.items()))


ORDER_DAY_BOUNDARIES_SQL = """
SELECT entry_id, CAST(d - 1 AS TIMESTAMP) AS previous_midnight, CAST(d AS TIMESTAMP) AS midnight,
       CAST(d + 1 AS TIMESTAMP) AS next_midnight
FROM (SELECT entry_id, CAST(epoch_ms(ts_ms) AS DATE) AS d FROM coffee_orders)
"""


def processing_time_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp each order with the processing instant, its UTC date and the session zone."""
    stamp = time.processing_stamp()
    return orders(spark, folder).select("entry_id", *(c.alias(n) for n, c in stamp.items()))


def store_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's event instant as wall-clock time in its store's zone (no zone attached)."""
    stores = read_table(spark, folder, "stores").select(
        "store_id", F.col("location.timezone").alias("timezone"))
    joined = orders(spark, folder).select("entry_id", "store_id", "ts_ms").join(stores, "store_id", "left")
    local = F.when(F.col("timezone").isNotNull(),
                   time.local_wall_time(time.event_time("ts_ms"), F.col("timezone")))
    return joined.select("entry_id", "store_id", "timezone", local.alias("local_time"))


STORE_LOCAL_TIME_SQL = """
SELECT o.entry_id, o.store_id, s.location.timezone AS timezone,
       CAST(timezone(s.location.timezone, CAST(epoch_ms(o.ts_ms) AS TIMESTAMP) AT TIME ZONE 'UTC') AS TIMESTAMP)
         AS local_time
FROM coffee_orders o LEFT JOIN stores s ON o.store_id = s.store_id
"""


# Arithmetic --------------------------------------------------------------------

def order_math_rounding(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price (half-even to cents), its ceiling and floor, distance from ten and a decimal price."""
    unit = unit_price("price", "num_items")
    price = cents("price")
    return orders(spark, folder).select(
        "entry_id",
        unit.cast("double").alias("unit_price"),
        F.ceil(unit).cast("bigint").alias("unit_price_ceil"),
        F.floor(unit).cast("bigint").alias("unit_price_floor"),
        F.abs(price - F.lit(10)).cast("double").alias("price_gap"),
        price.cast("decimal(10,2)").alias("price_decimal"),
    )


# Integer cents keep the oracle exact: half-even rounding of cents / n by remainder.
ORDER_MATH_ROUNDING_SQL = """
WITH c AS (
  SELECT entry_id, num_items AS n, CAST(round(CAST(price AS DECIMAL(12,2)) * 100) AS BIGINT) AS pc
  FROM coffee_orders
), q AS (
  SELECT entry_id, pc, n,
         CASE WHEN n IS NULL OR n = 0 OR pc IS NULL THEN NULL
              ELSE (pc // n) + CASE WHEN 2 * (pc % n) > n THEN 1
                                    WHEN 2 * (pc % n) = n THEN (pc // n) % 2 ELSE 0 END END AS uc
  FROM c
)
SELECT entry_id,
       uc / 100.0 AS unit_price,
       CAST(CASE WHEN uc % 100 = 0 THEN uc // 100 ELSE uc // 100 + 1 END AS BIGINT) AS unit_price_ceil,
       CAST(uc // 100 AS BIGINT) AS unit_price_floor,
       abs(pc - 1000) / 100.0 AS price_gap,
       CAST(pc / 100 AS DECIMAL(10,2)) AS price_decimal
FROM q
"""


# Filters and projections -------------------------------------------------------

DEFAULT_DATES = (dt.date(2024, 4, 1), dt.date(2024, 4, 2))


def orders_on_dates(spark: SparkSession, folder: str, dates: Sequence[dt.date] = DEFAULT_DATES) -> DataFrame:
    """Orders whose UTC event date is in ``dates``; the test is pushed to the scan as ranges of ts_ms."""
    return (orders(spark, folder).where(time.millis_in_dates("ts_ms", dates))
            .select("entry_id", "ts_ms", "order_id", "store_id", "customer_id", "num_items", "price",
                    time.event_date("ts_ms").alias("date")))


ORDERS_ON_DATES_SQL = """
SELECT entry_id, ts_ms, order_id, store_id, customer_id, num_items, price, CAST(epoch_ms(ts_ms) AS DATE) AS date
FROM coffee_orders WHERE CAST(epoch_ms(ts_ms) AS DATE) IN (DATE '2024-04-01', DATE '2024-04-02')
"""


def large_named_orders(spark: SparkSession, folder: str, min_items: int = 10) -> DataFrame:
    """Orders of at least ``min_items`` items with a known, non-empty customer id."""
    c = F.col("customer_id")
    return orders(spark, folder).where((F.col("num_items") >= min_items) & c.isNotNull() & (c != "")).select(
        *ORDER_COLUMNS)


LARGE_NAMED_ORDERS_SQL = """
SELECT * FROM coffee_orders WHERE num_items >= 10 AND customer_id IS NOT NULL AND customer_id <> ''
"""


def order_columns_projection(spark: SparkSession, folder: str, min_price: float = 20.0) -> DataFrame:
    """Orders above ``min_price``, projected and renamed; the filter column is not in the output."""
    return orders(spark, folder).where(F.col("price") > min_price).select(
        "entry_id", "order_id", F.col("store_id").alias("store"), "num_items")


ORDER_COLUMNS_PROJECTION_SQL = """
SELECT entry_id, order_id, store_id AS store, num_items FROM coffee_orders WHERE price > 20
"""

ORDER_TARGET_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("num_items", T.LongType()),
    T.StructField("price", T.DoubleType()),
])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick and cast columns by name into ``schema``; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks target columns: {missing}")
    return df.to(schema)


def order_schema_conform(spark: SparkSession, folder: str,
                         schema: T.StructType = ORDER_TARGET_SCHEMA) -> DataFrame:
    """Orders conformed to the target schema by name, widening types exactly."""
    return conform_schema(orders(spark, folder), schema)


ORDER_SCHEMA_CONFORM_SQL = """
SELECT order_id, store_id, ts_ms, CAST(num_items AS BIGINT) AS num_items, CAST(price AS DOUBLE) AS price
FROM coffee_orders
"""


# Labels ------------------------------------------------------------------------

def fill_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a missing customer id replaced by the word unknown."""
    return labels.fill_unknown(orders(spark, folder).select(*ORDER_COLUMNS))


FILL_UNKNOWN_CUSTOMER_SQL = """
SELECT entry_id, arrived_at, ts_ms, order_id, store_id, coalesce(customer_id, 'unknown') AS customer_id,
       num_items, price
FROM coffee_orders
"""


def order_labels_case(spark: SparkSession, folder: str, vip: float = labels.VIP_THRESHOLD,
                      rush: float = labels.RUSH_THRESHOLD) -> DataFrame:
    """Threshold labels: registered and above vip is vip, registered and above rush is rush, else normal."""
    labelled = labels.label_orders(orders(spark, folder).select("entry_id", "customer_id", "price"), vip, rush)
    return labelled.select("entry_id", "customer_id", "price", "is_registered", "label")


ORDER_LABELS_CASE_SQL = """
SELECT entry_id, c AS customer_id, price, c <> 'unknown' AS is_registered,
       CASE WHEN c <> 'unknown' AND price > 6.0 THEN 'vip'
            WHEN c <> 'unknown' AND price > 4.0 THEN 'rush' ELSE 'normal' END AS label
FROM (SELECT entry_id, coalesce(customer_id, 'unknown') AS c, price FROM coffee_orders)
"""


def order_label_udf(spark: SparkSession, folder: str) -> DataFrame:
    """The user-function label, computed by a vectorised (Arrow batch) Python function."""
    df = orders(spark, folder).select("entry_id", "customer_id", "price")
    return df.withColumn("label", labels.order_label(F.col("customer_id"), F.col("price")))


ORDER_LABEL_UDF_SQL = """
SELECT entry_id, customer_id, price,
       CASE WHEN customer_id IS NULL OR customer_id = 'unknown' THEN 'normal'
            WHEN price > 6.0 THEN 'vip' ELSE 'rush' END AS label
FROM coffee_orders
"""


def order_label_sql_function(spark: SparkSession, folder: str, name: str = "order_label") -> DataFrame:
    """The user-function label registered for SQL in this session and called from a query.

    Checks that the function is listed in this session and invisible to another.
    """
    labels.register_order_label(spark, name)
    if not spark.catalog.functionExists(name):
        raise RuntimeError(f"function {name} is not listed after registration")
    if spark.newSession().catalog.functionExists(name):
        raise RuntimeError(f"session function {name} leaked into another session")
    view = "orders_for_labels"
    orders(spark, folder).select("entry_id", "customer_id", "price").createOrReplaceTempView(view)
    return spark.sql(f"SELECT entry_id, customer_id, price, {name}(customer_id, price) AS label FROM {view}")


def order_label_catalog_function(spark: SparkSession, folder: str, database: str = "common",
                                 name: str = "order_label_rule") -> DataFrame:
    """The label rule as a persistent SQL function in the catalog, used from a second session, then dropped.

    SQL functions are expanded into the query when it is analysed, so the
    returned result does not depend on the function after it is dropped.
    """
    from beanline.plans.warehouse import ensure_database

    ensure_database(spark, database)
    qualified = f"{database}.{name}"
    spark.sql(labels.catalog_label_function_sql(qualified))
    other = spark.newSession()
    if not other.catalog.functionExists(qualified):
        raise RuntimeError(f"catalog function {qualified} is not visible from another session")
    view = "orders_for_catalog_labels"
    orders(other, folder).select("entry_id", "customer_id", "price").createOrReplaceTempView(view)
    result = other.sql(f"SELECT entry_id, customer_id, price, {qualified}(customer_id, price) AS label FROM {view}")
    spark.sql(f"DROP FUNCTION IF EXISTS {qualified}")
    if spark.catalog.functionExists(qualified) or spark.newSession().catalog.functionExists(qualified):
        raise RuntimeError(f"catalog function {qualified} survived its drop")
    return result


# Ordering ----------------------------------------------------------------------

def sorted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in store ascending, event time descending, entry id order, with their 1-based position."""
    order = [F.col("store_id").asc(), F.col("ts_ms").desc(), F.col("entry_id").asc()]
    df = orders(spark, folder).select("entry_id", "store_id", "ts_ms")
    return global_position(df, order, "position")


SORTED_ORDERS_SQL = """
SELECT entry_id, store_id, ts_ms,
       row_number() OVER (ORDER BY store_id ASC NULLS FIRST, ts_ms DESC NULLS LAST, entry_id ASC) AS position
FROM coffee_orders
"""


def order_sample_limit(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Any ``n`` order rows (all rows if fewer)."""
    return orders(spark, folder).select(
        "entry_id", "ts_ms", "order_id", "store_id", "customer_id", "num_items", "price").limit(n)


def top_orders_by_items(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` largest orders by items, then amount, then entry id; nulls last."""
    order = [F.col("num_items").desc_nulls_last(), F.col("price").desc_nulls_last(),
             F.col("entry_id").asc_nulls_last()]
    df = orders(spark, folder).select("entry_id", "order_id", "store_id", "num_items", "price")
    return top_k(df, order, k, "rank")


TOP_ORDERS_BY_ITEMS_SQL = """
SELECT entry_id, order_id, store_id, num_items, price,
       CAST(row_number() OVER (ORDER BY num_items DESC NULLS LAST, price DESC NULLS LAST, entry_id ASC NULLS LAST)
            AS INT) AS rank
FROM coffee_orders
ORDER BY num_items DESC NULLS LAST, price DESC NULLS LAST, entry_id ASC NULLS LAST
LIMIT 100
"""


def window_group_fingerprint(spark: SparkSession, folder: str, duration: str = "5 minutes") -> DataFrame:
    """One text key per store and event-time window holding an order (the state key of window jobs)."""
    w = time_window("event_time", duration)
    groups = (orders(spark, folder).select("store_id", time.event_time("ts_ms").alias("event_time"))
              .select("store_id", w.alias("window")).distinct())
    return groups.select(
        "store_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        group_fingerprint("store_id", "window.start", "window.end").alias("fingerprint"))
