"""Order reports: monthly items, summaries, daily sales, rollups, sequences and revenue windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import time
from beanline.functions.numeric import cents
from beanline.operators import reports, sequences
from beanline.operators.arrival import prior_max
from beanline.operators.dedupe import first_arrival
from beanline.operators.windows import store_revenue_windows, store_sliding_totals
from beanline.plans.orders import orders
from beanline.sources.tables import read_table

# Shared oracle pieces: event time, UTC date and first arrival of each order id.
_FIRSTS_CTE = """
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, entry_id) AS rn FROM coffee_orders)
  WHERE rn = 1
)"""

# The value at ascending rank ceil(q * n) among the non-null values of a group.
def _rank_pct(col: str, q: float) -> str:
    return (f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
            f"[CAST(ceil({q} * count({col})) AS BIGINT)]")


def monthly_items_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold per UTC calendar month and store, every delivered row counting."""
    ts = time.event_time("ts_ms")
    return (orders(spark, folder)
            .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "store_id")
            .agg(F.sum("num_items").alias("total_items")))


MONTHLY_ITEMS_PER_STORE_SQL = """
SELECT CAST(year(epoch_ms(ts_ms)) AS INT) AS year, CAST(month(epoch_ms(ts_ms)) AS INT) AS month, store_id,
       CAST(sum(num_items) AS BIGINT) AS total_items
FROM coffee_orders GROUP BY ALL
"""


def store_order_summary(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per store: order count and item statistics with approximate quartiles, p99 and IQR."""
    return reports.item_summary(orders(spark, folder), ["store_id"], "num_items", accuracy)


STORE_ORDER_SUMMARY_SQL = f"""
SELECT store_id, count(*) AS order_count, CAST(sum(num_items) AS BIGINT) AS total_items,
       stddev_pop(num_items) AS stddev_items, min(num_items) AS min_items,
       CAST(ceil(avg(num_items)) AS BIGINT) AS ceil_avg_items, max(num_items) AS max_items,
       {_rank_pct('num_items', 0.25)} AS p25, {_rank_pct('num_items', 0.5)} AS p50,
       {_rank_pct('num_items', 0.75)} AS p75, {_rank_pct('num_items', 0.99)} AS p99,
       CAST(floor({_rank_pct('num_items', 0.75)} - {_rank_pct('num_items', 0.25)}) AS BIGINT) AS iqr
FROM coffee_orders GROUP BY store_id
"""


def daily_store_sales(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per store and UTC day: exact total, min, mean, approximate median and p95, max, items sold."""
    df = orders(spark, folder).withColumn("date", time.event_date("ts_ms"))
    return reports.daily_amounts(df, ["store_id", "date"], "price", "num_items", accuracy)


DAILY_STORE_SALES_SQL = f"""
SELECT store_id, CAST(epoch_ms(ts_ms) AS DATE) AS date,
       CAST(sum(CAST(price AS DECIMAL(12,2))) AS DOUBLE) AS total_amount,
       min(price) AS min_amount, avg(price) AS avg_amount,
       {_rank_pct('price', 0.5)} AS median_amount, {_rank_pct('price', 0.95)} AS p95_amount,
       max(price) AS max_amount, CAST(sum(num_items) AS BIGINT) AS items_sold
FROM coffee_orders GROUP BY ALL
"""


def _with_year_month(df: DataFrame) -> DataFrame:
    ts = time.event_time("ts_ms")
    return df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Item statistics at (store, year, month), (store, year), (store) and overall."""
    return reports.grouped_levels(_with_year_month(orders(spark, folder)), ["store_id", "year", "month"], "rollup")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Item statistics over all eight combinations of store, year and month."""
    return reports.grouped_levels(_with_year_month(orders(spark, folder)), ["store_id", "year", "month"], "cube")


def _grouped_sql(sets: str) -> str:
    return f"""
SELECT store_id, year, month,
       CAST(4 * grouping(store_id) + 2 * grouping(year) + grouping(month) AS INT) AS grouping_level,
       CAST(sum(num_items) AS BIGINT) AS total_items, min(num_items) AS min_items,
       CAST(ceil(avg(num_items)) AS BIGINT) AS ceil_avg_items, max(num_items) AS max_items
FROM (SELECT store_id, CAST(year(epoch_ms(ts_ms)) AS INT) AS year, CAST(month(epoch_ms(ts_ms)) AS INT) AS month,
             num_items FROM coffee_orders)
GROUP BY {sets}
"""


SALES_ROLLUP_SQL = _grouped_sql("ROLLUP (store_id, year, month)")
SALES_CUBE_SQL = _grouped_sql("CUBE (store_id, year, month)")


def order_columns_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample stddev, min and max of num_items and price, as numbers."""
    return reports.describe_numeric(orders(spark, folder), ["num_items", "price"])


ORDER_COLUMNS_DESCRIBE_SQL = """
SELECT 'count' AS summary, CAST(count(num_items) AS DOUBLE) AS num_items, CAST(count(price) AS DOUBLE) AS price
FROM coffee_orders
UNION ALL SELECT 'mean', avg(num_items), avg(price) FROM coffee_orders
UNION ALL SELECT 'stddev', stddev_samp(num_items), stddev_samp(price) FROM coffee_orders
UNION ALL SELECT 'min', min(num_items), min(price) FROM coffee_orders
UNION ALL SELECT 'max', max(num_items), max(price) FROM coffee_orders
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per order column: nulls, approximate distinct values, numeric range and text lengths."""
    return reports.column_profile(orders(spark, folder))


# Sequences -----------------------------------------------------------------------

def _hourly_base(spark: SparkSession, folder: str) -> DataFrame:
    cols = orders(spark, folder).select("entry_id", "store_id", "ts_ms", "num_items")
    return sequences.with_hour_keys(cols)


def hourly_transaction_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's place by event time (ties by entry id) within its store, UTC date and hour."""
    return sequences.txn_number(_hourly_base(spark, folder)).select("entry_id", "store_id", "date", "hour",
                                                                    "txn_number")


def hourly_running_items(spark: SparkSession, folder: str) -> DataFrame:
    """Running item total within store, date and hour; rows with equal event time share one total."""
    out = sequences.running_sum(_hourly_base(spark, folder), F.col("num_items"), out="running_items")
    return out.select("entry_id", "running_items")


def sale_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute change in items since the previous order of the same store, date and hour."""
    return sequences.item_differences(_hourly_base(spark, folder)).select("entry_id", F.col("difference").cast("int"))


def running_avg_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean of those differences, half-even to two places."""
    return sequences.running_mean_difference(_hourly_base(spark, folder)).select("entry_id", "avg_difference")


_HOURLY_CTE = """
h AS (
  SELECT entry_id, store_id, ts_ms, num_items, CAST(epoch_ms(ts_ms) AS DATE) AS date,
         CAST(hour(epoch_ms(ts_ms)) AS INT) AS hour FROM coffee_orders
)"""

HOURLY_TRANSACTION_NUMBER_SQL = f"""
WITH {_HOURLY_CTE}
SELECT entry_id, store_id, date, hour,
       CAST(row_number() OVER (PARTITION BY store_id, date, hour ORDER BY ts_ms, entry_id) AS INT) AS txn_number
FROM h
"""

HOURLY_RUNNING_ITEMS_SQL = f"""
WITH {_HOURLY_CTE}
SELECT entry_id, CAST(sum(num_items) OVER (PARTITION BY store_id, date, hour ORDER BY ts_ms
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_items
FROM h
"""

SALE_DIFFERENCE_SQL = f"""
WITH {_HOURLY_CTE}
SELECT entry_id, CAST(abs(num_items - lag(num_items) OVER (PARTITION BY store_id, date, hour
       ORDER BY ts_ms, entry_id)) AS INT) AS difference
FROM h
"""

RUNNING_AVG_DIFFERENCE_SQL = f"""
WITH {_HOURLY_CTE},
d AS (
  SELECT *, abs(num_items - lag(num_items) OVER (PARTITION BY store_id, date, hour ORDER BY ts_ms, entry_id))
         AS difference FROM h
)
SELECT entry_id, round_even(CAST(avg(difference) OVER (PARTITION BY store_id, date, hour ORDER BY ts_ms, entry_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,6)), 2)::DOUBLE AS avg_difference
FROM d
"""


def cumulative_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per store and UTC day in event-time order, exact to the cent."""
    df = orders(spark, folder).select("entry_id", "store_id", "ts_ms", "price")
    return sequences.cumulative_revenue(df).select("entry_id", "store_id", "date", "cumulative_revenue")


CUMULATIVE_DAILY_REVENUE_SQL = """
SELECT entry_id, store_id, CAST(epoch_ms(ts_ms) AS DATE) AS date,
       CAST(sum(CAST(price AS DECIMAL(12,2))) OVER (PARTITION BY store_id, CAST(epoch_ms(ts_ms) AS DATE)
            ORDER BY ts_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM coffee_orders
"""


# Revenue windows ---------------------------------------------------------------------

def counted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order id once, as its first arrival, with its event time."""
    df = orders(spark, folder).select("entry_id", "arrived_at", "ts_ms", "order_id", "store_id",
                                      "customer_id", "num_items", "price")
    return first_arrival(df).withColumn("event_time", time.event_time("ts_ms"))


def store_revenue_windows_batch(spark: SparkSession, folder: str, duration: str = "5 minutes") -> DataFrame:
    """Per store and 5-minute window over the whole order table: orders, items, revenue, p95 and mean items."""
    return store_revenue_windows(counted_orders(spark, folder), "event_time", duration)


STORE_REVENUE_WINDOWS_BATCH_SQL = f"""
WITH {_FIRSTS_CTE}
SELECT store_id, epoch_ms((ts_ms // 300000) * 300000) AS window_start,
       epoch_ms((ts_ms // 300000) * 300000 + 300000) AS window_end,
       count(*) AS total_orders, CAST(sum(num_items) AS BIGINT) AS total_items,
       CAST(sum(CAST(price AS DECIMAL(12,2))) AS DOUBLE) AS total_revenue,
       CAST({_rank_pct('num_items', 0.95)} AS INT) AS p95_items, avg(num_items) AS avg_items
FROM firsts GROUP BY 1, 2, 3
"""


def store_revenue_sliding_windows(spark: SparkSession, folder: str, duration: str = "15 minutes",
                                  slide: str = "5 minutes", offset: str | None = None) -> DataFrame:
    """Per store and sliding window (15 minutes every 5 by default): orders, items and exact revenue."""
    return store_sliding_totals(counted_orders(spark, folder), "event_time", duration, slide, offset)


STORE_REVENUE_SLIDING_WINDOWS_SQL = f"""
WITH {_FIRSTS_CTE},
starts AS (
  SELECT f.*, ((ts_ms // 300000) - k) * 300000 AS ws
  FROM firsts f, (VALUES (0), (1), (2)) AS t(k)
)
SELECT store_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 900000) AS window_end,
       count(*) AS total_orders, CAST(sum(num_items) AS BIGINT) AS total_items,
       CAST(sum(CAST(price AS DECIMAL(12,2))) AS DOUBLE) AS total_revenue
FROM starts GROUP BY 1, 2, 3
"""


# Customers -------------------------------------------------------------------------

def customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, items, spend and first/last order per known customer, with the membership flag.

    Orders are aggregated per customer before meeting the customer table, so a
    customer with a huge share of orders is one row by the time of the join.
    """
    firsts = counted_orders(spark, folder).where(F.col("customer_id").isNotNull())
    per_customer = firsts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("num_items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum(cents("price")), F.lit(0)).cast("double").alias("spend"),
        F.min("event_time").alias("first_order"),
        F.max("event_time").alias("last_order"),
    )
    people = read_table(spark, folder, "customers").select(
        "customer_id", F.col("membership").isNotNull().alias("member"))
    return per_customer.join(people, "customer_id", "inner")


CUSTOMER_ORDER_TOTALS_SQL = f"""
WITH {_FIRSTS_CTE}
SELECT f.customer_id, count(*) AS orders, CAST(coalesce(sum(num_items), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(CAST(price AS DECIMAL(12,2))), 0) AS DOUBLE) AS spend,
       min(epoch_ms(ts_ms)) AS first_order, max(epoch_ms(ts_ms)) AS last_order,
       any_value(c.membership IS NOT NULL) AS member
FROM firsts f JOIN customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_id
"""


# Delivery audits -------------------------------------------------------------------

def duplicate_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and UTC day of the repeat: repeated order ids split into identical and conflicting."""
    from pyspark.sql import Window

    df = orders(spark, folder)
    w = Window.partitionBy("order_id").orderBy("arrived_at", "entry_id")
    first = Window.partitionBy("order_id").orderBy("arrived_at", "entry_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    same = F.lit(True)
    for c in ("ts_ms", "store_id", "customer_id", "num_items", "price"):
        same = same & F.col(c).eqNullSafe(F.first(c).over(first))
    marked = (df.withColumn("__n", F.row_number().over(w))
              .withColumn("__same", same)
              .where(F.col("__n") > 1))
    return (marked.groupBy("store_id", time.event_date("ts_ms").alias("date"))
            .agg(F.count_if(F.col("__same")).alias("redelivered"),
                 F.count_if(~F.col("__same")).alias("conflicting")))


DUPLICATE_DELIVERY_AUDIT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS n,
         first_value(ts_ms) OVER w AS f_ts, first_value(store_id) OVER w AS f_store,
         first_value(customer_id) OVER w AS f_cust, first_value(num_items) OVER w AS f_items,
         first_value(price) OVER w AS f_price
  FROM coffee_orders
  WINDOW w AS (PARTITION BY order_id ORDER BY arrived_at, entry_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), m AS (
  SELECT store_id, CAST(epoch_ms(ts_ms) AS DATE) AS date,
         (ts_ms IS NOT DISTINCT FROM f_ts AND store_id IS NOT DISTINCT FROM f_store
          AND customer_id IS NOT DISTINCT FROM f_cust AND num_items IS NOT DISTINCT FROM f_items
          AND price IS NOT DISTINCT FROM f_price) AS same
  FROM r WHERE n > 1
)
SELECT store_id, date, count(*) FILTER (WHERE same) AS redelivered, count(*) FILTER (WHERE NOT same) AS conflicting
FROM m GROUP BY ALL
"""

LATE_DELAY_MS = 5 * 60 * 1000


def with_lateness(df: DataFrame, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Add ``lateness_ms`` (greatest earlier-arrived event time minus own) and ``is_late``."""
    scanned = prior_max(df, "ts_ms", ("arrived_at", "entry_id"), "__prior")
    lateness = F.col("__prior") - F.col("ts_ms")
    return (scanned.withColumn("lateness_ms", lateness)
            .withColumn("is_late", F.coalesce(lateness > F.lit(delay_ms), F.lit(False)))
            .drop("__prior"))


def late_order_audit(spark: SparkSession, folder: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Per store and UTC day: rows the 5-minute watermark drops as late, and the worst lateness."""
    df = orders(spark, folder).select("entry_id", "arrived_at", "ts_ms", "store_id")
    late = with_lateness(df, delay_ms).where("is_late")
    return late.groupBy("store_id", time.event_date("ts_ms").alias("date")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lateness_ms").alias("max_lateness_ms"))


LATE_ORDER_AUDIT_SQL = """
WITH s AS (
  SELECT store_id, ts_ms,
         max(ts_ms) OVER (ORDER BY arrived_at, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM coffee_orders
)
SELECT store_id, CAST(epoch_ms(ts_ms) AS DATE) AS date, count(*) AS late_rows, max(prior - ts_ms) AS max_lateness_ms
FROM s WHERE prior - ts_ms > 300000 GROUP BY ALL
"""
