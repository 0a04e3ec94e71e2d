"""Gold tables for reports and planning, built on the silver orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions.numeric import cents
from beanline.operators.dedupe import first_arrival, tasks_for
from beanline.plans.silver import SILVER_ORDERS_SQL, orders_bronze_to_silver
from beanline.plans.warehouse import ensure_database
from beanline.sources import catalog
from beanline.sources.tables import read_table


def _publish(df: DataFrame, table: str) -> DataFrame:
    spark = df.sparkSession
    ensure_database(spark, table.split(".")[0])
    catalog.save_table(df, table, mode="overwrite")
    return spark.table(table)


def _counted_ratings(events: DataFrame) -> DataFrame:
    """Events with a rating from 1 to 5, each event id once."""
    return events.where(F.col("rating").between(1, 5)).dropDuplicates(["event_id"])


def _zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))


def store_daily_gold(spark: SparkSession, folder: str, table: str = "gold.store_days") -> DataFrame:
    """Orders, revenue, ratings and peak occupancy of every store and UTC day, saved as a gold table.

    The facts have different grains, so they are not joined: their rows are put under
    each other and aggregated once by store and day. Stores come in after that.
    """
    orders = orders_bronze_to_silver(spark, folder).select("store_id", "date", "channel", "num_items", cents("price").alias("cents"))
    ratings = _counted_ratings(read_table(spark, folder, "rating_events").where("rating_type = 'rating.store' AND store_id IS NOT NULL"))
    readings = read_table(spark, folder, "occupancy").where("occupants >= 0")
    facts = (orders.unionByName(ratings.select("store_id", F.to_date("created").alias("date"), "rating"), allowMissingColumns=True)
             .unionByName(readings.select("store_id", F.to_date("read_at").alias("date"), "occupants"), allowMissingColumns=True))
    days = facts.groupBy("store_id", "date").agg(
        F.count("channel").alias("orders"), F.count_if(F.col("channel") == "mobile").alias("mobile_orders"),
        _zero(F.sum("num_items")).alias("items"), _zero(F.sum("cents")).cast("double").alias("revenue"),
        F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"), F.max("occupants").alias("peak_occupants"))
    return _publish(days.join(read_table(spark, folder, "stores").select("store_id"), "store_id", "left_semi"), table)


STORE_DAYS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}),
r AS (SELECT DISTINCT ON (event_id) * FROM rating_events WHERE rating_type = 'rating.store' AND rating BETWEEN 1 AND 5),
a AS (SELECT store_id, date, count(*) AS orders, count(*) FILTER (WHERE channel = 'mobile') AS mobile_orders,
             sum(num_items) AS items, sum(CAST(price AS DECIMAL(12,2))) AS revenue FROM o GROUP BY ALL),
b AS (SELECT store_id, CAST(created AS DATE) AS date, count(*) AS ratings, avg(rating) AS avg_rating FROM r GROUP BY ALL),
c AS (SELECT store_id, CAST(read_at AS DATE) AS date, max(occupants) AS peak FROM occupancy WHERE occupants >= 0 GROUP BY ALL),
days AS (SELECT store_id, date FROM a UNION SELECT store_id, date FROM b UNION SELECT store_id, date FROM c)
SELECT d.store_id, d.date, coalesce(orders, 0), coalesce(mobile_orders, 0), CAST(coalesce(items, 0) AS BIGINT),
       CAST(coalesce(revenue, 0) AS DOUBLE), coalesce(ratings, 0), avg_rating, peak
FROM days d JOIN stores USING (store_id) LEFT JOIN a USING (store_id, date) LEFT JOIN b USING (store_id, date) LEFT JOIN c USING (store_id, date)
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per week in which customers first ordered: how many of them ordered again in each later week.

    Weeks start on Monday, UTC. Orders become one row per customer and week before
    anything is compared within a customer.
    """
    orders = orders_bronze_to_silver(spark, folder).where("customer_id IS NOT NULL")
    active = orders.select("customer_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("customer_id"))
    weeks = active.withColumn("cohort_week", first).groupBy(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")).agg(F.count(F.lit(1)).alias("active_customers"))
    # In its first week every customer of a cohort is active.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return weeks.withColumn("cohort_customers", size).select(
        "cohort_week", "week_number", "cohort_customers", "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


COHORT_WEEKS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}),
w AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM o WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS customers FROM f GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS week_number, any_value(customers), count(*), count(*) / any_value(customers)
FROM w JOIN f USING (customer_id) JOIN n USING (cohort_week) GROUP BY 1, 2
"""


def _customer_baskets(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """The baskets of ``orders``, each order's basket once."""
    return baskets.dropDuplicates(["order_id"]).join(orders, "order_id")


def _favourite(counts: DataFrame, value: str, out: str) -> DataFrame:
    """Per customer the ``value`` with the greatest ``n``, of equal ones the least."""
    best = F.min_by(value, F.struct(-F.col("n"), F.col(value)))
    return counts.groupBy("customer_id").agg(best.alias(out))


def customer_gold(spark: SparkSession, folder: str, table: str = "gold.customers") -> DataFrame:
    """Orders, spend, favourite store and item, and ratings of every customer, saved as a gold table.

    Every fact is aggregated to one row per customer before it meets the customer table.
    """
    orders = orders_bronze_to_silver(spark, folder).where("customer_id IS NOT NULL")
    totals = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("channel") == "mobile").alias("mobile_orders"),
        F.sum(cents("price")).cast("double").alias("spend"), F.min("event_time").alias("first_order"), F.max("event_time").alias("last_order"))
    stores = _favourite(orders.groupBy("customer_id", "store_id").agg(F.count(F.lit(1)).alias("n")), "store_id", "favourite_store")
    menu = read_table(spark, folder, "menu_items").select("item_id")
    baskets = _customer_baskets(orders.where("channel = 'store'").select("order_id", "customer_id"), read_table(spark, folder, "order_baskets"))
    bought = baskets.select("customer_id", F.explode("items").alias("item_id")).groupBy("customer_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    items = _favourite(bought.join(menu, "item_id", "left_semi"), "item_id", "favourite_item")
    ratings = _counted_ratings(read_table(spark, folder, "rating_events").where("customer_id IS NOT NULL")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    people = read_table(spark, folder, "customers").select("customer_id")
    for part in (totals, stores, items, ratings):
        people = people.join(part, "customer_id", "left")
    counts = {c: _zero(F.col(c)) for c in ("orders", "mobile_orders", "spend", "ratings")}
    columns = ("customer_id", "orders", "mobile_orders", "spend", "first_order", "last_order", "favourite_store", "favourite_item", "ratings", "avg_rating")
    return _publish(people.withColumns(counts).select(*columns), table)


CUSTOMER_TOTALS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}),
t AS (SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE channel = 'mobile') AS mobile_orders,
             CAST(sum(CAST(price AS DECIMAL(12,2))) AS DOUBLE) AS spend, min(event_time) AS first_order, max(event_time) AS last_order
      FROM o GROUP BY 1),
s AS (SELECT DISTINCT ON (customer_id) customer_id, store_id FROM (SELECT customer_id, store_id, count(*) AS n FROM o GROUP BY ALL)
      ORDER BY customer_id, n DESC, store_id),
b AS (SELECT DISTINCT ON (order_id) * FROM order_baskets),
i AS (SELECT DISTINCT ON (customer_id) customer_id, item_id FROM (
        SELECT customer_id, item_id, count(*) AS n FROM (SELECT customer_id, unnest(items) AS item_id FROM b JOIN o USING (order_id) WHERE channel = 'store')
        WHERE item_id IN (SELECT item_id FROM menu_items) GROUP BY ALL)
      ORDER BY customer_id, n DESC, item_id),
r AS (SELECT customer_id, count(*) AS ratings, avg(rating) AS avg_rating
      FROM (SELECT DISTINCT ON (event_id) * FROM rating_events WHERE rating BETWEEN 1 AND 5) GROUP BY 1)
SELECT c.customer_id, coalesce(orders, 0), coalesce(mobile_orders, 0), coalesce(spend, 0), first_order, last_order,
       s.store_id, i.item_id, coalesce(ratings, 0), avg_rating
FROM customers c LEFT JOIN t USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN r USING (customer_id)
"""


def menu_monthly_gold(spark: SparkSession, folder: str, table: str = "gold.menu_months") -> DataFrame:
    """Units sold, revenue, buyers and ratings of every menu item and UTC month, saved as a gold table."""
    entries = read_table(spark, folder, "coffee_orders")
    # Both sides are dealt alike, so orders meet their baskets where they are.
    tasks = tasks_for(entries)
    orders = first_arrival(entries.repartition(tasks, "order_id")).select(
        "order_id", "customer_id", F.to_date(F.date_trunc("month", F.timestamp_millis("ts_ms"))).alias("month"))
    lines = _customer_baskets(orders, read_table(spark, folder, "order_baskets").repartition(tasks, "order_id")).select(
        "order_id", "customer_id", "month", F.explode("items").alias("item_id")).groupBy("order_id", "customer_id", "month", "item_id").agg(F.count(F.lit(1)).alias("units"))
    # One row per item, month and customer first, so that buyers need no second count of all lines.
    buyers = lines.groupBy("item_id", "month", "customer_id").agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("orders"))
    sold = buyers.groupBy("item_id", "month").agg(F.sum("units").alias("units"), F.sum("orders").alias("orders"), F.count("customer_id").alias("buyers"))
    ratings = _counted_ratings(read_table(spark, folder, "rating_events").where("rating_type = 'rating.item' AND item_id IS NOT NULL")).groupBy(
        "item_id", F.to_date(F.date_trunc("month", "created")).alias("month")).agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    menu = read_table(spark, folder, "menu_items").select("item_id", "price")
    months = sold.join(ratings, ["item_id", "month"], "full").join(menu, "item_id")
    revenue = F.bround(F.col("units") * F.col("price").cast("decimal(18,6)"), 2).cast("double")
    return _publish(months.select("item_id", "month", *[_zero(F.col(c)).alias(c) for c in ("units", "orders", "buyers")],
                                  _zero(revenue).alias("revenue"), _zero(F.col("ratings")).alias("ratings"), "avg_rating"), table)


MENU_MONTHLY_GOLD_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, entry_id) AS rn FROM coffee_orders) WHERE rn = 1),
b AS (SELECT DISTINCT ON (order_id) * FROM order_baskets),
l AS (SELECT order_id, customer_id, CAST(date_trunc('month', epoch_ms(ts_ms)) AS DATE) AS month, unnest(items) AS item_id FROM b JOIN o USING (order_id)),
s AS (SELECT item_id, month, count(*) AS units, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers FROM l GROUP BY ALL),
r AS (SELECT item_id, CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS ratings, avg(rating) AS avg_rating
      FROM (SELECT DISTINCT ON (event_id) * FROM rating_events WHERE rating_type = 'rating.item' AND rating BETWEEN 1 AND 5) GROUP BY ALL)
SELECT item_id, month, coalesce(units, 0) AS units, coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers,
       CAST(round_even(coalesce(units, 0) * CAST(price AS DECIMAL(18,6)), 2) AS DOUBLE) AS revenue, coalesce(ratings, 0) AS ratings, avg_rating
FROM s FULL JOIN r USING (item_id, month) JOIN menu_items USING (item_id)
"""
