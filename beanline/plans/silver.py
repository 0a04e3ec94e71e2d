"""The silver order table: both order channels cleaned into one, with unreliable orders in a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import time
from beanline.functions.records import decode_frames
from beanline.operators.dedupe import first_arrival, keep_first
from beanline.plans.warehouse import ensure_database
from beanline.session import stage_table
from beanline.sources import catalog
from beanline.sources.tables import read_table

ORDER_VALUES = ("order_id", "ts_ms", "store_id", "customer_id", "num_items", "price")
LAST_MS = 253_402_300_799_999  # the last millisecond of the year 9999
FRAME_ORDER = ("frame_ts", "kafka_partition", "kafka_offset")


def first_orders(orders: DataFrame, frames: DataFrame) -> DataFrame:
    """Each order id of a channel once, as its first arrival; frames that don't decode are no orders."""
    store = first_arrival(orders).select(F.lit("store").alias("channel"), *ORDER_VALUES)
    decoded = decode_frames(frames, keep=FRAME_ORDER).where("decode_error IS NULL").withColumnRenamed("timestamp", "ts_ms")
    return store.unionByName(keep_first(decoded, ["order_id"], FRAME_ORDER).select(F.lit("mobile").alias("channel"), *ORDER_VALUES))


def order_fault() -> Column:
    """Why an order (with its store's ``known`` flag) can't be relied on; null if it can."""
    price = F.col("price")
    sound = price.isNotNull() & ~F.isnan(price) & (price >= 0) & (price < float("inf"))
    return (F.when(F.col("known").isNull(), "unknown store")
            .when(~F.coalesce(F.col("ts_ms").between(1, LAST_MS), F.lit(False)), "impossible time")
            .when(~F.coalesce(F.col("num_items") >= 1, F.lit(False)), "no items")
            .when(~sound, "impossible price"))


def orders_bronze_to_silver(spark: SparkSession, folder: str, table: str = "silver.orders",
                            quarantine: str = "silver.orders_quarantine") -> DataFrame:
    """Save every reliable order of both channels once; the others go to ``quarantine`` with the ``fault`` found.

    The first arrival of an order id stands for it, reliable or not. Both tables are
    replaced, so running again gives the same tables.
    """
    firsts = first_orders(read_table(spark, folder, "coffee_orders"), read_table(spark, folder, "order_frames"))
    stores = read_table(spark, folder, "stores").select("store_id", F.lit(True).alias("known"))
    judged = stage_table(firsts.join(stores, "store_id", "left").withColumn("fault", order_fault()).drop("known"), "judged-orders")
    for name in (table, quarantine):
        ensure_database(spark, name.split(".")[0])
    good = judged.where("fault IS NULL").select(
        "channel", "order_id", time.event_time("ts_ms").alias("event_time"), time.event_date("ts_ms").alias("date"), "store_id",
        F.nullif("customer_id", F.lit("")).alias("customer_id"), "num_items", "price")
    catalog.save_table(good, table, mode="overwrite")
    catalog.save_table(judged.where("fault IS NOT NULL").select("channel", *ORDER_VALUES, "fault"), quarantine, mode="overwrite")
    return spark.table(table)


# ``decoded_frames`` holds the order frames that decode, with their fields in place of the value.
SILVER_ORDERS_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT 'store' AS channel, order_id, ts_ms, store_id, customer_id, num_items, price,
                        row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, entry_id) AS rn FROM coffee_orders)
  UNION ALL
  SELECT * FROM (SELECT 'mobile', order_id, timestamp, store_id, customer_id, num_items, price,
                        row_number() OVER (PARTITION BY order_id ORDER BY frame_ts, kafka_partition, kafka_offset) FROM decoded_frames)
)
SELECT channel, order_id, epoch_ms(ts_ms) AS event_time, CAST(epoch_ms(ts_ms) AS DATE) AS date, store_id,
       nullif(customer_id, '') AS customer_id, num_items, price
FROM firsts
WHERE rn = 1 AND store_id IN (SELECT store_id FROM stores) AND ts_ms BETWEEN 1 AND 253402300799999 AND num_items >= 1
  AND price >= 0 AND isfinite(price)
"""
