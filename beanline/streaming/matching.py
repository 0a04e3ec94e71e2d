"""Joining two streams by customer and time, with state that lasts only as long as it can match.

Orders come in order of arrival, ratings in order of creation. Each micro-batch is
evaluated through ``foreachBatch``: its new orders meet the remembered ratings and its
own, its new ratings also the remembered orders. What a batch remembers is written to
folders that the next one reads, so a replayed batch gives the same rows, and neither the
split into batches nor the stream that runs ahead matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.time import event_time
from beanline.operators.dedupe import ARRIVAL_ORDER, keep_first
from beanline.streaming.folders import BatchFolders
from beanline.streaming.sinks import apply_trigger, drain

ORDERS = "order_id string, ts_ms bigint, customer_id string, store_id string, price float, ordered_at timestamp"
RATINGS = "event_id string, created timestamp, customer_id string, rating_type string, rating int"
PROGRESS = "arrived_at bigint, created bigint"  # microseconds
OUTPUT = ("event_id", "order_id", "ordered_at", "created", "customer_id", "rating_type", "rating", "store_id", "price")


def match(ratings: DataFrame, orders: DataFrame, span: dt.timedelta) -> DataFrame:
    """Pairs of a rating and an order of the same customer, placed at most ``span`` before it.

    Both are dealt by customer and period of length ``span``; a rating looks in its own and
    the period before, so a customer with very many orders is spread over many tasks.
    """
    width = span // dt.timedelta(microseconds=1)

    def period(column: str) -> Column:
        return F.floor(F.unix_micros(column) / width)

    own = period("created")
    asking = ratings.where("customer_id IS NOT NULL").withColumn("__period", F.explode(F.array(own - 1, own)))
    placed = orders.where("customer_id IS NOT NULL").withColumn("__period", period("ordered_at"))
    in_time = (F.col("ordered_at") <= F.col("created")) & (F.col("created") <= F.col("ordered_at") + F.lit(span))
    return asking.join(placed, ["customer_id", "__period"]).where(in_time).select(*OUTPUT)


class RatedOrdersJob:
    def __init__(self, base: str, span: dt.timedelta = dt.timedelta(hours=24)):
        """``span``: how long before a rating its orders may lie, and how late an order may arrive."""
        self.folders = BatchFolders(base)
        self.span = span

    def prepare(self, spark: SparkSession) -> None:
        """Make the folders readable before the first batch (an empty batch -1)."""
        for kind, schema in (("orders", ORDERS), ("ratings", RATINGS), ("progress", PROGRESS)):
            self.folders.write(spark.createDataFrame([], schema), kind, -1)
        none = match(spark.createDataFrame([], RATINGS), spark.createDataFrame([], ORDERS), self.span)
        self.folders.write(none, "out", -1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        rows = batch.persist()
        known_orders, known_ratings, progress = (
            self.folders.read(spark, kind, schema, batch_id - 1) for kind, schema in (("orders", ORDERS), ("ratings", RATINGS), ("progress", PROGRESS)))
        orders = rows.where("is_order").withColumn("ordered_at", event_time("ts_ms")).where(F.col("arrived_at") <= F.col("ordered_at") + F.lit(self.span))
        new_orders = (keep_first(orders, ["order_id", "ts_ms"], ARRIVAL_ORDER).select(*known_orders.columns)
                      .join(known_orders, ["order_id", "ts_ms"], "left_anti").persist())
        new_ratings = (rows.where("NOT is_order AND rating IS NOT NULL").select(*known_ratings.columns).dropDuplicates(["event_id"])
                       .join(known_ratings, "event_id", "left_anti").persist())
        all_ratings = known_ratings.unionByName(new_ratings)
        found = match(all_ratings, new_orders, self.span).unionByName(match(new_ratings, known_orders, self.span))
        self.folders.write(found, "out", batch_id)

        times = rows.select(*[F.unix_micros(c).alias(c) for c in ("arrived_at", "created")])
        latest = progress.unionByName(times).agg(*[F.max(c).alias(c) for c in times.columns]).persist()
        seen, span = latest.first(), self.span // dt.timedelta(microseconds=1)
        all_orders = known_orders.unionByName(new_orders)
        if seen.arrived_at is not None and seen.created is not None:
            # Later rows were created at ``created`` or after, or arrived at ``arrived_at`` or after.
            all_orders = all_orders.where(F.unix_micros("ordered_at") + span >= min(seen.created, seen.arrived_at))
            all_ratings = all_ratings.where(F.unix_micros("created") >= min(seen.created, seen.arrived_at - span))
        self.folders.write(all_orders, "orders", batch_id)
        self.folders.write(all_ratings, "ratings", batch_id)
        self.folders.write(latest, "progress", batch_id)
        for kind in ("orders", "ratings", "progress"):
            self.folders.drop_superseded(spark, kind, batch_id)
        for kept in (rows, new_orders, new_ratings, latest):
            kept.unpersist()

    def run(self, orders: DataFrame, ratings: DataFrame, checkpoint: str, trigger: str = "available_now") -> None:
        """Run until both streams are drained; a checkpoint that exists is resumed."""
        self.prepare(orders.sparkSession)
        both = (orders.select(F.lit(True).alias("is_order"), "order_id", "ts_ms", "arrived_at", "entry_id", "customer_id", "store_id", "price")
                .unionByName(ratings.select(F.lit(False).alias("is_order"), "event_id", "created", "customer_id", "rating_type", "rating"), allowMissingColumns=True))
        drain(apply_trigger(both.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint), trigger).start())

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.folders.path("out")).drop("batch_id")
