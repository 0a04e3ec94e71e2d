"""Demand forecasts for staffing and stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.session import stage_table
from beanline.sources.tables import read_table

HOURS = 168
# Days of the whole chain's pattern that a store's own hours are mixed with: busy stores
# follow their own day, quiet ones mostly the chain's.
CHAIN_DAYS = 30
# Days at the chain's mean that each weekday is mixed with.
EVEN_DAYS = 2


def _lookup(values: dict[int, float], key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key)


def store_demand_forecast(spark: SparkSession, folder: str, split: dt.datetime = dt.datetime(2024, 5, 25, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Items that each store will sell in every hour of the week from ``split`` on, beside what it sold.

    A store's mean day is spread over the hours by its own and the chain's pattern, and
    scaled by the chain's weekday. Only orders before ``split`` are learned from.
    """
    start = int(split.timestamp() * 1000)
    orders = read_table(spark, folder, "coffee_orders").select("store_id", F.timestamp_millis("ts_ms").alias("at"), "ts_ms", "num_items")
    hour, weekday, items = F.hour("at").alias("hour"), F.weekday("at").alias("weekday"), F.coalesce(F.sum("num_items"), F.lit(0)).alias("items")
    before = orders.where(F.col("ts_ms") < start)
    sold = stage_table(before.groupBy("store_id", hour, weekday).agg(items, F.min("at").alias("first")), "items-by-hour")
    first = sold.agg(F.date_trunc("day", F.min("first")).cast("long")).first()[0]
    days = (start / 1000 - (first or 0)) / 86400
    total = sold.agg(F.sum("items")).first()[0] or 0
    by_hour = {r["hour"]: r["items"] for r in sold.groupBy("hour").agg(F.sum("items").alias("items")).collect()}
    by_weekday = {r["weekday"]: r["items"] for r in sold.groupBy("weekday").agg(F.sum("items").alias("items")).collect()}
    share = {h: by_hour.get(h, 0) / total if total else 1 / 24 for h in range(24)}
    # Days of each weekday in the training time; day 0 of the epoch was a Thursday (3).
    length = {w: sum(1 for d in range((first or 0) // 86400, start // 86_400_000) if (d + 3) % 7 == w) for w in range(7)}
    factor = {w: (by_weekday.get(w, 0) * days / total + EVEN_DAYS) / (length[w] + EVEN_DAYS) if total else 1.0 for w in range(7)}

    of_store = sold.groupBy("store_id").agg(F.sum("items").alias("all_items"), *[F.sum(F.when(F.col("hour") == h, F.col("items")).otherwise(0)).alias(f"h{h}") for h in range(24)])
    hours = of_store.select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("k")).withColumn("at", F.timestamp_millis(F.lit(start) + F.col("k") * 3_600_000))
    own = F.get(F.array(*[f"h{h}" for h in range(24)]), F.hour("at"))
    chain = F.col("all_items") / F.lit(days) * _lookup(share, F.hour("at"))
    forecast = (own + CHAIN_DAYS * chain) / F.lit(days + CHAIN_DAYS) * _lookup(factor, F.weekday("at"))
    week = orders.where((F.col("ts_ms") >= start) & (F.col("ts_ms") < start + HOURS * 3_600_000))
    # Hours are counted from the split, which need not be a full hour.
    actual = week.groupBy("store_id", F.floor((F.col("ts_ms") - start) / 3_600_000).cast("int").alias("k")).agg(items)
    return hours.join(actual, ["store_id", "k"], "left").select(
        "store_id", F.col("at").alias("hour_start"), forecast.alias("forecast_items"), F.coalesce("items", F.lit(0)).alias("actual_items"))
