"""Joins with more than one step: theta residuals, null-aware exclusion, enrichment, basket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_availability(stores: DataFrame, readings: DataFrame, party_size: int = 4) -> DataFrame:
    """Readings of known stores with ``capacity - occupants >= party_size``; null seats never qualify."""
    joined = stores.select("store_id", "capacity").join(
        readings.select("store_id", "reading_id", "read_at", "occupants"), "store_id", "inner")
    avail = F.col("capacity") - F.col("occupants")
    return (joined.withColumn("available", avail)
            .where(F.col("available") >= F.lit(party_size))
            .select("store_id", "reading_id", "read_at", "capacity", "occupants", "available"))


def not_in_null_aware(left: DataFrame, column: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows of ``left`` whose ``column`` differs from every value, with SQL ``NOT IN`` null rules.

    One null among the values makes the test unknown for every row, so nothing
    is returned; an empty list keeps every row; a null in ``column`` never
    qualifies against a non-empty list. Built as a distinct anti join plus a
    one-row flag, so the value list is never broadcast whatever its size.
    """
    vals = values.select(F.col(value_col).alias("__v"))
    flags = vals.agg(F.count_if(F.col("__v").isNull()).alias("__nulls"), F.count(F.lit(1)).alias("__n"))
    kept = left.join(vals.where(F.col("__v").isNotNull()).distinct(),
                     F.col(column) == F.col("__v"), "left_anti")
    flagged = kept.crossJoin(F.broadcast(flags))
    keep = (F.col("__n") == 0) | ((F.col("__nulls") == 0) & F.col(column).isNotNull())
    return flagged.where(keep).drop("__nulls", "__n")


def enrich_events(events: DataFrame, customers: DataFrame, event_type: str = "CustomerRatingEventType",
                  key: str = "customer_id") -> DataFrame:
    """Keep one event type and add the customer's names, email and ``joined`` (their created time).

    Events of unknown or missing customers are dropped; the key appears once.
    """
    people = customers.select(key, "first_name", "last_name", "email", F.col("created").alias("joined"))
    return events.where(F.col("event_type") == F.lit(event_type)).join(people, key, "inner")


def basket_lines(baskets: DataFrame, menu: DataFrame) -> DataFrame:
    """One priced row per list element whose item exists on the menu; repeats stay repeated."""
    lines = baskets.select("order_id", F.explode("items").alias("item_id"))
    return lines.join(menu.select("item_id", "name", "category", "price"), "item_id", "inner").select(
        "order_id", "item_id", "name", "category", "price")


def basket_quantities(baskets: DataFrame) -> DataFrame:
    """Per basket row and distinct item: how often the item occurs in the list.

    Counted inside each row's own list, so a repeated basket row keeps its own
    copy of the rows and no shuffle is needed.
    """
    counted = F.transform(
        F.array_distinct("items"),
        lambda item: F.struct(item.alias("item_id"),
                              F.size(F.filter("items", lambda x: x == item)).alias("quantity")))
    return baskets.select("order_id", F.explode(counted).alias("__q")).select(
        "order_id", F.col("__q.item_id").alias("item_id"), F.col("__q.quantity").alias("quantity"))
