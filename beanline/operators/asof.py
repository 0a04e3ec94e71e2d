"""As-of joins: for each row, the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, order: Sequence[str] = (),
               out: str = "latest") -> DataFrame:
    """Add ``out``: the struct of the ``right`` row with equal ``key`` and the latest time not after the left row's, or null.

    Of right rows with equal times the greatest by ``order`` wins. Both tables are dealt
    by key and hour, so a busy key is spread over many tasks; a table with one row per
    key and hour carries the latest row of all earlier hours forward.
    """
    found = F.struct(right_time, *order, *[c for c in right.columns if c not in (key, right_time, *order)])
    none = F.lit(None).cast(right.select(found.alias("r")).schema["r"].dataType)
    hour = F.date_trunc("hour", "__time").alias("__hour")
    events = right.select(F.col(key), F.col(right_time).alias("__time"), found.alias("__right"), F.lit(None).cast(left.select(F.struct("*").alias("l")).schema["l"].dataType).alias("__left"))
    rows = left.select(F.col(key), F.col(left_time).alias("__time"), none.alias("__right"), F.struct("*").alias("__left")).unionByName(events).select("*", hour)
    earlier = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(key, "__hour").agg(F.max("__right").alias("__last"))
    carried = hours.select(key, "__hour", F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    # At equal times the right rows come first, in the order of their structs.
    within = Window.partitionBy(key, "__hour").orderBy("__time", F.col("__left").isNotNull(), "__right").rowsBetween(Window.unboundedPreceding, 0)
    latest = rows.withColumn("__now", F.last("__right", ignorenulls=True).over(within)).where(F.col("__left").isNotNull())
    return latest.join(carried, [key, "__hour"], "left").select("__left.*", F.coalesce("__now", "__before").alias(out))
