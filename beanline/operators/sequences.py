"""Running sequences within store, date and hour (or day) partitions in event-time order.

Running totals keep the default range frame, so rows with equal event time
share one total. Numbering, lag and the running mean break ties with the
entry id so every row has one place.

A store may take a large share of all orders, so one (store, date, hour)
partition can be far larger than the rest. Each sequence is therefore computed
in time sub-buckets of its partition (minutes of an hour, hours of
a day): every sub-bucket is numbered or summed on its own, and a table with one
row per sub-bucket carries the counts, sums and last values of the earlier
sub-buckets of the same partition. No task has to hold a whole partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beanline.functions.numeric import cents
from beanline.functions.time import event_time

HOUR_KEYS = ("store_id", "date", "hour")
DAY_KEYS = ("store_id", "date")
MINUTE_MS = 60_000
BUCKET = "__bucket"


def with_hour_keys(orders: DataFrame, millis: str = "ts_ms") -> DataFrame:
    ts = event_time(millis)
    return orders.withColumn("date", F.to_date(ts)).withColumn("hour", F.hour(ts))


def with_day_keys(orders: DataFrame, millis: str = "ts_ms") -> DataFrame:
    return orders.withColumn("date", F.to_date(event_time(millis)))


def _bucketed(df: DataFrame, millis: str, bucket_ms: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.col(millis) / F.lit(bucket_ms)))


def _earlier(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def _prefix(source: DataFrame, keys: Sequence[str], aggs: dict[str, Column],
            carried: dict[str, Column]) -> DataFrame:
    """One row per (partition, sub-bucket): aggregates of ``source`` carried over earlier sub-buckets.

    ``aggs`` are per-sub-bucket aggregates; ``carried`` are window expressions
    over that summary, ordered by sub-bucket, giving the values a row of the
    sub-bucket starts from. The summary is computed from the input rows, not
    from the windowed rows, so the row-level window runs once.
    """
    part = [*keys, BUCKET]
    summary = source.groupBy(*part).agg(*(c.alias(n) for n, c in aggs.items()))
    return summary.select(*part, *(c.alias(n) for n, c in carried.items()))


def txn_number(orders: DataFrame, keys: Sequence[str] = HOUR_KEYS, millis: str = "ts_ms", tie: str = "entry_id",
               bucket_ms: int = MINUTE_MS, out: str = "txn_number") -> DataFrame:
    """1-based place of each row by (event time, tie) within its partition."""
    b = _bucketed(orders, millis, bucket_ms)
    local = b.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys, BUCKET).orderBy(millis, tie)))
    prefix = _prefix(b, keys, {"__n": F.count(F.lit(1))},
                     {"__before": F.coalesce(F.sum("__n").over(_earlier(keys)), F.lit(0))})
    return (local.join(prefix, [*keys, BUCKET], "left")
            .withColumn(out, (F.col("__before") + F.col("__rn")).cast("int")).drop("__rn", "__before", BUCKET))


def running_sum(orders: DataFrame, value: Column, keys: Sequence[str] = HOUR_KEYS, millis: str = "ts_ms",
                bucket_ms: int = MINUTE_MS, out: str = "running_sum") -> DataFrame:
    """Sum of ``value`` over rows of the partition at or before each row's event time (ties share).

    Nulls are skipped; the result is null while no non-null value is included.
    """
    b = _bucketed(orders.withColumn("__v", value), millis, bucket_ms)
    local = b.withColumn("__local", F.sum("__v").over(Window.partitionBy(*keys, BUCKET).orderBy(millis)))
    prefix = _prefix(b, keys, {"__s": F.sum("__v")}, {"__before": F.sum("__s").over(_earlier(keys))})
    total = F.when(F.col("__before").isNull() & F.col("__local").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0)))
    return (local.join(prefix, [*keys, BUCKET], "left").withColumn(out, total)
            .drop("__v", "__local", "__before", BUCKET))


def _differences(orders: DataFrame, keys: Sequence[str], millis: str, tie: str, value: str,
                 bucket_ms: int) -> DataFrame:
    """Rows with ``__diff`` and, per sub-bucket, what they need from earlier sub-buckets."""
    b = _bucketed(orders, millis, bucket_ms)
    w = Window.partitionBy(*keys, BUCKET).orderBy(millis, tie)
    local = b.withColumn("__rn", F.row_number().over(w)).withColumn("__lag", F.lag(value, 1).over(w))
    order = F.struct(F.col(millis), F.col(tie))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    prefix = _prefix(b, keys, {"__first": F.min_by(F.col(value), order), "__last": F.max_by(F.col(value), order)},
                     {"__prev": F.lag("__last", 1).over(by_bucket), "__first": F.col("__first")})
    joined = local.join(prefix.drop("__first"), [*keys, BUCKET], "left")
    previous = F.when(F.col("__rn") == 1, F.col("__prev")).otherwise(F.col("__lag"))
    return joined.withColumn("__diff", F.abs(F.col(value) - previous))


def item_differences(orders: DataFrame, keys: Sequence[str] = HOUR_KEYS, millis: str = "ts_ms",
                     tie: str = "entry_id", value: str = "num_items", bucket_ms: int = MINUTE_MS,
                     out: str = "difference") -> DataFrame:
    """|value - value of the previous row| by (event time, tie); null for a partition's first row."""
    diffs = _differences(orders, keys, millis, tie, value, bucket_ms)
    return diffs.withColumnRenamed("__diff", out).drop("__rn", "__lag", "__prev", BUCKET)


def running_mean_difference(orders: DataFrame, keys: Sequence[str] = HOUR_KEYS, millis: str = "ts_ms",
                            tie: str = "entry_id", value: str = "num_items", bucket_ms: int = MINUTE_MS,
                            out: str = "avg_difference") -> DataFrame:
    """Running mean of the non-null differences up to each row, half-even to two places.

    Each sub-bucket's sum and count of differences is its rows' differences
    inside the sub-bucket plus the difference of its first row to the last row
    of the previous sub-bucket, so the summary again comes from the input rows.
    """
    b = _bucketed(orders, millis, bucket_ms)
    w = Window.partitionBy(*keys, BUCKET).orderBy(millis, tie)
    inner = F.abs(F.col(value) - F.lag(value, 1).over(w))
    local = (b.withColumn("__rn", F.row_number().over(w)).withColumn("__inner", inner)
             .withColumn("__ls", F.sum("__inner").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("__lc", F.count("__inner").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    order = F.struct(F.col(millis), F.col(tie))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    pairs = b.withColumn("__pair", inner)
    summary = pairs.groupBy(*keys, BUCKET).agg(
        F.min_by(F.col(value), order).alias("__first"), F.max_by(F.col(value), order).alias("__last"),
        F.sum("__pair").alias("__ps"), F.count("__pair").alias("__pc"))
    edge = F.abs(F.col("__first") - F.lag("__last", 1).over(by_bucket))
    with_edge = summary.withColumn("__edge", edge)
    bucket_sum = F.coalesce(F.col("__ps"), F.lit(0)) + F.coalesce(F.col("__edge"), F.lit(0))
    bucket_cnt = F.col("__pc") + F.when(F.col("__edge").isNotNull(), 1).otherwise(0)
    earlier = _earlier(keys)
    prefix = with_edge.select(
        *keys, BUCKET, "__edge",
        F.coalesce(F.sum(bucket_sum).over(earlier), F.lit(0)).alias("__bs"),
        F.coalesce(F.sum(bucket_cnt).over(earlier), F.lit(0)).alias("__bc"))
    joined = local.join(prefix, [*keys, BUCKET], "left")
    edge_in = F.coalesce(F.col("__edge"), F.lit(0))
    edge_n = F.when(F.col("__edge").isNotNull(), 1).otherwise(0)
    s = F.col("__bs") + edge_in + F.coalesce(F.col("__ls"), F.lit(0))
    c = F.col("__bc") + edge_n + F.col("__lc")
    return joined.withColumn(out, F.bround(F.when(c > 0, s.cast("double") / c), 2)).drop(
        "__rn", "__inner", "__ls", "__lc", "__edge", "__bs", "__bc", BUCKET)


def hourly_sequence(orders: DataFrame, millis: str = "ts_ms", tie: str = "entry_id") -> DataFrame:
    """All four hourly sequences at once: txn_number, running_items, difference and avg_difference."""
    base = with_hour_keys(orders, millis)
    out = txn_number(base, HOUR_KEYS, millis, tie)
    out = running_sum(out, F.col("num_items"), HOUR_KEYS, millis, out="running_items")
    out = item_differences(out, HOUR_KEYS, millis, tie)
    return running_mean_difference(out, HOUR_KEYS, millis, tie)


def cumulative_revenue(orders: DataFrame, millis: str = "ts_ms", bucket_ms: int = 60 * MINUTE_MS) -> DataFrame:
    """Running revenue per store and UTC day in event-time order; equal times share one total."""
    base = with_day_keys(orders, millis)
    out = running_sum(base, cents("price"), DAY_KEYS, millis, bucket_ms, out="__rev")
    return out.withColumn("cumulative_revenue", F.bround("__rev", 2).cast("double")).drop("__rev")
