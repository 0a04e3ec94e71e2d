"""Order reports: summaries with percentiles, rollups and cubes, pivots, descriptions and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.functions.numeric import cents

QUARTILES = (0.25, 0.5, 0.75, 0.99)


def item_summary(orders: DataFrame, keys: Sequence[str], measure: str = "num_items",
                 accuracy: int = 10_000, fractions: Sequence[float] = QUARTILES) -> DataFrame:
    """Count, sum, population stddev, min, rounded-up mean, max, percentiles and IQR of a measure."""
    pct = F.percentile_approx(measure, list(fractions), accuracy)
    out = orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(measure).alias("total_items"),
        F.stddev_pop(measure).alias("stddev_items"),
        F.min(measure).alias("min_items"),
        F.ceil(F.avg(measure)).alias("ceil_avg_items"),
        F.max(measure).alias("max_items"),
        pct.alias("__pct"),
    )
    names = [f"p{int(round(q * 100))}" for q in fractions]
    for i, name in enumerate(names):
        out = out.withColumn(name, F.get(F.col("__pct"), i))
    out = out.withColumn("iqr", F.floor(F.col("p75") - F.col("p25")))
    return out.drop("__pct")


def daily_amounts(orders: DataFrame, keys: Sequence[str], amount: str = "price",
                  items: str = "num_items", accuracy: int = 10_000) -> DataFrame:
    """Exact total, min, mean, approximate median and p95, max of an amount, plus items sold."""
    pct = F.percentile_approx(amount, [0.5, 0.95], accuracy)
    return (orders.groupBy(*keys).agg(
        F.sum(cents(amount)).cast("double").alias("total_amount"),
        F.min(amount).alias("min_amount"),
        F.avg(amount).alias("avg_amount"),
        pct.alias("__pct"),
        F.max(amount).alias("max_amount"),
        F.sum(items).alias("items_sold"),
    ).select(*keys, "total_amount", "min_amount", "avg_amount",
             F.get("__pct", 0).alias("median_amount"), F.get("__pct", 1).alias("p95_amount"),
             "max_amount", "items_sold"))


def item_measures(measure: str = "num_items") -> list[Column]:
    return [
        F.sum(measure).alias("total_items"),
        F.min(measure).alias("min_items"),
        F.ceil(F.avg(measure)).alias("ceil_avg_items"),
        F.max(measure).alias("max_items"),
    ]


def grouped_levels(df: DataFrame, dims: Sequence[str], how: str = "rollup",
                   measure: str = "num_items") -> DataFrame:
    """Rollup or cube over ``dims`` with ``grouping_level`` telling subtotals from null keys.

    The level has one bit per dimension, the first dimension the highest bit,
    set when that dimension is rolled up.
    """
    grouped = df.rollup(*dims) if how == "rollup" else df.cube(*dims)
    return grouped.agg(F.grouping_id().cast("int").alias("grouping_level"), *item_measures(measure)).select(
        *dims, "grouping_level", "total_items", "min_items", "ceil_avg_items", "max_items")


def category_pivot(lines: DataFrame, key: str = "order_id", category: str = "category",
                   price: str = "price", categories: Sequence[str] = ("beverage", "food")) -> DataFrame:
    """Per key and category: total price (exact, half-up to one place) and the line count.

    A pivot over known category values written as conditional aggregates, so
    the lines are shuffled once, by key (``pivot`` would aggregate by key and
    category first and shuffle twice).
    """
    exact = F.col(price).cast("decimal(18,2)")
    aggs = []
    for c in categories:
        hit = F.col(category) == F.lit(c)
        aggs.append(F.round(F.sum(F.when(hit, exact)), 1).cast("decimal(18,1)").alias(f"{c}_category_total"))
        aggs.append(F.count_if(hit).cast("bigint").alias(f"{c}_items"))
    return lines.groupBy(key).agg(*aggs)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, as numbers, in one pass."""
    stats = ("count", "mean", "stddev", "min", "max")
    fns = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    agg = df.agg(*(fns[s](c).cast("double").alias(f"{s}__{c}") for s in stats for c in columns))
    rows = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{c}`" for c in columns) for s in stats)
    names = ", ".join(["summary", *columns])
    return agg.selectExpr(f"stack({len(stats)}, {rows}) AS ({names})")


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.03) -> DataFrame:
    """Per column: nulls, approximate distinct count, numeric range (times as epoch seconds), text lengths.

    All statistics come from one aggregation over the table; the result is then
    turned into one row per column. Distinct counts are HyperLogLog++ sketches
    with a 3% relative standard error: finer sketches multiply the aggregation
    buffer (thousands of registers per column) for little gain.
    """
    columns = list(columns or df.columns)
    aggs: list[Column] = []
    rows = []
    for i, name in enumerate(columns):
        dt = df.schema[name].dataType
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"d{i}"))
        if isinstance(dt, _NUMERIC) or isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            num = (F.unix_micros(c.cast("timestamp")) / F.lit(1e6) if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType))
                   else c.cast("double"))
            aggs += [F.min(num).alias(f"lo{i}"), F.max(num).alias(f"hi{i}")]
            lo, hi = f"lo{i}", f"hi{i}"
        else:
            lo = hi = "CAST(NULL AS DOUBLE)"
        if isinstance(dt, T.StringType):
            aggs += [F.avg(F.char_length(c)).alias(f"al{i}"), F.max(F.char_length(c)).cast("bigint").alias(f"ml{i}")]
            al, ml = f"al{i}", f"ml{i}"
        else:
            al, ml = "CAST(NULL AS DOUBLE)", "CAST(NULL AS BIGINT)"
        rows.append(f"'{name}', n{i}, d{i}, {lo}, {hi}, {al}, {ml}")
    stacked = ", ".join(rows)
    return df.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {stacked}) AS (column_name, null_count, distinct_count, min_num, max_num, avg_len, max_len)")
