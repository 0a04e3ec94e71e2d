"""Total orders over a whole table: global positions and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beanline.session import stage_table


def range_partitioned(df: DataFrame, order: Sequence, partitions: int | None = None) -> DataFrame:
    """Range-partition on ``order``; with no count, adaptive execution sizes (merges) the ranges."""
    return df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)


def global_position(df: DataFrame, order: Sequence[Column], out: str = "position", partitions: int | None = None,
                    total: str | None = None) -> DataFrame:
    """Add the 1-based place of each row in a total ``order`` over the whole table, and with ``total`` the row count.

    The rows are range-partitioned, sorted and staged once with their partition's
    number and their index in it; each row's place is that index plus the row count of
    all earlier partitions, taken from a table with one row per partition. No step sees
    the whole table in one task. ``order`` must be total (end with a unique column);
    rows that tie get different places in any order.
    """
    pid, idx = "__pid", "__idx"
    ranged = (range_partitioned(df, order, partitions).sortWithinPartitions(*order)
              .withColumn(pid, F.spark_partition_id())
              .withColumn(idx, F.monotonically_increasing_id() - F.shiftleft(F.col(pid).cast("bigint"), 33)))
    staged = stage_table(ranged, "positions")
    counts = staged.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(pid, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
                            *([F.sum("__n").over(all_rows).alias(total)] if total else []))
    return (staged.join(F.broadcast(offsets), pid, "left")
            .withColumn(out, F.col("__off") + F.col(idx) + F.lit(1))
            .drop(pid, idx, "__off"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of at most
    k rows per partition; the rank is numbered on the k survivors only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
