"""Deduplication by key with an explicit, total tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("arrived_at", "entry_id")

# Rows that one task sorts at most when it compares rows of one key, so that its memory doesn't grow with the table.
TASK_ROWS = 500_000


def tasks_for(table: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """How many tasks to deal the rows of a stored table to."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // task_rows))


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    ``row_number() = 1`` lets Spark put a per-partition group limit in front of
    the shuffle, so repeated keys are thinned before they move.
    """
    rank = "__keep_rank"
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def first_arrival(df: DataFrame, key: str = "order_id", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Each order id once, as its first arrival (least ``arrived_at``, then ``entry_id``)."""
    return keep_first(df, [key], order)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key; an arbitrary one without ``order_by``, else the first in that order."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return keep_first(df, keys, order_by)


def latest_version(df: DataFrame, key: str, newest_first: Sequence[str]) -> DataFrame:
    """One row per key: greatest by ``newest_first`` compared in turn, nulls lowest."""
    return keep_first(df, [key], [F.col(c).desc_nulls_last() for c in newest_first])
