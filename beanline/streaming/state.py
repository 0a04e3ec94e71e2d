"""Per-store window totals kept in Spark's state store and emitted once after the window closes.

For streams that already arrive in event-time order (or where a per-batch
watermark is acceptable), this is the plain Structured Streaming form of the
stateful totals: ``applyInPandasWithState`` keyed by store and window, with an
event-time timeout at ``window end + grace``. The state of a window is folded
batch by batch (orders, items, revenue), emitted once when the watermark passes
the timeout, and then removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from beanline.functions.time import event_time
from beanline.streaming.revenue import duration_ms

OUTPUT_SCHEMA = ("store_id string, window_start timestamp, window_end timestamp, total_orders int, "
                 "total_items int, total_revenue float, average_num_items float")
STATE_SCHEMA = "orders long, items long, revenue double, end_ms long"


def _fold(grace_ms: int):
    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        store, start = key
        if state.hasTimedOut:
            orders, items, revenue, end_ms = state.get
            state.remove()
            yield pd.DataFrame({
                "store_id": [store], "window_start": [start], "window_end": [pd.Timestamp(end_ms, unit="ms")],
                "total_orders": [int(orders)], "total_items": [int(items)], "total_revenue": [float(revenue)],
                "average_num_items": [float(items) / float(orders)],
            })
            return
        orders, items, revenue, end_ms = state.get if state.exists else (0, 0, 0.0, None)
        watermark = state.getCurrentWatermarkMs()
        for pdf in batches:
            if end_ms is None:
                end_ms = int(pdf["window_end_ms"].iloc[0])
            if not state.exists and end_ms + grace_ms < watermark:
                return  # the window closed before any of its rows arrived: late rows
            orders += len(pdf)
            items += int(pdf["num_items"].fillna(0).sum())
            revenue += float(pdf["price"].fillna(0).astype("float64").sum())
        state.update((orders, items, revenue, end_ms))
        state.setTimeoutTimestamp(max(end_ms + grace_ms, watermark + 1))
        return
        yield

    return fold


def stateful_window_totals(orders: DataFrame, duration: str = "5 minutes", delay: str = "5 minutes",
                           grace: str = "30 seconds") -> DataFrame:
    """Deduplicated orders folded per store and tumbling window; one row per window, after it closes."""
    width = duration_ms(duration)
    stamped = (orders.withColumn("event_time", event_time("ts_ms"))
               .withWatermark("event_time", delay)
               .dropDuplicates(["order_id"]))
    keyed = stamped.select(
        "store_id", F.window("event_time", duration).start.alias("window_start"),
        (F.floor(F.col("ts_ms") / width) * width + width).cast("bigint").alias("window_end_ms"),
        "num_items", "price", "event_time")
    return keyed.groupBy("store_id", "window_start").applyInPandasWithState(
        _fold(duration_ms(grace)), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
