"""Dropping redelivered orders on a stream while remembering each id only within the watermark.

For each row, in arrival order, ``W`` is the greatest event time of every
earlier arrival minus the delay. A row is dropped when it is late
(``ts < W``) or when a kept row with the same order id still lies within the
watermark (its ``ts + delay > W``). Everything else is kept, so an id seen
again long after its event time, or reused for a later order, is kept again.

Like the window jobs, each micro-batch is evaluated per row through
``foreachBatch``. A batch reads two facts from the one before it: the greatest event
time, and the ids whose last kept row is still within the watermark. Expired ids are
dropped from what the next batch gets, and older facts are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.operators.arrival import prior_max
from beanline.operators.dedupe import ARRIVAL_ORDER
from beanline.streaming.folders import BatchFolders
from beanline.streaming.revenue import ORDER_STREAM_SCHEMA, duration_ms
from beanline.streaming.sinks import apply_trigger, drain

OUTPUT_COLUMNS = ("entry_id", "ts_ms", "order_id", "store_id", "num_items", "price")
_GREATEST_SCHEMA = T.StructType([T.StructField("ts_ms", T.LongType())])
_LIVE_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("last_ts", T.LongType())])


def keep_within_watermark(rows: DataFrame, remembered: DataFrame, delay_ms: int) -> DataFrame:
    """Apply the rule to rows that carry ``__w`` (their watermark), given ids kept earlier.

    ``remembered`` holds (order_id, last_ts): the event time of the latest kept
    row of each id from earlier input. Rows of one id are folded in arrival
    order with built-in array functions.
    """
    late = F.coalesce(F.col("ts_ms") < F.col("__w"), F.lit(False))
    per_id = (rows.withColumn("__late", late)
              .groupBy("order_id")
              .agg(F.array_sort(F.collect_list(F.struct("arrived_at", "entry_id", "ts_ms", "__w", "__late")))
                   .alias("__rows"))
              .join(remembered, "order_id", "left"))
    init = F.struct(F.col("last_ts").cast("bigint").alias("last"), F.array().cast("array<bigint>").alias("kept"))

    def step(acc, x):
        blocked = F.coalesce(acc["last"] + F.lit(delay_ms) > x["__w"], F.lit(False))
        keep = ~x["__late"] & ~blocked
        return F.struct(F.when(keep, x["ts_ms"]).otherwise(acc["last"]).alias("last"),
                        F.when(keep, F.array_append(acc["kept"], x["entry_id"])).otherwise(acc["kept"]).alias("kept"))

    kept_ids = per_id.select(F.explode(F.aggregate("__rows", init, step)["kept"]).alias("entry_id"))
    return rows.join(kept_ids, "entry_id", "left_semi")


class DedupeWithinWatermarkJob:
    def __init__(self, base: str, delay: str = "5 minutes"):
        self.folders = BatchFolders(base)
        self.delay_ms = duration_ms(delay)

    def prepare(self, spark: SparkSession) -> None:
        for kind, schema in (("greatest", _GREATEST_SCHEMA), ("live", _LIVE_SCHEMA)):
            self.folders.write(spark.createDataFrame([], schema), kind, -1)
        self.folders.write(spark.createDataFrame([], ORDER_STREAM_SCHEMA).select(*OUTPUT_COLUMNS), "kept", -1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*(f.name for f in ORDER_STREAM_SCHEMA.fields)).persist()
        before = self.folders.read(spark, "greatest", _GREATEST_SCHEMA, batch_id - 1).first()
        m_prev, m_batch = before and before.ts_ms, rows.agg(F.max("ts_ms")).first()[0]
        greatest = max((m for m in (m_prev, m_batch) if m is not None), default=None)
        scanned = prior_max(rows, "ts_ms", ARRIVAL_ORDER, "__prior")
        prior = F.greatest(F.col("__prior"), F.lit(m_prev).cast("bigint"))
        live = self.folders.read(spark, "live", _LIVE_SCHEMA, batch_id - 1)
        kept = keep_within_watermark(scanned.withColumn("__w", prior - F.lit(self.delay_ms)), live, self.delay_ms).select(*OUTPUT_COLUMNS).persist()
        self.folders.write(kept, "kept", batch_id)
        last = live.unionByName(kept.select("order_id", F.col("ts_ms").alias("last_ts"))).groupBy("order_id").agg(F.max("last_ts").alias("last_ts"))
        if greatest is not None:
            # Only these can still block a row.
            last = last.where(F.col("last_ts") + self.delay_ms > greatest - self.delay_ms)
        self.folders.write(last, "live", batch_id)
        self.folders.write(spark.createDataFrame([(greatest,)], _GREATEST_SCHEMA), "greatest", batch_id)
        for kind in ("greatest", "live"):
            self.folders.drop_superseded(spark, kind, batch_id)
        kept.unpersist()
        rows.unpersist()

    def run(self, stream: DataFrame, checkpoint: str, trigger: str = "available_now") -> None:
        self.prepare(stream.sparkSession)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        drain(apply_trigger(writer, trigger).start())

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.folders.path("kept")).drop("batch_id")
