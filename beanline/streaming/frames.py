"""Landing binary order records: decode, split good from bad, and append to a date-partitioned lake."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.functions.records import decode_frames, encode_orders, DEFAULT_TOPIC
from beanline.streaming.compaction import live_rows
from beanline.streaming.sinks import drain, start_file_sink, trigger_kind

FRAME_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("frame_ts", T.TimestampType()),
])
LAKE_COLUMNS = ("timestamp", "order_id", "store_id", "customer_id", "num_items", "price")


def decoded(frames: DataFrame) -> DataFrame:
    """Frames with their decoded order columns, the UTC date and ``decode_error``; works on streams."""
    out = decode_frames(frames, "value", keep=("kafka_partition", "kafka_offset", "key"))
    # A time outside the years 1 to 9999 has no date; the row stays.
    dated = F.col("timestamp").between(-62_135_596_800_000, 253_402_300_799_999)
    return out.withColumn("date", F.to_date(F.timestamp_millis(F.when(dated, F.col("timestamp")))))


def good_rows(dec: DataFrame) -> DataFrame:
    return dec.where(F.col("decode_error").isNull()).select(*LAKE_COLUMNS, "date")


def bad_rows(dec: DataFrame) -> DataFrame:
    return dec.where(F.col("decode_error").isNotNull()).select(
        "kafka_partition", "kafka_offset", "key", F.col("decode_error").alias("error"))


def land_frames(frames_stream: DataFrame, lake: str, quarantine: str, checkpoint: str,
                trigger: str = "available_now") -> None:
    """Append decodable frames to ``lake`` partitioned by date and bad ones to ``quarantine``.

    Two queries with their own checkpoints; each file sink commits a batch once,
    so a restart processes only frames not yet written.
    """
    dec = decoded(frames_stream)
    kind = trigger_kind(trigger)
    good = start_file_sink(good_rows(dec), lake, f"{checkpoint}/{kind}/lake", trigger, partition_by=["date"])
    bad = start_file_sink(bad_rows(dec), quarantine, f"{checkpoint}/{kind}/quarantine", trigger)
    drain(good)
    drain(bad)


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Read the lake back, merged files included; ``date`` comes from the folder names and filters on it prune folders."""
    parts = [part.select(*LAKE_COLUMNS, F.col("date").cast("date")) for part in live_rows(spark, lake)]
    return reduce(DataFrame.unionAll, parts)


def publish_frames(frames: DataFrame, options: dict[str, str] | None = None, folder: str | None = None) -> None:
    """Publish ``(key, value, topic)`` frames to a message bus, or to a folder when no bus is configured."""
    if options and "kafka.bootstrap.servers" in options:
        frames.write.format("kafka").options(**options).save()
        return
    if not folder:
        raise ValueError("no message bus options and no folder to publish to")
    frames.write.mode("append").parquet(folder)


def order_frames(orders: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every order row as a keyed binary frame."""
    return encode_orders(orders, topic)
