"""Mobile order records: landing them in the lake, publishing store orders, and the combined history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.records import DEFAULT_TOPIC
from beanline.session import use_utc, work_dir
from beanline.sources.tables import read_table, stream_path
from beanline.streaming import compaction, frames


def frame_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The raw frame dataset read as a file stream with its declared schema."""
    use_utc(spark)
    return (spark.readStream.schema(frames.FRAME_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(stream_path(folder, "order_frames")))


def land_order_frames(spark: SparkSession, folder: str, trigger: str = "available_now") -> str:
    """Run the landing job once over the frames; returns the lake folder."""
    base = work_dir(spark, "order_frames_to_dated_lake")
    lake = f"{base}/lake"
    frames.land_frames(frame_stream(spark, folder), lake, f"{base}/quarantine", f"{base}/checkpoints", trigger)
    return lake


def order_frames_to_dated_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the binary frames, decode them and append the good ones to the date-partitioned lake."""
    return frames.read_lake(spark, land_order_frames(spark, folder))


def order_lake_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed lake back, with ``date`` recovered from the folder layout."""
    return frames.read_lake(spark, land_order_frames(spark, folder))


def order_lake_compaction(spark: SparkSession, folder: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Merge the small files of the landed lake; per date its rows and its files before and after."""
    return compaction.compact_lake(spark, land_order_frames(spark, folder), target_bytes)


def all_channel_orders(spark: SparkSession, folder: str) -> DataFrame:
    """In-store and decoded mobile orders in one history; nothing deduplicated."""
    store = read_table(spark, folder, "coffee_orders").select(
        F.lit("store").alias("channel"), "ts_ms", "order_id", "store_id", "customer_id", "num_items", "price")
    mobile = frames.good_rows(frames.decoded(read_table(spark, folder, "order_frames"))).select(
        F.lit("mobile").alias("channel"), F.col("timestamp").alias("ts_ms"), "order_id", "store_id",
        "customer_id", "num_items", "price")
    return store.union(mobile)


def order_frames_publish(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC,
                         options: dict[str, str] | None = None) -> DataFrame:
    """Encode every order row as a keyed frame and publish it; without a bus, to a folder, read back."""
    encoded = frames.order_frames(read_table(spark, folder, "coffee_orders"), topic)
    target = None if options else work_dir(spark, "published_frames")
    frames.publish_frames(encoded, options, target)
    if options:
        return encoded
    return spark.read.parquet(target)
