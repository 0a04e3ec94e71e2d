"""Message-bus wiring: subscribe from given offsets and publish frames (needs Spark's Kafka module)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def subscribe_options(servers: str, topic: str, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      extra: Mapping[str, str] | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets,
            "failOnDataLoss": "true", **(extra or {})}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_frames(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A stream of ``(key, value, topic, partition, offset, timestamp)`` frames."""
    return spark.readStream.format("kafka").options(**options).load()


def publish_options(servers: str, topic: str | None = None) -> dict[str, str]:
    """Without a topic option, each frame's ``topic`` column chooses its topic."""
    opts = {"kafka.bootstrap.servers": servers}
    if topic:
        opts["topic"] = topic
    return opts


def publish(frames: DataFrame, options: Mapping[str, str]) -> None:
    frames.select("key", "value", *(["topic"] if "topic" not in options else [])).write.format("kafka") \
        .options(**options).save()
