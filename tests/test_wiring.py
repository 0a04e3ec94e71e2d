"""Connector option wiring that cannot run here (no database, no message bus, no Avro module)."""

from __future__ import annotations

import pytest

from beanline.sources import jdbc
from beanline.streaming import kafka


def test_jdbc_read_options():
    assert jdbc.read_options("jdbc:x", table="t")["dbtable"] == "t"
    q = jdbc.read_options("jdbc:x", query="SELECT 1")
    assert q["query"] == "SELECT 1" and "dbtable" not in q
    with pytest.raises(ValueError):
        jdbc.read_options("jdbc:x", table="t", query="q")
    p = jdbc.partitioned_options("jdbc:x", "t", "updated", "2024-01-01", "2024-06-01", 8)
    assert (p["partitionColumn"], p["lowerBound"], p["upperBound"], p["numPartitions"]) == (
        "updated", "2024-01-01", "2024-06-01", "8")
    with pytest.raises(ValueError):
        jdbc.partitioned_options("jdbc:x", "t", "updated", "a", "b", 0)


def test_jdbc_write_options_truncate_only_for_replace():
    assert "truncate" not in jdbc.write_options("jdbc:x", "t")
    assert jdbc.write_options("jdbc:x", "t", truncate=True)["truncate"] == "true"


def test_kafka_options():
    o = kafka.subscribe_options("h:9092", "orders", "latest", 100)
    assert o == {"kafka.bootstrap.servers": "h:9092", "subscribe": "orders", "startingOffsets": "latest",
                 "failOnDataLoss": "true", "maxOffsetsPerTrigger": "100"}
    assert "topic" not in kafka.publish_options("h:9092")
    assert kafka.publish_options("h:9092", "t")["topic"] == "t"


class _Writer:
    def __init__(self):
        self.calls = []

    def trigger(self, **kw):
        self.calls.append(kw)
        return self
