"""Erased customers, ratings joined to orders on two streams, and the nearest store with room."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from beanline.functions.records import order_message_class
from beanline.operators.nearest import neighbours, reaches
from beanline.plans import erasure
from beanline.sources import catalog
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _message(**fields):
    return order_message_class()(**fields).SerializeToString()


@pytest.fixture
def saved(spark, sf_dir):
    """Saved copies with a few frames made up for the test beside real rows: damaged, anonymous, with an unknown field."""
    catalog.create_database(spark, "ops")
    gone = spark.read.parquet(f"{sf_dir}/customers.parquet").where("NOT active").first().customer_id
    real = spark.read.parquet(f"{sf_dir}/order_frames.parquet")
    unknown = b"\x52\x01x"  # field 10
    values = {
        900_001: _message(order_id="a", customer_id=gone) + unknown, 900_002: b"\xff\xff" + gone.encode() + b"\xff", 900_003: b"\xff\xff\xff",
        900_004: _message(order_id=gone, customer_id="someone"), 900_005: _message(order_id="b"), 900_006: None, 900_007: b"",
    }
    made = spark.createDataFrame([(k, bytearray(v) if v is not None else None) for k, v in values.items()], "kafka_offset bigint, value binary")
    made = made.select(F.encode(F.lit("k"), "UTF-8").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), "kafka_offset",
                       F.timestamp_seconds(F.lit(0)).alias("frame_ts"))
    tables = {}
    for name in erasure.TABLES:
        rows = real.unionByName(made) if name == "order_frames" else spark.read.parquet(f"{sf_dir}/{name}.parquet")
        tables[name] = f"ops.{name}_erasing"
        catalog.save_table(rows, tables[name], mode="overwrite")
    yield tables, values, unknown
    for table in tables.values():
        catalog.drop_table(spark, table)


def _expected(rows, gone, cls):
    """What each table must hold afterwards, row by row."""
    def frame(value):
        if value is None:
            return None
        try:
            message = cls.FromString(bytes(value))
        except Exception:
            return None if any(i.encode() in value for i in gone) else bytes(value)
        if message.customer_id not in gone:
            return bytes(value)
        message.ClearField("customer_id")
        return message.SerializeToString()

    return {r.kafka_partition * 10**9 + r.kafka_offset: frame(r.value) for r in rows}


def test_erased_customers_leave_every_table(spark, duck, saved, monkeypatch):
    tables, values, unknown = saved
    gone = {r.customer_id for r in spark.table(tables["customers"]).where("NOT active").collect()}
    want = _expected(spark.table(tables["order_frames"]).collect(), gone, order_message_class())
    before = {name: spark.table(t).count() for name, t in tables.items()}

    put, calls = erasure._put_in_place, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 3:
            raise ConnectionError("lost half-way")
        put(*args)

    monkeypatch.setattr(erasure, "_put_in_place", fail_once)
    with pytest.raises(ConnectionError):
        erasure.erase_customers(spark, tables)
    report = {r.table_name: r for r in erasure.erase_customers(spark, tables).collect()}
    assert {n: r.rows_before for n, r in report.items()} == before
    frames = {r.kafka_partition * 10**9 + r.kafka_offset: None if r.value is None else bytes(r.value) for r in spark.table(tables["order_frames"]).collect()}
    assert frames == want
    assert frames[900_001] == _message(order_id="a") + unknown and frames[900_002] is None
    assert all(frames[k] == values[k] for k in (900_003, 900_004, 900_005, 900_006, 900_007))
    listed = ", ".join(f"'{i}'" for i in gone)
    for name, key in erasure.REFERENCES.items():
        columns = ", ".join(spark.table(tables[name]).columns)
        kept = duck_rows(duck, f"SELECT {columns} FROM (SELECT * REPLACE (CASE WHEN {key} IN ({listed}) THEN NULL ELSE {key} END AS {key}) FROM {name})")
        assert_same_rows(spark_rows(spark.table(tables[name])), kept)
    for name, key in erasure.ROW_KEYS.items():
        assert spark.table(tables[name]).count() == duck.execute(f"SELECT count(*) FROM {name} WHERE {key} NOT IN ({listed})").fetchone()[0]
    ids = spark.createDataFrame([(i,) for i in gone], "id string")
    assert all(r.deleted_rows == r.changed_rows == 0 for r in erasure.erase_customers(spark, tables, ids).collect())


def test_neighbours_across_poles_and_the_date_line(spark):
    """Places made up for the test."""
    places = [(f"p{i}", lat, lon) for i, (lat, lon) in enumerate(
        [(0, 179.9), (0, -179.9), (89.9, 0), (89.9, 180), (-90, 0), (10, 10), (10, 10), (10.2, 10), (45, -100), (-45, 80)])]
    table = spark.createDataFrame([(k, float(a), float(b)) for k, a, b in places], "store_id string, latitude double, longitude double")

    def km(a, b):
        (_, p, q), (_, r, s) = a, b
        p, q, r, s = map(math.radians, (p, q, r, s))
        return 6371 * 2 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    got, beyond = [], 0.0
    for reach in reaches(5000):
        got += [(r.store_id, r.other_store_id, r.distance_km) for r in neighbours(table, "store_id", reach, beyond).collect()]
        beyond = reach
    want = {(a[0], b[0]): km(a, b) for a in places for b in places if a != b and a[0] != b[0]}
    assert len(got) == len(want) and {(a, b) for a, b, _ in got} == set(want)
    assert all(d == pytest.approx(want[a, b], abs=1e-6) for a, b, d in got)
