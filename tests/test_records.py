"""Binary order records: round trips, an independent decoder, and malformed input."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beanline.functions.records import decode_frames, decode_value, decode_values, encode_orders, encode_values, order_message_class
from beanline.plans import frames as frame_jobs
from beanline.sources.tables import read_table


def _varint(data: bytes, i: int) -> tuple[int, int]:
    shift = value = 0
    while True:
        if i >= len(data):
            raise ValueError("truncated varint")
        b = data[i]
        i += 1
        value |= (b & 0x7F) << shift
        if not b & 0x80:
            return value, i
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")


def independent_decode(data: bytes):
    """A small wire-format reader written for the test, independent of the codec under test."""
    out = {"timestamp": 0, "order_id": "", "store_id": "", "customer_id": "", "num_items": 0, "price": 0.0}
    names = {1: "timestamp", 2: "order_id", 3: "store_id", 4: "customer_id", 5: "num_items", 6: "price"}
    kinds = {1: 0, 2: 2, 3: 2, 4: 2, 5: 0, 6: 5}
    i, depth = 0, []
    while i < len(data):
        tag, i = _varint(data, i)
        field, wire = tag >> 3, tag & 7
        if field == 0 or wire in (6, 7):
            raise ValueError("bad tag")
        if wire == 0:
            value, i = _varint(data, i)
        elif wire == 1:
            if i + 8 > len(data):
                raise ValueError("truncated fixed64")
            value, i = data[i:i + 8], i + 8
        elif wire == 2:
            n, i = _varint(data, i)
            if i + n > len(data):
                raise ValueError("truncated bytes")
            value, i = data[i:i + n], i + n
        elif wire == 5:
            if i + 4 > len(data):
                raise ValueError("truncated fixed32")
            value, i = data[i:i + 4], i + 4
        elif wire == 3:
            depth.append(field)
            continue
        else:
            if not depth or depth.pop() != field:
                raise ValueError("unbalanced group")
            continue
        if depth or field not in names or kinds[field] != wire:
            continue
        name = names[field]
        if wire == 2:
            out[name] = value.decode("utf-8")
        elif wire == 5:
            out[name] = struct.unpack("<f", value)[0]
        elif name == "num_items":
            out[name] = value & 0xFFFFFFFF
        else:
            out[name] = value
    if depth:
        raise ValueError("unbalanced group")
    return out


def encode_value(*row) -> bytes:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.float32())
    names = ("timestamp", "order_id", "store_id", "customer_id", "num_items", "price")
    return encode_values({n: pa.array([x], t) for n, x, t in zip(names, row, kinds)})[0].as_py()


def test_batches_match_the_message_class():
    """Random orders, and their bytes cut, changed and put together, made up for the test."""
    rng = random.Random(4)
    texts = [None, "", "a", "o" * 127, "o" * 128, "é漢", "cus123", "x" * 20_000]
    rows = [(rng.choice([None, 0, 1, 127, 128, 1 << 40, (1 << 63) - 1, -1, -(1 << 63)]), *(rng.choice(texts) for _ in range(3)),
             rng.choice([None, 0, 5, 300, -1, 2 ** 31 - 1]), rng.choice([None, 0.0, 4.5, -2.25, float("inf")])) for _ in range(400)]
    columns = dict(zip(("timestamp", "order_id", "store_id", "customer_id", "num_items", "price"),
                       (pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.float32())))))
    encoded = encode_values(columns).to_pylist()
    for row, value in zip(rows, encoded):
        message = order_message_class()(timestamp=(row[0] or 0) % (1 << 64), order_id=row[1] or "", store_id=row[2] or "", customer_id=row[3] or "",
                                        num_items=(row[4] or 0) % (1 << 32), price=row[5] or 0.0)
        assert value == message.SerializeToString()
    values = [None, b"", *encoded]
    for value in encoded:
        at = rng.randrange(len(value) + 1)
        values += [value[:at], value[at:], value + rng.choice(encoded), value[:at] + bytes([rng.randrange(256)]) + value[at + 1:], rng.randbytes(rng.randrange(20))]
    for part in (pa.array(values, pa.binary()), pa.array(values, pa.binary())[3:700], pa.array([], pa.binary())):
        got = list(zip(*(c.to_pylist() for c in decode_values(part))))
        want = [decode_value(v) for v in part.to_pylist()]
        assert repr(got) == repr([(*(fields or (None,) * 6), error) for fields, error in want])


def test_known_bytes_decode():
    # Field 1 varint 1625766472513, strings ord126 / st1 / ca183, 5 = 6, 6 = 48.0f.
    msg = encode_value(1625766472513, "ord126", "st1", "ca183", 6, 48.0)
    fields, err = decode_value(msg)
    assert err is None
    assert fields == (1625766472513, "ord126", "st1", "ca183", 6, 48.0)
    assert independent_decode(msg)["order_id"] == "ord126"


def test_defaults_are_left_out_of_the_bytes():
    assert encode_value(None, None, None, None, 0, 0.0) == b""
    fields, err = decode_value(b"")
    assert err is None and fields == (0, "", "", "", 0, 0.0)


# Malformed payloads, made up for the test.
BAD = [
    b"\x08",                      # truncated varint
    b"\x12\x05ab",                # length past the end
    b"\x35\x00\x00",              # truncated fixed32
    b"\x00\x01",                  # field number 0
    b"\x0e\x01",                  # wire type 6
    b"\x0f\x01",                  # wire type 7
    b"\x3b\x08\x01",              # group opened, never closed
    b"\x3c",                      # group closed, never opened
    b"\x12\x02\xff\xfe",          # order_id not UTF-8
]


@pytest.mark.parametrize("payload", BAD)
def test_malformed_payloads_are_rejected(payload):
    fields, err = decode_value(payload)
    assert fields is None and err
    with pytest.raises(Exception):
        independent_decode(payload)


def test_unknown_fields_skipped_and_last_value_wins():
    # Unknown field 9 (varint), then order_id twice, then a known field with the wrong wire type.
    msg = b"\x48\x07" + b"\x12\x01a" + b"\x12\x01b" + b"\x28\x03" + b"\x2d\x00\x00\x00\x00"
    fields, err = decode_value(msg)
    assert err is None
    assert fields[1] == "b" and fields[4] == 3
    assert independent_decode(msg)["order_id"] == "b"


def test_frames_decode_like_an_independent_reader(spark, sf_dir):
    rows = read_table(spark, sf_dir, "order_frames").select("kafka_partition", "kafka_offset", "value").collect()
    want = {}
    for r in rows:
        try:
            want[(r.kafka_partition, r.kafka_offset)] = independent_decode(bytes(r.value)) if r.value is not None else None
        except (ValueError, UnicodeDecodeError):
            want[(r.kafka_partition, r.kafka_offset)] = None
    got = decode_frames(read_table(spark, sf_dir, "order_frames"), keep=("kafka_partition", "kafka_offset")).collect()
    assert len(got) == len(want)
    for g in got:
        w = want[(g.kafka_partition, g.kafka_offset)]
        if w is None:
            assert g.decode_error is not None
            continue
        assert g.decode_error is None
        assert (g.timestamp, g.order_id, g.store_id, g.customer_id, g.num_items) == (
            w["timestamp"], w["order_id"], w["store_id"], w["customer_id"], w["num_items"])
        assert g.price == pytest.approx(w["price"], rel=1e-7)


def test_encode_then_decode_gives_back_the_orders(spark, sf_dir):
    orders = read_table(spark, sf_dir, "coffee_orders")
    frames = encode_orders(orders, "orders.store.v1")
    dec = decode_frames(frames, keep=("key",))
    assert dec.where(F.col("decode_error").isNotNull()).count() == 0
    back = dec.select("timestamp", "order_id", "store_id", "customer_id", "num_items", "price")
    src = orders.select(
        F.coalesce("ts_ms", F.lit(0)).alias("timestamp"), F.coalesce("order_id", F.lit("")).alias("order_id"),
        F.coalesce("store_id", F.lit("")).alias("store_id"), F.coalesce("customer_id", F.lit("")).alias("customer_id"),
        F.coalesce("num_items", F.lit(0)).alias("num_items"), F.coalesce("price", F.lit(0.0)).cast("float").alias("price"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert frames.where(F.col("key") != F.encode(F.col("key").cast("string"), "UTF-8")).count() == 0


def test_lake_is_partitioned_by_date_and_prunes(spark, sf_dir):
    lake = frame_jobs.order_lake_scan(spark, sf_dir)
    one_day = lake.where(F.col("date") == F.lit("2024-04-01").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert one_day.where(F.col("date") != F.lit("2024-04-01").cast("date")).count() == 0
    want = frame_jobs.frames.good_rows(frame_jobs.frames.decoded(read_table(spark, sf_dir, "order_frames")))
    assert lake.count() == want.count()
    assert lake.exceptAll(want).count() == 0
