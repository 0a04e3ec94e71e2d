"""Binary order records (proto3 wire format) and JSON records.

The order message has six fields, by field number:
1 ``timestamp`` uint64 epoch ms, 2 ``order_id`` string, 3 ``store_id`` string,
4 ``customer_id`` string, 5 ``num_items`` uint32, 6 ``price`` float.

Decoding and encoding run inside Spark tasks (``mapInArrow``) on whole Arrow batches.
Only messages that are damaged or oddly laid out go through the message class, which
each worker rebuilds from its descriptor, so nothing but plain data is shipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field number, name and protobuf scalar type of the order message.
ORDER_FIELDS = (
    (1, "timestamp", "uint64"),
    (2, "order_id", "string"),
    (3, "store_id", "string"),
    (4, "customer_id", "string"),
    (5, "num_items", "uint32"),
    (6, "price", "float"),
)

# How each kind of field is laid out in the bytes: variable-length number, text with its length, four bytes.
WIRE_TYPES = {"uint64": 0, "uint32": 0, "string": 2, "float": 5}

ORDER_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("num_items", T.IntegerType()),
    T.StructField("price", T.FloatType()),
])

DEFAULT_TOPIC = "orders.store.v1"

def order_message_class():
    """The order message class, registered once per process in the default descriptor pool.

    Nothing is cached in this module, so the functions that run in tasks carry
    no codec objects with them; each worker builds the class on first use.
    """
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    pool = descriptor_pool.Default()
    try:
        desc = pool.FindMessageTypeByName("beanline.Order")
    except KeyError:
        kinds = {
            "uint64": descriptor_pb2.FieldDescriptorProto.TYPE_UINT64,
            "uint32": descriptor_pb2.FieldDescriptorProto.TYPE_UINT32,
            "string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
            "float": descriptor_pb2.FieldDescriptorProto.TYPE_FLOAT,
        }
        proto = descriptor_pb2.FileDescriptorProto(name="beanline_order.proto", package="beanline", syntax="proto3")
        msg = proto.message_type.add(name="Order")
        for number, name, kind in ORDER_FIELDS:
            msg.field.add(name=name, number=number, type=kinds[kind],
                          label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
        pool.Add(proto)
        desc = pool.FindMessageTypeByName("beanline.Order")
    return message_factory.GetMessageClass(desc)


def _to_signed64(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def _to_signed32(v: int) -> int:
    return v - (1 << 32) if v >= (1 << 31) else v


def decode_value(value: bytes | None, message_class=None):
    """Decode one message. Returns (fields tuple, None) or (None, error text)."""
    if value is None:
        return None, "null value"
    msg = (message_class or order_message_class())()
    try:
        msg.ParseFromString(value)
    except Exception as exc:  # the codec raises DecodeError and friends on bad bytes
        return None, f"{type(exc).__name__}: {exc}"
    return (
        _to_signed64(msg.timestamp), msg.order_id, msg.store_id, msg.customer_id,
        _to_signed32(msg.num_items), msg.price,
    ), None


def _varints(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The variable-length numbers that begin at ``at``, and where each ends (-1 if it never does)."""
    value, end, going = np.zeros(len(at), np.uint64), np.full(len(at), -1), np.ones(len(at), bool)
    for k in range(10):
        byte = data[np.minimum(at + k, len(data) - 1)]
        value[going] |= (byte[going] & 0x7F).astype(np.uint64) << np.uint64(7 * k)
        end[going & (byte < 0x80)] = k
        going &= byte >= 0x80
    return value, np.where(end < 0, -1, at + end + 1)


def decode_values(values: pa.Array) -> list[pa.Array]:
    """The six fields and the error text of a batch of messages.

    Messages as encoders write them (fields in order, each once, ASCII text) are decoded
    all at once, field by field. Only the others go through the message class.
    """
    values = values.cast(pa.large_binary())
    rows, data = len(values), np.frombuffer(values.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + rows + 1]
    data = np.concatenate([data, np.zeros(16, np.uint8)])
    at, ends, plain = ends[:-1].copy(), ends[1:], values.is_valid().to_numpy(zero_copy_only=False).copy()
    found: dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]] = {}
    for number, name, kind in ORDER_FIELDS:
        held = np.flatnonzero(plain & (at < ends) & (data[at] == (number << 3 | WIRE_TYPES[kind])))
        start = at[held] + 1
        if kind == "float":
            found[name] = np.zeros(rows, np.float32)
            found[name][held] = data[np.minimum(start[:, None] + np.arange(4), len(data) - 1)].copy().view(np.float32).ravel()
            at[held] = start + 4
            continue
        value, end = _varints(data, start)
        plain[held[end < 0]] = False
        if kind == "string":
            length = np.minimum(value, len(data)).astype(np.int64)
            found[name] = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            found[name][0][held], found[name][1][held] = end, length
            end = end + length
        else:
            found[name] = np.zeros(rows, np.uint64)
            found[name][held] = value
        at[held] = np.minimum(end, len(data) - 1)
    plain &= at == ends

    columns = []
    for _, name, kind in ORDER_FIELDS:
        if kind == "string":
            start, length = found[name][0], np.where(plain, found[name][1], 0)
            offsets = np.concatenate([[0], np.cumsum(length)])
            text = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)]
            plain[np.searchsorted(offsets, np.flatnonzero(text >= 0x80), side="right") - 1] = False
            text[text >= 0x80] = 0x3F  # replaced below with the rest of the row
            columns.append(pa.Array.from_buffers(pa.large_string(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(text)]).cast(pa.string()))
        elif kind == "float":
            columns.append(pa.array(found[name]))
        else:
            columns.append(pa.array(found[name].view(np.int64) if kind == "uint64" else found[name].astype(np.uint32).view(np.int32)))
    columns.append(pa.nulls(rows, pa.string()))
    others = np.flatnonzero(~plain)
    if len(others):
        message_class = order_message_class()
        decoded = [decode_value(values[int(i)].as_py(), message_class) for i in others]
        cells = zip(*[(*(fields or (None,) * 6), error) for fields, error in decoded])
        columns = [pc.replace_with_mask(c, pa.array(~plain), pa.array(x, c.type)) for c, x in zip(columns, cells)]
    return columns


def decode_frames(frames: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the ``value`` bytes of each frame into the six order columns.

    Adds ``decode_error`` (null when the frame decoded). Absent fields read as 0
    or the empty string; unknown fields are skipped and a repeated field keeps
    its last value. A null value, bytes that are not valid wire format, or a
    string that is not UTF-8 give null fields and an error text.
    """
    src = frames.select(*keep, F.col(value_col).alias("__value"))
    keep_fields = [src.schema[c] for c in keep]
    out_schema = T.StructType(keep_fields + list(ORDER_SCHEMA.fields) + [T.StructField("decode_error", T.StringType())])
    arrow_out = pa.schema([
        *(pa.field(f.name, _arrow_type(f.dataType)) for f in keep_fields),
        pa.field("timestamp", pa.int64()), pa.field("order_id", pa.string()), pa.field("store_id", pa.string()),
        pa.field("customer_id", pa.string()), pa.field("num_items", pa.int32()), pa.field("price", pa.float32()),
        pa.field("decode_error", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [*(batch.column(name) for name in keep), *decode_values(batch.column("__value"))]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    return src.mapInArrow(run, out_schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.BinaryType: pa.binary(), T.FloatType: pa.float32(), T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
    }
    for kind, arrow in mapping.items():
        if isinstance(dt, kind):
            return arrow
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    raise TypeError(f"unsupported pass-through column type {dt}")


def _ragged(cells: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The first ``lengths`` bytes of each row as one binary value."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = cells[np.arange(cells.shape[1]) < lengths[:, None]]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _tagged_varints(tag: int, values: np.ndarray) -> pa.Array:
    """The field's tag and number in as few bytes as it needs; nothing for 0."""
    shifted = values[:, None] >> (np.arange(10, dtype=np.uint64) * np.uint64(7))
    size = (shifted > 0).sum(axis=1)
    cells = (shifted & np.uint64(0x7F)).astype(np.uint8) | (np.arange(10) < size[:, None] - 1).astype(np.uint8) << 7
    return _ragged(np.concatenate([np.full((len(values), 1), tag, np.uint8), cells], axis=1), np.where(size > 0, size + 1, 0))


def encode_values(columns: dict[str, pa.Array]) -> pa.Array:
    """A batch of orders as messages; null, 0 and empty fields are left out of the bytes."""
    parts = []
    for number, name, kind in ORDER_FIELDS:
        tag, column = number << 3 | WIRE_TYPES[kind], columns[name]
        if kind == "string":
            text = column.cast(pa.large_binary()).fill_null(b"")
            parts += [_tagged_varints(tag, pc.binary_length(text).to_numpy().astype(np.uint64)), text]
        elif kind == "float":
            values = column.cast(pa.float32()).fill_null(0).to_numpy(zero_copy_only=False)
            cells = np.concatenate([np.full((len(values), 1), tag, np.uint8), values.copy().view(np.uint8).reshape(-1, 4)], axis=1)
            parts.append(_ragged(cells, np.where(values != 0, 5, 0)))
        else:
            signed, unsigned = (np.int64, np.uint64) if kind == "uint64" else (np.int32, np.uint32)
            values = column.fill_null(0).to_numpy(zero_copy_only=False).astype(signed).view(unsigned)
            parts.append(_tagged_varints(tag, values.astype(np.uint64)))
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary())).cast(pa.binary())


def encode_orders(orders: DataFrame, topic: str = DEFAULT_TOPIC, key_col: str = "order_id",
                  columns: dict[str, str] | None = None) -> DataFrame:
    """Each row to a ``(key, value, topic)`` frame keyed by the order id as UTF-8."""
    names = {"timestamp": "ts_ms", "order_id": "order_id", "store_id": "store_id",
             "customer_id": "customer_id", "num_items": "num_items", "price": "price"}
    names.update(columns or {})
    src = orders.select(
        F.col(key_col).cast("string").alias("__key"),
        *(F.col(names[name]).alias(name) for _, name, _ in ORDER_FIELDS),
    )
    out_schema = T.StructType([
        T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ])
    arrow_out = pa.schema([pa.field("key", pa.binary()), pa.field("value", pa.binary()),
                           pa.field("topic", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = encode_values({name: batch.column(name) for _, name, _ in ORDER_FIELDS})
            yield pa.RecordBatch.from_arrays([batch.column("__key").cast(pa.binary()), values, pa.array([topic] * len(values), pa.string())], schema=arrow_out)

    return src.mapInArrow(run, out_schema)


# JSON records ------------------------------------------------------------------

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def camel_type(dt: T.DataType) -> T.DataType:
    """The same type with every struct field renamed to camelCase."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(camel(f.name), camel_type(f.dataType), f.nullable) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(camel_type(dt.elementType), dt.containsNull)
    return dt


def to_json_records(df: DataFrame, columns: list[str], out: str = "json") -> DataFrame:
    """Add a JSON object of ``columns`` with camelCase keys; nulls are omitted, times ISO-8601 UTC."""
    schema = T.StructType([df.schema[c] for c in columns])
    renamed = F.struct(*(F.col(c).cast(camel_type(schema[c].dataType)).alias(camel(c)) for c in columns))
    return df.withColumn(out, F.to_json(renamed, {"timestampFormat": ISO_MICROS, "ignoreNullFields": "true"}))


def from_json_records(df: DataFrame, schema: T.StructType, json_col: str = "json", prefix: str = "") -> DataFrame:
    """Parse camelCase JSON objects back into the snake_case columns of ``schema``."""
    parsed = F.from_json(F.col(json_col), camel_type(schema), {"timestampFormat": ISO_MICROS, "mode": "FAILFAST"})
    tmp = "__parsed"
    out = df.withColumn(tmp, parsed)
    for f in schema.fields:
        out = out.withColumn(prefix + f.name, F.col(f"{tmp}.{camel(f.name)}").cast(f.dataType))
    return out.drop(tmp)
