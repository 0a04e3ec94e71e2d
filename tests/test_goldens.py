"""Small hand-built inputs with known answers: labels, joins, pivots, sequences, roast parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.functions import labels
from beanline.functions.parsing import delimited_fields, parse_roast_line
from beanline.operators import joins, reports, sequences


def test_threshold_and_user_function_labels_differ_as_intended(spark):
    rows = [(1, None, 3.12), (2, "cus1", 5.15), (3, "cus1", 3.89), (4, "cus1", 6.99), (5, "cus1", None),
            (6, "unknown", 9.0)]
    df = spark.createDataFrame(rows, "order_id INT, customer_id STRING, price DOUBLE")
    case = {r.order_id: r.label for r in labels.label_orders(df).collect()}
    udf = {r.order_id: r.label for r in df.withColumn("label", labels.order_label("customer_id", "price")).collect()}
    expr = {r.order_id: r.label for r in df.withColumn(
        "label", labels.user_rule_label(F.col("customer_id"), F.col("price"))).collect()}
    assert case == {1: "normal", 2: "rush", 3: "normal", 4: "vip", 5: "normal", 6: "normal"}
    assert udf == {1: "normal", 2: "rush", 3: "rush", 4: "vip", 5: "rush", 6: "normal"}
    assert expr == udf


@pytest.fixture
def small_stores(spark):
    stores = spark.createDataFrame([("a", "a", 24), ("b", "b", 36), ("c", "c", 18)],
                                   "store_id STRING, name STRING, capacity INT")
    readings = spark.createDataFrame(
        [("a", 1, 8), ("b", 2, 20), ("c", 3, 16), ("d", 4, 55), ("e", 5, 8)],
        "store_id STRING, reading_id BIGINT, occupants INT").withColumn("read_at", F.current_timestamp())
    return stores, readings


def test_join_types_on_a_small_case(spark, small_stores):
    stores, readings = small_stores
    assert stores.join(readings, "store_id", "inner").count() == 3
    assert stores.join(readings, "store_id", "right").count() == 5
    assert stores.join(readings, "store_id", "left").count() == 3
    more = stores.union(spark.createDataFrame([("f", "f", 42), ("g", "g", 19)], stores.schema))
    assert more.join(readings, "store_id", "full").count() == 7
    semi = stores.where("capacity < 20").join(readings, "store_id", "left_semi")
    assert [r.store_id for r in semi.collect()] == ["c"]
    anti = stores.join(readings.where("occupants < 20"), "store_id", "left_anti")
    assert sorted(r.store_id for r in anti.collect()) == ["b"]
    avail = {r.store_id: r.available for r in joins.store_availability(stores, readings, 2).collect()}
    assert avail == {"a": 16, "b": 16, "c": 2}
    assert "c" not in {r.store_id for r in joins.store_availability(stores, readings, 4).collect()}


def test_not_in_follows_null_rules(spark, small_stores):
    stores, _ = small_stores
    vals = spark.createDataFrame([("a",), ("x",)], "v STRING")
    with_null = spark.createDataFrame([("a",), (None,)], "v STRING")
    empty = spark.createDataFrame([], "v STRING")

    def names(df):
        return sorted(r.store_id for r in df.collect())

    assert names(joins.not_in_null_aware(stores, "store_id", vals, "v")) == ["b", "c"]
    assert names(joins.not_in_null_aware(stores, "store_id", with_null, "v")) == []
    assert names(joins.not_in_null_aware(stores, "store_id", empty, "v")) == ["a", "b", "c"]


def test_basket_pivot_golden(spark):
    menu = spark.createDataFrame(
        [(0, "b0", "beverage", 3.46), (1, "b1", "beverage", 2.59), (2, "b2", "beverage", 3.89),
         (3, "b3", "beverage", 5.26), (4, "b4", "beverage", 2.99), (5, "b5", "beverage", 2.99),
         (6, "f6", "food", 2.99), (7, "f7", "food", 4.99), (8, "f8", "food", 6.99), (9, "f9", "food", 3.49)],
        "item_id INT, name STRING, category STRING, price DOUBLE")
    baskets = spark.createDataFrame([("o1", [3, 7, 5, 0, 1, 1, 1]), ("o2", [3, 7, 7, 5, 0, 1, 1, 1, 2, 2, 8]),
                                     ("o3", [42]), ("o4", [])], "order_id STRING, items ARRAY<INT>")
    lines = joins.basket_lines(baskets, menu)
    assert lines.count() == 18
    piv = {r.order_id: r for r in reports.category_pivot(lines).collect()}
    assert set(piv) == {"o1", "o2"}
    o1, o2 = piv["o1"], piv["o2"]
    assert (float(o1.beverage_category_total), o1.beverage_items, float(o1.food_category_total), o1.food_items) == (
        19.5, 6, 5.0, 1)
    assert (float(o2.beverage_category_total), o2.beverage_items, float(o2.food_category_total), o2.food_items) == (
        27.3, 8, 17.0, 3)
    qty = {(r.order_id, r.item_id): r.quantity for r in joins.basket_quantities(baskets).collect()}
    assert qty[("o2", 1)] == 3 and qty[("o2", 7)] == 2 and ("o4", None) not in qty


def test_hourly_sequence_golden(spark):
    items = [11, 19, 3, 20, 5, 17]
    base = int(dt.datetime(2021, 7, 8, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(i + 1, "st1", base + i * 60_000, n) for i, n in enumerate(items)],
                               "entry_id BIGINT, store_id STRING, ts_ms BIGINT, num_items INT")
    got = sequences.hourly_sequence(df).orderBy("entry_id").collect()
    assert [r.txn_number for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r.running_items for r in got] == [11, 30, 33, 53, 58, 75]
    assert [r.difference for r in got] == [None, 8, 16, 17, 15, 12]
    assert [r.avg_difference for r in got] == [None, 8.0, 12.0, 13.67, 14.0, 13.6]


def test_equal_times_share_a_running_total(spark):
    df = spark.createDataFrame([(1, "s", 1000, 2), (2, "s", 1000, 3), (3, "s", 2000, 4)],
                               "entry_id BIGINT, store_id STRING, ts_ms BIGINT, num_items INT")
    got = {r.entry_id: r for r in sequences.hourly_sequence(df).collect()}
    assert got[1].running_items == got[2].running_items == 5 and got[3].running_items == 9
    assert (got[1].txn_number, got[2].txn_number) == (1, 2)


def test_roast_parsers(spark):
    # Roast lines made up for the test, including the malformed shapes the parsers must handle.
    lines = ["Kenya AA, 10", "Sumatra,10", " Java , 4 ", "Bad, 7.5", "Header,roast", "one", "a,b,c",
             "Trail, 5,,", "", "   ", "Big, 99999999999", "Neg, -3", "Plus,+2", "Dec, .5", "Frac, 5."]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no INT, line STRING")
    strict = {r.line_no: (r.name, r.roast) for r in df.select(
        "line_no", *(c.alias(n) for n, c in parse_roast_line(F.col("line")).items())).collect()}
    assert strict[0] == ("Kenya AA", 10) and strict[1] == ("Sumatra", 10) and strict[2] == (" Java ", 4)
    for bad in (3, 4, 5, 6, 8, 9, 10, 13, 14):
        assert strict[bad] == ("unknown", 0), lines[bad]
    assert strict[7] == ("Trail", 5) and strict[11] == ("Neg", -3) and strict[12] == ("Plus", 2)
    typed = {r.line_no: (r.name, r.roast) for r in df.select(
        "line_no", *(c.alias(n) for n, c in delimited_fields(F.col("line")).items())).collect()}
    assert typed[0] == ("Kenya AA", 10.0) and typed[2] == ("Java", 4.0) and typed[3] == ("Bad", 7.5)
    assert typed[4] == ("Header", None) and typed[5] == ("one", None) and typed[6] == ("a", None)
    assert typed[13] == ("Dec", 0.5) and typed[14] == ("Frac", 5.0)
    five = spark.createDataFrame([(v,) for v in ["a, 10", "b, 10", "c, 10", "d, 4", "e, 5"]], "line STRING")
    avg = five.select(delimited_fields(F.col("line"))["roast"].alias("r")).agg(F.avg("r")).first()[0]
    assert avg == pytest.approx(7.8)


def test_global_position_is_total_and_dense(spark):
    from beanline.operators.ordering import global_position

    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id"))
    out = global_position(df, [F.col("k").asc(), F.col("id").desc()], "pos", partitions=5).collect()
    want = sorted(((r.k, -r.id) for r in out))
    by_pos = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(1, 5001))
    assert [(r.k, -r.id) for r in by_pos] == want


def test_describe_and_schema_conform(spark):
    from beanline.plans.orders import conform_schema, ORDER_TARGET_SCHEMA

    df = spark.createDataFrame([(1, 2.5), (3, None)], "num_items INT, price FLOAT")
    d = {r.summary: (r.num_items, r.price) for r in reports.describe_numeric(df, ["num_items", "price"]).collect()}
    assert d["count"] == (2.0, 1.0) and d["mean"] == (2.0, 2.5) and d["max"] == (3.0, 2.5)
    with pytest.raises(ValueError, match="order_id"):
        conform_schema(df, ORDER_TARGET_SCHEMA)
    assert isinstance(ORDER_TARGET_SCHEMA, T.StructType)


def test_frozen_schema_csv_reader(spark, tmp_path):
    from beanline.sources import files

    # Five roast lines made up for the test, with a space after each comma.
    (tmp_path / "roasts.txt").write_text("a, 10\nb, 10\nc, 10\nd, 4\ne, 5\n")
    ddl = files.schema_ddl(files.ROAST_SCHEMA)
    assert "COMMENT" in ddl
    schema = files.frozen_schema(ddl)
    assert schema["roast"].metadata.get("comment") == files.ROAST_SCHEMA["roast"].metadata["comment"]
    df = files.read_csv_typed(spark, str(tmp_path), schema)
    assert df.agg(F.avg("roast")).first()[0] == pytest.approx(7.8)
    typed = files.read_roast_typed(spark, str(tmp_path))
    assert typed.schema["roast"].metadata.get("comment") and typed.agg(F.avg("roast")).first()[0] == pytest.approx(7.8)
