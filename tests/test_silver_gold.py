"""Silver orders and the tables built on them, compared with SQL over frames decoded one by one."""

from __future__ import annotations

import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beanline.functions.records import decode_value, encode_orders
from beanline.operators.dedupe import tasks_for
from beanline.plans import gold, recommendations, silver
from beanline.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck_for

CASES = [
    (silver.orders_bronze_to_silver, silver.SILVER_ORDERS_SQL),
    (gold.store_daily_gold, gold.STORE_DAYS_SQL),
    (gold.customer_gold, gold.CUSTOMER_TOTALS_SQL),
    (gold.customer_cohort_retention, gold.COHORT_WEEKS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    con = duck_for(folder)
    frames = pq.read_table(os.path.join(folder, "order_frames.parquet"), columns=["value", *silver.FRAME_ORDER]).to_pylist()
    rows = [(*fields, *(frame[c] for c in silver.FRAME_ORDER)) for frame in frames for fields in [decode_value(frame["value"])[0]] if fields]
    columns = ["timestamp", "order_id", "store_id", "customer_id", "num_items", "price", *silver.FRAME_ORDER]
    con.register("decoded_frames", pd.DataFrame(rows, columns=columns).astype({"price": "float32"}))
    return folder, con


@pytest.mark.parametrize("job, sql", [pytest.param(j, s, id=j.__name__) for j, s in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    df = job(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(con, sql), columns=df.columns)


def test_unreliable_orders_are_set_aside(spark, tmp_path):
    """Orders made up for the test: a later arrival never replaces an unreliable first one."""
    day = 1_700_000_000_000
    orders = [("a", day, "s1", "c", 2, 5.0), ("b", day, "s1", "", 0, 5.0), ("b", day, "s1", "c", 2, 5.0), ("c", 0, "s1", "c", 2, 5.0),
              ("d", day, "gone", "c", 2, 5.0), ("e", day, "s1", None, 1, float("nan")), ("f", day, "s1", None, 1, 0.0), ("g", day, "s1", None, 1, None)]
    table = spark.createDataFrame([(i, *o) for i, o in enumerate(orders)], "entry_id long, order_id string, ts_ms long, store_id string, customer_id string, num_items int, price float")
    folder = str(tmp_path)
    table.withColumn("arrived_at", F.timestamp_seconds("entry_id")).write.parquet(f"{folder}/coffee_orders.parquet")
    frames = encode_orders(table.where("order_id IN ('a', 'c')")).withColumns(
        {"kafka_partition": F.lit(0), "kafka_offset": F.monotonically_increasing_id(), "frame_ts": F.lit("2024-01-01").cast("timestamp")})
    broken = frames.limit(1).withColumn("value", F.lit(b"\xff\xff"))
    frames.unionByName(broken).write.parquet(f"{folder}/order_frames.parquet")
    spark.createDataFrame([("s1",)], "store_id string").write.parquet(f"{folder}/stores.parquet")
    for _ in range(2):
        good = silver.orders_bronze_to_silver(spark, folder)
        assert sorted((r.channel, r.order_id, r.customer_id) for r in good.collect()) == [("mobile", "a", "c"), ("store", "a", "c"), ("store", "f", None)]
        faults = {(r.channel, r.order_id): r.fault for r in spark.table("silver.orders_quarantine").collect()}
        assert faults == {("store", "b"): "no items", ("store", "c"): "impossible time", ("mobile", "c"): "impossible time",
                          ("store", "d"): "unknown store", ("store", "e"): "impossible price", ("store", "g"): "impossible price"}


@pytest.mark.parametrize("plan, job, last", [(gold, "menu_monthly_gold", "_publish"), (recommendations, "customer_item_recommendations", "recommend_items")])
def test_orders_and_baskets_are_dealt_by_table_size(spark, sf_dir, monkeypatch, plan, job, last):
    entries = read_table(spark, sf_dir, "coffee_orders")
    assert tasks_for(entries, 500) == -(-entries.count() // 500)
    monkeypatch.setattr(plan, "tasks_for", lambda table: tasks_for(table, 500))
    monkeypatch.setattr(plan, last, lambda df, *_: df)
    shuffles = re.findall(r"Exchange hashpartitioning\(order_id#\d+, (\d+)\)", getattr(plan, job)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString())
    assert shuffles == [str(tasks_for(entries, 500))] * 2
