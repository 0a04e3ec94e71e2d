"""Stream jobs read a dataset stored as one file or as a folder of files, and text files exactly as written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from beanline.plans import frames
from beanline.sources import files
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder_of_files(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("layout"))
    for table in ("coffee_orders", "order_frames", "stores"):
        spark.read.parquet(f"{data_root()}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{out}/{table}.parquet")
    return out


def test_text_files_are_read_exactly(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"   \na,\n,5\nb\rc,6\n")
    assert [r.value for r in files.read_text_lines(spark, str(tmp_path)).collect()] == ["   ", "a,", ",5", "b\rc,6"]
    rows = {(r.name, r.roast) for r in files.read_roast_csv_strings(spark, str(tmp_path)).collect()}
    assert {("a", ""), ("", "5"), ("b\rc", "6")} < rows and len(rows) == 4


def test_a_frame_with_an_absurd_time_keeps_its_row(spark):
    from beanline.functions.records import encode_orders

    orders = spark.createDataFrame([(10 ** 17, "o1", "st1", None, 1, 2.0), (1_710_000_000_000, "o2", "st1", None, 1, 2.0)],
                                   "timestamp long, order_id string, store_id string, customer_id string, num_items int, price float")
    encoded = encode_orders(orders.withColumnRenamed("timestamp", "ts_ms")).withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(0).cast("bigint"))
    rows = {r.order_id: r.date for r in frames.frames.good_rows(frames.frames.decoded(encoded)).collect()}
    assert rows["o1"] is None and str(rows["o2"]) == "2024-03-09"
