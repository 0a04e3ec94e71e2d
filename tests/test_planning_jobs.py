"""Forecasts, restated windows and the merged lake: accuracy, repeated runs, and runs that fail part-way."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beanline.operators.asof import as_of_join
from beanline.plans import forecasts
from beanline.plans.recommendations import TASK_COUNTS, recommend_items
from beanline.sources import catalog
from beanline.streaming import compaction, frames
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_an_even_spread(spark, duck, scale):
    folder = os.path.join(data_root(), scale)
    rows = forecasts.store_demand_forecast(spark, folder).toPandas()
    sold = duck.execute(f"""SELECT store_id, sum(num_items) FILTER (WHERE epoch_ms(ts_ms) < TIMESTAMP '2024-05-25') / 2040 AS even,
        coalesce(sum(num_items) FILTER (WHERE epoch_ms(ts_ms) >= TIMESTAMP '2024-05-25'), 0) AS later
        FROM '{folder}/coffee_orders.parquet' GROUP BY 1 HAVING even IS NOT NULL""").df().set_index("store_id")
    assert len(rows) == 168 * len(sold) and (rows.forecast_items >= 0).all() and rows.actual_items.sum() == sold.later.sum()
    error = ((rows.forecast_items - rows.actual_items) ** 2).mean()
    even = ((rows.store_id.map(sold.even) - rows.actual_items) ** 2).mean()
    assert error < even * (1.05 if scale == "sf0.001" else 1)


def test_forecast_ignores_what_comes_later(spark, tmp_path):
    """Orders made up for the test."""
    split, hour = 1_716_595_200_000, 3_600_000
    for name, later in (("a", 1), ("b", 900)):
        rows = [(f"s{i % 2}", split - i * hour, i % 5) for i in range(1, 300)] + [("s0", split, later), ("new", split + hour, later), ("s1", split - 1, None)]
        spark.createDataFrame(rows, "store_id string, ts_ms long, num_items int").write.parquet(str(tmp_path / name / "coffee_orders.parquet"))
    first, second = ({(r.store_id, r.hour_start): r.forecast_items for r in forecasts.store_demand_forecast(spark, str(tmp_path / n)).collect()} for n in "ab")
    assert first == second and len(first) == 2 * 168


def test_merging_a_lake_that_is_still_written_to(spark, sf_dir, tmp_path, monkeypatch):
    source, lake = str(tmp_path / "frames"), str(tmp_path / "lake")
    raw = spark.read.parquet(f"{sf_dir}/order_frames.parquet").where("kafka_offset < 150").repartition(3)

    def land(part):
        raw.where(F.pmod("kafka_offset", F.lit(3)) == part).write.mode("append").parquet(source)
        stream = spark.readStream.schema(frames.FRAME_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        frames.land_frames(stream, lake, str(tmp_path / "bad"), str(tmp_path / "checkpoint"))
        return spark_rows(frames.read_lake(spark, lake))

    rows = land(0)
    with monkeypatch.context() as broken:
        broken.setattr(compaction, "_record_run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_lake(spark, lake)
    assert_same_rows(spark_rows(frames.read_lake(spark, lake)), rows)
    report = compaction.compact_lake(spark, lake).collect()
    assert sum(r.row_count for r in report) == len(rows) and max(r.files_before for r in report) > 1
    assert {r.files_after for r in report} == {1}
    assert_same_rows(spark_rows(frames.read_lake(spark, lake)), rows)
    assert all(r.files_before == r.files_after == 1 for r in compaction.compact_lake(spark, lake).collect())
    more = land(1)
    assert len(more) > len(rows)
    compaction.compact_lake(spark, lake)
    assert_same_rows(spark_rows(frames.read_lake(spark, lake)), more)
    many = compaction.compact_lake(spark, lake, target_bytes=500).collect()
    assert all(r.files_after <= r.files_before for r in many)
    assert_same_rows(spark_rows(frames.read_lake(spark, lake)), more)


def test_busy_keys_are_split_by_hour(spark):
    """Made up: readings hours apart, ties, and rows before the first reading."""
    readings = spark.createDataFrame([("a", 3600, 1, 5), ("a", 3600, 2, 6), ("a", 9000, 3, 7), ("b", 0, 4, 8)], "k string, s long, id long, v int")
    rows = spark.createDataFrame([(1, "a", 3599), (2, "a", 3600), (3, "a", 8999), (4, "a", 90000), (5, "c", 5), (6, "b", 0)], "row long, k string, t long")
    joined = as_of_join(rows.withColumn("t", F.timestamp_seconds("t")), readings.withColumn("s", F.timestamp_seconds("s")), "k", "t", "s", ["id"])
    assert {r.row: r.latest and r.latest.v for r in joined.collect()} == {1: None, 2: 6, 3: 6, 4: 7, 5: None, 6: 8}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and ", __hour" in plan


def test_recommendations_agree_however_items_and_customers_are_dealt(spark):
    # Made-up purchases: lists of different lengths over 40 items, item ids with gaps.
    lists = {f"c{c:03d}": {7 * (c * k % 41) for k in range(1, 2 + c % 9)} for c in range(1, 121)}
    together = Counter((i, j) for items in lists.values() for i in items for j in items if i != j)
    expected = []
    for customer, items in lists.items():
        scores = Counter()
        for (held, item), n in together.items():
            if held in items and item not in items:
                scores[item] += n
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:5]
        expected += [(customer, rank, item, score) for rank, (item, score) in enumerate(best, 1)]
    bought = spark.createDataFrame([(c, i) for c, items in lists.items() for i in items], "customer_id string, item_id int")
    for counts in (TASK_COUNTS, 300):
        found = recommend_items(bought, task_counts=counts)
        # Scores are added up in place, not as one row for each item held and companion.
        assert "inline" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
