"""Jobs whose results depend on the clock, on the catalog, or are approximate by design."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from beanline.plans import menu, orders, ratings, reports, warehouse
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_sample_limit_returns_distinct_table_rows(spark, sf_dir):
    got = orders.order_sample_limit(spark, sf_dir, 100)
    rows = got.collect()
    assert len(rows) == 100 and len({r.entry_id for r in rows}) == 100
    table = orders.orders(spark, sf_dir).select(*got.columns)
    assert got.exceptAll(table).count() == 0
    assert orders.order_sample_limit(spark, sf_dir, 10**9).count() == table.count()


def test_processing_stamp_is_one_instant_of_the_run(spark, sf_dir):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = orders.processing_time_stamp(spark, sf_dir).select("processed_at", "processed_date", "session_zone").distinct().collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(rows) == 1
    r = rows[0]
    assert before - dt.timedelta(seconds=1) <= r.processed_at <= after + dt.timedelta(seconds=1)
    assert r.processed_date == r.processed_at.date() and r.session_zone == "UTC"


def test_fingerprint_one_per_group_and_distinct(spark, sf_dir, duck):
    fp = orders.window_group_fingerprint(spark, sf_dir)
    groups = duck.execute("SELECT count(*) FROM (SELECT DISTINCT store_id, ts_ms // 300000 FROM coffee_orders)").fetchone()[0]
    assert fp.count() == groups
    assert fp.select("fingerprint").distinct().count() == groups


def test_column_profile_against_exact_counts(spark, sf_dir, duck):
    prof = {r.column_name: r for r in reports.column_profile(spark, sf_dir).collect()}
    for col in ("entry_id", "arrived_at", "ts_ms", "order_id", "store_id", "customer_id", "num_items", "price"):
        nulls, distinct = duck.execute(
            f"SELECT count(*) - count({col}), count(DISTINCT {col}) FROM coffee_orders").fetchone()
        assert prof[col].null_count == nulls
        assert abs(prof[col].distinct_count - distinct) <= 0.1 * distinct
    lo, hi = duck.execute("SELECT min(ts_ms), max(ts_ms) FROM coffee_orders").fetchone()
    assert (prof["ts_ms"].min_num, prof["ts_ms"].max_num) == (lo, hi)
    lo = duck.execute("SELECT epoch_us(min(arrived_at)) / 1e6 FROM coffee_orders").fetchone()[0]
    assert prof["arrived_at"].min_num == pytest.approx(lo)
    avg_len, max_len = duck.execute("SELECT avg(length(order_id)), max(length(order_id)) FROM coffee_orders").fetchone()
    assert prof["order_id"].avg_len == pytest.approx(avg_len) and prof["order_id"].max_len == max_len
    assert prof["price"].avg_len is None and prof["store_id"].min_num is None


def test_product_json_round_trip(spark, sf_dir):
    df = menu.product_json_records(spark, sf_dir)
    table = menu._menu(spark, sf_dir).select(*menu.MENU_COLUMNS)
    assert df.drop("json").select(*menu.MENU_COLUMNS).exceptAll(table).count() == 0
    assert df.count() == table.count()
    for r in df.select("json").collect():
        obj = json.loads(r.json)
        assert set(obj) <= {"itemId", "name", "category", "price", "boldness", "points", "vendor", "availability"}
        assert None not in obj.values()
        if "availability" in obj and "since" in obj["availability"]:
            assert obj["availability"]["since"].endswith("Z")
        if "vendor" in obj:
            assert set(obj["vendor"]) <= {"vendorId", "name"}


def test_label_functions_from_sql_match_the_udf(spark, sf_dir, duck):
    want = duck_rows(duck, orders.ORDER_LABEL_UDF_SQL)
    assert_same_rows(spark_rows(orders.order_label_sql_function(spark, sf_dir)), want)
    assert_same_rows(spark_rows(orders.order_label_catalog_function(spark, sf_dir)), want)
    assert not spark.catalog.functionExists("common.order_label_rule")


def test_date_filter_is_pushed_to_the_scan(spark, sf_dir):
    plan = orders.orders_on_dates(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(ts_ms" in plan
    proj = orders.order_columns_projection(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<entry_id:bigint,order_id:string,store_id:string,num_items:int,price:float>" in proj


def test_python_steps_only_where_needed(spark, sf_dir):
    for job in (reports.store_revenue_windows_batch, reports.daily_store_sales, reports.sales_cube):
        plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_sliding_windows_offset_shifts_starts(spark, sf_dir):
    plain = reports.store_revenue_sliding_windows(spark, sf_dir)
    shifted = reports.store_revenue_sliding_windows(spark, sf_dir, offset="2 minutes")
    minutes = {r.m for r in shifted.select((F.minute("window_start") % 5).alias("m")).distinct().collect()}
    assert minutes == {2}
    assert {r.m for r in plain.select((F.minute("window_start") % 5).alias("m")).distinct().collect()} == {0}
    total = plain.agg(F.sum("total_orders")).first()[0]
    assert total == 3 * reports.counted_orders(spark, sf_dir).count()


def test_warehouse_jobs_repeat_cleanly(spark, sf_dir, duck):
    first = sorted(warehouse.warehouse_bootstrap(spark, sf_dir).collect())
    second = sorted(warehouse.warehouse_bootstrap(spark, sf_dir).collect())
    assert first == second
    counts = {(r.database, r.table_name): r.row_count for r in first}
    assert counts[("bronze", "coffee_orders")] == duck.execute("SELECT count(*) FROM coffee_orders").fetchone()[0]
    assert counts[("bronze", "customer_accounts")] == duck.execute(
        "SELECT count(*) FROM customer_accounts").fetchone()[0]
    d = {(r.table_name, r.column_name): r for r in warehouse.data_dictionary(spark, sf_dir).collect()}
    assert d[("stores", "store_info")].data_type.startswith("struct<has_drive_through:boolean")
    assert d[("order_baskets", "items")].data_type == "array<int>"
    assert all(r.database in ("common", "bronze") for r in d.values())
    doc = warehouse.table_documentation(spark, sf_dir)
    again = warehouse.table_documentation(spark, sf_dir)
    assert sorted(doc.collect()) == sorted(again.collect())
    types = {r.column_name: r.data_type for r in doc.collect()}
    assert types == {"entry_id": "bigint", "arrived_at": "timestamp", "ts_ms": "bigint", "order_id": "string",
                     "store_id": "string", "customer_id": "string", "num_items": "int", "price": "float"}
    assert {r.column_name: r.comment for r in doc.collect()}["ts_ms"] == "order event time, epoch milliseconds"


def test_cache_refresh_serves_only_open_stores(spark, sf_dir, duck):
    got = warehouse.table_cache_refresh(spark, sf_dir)
    want = duck_rows(duck, "SELECT store_id, name, capacity FROM stores WHERE open_now")
    assert_same_rows(spark_rows(got), want)
    assert not any(spark.catalog.isCached(f"ops.{t.name}") for t in spark.catalog.listTables("ops")
                   if t.name.startswith("stores_cached"))


def test_partitioned_copy_reads_one_date(spark, sf_dir, duck):
    table = warehouse.orders_partitioned_table(spark, sf_dir)
    day = table.where(F.col("date") == F.lit("2024-04-01").cast("date"))
    want = duck.execute("SELECT count(*) FROM coffee_orders WHERE CAST(epoch_ms(ts_ms) AS DATE) = DATE '2024-04-01'"
                        ).fetchone()[0]
    assert day.count() == want
    assert "PartitionFilters: [isnotnull(date" in day._jdf.queryExecution().executedPlan().toString()


def test_account_repair_is_idempotent_and_keeps_every_id(spark, sf_dir, duck):
    from beanline.sources import catalog
    from beanline.sources.tables import read_table

    catalog.save_table(read_table(spark, sf_dir, "customer_accounts"), "ops.accounts_twice", mode="errorifexists")
    first = warehouse.account_duplicate_repair(spark, sf_dir, "ops.accounts_twice")
    ids = duck.execute("SELECT count(DISTINCT account_id) FROM customer_accounts").fetchone()[0]
    assert first.count() == ids == first.select("account_id").distinct().count()
    first_rows = sorted(first.collect())
    again = warehouse.repair_duplicates(spark, "ops.accounts_twice")
    assert sorted(again.collect()) == first_rows
    assert not spark.catalog.tableExists("ops.accounts_twice_repair_stage")


def test_silver_job_checks_its_table_names(spark, sf_dir):
    warehouse.warehouse_bootstrap(spark, sf_dir)
    with pytest.raises(ValueError, match="empty"):
        ratings.bronze_to_silver(spark, "bronze.rating_events", " ")
    with pytest.raises(ValueError, match="same"):
        ratings.bronze_to_silver(spark, "bronze.rating_events", "bronze.rating_events")
    with pytest.raises(ValueError, match="does not exist"):
        ratings.bronze_to_silver(spark, "bronze.rating_events", "silver.x", customers="common.nobody")
    assert not spark.catalog.tableExists("silver.x")
    first = ratings.ratings_bronze_to_silver(spark, sf_dir).count()
    assert ratings.ratings_bronze_to_silver(spark, sf_dir).count() == first


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sequence_windows_are_split_by_sub_bucket(spark, sf_dir):
    for job in (reports.hourly_transaction_number, reports.running_avg_difference, reports.cumulative_daily_revenue):
        plan = _plan(job(spark, sf_dir))
        windows = [line for line in plan.splitlines() if "windowspecdefinition(store_id" in line]
        assert windows and all("__bucket" in w for w in windows), job.__name__


def test_orders_are_aggregated_before_meeting_customers(spark, sf_dir):
    plan = _plan(reports.customer_order_totals(spark, sf_dir))
    join_at = min(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    agg_at = [i for i, line in enumerate(plan.splitlines()) if "HashAggregate(keys=[customer_id" in line]
    assert agg_at and min(agg_at) > join_at  # the aggregate sits below (after, in text) the join


def test_semi_and_anti_joins_meet_distinct_store_ids(spark, sf_dir):
    from beanline.plans import stores

    for job in (stores.boutique_stores_semi, stores.stores_without_readings):
        plan = _plan(job(spark, sf_dir))
        assert "HashAggregate(keys=[store_id" in plan, job.__name__


def test_account_repair_resumes_from_a_left_over_stage(spark, sf_dir):
    from beanline.plans.accounts import repaired_accounts
    from beanline.sources import catalog
    from beanline.sources.tables import read_table

    spark.sql("CREATE DATABASE IF NOT EXISTS ops")
    source = read_table(spark, sf_dir, "customer_accounts")
    catalog.save_table(source, "ops.accounts_resumed", mode="errorifexists")
    first = sorted(repaired_accounts(source).collect())
    # Simulate a run that staged its rows and then lost the target's rows mid-replace.
    catalog.save_table(repaired_accounts(source), "ops.accounts_resumed_repair_stage", mode="errorifexists")
    spark.sql("TRUNCATE TABLE ops.accounts_resumed")
    again = warehouse.repair_duplicates(spark, "ops.accounts_resumed")
    assert sorted(again.collect()) == first
    assert not spark.catalog.tableExists("ops.accounts_resumed_repair_stage")


def test_account_repair_keeps_accounts_added_after_a_left_over_stage(spark):
    from beanline.plans.accounts import repaired_accounts
    from beanline.sources import catalog

    ddl = "account_id string, created timestamp, updated timestamp, first_name string, last_name string, email string"
    day = dt.datetime(2024, 3, 1)
    spark.sql("CREATE DATABASE IF NOT EXISTS ops")
    accounts = spark.createDataFrame([(i, day, day, i, i, None) for i in "aab"], ddl)
    catalog.save_table(accounts, "ops.accounts_grown", mode="errorifexists")
    catalog.save_table(repaired_accounts(accounts), "ops.accounts_grown_repair_stage", mode="errorifexists")
    spark.createDataFrame([("c", day, day, "c", "c", None)], ddl).write.insertInto("ops.accounts_grown")
    assert sorted(r.account_id for r in warehouse.repair_duplicates(spark, "ops.accounts_grown").collect()) == ["a", "b", "c"]
    assert not spark.catalog.tableExists("ops.accounts_grown_repair_stage")
