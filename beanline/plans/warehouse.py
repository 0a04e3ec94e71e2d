"""Warehouse jobs: layered databases, managed tables, documentation, caching and the repair of duplicates."""

from __future__ import annotations

from collections.abc import Mapping
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import time
from beanline.plans.accounts import repaired_accounts
from beanline.sources import catalog
from beanline.sources.tables import BRONZE_TABLES, COMMON_TABLES, read_table, table_path
from beanline.session import use_utc, work_dir

LAYERS = {
    "common": "Shared dimensions: stores, menu and customers.",
    "bronze": "Raw data as landed from streams, files and exports.",
    "silver": "Cleaned and enriched tables built from bronze.",
}
# Databases that single jobs make when they need them, beside the layers above.
WORK_DATABASES = {
    "ops": "Operational copies that maintenance jobs repair or refresh.",
    "lake": "Derived layouts of bronze tables for partition-pruned reads.",
    "gold": "Published tables for reports and planning, one row per business key.",
}


def ensure_database(spark: SparkSession, name: str, comment: str | None = None) -> None:
    """Create ``name`` under the shared work folder if it does not exist yet."""
    if spark.catalog.databaseExists(name):
        return
    location = work_dir(spark, "warehouse", f"{name}.db")
    catalog.create_database(spark, name, comment or LAYERS.get(name, WORK_DATABASES.get(name, name)), location,
                            {"layer": name, "team": "data-platform"})


SOURCE_PROPERTY = "source_path"


def warehouse_bootstrap(spark: SparkSession, folder: str, replace: bool = False) -> DataFrame:
    """Create the common, bronze and silver databases and register the raw datasets as managed tables.

    A table that exists is left untouched, so the job can run again. With
    ``replace``, a copy that this job registered from another source folder (marked
    by a table property) is replaced. Returns one row per table with its row count.
    """
    use_utc(spark)
    for layer in LAYERS:
        ensure_database(spark, layer)
    placed = [("common", t) for t in COMMON_TABLES] + [("bronze", t) for t in BRONZE_TABLES]
    for db, table in placed:
        name = f"`{db}`.`{table}`"
        source = table_path(folder, table)
        if spark.catalog.tableExists(f"{db}.{table}"):
            registered_from = catalog.table_properties(spark, name).get(SOURCE_PROPERTY)
            if not replace or registered_from is None or registered_from == source:
                continue
            catalog.drop_table(spark, name)  # a copy this job registered from another source
        catalog.save_table(read_table(spark, folder, table), name, mode="ignore")
        catalog.annotate_table(spark, name, {SOURCE_PROPERTY: source})
    counts = [catalog.row_count(spark, db, table) for db, table in placed]
    return reduce(DataFrame.unionByName, counts)


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every table in the warehouse's three layers with type, nullability and comment."""
    warehouse_bootstrap(spark, folder)
    return catalog.data_dictionary(spark, list(LAYERS))


ORDER_COLUMN_COMMENTS = {
    "entry_id": "stream entry id, unique",
    "arrived_at": "when the entry reached the stream",
    "ts_ms": "order event time, epoch milliseconds",
    "order_id": "order id",
    "store_id": "store that took the order",
    "customer_id": "customer id, null for anonymous orders",
    "num_items": "number of items",
    "price": "order total",
}
ORDER_PROPERTIES = {"team": "data-platform", "source": "order stream", "quality": "bronze"}


def table_documentation(spark: SparkSession, folder: str, properties: Mapping[str, str] = ORDER_PROPERTIES,
                        column_comments: Mapping[str, str] = ORDER_COLUMN_COMMENTS,
                        table: str = "ops.coffee_orders") -> DataFrame:
    """Publish the order table, document it with properties and column comments, and describe its columns.

    The published copy lives in the operational database so documenting it does
    not change the raw tables other jobs describe. Repeating the job changes
    nothing.
    """
    use_utc(spark)
    ensure_database(spark, table.split(".")[0])
    if not spark.catalog.tableExists(table):
        catalog.save_table(read_table(spark, folder, "coffee_orders"), table, mode="ignore")
    catalog.annotate_table(spark, table, properties, column_comments)
    props = catalog.table_properties(spark, table)
    missing = {k: v for k, v in properties.items() if props.get(k) != v}
    if missing:
        raise RuntimeError(f"table properties not set: {missing}")
    return catalog.describe_columns(spark, table)


def table_cache_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Cache a store table, overwrite its files with the open stores, refresh, and read fresh rows.

    The cache is released before returning; the result reads the table's
    current files.
    """
    use_utc(spark)
    ensure_database(spark, "ops")
    name = f"ops.stores_cached_{uuid.uuid4().hex[:12]}"
    catalog.save_table(read_table(spark, folder, "stores"), name, mode="errorifexists")
    spark.catalog.cacheTable(name)
    spark.table(name).count()
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    open_now = read_table(spark, folder, "stores").where(F.col("open_now"))
    open_now.write.mode("overwrite").parquet(location)
    spark.catalog.refreshTable(name)
    fresh = spark.table(name).select("store_id", "name", "capacity")
    if spark.catalog.isCached(name):
        spark.catalog.uncacheTable(name)
    return fresh


def orders_partitioned_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Copy the order table into a new catalog table partitioned by the UTC event date.

    Each scan task writes the dates it holds; no shuffle is needed and no single
    task has to write a whole date. An existing table of the given name is an
    error; without a name a new one is made.
    """
    name = name or f"lake.orders_by_date_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, name.split(".")[0])
    df = read_table(spark, folder, "coffee_orders").withColumn("date", time.event_date("ts_ms"))
    catalog.save_table(df, name, mode="errorifexists", partition_by=["date"])
    return spark.table(name)


def account_duplicate_repair(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Repair an account table in place: one row per account id, the newest version.

    Without ``table`` the raw accounts are first loaded into a new operational
    table. The repaired rows are written to a staging table before the target
    is touched, the target's rows are then replaced from the stage (the table
    itself is kept, so its definition survives), and the stage is dropped only
    after that succeeded. Running it again changes nothing.
    """
    if table is None:
        table = f"ops.customer_accounts_{uuid.uuid4().hex[:12]}"
        ensure_database(spark, "ops")
        catalog.save_table(read_table(spark, folder, "customer_accounts"), table, mode="errorifexists")
    return repair_duplicates(spark, table)


REPLACED_PROPERTY = "rows_replaced"


def repair_duplicates(spark: SparkSession, table: str) -> DataFrame:
    """Deduplicate a catalog table of accounts through a durable staging table.

    A stage that an earlier run left behind is marked if its rows have reached the
    target, and is then dropped. An unmarked one may hold accounts that the target
    lost half-way, so the repair starts from its rows and the target's together.
    """
    prefix = f"{table.split('.')[-1]}_repair_stage"
    db = table.split(".")[0] if "." in table else spark.catalog.currentDatabase()
    left = [f"{db}.{t.name}" for t in spark.catalog.listTables(db) if t.name.startswith(prefix)]
    done = [t for t in left if REPLACED_PROPERTY in catalog.table_properties(spark, t)]
    target = spark.table(table)
    before = reduce(DataFrame.unionByName, [spark.table(t).select(target.columns) for t in left if t not in done], target)
    stage = f"{db}.{prefix}_{uuid.uuid4().hex[:12]}"
    catalog.save_table(repaired_accounts(before), stage, mode="errorifexists")
    staged = spark.table(stage)
    lost = before.select("account_id").distinct().join(staged.select("account_id"), "account_id", "left_anti")
    if lost.limit(1).count():
        catalog.drop_table(spark, stage)
        raise RuntimeError("staged repair lost account ids; target left unchanged")
    staged.select(*target.columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    catalog.annotate_table(spark, stage, {REPLACED_PROPERTY: "true"})
    for old in [*left, stage]:
        catalog.drop_table(spark, old)
    return spark.table(table)
