"""Erasing departed customers from saved copies of every table that names them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.records import decode_frames, order_message_class
from beanline.plans.warehouse import REPLACED_PROPERTY, ensure_database
from beanline.session import stage_table
from beanline.sources import catalog
from beanline.sources.tables import read_table

# The column that names a customer, for tables that lose the whole row and for those that keep it.
ROW_KEYS = {"customer_accounts": "account_id", "customers": "customer_id"}
REFERENCES = {"coffee_orders": "customer_id", "rating_events": "customer_id"}
# Customers last: until then a repeated run finds the same departed ones.
TABLES = (*REFERENCES, "order_frames", *ROW_KEYS)
CHANGED = "__changed"


def _marked(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Add ``__erased``: true where ``key`` is one of ``ids``, else null."""
    return rows.join(ids.select(F.col("id").alias(key), F.lit(True).alias("__erased")), key, "left")


def _without_customer(frames: DataFrame) -> DataFrame:
    """Take the customer out of the messages in ``value``; all other fields stay, unknown ones too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message_class = order_message_class()
        for batch in batches:
            values = []
            for value in batch.column("value").to_pylist():
                message = message_class.FromString(value)
                message.ClearField("customer_id")
                values.append(message.SerializeToString())
            at = batch.schema.get_field_index("value")
            yield batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))

    return frames.mapInArrow(run, frames.schema)


def _holding_ids(values: DataFrame, ids: DataFrame) -> DataFrame:
    """The distinct ``value`` bytes that contain the UTF-8 bytes of an id anywhere.

    Every piece as long as some id is looked up among the ids.
    """
    sought = ids.select(F.encode("id", "UTF-8").alias("piece"))
    lengths = F.broadcast(sought.agg(F.collect_set(F.octet_length("piece")).alias("lengths")))  # one row
    pieces = (values.distinct().join(lengths).select("value", F.explode("lengths").alias("n"))
              .where(F.octet_length("value") >= F.col("n"))
              .select("value", "n", F.explode(F.sequence(F.lit(1), F.octet_length("value") - F.col("n") + 1)).alias("at"))
              .select("value", F.substring("value", F.col("at"), F.col("n")).alias("piece")))
    return pieces.join(sought, "piece", "left_semi").select("value").distinct()


def erased_frames(frames: DataFrame, ids: DataFrame) -> DataFrame:
    """Order frames without the customers in ``ids``; values that don't decode but hold such an id become null."""
    ids = ids.where("id != ''")  # an absent customer reads as the empty string
    columns = frames.columns
    decoded = decode_frames(frames.withColumn("__bytes", F.col("value")), "__bytes", keep=tuple(columns)).select(
        *columns, F.col("customer_id").alias("__customer"), F.col("decode_error").isNotNull().alias("__broken"))
    marked = stage_table(_marked(decoded, "__customer", ids).drop("__customer"), "marked-frames")
    named = _without_customer(marked.where("__erased").select(*columns)).withColumn(CHANGED, F.lit(True))
    broken = marked.where("__broken AND value IS NOT NULL").select(*columns)
    holding = _holding_ids(broken.select("value"), ids).withColumn("__held", F.lit(True))
    cleaned = broken.join(holding, "value", "left").select(
        *[F.when(F.col("__held").isNull(), F.col("value")).alias("value") if c == "value" else F.col(c) for c in columns],
        F.col("__held").isNotNull().alias(CHANGED))
    rest = marked.where("__erased IS NULL AND (NOT __broken OR value IS NULL)").select(*columns, F.lit(False).alias(CHANGED))
    return rest.unionByName(named).unionByName(cleaned)


def erased_rows(name: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
    """What the table ``name`` keeps once the customers in ``ids`` are erased, with a flag for changed rows."""
    if name == "order_frames":
        return erased_frames(rows, ids)
    if name in ROW_KEYS:
        return rows.join(ids.withColumnRenamed("id", ROW_KEYS[name]), ROW_KEYS[name], "left_anti").select(*rows.columns, F.lit(False).alias(CHANGED))
    key, erased = REFERENCES[name], F.col("__erased").isNotNull()
    kept = [F.when(~erased, F.col(c)).alias(c) if c == key else F.col(c) for c in rows.columns]
    return _marked(rows, key, ids).select(*kept, erased.alias(CHANGED))


def _unfinished(spark: SparkSession, table: str, prefix: str) -> str | None:
    """The complete cleaned rows that a failed run left beside ``table``, if it had not put them in place."""
    database = table.rsplit(".", 1)[0]
    left = [f"{database}.{t.name}" for t in spark.catalog.listTables(database) if t.name.startswith(prefix)]
    return next((t for t in left if REPLACED_PROPERTY not in catalog.table_properties(spark, t)), None)


def _put_in_place(spark: SparkSession, table: str, stage: str) -> None:
    spark.table(stage).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    catalog.annotate_table(spark, stage, {REPLACED_PROPERTY: "true"})


def erase_customers(spark: SparkSession, tables: Mapping[str, str], ids: DataFrame | None = None) -> DataFrame:
    """Erase customers from saved tables in place and report per table what went.

    ``tables`` gives the catalog name of each table in :data:`TABLES`; ``ids`` has one
    column of customer ids, by default those of all customers who are not active. The
    cleaned rows of a table are saved in full beside it before they replace its own. A
    run that failed can be repeated: it first puts rows in place that were left so, and
    should run before the table gets new ones. What it finds so it leaves for the operator
    to drop. At the end every table is searched again, and an id that is still there is an
    error.
    """
    for name in TABLES:
        stage = _unfinished(spark, tables[name], f"{tables[name].rsplit('.', 1)[-1]}_erasure_")
        if stage:
            _put_in_place(spark, tables[name], stage)
    if ids is None:
        ids = spark.table(tables["customers"]).where("NOT active").select("customer_id")
    ids = stage_table(ids.toDF("id").where("id IS NOT NULL").distinct(), "erased-ids")
    report = []
    for name in TABLES:
        table = tables[name]
        before = spark.table(table).count()
        stage = f"{table}_erasure_{uuid.uuid4().hex[:12]}"
        catalog.save_table(erased_rows(name, spark.table(table), ids), stage)
        kept, changed = spark.table(stage).agg(F.count(F.lit(1)), F.count_if(CHANGED)).first()
        if changed or kept < before:
            _put_in_place(spark, table, stage)
        catalog.drop_table(spark, stage)
        report.append((name, before, before - kept, changed))
    for name in TABLES:
        rows = spark.table(tables[name])
        again = erased_rows(name, rows, ids).agg(F.count(F.lit(1)), F.count_if(CHANGED)).first()
        if tuple(again) != (rows.count(), 0):
            raise RuntimeError(f"{tables[name]} still names erased customers")
    return spark.createDataFrame(report, "table_name string, rows_before bigint, deleted_rows bigint, changed_rows bigint")


def customer_erasure(spark: SparkSession, folder: str, tables: Mapping[str, str] | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Erase departed customers from every table that names them; without ``tables``, from new copies of the raw ones."""
    if tables is None:
        ensure_database(spark, "ops")
        run = uuid.uuid4().hex[:12]
        tables = {name: f"ops.{name}_{run}" for name in TABLES}
        for name, table in tables.items():
            catalog.save_table(read_table(spark, folder, name), table)
    return erase_customers(spark, tables, ids)
