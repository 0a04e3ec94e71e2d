"""Audits of the warehouse's raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.sources.tables import read_table

# Column that refers, and the column it leads to.
REFERENCES = (
    ("coffee_orders.store_id", "stores.store_id"),
    ("coffee_orders.customer_id", "customers.customer_id"),
    ("order_baskets.order_id", "coffee_orders.order_id"),
    ("order_baskets.items", "menu_items.item_id"),
    ("occupancy.store_id", "stores.store_id"),
    ("rating_events.store_id", "stores.store_id"),
    ("rating_events.customer_id", "customers.customer_id"),
    ("rating_events.item_id", "menu_items.item_id"),
    ("customer_accounts.account_id", "customers.customer_id"),
)


def warehouse_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For every reference between the raw tables: values, nulls, and values that lead nowhere.

    Each column is counted by value first, so all references are checked in one join
    that sees every value once.
    """
    def values(name: str) -> DataFrame:
        table, column = name.split(".")
        rows = read_table(spark, folder, table)
        value = F.explode(column) if dict(rows.dtypes)[column].startswith("array") else F.col(column)
        return rows.select(value.alias("value")).select(F.col("value").cast("string"))

    counted = [values(a).groupBy("value").agg(F.count(F.lit(1)).alias("n")).select(F.lit(a).alias("reference"), F.lit(b).alias("target"), "value", "n") for a, b in REFERENCES]
    targets = [values(b).where("value IS NOT NULL").distinct().select(F.lit(b).alias("target"), "value", F.lit(True).alias("known")) for b in sorted({b for _, b in REFERENCES})]
    checked = reduce(DataFrame.unionAll, counted).join(reduce(DataFrame.unionAll, targets), ["target", "value"], "left")
    orphan, null = F.col("known").isNull() & F.col("value").isNotNull(), F.col("value").isNull()
    totals = checked.groupBy("reference").agg(
        F.sum(F.when(~null, F.col("n"))).alias("refs"), F.sum(F.when(null, F.col("n"))).alias("null_refs"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_refs"), F.count_if(orphan).alias("orphan_keys"))
    names = spark.createDataFrame([(a,) for a, _ in REFERENCES], "reference string")
    return names.join(totals, "reference", "left").select("reference", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("refs", "null_refs", "orphan_refs", "orphan_keys")])


def _reference_sql(reference: str, target: str) -> str:
    table, column = reference.split(".")
    target_table, key = target.split(".")
    value = f"unnest({column})" if column == "items" else column
    orphan = f"value IS NOT NULL AND value NOT IN (SELECT {key} FROM {target_table} WHERE {key} IS NOT NULL)"
    return (f"SELECT '{reference}' AS reference, count(value) AS refs, count(*) - count(value) AS null_refs, count(*) FILTER ({orphan}) AS orphan_refs, "
            f"count(DISTINCT value) FILTER ({orphan}) AS orphan_keys FROM (SELECT {value} AS value FROM {table})")


WAREHOUSE_REFERENCE_AUDIT_SQL = "\nUNION ALL ".join(_reference_sql(a, b) for a, b in REFERENCES)
