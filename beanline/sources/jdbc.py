"""Relational tables over JDBC: whole, range-split and pushed-down reads; append and replace writes.

The database does the filtering for query reads; range-split reads issue one
query per partition, and the bounds only set the split points (rows outside
them, and rows with a null split value, are still read).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_options(url: str, table: str | None = None, query: str | None = None,
                 properties: Mapping[str, str] | None = None, fetch_size: int = 10_000) -> dict[str, str]:
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    opts = {"url": url, "fetchsize": str(fetch_size), **(properties or {})}
    if table is not None:
        opts["dbtable"] = table
    else:
        opts["query"] = query
    return opts


def partitioned_options(url: str, table: str, column: str, lower: str, upper: str, partitions: int,
                        properties: Mapping[str, str] | None = None) -> dict[str, str]:
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    return {**read_options(url, table=table, properties=properties), "partitionColumn": column,
            "lowerBound": lower, "upperBound": upper, "numPartitions": str(partitions)}


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Every row of a remote table."""
    return spark.read.format("jdbc").options(**read_options(url, table=table, properties=properties)).load()


def scan_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: str, upper: str,
                          partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A remote table read in ``partitions`` parallel ranges of a numeric, date or timestamp column."""
    opts = partitioned_options(url, table, column, lower, upper, partitions, properties)
    return spark.read.format("jdbc").options(**opts).load()


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of a query the database runs."""
    return spark.read.format("jdbc").options(**read_options(url, query=query, properties=properties)).load()


def write_options(url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 1_000,
                  truncate: bool = False) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), **(properties or {})}
    if truncate:
        opts["truncate"] = "true"
    return opts


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows without dedup; columns left out are filled by the database's defaults."""
    df.write.format("jdbc").options(**write_options(url, table, properties)).mode("append").save()


def insert_new_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Write in the default mode: fails, writing nothing, when the table already exists."""
    df.write.format("jdbc").options(**write_options(url, table, properties)).mode("errorifexists").save()


def replace_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace all rows but keep the table and its definition (truncate, then insert)."""
    df.write.format("jdbc").options(**write_options(url, table, properties, truncate=True)).mode("overwrite").save()


def repair_remote_duplicates(spark: SparkSession, url: str, table: str, stage_table: str, dedupe,
                             properties: Mapping[str, str] | None = None) -> DataFrame:
    """Deduplicate a remote table through a durable staging table in the catalog.

    The source is read once and the repaired rows are written to
    ``stage_table`` before the source is touched; the remote rows are then
    replaced from the stage (truncate keeps the remote definition), and the
    stage is dropped only after that succeeded.
    """
    source = scan_jdbc(spark, url, table, properties)
    left = stage_table + "_left"
    if spark.catalog.tableExists(stage_table):
        # An unfinished run may have emptied the remote table, which may have new rows since.
        source.unionByName(spark.table(stage_table)).write.mode("overwrite").saveAsTable(left)
        spark.sql(f"DROP TABLE {stage_table}")
    if spark.catalog.tableExists(left):
        source = source.unionByName(spark.table(left))
    dedupe(source).write.mode("errorifexists").saveAsTable(stage_table)
    spark.sql(f"DROP TABLE IF EXISTS {left}")
    replace_jdbc(spark.table(stage_table), url, table, properties)
    spark.sql(f"DROP TABLE IF EXISTS {stage_table}")
    return scan_jdbc(spark, url, table, properties)
