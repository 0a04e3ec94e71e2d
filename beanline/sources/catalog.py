"""Catalog operations: databases, managed tables, documentation, dictionary, caching and dropping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAVE_MODES = ("error", "errorifexists", "append", "overwrite", "ignore")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, comment: str | None = None, location: str | None = None,
                    properties: Mapping[str, str] | None = None) -> None:
    """Create a database if it does not exist, with comment, location and properties."""
    sql = f"CREATE DATABASE IF NOT EXISTS `{name}`"
    if comment:
        sql += f" COMMENT {_quote(comment)}"
    if location:
        sql += f" LOCATION {_quote(location)}"
    if properties:
        sql += " WITH DBPROPERTIES (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items()) + ")"
    spark.sql(sql)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write a managed table in one of the four save modes (default: fail if it exists)."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def replace_rows(spark: SparkSession, name: str, folder: str) -> None:
    """Give a table the rows of the Parquet files in ``folder`` in one step; readers see the old or the new rows.

    The table keeps its definition. Its earlier files stay where they are.
    """
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(folder)}")
    spark.catalog.refreshTable(name)


def annotate_table(spark: SparkSession, name: str, properties: Mapping[str, str] | None = None,
                   column_comments: Mapping[str, str] | None = None) -> None:
    """Set table properties and per-column comments; repeating it changes nothing."""
    if properties:
        pairs = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")
    for column, comment in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT {_quote(comment)}")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """One row per column in table order: name, lower-case type name and comment."""
    cols = spark.catalog.listColumns(name)
    rows = [(c.name, c.dataType.lower(), c.description) for c in cols]
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
                           T.StructField("comment", T.StringType())])
    return spark.createDataFrame(rows, schema)


def data_dictionary(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """Every table and top-level column of ``databases`` with type, nullability and comment.

    Reads catalog metadata only (no table data); temporary views are left out.
    """
    rows = []
    for db in databases:
        if not spark.catalog.databaseExists(db):
            continue
        for table in spark.catalog.listTables(db):
            if table.isTemporary or table.tableType == "TEMPORARY":
                continue
            for col in spark.catalog.listColumns(f"`{db}`.`{table.name}`"):
                rows.append((db, table.name, col.name, col.dataType.lower(), bool(col.nullable), col.description))
    schema = T.StructType([
        T.StructField("database", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()), T.StructField("comment", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table (and, for a managed table, its data) or a temporary view of that name."""
    if spark.catalog.dropTempView(name):
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def row_count(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A one-row frame (database, table_name, row_count) counted by Spark from the table."""
    return spark.table(f"`{database}`.`{table}`").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(database).alias("database"), F.lit(table).alias("table_name"), "row_count")
