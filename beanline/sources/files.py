"""File readers and writers: text lines, headerless CSV, JSON lines, Parquet and Avro."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.functions.parsing import csv_name_roast_text, delimited_fields, is_blank
from beanline.functions.records import ISO_MICROS

# The published roast schema, frozen, with a comment on each column.
ROAST_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), True, {"comment": "coffee name as written, trimmed"}),
    T.StructField("roast", T.DoubleType(), True, {"comment": "roast level; null when absent or not a number"}),
])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``, exactly as written (blank lines included)."""
    return spark.read.schema("value STRING").option("lineSep", "\n").option("recursiveFileLookup", True).text(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV with column types inferred from the data (for exploration only)."""
    return (spark.read.option("header", False).option("inferSchema", True)
            .option("recursiveFileLookup", True).csv(path))


def frozen_schema(ddl: str) -> T.StructType:
    """A schema frozen as a DDL string (``"name STRING COMMENT '...', roast DOUBLE"``)."""
    return T.StructType.fromDDL(ddl)


def schema_ddl(schema: T.StructType) -> str:
    """The DDL string of a schema, column comments included, to store next to a dataset."""
    parts = []
    for f in schema.fields:
        part = f"`{f.name}` {f.dataType.simpleString().upper()}"
        if not f.nullable:
            part += " NOT NULL"
        comment = f.metadata.get("comment")
        if comment:
            part += " COMMENT '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'"
        parts.append(part)
    return ", ".join(parts)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False) -> DataFrame:
    """Headerless CSV read with a declared schema (a StructType or a DDL string); never inferred.

    Fields that do not convert to their column's type become null.
    """
    struct = frozen_schema(schema) if isinstance(schema, str) else schema
    return (spark.read.schema(struct).option("header", header).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", True).csv(path))


def read_roast_typed(spark: SparkSession, path: str, schema: T.StructType = ROAST_SCHEMA) -> DataFrame:
    """``name, roast`` text files read with the frozen schema (never inferred).

    Lines are taken as text and split by the typed rules: trimmed name, a plain
    decimal roast or null; blank lines are skipped. The result carries the
    schema's column comments.
    """
    lines = read_text_lines(spark, path).where(~is_blank(F.col("value")))
    fields = delimited_fields(F.col("value"))
    cols = [fields[f.name].cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields]
    return lines.select(*cols)


def read_roast_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """``name, roast`` files as text fields split at the first two commas, both kept as written."""
    lines = read_text_lines(spark, path).where(F.col("value") != "")
    fields = csv_name_roast_text(F.col("value"))
    return lines.select(fields["name"].alias("name"), fields["roast"].alias("roast"))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None,
                  shuffle: bool = True, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet; ``files`` sets the file count (``repartition``, or ``coalesce`` without shuffle)."""
    out = df
    if files:
        out = df.repartition(files) if shuffle else df.coalesce(files)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder; ``key=value`` sub-folders become typed partition columns."""
    return spark.read.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write JSON lines with microsecond ISO-8601 timestamps; optionally as one file (serialises the write)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("timestampFormat", ISO_MICROS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema; an absent object or field is null."""
    return spark.read.schema(schema).option("timestampFormat", ISO_MICROS).option("mode", "FAILFAST").json(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an Avro dataset (needs Spark's Avro module on the classpath)."""
    df.write.mode(mode).format("avro").save(path)


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format("avro")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
