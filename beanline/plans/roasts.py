"""Roast log jobs over the raw ``name, roast`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.parsing import delimited_fields, is_blank, parse_roast_line
from beanline.sources.tables import read_table


def roast_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line as (name, whole-number roast), or ('unknown', 0) when malformed."""
    parsed = parse_roast_line(F.col("line"))
    return read_table(spark, folder, "roast_lines").select(
        "line_no", parsed["name"].alias("name"), parsed["roast"].alias("roast"))


def typed_roasts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Non-blank lines split by the typed rules: trimmed name and a plain decimal roast or null."""
    fields = delimited_fields(F.col(column))
    return lines.where(~is_blank(F.col(column))).select(fields["name"].alias("name"), fields["roast"].alias("roast"))


def roast_global_average(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, count of numeric roasts and their mean over the typed roast data."""
    typed = typed_roasts(read_table(spark, folder, "roast_lines"))
    return typed.agg(F.count(F.lit(1)).alias("row_count"), F.count("roast").alias("roast_count"),
                     F.avg("roast").alias("avg_roast"))


# DuckDB's trim only removes spaces, so the oracle strips white space with a regex too.
_TYPED_SQL = r"""
typed AS (
  SELECT regexp_replace(split_part(line, ',', 1), '^[\s\xa0]+|[\s\xa0]+$', '', 'g') AS name,
         regexp_replace(CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 2) END,
                        '^[\s\xa0]+|[\s\xa0]+$', '', 'g') AS r
  FROM roast_lines WHERE regexp_replace(line, '^[\s\xa0]+|[\s\xa0]+$', '', 'g') <> ''
)"""

ROAST_GLOBAL_AVERAGE_SQL = f"""
WITH {_TYPED_SQL}
SELECT count(*) AS row_count,
       count(CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 1 END) AS roast_count,
       avg(CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(r AS DOUBLE) END)
         AS avg_roast
FROM typed
"""

ROAST_LINE_PARSE_SQL = r"""
WITH t AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM roast_lines
), p AS (
  SELECT line_no, parts, regexp_replace(parts[2], '^[\s\xa0]+|[\s\xa0]+$', '', 'g') AS r FROM t
)
SELECT line_no,
       CASE WHEN len(parts) = 2 AND regexp_full_match(r, '[+-]?[0-9]+') AND TRY_CAST(r AS INT) IS NOT NULL
            THEN parts[1] ELSE 'unknown' END AS name,
       CASE WHEN len(parts) = 2 AND regexp_full_match(r, '[+-]?[0-9]+') AND TRY_CAST(r AS INT) IS NOT NULL
            THEN TRY_CAST(r AS INT) ELSE 0 END AS roast
FROM p
"""
