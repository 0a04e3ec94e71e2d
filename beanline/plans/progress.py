"""Stream progress audit over logged progress reports (one JSON report per micro-batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.sources.tables import read_table

PROGRESS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("runId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("batchId", T.LongType()),
    T.StructField("numInputRows", T.LongType()),
    T.StructField("inputRowsPerSecond", T.DoubleType()),
    T.StructField("processedRowsPerSecond", T.DoubleType()),
    T.StructField("durationMs", T.StructType([T.StructField("triggerExecution", T.LongType())])),
    T.StructField("sink", T.StructType([T.StructField("numOutputRows", T.LongType())])),
    T.StructField("_corrupt", T.StringType()),
])


def parse_progress(log: DataFrame, column: str = "progress") -> DataFrame:
    """Parse progress JSON; reports that are not valid JSON are dropped."""
    parsed = F.from_json(F.col(column), PROGRESS_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    return (log.select(parsed.alias("p")).select("p.*")
            .where(F.col("_corrupt").isNull() & F.col("id").isNotNull())
            .drop("_corrupt"))


def progress_summary(reports: DataFrame) -> DataFrame:
    """Per query name and run: batches, input rows, trigger times, throughput and output rows.

    A report counts once per (id, runId, batchId); unknown output counts (-1) are skipped.
    """
    once = reports.dropDuplicates(["id", "runId", "batchId"])
    out_rows = F.when(F.col("sink.numOutputRows") >= 0, F.col("sink.numOutputRows"))
    return once.groupBy(F.col("name").alias("query_name"), F.col("runId").alias("run_id")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("numInputRows").alias("input_rows"),
        F.avg("durationMs.triggerExecution").alias("avg_trigger_ms"),
        F.max("durationMs.triggerExecution").alias("max_trigger_ms"),
        F.avg("processedRowsPerSecond").alias("avg_processed_rows_per_second"),
        F.sum(out_rows).alias("output_rows"),
    )


def stream_progress_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the logged progress reports of stream jobs per query run."""
    return progress_summary(parse_progress(read_table(spark, folder, "progress_log")))


STREAM_PROGRESS_AUDIT_SQL = """
WITH v AS (SELECT CAST(progress AS JSON) AS j FROM progress_log WHERE json_valid(progress)),
r AS (
  SELECT DISTINCT ON (j->>'id', j->>'runId', CAST(j->>'batchId' AS BIGINT))
         j->>'name' AS query_name, j->>'runId' AS run_id, CAST(j->>'numInputRows' AS BIGINT) AS n_in,
         CAST(j->'durationMs'->>'triggerExecution' AS BIGINT) AS trig,
         CAST(j->>'processedRowsPerSecond' AS DOUBLE) AS prps,
         CAST(j->'sink'->>'numOutputRows' AS BIGINT) AS n_out
  FROM v
)
SELECT query_name, run_id, count(*) AS batches, CAST(sum(n_in) AS BIGINT) AS input_rows, avg(trig) AS avg_trigger_ms,
       max(trig) AS max_trigger_ms, avg(prps) AS avg_processed_rows_per_second,
       CAST(sum(CASE WHEN n_out >= 0 THEN n_out END) AS BIGINT) AS output_rows
FROM r GROUP BY ALL
"""
