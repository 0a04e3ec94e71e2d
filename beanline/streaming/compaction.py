"""Merging the small files of a dated lake that a stream keeps writing to.

The stream's own files and its log of them stay as they are, so it can go on at any
time. Merged copies are written beside the lake, by date and run, and a log names the
files that each run replaces. A reader takes all files that no logged run replaces, from
both places. Writing a run's log entry, a single file, is what makes the run count: after
a failure before that, its files are ignored and every row is still read exactly once.

One merge runs at a time. Replaced files are kept; nothing here deletes.
"""

from __future__ import annotations

import re
import uuid
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_BYTES = 128 * 1024 * 1024
_REPORT = "date date, row_count bigint, files_before bigint, files_after bigint"


def _merged(lake: str, part: str) -> str:
    return f"{lake.rstrip('/')}_merged/{part}"


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _plain(path: str) -> str:
    """One spelling of a path, however Spark reports it."""
    return re.sub("^file:/+", "file:/", unquote(path))


def live_rows(spark: SparkSession, lake: str) -> list[DataFrame]:
    """The lake's rows, from the files that no finished merge replaces: the stream's own and merged ones."""
    written = spark.read.parquet(lake)
    if not _exists(spark, _merged(lake, "log")):
        return [written]
    log = spark.read.parquet(_merged(lake, "log")).collect()  # one row a replaced file; Spark lists all files here too
    replaced, runs = {_plain(r["path"]) for r in log}, {f"/run={r['run']}/" for r in log}
    merged = [f for f in spark.read.parquet(_merged(lake, "data")).inputFiles() if any(run in f for run in runs)]
    parts = []
    for folder, files in ((lake, written.inputFiles()), (_merged(lake, "data"), merged)):
        live = [f for f in map(_plain, files) if f not in replaced]
        if live:
            parts.append(spark.read.option("basePath", folder).parquet(*live).drop("run"))
    return parts


def _record_run(files: DataFrame, lake: str) -> None:
    files.coalesce(1).write.mode("append").parquet(_merged(lake, "log"))


def compact_lake(spark: SparkSession, lake: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each date into files of about ``target_bytes``; one row per date says what changed.

    A date is merged if it has more files than it needs and the stream has written to it since the last merge.
    """
    parts = [p.withColumn("date", F.col("date").cast("date")) for p in live_rows(spark, lake)]
    listed = [p.groupBy("date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).count() for p in parts]
    files = listed[0] if len(listed) == 1 else listed[0].unionByName(listed[1])
    new = ~F.col("path").contains("/run=")
    dates = files.groupBy("date").agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("size"), F.max(new).alias("new")).collect()
    wanted = {r["date"]: ceil(r["size"] / target_bytes) for r in dates if r["new"] and r["files"] > ceil(r["size"] / target_bytes)}
    after = {r["date"]: r["files"] for r in dates}
    if wanted:
        run = f"r{uuid.uuid4().hex[:12]}"
        plan = spark.createDataFrame(list(wanted.items()), "day date, pieces int")
        of_date = F.col("date").eqNullSafe(F.col("day"))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        dealt = rows.join(F.broadcast(plan), of_date).withColumn("piece", F.pmod(F.xxhash64("order_id", "timestamp"), "pieces")).drop("day", "pieces")
        dealt = dealt.repartition(sum(wanted.values()), "date", "piece").drop("piece").withColumn("run", F.lit(run))
        dealt.write.mode("append").partitionBy("date", "run").parquet(_merged(lake, "data"))
        written = spark.read.parquet(_merged(lake, "data")).where(F.col("run") == run).withColumn("date", F.col("date").cast("date"))
        merged = written.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_metadata.file_path").alias("files")).collect()
        if {(r["date"], r["n_rows"]) for r in merged} != {(r["date"], r["n_rows"]) for r in dates if r["date"] in wanted}:
            raise RuntimeError("merged files differ from the lake's rows; the lake is unchanged")
        _record_run(files.join(F.broadcast(plan), of_date).select("path", F.lit(run).alias("run")), lake)
        after |= {r["date"]: r["files"] for r in merged}
    return spark.createDataFrame([(r["date"], r["n_rows"], r["files"], after[r["date"]]) for r in dates], _REPORT)
