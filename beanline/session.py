"""Session defaults and shared work folders.

Every job computes in UTC. Jobs that need durable scratch space (stream
checkpoints, staged tables, sinks) put it under the folder the cluster names in
``spark.checkpoint.dir``; a folder of our own is only made when that setting is
unset on a local session, as in tests.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings we recommend for the large-cluster deployment of these jobs.
CLUSTER_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "beanline", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the defaults above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CLUSTER_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All dates, hours and windows are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Read from ``spark.checkpoint.dir``. When unset on a local session a fresh
    folder is made and registered; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="beanline-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root; a new unique one per call when ``fresh``."""
    root = checkpoint_root(spark)
    name = "/".join(parts) if parts else "work"
    if fresh:
        name = f"{name}-{uuid.uuid4().hex[:12]}"
    return root.rstrip("/") + "/" + name


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new work folder and read it back.

    Later steps read the committed files, so a lost executor costs a reread and
    never a recomputation that could come out in another order. The folder goes when
    the program ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    _remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has just made, when the program ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    atexit.register(lambda: files.delete(folder, True))
