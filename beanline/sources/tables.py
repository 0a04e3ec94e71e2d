"""Access to the raw datasets of the platform, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beanline.session import use_utc

# The raw datasets the jobs read, by layer of the warehouse.
COMMON_TABLES = ("stores", "menu_items", "customers")
BRONZE_TABLES = (
    "coffee_orders",
    "order_frames",
    "order_baskets",
    "occupancy",
    "customer_accounts",
    "rating_events",
    "roast_lines",
    "progress_log",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path of a raw dataset for a file stream, whether the dataset is one file or a folder of files.

    A stream takes a plain path for a folder; as a pattern, the exact name matches both.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw dataset (``<folder>/<name>.parquet``) with partition discovery."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))
