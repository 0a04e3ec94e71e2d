"""Small helpers shared by the operators: per-worker objects, slices of texts and shared files."""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.session import use_utc

# The bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def per_worker(key: object, build: Callable[[], Any]) -> Any:
    """An object built once per Python worker process and reused by all tasks that the worker runs."""
    shared = sys.__dict__.setdefault("_beanline_per_worker", {})
    if key not in shared:
        shared[key] = build()
    return shared[key]


def text_slices(texts: Iterable[str | None], limit: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of whole texts of about ``limit`` characters, with the index of the first; null is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= limit:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def shared_file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a path or URI in a folder that all executors share."""
    if re.match(r"^file:/+", path):
        return pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(arrow_uri(path))


def arrow_uri(uri: str) -> str:
    """The address as Arrow spells it: Spark's names for S3 connectors are unknown to it."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def reading_tasks(places: DataFrame) -> int:
    """Tasks to read what the rows of ``places`` name; the rows are tiny, so their bytes say nothing about the work."""
    count = places.count()
    return max(1, min(count, max(3 * places.sparkSession.sparkContext.defaultParallelism, count // 64)))


def new_shared_file(folder: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file whose name no other attempt of the same task uses.

    Tasks report the names they finished; files of failed attempts are named by
    nobody and are therefore never read.
    """
    fs, inner = shared_file_system(folder)
    fs.create_dir(inner, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    return name, fs.open_output_stream(f"{inner}/{name}", compression=None)


def open_shared_file(folder: str, name: str) -> pa.NativeFile:
    fs, inner = shared_file_system(folder)
    return fs.open_input_file(f"{inner}/{name}")


def crc_fold(key: str, folds: int):
    """Fold of a row: CRC-32 of the key written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
