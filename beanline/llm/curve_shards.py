"""Shards whose files hold narrow ranges of several metadata columns at once.

Each column is quantised: numbers by their quantiles, text by its commonest values in
order. The codes of a row are the corner of a cell in a grid, and a Hilbert curve gives
every cell a number so that neighbours on the curve are neighbours in the grid. Rows are
sorted by that number and the sorted table is cut into runs of equal length. A reader
that filters on any of the columns can then skip most shards and files by their ranges.

Null values lie below all others. Equal rows get places next to each other. An empty
table gives an empty result; columns called like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.operators.ordering import global_position

GRID_BITS = 12  # bits of a cell's number, shared by all columns


def hilbert_number(codes: Sequence[int], bits: int) -> int:
    """Place on the Hilbert curve of the cell with these codes of ``bits`` bits each.

    At each level the curve enters a half-sized cube in some orientation, which later
    codes are turned by: ``flip`` mirrors axes and ``turn`` rotates them.
    """
    n, place, flip, turn = len(codes), 0, 0, 0
    for level in reversed(range(bits)):
        corner = sum((code >> level & 1) << axis for axis, code in enumerate(codes)) ^ flip
        corner = (corner >> turn | corner << n - turn) & (1 << n) - 1
        step = corner
        for shift in range(1, n):
            step ^= corner >> shift
        place = place << n | step
        # Entry corner and main direction of the sub-cube that is step-th on the curve.
        entry = 0 if step == 0 else (step - 1 & ~1) ^ (step - 1 & ~1) >> 1
        ones = step if step & 1 else max(step - 1, 0)
        direction = (ones ^ ones + 1).bit_length() - 1 if step else 0
        flip ^= (entry << turn | entry >> n - turn) & (1 << n) - 1
        turn = (turn + direction % n + 1) % n
    return place


def curve_number(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Each row's place on the curve through the grid of ``columns`` (at most ``GRID_BITS``), fitted to all rows of ``docs``."""
    bits = GRID_BITS // len(columns)
    steps = 2 ** bits - 1
    measures = []
    for name in columns:
        if isinstance(docs.schema[name].dataType, T.StringType):
            measures.append(F.expr(f"transform(approx_top_k(`{name}`, {steps}), e -> e.item)"))
        else:
            measures.append(F.percentile_approx(F.col(name).cast("double"), F.array(*[F.lit(k / (steps + 1)) for k in range(1, steps + 1)])))
    limits = docs.agg(*[m.alias(f"c{i}") for i, m in enumerate(measures)]).first()
    cell = F.lit(0)
    for name, found in zip(columns, limits):
        reached = [(F.col(name) >= F.lit(x)).cast("int") for x in sorted({x for x in found or [] if x is not None})]
        cell = cell * (steps + 1) + F.coalesce(sum(reached, F.lit(0)), F.lit(0))
    cells = range(2 ** (bits * len(columns)))
    numbers = [hilbert_number([at >> bits * k & steps for k in reversed(range(len(columns)))], bits) for at in cells]
    return F.get(F.expr(f"array({','.join(map(str, numbers))})"), cell)


def assign_shards(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", shards: int = 16) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in it (from 0); row counts differ by one at most."""
    rows = docs.drop("shard", "slot").withColumn("__curve", curve_number(docs, columns))
    placed = global_position(rows, [F.col(c) for c in ("__curve", *columns, key)], "__place", total="__rows")
    shard = F.expr(f"(__place - 1) * {shards} div __rows")
    first = F.expr(f"(shard * __rows + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("__place") - 1 - first).withColumn("shard", F.col("shard").cast("int")).drop("__curve", "__place", "__rows")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the rows in order of shard and slot, one folder per shard; each file holds a run of the curve."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
