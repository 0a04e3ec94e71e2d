"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces, with the shorter one
first. Only the histogram of piece lengths decides how pieces combine, and it has at
most ``capacity`` bars, so the plan is made on the driver whatever the data's size:

1. Lengths fall into coarse bins. All patterns of one to four bins that fill a
   sequence are enumerated, without the shortest bins, which step 3 needs; then non-negative least squares finds how often to repeat
   each pattern so that together they use up the histogram.
2. The repeat counts are rounded. Each repeat takes pieces from its bins whose exact
   lengths fill the sequence to the last token, as long as there are such pieces.
3. Pieces left over go, longest first, into the sequence with the smallest gap that
   holds them; a new sequence opens only when none does.

The plan gives every length runs of places; the n-th piece of a length takes the n-th.

Null and empty texts are a document of the end token alone. Repeated rows are packed
each. An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beanline.llm.bpe import encoder_for
from beanline.llm.runtime import text_slices
from beanline.session import stage_table

BINS = 64
SHORTEST_BIN = 8
SLICE_CHARS = 500_000  # texts tokenised at once, which bounds the memory this takes
PIECE_FIELDS = "piece int, start bigint, length bigint, ids binary, part int, nth bigint"


def cut_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``piece``, ``start``, ``length`` and its ``ids`` (little-endian unsigned 32-bit).

    ``part`` and ``nth`` number the pieces of equal length. The result is written to
    the work folder, so the numbers stay as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(vocabulary), TaskContext.get().partitionId()
        seen, end = np.zeros(capacity + 1, np.int64), end_id.to_bytes(4, "little")
        for batch in batches:
            for first, run in text_slices((t.as_py() for t in batch.column(1)), SLICE_CHARS):
                rows, columns = [], [[], [], [], [], []]
                for i, ids in enumerate(encoder.encode(run)):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(first + i)
                        for column, value in zip(columns, (k, a, b - a, ids[4 * a:4 * b], int(seen[b - a]))):
                            column.append(value)
                        seen[b - a] += 1
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                piece, start, length, ids, nth = (pa.array(c, t) for c, t in zip(columns, kinds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), piece, start, length, ids, pa.array([part] * len(rows), pa.int32()), nth],
                    [key, "piece", "start", "length", "ids", "part", "nth"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(key, F.col(text).cast("string")).mapInArrow(cut, f"`{key}` {kind}, {PIECE_FIELDS}")
    return stage_table(pieces, "pieces")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by the active-set method: columns enter one by one while they help."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            fit = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (fit > 0).all():
                x[:] = 0
                x[columns] = fit
                break
            low = fit <= 0
            old = x[columns]
            step = float(np.min(old[low] / np.maximum(old[low] - fit[low], 1e-300)))
            x[columns] = old + step * (fit - old)
            x[x < 1e-12] = 0
            active &= x > 0
            if not active.any():
                return x
    return x


def _patterns(bins: int, least: int) -> np.ndarray:
    """Every set of one to four bins, none below ``least``, whose sizes add up to ``bins``, as columns of counts by bin."""
    sets = [(bins,)]
    for others in (1, 2, 3):
        sets += [(*few, bins - sum(few)) for few in combinations_with_replacement(range(least, bins), others) if bins - sum(few) >= few[-1]]
    out = np.zeros((bins + 1, len(sets)))
    for column, members in enumerate(sets):
        np.add.at(out[:, column], list(members), 1)
    return out


class _Plan:
    """Groups of sequences with equal contents; ``runs`` holds the places given to each length."""

    def __init__(self, histogram: np.ndarray) -> None:
        self.capacity = len(histogram) - 1
        self.left = histogram.astype(np.int64)
        self.taken = np.zeros_like(self.left)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences; sorted

    def place(self, length: int, copies: int, pieces: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.taken[length]), sequence, copies, offset))
        self.taken[length] += pieces
        self.left[length] -= pieces

    def open(self, lengths: list[int], count: int) -> None:
        offset = 0
        for length in lengths:
            self.place(length, 1, count, self.sequences, offset)
            offset += length
        if offset < self.capacity:
            insort(self.gaps, (self.capacity - offset, self.sequences, count))
        self.sequences += count

    def fill(self, length: int) -> None:
        """All pieces of a length that are left go into the smallest gaps that hold them, or into new sequences."""
        while (pieces := int(self.left[length])) > 0:
            at = bisect_left(self.gaps, (length, -1, -1))
            if at < len(self.gaps):
                gap, first, count = self.gaps.pop(at)
            else:
                copies = self.capacity // length
                gap, first, count = self.capacity, self.sequences, -(-pieces // copies)
                self.sequences += count
            copies = min(gap // length, pieces)
            used = min(count, pieces // copies)
            if used < count:
                insort(self.gaps, (gap, first + used, count - used))
            self.place(length, copies, used * copies, first, self.capacity - gap)
            if gap > copies * length:
                insort(self.gaps, (gap - copies * length, first, used))


def plan_sequences(histogram: np.ndarray) -> tuple[np.ndarray, int]:
    """Places for every piece, from the number of pieces of each length (index 0 unused).

    Returns runs (length, first piece, first sequence, copies in a sequence, offset of
    the first copy), sorted, and the number of sequences.
    """
    plan = _Plan(histogram)
    capacity = plan.capacity
    if plan.left[capacity]:
        plan.open([capacity], int(plan.left[capacity]))
    bins = min(BINS, capacity)
    edge = np.clip(np.rint(np.arange(capacity + 1) * bins / capacity).astype(int), 1, bins)
    bars = np.bincount(edge[1:], plan.left[1:], bins + 1)
    patterns = _patterns(bins, min(SHORTEST_BIN, bins))
    repeats = np.rint(non_negative_least_squares(patterns, bars)).astype(np.int64)
    members = [np.flatnonzero(edge == b) for b in range(bins + 1)]

    def exact(places: list[int]) -> list[int]:
        """Lengths from the bins ``places`` that still have pieces and fill a sequence exactly; empty if there are none."""
        for first in members[places[0]][::-1].tolist():
            chosen = [first] if plan.left[first] > 0 else []
            for place in places[1:-1] if chosen else []:
                chosen += [n for n in members[place][::-1].tolist() if plan.left[n] > chosen.count(n)][:1]
            room = capacity - sum(chosen)
            if len(chosen) == len(places) - 1 and room > 0 and plan.left[room] > chosen.count(room):
                return [*chosen, room]
        return []

    for column in np.argsort(-repeats, kind="stable")[: int((repeats > 0).sum())].tolist():
        wanted = int(repeats[column])
        places = [b for b in range(bins, 0, -1) for _ in range(int(patterns[b, column]))]
        while wanted > 0 and len(places) > 1 and (chosen := exact(places)):
            count = min(wanted, *(int(plan.left[c]) // chosen.count(c) for c in chosen))
            plan.open(chosen, count)
            wanted -= count
    for length in range(capacity, 0, -1):
        plan.fill(length)
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 5), plan.sequences


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The columns of ``cut_documents`` but ``ids``, with ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence."""
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("pieces")).collect():  # at most one row per length
        histogram[length] = n
    runs, _ = plan_sequences(histogram)
    firsts = runs[:, 0] * (1 << 40) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = runs[np.searchsorted(firsts, length * (1 << 40) + rank, "right") - 1]
            turn = rank - run[:, 1]
            sequence, offset = run[:, 2] + turn // run[:, 3], run[:, 4] + turn % run[:, 3] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    key = pieces.columns[0]
    ranked = (pieces.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth")
              .join(earlier, ["part", "length"])
              .select(key, "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("rank")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def build_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, their pieces' ``ids`` joined in order, and the ``starts`` of the pieces."""
    key = pieces.columns[0]
    whole = placed.join(pieces.select(key, "piece", "start", "ids"), [key, "piece", "start"])
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # a sequence holds at most its capacity
    return (whole.groupBy("sequence_id").agg(in_order.alias("parts"))
            .select("sequence_id", F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "").alias("digits"), F.col("parts.offset").alias("starts"))
            .select("sequence_id", F.unhex("digits").alias("ids"), "starts"))
