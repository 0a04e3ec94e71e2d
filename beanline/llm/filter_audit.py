"""What each filter of a chain removes, for every order in which the filters can run.

Every text is judged by all filters, so a row's result is a set of failed filters. The
last filter fails texts that equal the text of a smaller id. These are found with
compressed tries (radix tries): whole texts are inserted, and the end of each text
holds the smallest id that has it. That is done twice. First every task inserts its own
texts in runs, which settles repeats near each other, so that of a group of copies only
one row a run travels on. Those rows are then range-partitioned by the beginnings of
their texts, sorted, and inserted again. A beginning that holds a large share of all
bytes is lengthened until it does not. As the rows come sorted by text and id, a trie
is freed after each run, and only the last text goes on to the next; memory is bounded
by a run and the longest text.

Null texts are empty texts. Rows without an id are judged by the other filters only, and
no row repeats them. Rows that share id and text are not repeats of each other. An empty
table gives an empty audit. Only the named columns are read.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.session import stage_table

RUN_BYTES = 32_000_000
RANGE_BYTES = 256_000_000
SHORTEST = 16  # bytes of the shortest beginning; each longer one is eight times as long
LARGE_SHARE = 1024  # a beginning is large if it holds more than this part of all bytes
UPPER_CASE = bytes(range(0x41, 0x5B))
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not begin a character
MARKS = b"#$%&*|"


def failed_tests(text: bytes) -> int:
    """Bit set of failed tests: few words, few different words, many capitals, special marks."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, UPPER_CASE))
    characters = len(text.translate(None, CONTINUATION))
    marked = len(text.translate(None, MARKS)) < len(text)
    return (len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 3 * characters) << 2 | marked << 3


class Node:
    __slots__ = ("label", "children", "least", "failed", "text")

    def __init__(self, label: bytes) -> None:
        self.label, self.children, self.least = label, {}, None


class TextTrie:
    """Compressed trie of whole texts; ``least`` of a text's last node is the smallest id that has the text."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, text: bytes, key: int | None) -> Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                child = self._split(node, child, text, at)
            node, at = child, at + len(child.label)
        if key is not None and (node.least is None or key < node.least):
            node.least = key
        return node

    @staticmethod
    def _split(node: Node, child: Node, text: bytes, at: int) -> Node:
        """Cut the child's label where the text leaves it, and return the node of the common part."""
        same, label = 0, child.label
        end = min(len(label), len(text) - at)
        while same < end:
            middle = (same + end + 1) // 2
            if text.startswith(label[same:middle], at + same):
                same = middle
            else:
                end = middle - 1
        upper = node.children[label[0]] = Node(label[:same])
        child.label = label[same:]
        upper.children[child.label[0]] = child
        return upper


def _beginnings(text: bytes) -> list[int]:
    """Hashes of ever longer beginnings, the last being the whole text."""
    size, out = SHORTEST, []
    while not out or size < 8 * len(text):
        out.append(xxhash.xxh64_intdigest(text[:size]) - (1 << 63))
        size *= 8
    return out


SCHEMA = pa.schema([("key", pa.int64()), ("part", pa.string()), ("failed", pa.int32()), ("copies", pa.int64()),
                    ("text", pa.binary()), ("size", pa.int64()), ("beginnings", pa.list_(pa.int64()))])
SCHEMA_DDL = "key bigint, part string, failed int, copies bigint, text binary, size bigint, beginnings array<bigint>"


def _mark_repeats(trie: TextTrie, rows: list[tuple], repeat: int, tests: Callable[[bytes], int] | None) -> Iterator[pa.RecordBatch]:
    """Insert the rows (key, part, text, failed, copies) of a run into ``trie`` and yield them marked.

    With ``tests`` the texts are judged, and the first rows of each text keep it to be
    compared with other runs.
    """
    found: Counter[tuple] = Counter()
    for key, part, text, failed, copies in rows:
        node = trie.insert(text, key)
        if not hasattr(node, "text"):
            node.text, node.failed = text, tests(text) if tests else failed
        found[node, key, part] += copies
    out, size = [], 0
    for (node, key, part), copies in found.items():
        repeated = key is not None and key > node.least
        on = tests is not None and key is not None and not repeated
        out.append((key, part, node.failed | repeat * repeated, copies, node.text if on else None, len(node.text), _beginnings(node.text) if on else None))
        size += len(node.text) if on else 0
        if len(out) >= 10_000 or size >= 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), SCHEMA)], schema=SCHEMA)
            out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), SCHEMA)], schema=SCHEMA)


def judge_rows(docs: DataFrame, tests: Callable[[bytes], int] = failed_tests, repeat: int = 16, key: str = "doc_id",
               part: str = "lang", text: str = "text") -> DataFrame:
    """``key``, ``part``, ``failed`` (bit set of failed filters; ``repeat`` for repeated texts) and the number of such ``copies``."""

    def runs(batches: Iterator[pa.RecordBatch], judge: Callable[[bytes], int] | None) -> Iterator[pa.RecordBatch]:
        trie, rows, size = TextTrie(), [], 0
        for batch in batches:
            for i in range(len(batch)):
                rows.append(tuple(c[i].as_py() for c in batch.columns))
                size += len(rows[-1][2]) + 100
                if size >= RUN_BYTES:
                    yield from _mark_repeats(trie, rows, repeat, judge)
                    last = rows[-1][2]
                    least, trie, rows, size = trie.insert(last, None).least, TextTrie(), [], 0
                    if judge is None:  # sorted rows: only the last text can go on
                        trie.insert(last, least)
        if rows:
            yield from _mark_repeats(trie, rows, repeat, judge)

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"), F.lit(0).alias("failed"), F.lit(1).cast("bigint").alias("copies"))
    judged = stage_table(rows.mapInArrow(lambda batches: runs(batches, tests), SCHEMA_DDL), "judged-texts")
    open_rows = judged.where("text IS NOT NULL")
    total = open_rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # At most LARGE_SHARE beginnings of each length can be large.
    large = (open_rows.select("size", F.posexplode("beginnings").alias("level", "beginning")).groupBy("level", "beginning")
             .agg(F.sum("size").alias("size")).where(F.col("size") * LARGE_SHARE > total).collect())
    length = F.lit(SHORTEST)
    for level in sorted({r["level"] for r in large}):
        found = F.get("beginnings", F.lit(level)).isin([r["beginning"] for r in large if r["level"] == level])
        length = F.when(found, F.lit(min(SHORTEST * 8 ** (level + 1), 2 ** 31 - 1))).otherwise(length)
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = [total // RANGE_BYTES] if total // RANGE_BYTES > least else []
    ranged = open_rows.withColumn("beginning", F.substring("text", F.lit(1), length)).repartitionByRange(*ranges, "beginning").sortWithinPartitions("text", "key")
    settled = ranged.select("key", "part", "text", "failed", "copies").mapInArrow(lambda batches: runs(batches, None), SCHEMA_DDL)
    names = ("key", "part", "failed", "copies")
    return judged.where("text IS NULL").select(*names).unionByName(settled.select(*names)).withColumnsRenamed({"key": key, "part": part})


def audit_orders(judged: DataFrame, labels: DataFrame, filters: str = "ABCDE", key: str = "doc_id", part: str = "lang") -> DataFrame:
    """Counts for each part, order of the filters and step; the filter at place k of ``filters`` has bit k of ``failed``.

    ``labels`` has ``quality`` and ``toxic`` by ``key``; of repeated labels the greater counts.
    """
    marks = stage_table(labels.where(F.col(key).isNotNull()).groupBy(key).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")), "labels")
    count = F.col("copies")
    masks = judged.join(marks, key, "left").groupBy(part, "failed").agg(
        F.sum("copies").alias("copies"), *[F.coalesce(F.sum(F.when(F.col(m), count)), F.lit(0)).alias(m) for m in ("good", "toxic")])
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": 1 << filters.index(name), "earlier": sum(1 << filters.index(f) for f in order[:k])}
             for order in permutations(filters) for k, name in enumerate(order)]
    orders = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")
    own, earlier, failed = F.col("own"), F.col("earlier"), F.col("failed")
    fails, before = failed.bitwiseAND(own) != 0, failed.bitwiseAND(earlier) != 0
    # Of the orders, the filter comes first among a row's failed filters in an equal share for each of them.
    first = F.lit(len(steps) // len(filters)) / F.greatest(F.bit_count("failed"), F.lit(1))
    counts = {
        "kept": (~fails & ~before, count), "removed": (fails & ~before, count), "redundant": (fails & before, count),
        "unique_fails": (failed == own, count), "good_lost": (fails & ~before, F.col("good")), "toxic_lost": (fails & ~before, F.col("toxic")),
        "shapley": (fails, count * first.cast("bigint")),
    }
    return masks.select("*", F.inline(orders)).groupBy(F.col(part).alias("part"), "filter_order", "step").agg(
        *[F.coalesce(F.sum(F.when(c, n)), F.lit(0)).alias(name) for name, (c, n) in counts.items()])
