"""Near-duplicate documents by SimHash fingerprints, found through an index of byte positions.

A fingerprint has eight bytes. Two fingerprints that differ in at most four bits have
at least four equal bytes in equal positions. The index therefore lists fingerprints
under three positional bytes at a time; twenty choices of three positions are enough
for any four equal positions to hold one of them. Fingerprints listed together are
tallied: those with fewer than four equal positional bytes are dropped, and the rest
are verified by their differing bits.

Equal fingerprints are one entry. A list that grows beyond ``LIST_LIMIT`` is dealt
into blocks, and every two blocks meet in a task of their own. Tasks report only the
links that join their entries into groups, never all pairs.

Null and empty texts have the fingerprint zero, which links like any other. Repeated
rows are kept. A row without an id belongs to the component of its fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.llm.runtime import text_slices
from beanline.operators.components import connected_components
from beanline.session import stage_table

SEED = 42
LIST_LIMIT = 2000


def fingerprint(text: str, size: int) -> int:
    """SimHash of the text's ``size``-word shingles, letters A-Z lower-cased; zero without words."""
    words = text.encode().lower().split()  # bytes split at space, tab, newline, \v, \f and \r only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends[min(size, len(words)) - 1:].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, last, 4096):
        votes += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > last, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, size: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (BIGINT holding the 64 bits) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t, size) for _, run in text_slices(batch.column(1).to_pylist()) for t in run]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.int64())], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(compute, f"`{key}` {kind}, fingerprint bigint")


def position_triples() -> list[tuple[int, int, int]]:
    """Twenty sets of three byte positions; any four of the eight positions hold at least one of them.

    The positions form the groups 0-2, 3-5 and 6-7. A set lies in one group, or has
    two positions in a group and one in the next.
    """
    def group(position: int) -> int:
        return position // 3

    def fits(triple: tuple[int, ...]) -> bool:
        groups = [group(p) for p in triple]
        return len(set(groups)) == 1 or any(groups.count(g) == 2 and (g + 1) % 3 in groups for g in range(3))

    return [t for t in combinations(range(8), 3) if fits(t)]


def _near_pairs(lists: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of entries of the same list within ``distance`` bits; ``lists`` is sorted."""
    low = np.uint64(0x7F7F7F7F7F7F7F7F)
    found, here, step = [], np.arange(len(lists)), 0
    while True:
        step += 1
        here = here[here + step < len(lists)]
        here = here[lists[here] == lists[here + step]]
        if not len(here):
            break
        differ = prints[here] ^ prints[here + step]
        equal_bytes = np.bitwise_count(~(((differ & low) + low) | differ | low))
        kept = equal_bytes >= 8 - distance
        near = here[kept][np.bitwise_count(differ[kept]) <= distance]
        found.append((near, near + step))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in (0, 1))


def joined_groups(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` entries, the first entry reachable through the index pairs ``a``, ``b``."""
    first = np.arange(count)
    while True:
        least = np.minimum(first[a], first[b])
        after = first.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        np.minimum.at(after, first[a], least)
        np.minimum.at(after, first[b], least)
        after = after[after]
        if (after == first).all():
            return first
        first = after


def near_links(entries: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join entries (``node``, ``fingerprint``) within ``distance`` (at most 4) bits into groups."""
    if not 0 <= distance <= 4:
        raise ValueError("the index finds fingerprints that differ in at most 4 bits")

    def part(position: int):
        return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))

    lists = F.array(*[part(x) + part(y) * 256 + part(z) * 65536 + F.lit(i << 24) for i, (x, y, z) in enumerate(position_triples())])
    listed = entries.select("node", "fingerprint", F.explode(lists).alias("list"))
    long = stage_table(listed.groupBy("list").count().where(F.col("count") > LIST_LIMIT), "long-lists")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / LIST_LIMIT).cast("int")
    dealt = (listed.join(long, "list", "left").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "fingerprint"))
    meeting = F.xxhash64("list", "low", "high").alias("meeting")
    sorted_lists = dealt.select(meeting, "node", "fingerprint").repartition("meeting").sortWithinPartitions("meeting")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for columns in _with_end(batches):
            if columns is None:
                now, rest = rest, []
            else:
                whole = [np.concatenate(pair) for pair in zip(rest, columns)]
                cut = int(np.searchsorted(whole[0], whole[0][-1])) if len(whole[0]) else 0  # the last list may go on
                now, rest = [w[:cut] for w in whole], [w[cut:] for w in whole]
            a, b = _near_pairs(now[0], now[2].view(np.uint64), distance)
            first = joined_groups(len(now[0]), a, b)
            moved = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(now[1][first[moved]]), pa.array(now[1][moved])], ["a", "b"])

    return sorted_lists.mapInArrow(link, "a bigint, b bigint")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray] | None]:
    for batch in batches:
        yield [column.to_numpy() for column in batch.columns]
    yield None


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``: the smallest key reachable through near fingerprints."""
    prints = stage_table(fingerprints(docs, size, key, text), "fingerprints")
    # The fingerprint is the node, as a key can stand for several texts.
    entries = stage_table(prints.groupBy("fingerprint").agg(F.min(key).alias("first")).withColumn("node", F.col("fingerprint")), "entries")
    links = near_links(entries.where("first IS NOT NULL"), distance)
    grouped = stage_table(entries.join(connected_components(links), "node", "left").select("fingerprint", "first", F.coalesce("component", "node").alias("component")), "groups")
    # Staged, so that Spark can deal the entries of one large component to several tasks.
    smallest = stage_table(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "smallest-keys")
    found = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(stage_table(found, "components"), "fingerprint", "left").select(key, "fingerprint", "component_id")


def keep_first(docs: DataFrame, size: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose key is the smallest of its component.

    Rows that repeat a key are judged each by its own text. Those that repeat the kept key
    in its component all stay, as do rows without a key.
    """
    found = near_duplicates(docs, size, distance, key, text)
    copy = F.col(key) != F.col("component_id")
    by_key = found.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(copy).alias("whole"), F.collect_set(F.when(copy, F.col("fingerprint"))).alias("__copies"))
    dropped = stage_table(by_key.where(F.size("__copies") > 0), "near-copies")
    mixed = stage_table(dropped.where(~F.col("whole")).select(key, "__copies"), "mixed-keys")  # with texts that stay and texts that go
    place = docs.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, copies = batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            stays = pa.array([fingerprint(t or "", size) not in c for t, c in zip(texts, copies)], pa.bool_())
            yield batch.select(list(range(batch.num_columns - 1))).filter(stays)

    judged = docs.join(mixed, key).select(*docs.columns, "__copies").mapInArrow(judge, docs.schema)
    return docs.join(dropped, key, "left_anti").select(docs.columns).unionByName(judged)
