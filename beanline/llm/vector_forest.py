"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the space by the median along a random direction, again and again,
until a leaf holds few vectors or only near ones. Vectors close to a split go to both
sides. The trees are fitted on at most ``SAMPLE_ROWS`` vectors. Where the table is so
large that the last leaves of the sample would still hold too many vectors, they are
split on along directions that all leaves of a tree share, so leaves stay small at any
size. Every vector is then sent down every tree. Vectors meet in their common leaves, and each pair is compared
once, in the first leaf that both share, by the cosine in double precision.

Equal vectors are one entry with a number of copies. A leaf with more than
``LEAF_LIMIT`` entries is dealt into blocks, and every two blocks meet in a task of
their own. Tasks report link counts and the links that join entries into groups,
never all pairs.

Vectors of each length have a forest of their own. A length too rare to be in the
sample has one leaf.

Vectors that are null, zero, or hold null or non-finite numbers link with nothing. Repeated ids are separate vectors
with one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.llm.simhash import joined_groups
from beanline.operators.components import connected_components
from beanline.session import stage_table

SAMPLE_ROWS = 20_000
TREES = 10
LEAF_ROWS = 400
LEAST_SAMPLE = 8.0  # sample rows that a median needs
LEAF_LIMIT = 2_000
OVERLAP = 0.01


class Tree:
    """Random splits; node i has the children 2i + 1 and 2i + 2 of a list of nodes."""

    def __init__(self, sample: np.ndarray, rows: int, near: float, seed: int) -> None:
        self.random, self.near = np.random.default_rng(seed), near
        each = max(1, rows) / len(sample)
        self.least = max(LEAST_SAMPLE, LEAF_ROWS / each)
        self.nodes: list[tuple[np.ndarray, float, int, int] | None] = []
        finer = self.random.standard_normal((math.ceil(math.log2(max(1.0, LEAST_SAMPLE * each / LEAF_ROWS))), sample.shape[1]))
        self.finer = finer / np.linalg.norm(finer, axis=1, keepdims=True)
        self.middles: dict[int, np.ndarray] = {}  # of leaves that are split further
        self._split(sample)

    def _split(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        if len(members) <= self.least and not len(self.finer):
            return at
        centre = members.mean(axis=0)
        if (members @ centre).min() >= self.near * max(1e-12, float(np.linalg.norm(centre))):
            return at  # all are near each other: splitting would only part duplicates
        if len(members) <= self.least:
            self.middles[at] = np.median(members @ self.finer.T, axis=0)
            return at
        direction = self.random.standard_normal(members.shape[1])
        direction /= np.linalg.norm(direction)
        along = members @ direction
        middle = float(np.median(along))
        left, right = members[along < middle], members[along >= middle]
        if len(left) and len(right):
            self.nodes[at] = (direction, middle, self._split(left), self._split(right))
        return at

    @property
    def size(self) -> int:
        """Leaves are numbered below this."""
        return len(self.nodes) << len(self.finer)

    def _finer(self, at: int, members: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of one leaf and the parts of it that they reach."""
        leaf = np.full(len(members), at << len(self.finer))
        if at in self.middles:
            along, of = vectors[members] @ self.finer.T - self.middles[at], np.arange(len(members))
            for level in range(len(self.finer)):
                low, high = along[of, level] < OVERLAP, along[of, level] >= -OVERLAP
                of, leaf = np.concatenate([of[low], of[high]]), np.concatenate([leaf[low], leaf[high] | 1 << level])
            members = members[of]
        return members, leaf

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they reach; a row near a split reaches leaves on both sides."""
        rows, found, waiting = [], [], [(0, np.arange(len(vectors)))]
        while waiting:
            at, members = waiting.pop()
            node = self.nodes[at]
            if node is None:
                for out, part in zip((rows, found), self._finer(at, members, vectors)):
                    out.append(part)
            elif len(members):
                direction, middle, left, right = node
                along = vectors[members] @ direction - middle
                waiting += [(left, members[along < OVERLAP]), (right, members[along >= -OVERLAP])]
        return np.concatenate(rows), np.concatenate(found)


def _unit(raw: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``node`` and ``raw`` (64-bit floats) of vectors that can link."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.array(v, np.float64).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary())], ["node", "raw"])

    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull()).where(finite & F.exists(numbers, lambda x: x != 0))
    return usable.select(F.col(key).cast("bigint").alias("node"), numbers.alias("v")).mapInArrow(pack, "node bigint, raw binary")


def near_vectors(vectors: DataFrame, near: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links`` (other vectors with a cosine of ``near`` or more) and ``component_id`` for every vector."""
    packed = stage_table(_usable(vectors, key, vector), "vectors")
    entries = stage_table(packed.groupBy("raw").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies")), "vector-entries")
    rows = {r["width"]: r["count"] for r in entries.groupBy(F.length("raw").alias("width")).count().collect()}
    samples: dict[int, list[bytes]] = {}
    for r in entries.orderBy(F.xxhash64("raw"), "node").limit(SAMPLE_ROWS).select("raw").collect():
        samples.setdefault(len(r["raw"]), []).append(r["raw"])
    forests = {width: [Tree(_unit(sample), rows[width], near, seed) for seed in range(TREES)] for width, sample in samples.items()}

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(raw) for raw in batch.column(0).to_pylist()], np.int64)
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                units, trees = _unit(part.column(0).to_pylist()), forests.get(width, [])
                firsts = np.cumsum([0, *[t.size for t in trees]]).tolist()
                found = [(r, leaf + first) for tree, first in zip(trees, firsts) for r, leaf in [tree.leaves(units)]]
                found = found or [(np.arange(len(part)), np.zeros(len(part), np.int64))]
                members, leaves = (np.concatenate([f[i] for f in found]) for i in (0, 1))
                order = np.lexsort((leaves, members))
                cuts = np.searchsorted(members[order], np.arange(len(part) + 1))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(leaves[order], pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(list(units), pa.list_(pa.float64())), part.column(1), part.column(2), lists], ["unit", "node", "copies", "leaves"])

    placed = stage_table(entries.select("raw", "node", "copies").mapInArrow(descend, "unit array<double>, node bigint, copies bigint, leaves array<bigint>"), "leaves")
    members = placed.withColumn("width", F.size("unit")).withColumn("leaf", F.explode("leaves"))
    long = stage_table(members.groupBy("width", "leaf").count().where(F.col("count") > LEAF_LIMIT), "long-leaves")
    dealt = (members.join(long, ["width", "leaf"], "left").withColumn("blocks", F.ceil(F.coalesce("count", F.lit(1)) / LEAF_LIMIT).cast("int"))
             .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("width", "leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "unit", "leaves"))

    def compare(table: pa.Table) -> pa.Table:
        leaf, low, high = (table.column(c)[0].as_py() for c in ("leaf", "low", "high"))
        own, node, copies = (table.column(c).to_numpy() for c in ("own", "node", "copies"))
        units = np.array(table.column("unit").to_pylist())
        listed = table.column("leaves").to_pylist()
        earlier = [[x for x in leaves if x < leaf] for leaves in listed]
        shared = np.full((len(node), max(map(len, earlier))), -1)
        for i, leaves in enumerate(earlier):
            shared[i, :len(leaves)] = leaves
        links, a, b = np.zeros(len(node), np.int64), [], []
        for at in range(0, len(node), 256):
            i, j = np.nonzero(units[at:at + 256] @ units.T >= near)
            i += at
            across = (i < j) & ((own[i] != own[j]) | (low == high))
            i, j = i[across], j[across]
            for column in shared.T:  # pairs that share an earlier leaf are compared there
                apart = (column[i] < 0) | (shared[j] != column[i][:, None]).all(axis=1)
                i, j = i[apart], j[apart]
            links += np.bincount(i, copies[j], len(node)).astype(np.int64) + np.bincount(j, copies[i], len(node)).astype(np.int64)
            group = joined_groups(len(node), i, j)  # the links of this stretch, reduced to those that join
            moved = np.flatnonzero(group != np.arange(len(group)))
            a.append(node[group[moved]])
            b.append(node[moved])
        counted = np.flatnonzero(links)
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": np.concatenate([node[counted], a]), "b": pa.array([None] * len(counted) + b.tolist(), pa.int64()), "links": np.concatenate([links[counted], np.zeros(len(a), np.int64)])})

    found = stage_table(dealt.groupBy("width", "leaf", "low", "high").applyInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b IS NOT NULL"))
    of_entry = (entries.join(counts, "node", "left").join(groups, "node", "left")
                .select("raw", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    of_vector = packed.join(stage_table(of_entry, "vector-groups"), "raw").groupBy("node").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (vectors.select(F.col(key)).join(of_vector, F.col(key) == F.col("node"), "left")
            .select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", F.col(key)).cast("bigint").alias("component_id")))
