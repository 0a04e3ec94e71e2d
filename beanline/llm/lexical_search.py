"""Exact best documents for each query by summed term weights, skipping with bounds on term pairs.

The documents are staged as blocks of an inverted index over the queries' terms. Once
the counts over all documents are known, each block gets every term's impacts (what an
occurrence adds to a score) with their maximum, and for pairs of terms the greatest sum
of both in one document, which is often less than the two maxima together. A query adds
these bounds up from its commonest terms on. Documents that hold only terms whose bound
stays below the query's current last place can't enter the ranking, so they are never
looked at; the others are dropped as soon as what is left can't lift them. Whole blocks
are skipped in the same way. Each task keeps its best documents across all its blocks,
so the bounds tighten as it goes, and returns at most ``most`` rows a query.

Terms are runs of letters and digits and of all characters beyond ASCII, with A-Z in
lower case. Null and empty texts hold none. Queries are taken in groups of bounded
number. Queries that share an id are one query with the terms of all; those without
known terms, or without an id, return nothing. Documents without an id count in the
statistics but are not returned; repeated rows are ranked each. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beanline.session import stage_table

BLOCK_BYTES = 16_000_000
QUERIES_AT_ONCE = 1000
# Bytes to lower case, and all ASCII bytes that are in no term to spaces.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def index_blocks(docs: DataFrame, terms: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Blocks of documents: ``keys`` and term counts (``sizes``), and by term number the places in the block and occurrences.

    ``terms`` and ``found`` are the numbers of the block's terms and of documents that hold them.
    """

    def close(keys: list, sizes: list, held: list, places: list, times: list) -> pa.RecordBatch:
        held, places, times = np.array(held, np.int64), np.array(places, np.int32), np.array(times, np.int32)
        order = np.argsort(held, kind="stable")
        numbers, found = np.unique(held, return_counts=True)
        lists = [numbers, found, places[order], times[order]]
        return pa.RecordBatch.from_arrays([pa.array([keys], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                                           *[pa.array([x], pa.list_(t)) for x, t in zip(lists, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]],
                                          ["keys", "sizes", "terms", "found", "places", "times"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, size = ([], [], [], [], []), 0
        for batch in batches:
            for i in range(len(batch)):
                keys, sizes, held, places, times = columns
                words = terms_of(batch.column(1)[i].as_py())
                known, n = np.unique([t for t in map(terms.get, words) if t is not None], return_counts=True)
                held.extend(known.tolist())
                places.extend([len(keys)] * len(known))
                times.extend(n.tolist())
                keys.append(batch.column(0)[i].as_py())
                sizes.append(len(words))
                size += 8 * len(words) + 100
                if size >= BLOCK_BYTES:
                    yield close(*columns)
                    columns, size = ([], [], [], [], []), 0
        if columns[0]:
            yield close(*columns)

    rows = docs.select(F.col(key).cast("bigint"), F.col(text).cast("string"))
    return stage_table(rows.mapInArrow(gather, "keys array<bigint>, sizes array<bigint>, terms array<bigint>, found array<bigint>, places array<int>, times array<int>"), "search-blocks")


def add_impacts(blocks: DataFrame, weights: dict[int, int], pairs: list[tuple[int, int]], n_docs: int, n_terms: int) -> DataFrame:
    """Blocks with ``impacts`` in place of occurrences, their ``greatest`` by term, and ``joint``: the greatest sum of each of ``pairs``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys, sizes, terms, found, places, times = (c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                norm = 50 + 50 * sizes * n_docs // max(n_terms, 1)
                weight = np.repeat(np.array([weights[t] for t in terms.tolist()], np.int64), found)
                times = times.astype(np.int64)
                impacts = weight * (1_000_000_000 * times // (1000 * times + 20 * norm[places]))
                ends = np.cumsum(found)
                greatest = np.maximum.reduceat(impacts, ends - found) if len(found) else impacts
                at = {t: (e - n, e, g) for t, n, e, g in zip(terms.tolist(), found.tolist(), ends.tolist(), greatest.tolist())}
                joint, dense, last = [], np.zeros(len(sizes), np.int64), None
                for a, b in pairs:  # sorted, so the pairs of one term follow each other
                    if a not in at or b not in at:
                        joint.append(at.get(a, at.get(b, (0, 0, 0)))[2])
                        continue
                    if a != last:
                        dense[:] = 0
                        dense[places[at[a][0]:at[a][1]]] = impacts[at[a][0]:at[a][1]]
                        last = a
                    both = dense[places[at[b][0]:at[b][1]]] + impacts[at[b][0]:at[b][1]]
                    joint.append(max(at[a][2], int(both.max())))
                columns = [batch.column(0)[i].values, terms, found, places, impacts, greatest, np.array(joint, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns],
                                                 ["keys", "terms", "found", "places", "impacts", "greatest", "joint"])

    schema = "keys array<bigint>, terms array<bigint>, found array<bigint>, places array<int>, impacts array<bigint>, greatest array<bigint>, joint array<bigint>"
    return stage_table(blocks.mapInArrow(weigh, schema), "search-impacts")


class Ranking:
    """The best documents of one query so far, the greatest score first and of equal scores the smallest key."""

    def __init__(self, terms: list[int], pairs: list[int], most: int) -> None:
        self.terms, self.pairs, self.most = terms, pairs, most
        self.keys = self.scores = np.empty(0, np.int64)

    def least(self) -> int:
        """The score that a document needs to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def search(self, keys: np.ndarray, lists: dict[int, tuple[np.ndarray, np.ndarray, int]], joint: np.ndarray) -> None:
        """Take in the documents of a block; ``lists`` has places, impacts and greatest impact by term."""
        found = [lists.get(t) for t in self.terms]
        bounds = [0]  # of the first terms together: pairs count by their joint maximum
        for k, entry in enumerate(found):
            bound = bounds[-1] + (entry[2] if entry else 0)
            bounds.append(min(bound, bounds[-2] + int(joint[self.pairs[k // 2]])) if k % 2 else bound)
        least = self.least()
        if bounds[-1] < least:
            return
        idle = max(k for k, bound in enumerate(bounds) if bound < least)  # these terms alone lift nothing into the ranking
        scores = np.zeros(len(keys), np.int64)
        for entry in found[idle:]:
            if entry:
                scores[entry[0]] += entry[1]
        open_ = np.flatnonzero(scores)
        for k in range(idle, 0, -1):
            open_ = open_[scores[open_] + bounds[k] >= least]
            if found[k - 1] and len(open_):
                places, impacts, _ = found[k - 1]
                at = np.minimum(np.searchsorted(places, open_), len(places) - 1)
                scores[open_] += np.where(places[at] == open_, impacts[at], 0)
        open_ = open_[scores[open_] >= least]
        all_keys, all_scores = np.concatenate([self.keys, keys[open_]]), np.concatenate([self.scores, scores[open_]])
        best = np.lexsort((all_keys, -all_scores))[:self.most]
        self.keys, self.scores = all_keys[best], all_scores[best]


def _search_blocks(blocks: DataFrame, queries: dict[int, list[int]], pairs: dict[tuple[int, int], int], most: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = {q: Ranking(terms, [pairs[p] for p in zip(terms[::2], terms[1::2])], most) for q, terms in queries.items()}
        for batch in batches:
            for i in range(len(batch)):
                named = np.array(batch.column(0)[i].values.is_valid())
                keys, terms, found, places, impacts, greatest, joint = (c[i].values.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns)
                lists = {}
                for t, end, n, g in zip(terms.tolist(), np.cumsum(found).tolist(), found.tolist(), greatest.tolist()):
                    keep = named[places[end - n:end]]
                    lists[t] = places[end - n:end][keep], impacts[end - n:end][keep], g
                    if not keep.any():
                        del lists[t]
                for ranking in rankings.values():
                    ranking.search(keys, lists, joint)
        rows = [(q, k, s) for q, r in rankings.items() for k, s in zip(r.keys.tolist(), r.scores.tolist())]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["query", "key", "score"])

    return blocks.mapInArrow(search, "query bigint, key bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 50, key: str = "doc_id", query: str = "item_id", text: str = "text") -> DataFrame:
    """``query``, ``rank`` (from 1), ``key`` and ``score`` of each query's best documents with a score above 0."""
    queries = queries.where(F.col(query).isNotNull()).select(F.col(query).cast("bigint").alias("query"), F.col(text).cast("string").alias("text"))
    groups = queries.count() // QUERIES_AT_ONCE + 1
    ranked = [_rank_group(docs, queries.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == g), most, key, text) for g in range(groups)]
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (reduce(DataFrame.unionAll, ranked).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score"))


def _rank_group(docs: DataFrame, queries: DataFrame, most: int, key: str, text: str) -> DataFrame:
    held: dict[int, set[bytes]] = {}
    for row in queries.collect():  # about QUERIES_AT_ONCE rows
        held.setdefault(row["query"], set()).update(terms_of(row["text"]))
    terms = {t: i for i, t in enumerate(sorted(set().union(*held.values())))}
    blocks = index_blocks(docs, terms, key, text)
    sizes = blocks.select(F.explode("sizes").alias("size")).where("size > 0")
    n_docs, n_terms = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = blocks.select(F.inline(F.arrays_zip("terms", "found"))).groupBy("terms").agg(F.sum("found").alias("found")).collect()  # one row a term
    weights = {r["terms"]: floor(1000 * log((2 * n_docs + 2) / (2 * r["found"] + 1))) for r in holders}
    # The commonest terms first: their bounds stay low the longest.
    known = {q: sorted((terms[t] for t in words if terms[t] in weights), key=lambda t: (weights[t], t)) for q, words in held.items()}
    pairs = sorted({p for found in known.values() for p in zip(found[::2], found[1::2])})
    impacts = add_impacts(blocks, weights, pairs, n_docs, n_terms)
    return _search_blocks(impacts, known, {p: i for i, p in enumerate(pairs)}, most)
