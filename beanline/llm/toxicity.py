"""Toxicity scores from the nearest labelled examples.

Texts are compared by their words, each taken by its beginning, which also matches
inflected and joined forms; writing without spaces is read at every character. Terms
that are much more common in toxic examples, beyond what chance explains, have a
component each in the TF-IDF vectors. All other terms together have one, as long as if
each of them counted once, so what matters is how large a part of the whole text the
telling terms are. A text's neighbours are the examples with the greatest exact cosine.
They are found in an inverted index whose examples lie in
blocks: the largest weight of each term in a block bounds every cosine there, and
blocks are opened from the highest bound down until no closed block can hold a
nearer example. Neighbours vote with their cosine as weight. The nearest ``NEIGHBOURS``
vote, and with them all examples as near as the last of these. Examples with equal
vectors are one entry of the index.

The model is fitted on at most ``TRAINING_ROWS`` labelled rows, taken in the order of
a hash of their ids, so it stays small enough to be sent to every task.

Null and empty texts, and texts without a telling term, get the rate of toxic examples
among those without one. Without labelled rows every score is zero. Repeated
rows are scored each. Label rows without a label or text are not used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beanline.session import stage_table

TRAINING_ROWS = 20_000
MOST_TERMS = 4_000
LEAST_SURPRISE = 6.0
LEAST_LIFT = 4.0
NEIGHBOURS = 15
BLOCK = 64
LONG_WORD = 30  # more characters than this are a text without spaces
SAME = 1e-9  # cosines that differ by less are equal but for rounding


def terms(text: str | None) -> list[str]:
    """The first four and six characters of every word, in lower case; a very long word counts as one from each of its characters on."""
    words = (text or "").lower().split()
    words += [w[i:i + 6] for w in words if len(w) > LONG_WORD for i in range(1, len(w) - 3)]
    return [w[:4] for w in words] + [w[:6] for w in words if len(w) > 4]


class NearestExamples:
    """TF-IDF vectors of labelled examples in a block-max inverted index."""

    def __init__(self, weights: dict[str, float], examples: list[tuple[int, int, dict[str, int], int]], rest_rate: float) -> None:
        """``examples`` have id, label, counts of terms in ``weights`` and the number of other terms."""
        self.number = {term: i for i, term in enumerate(weights)}
        self.idf = np.array(list(weights.values()), np.float64)
        self.rest_rate = rest_rate
        alike: dict[tuple, list[tuple[int, int]]] = {}
        for key, toxic, counts, others in examples:
            alike.setdefault((tuple(sorted(counts.items())), others), []).append((key, toxic))
        vectors, members = [self.vector(dict(counts), others) for counts, others in alike], list(alike.values())
        # Examples with like terms share blocks, which keeps the bounds of other blocks low.
        order = sorted(range(len(vectors)), key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1][:-1])]), members[i][0][0]))
        self.ids = [[key for key, _ in members[i]] for i in order]
        self.sizes = np.array([len(members[i]) for i in order], np.float64)
        self.toxic = np.array([sum(toxic for _, toxic in members[i]) for i in order], np.float64)
        rows = np.concatenate([np.full(len(vectors[i][0]), r) for r, i in enumerate(order)] or [np.empty(0)]).astype(np.int64)
        columns = np.concatenate([vectors[i][0] for i in order] or [np.empty(0)]).astype(np.int64)
        values = np.concatenate([vectors[i][1] for i in order] or [np.empty(0)])
        blocks = -(-len(order) // BLOCK)
        self.block_max = np.zeros((len(weights) + 1, blocks))
        np.maximum.at(self.block_max, (columns, rows // BLOCK), values)
        by_list = np.lexsort((rows, rows // BLOCK, columns))
        self.rows, self.values = rows[by_list], values[by_list]
        lists = columns[by_list] * max(blocks, 1) + self.rows // BLOCK
        self.starts = np.searchsorted(lists, np.arange((len(weights) + 1) * max(blocks, 1) + 1))

    def vector(self, counts: dict[str, int], others: int) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit-length TF-IDF weights; the last is the rest of the text."""
        numbers = np.array([self.number[t] for t in counts], np.int64)
        weights = np.array(list(counts.values()), np.float64) * self.idf[numbers]
        numbers, weights = np.append(numbers, len(self.idf)), np.append(weights, np.sqrt(1 + others))
        return numbers, weights / np.sqrt((weights ** 2).sum())

    def nearest(self, counts: dict[str, int], others: int, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the entries with the ``k`` nearest examples and all that tie with the last, nearest first."""
        numbers, weights = self.vector(counts, others)
        bounds = weights @ self.block_max[numbers]
        places, cosines, last = np.empty(0, np.int64), np.empty(0), 0.0
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or bounds[block] < last - SAME:
                break
            sums = np.zeros(BLOCK)
            for number, weight in zip(numbers.tolist(), weights.tolist()):
                at = number * self.block_max.shape[1] + block
                a, b = self.starts[at], self.starts[at + 1]
                sums[self.rows[a:b] - block * BLOCK] += weight * self.values[a:b]
            hit = np.flatnonzero(sums)
            places, cosines = np.concatenate([places, hit + block * BLOCK]), np.concatenate([cosines, sums[hit]])
            best = np.lexsort((places, -cosines))
            places, cosines = places[best], cosines[best]
            enough = np.flatnonzero(np.cumsum(self.sizes[places]) >= k)
            if len(enough):
                last = cosines[enough[0]]
                places, cosines = places[cosines >= last - SAME], cosines[cosines >= last - SAME]
        return places, cosines

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Share of toxic votes (0 to 1) and the ids of the nearest examples."""
        found = terms(text)
        counts = Counter(t for t in found if t in self.number)
        places, cosines = self.nearest(counts, len(found) - counts.total()) if counts and len(self.ids) else ([], [])
        if not len(places):
            return self.rest_rate, []
        # Half a vote for the rate elsewhere keeps a few faint neighbours from deciding alone.
        votes = float(cosines @ self.toxic[places]) + 0.5 * self.rest_rate
        return votes / (float(cosines @ self.sizes[places]) + 0.5), [key for place in places.tolist() for key in self.ids[place]]


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, key: str = "doc_id",
        text: str = "text", label: str = "toxic") -> NearestExamples:
    """Fit on the labelled rows of ``docs`` that meet ``usable`` (a condition on ``labels``)."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    known = known if usable is None else known.where(usable)
    known = known.groupBy(key).agg(F.max(label).cast("int").alias("__toxic"))
    sample = stage_table(known.orderBy(F.xxhash64(key), key).limit(TRAINING_ROWS), "toxicity-sample")
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    sample = F.broadcast(sample.select(F.col(key).cast("bigint").alias("id"), F.col("__toxic").alias("toxic")))
    train = stage_table(rows.join(sample, "id"), "toxicity-examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = set(terms(text))
                every.update(found)
                if label:
                    toxic.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(every), pa.string()), pa.array(every.values(), pa.int64()), pa.array([toxic[t] for t in every], pa.int64())], ["term", "rows", "toxic"])

    total, bad = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not bad:
        return NearestExamples({}, [], 0.0)
    counted = train.select("text", "toxic").mapInArrow(count, "term string, rows bigint, toxic bigint")
    lift = (F.col("toxic") / F.lit(bad)) / ((F.col("rows") - F.col("toxic") + 0.5) / F.lit(total - bad + 1))
    expected = F.col("rows") * F.lit(bad / total)
    surprise = (F.col("toxic") - expected) / F.sqrt(expected)  # standard deviations above chance
    kept = (counted.groupBy("term").agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic"))
            .where((surprise >= LEAST_SURPRISE) & (lift >= LEAST_LIFT))
            .orderBy(F.desc("toxic"), "term").limit(MOST_TERMS).collect())
    weights = {r["term"]: float(np.log((1 + total) / (1 + r["rows"])) + 1) for r in sorted(kept, key=lambda r: r["term"])}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(text) for text in batch.column(1).to_pylist()]
            known = [Counter(t for t in f if t in weights) for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([list(c.items()) for c in known], pa.map_(pa.string(), pa.int64())),
                                              pa.array([len(f) - c.total() for f, c in zip(found, known)], pa.int64())], ["id", "toxic", "terms", "others"])

    rows = train.select("id", "text", "toxic").mapInArrow(vectors, "id bigint, toxic int, terms map<string,bigint>, others bigint").collect()  # at most TRAINING_ROWS
    with_terms = sorted(((r["id"], r["toxic"], r["terms"], r["others"]) for r in rows if r["terms"]), key=lambda r: r[0])
    without = [r["toxic"] for r in rows if not r["terms"]]
    return NearestExamples(weights, with_terms, (sum(without) + 0.5 * bad / total) / (len(without) + 0.5))


def score_texts(docs: DataFrame, model: NearestExamples, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``evidence``: the ids of the nearest examples."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [model.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], pa.list_(pa.int64()))], [key, "score", "evidence"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(score, f"`{key}` {kind}, score double, evidence array<bigint>")


def drop_toxic(docs: DataFrame, model: NearestExamples, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``threshold``."""
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t)[0] < threshold for t in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
