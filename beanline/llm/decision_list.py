"""Document quality by a learned decision list, in DataFrame functions throughout.

Each text is measured once: words, symbols, repeated lines and repeated passages.
Rules are then learned one after the other from labelled rows (sequential covering).
A rule starts empty and grows by the threshold test that gains most in telling poor
documents from good ones; on rows held back from growing it is pruned to its best
beginning, and it is accepted only if it is precise there too. Rows that it covers are
set aside, and the next rule learns from the rest. The result is an ordered list of
conditions that becomes one Spark expression.

The driver sees only counts per feature and threshold. Null and empty texts have all
measures zero. Repeated rows are measured each. Without labelled rows the list is
empty and keeps every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beanline.llm.runtime import WHITESPACE_CLASS
from beanline.session import stage_table

WINDOW = 5
MOST_RULES = 8
MOST_TESTS = 3
LEAST_PRECISION = 0.95
LEAST_COVERED = 0.002
QUANTILES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 0.99)


@dataclass(frozen=True)
class Test:
    feature: str
    at_least: bool
    threshold: float

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value >= F.lit(self.threshold) if self.at_least else value < F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


def measure(docs: DataFrame, text: str = "text", out: str = "measures") -> DataFrame:
    """Add ``out``, a struct of the text's measures, to the rows of ``docs``.

    ``n_repeat_words`` counts the words that lie in a five-word window found twice or
    more in the text; windows are compared by a 64-bit hash.
    """
    words = F.array_remove(F.split(F.col("__text"), WHITESPACE_CLASS + "+"), "")
    lines = F.filter(F.split(F.col("__text"), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    size, codes, windows = F.size("__words"), F.col("__codes"), F.col("__windows")
    hashes = F.when(size >= WINDOW, F.transform(F.sequence(F.lit(0), size - WINDOW), lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(WINDOW)])))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    ordered = F.when(repeats, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    order = F.col("__order")
    found = F.filter(order, lambda e, k: (e["h"] == F.get(order, k + 1)["h"]) | (F.when(k > 0, e["h"] == F.get(order, k - 1)["h"])))
    starts = F.col("__starts")
    covered = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))

    def count(column: Column) -> Column:
        return column.cast("bigint")

    measures = F.struct(
        count(size).alias("n_words"),
        count(F.length(F.array_join("__words", ""))).alias("word_chars"),
        count(F.size(F.split(F.col("__text"), r"[#*$%&|<>]", -1)) - 1).alias("n_symbols"),
        count(F.size("__lines") - F.size(F.array_distinct("__lines"))).alias("n_dup_lines"),
        count(F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0))).alias("n_repeat_words"),
        count(F.size("__lines")).alias("n_lines"),
        count(F.size(F.split(F.col("__text"), r"[!?]", -1)) - 1).alias("n_marks"),
    )
    return (docs.withColumn("__text", F.coalesce(F.col(text).cast("string"), F.lit("")))
            .withColumns({"__words": words, "__lines": lines})
            .withColumn("__codes", F.transform("__words", lambda w: F.xxhash64(w)))
            .withColumn("__windows", hashes)
            .withColumn("__order", ordered)
            .withColumn("__starts", F.sort_array(F.transform(found, lambda e: e["i"])))
            .withColumn(out, measures)
            .drop("__text", "__words", "__lines", "__codes", "__windows", "__order", "__starts"))


def features(measures: str = "measures") -> dict[str, Column]:
    """What the rules test: measures in proportion to the text's length."""
    def share(part: str, whole: str) -> Column:
        return F.col(f"{measures}.{part}") / F.greatest(F.col(f"{measures}.{whole}"), F.lit(1))

    return {
        "letters_per_word": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "marks_per_word": share("n_marks", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """Information gained about poor rows by going from ``p0`` poor and ``n0`` good rows to ``p`` and ``n``."""
    return p * (log2(p / (p + n)) - log2(p0 / (p0 + n0))) if p else 0.0


def learn_rules(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                measures: str = "measures") -> list[list[Test]]:
    """Rules for poor documents (``label`` 0), each a list of tests that must all hold, in the order they apply."""
    names = list(features(measures))
    poor = labels.where(F.col(label).isNotNull()).groupBy(key).agg((F.min(label) == 0).cast("int").alias("__poor"))
    values = measured.select(key, *[c.alias(f"f_{n}") for n, c in features(measures).items()])
    known = stage_table(values.join(poor, key).withColumn("held", F.pmod(F.xxhash64(F.col(key)), F.lit(3)) == 0), "labelled-measures")
    value = {n: F.col(f"f_{n}") for n in names}
    quantiles = F.array(*map(F.lit, QUANTILES))
    points = known.groupBy("__poor").agg(*[F.percentile_approx(value[n], quantiles, F.lit(1000)).alias(n) for n in names]).collect()
    limits = {n: sorted({x for row in points for x in row[n]}) for n in names}

    def bucket(name: str) -> Column:
        reached = F.filter(F.array(*map(F.lit, limits[name])), lambda threshold: threshold <= value[name])
        return F.struct(F.lit(name).alias("feature"), F.size(reached).alias("bucket"))

    buckets = F.array(*[bucket(n) for n in names if limits[n]]) if points else None

    def covered(rule: list[Test]) -> Column:
        return reduce(lambda a, b: a & b, [t.column(value) for t in rule], F.lit(True))

    def grow(rows: DataFrame) -> list[Test]:
        rule: list[Test] = []
        while len(rule) < MOST_TESTS:
            counts = (rows.where(covered(rule)).select("__poor", F.explode(buckets).alias("at"))
                      .groupBy("at.feature", "at.bucket").agg(F.sum("__poor").alias("p"), F.count(F.lit(1)).alias("n")).collect())
            of = {n: [(r["bucket"], r["p"], r["n"] - r["p"]) for r in counts if r["feature"] == n] for n in names}
            p0, n0 = (sum(r[k] for r in of[names[0]]) for k in (1, 2))
            if not p0 or not n0:
                return rule
            options = []
            for n in names:
                for i, threshold in enumerate(limits[n]):
                    for at_least in (True, False):
                        side = [r for r in of[n] if (r[0] > i) == at_least]
                        p, good = sum(r[1] for r in side), sum(r[2] for r in side)
                        options.append((_gain(p, good, p0, n0), n, at_least, threshold))
            best = max(options, default=(0.0,))
            if best[0] <= 1e-9:
                return rule
            rule.append(Test(*best[1:]))
        return rule

    rules: list[list[Test]] = []
    rest = known
    while points and len(rules) < MOST_RULES:
        rule = grow(rest.where("NOT held"))
        if not rule:
            break
        beginnings = [rule[:k] for k in range(1, len(rule) + 1)]
        tallies = rest.where("held").agg(F.count(F.lit(1)).alias("rows"), *[
            F.coalesce(F.sum(F.when(covered(b), x)), F.lit(0)).alias(f"{name}{k}") for k, b in enumerate(beginnings) for name, x in (("p", F.col("__poor")), ("n", 1 - F.col("__poor")))]).first()
        worth = [((tallies[f"p{k}"] - tallies[f"n{k}"]) / max(1, tallies[f"p{k}"] + tallies[f"n{k}"]), -k) for k in range(len(beginnings))]
        best = -max(worth)[1]
        p, n = tallies[f"p{best}"], tallies[f"n{best}"]
        if p < max(1, LEAST_COVERED * tallies["rows"]) or p < LEAST_PRECISION * (p + n):
            break
        rules.append(beginnings[best])
        rest = rest.where(~covered(beginnings[best]))
    return rules


def verdict(rules: list[list[Test]], measures: str = "measures") -> Column:
    """True for documents that no rule calls poor."""
    value, out = features(measures), None
    for rule in rules:
        condition = reduce(lambda a, b: a & b, [t.column(value) for t in rule])
        out = F.when(condition, F.lit(False)) if out is None else out.when(condition, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def failed_basics(measures: str = "measures") -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated passages."""
    words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (words < 10) | (100 * repeated > 20 * words)


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The rows of ``docs``, with all their columns, that pass the basic limits and the rules learned from ``labels``."""
    measured = stage_table(measure(docs, text, "__measures"), "measured-documents")
    rules = learn_rules(measured, labels, key, label, "__measures")
    return measured.where(~failed_basics("__measures") & verdict(rules, "__measures")).drop("__measures")
