"""Ranked search, filter audit and curve shards against plain versions, on small tables with odd rows."""

from __future__ import annotations

import glob
import re
from collections import Counter
from itertools import permutations, product
from math import floor, log

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beanline.llm import curve_shards, filter_audit, lexical_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, `rank` string, failed string"


def _table(spark, texts, first=0):
    langs = ["en", "fr", None]
    rows = [(first + i, t, langs[i % 3], f"s{i % 5}" if i % 7 else None, len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: skewed words, repeats, empty and very long texts."""
    random = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x_y", "Big", "A#", "é"])
    out = [None, "", " \n", "w1", "w1"]
    out += [" ".join(words[np.minimum(random.geometric(0.08, random.integers(1, 400)) - 1, 65)]) for _ in range(300)]
    return out + out[40:80] + [out[50]] * 60 + ["w2 w3 " * 20000]


def _terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranked_plainly(docs, queries, most):
    terms = {k: _terms(t) for k, t in docs}
    sizes = {k: sum(c.values()) for k, c in terms.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    held = Counter(t for c in terms.values() for t in c)
    for q, text in queries:
        scores = []
        for k, c in terms.items():
            m = 50 + 50 * sizes[k] * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, k))
        yield from ((q, i + 1, k, -s) for i, (s, k) in enumerate(sorted(scores)[:most]))


def test_search_matches_scoring_every_document(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20_000)
    queries = [(1, "w50 w3 w1, w40 w7"), (2, "w1"), (3, "nothing known"), (4, "Été W2 w59 w58 w57 w0 w30 w31 w33"), (6, "w20 w21")]
    table = spark.createDataFrame([*queries, (5, None), (None, "w1")], "item_id long, text string")
    docs = _table(spark, texts).repartition(3)
    got = lexical_search.rank_documents(docs, table, most=20)
    assert sorted(map(tuple, got.collect())) == sorted(_ranked_plainly(list(enumerate(texts)), queries, 20))
    assert lexical_search.rank_documents(docs.limit(0), table).count() == lexical_search.rank_documents(docs, table.limit(0)).count() == 0


def test_pair_bounds_rule_out_documents():
    """Terms 0 and 1 never meet, so their joint bound is below the last place though the sum of both is not."""
    ranking = lexical_search.Ranking([0, 1, 2], [0], 1)
    places = [np.array(p, np.int32) for p in ([0, 1], [2, 3], [4])]
    lists = {t: (p, np.full(len(p), s, np.int64), s) for t, (p, s) in enumerate(zip(places, (6, 6, 10)))}
    ranking.search(np.arange(5), lists, np.array([6]))
    assert (ranking.keys.tolist(), ranking.scores.tolist()) == ([4], [10])
    ranking.search(np.arange(5), {t: lists[t] for t in (0, 1)}, np.array([6]))
    assert ranking.keys.tolist() == [4]


def _audited_plainly(rows, labels):
    first = {}
    for key, text, _ in rows:
        first[text or ""] = min(key, first.get(text or "", key))
    out = Counter()
    for key, text, part in rows:
        text, part = text or "", part or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": key > first[text]}
        failed = {f for f, fails in tests.items() if fails}
        quality, toxic = labels.get(key, (None, None))
        for order in permutations("ABCDE"):
            before = False
            for step, f in enumerate(order):
                at, removed = (part, "".join(order), step + 1), f in failed and not before
                out[at, "shapley", f] += 0
                for name, counted in (("kept", not before and f not in failed), ("removed", removed), ("redundant", f in failed and before), ("unique_fails", failed == {f}),
                                      ("good_lost", removed and quality == 1), ("toxic_lost", removed and toxic == 1)):
                    out[at, name] += counted
                out[part, f] += removed
                before |= f in failed
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {(*at, *(out[at, n] for n in names), out[at[0], at[1][at[2] - 1]]) for at in {k[0] for k in out if isinstance(k[0], tuple)}}


def test_audit_matches_running_every_order(spark, texts, monkeypatch):
    monkeypatch.setattr(filter_audit, "RUN_BYTES", 30_000)
    docs = _table(spark, texts, first=-50).repartition(4)
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(-50, 200)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    judged = filter_audit.judge_rows(docs)
    rows = [(r.doc_id, r.text, r.lang) for r in docs.select("doc_id", "text", "lang").collect()]
    assert set(map(tuple, filter_audit.audit_orders(judged, table).collect())) == _audited_plainly(rows, labels)
    assert filter_audit.audit_orders(filter_audit.judge_rows(docs.limit(0)), table).count() == 0


def test_repeats_need_a_smaller_id(spark):
    """Made up: an id that occurs twice with one text, and rows without an id."""
    table = spark.createDataFrame([(3, "a"), (3, "a"), (4, "a"), (None, "a"), (None, "a"), (9, "ab"), (8, "ab")], "doc_id long, text string").withColumn("lang", F.lit("en"))
    found = Counter()
    for r in filter_audit.judge_rows(table.repartition(3)).collect():
        found[r.doc_id, r.failed >= 16] += r.copies
    assert found == {(3, False): 2, (4, True): 1, (None, False): 2, (9, True): 1, (8, False): 1}


def test_trie_keeps_the_smallest_id_of_whole_texts():
    trie = filter_audit.TextTrie()
    texts = [b"", b"abc", b"abcd", b"ab", b"abc", b"b" * 1000, b"b" * 999 + b"c", b"ab"]
    nodes = [trie.insert(t, 10 - i) for i, t in enumerate(texts)]
    assert [n.least for n in nodes] == [10, 6, 8, 3, 6, 5, 4, 3]


def test_the_curve_visits_neighbours():
    for axes, bits in ((1, 4), (2, 3), (3, 2), (4, 2)):
        cells = sorted(product(range(2 ** bits), repeat=axes), key=lambda c: curve_shards.hilbert_number(c, bits))
        assert sorted(curve_shards.hilbert_number(c, bits) for c in cells) == list(range(2 ** (axes * bits)))
        assert all(sum(abs(a - b) for a, b in zip(*pair)) == 1 for pair in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(spark, texts):
    docs = _table(spark, texts)
    sharded = curve_shards.assign_shards(docs, ["source", "lang", "n_chars"], shards=7)
    rows = sharded.select("doc_id", "shard", "slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and sorted(sharded.columns) == sorted([*docs.columns, "slot"])
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert curve_shards.assign_shards(docs.limit(0), ["source", "lang"]).count() == 0


def test_filters_on_any_column_skip_most_files(spark, tmp_path):
    grid = spark.range(16 ** 3).select(*[F.shiftright("id", 4 * k).bitwiseAND(15).alias(c) for k, c in enumerate("abc")], F.col("id").alias("doc_id"))
    folder = str(tmp_path / "shards")
    curve_shards.write_shards(curve_shards.assign_shards(grid, ["a", "b", "c"], shards=64), folder)
    files = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{folder}/shard=*/*.parquet")]
    for column in "abc":
        ranges = [g.column(i).statistics for g in files for i in range(g.num_columns) if g.column(i).path_in_schema == column]
        assert sum(s.min <= 5 <= s.max for s in ranges) <= 0.4 * len(files)
