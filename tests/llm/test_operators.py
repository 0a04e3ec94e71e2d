"""Operators for training data on small tables that hold nulls, empty and long texts, repeats and clashing names."""

from __future__ import annotations

import math
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from beanline.llm import bpe, decision_list, id_files, packing, ppm, simhash, toxicity, url_rules, vector_forest, warc
from beanline.llm.runtime import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = " ".join(f"word{i % 997}" for i in range(9000))
# Made up for the tests.
TEXTS = [None, "", " \n\t", "It's  the dogs' day.\n\n", "one two three four five six", "one two three four five six", LONG, LONG + " end", "ÄÖ 漢字 é ' 'll '''s 12ab"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, rank string, `count` long")


def test_bpe_matches_the_library_and_decodes(spark, docs):
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(vocabulary), special_tokens={})
    encoded = bpe.encode_texts(docs, vocabulary)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode_ids(encoded, vocabulary).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_packing_places_every_token_once(docs):
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=512)
    placed = packing.place_pieces(pieces, capacity=512)
    rows = placed.collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert len(by_sequence) <= math.ceil(sum(r.length for r in rows) / 512) + 1
    built = packing.build_sequences(pieces, placed).collect()
    assert sum(len(r.ids) for r in built) == 4 * sum(r.length for r in rows)


def test_simhash_components_match_all_pairs(spark):
    random = np.random.default_rng(5)
    base = random.integers(0, 2 ** 63, 60)
    prints = [int(b) ^ sum(1 << int(k) for k in random.choice(63, random.integers(0, 5), replace=False)) for b in base for _ in range(5)]
    entries = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "node long, fingerprint long")
    links = simhash.near_links(entries, 4).collect()
    pairs = [(i, j) for i in range(300) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    def groups(found):
        a, b = (np.array([p[k] for p in found], np.int64) for k in (0, 1))
        return simhash.joined_groups(300, a, b).tolist()
    assert groups(links) == groups(pairs)


def test_simhash_of_odd_texts(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(6)] == [0, 0, 0, 3, 4, 4] and found[1].fingerprint == 0
    assert found[7].component_id == 6
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 3, 4, 6, 8}


def test_texts_that_share_a_key_are_judged_each(spark):
    # Made up for the test: key 5 has a near copy of text 1 and a text of its own, which 7 repeats.
    first, other = " ".join(f"a{i}" for i in range(3000)), " ".join(f"b{i}" for i in range(3000))
    near = first + " end"
    assert 0 < (simhash.fingerprint(first, 4) ^ simhash.fingerprint(near, 4)).bit_count() <= 4
    table = spark.createDataFrame([(1, first), (5, near), (5, other), (7, other)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in simhash.keep_first(table).collect()) == [(1, first), (5, other)]


def test_quality_measures_match_a_plain_count(docs):
    for r in decision_list.measure(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert tuple(r.measures)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_keep_good_documents(spark):
    rows = [(i, " ".join(f"w{i * 7 % 31}{k}" + ("###" if i % 4 == 0 else "") for k in range(30)), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = decision_list.keep_good(table.drop("quality"), table.select("doc_id", "quality"))
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4}
    assert decision_list.keep_good(table.drop("quality"), table.select("doc_id", "quality").limit(0)).count() == 400


def test_toxicity_on_held_out_rows(spark, docs):
    rows = [(i, f"plain words number{i} here" + (" rotten vilething" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 400"), table.select("doc_id", "toxic"))
    for r in toxicity.score_texts(table.where("doc_id >= 400"), model).collect():
        assert (r.score >= 0.7) == (r.doc_id % 5 == 0)
    assert toxicity.drop_toxic(docs, model).count() == len(TEXTS)
    assert toxicity.fit(docs, table.select("doc_id", "toxic").limit(0)).score("any")[0] == 0


def test_all_examples_that_tie_vote():
    examples = [(i, int(i < 12), {"vile": 1}, 0) for i in range(40)]
    score, evidence = toxicity.NearestExamples({"vile": 2.0}, examples, 0.0).score("vile")
    assert math.isclose(score, 12 / 40.5, rel_tol=0.02) and sorted(evidence) == list(range(40))


def test_the_number_of_hits_counts():
    examples = [(i, i % 2, {"vile": 8 if i % 2 else 1}, 0) for i in range(60)]
    model = toxicity.NearestExamples({"vile": 3.0}, examples, 0.0)
    assert model.score("vile")[0] < 0.1 and model.score("vile " * 8)[0] > 0.9


def test_block_search_finds_what_a_full_scan_finds():
    random = np.random.default_rng(8)
    weights = {f"t{i}": float(w) for i, w in enumerate(random.uniform(1, 6, 40))}
    def text():
        return {f"t{i}": int(random.integers(1, 9)) for i in random.choice(40, random.integers(1, 6), replace=False)}, int(random.integers(0, 500))
    model = toxicity.NearestExamples(weights, [(i, i % 2, *text()) for i in range(2000)], 0.1)
    rows = np.zeros((len(model.ids), 41))
    rows[model.rows, np.repeat(np.arange(41), np.diff(model.starts).reshape(41, -1).sum(axis=1))] = model.values
    for _ in range(50):
        counts, others = text()
        numbers, values = model.vector(counts, others)
        cosines = rows[:, numbers] @ values
        places, found = model.nearest(counts, others)
        assert np.allclose(found, np.sort(cosines)[::-1][:len(found)]) and model.sizes[places].sum() >= toxicity.NEIGHBOURS


def test_writing_without_spaces_is_read_to_its_end():
    examples = [(i, i % 2, {"vile": 4} if i % 2 else {"vile": 1}, 40) for i in range(60)]
    model = toxicity.NearestExamples({"vile": 3.0}, examples, 0.0)
    assert model.score("x" * 30 + "vilexxxx" * 4)[0] > 0.9 and model.score("x" * 50)[0] == 0


def test_globs_match_regular_expressions():
    globs = ["*.com/**", "**/a*b", "*.x.org", "**" + "c" * 70 + "*", "**"]
    texts = [b".a.com/x/y", b".a/q.com/", b".z/a12b", b".z/a1/b", b".x.org", b".q/" + b"c" * 71, b"", b".com"]
    patterns = [re.compile(re.escape(g).replace(r"\*\*", ".*").replace(r"\*", "[^/]*"), re.S) for g in globs]
    want = [next(n for n, p in enumerate(patterns) if p.fullmatch(t.decode())) for t in texts]
    assert url_rules.GlobAutomaton(globs).first_match(texts).tolist() == want


def test_archives_read_back(spark):
    rows = [(1, "http://a/é b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 3_000_000), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder, index = warc.write_archives(pages)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(folder, index).collect()}
    assert got == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (3_000_000, "response", None), None: (4, "revisit", 2)}
    place = index.where("page_id = 2").first()
    assert warc.read_record(folder, place.file, place.frame, place.offset)[1].endswith(b"\r\n\r\nsame")


@pytest.mark.parametrize("count", [1, 63, 5000, 70_000])
def test_id_coder_round_trip(count):
    random = np.random.default_rng(count)
    for ids in (random.integers(0, 49_408, count), np.minimum(random.zipf(1.3, count), 49_407), np.full(count, 49_407)):
        assert (id_files.expand(count, *id_files.compress(ids, 49_408), 49_408) == ids).all()


def test_damaged_id_block_is_refused():
    block = bytearray(id_files.format_block([1], [500], np.arange(500), 1000))
    block[-200] ^= 255
    with pytest.raises(ValueError):
        id_files.parse_block(bytes(block), 1000)


def test_numbers_reuse_the_ids_of_their_digits():
    asked = []

    def merge(piece):
        asked.append(piece)
        return [SimpleNamespace(id=int(piece))]

    known = id_files._Known(SimpleNamespace(model=SimpleNamespace(tokenize=merge)))
    numbers = [str(n) for n in range(300)]
    assert b"".join(known[n] for n in numbers) == np.array([int(d) for d in "".join(numbers)], "<u4").tobytes()
    assert sorted(asked) == list("0123456789")


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((40, 16))
    vectors = [(c + random.standard_normal(16) * 0.08).tolist() for c in centres for _ in range(20)]
    vectors += [vectors[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = np.array(vectors[:801]) / np.linalg.norm(vectors[:801], axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in vector_forest.near_vectors(table).collect()}
    links = np.array([got[i].n_links for i in range(801)])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(801, 805))


def test_leaves_stay_small_beyond_the_sample():
    """A sample of one vector in 400: the tree's own leaves would hold thousands."""
    random = np.random.default_rng(3)
    vectors = random.standard_normal((40_000, 32))
    vectors[20_000:] = vectors[:20_000] + random.standard_normal((20_000, 32)) * 0.15
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.flatnonzero((vectors[:20_000] * vectors[20_000:]).sum(axis=1) >= 0.95)
    met, sizes = np.zeros(20_000, bool), []
    for seed in range(vector_forest.TREES):
        tree = vector_forest.Tree(vectors[::400], len(vectors), 0.95, seed)
        rows, leaves = tree.leaves(vectors)
        assert leaves.max() < tree.size and len(np.unique(rows)) == len(vectors)
        sizes += np.unique(leaves, return_counts=True)[1].tolist()
        places = set(zip(rows.tolist(), leaves.tolist()))
        met[[r for r, leaf in places if r < 20_000 and (r + 20_000, leaf) in places]] = True
    assert np.mean(sizes) < 2 * vector_forest.LEAF_ROWS and max(sizes) < 10 * vector_forest.LEAF_ROWS
    assert len(near) > 1000 and met[near].mean() >= 0.9


def test_vectors_of_every_length_link(spark, monkeypatch):
    vectors = [[1.0, float(i)] for i in range(30)] + [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01], [3.0, -1.0, 0.0], [5.0], [7.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    for sample in (vector_forest.SAMPLE_ROWS, 1):
        monkeypatch.setattr(vector_forest, "SAMPLE_ROWS", sample)
        got = {r.vec_id: (r.n_links, r.component_id) for r in vector_forest.near_vectors(table).collect() if r.vec_id >= 30}
        assert got == {30: (1, 30), 31: (1, 30), 32: (0, 32), 33: (1, 33), 34: (1, 33)}


def test_language_model_scores(docs):
    got = {r.doc_id: r for r in ppm.score_texts(docs, F.col("doc_id") != 5).collect()}
    tokens = {i: [*("".join(c.lower() if c < "\x80" else c for c in t or "").split()), None] for i, t in enumerate(TEXTS)}
    counts = Counter(t for i, ts in tokens.items() if i != 5 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in ts)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ts), len(ts), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0


def test_rare_contexts_count_in_a_large_corpus(spark):
    # Made up for the test: one rare word in four million bytes of a common one.
    texts = ["common " * 600_000, "xylograph", "xylograph", "hpargolyx"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in ppm.score_texts(table, F.col("doc_id") < 2).collect()}
    runs = [np.unique(ppm._strings([ppm._lines(t)]), return_counts=True) for t in texts[:2]]
    trie = ppm.ContextTrie(ppm.count_endings(*ppm._merge(runs), range(1, ppm.LONGEST + 1)))
    for i in (1, 2, 3):
        assert math.isclose(got[i], trie.log_probability(ppm._strings([ppm._lines(texts[i])])).sum(), rel_tol=1e-5)
    assert got[2] > got[3] + 10


def test_context_probabilities_add_up():
    strings, n = np.unique(ppm._strings([b"the cat sat on the mat\n" * 20]), return_counts=True)
    levels = {}
    for length in range(1, ppm.LONGEST + 1):
        kept, place = np.unique(strings & np.uint64((1 << 8 * length) - 1), return_inverse=True)
        levels[length] = (kept, np.bincount(place, n).astype(np.int64))
    trie = ppm.ContextTrie(levels)
    for context in (b"e cat", b"zzzzz", b"on th"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose((10 ** trie.log_probability(every)).sum(), 1, rel_tol=1e-9)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.place_pieces(packing.cut_documents(none, tokenizer_file("byte_bpe_50k.json"))).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert ppm.score_texts(none, F.lit(True)).count() == 0
    assert vector_forest.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    folder, symbols, blocks = id_files.write_ids(none, tokenizer_file("word_bpe_49k.json"))
    assert id_files.read_ids(folder, symbols, blocks).count() == 0
    folder, index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archives(folder, index).count() == 0
