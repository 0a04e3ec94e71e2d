"""Token ids, digests and addresses against the libraries' own results, on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from tokenizers import Tokenizer

from beanline.llm import bpe, id_files, packing, warc
from beanline.llm.runtime import arrow_uri, tokenizer_file

TEXTS = [None, "", "  The cats' tails,\n\n\tÄÖ 漢字 é 12ab", "word " * 3000, "The cats", "x" * 5000, "naïve café — déjà vu " * 40]


def _table(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_packed_ids_match_the_library(spark):
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    pieces = packing.cut_documents(_table(spark), tokenizer_file("byte_bpe_50k.json"), capacity=512)
    got: dict[int, list[int]] = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.get(r.doc_id, [])) and r.length <= 512
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert got == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}


def test_different_pieces_are_merged_once_in_one_call():
    encoder, merged = bpe.Encoder(bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))), []
    merge = encoder.merge
    encoder.merge = lambda pieces: merged.append(pieces.to_pylist()) or merge(pieces)
    texts = ["it's the cat's  cat", "", "''s 're\n've", "the cat é漢 1²3 ", " the cat"]
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    for more in ([], ["a zero\0 character", "\0"]):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts + more)]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts + more]
    assert len(merged) == 2 and all(len(pieces) == len(set(pieces)) for pieces in merged)


def test_filed_ids_match_the_library(spark):
    library = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    rows = id_files.read_ids(*id_files.write_ids(_table(spark), tokenizer_file("word_bpe_49k.json"))).collect()
    want, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), ids))
        start += len(ids)
    assert sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want


def test_words_match_the_library_among_other_characters():
    texts = ["It's  the\tCat's 12²½ tail", "", " 's don\u2019t stop\u2026 Stop, e\u0301t\u00e9 \u0130x", "漢字 and\x00 more\n\n", "\u00a0a\u00adb c"]
    for contents in (tokenizer_file("word_bpe_49k.json"), tokenizer_file("word_bpe_49k.json").replace(b"[\\\\p{N}]", b"[\\\\p{N}]+")):
        library = Tokenizer.from_str(contents.decode())
        found = [np.frombuffer(ids, "<u4").tolist() for ids in id_files.word_encoder(contents)(texts)]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_archived_digests_match_the_payloads(spark):
    pages = _table(spark).withColumnsRenamed({"doc_id": "page_id", "text": "html"}).selectExpr("*", "'http://a/' AS url")
    for r in warc.read_archives(*warc.write_archives(pages)).collect():
        payload = (TEXTS[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())


def test_addresses_of_object_stores():
    assert [arrow_uri(u) for u in ("s3a://b/k", "s3n://b/k", "s3://b/k", "hdfs://n/s3a://k")] == ["s3://b/k"] * 3 + ["hdfs://n/s3a://k"]
