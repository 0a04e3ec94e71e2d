"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without regular expressions: every code point gets a class
from a table, and whether a piece starts at a character follows from the classes
beside it. The pieces are

    's 't 're 've 'm 'll 'd  |  [space] letters  |  [space] numbers
    | [space] other symbols  |  white space before its last character  |  white space

The different pieces of a run of texts are merged by the ranks, each once and all in
one call. A text's ids are those of its pieces, one after the other.

Null texts count as empty and give no ids. Repeated rows are encoded each. Only the
key and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.llm.runtime import per_worker, text_slices

LETTER, NUMBER, OTHER, GAP, SPACE, END = range(6)


class PieceFinder:
    """Finds where the pieces of many texts start."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.classes = np.full(0x110000, OTHER, np.uint8)
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        for kind, members in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (GAP, r"\s+")):  # by the library's Unicode tables
            only = tiktoken.Encoding("class", pat_str=members, mergeable_ranks=ranks, special_tokens={})
            self.classes[np.frombuffer(only.decode(only.encode_ordinary(every)).encode("utf-32-le"), np.uint32)] = kind
        self.classes[0x20] = SPACE

    def starts(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each code point; at ``ends`` stands one that parts two texts."""
        classes = self.classes[points]
        classes[ends] = END
        before, after = np.append(np.uint8(END), classes[:-1]), np.append(classes[1:], np.uint8(END))
        in_word = classes < GAP
        starts = in_word & (classes != before) & (before != SPACE)
        # White space starts a piece after anything else, and its last character does so before a word.
        starts |= ~in_word & ((before < GAP) | (before == END) | (after < GAP) | (classes == END))
        marks = np.flatnonzero(points == 0x27)
        marks = marks[(before[marks] != OTHER) & (before[marks] != SPACE)]  # elsewhere an apostrophe is one of other symbols
        one, two = points[marks + 1], points[np.minimum(marks + 2, len(points) - 1)]
        short = marks[np.isin(one, [ord(c) for c in "stmd"])]
        long = marks[np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])]
        starts[short + 1] = starts[long + 1] = False
        starts[short + 2] = starts[long + 3] = True
        return starts

    def pieces(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """The pieces of all texts in order, an empty one after each text, and for each text the number of pieces up to its end."""
        points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        cuts = np.flatnonzero(self.starts(points, ends))
        size = np.ones(len(points), np.uint8)
        for least in (0x80, 0x800, 0x10000):
            size += points >= least
        size[ends] = 0
        contents = "".join(texts).encode()
        places = np.append((np.cumsum(size, dtype=np.int32) - size)[cuts], len(contents)).astype(np.int32)
        return pa.StringArray.from_buffers(len(cuts), pa.py_buffer(places), pa.py_buffer(contents)), np.searchsorted(cuts, ends)


def join_ids(parts: pa.StringArray, upto: np.ndarray, encode: Callable[[pa.StringArray], pa.BinaryArray]) -> list[bytes]:
    """Ids of texts from those of their parts, each different part encoded once; ``upto`` counts the parts up to a text's end."""
    coded = parts.dictionary_encode()
    _, places, contents = encode(coded.dictionary).take(coded.indices).buffers()
    ids, bounds = memoryview(contents or b""), np.frombuffer(places, np.int32)[upto].tolist()
    return [bytes(ids[a:b]) for a, b in zip([0, *bounds], bounds)]


class Encoder:
    """Byte-level BPE by ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.finder, self.gap = PieceFinder(ranks), ranks[b"\0"]
        self.merges = tiktoken.Encoding("pieces", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})

    def merge(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Ids of each piece. Zero characters part the pieces in the call; if a piece holds one itself, each is merged alone."""
        names = pieces.to_numpy(zero_copy_only=False).tolist()
        joined = "\0".join([*names, ""])
        if joined.count("\0") > len(names):
            return pa.array([np.array(self.merges._encode_single_piece(n) if n else [], np.uint32).tobytes() for n in names], pa.binary())
        ids = np.array(self.merges.encode_ordinary(joined), np.uint32)
        gaps = np.flatnonzero(ids == self.gap)
        places = np.append(0, 4 * (gaps - np.arange(len(gaps)))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(places), pa.py_buffer(ids[ids != self.gap])])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return join_ids(*self.finder.pieces(texts), self.merge)


def read_ranks(contents: bytes) -> dict[bytes, int]:
    """Ranks from a .tiktoken file, or from the JSON file of a byte-level BPE whose ids follow its merges."""
    if not contents.lstrip().startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, contents.splitlines())}
    # JSON files write bytes as printable characters: those that print stand for themselves, the rest follow from 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in json.loads(contents)["added_tokens"]}
    vocabulary = json.loads(contents)["model"]["vocab"]
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}


def encoder_for(contents: bytes) -> Encoder:
    return per_worker(("bpe", len(contents), hash(contents)), lambda: Encoder(read_ranks(contents)))


def encode_texts(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (BINARY, little-endian unsigned 32-bit integers) of every row's whole text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, run in text_slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(run)), pa.array(encoder.encode(run), pa.binary())], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(encode, f"`{key}` {kind}, ids binary")


def token_bytes(vocabulary: bytes) -> list[bytes]:
    """The bytes that each id stands for."""

    def build() -> list[bytes]:
        ranks = read_ranks(vocabulary)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        return table

    return per_worker(("tokens", len(vocabulary), hash(vocabulary)), build)


def decode_ids(encoded: DataFrame, vocabulary: bytes, key: str = "doc_id",
               describe: Callable[[np.ndarray], str] | None = None) -> DataFrame:
    """``key``, ``n_tokens``, ``decoded`` (the bytes that the ids stand for) and ``note``.

    ``note`` is what ``describe`` says of a row's ids, such as a digest; null without it.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(vocabulary).__getitem__
        for batch in batches:
            counts, texts, notes = [], [], []
            for raw in batch.column(1).to_pylist():
                ids = np.frombuffer(raw or b"", "<u4")
                counts.append(len(ids))
                texts.append(b"".join(map(token, ids.tolist())))
                notes.append(describe(ids) if describe else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(texts, pa.binary()), pa.array(notes, pa.string())], [key, "n_tokens", "decoded", "note"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(decode, f"`{key}` {kind}, n_tokens bigint, decoded binary, note string")
