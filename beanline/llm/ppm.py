"""Language-model scores of texts by prediction by partial matching over bytes.

The model is a trie of byte contexts learned from the training rows. A byte that was
seen after the longest known context gets its share there; otherwise the model
escapes to the next shorter context, with probability by the number of different bytes
seen, and leaves out the bytes that the longer context would have predicted. A text's
score is the sum of its bytes' log10 probabilities.

The trie keeps every byte string of the training texts, so it grows with them and never
is in one place: texts are staged in chunks, and each chunk gets the counts of its own
words and the probabilities of its own strings by joins. Strings are dealt into groups
by the three bytes before their last. All that a longer context needs is in its group,
but for the strings of up to three bytes, which are few and go to every task.

Texts are scored as lower-case (A-Z) words with one space between them and an end
mark. Null and empty texts consist of the end mark. Repeated rows are scored each.
Without training rows all bytes are equally likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beanline.session import stage_table

LONGEST = 6  # bytes of the longest string in the trie: five of context and the one that follows
SHORT = 3  # bytes of the longest string that every task knows
LEAST_GROUPS = 1024
GROUP_BYTES = 40_000_000  # compressed texts per group of strings; a task holds the strings of one group
CHUNK_BYTES = 8_000_000  # the larger, the fewer words and strings are in several chunks
SLICE_BYTES = 500_000
SORTED_BYTES = 2_000_000
END = b"\n"


def _strings(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts, the number made of it and the bytes before it (end marks before a text)."""
    pad = END * (LONGEST - 1)
    data = np.frombuffer(pad + pad.join(texts), np.uint8).astype(np.uint64)
    out = data[LONGEST - 1:].copy()
    for back in range(1, LONGEST):
        out |= data[LONGEST - 1 - back:len(data) - back] << np.uint64(8 * back)
    ends = np.cumsum([len(t) + LONGEST - 1 for t in texts]) - (LONGEST - 1)
    inside = np.ones(len(out), bool)
    for gap in range(LONGEST - 1):
        inside[ends[:-1] + gap] = False
    return out[inside]


class _Table:
    """Numbers to values in open addressing; ``find`` looks up many at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        bits = max(8, int(len(keys)).bit_length() + 1)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, np.nan)
        keys, left = keys.astype(np.uint64) + np.uint64(1), np.arange(len(keys))
        place = self._place(keys)
        while len(left):
            free = self.keys[place[left]] == 0
            self.keys[place[left[free]]] = keys[left[free]]
            mine = self.keys[place[left]] == keys[left]
            self.values[place[left[mine]]] = values[left[mine]]
            left = left[~mine]
            place[left] = (place[left] + 1) & self.mask

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values, or nan for unknown numbers."""
        keys = keys + np.uint64(1)
        place = self._place(keys)
        met = self.keys[place]
        out = np.where(met == keys, self.values[place], np.nan)
        left = np.flatnonzero((met != keys) & (met != 0))
        while len(left):
            place[left] = (place[left] + 1) & self.mask
            met = self.keys[place[left]]
            right = met == keys[left]
            out[left[right]] = self.values[place[left[right]]]
            left = left[~right & (met != 0)]
        return out


class ContextTrie:
    """Escape-smoothed byte probabilities from counted strings of one to ``LONGEST`` bytes.

    ``counted`` has the strings and counts by length, without the lengths that ``shorter`` knows.
    """

    def __init__(self, counted: dict[int, tuple[np.ndarray, np.ndarray]], shorter: ContextTrie | None = None) -> None:
        self.levels: list[tuple[_Table, _Table]] = list(shorter.levels) if shorter else []
        for length in range(len(self.levels) + 1, LONGEST + 1):
            strings, counts = counted.get(length, (np.empty(0, np.uint64), np.empty(0, np.int64)))
            if not len(strings):
                break
            contexts, context = np.unique(strings >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(context, counts), np.bincount(context)
            here = counts / (total + kinds)[context]
            # What the shorter context gives to the bytes that it need not predict any more.
            below = np.bincount(context, 10 ** self.log_probability(strings, length - 1))
            escape = np.log10(kinds / (total + kinds)) - np.log10(np.maximum(1 - below, 1e-9))
            self.levels.append((_Table(strings, np.log10(here)), _Table(contexts, escape)))

    def log_probability(self, strings: np.ndarray, longest: int = LONGEST) -> np.ndarray:
        """log10 probability of each string's last byte after up to ``longest - 1`` bytes of context."""
        out, open_ = np.zeros(len(strings)), np.arange(len(strings))
        for length in range(min(longest, len(self.levels)), 0, -1):
            known, escapes = self.levels[length - 1]
            part = strings[open_] & np.uint64((1 << 8 * length) - 1)
            found = known.find(part)
            missed = np.isnan(found)
            out[open_[~missed]] += found[~missed]
            open_ = open_[missed]
            out[open_] += np.nan_to_num(escapes.find(part[missed] >> np.uint64(8)), nan=0.0)
        out[open_] -= log10(256)
        return out


def _lines(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split()) + END


def stage_chunks(docs: DataFrame, training: Column, key: str, text: str) -> DataFrame:
    """Texts gathered into chunks of about ``CHUNK_BYTES``, one row each; ``lines`` is compressed."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rows, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            keys, used, lines = (list(c) for c in zip(*rows))
            return pa.RecordBatch.from_pylist([{"chunk": (part << 32) + number, "keys": keys, "training": used, "lines": zstandard.compress(b"".join(lines), 1)}], schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append((row[0], row[1], _lines(row[2])))
                size += len(rows[-1][2])
                if size >= CHUNK_BYTES:
                    yield close()
                    number, rows, size = number + 1, [], 0
        if rows:
            yield close()

    schema = pa.schema([("chunk", pa.int64()), ("keys", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())), ("lines", pa.binary())])
    rows = docs.select(F.col(key).cast("bigint"), F.coalesce(training, F.lit(False)), F.col(text).cast("string"))
    return stage_table(rows.mapInArrow(gather, "chunk bigint, keys array<bigint>, training array<boolean>, lines binary"), "lm-chunks")


def _split(lines: bytes) -> list[bytes]:
    """The texts of a chunk, each with its end mark."""
    return [line + END for line in zstandard.decompress(lines).split(END)[:-1]]


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def _planes(values: np.ndarray) -> bytes:
    """The numbers' bytes place by place; places that hardly change compress to little."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack(strings: np.ndarray) -> bytes:
    """Ascending numbers as their differences."""
    return _planes(np.diff(strings, prepend=np.uint64(0)))


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different strings of all parts, ascending, and the sums of their counts."""
    strings, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    if not len(strings):
        return strings, counts
    order = np.argsort(strings, kind="stable")
    strings = strings[order]
    firsts = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
    return strings[firsts], np.add.reduceat(counts[order], firsts)


def _add(parts: list[tuple[np.ndarray, np.ndarray]], strings: np.ndarray, counts: np.ndarray) -> None:
    """Append a part; once the parts after the first outgrow it, all become one."""
    parts.append((strings, counts))
    if sum(len(p[0]) for p in parts[1:]) > max(len(parts[0][0]), SLICE_BYTES):
        parts[:] = [_merge(parts)]


def count_endings(strings: np.ndarray, counts: np.ndarray, lengths: range) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length, the last bytes of the strings and how often they occur."""
    return {length: _merge([(strings & np.uint64((1 << 8 * length) - 1), counts)]) for length in lengths}


def list_strings(chunks: DataFrame, bits: int) -> DataFrame:
    """The different strings of each ``chunk`` by ``group``, with their counts in training texts.

    There are two to the power of ``bits`` groups.

    Group -1 has the counts of the training strings of ``SHORT`` bytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):  # one chunk in memory at a time
                chunk, used, lines = (c[row].as_py() for c in batch.columns)
                parts, texts = [], _split(lines)
                for learn in (True, False):
                    for run in _runs([t for t, u in zip(texts, used) if u == learn], SORTED_BYTES):
                        found, n = np.unique(_strings(run), return_counts=True)
                        _add(parts, found, n * learn)
                strings, counts = _merge(parts)
                short, n = count_endings(strings[counts > 0], counts[counts > 0], range(SHORT, SHORT + 1))[SHORT]
                group = ((strings >> np.uint64(8) & np.uint64((1 << 8 * SHORT) - 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
                rows = [(-1, _pack(short), _planes(n))]
                rows += [(int(group[part[0]]), _pack(strings[part]), _planes(counts[part])) for part in np.split(order, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows), [chunk] * len(rows)], (pa.int32(), pa.binary(), pa.binary(), pa.int64()))], ["group", "strings", "counts", "chunk"])

    return stage_table(chunks.select("chunk", "training", "lines").mapInArrow(count, "group int, strings binary, counts binary, chunk bigint"), "lm-strings")


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, bytes]], np.ndarray, np.ndarray]]:
    """From sorted rows of group, chunk, numbers and counts: each group, its chunks with their numbers, and all numbers with their summed counts."""
    now, parts, asked = None, [], []
    for batch in batches:
        for group, chunk, numbers, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if group != now and parts:
                yield now, asked, *_merge(parts)
                parts, asked = [], []
            now = group
            asked.append((chunk, numbers))
            _add(parts, _unpack(numbers), _from_planes(counts, np.int64))
    if parts:
        yield now, asked, *_merge(parts)


def _group_bits(chunks: DataFrame) -> int:
    total = chunks.agg(F.sum(F.octet_length("lines"))).first()[0] or 0
    return max(LEAST_GROUPS - 1, total // GROUP_BYTES).bit_length()


def _learn_short(listed: DataFrame) -> ContextTrie:
    """The trie of the strings of up to ``SHORT`` bytes."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strings, counts in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(_unpack(strings).astype(np.int64)), pa.array(_from_planes(counts, np.int64))], ["string", "n"])

    rows = listed.where("group = -1").select("strings", "counts").mapInArrow(unpack, "string bigint, n bigint")
    counted = rows.groupBy("string").agg(F.sum("n").alias("n")).toArrow()
    return ContextTrie(count_endings(counted.column("string").to_numpy().astype(np.uint64), counted.column("n").to_numpy(), range(1, SHORT + 1)))


def string_probabilities(chunks: DataFrame, bits: int) -> DataFrame:
    """For each ``chunk`` and group, the different ``strings`` and the log10 probabilities (``logs``) of their last bytes."""
    listed = list_strings(chunks, bits)
    short = _learn_short(listed)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, asked, strings, counts in _by_group(batches):
            trie = ContextTrie(count_endings(strings[counts > 0], counts[counts > 0], range(SHORT + 1, LONGEST + 1)), short)
            logs = trie.log_probability(strings).astype(np.float32)
            for first in range(0, len(asked), 1000):
                rows = [{"chunk": chunk, "strings": packed, "logs": _planes(logs[np.searchsorted(strings, _unpack(packed))])} for chunk, packed in asked[first:first + 1000]]
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("chunk", pa.int64()), ("strings", pa.binary()), ("logs", pa.binary())])
    groups = listed.where("group >= 0").select("group", "chunk", "strings", "counts").repartition("group").sortWithinPartitions("group")
    return groups.mapInArrow(learn, "chunk bigint, strings binary, logs binary")


def word_counts(chunks: DataFrame, bits: int) -> DataFrame:
    """For each ``chunk`` and ``group`` the corpus ``counts`` of the chunk's different words, by ascending hash.

    Rows of chunk -1 have the group's training ``tokens`` and ``kinds`` of words.
    """

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk, used, lines = (c[row].as_py() for c in batch.columns)
                counts: Counter[bytes] = Counter()
                others: dict[bytes, None] = {}
                for line, learn in zip(_split(lines), used):
                    if learn:
                        counts.update(line.split())
                    else:
                        others.update(dict.fromkeys(line.split()))
                words = list(dict.fromkeys([*counts, *others]))
                if not words:
                    continue
                hashes, place = np.unique(_word_hashes(words), return_inverse=True)
                n = np.bincount(place, [counts[w] for w in words]).astype(np.int64)
                group = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                ends = [*np.flatnonzero(np.diff(group)) + 1, len(group)]
                rows = [{"group": int(group[a]), "chunk": chunk, "words": _pack(hashes[a:b]), "counts": _planes(n[a:b])} for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("group", pa.int32()), ("chunk", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, asked, words, counts in _by_group(batches):
            rows = [{"chunk": -1, "tokens": int(counts.sum()), "kinds": int((counts > 0).sum())}]
            rows += [{"chunk": chunk, "group": group, "counts": _planes(counts[np.searchsorted(words, _unpack(packed))])} for chunk, packed in asked]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("group", pa.int32()), ("counts", pa.binary()), ("tokens", pa.int64()), ("kinds", pa.int64())]))

    listed = chunks.select("chunk", "training", "lines").mapInArrow(list_words, "group int, chunk bigint, words binary, counts binary")
    return stage_table(listed.repartition("group").sortWithinPartitions("group").mapInArrow(count, "chunk bigint, group int, counts binary, tokens bigint, kinds bigint"), "lm-counts")


def _runs(texts: list[bytes], least: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= least:
            yield run
            run, size = [], 0
    if run:
        yield run


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (word frequencies) and ``score`` (the trie).

    ``training`` tells which rows to learn from. A text's tokens are its words and its end.
    """
    chunks = stage_chunks(docs, training, key, text)
    bits = _group_bits(chunks)
    strings = string_probabilities(chunks, bits)
    counted = word_counts(chunks, bits)
    tokens, kinds = counted.where("chunk = -1").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kinds")]).first()
    texts = chunks.select(F.explode("training").alias("used")).where("used").count()
    tokens, kinds = tokens + texts, kinds + (texts > 0)
    whole = log10(tokens + 0.5 * (kinds + 1))
    end = log10(texts + 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, lines = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                found = batch.column(2)[row].as_py() or []
                texts_here = _split(lines)
                distinct = list(dict.fromkeys(word for line in texts_here for word in line.split()))
                known = batch.column(3)[row].values
                trie = _Table(*(np.concatenate([read(x) for x in known.field(i).to_pylist()]) for i, read in enumerate((_unpack, lambda x: _from_planes(x, np.float32)))))
                count = np.empty(0)
                if distinct:
                    place = np.unique(_word_hashes(distinct), return_inverse=True)[1]
                    count = np.concatenate([_from_planes(f["counts"], np.int64) for f in sorted(found, key=lambda f: f["group"])])[place]
                weight = dict(zip(distinct, np.log10(count + 0.5).tolist()))
                unseen = {w for w, c in zip(distinct, count.tolist()) if not c}
                columns: list[list] = [[], [], [], []]
                for run in _runs(texts_here):
                    logs = np.cumsum(np.concatenate([[0.0], trie.find(_strings(run))]))
                    at = 0
                    for line in run:
                        tokens = line.split()
                        unknown = sum(w in unseen for w in tokens) if unseen else 0
                        n = len(tokens) + 1
                        values = n, n - unknown - (texts == 0), sum(map(weight.__getitem__, tokens)) + end - n * whole, float(logs[at + len(line)] - logs[at])
                        at += len(line)
                        for column, value in zip(columns, values):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([keys, *columns], (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))], ["key", "n_tokens", "n_known", "base_score", "score"])

    of_chunk = counted.where("chunk >= 0").groupBy("chunk").agg(F.collect_list(F.struct("group", "counts")).alias("words"))  # the words of one chunk
    strings = strings.groupBy("chunk").agg(F.collect_list(F.struct("strings", "logs")).alias("strings"))  # those of one chunk
    scored = chunks.join(of_chunk, "chunk", "left").join(strings, "chunk").select("keys", "lines", "words", "strings").mapInArrow(score, "key bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
