"""Token-id files: ids of whole texts, compressed by an adaptive context-mixing range coder.

A file is a row of blocks. A block holds whole documents, starts from an empty model,
and carries a checksum, so it can be read alone. Its ids lie in lanes of equal length
that are coded side by side and share one model:

- order 2 and order 1 each predict one id, the last one seen after the previous two
  ids or the previous id, with a small counter for how often that came true;
- order 0 predicts by the ids' frequencies so far.

How often each order was right in the same state of both counters sets its share of
the coding range, so one step of the coder takes the mixed prediction of all three.

Block layout, little-endian: magic, documents, ids, lanes, checksum of the ids
(unsigned 32-bit each), document keys (64-bit), document lengths (32-bit), words in
each lane (32-bit), and the lanes' 16-bit words.

Null and empty texts hold the end id alone. Repeated keys are written in turn; rows
without a key come first, with the smallest 64-bit number in place of the key.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from beanline.llm.bpe import PieceFinder, join_ids
from beanline.llm.runtime import new_shared_file, open_shared_file, per_worker, reading_tasks, text_slices
from beanline.session import stage_table, work_dir

MAGIC = 0x4B4C4249
BLOCK_IDS = 1 << 20
LANES = 8192
NO_KEY = -(1 << 63)
HEADER = "<5I"
SHARE_BITS, COUNT_BITS = 12, 18  # of the split between the orders, and of order-0 frequencies
NEXT_LEVEL = np.array([0, 0, 1, 2, 1, 2, 3, 3])  # of trust: after a wrong prediction at levels 0 to 3, then after a right one
U = np.uint64
REMEMBERED_PIECES = 1_000_000
WORD = re.compile(r"([^\t-\r ]+)")
OTHER_CHARACTER = re.compile(r"[^\t-\r -~\xa1-\xac\xae-\u024f]")  # neither white space nor printable Latin
OTHER_WORD = re.compile(r"(?<![^\t-\r ])([!-~\xa1-\xac\xae-\u024f]*+[^\t-\r -~\xa1-\xac\xae-\u024f][^\t-\r ]*)")
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class _Model:
    """Mixed predictions for all lanes; writer and reader update it alike."""

    def __init__(self, lanes: int, symbols: int) -> None:
        self.symbols, self.counts, self.waiting = symbols, np.zeros(symbols, np.int64), []
        self.after_one, self.trust_one = np.zeros(symbols, np.int64), np.zeros(symbols, np.int64)
        self.after_two, self.trust_two = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.tally = np.tile(np.array([1, 1, 6], np.int64), 16)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.steps, self.next_count = 0, 1
        self._recount()

    def _recount(self) -> None:
        if self.waiting:
            self.counts += np.bincount(np.concatenate(self.waiting), minlength=self.symbols)
        self.waiting = []
        room = (1 << COUNT_BITS) - self.symbols
        self.size = 1 + self.counts * room // max(1, int(self.counts.sum()))
        self.start = np.cumsum(self.size) - self.size
        self.symbol_at = np.repeat(np.arange(self.symbols, dtype=np.int32), self.size)

    def predict(self) -> None:
        """Predicted ids, and for each state the parts of the range that belong to order 2, order 1 and order 0."""
        self.pair = (self.before * 40503 + self.last * 30011) & 0xFFFF
        self.two, self.one = self.after_two.take(self.pair), self.after_one.take(self.last)
        self.level_two, self.level_one = self.trust_two.take(self.pair), self.trust_one.take(self.last)
        self.state = self.level_two * 12 + self.level_one * 3
        tally = self.tally.reshape(16, 3)
        shares = 1 + tally * ((1 << SHARE_BITS) - 3) // tally.sum(axis=1, keepdims=True)
        to_two, to_one = shares[:, 0], shares[:, 0] + shares[:, 1]
        none = np.zeros(16, np.int64)
        self.part_start = np.stack([none, to_two << COUNT_BITS, to_one << COUNT_BITS], axis=1).reshape(-1)
        self.part_size = np.stack([to_two << COUNT_BITS, (to_one - to_two) << COUNT_BITS, none], axis=1).reshape(-1)
        self.part_scale = np.stack([none, none, (1 << SHARE_BITS) - to_one], axis=1).reshape(-1)  # of order-0 frequencies

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids' places in the range."""
        self.by_two, self.by_one = ids == self.two, ids == self.one
        self.part = self.state + np.where(self.by_two, 0, 2 - self.by_one)
        scale = self.part_scale[self.part]
        return self.part_start[self.part] + scale * self.start.take(ids), self.part_size[self.part] + scale * self.size.take(ids)

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that ``places`` was last asked for."""
        self.tally += np.bincount(self.part, minlength=48)
        for table, trust, place, level, right in (
            (self.after_two, self.trust_two, self.pair, self.level_two, self.by_two),
            (self.after_one, self.trust_one, self.last, self.level_one, self.by_one),
        ):
            moved = level + right * 4
            lost = np.flatnonzero(moved == 0)
            table[place[lost]] = ids[lost]
            trust[place] = NEXT_LEVEL[moved]
        self.waiting.append(ids)
        self.before, self.last = self.last, ids
        self.steps += 1
        if self.steps == self.next_count:
            self._recount()
            self.next_count += min(self.steps, 64)


def _grid(count: int) -> tuple[int, int]:
    lanes = min(LANES, max(1, count // 64))
    return lanes, -(-count // lanes)


def compress(ids: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Code ids below ``symbols``; returns the number of 16-bit words of each lane, and all words."""
    lanes, steps = _grid(len(ids))
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = ids
    model, low, width = _Model(lanes, symbols), np.zeros(lanes, U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, U)
    words, free = np.zeros((2 * steps + 8) * lanes, U), np.arange(lanes)  # a row holds a word of each lane
    for column in np.ascontiguousarray(grid.reshape(lanes, steps).T):
        model.predict()
        start, size = model.places(column)
        unit = width >> U(SHARE_BITS + COUNT_BITS)
        moved = low + unit * start.astype(U)
        over = np.flatnonzero(moved < low)  # carries wait in the last word written
        words[free[over] - lanes] += U(1)
        low, width = moved, unit * size.astype(U)
        while (short := width < U(1 << 48)).any():
            words[free] = low >> U(48)  # lanes that are not short write over it later
            free += short * lanes
            low <<= short * U(16)
            width <<= short * U(16)
        model.learn(column)
    for shift in (48, 32, 16, 0):
        words[free] = low >> U(shift) & U(0xFFFF)
        free += lanes
    words, filled = words.reshape(-1, lanes), free // lanes
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> U(16)
    inside = np.arange(len(words))[None] < filled[:, None]
    return filled.astype("<u4"), (words & U(0xFFFF)).astype("<u2").T[inside]


def expand(count: int, filled: np.ndarray, packed: np.ndarray, symbols: int) -> np.ndarray:
    """The ``count`` ids that ``compress`` coded."""
    lanes, steps = _grid(count)
    model = _Model(lanes, symbols)
    stream, at = np.append(packed, np.zeros(8, "<u2")).astype(U), np.cumsum(filled.astype(np.int64)) - filled
    code, width = np.zeros(lanes, U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, U)
    for _ in range(4):
        code = code << U(16) | stream[at]
        at += 1
    out = np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        unit = width >> U(SHARE_BITS + COUNT_BITS)
        value = (code // unit).astype(np.int64)
        to_two, to_one = model.part_start[model.state + 1], model.part_start[model.state + 2]
        # Both numbers are below 2**31, so the quotient of doubles rounds down to the right integer.
        place = (np.maximum(value - to_one, 0) / model.part_scale[model.state + 2]).astype(np.int64)
        by_count = model.symbol_at[np.minimum(place, len(model.symbol_at) - 1)]
        ids = np.where(value < to_two, model.two, np.where(value < to_one, model.one, by_count))
        start, size = model.places(ids)
        code, width = code - unit * start.astype(U), unit * size.astype(U)
        while (short := width < U(1 << 48)).any():
            code = np.where(short, code << U(16) | stream[at], code)
            at += short
            width <<= short * U(16)
        model.learn(ids)
        out[step] = ids
    return out.T.reshape(-1)[:count]


def format_block(keys: list[int], lengths: list[int], ids: np.ndarray, symbols: int) -> bytes:
    filled, words = compress(ids, symbols)
    head = struct.pack(HEADER, MAGIC, len(keys), len(ids), len(filled), zlib.crc32(ids.astype("<u4").tobytes()))
    return b"".join([head, np.array(keys, "<i8").tobytes(), np.array(lengths, "<u4").tobytes(), filled.tobytes(), words.tobytes()])


def parse_block(data: bytes, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, lengths and ids of a block's documents; damage raises an error."""
    magic, documents, count, lanes, checksum = struct.unpack_from(HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    at, parts = struct.calcsize(HEADER), []
    for size, kind in ((documents, "<i8"), (documents, "<u4"), (lanes, "<u4")):
        parts.append(np.frombuffer(data, kind, size, at))
        at += parts[-1].nbytes
    ids = expand(count, parts[2], np.frombuffer(data, "<u2", offset=at), symbols)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("damaged block of token ids")
    return parts[0], parts[1], ids


def _lowers_and_splits(tokenizer: bytes) -> bool:
    """Whether a byte-level tokenizer lower-cases texts and splits them by ``PIECES``."""
    made = json.loads(tokenizer)
    steps = (made.get("pre_tokenizer") or {}).get("pretokenizers", [])
    lowers = any(step["type"] == "Lowercase" for step in (made.get("normalizer") or {}).get("normalizers", []))
    return lowers and [step["type"] for step in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"].get("Regex") == PIECES


class _Known(dict):
    """Ids of pieces and words; those of a piece are merged when they are first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.merge, self.to_bytes = tokenizer.model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        if not piece.strip():
            ids = b""
        elif len(piece) > 1 and piece.isnumeric():  # digits are taken one by one
            ids = b"".join([self[digit] for digit in piece])
        else:
            tokens = self.merge(piece if piece.isascii() else self.to_bytes.pre_tokenize_str(piece)[0][0])
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        self[piece] = ids
        return ids


def word_encoder(tokenizer: bytes) -> Callable[[list[str]], list[bytes]]:
    """Encode texts word by word, for tokenizers that never join words; ids are little-endian 32-bit.

    Printable Latin text needs no normalising but lower case, so its different pieces go
    straight to the tokenizer's merges. Words with other characters are encoded whole.
    Both are remembered.
    """

    def build() -> tuple[Tokenizer, PieceFinder | None, _Known]:
        made = Tokenizer.from_str(tokenizer.decode())
        made.encode_special_tokens = True
        return made, PieceFinder({bytes([b]): b for b in range(256)}) if _lowers_and_splits(tokenizer) else None, _Known(made)

    made, finder, known = per_worker(("words", len(tokenizer), hash(tokenizer)), build)

    def encode_pieces(pieces: pa.StringArray) -> pa.BinaryArray:
        return pa.array(list(map(known.__getitem__, pieces.to_numpy(zero_copy_only=False))), pa.binary())

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        # Stretches of Latin text, with the other words between them.
        split = [OTHER_WORD.split(t) if OTHER_CHARACTER.search(t) else [t] for t in texts] if finder else [WORD.split(t) for t in texts]
        words = [word for word in {word for parts in split for word in parts[1::2]} if word not in known]
        for word, found in zip(words, made.encode_batch_fast(words, add_special_tokens=False)):
            known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        # Line ends in place of spaces, as the finder joins a space to the piece after it.
        latin = [part.replace(" ", "\n").lower() for parts in split for part in parts[::2]]
        coded = iter(join_ids(*finder.pieces(latin), encode_pieces) if finder else [b""] * len(latin))
        return [b"".join([known[part] if i % 2 else next(coded) for i, part in enumerate(parts)]) for parts in split]

    return encode


def write_ids(docs: DataFrame, tokenizer: bytes, end_id: int = 2, key: str = "doc_id", text: str = "text") -> tuple[str, int, DataFrame]:
    """Write the ids of all texts in ascending ``key`` order.

    Returns the folder, the number of symbols and the blocks: ``part``, ``block``,
    ``file``, ``offset``, ``size`` and ``ids``. Parts, and blocks in them, are in order.
    """
    folder = work_dir(docs.sparkSession, "token-ids")
    symbols = max(end_id + 1, Tokenizer.from_str(tokenizer.decode()).get_vocab_size())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        end, out, name = end_id.to_bytes(4, "little"), None, ""
        keys, texts, held, offset, blocks = [], [], 0, 0, 0

        def close_block() -> pa.RecordBatch:
            nonlocal keys, texts, held, offset, blocks
            data = format_block(keys, [len(t) // 4 for t in texts], np.frombuffer(b"".join(texts), "<u4"), symbols)
            out.write(data)
            row = {"part": part, "block": blocks, "file": name, "offset": offset, "size": len(data), "ids": held}
            keys, texts, held, offset, blocks = [], [], 0, offset + len(data), blocks + 1
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            numbers = batch.column(0).to_pylist()
            for first, run in text_slices(batch.column(1).to_pylist()):
                for i, ids in enumerate(encode(run), first):
                    if out is None:
                        name, out = new_shared_file(folder, f"ids-{part:06d}", ".ids")
                    keys.append(NO_KEY if numbers[i] is None else numbers[i])
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= BLOCK_IDS:
                        yield close_block()
        if texts:
            yield close_block()
        if out is not None:
            out.close()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("ids", pa.int64())])
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    in_order = rows.repartitionByRange("key").sortWithinPartitions("key")
    blocks = in_order.mapInArrow(write, "part int, block int, file string, offset bigint, size bigint, ids bigint")
    return folder, symbols, stage_table(blocks, "id-blocks")


def read_ids(folder: str, symbols: int, blocks: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    earlier = (Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("ids"))  # a row per file
    parts = parts.select("part", F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    placed = blocks.withColumn("inside", inside).join(parts, "part").select("file", "offset", "size", (F.col("before") + F.col("inside")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open_shared_file(folder, name) as file:
                    file.seek(offset)
                    keys, lengths, ids = parse_block(file.read(size), symbols)
                ends = np.cumsum(lengths.astype(np.int64))
                raw = ids.astype("<u4").tobytes()
                begins = (ends - lengths).tolist()
                texts = [raw[4 * a:4 * b] for a, b in zip(begins, ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None if k == NO_KEY else k for k in keys.tolist()], pa.int64()), pa.array([start + b for b in begins], pa.int64()), pa.array(lengths.astype(np.int64)), pa.array(texts, pa.binary())],
                    ["key", "start", "n_tokens", "ids"])

    spread = placed.repartition(reading_tasks(blocks), "file", "offset")
    return spread.mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids binary").withColumnRenamed("key", key)
