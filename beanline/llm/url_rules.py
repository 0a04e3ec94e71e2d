"""Allow and block rules for URLs, matched by a bit-parallel automaton.

A rule is a glob over the canonical URL: a dot, the host in lower case, and the path.
``*`` stands for any characters but a slash, ``**`` for any characters. All globs
share one row of bits, as many 64-bit words as they need. Bit j of a glob says that
its first j characters have matched; each character of a URL shifts the bits on where
the next glob character agrees and holds them where a wildcard allows it. The bits of
a whole batch of URLs move together.

Of the rules that match, the one listed first decides; a URL that none matches gets
the default. Null URLs and URLs without "://" have an empty host and path.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class GlobAutomaton:
    """Matches byte strings against many globs at once."""

    def __init__(self, globs: Sequence[str]) -> None:
        accept, start = [], []
        steps: dict[int, list[int]] = {}  # byte -> bits that it may shift into
        holds, holds_but_slash = [], []
        bit = 0
        for glob in globs:
            start.append(bit)
            rest = glob.encode()
            while rest:
                if rest.startswith(b"**"):
                    holds.append(bit)
                    rest = rest[2:]
                elif rest.startswith(b"*"):
                    holds_but_slash.append(bit)
                    rest = rest[1:]
                else:
                    bit += 1
                    steps.setdefault(rest[0], []).append(bit)
                    rest = rest[1:]
            accept.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        self.start = self._mask(start)
        self.shift, self.hold = np.zeros((256, self.words), np.uint64), np.zeros((256, self.words), np.uint64)
        for byte, bits in steps.items():
            self.shift[byte] = self._mask(bits)
        self.hold[:] = self._mask(holds + holds_but_slash)
        self.hold[ord("/")] = self._mask(holds)
        self.accept = np.array(accept, np.int64)

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for b in bits:
            out[b // 64] |= np.uint64(1 << (b % 64))
        return out

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """For each text the number of the first glob that matches all of it, or -1."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        joined = np.frombuffer(b"".join(texts), np.uint8)
        going = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
        state = np.repeat(self.start[None], len(texts), axis=0)
        for at, count in enumerate(going.tolist()):  # the longest texts stand first
            byte, now = joined[begins[:count] + at], state[:count]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:count] = (shifted & self.shift[byte]) | (now & self.hold[byte])
        hit = state[:, self.accept // 64] >> (self.accept % 64).astype(np.uint64) & np.uint64(1) == 1
        out = np.empty(len(texts), np.int64)
        out[order] = np.where(hit.any(axis=1), hit.argmax(axis=1), -1)
        return out


def host_rule(host: str, path: str) -> str:
    """Glob for a host with all its subdomains and every path that starts with ``path``."""
    return f"*.{host}{path}**"


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``matched`` (number of the deciding rule, or null) and ``verdict``.

    ``rules`` are (verdict, glob) in order of precedence.
    """
    verdicts, globs = [v for v, _ in rules], [g for _, g in rules]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            urls = [f".{h}{p}".encode() for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            found = automaton.first_match(urls).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([n if n >= 0 else None for n in found], pa.int32()), pa.array([verdicts[n] if n >= 0 else default for n in found], pa.string())],
                [key, "host", "path", "matched", "verdict"])

    after = F.when(F.instr(F.col(url), "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    rest = pages.select(key, F.coalesce(after, F.lit("")).alias("rest"))
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    parts = rest.select(key, F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    kind = pages.schema[key].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{key}` {kind}, host string, path string, matched int, verdict string")
