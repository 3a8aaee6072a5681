"""Word-level views of Arrow text columns, computed with numpy over the raw UTF-8 bytes.

A word is a maximal run of bytes other than the space and the control
characters tab to carriage return. Words and runs of words are compared by
64-bit hashes; A-Z count as a-z where a caller asks for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte that is no letter: words of letters only are split at these.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class Words(NamedTuple):
    """Hashes and byte ranges of the words of several texts; text ``i`` owns ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended when a longer text arrives."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES * 2)
            cls.up, cls.down = (np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, x, np.uint64))])
                                for x in (_BASE, pow(_BASE, -1, 1 << 64)))
        return cls.up, cls.down


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``max_bytes`` of text; a longer text stands alone.

    Nulls in ``column`` become empty texts.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, column, texts)
        done = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            before = done[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(done, before + max_bytes, "right")))
            yield batch.slice(row, end - row)
            row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large-string column without nulls, and the offset at which each text begins."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and at[-1] else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def hash_ranges(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes wherever they stand."""
    n = len(flat)
    up, down = _Powers.to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values(lower)[flat] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def is_space(codes: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return _SPACE[codes]


def word_ranges(flat: np.ndarray, at: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts that begin at the offsets ``at`` start and end; ``between`` marks the bytes outside."""
    n = len(flat)
    space = np.ones(n + 2, bool)
    np.take(between, flat, out=space[1:-1])
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
    return starts, np.flatnonzero(inside & (space[2:] | edge[1:])) + 1


def words(texts: pa.Array, lower: bool = True) -> Words:
    """Find and hash the words of every text."""
    flat, at = text_bytes(texts)
    starts, ends = word_ranges(flat, at)
    return Words(hash_ranges(flat, starts, ends, lower), np.searchsorted(starts, at), starts, ends)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and where each text's runs begin.

    A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    h, first = found.hashes, found.first
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    short = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    partial = np.flatnonzero(short < size)
    for j in range(size):
        out *= _STEP
        out += padded[at + j]
        if len(partial):
            beyond = partial[short[partial] <= j]
            out[beyond] -= padded[at[beyond] + j]
    return mix(out + short.astype(np.uint64)), begin
