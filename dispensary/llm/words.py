"""Words of whole texts as numpy arrays.

A Spark task gets its rows as Arrow batches. Here the texts of a batch are
treated as one run of UTF-8 bytes: words are found by a table of separator
bytes and hashed to 64 bits with prefix sums, so the work per byte is a few
vector operations. All separators are ASCII, so bytes give the same words as
characters would.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Larger slices take as much time for each byte, but a worker then holds arrays many times their size.
SLICE_BYTES = 1 << 19


def kept_by_process(key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker.

    Spark reuses its workers, but functions that travel by value bring new module
    globals with every task; an attribute of ``sys`` outlives them.
    """
    kept = vars(sys).setdefault("_kept_by_process", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


#: Separators are space and the ASCII controls from tab to carriage return.
BLANK_SEPARATED = np.ones(256, bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

#: Word characters are ASCII digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x80:] = True
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xD1342543DE82EF95


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_STEP))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, step: int):
        self.step, self.inverse = step, pow(step, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", self.step), ("down", self.inverse)):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))
        return self.up, self.down


def powers(step: int) -> Powers:
    """The powers of a step, shared by all operators in a worker."""
    return kept_by_process(("powers", step), lambda: Powers(step))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: Powers) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for every pair of a start and an end."""
    up, down = steps.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of several texts: byte ``starts`` and ``ends``, ``hashes``, and the first word of each text in ``first``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, lower: bool):
        self.data, self.offsets = data, offsets
        inside = is_word[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = np.flatnonzero(np.diff(offsets))
        before[offsets[filled]] = False
        after[offsets[filled + 1] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.lower = lower

    def hashes(self, steps: Powers) -> np.ndarray:
        values = (BYTE_VALUES[LOWER] if self.lower else BYTE_VALUES)[self.data]
        return hash_spans(values, self.starts, self.ends, steps)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``size`` words that stay within one text, and the text of each."""
    per_text = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(per_text)), per_text)
    skipped = first[:-1] - (np.cumsum(per_text) - per_text)
    return np.arange(len(text)) + skipped[text], text


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text begins (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    size = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, size)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
