"""Whole texts as numpy arrays: words, word hashes and shingle hashes of Arrow batches.

The functions work on the raw UTF-8 bytes of many texts at once, so tasks
spend their time in numpy and never loop over words in Python.  Hashes depend
on the text alone: every executor computes the same ones.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20
_LONG_WORD = 256  # bytes
_BASE = 0x9E3779B97F4A7C1B  # odd


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text (or ids), a longer one alone."""
    texts = batch.column(column)
    if pa.types.is_list(texts.type):
        lengths = pc.multiply(pc.list_value_length(texts), 4)
    else:
        lengths = pc.binary_length(texts)
    ends, start = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def release_memory() -> None:
    """Give freed memory back to the system, as Spark keeps a task's Python worker for later ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes one after the other, and where each begins and ends; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


def not_white_space() -> np.ndarray:
    """Bytes of words that ASCII white space separates."""
    return ~byte_set((0x09, 0x0D), (0x20, 0x20))


def letters_and_digits() -> np.ndarray:
    """Bytes of ASCII letters and digits, and all bytes of other characters."""
    return byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    return table[data]


class Words:
    """Words of many texts: byte ranges ``starts:ends``, and ``first[i]:first[i + 1]`` of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        inside = is_word[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        edge = offsets[:-1][filled]
        begins[edge] = inside[edge]
        edge = offsets[1:][filled] - 1
        stops[edge] = inside[edge]
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
        """64-bit hashes of all words, then of their first so many bytes for each of ``prefixes``.

        Eight bytes at a time are mixed in, so words of up to eight bytes never
        share a hash, and longer ones only by chance.  A word shorter than a
        prefix counts whole.
        """
        padded = np.zeros(len(self.data) + 8, np.uint8)
        padded[: len(self.data)] = self.data
        eight = np.ndarray(len(self.data) + 1, np.uint64, padded, strides=(1,))  # the next eight bytes from each place
        sizes = self.ends - self.starts
        return [
            self._hashes(eight, np.minimum(sizes, longest), seed)
            for longest, seed in [(np.iinfo(np.int64).max, 0), *((prefix, prefix) for prefix in prefixes)]
        ]

    def _hashes(self, eight: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
        known = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        own = eight[self.starts] & known[np.minimum(sizes, 8)]
        out = mixed(own ^ mixed(sizes.astype(np.uint64) + np.uint64(seed << 32)))
        done, more = 8, np.flatnonzero(sizes > 8)
        while len(more):
            if done >= _LONG_WORD:
                for i in more.tolist():
                    rest = self.data[self.starts[i] + done : self.starts[i] + sizes[i]].tobytes()
                    out[i] ^= np.uint64(int.from_bytes(hashlib.blake2b(rest, digest_size=8).digest(), "little"))
                break
            own = eight[self.starts[more] + done] & known[np.minimum(sizes[more] - done, 8)]
            out[more] = mixed(out[more] * np.uint64(_BASE) ^ own)
            done += 8
            more = more[sizes[more] > done]
        return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and the word each run starts at."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    if not counts.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, factor = np.zeros(len(hashes) - size + 1, np.uint64), 1
    for i in range(size):
        total += hashes[i : len(total) + i] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    starts = ranges(first[:-1], counts)
    return mixed(total[starts]), starts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` with ``counts[i]`` values for each i, joined."""
    ends = np.cumsum(counts)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - counts), counts)


def map_texts(
    docs: DataFrame,
    text: str,
    keep: list[str],
    results: dict[str, str],
    begin: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """The ``keep`` columns of every row, and ``results`` (names and SQL types) computed from its text.

    ``begin`` runs once a task and returns the function that turns a column of
    texts into one column for each result.  Columns travel by position, so any
    names will do; a result replaces a kept column of the same name.
    """
    keep = [c for c in keep if c not in results]
    place = keep.index(text) if text in keep else len(keep)
    read = keep if text in keep else [*keep, text]
    columns = [docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(read)]
    kinds = [docs.schema[c].dataType.simpleString() for c in keep] + list(results.values())
    names = [f"c{i}" for i in range(len(kinds))]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = begin()
        for batch in batches:
            for part in slices(batch, f"c{place}", size):
                found = function(part.column(place))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *found], names)
            release_memory()

    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    return docs.select(*columns).mapInArrow(apply, schema).toDF(*keep, *results)
