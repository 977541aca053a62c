"""Remove passages that repeat an earlier document.

A window is a run of ``WINDOW`` words as ASCII white space separates them.  Every
word goes that lies in a window whose words also stand, in the same order, in a
document with a smaller id; what repeats only inside one document stays.  Windows
are judged on the input, so the result doesn't depend on the order of removal.

All windows of all documents meet by hash: a block of documents asks for each
distinct window once, and the answer is the smallest id that holds it.

Null texts have no words and stay null.  Texts that lose nothing stay as they
are, byte for byte.  Of rows with equal ids none counts as earlier, and rows
without an id come after all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.blocks import ask_in_blocks, from_planes, packed, planes, unpacked
from ordermill.llm.texts import Words, not_white_space, text_bytes, windows

WINDOW = 13
BLOCK_BYTES = 4 << 20
LAST = np.iinfo(np.int64).max


class Windows:
    """The windows of a block of texts: distinct ``hashes``, and the smallest id that holds each."""

    def __init__(self, texts: pa.Array, ids: pa.Array, size: int):
        self.data, self.offsets = text_bytes(texts)
        self.words = Words(self.data, self.offsets, not_white_space())
        hashes, self.starts = windows(self.words.hashes()[0], self.words.first, size)
        ids = pc.fill_null(ids.cast(pa.int64()), LAST).to_numpy()
        self.ids = ids[np.searchsorted(self.words.first, self.starts, side="right") - 1]
        self.order = np.argsort(hashes)
        ordered = hashes[self.order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
        self.hashes, self.times = ordered[first], np.diff(np.r_[first, len(ordered)])
        self.earliest = np.minimum.reduceat(self.ids[self.order], first) if len(first) else np.zeros(0, np.int64)


def deltas(values: np.ndarray) -> np.ndarray:
    return planes(np.diff(values, prepend=values.dtype.type(0)))


def from_deltas(values: np.ndarray, kind: type) -> np.ndarray:
    return np.cumsum(from_planes(values, kind), dtype=kind)


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: tuple[str, ...] = ("doc_id",), window: int = WINDOW
) -> DataFrame:
    """The ``keep`` columns, ``n_words``, ``n_removed`` and ``kept`` (what is left of the text) of every row."""
    place = keep.index(doc_id)

    def cut(block: pa.RecordBatch, buckets: int):
        found = Windows(block.column("text"), block.column(place), window)
        data = [None if t is None else zstandard.compress(t.encode(), 3) for t in block.column("text").to_pylist()]
        # Hashes are sorted, so each bucket gets a range of them.
        edges = np.searchsorted(found.hashes >> np.uint64(32), [(b << 32) // buckets for b in range(buckets + 1)])

        def questions():
            for bucket in range(buckets):
                own = slice(edges[bucket], edges[bucket + 1])
                if edges[bucket] < edges[bucket + 1]:
                    yield bucket, packed((deltas(found.hashes[own]), planes(found.earliest[own])))

        return data, questions()

    def answer(questions: list[bytes]) -> list[bytes | None]:
        parts = [(from_deltas(h, np.uint64), from_planes(i, np.int64)) for h, i in map(unpacked, questions)]
        if not parts:
            return []
        hashes, ids = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes)
        first = np.flatnonzero(np.r_[True, np.diff(hashes[order]) > 0])
        earliest = np.empty(len(hashes), np.int64)
        earliest[order] = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.r_[first, len(hashes)]))
        answers, start = [], 0
        for own_hashes, own_ids in parts:
            others = earliest[start : start + len(own_ids)]
            start += len(own_ids)
            told = others < own_ids
            answers.append(packed((deltas(own_hashes[told]), planes(others[told]))) if told.any() else None)
        return answers

    def finish(columns: pa.Table, data: list[bytes], answers: list[bytes]) -> list[pa.Array]:
        texts = pa.array([None if d is None else zstandard.decompress(d).decode() for d in data], pa.string())
        ids = columns.column(place).combine_chunks()
        found = Windows(texts, ids, window)
        for hashes, ids in map(unpacked, answers):
            at = np.searchsorted(found.hashes, from_deltas(hashes, np.uint64))
            found.earliest[at] = from_planes(ids, np.int64)
        repeated = np.empty(len(found.starts), bool)
        repeated[found.order] = np.repeat(found.earliest, found.times) < found.ids[found.order]
        words, starts = found.words, found.starts[repeated]
        n = len(words.starts)
        gone = np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + window, minlength=n + 1))[:n] > 0
        removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
        # A removed word takes the white space after it along, up to the next word or the end of the text.
        last = np.zeros(n, bool)
        last[words.first[1:][words.counts > 0] - 1] = True
        ends = np.where(last, found.offsets[1:][words.rows()], np.r_[words.starts[1:], 0][:n])
        size = len(found.data)
        change = np.bincount(words.starts[gone], minlength=size + 1) - np.bincount(ends[gone], minlength=size + 1)
        stays = np.cumsum(change)[:size] == 0
        offsets = np.r_[0, np.cumsum(stays)][found.offsets]
        kept = pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(found.data[stays])]
        )
        kept = pc.if_else(texts.is_null(), pa.scalar(None, pa.string()), kept.cast(pa.string()))
        return [pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), kept]

    results = {"n_words": "bigint", "n_removed": "bigint", "kept": "string"}
    return ask_in_blocks(docs, text, list(keep), BLOCK_BYTES, cut, answer, finish, results)


def cut_repeated_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: str = "n_chars", window: int = WINDOW
) -> DataFrame:
    """The documents with all their columns, without the passages in ``text`` that repeat an earlier one.

    ``length`` is a column that holds the text's length, if there is one.
    """
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    others = tuple(n for c, n in names.items() if c not in (text, length))
    left = remove_repeated_passages(
        docs.toDF(*names.values()), text=names[text], doc_id=names[doc_id], keep=others, window=window
    )
    made = {text: F.col("kept")}
    if length in names:
        made[length] = F.length("kept").cast(docs.schema[length].dataType)
    return left.select(*[made.get(c, F.col(n)).alias(c) for c, n in names.items()])


def repeated_passages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document repeats of earlier ones, and a digest of the words that are left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
