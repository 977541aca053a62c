"""Ask all other documents something about the parts of each document, with little data moved.

Documents are cut into blocks of bounded size.  A block sends its distinct parts
(words, passages) to buckets chosen by the part's hash, one row for each bucket.
A bucket sees each part at most once from every block, so a part that occurs in a
third of all documents weighs no more than any other.  The number of buckets
follows the amount of text, so none outgrows a task.  The buckets' answers go back
to the blocks, which put the documents together again.

Rows carry a ``key``: a block's number for documents (0 or more), a bucket's for
questions (below 0), so one shuffle deals out both.  Blocks are numbered by
input partition, so the input must be a stored table or another source that
gives a task the same rows when it runs again.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.texts import release_memory, slices

ASKED = "key bigint, block bigint, data binary"
BUCKET_BYTES = 16 << 20  # text whose questions one bucket answers


def packed(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value, protocol=5), 1)


def unpacked(data: bytes) -> object:
    return pickle.loads(zstandard.decompress(data))


def planes(values: np.ndarray) -> np.ndarray:
    """The values' first bytes, then their second ones and so on, which compresses better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.copy()


def from_planes(values: np.ndarray, kind: type) -> np.ndarray:
    return np.ascontiguousarray(values.T).view(kind).reshape(-1)


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places where it does."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for places in np.split(order, cuts) if len(order) else ():
        yield int(buckets[places[0]]), places


def ask_in_blocks(
    docs: DataFrame,
    text: str,
    keep: list[str],
    size: int,
    cut: Callable[[pa.RecordBatch, int], tuple[list[bytes], Iterator[tuple[int, bytes]]]],
    answer: Callable[[list[bytes]], list[bytes | None]],
    finish: Callable[[pa.Table, list[bytes], list[bytes]], list[pa.Array]],
    results: dict[str, str],
) -> DataFrame:
    """The ``keep`` columns of every row, and the ``results`` that ``finish`` makes for it.

    ``cut`` turns a block (its ``keep`` columns and ``text``) and the number of
    buckets into data for each document and questions for buckets, ``answer``
    turns all questions to one bucket into answers (None: nothing to say), and
    ``finish`` gets a block's ``keep`` columns, its documents' data and the answers.
    """
    total = docs.agg(F.sum(F.octet_length(docs[f"`{text}`"]))).first()[0] or 0
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES // 2)
    buckets = 2 * parts
    names = [f"c{i}" for i in range(len(keep))]
    kinds = [docs.schema[c].dataType.simpleString() for c in keep]
    own = "".join(f", {n} {k}" for n, k in zip(names, kinds))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", size):
                data, questions = cut(part, buckets)
                n = len(data)
                columns = [pa.array([block] * n, pa.int64()), pa.array([block] * n, pa.int64()), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, *part.columns[: len(keep)]], ["key", "block", "data", *names])
                for bucket, question in questions:
                    columns = [pa.array([-1 - bucket]), pa.array([block]), pa.array([question], pa.binary())]
                    empty = [pa.nulls(1, c.type) for c in part.columns[: len(keep)]]
                    yield pa.RecordBatch.from_arrays([*columns, *empty], ["key", "block", "data", *names])
                block += 1
                release_memory()

    def reply(asked: pa.Table) -> pa.Table:
        asks = asked.num_rows and asked.column("key")[0].as_py() < 0
        answers = answer(asked.column("data").to_pylist()) if asks else []
        release_memory()
        told = [i for i, a in enumerate(answers) if a is not None]
        return pa.table({
            "key": asked.column("block").take(pa.array(told, pa.int64())),
            "data": pa.array([answers[i] for i in told], pa.binary()),
        })

    def gather(documents: pa.Table, answers: pa.Table) -> pa.Table:
        if documents.num_rows and documents.column("key")[0].as_py() < 0:
            documents = documents.slice(0, 0)
        own = documents.select(names)
        found = finish(own, documents.column("data").to_pylist(), answers.column("data").to_pylist())
        release_memory()
        return pa.table([*own.columns, *found], [*names, *(f"r{i}" for i in range(len(results)))])

    columns = [docs[f"`{c}`"].alias(n) for c, n in zip(keep, names)]
    dealt = (
        docs.select(*columns, docs[f"`{text}`"].alias("text"))
        .mapInArrow(deal, ASKED + own)
        .repartition(parts, "key")
    )
    # Both uses read all rows and skip what isn't theirs: a filter would give each a shuffle of its own.
    answers = dealt.groupBy("key").applyInArrow(reply, "key bigint, data binary")
    made = "".join(f", r{i} {k}" for i, k in enumerate(results.values()))
    return (
        dealt.groupBy("key")
        .cogroup(answers.groupBy("key"))
        .applyInArrow(gather, (own + made).removeprefix(", "))
        .toDF(*keep, *results)
    )
