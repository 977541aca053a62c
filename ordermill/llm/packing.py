"""Pack documents into as few training sequences of a fixed length as possible.

Documents become token ids with an end token.  Only those longer than a sequence are
cut, into whole sequences; the first piece may be shorter.

Packing only needs to know how many pieces there are of each length, so the plan is
made from a table that the sequence length bounds.  First Martello and Toth's dominance
criterion shrinks it: a set of up to three pieces that is at least as good as every
other way to fill a sequence around its largest piece is fixed for good, as often as
such pieces exist.  What remains is packed by best fit in order of decreasing length.
Pieces of equal length are interchangeable; they are numbered in parallel and take the
planned places in that order.

Null and empty texts are an end token alone.  Repeated rows are packed as often as they
occur.  A result replaces a kept column of the same name.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.bpe import PATTERN, read_ranks
from ordermill.llm.components import saved
from ordermill.llm.texts import ranges, release_memory, slices

CAPACITY = 1024
END = 2
Filling = tuple[tuple[tuple[int, int], ...], int]  # (length, how many) of a sequence's pieces, and how many such sequences


def cut_into_pieces(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    capacity: int = CAPACITY,
    end: int = END,
) -> DataFrame:
    """The ``keep`` columns, ``piece``, ``start``, ``length`` and ``tokens`` of every piece of a document.

    ``start`` counts the document's tokens before the piece; ``tokens`` are little-endian 32-bit ids.
    """
    made = {"piece": "int", "start": "bigint", "length": "bigint", "tokens": "binary"}
    keep = tuple(c for c in keep if c not in made)
    names = [f"c{i}" for i in range(len(keep) + len(made))]
    kinds = [docs.schema[c].dataType.simpleString() for c in keep] + list(made.values())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        last = np.array([end], np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = []
                for own in part.column("text").to_pylist():
                    ids += [encoder.encode_to_numpy(own or "", disallowed_special=()), last]
                total = np.array([len(x) + 1 for x in ids[::2]], np.int64)
                pieces = -(-total // capacity)
                rows, piece = np.repeat(np.arange(len(total)), pieces), ranges(np.zeros(len(total), np.int64), pieces)
                shorter = (total - (pieces - 1) * capacity)[rows]
                start = np.where(piece > 0, shorter + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, shorter)
                data = np.concatenate(ids).astype("<u4")
                ends = np.r_[0, np.cumsum(length * 4)].astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                own = part.select(range(len(keep))).take(pa.array(rows))
                columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), tokens]
                yield pa.RecordBatch.from_arrays([*own.columns, *columns], names)
            release_memory()

    columns = [docs[f"`{c}`"].alias(n) for c, n in zip(keep, names)]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    return docs.select(*columns, docs[f"`{text}`"].alias("text")).mapInArrow(cut, schema).toDF(*keep, *made)


def dominating(counts: np.ndarray, length: int) -> list[int] | None:
    """Lengths that fill a sequence around ``length`` at least as well as any others, if at most two do."""
    room = len(counts) - 1 - length
    left = counts[: room + 1].copy()
    if length <= room:
        left[length] -= 1
    there = np.flatnonzero(left)
    if not len(there):
        return []
    longest = int(there[-1])
    shortest = np.repeat(there[:3], np.minimum(left[there[:3]], 3))[:3].tolist()
    if longest == room or len(shortest) < 2 or sum(shortest[:2]) > room:
        return [longest]
    if len(shortest) > 2 and sum(shortest) <= room:
        return None
    # At most two more pieces fit: one must be as good as every pair, or one pair as good as every other.
    partners = [(int(a), int(b)) for a in there for b in there[there <= min(a, room - a)] if a != b or left[a] > 1]
    if max(map(sum, partners)) <= longest:
        return [longest]
    other = max((b for a, b in partners if a == longest), default=0)
    return [longest, other] if all(b <= other for _, b in partners) else None


def fix_dominating(counts: np.ndarray) -> list[Filling]:
    """Take sets that belong to some best packing out of ``counts``, until there are none."""
    fixed: list[Filling] = []
    before = -1
    while before != len(fixed):
        before = len(fixed)
        for length in range(len(counts) - 1, 0, -1):
            while counts[length] and (others := dominating(counts, length)) is not None:
                pieces = Counter([length, *others])
                times = min(int(counts[size]) // n for size, n in pieces.items())
                for size, n in pieces.items():
                    counts[size] -= n * times
                fixed.append((tuple(pieces.items()), times))
    return fixed


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Pack the pieces in order of decreasing length, each into the fullest sequence that has room."""
    capacity = len(counts) - 1
    by_room: list[list[Filling]] = [[] for _ in counts]
    for length in range(capacity, 0, -1):
        n, room = int(counts[length]), length
        while n:
            while room < capacity and not by_room[room]:
                room += 1
            filled, times = by_room[room].pop() if by_room[room] else ((), n)
            each = min(room // length, n)
            used = min(times, n // each)
            n -= used * each
            by_room[room - each * length].append(((*filled, (length, each)), used))
            if filled and times > used:
                by_room[room].append((filled, times - used))
    return [filling for fillings in by_room for filling in fillings]


def plan_sequences(counts: np.ndarray) -> list[Filling]:
    """How to fill the sequences with ``counts[n]`` pieces of each length n up to the capacity."""
    counts = counts.copy()
    return fix_dominating(counts) + best_fit(counts)


def places(fillings: list[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """For runs of equally long pieces: length, first and last number, pieces in a sequence, first sequence, offset."""
    taken, sequence, found = Counter(), 0, []
    for pieces, times in fillings:
        offset = 0
        for length, each in pieces:
            first = taken[length]
            taken[length] += each * times
            found.append((length, first, taken[length] - 1, each, sequence, offset))
            offset += length * each
        sequence += times
    return found


def numbered(pieces: DataFrame, length: str, capacity: int) -> DataFrame:
    """Add ``_lot``, the task, and ``_nth``, the number of its earlier pieces of equal length."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, lot = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(length)).to_numpy()
            order = np.argsort(sizes, kind="stable")
            counts = np.bincount(sizes, minlength=capacity + 1)
            nth = np.empty(len(sizes), np.int64)
            nth[order] = ranges(seen[counts > 0], counts[counts > 0])
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([lot] * len(sizes), pa.int32()), pa.array(nth)], [*batch.schema.names, "_lot", "_nth"])

    kinds = [f"`{c}` {k}" for c, k in pieces.dtypes]
    return pieces.mapInArrow(number, ", ".join([*kinds, "_lot int", "_nth bigint"]))


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Every row with ``sequence_id`` and ``offset``, its place in one of as few sequences as possible.

    ``length`` must be from 1 to ``capacity``.  The rows are stored in between, so leave
    out what can be joined again.
    """
    pieces = pieces.drop("sequence_id", "offset")
    stored = saved(numbered(pieces.withColumn(length, F.col(length).cast("bigint")), length, capacity))
    counts = stored.groupBy("_lot", F.col(length).alias("_length")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("_length").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(counts.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    totals = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("_length").agg(F.sum("n").alias("n")).collect():  # one for each length
        totals[row["_length"]] = row.n
    names = ["_size", "_first", "_last", "_each", "_sequence", "_offset"]
    slots = stored.sparkSession.createDataFrame(places(plan_sequences(totals)), ", ".join(f"{n} bigint" for n in names))
    ranked = stored.withColumnRenamed("_lot", "_own").join(
        counts.drop("n"), (F.col("_own") == F.col("_lot")) & (F.col(length) == F.col("_length"))
    )
    number = F.col("_before") + F.col("_nth")
    # A few places for each sequence length at most, so the table is small for any corpus.
    placed = ranked.join(F.broadcast(slots), (F.col(length) == F.col("_size")) & number.between(F.col("_first"), F.col("_last")))
    place = number - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + place % F.col("_each") * F.col(length)).alias("offset"),
    )


def sequences(packed: DataFrame, tokens: str = "tokens") -> DataFrame:
    """The packed rows' tokens joined by sequence: ``sequence_id``, ``tokens`` and the pieces' ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", F.col(tokens).alias("tokens"))))
    whole = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return whole.select(
        "sequence_id",
        F.aggregate("pieces", F.lit(b""), lambda so_far, piece: F.concat(so_far, piece["tokens"])).alias("tokens"),
        F.col("pieces.offset").alias("offsets"),
    )


def packed_documents_from_tables(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pieces = cut_into_pieces(docs, ranks).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return pack(pieces)
