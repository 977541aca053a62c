"""Group near-duplicate documents by DartMinHash signatures.

A text is a weighted set: its runs of ``SHINGLE`` words, weighted by how often
each occurs.  Every unit of weight owns a region into which hashed darts are
thrown; a dart has a rank and hits one of the signature's coordinates.  Each
coordinate keeps its earliest dart, so two texts agree on a coordinate with the
probability of their weighted Jaccard similarity.  Throwing stops at the rank by
which all coordinates are likely hit; a signature costs time for the text's
length plus the number of coordinates, not their product.

Equal texts first count as one.  Texts that agree on all coordinates of a band
are candidates, and the texts of those whose signatures look alike decide.  In
each band two central members (all, if it is small) are compared with every other
one, which links most copies of a text.  Then the members outside a large band's
largest group are compared with all members of other groups, so that every pair
of candidates has been compared or shares a group already.  Linked texts form a
group, named by its least id.

Texts of fewer words than a shingle are one shingle.  A null text or id is a group
of its own, and so is a text without words unless an equal text exists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components, saved
from ordermill.llm.texts import Words, map_texts, mixed, not_white_space, ranges, slices, text_bytes, windows

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 21, 6
SIZE = BANDS * ROWS
MARGIN = 0.15  # four standard errors of the similarity that signatures of this size give
SMALL_BAND = 16
CELL, CELL_BYTES = 128, 1 << 20  # about so many texts, or bytes of them, on each side are compared at once
SHARED = 4096  # shingles counted at once
SLACK = 3.0  # darts thrown beyond the expected need; more leave fewer texts for a second throw
NONE = np.iinfo(np.uint64).max


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the text of each."""
    words = Words(*text_bytes(texts), not_white_space())
    hashes = words.hashes()[0]
    found, starts = windows(hashes, words.first, size)
    rows = np.searchsorted(words.first, starts, side="right") - 1
    for short in range(1, size):
        few = np.flatnonzero(words.counts == short)
        whole = hashes[words.first[few][:, None] + np.arange(short)] if len(few) else np.zeros((0, short), np.uint64)
        total = np.full(len(few), short, np.uint64)
        for column in whole.T:
            total = mixed(total ^ column)
        found, rows = np.r_[found, total], np.r_[rows, few]
    return found, rows


def units(found: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A hash for each unit of weight: the shingle with its how-manieth occurrence in the text."""
    keys = found + mixed(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    first = np.r_[True, keys[order][1:] != keys[order][:-1]][: len(keys)]
    place = np.arange(len(keys))
    times = np.empty(len(keys), np.uint64)
    times[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mixed(found ^ mixed(times))


def signatures(owned: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts the earliest dart on every coordinate; ``NONE`` for texts without weight."""
    out = np.full(n * SIZE, NONE, np.uint64)
    weight = np.bincount(rows, minlength=n)
    reach = SIZE * (np.log(SIZE) + SLACK) / np.maximum(weight, 1)
    thrown = np.zeros(n, np.int64)
    chance = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))  # of at most so many darts in a region
    while len(rows):
        # Regions of rank [i, i + 1) up to the reach; each holds one dart on average.
        until = np.ceil(reach).astype(np.int64)
        more = (until - thrown)[rows]
        unit = np.repeat(np.arange(len(rows)), more)
        region = ranges(thrown[rows], more)
        seed = mixed(owned[unit] + region.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        darts = np.searchsorted(chance, (seed >> np.uint64(11)) * 2.0**-53)
        which = np.repeat(np.arange(len(seed)), darts)
        dart = mixed(seed[which] + ranges(np.ones(len(seed), np.int64), darts).astype(np.uint64))
        rank = region[which] + (dart >> np.uint64(32)) * 2.0**-32
        spot = mixed(dart)
        value = (rank * 2.0**24).astype(np.uint64) << np.uint64(24) | spot >> np.uint64(40)
        np.minimum.at(out, rows[unit[which]] * SIZE + (spot % np.uint64(SIZE)).astype(np.int64), value)
        # A coordinate without a dart may get one beyond the reach: throw on for those texts.
        thrown = until
        missing = (out.reshape(n, SIZE) == NONE).any(axis=1)
        again = missing[rows]
        owned, rows = owned[again], rows[again]
        reach = np.where(missing, 2.0 * until, until)
    return out.reshape(n, SIZE)


def sketch(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``copy`` (a digest of the text), ``bands`` and the packed ``signature``."""

    def begin():
        def apply(column: pa.Array) -> list[pa.Array]:
            found, rows = shingles(column)
            values, n = signatures(units(found, rows), rows, len(column)), len(column)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
            for place in range(ROWS):
                bands = mixed(bands + values[:, place::ROWS])
            empty = np.bincount(rows, minlength=n) == 0
            ends = np.r_[0, np.cumsum(np.where(empty, 0, BANDS))].astype(np.int32)
            copies = [None if t is None else hashlib.blake2b(t.encode(), digest_size=16).digest() for t in column.to_pylist()]
            return [
                pa.array(copies, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[~empty].reshape(-1).view(np.int64))),
                pa.array([row.tobytes() for row in (values & np.uint64(0xFF)).astype(np.uint8)], pa.binary()),
            ]

        return apply

    results = {"copy": "binary", "bands": "array<bigint>", "signature": "binary"}
    return map_texts(docs, text, list(keep), results, begin, 2 << 20)


def look_alike(one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Where the signatures along the last axis put the similarity at ``least`` or more."""
    return ((one == other).mean(axis=-1) - 1 / 256) / (1 - 1 / 256) >= least


def likely(pairs: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures put their similarity at ``least`` or more."""
    for side in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("doc_id").alias(side), F.col("signature").alias(f"{side}_signature")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SIZE) for i in (2, 3))
            found = pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"])
            yield found.filter(pa.array(look_alike(one, other, least)))

    columns = pairs.select("a", "b", "a_signature", "b_signature")
    return columns.mapInArrow(compare, "a bigint, b bigint")


def similar(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts have a weighted Jaccard similarity of ``least`` or more."""
    pairs = saved(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(docs.join(ids, "doc_id", "left_semi"))
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "a_text", 1 << 20):
                keys, rows = [], []
                for column in part.columns[2:]:
                    found, row = shingles(column)
                    keys.append(mixed(units(found, row) ^ mixed(row.astype(np.uint64))))
                    rows.append(row)
                keys, rows = np.concatenate(keys), np.concatenate(rows)
                order = np.argsort(keys)
                twice = order[1:][keys[order][1:] == keys[order][:-1]]
                common = np.bincount(rows[twice], minlength=part.num_rows)
                union = np.bincount(rows, minlength=part.num_rows) - common
                found = pa.RecordBatch.from_arrays(part.columns[:2], ["a", "b"])
                yield found.filter(pa.array(common >= least * union - 1e-9))

    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a bigint, b bigint")


def band_members(distinct: DataFrame) -> DataFrame:
    """Rows of bands with company: ``band``, ``doc_id``, ``size`` of the text, the band's count ``n`` and ``centre``.

    ``centre`` adds up the counts of a text's bands.  Among edited copies of one
    text it is greatest for those that most others resemble.
    """
    members = distinct.select(F.explode("bands").alias("band"), "doc_id", "size").distinct()
    members = members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    centres = members.groupBy("doc_id").agg(F.sum("n").alias("centre"))
    return members.join(centres, "doc_id")


def central_pairs(members: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of small bands; in large ones those of two central members with every other one."""
    lot = F.when(F.col("n") <= SMALL_BAND, F.col("doc_id")).otherwise(F.pmod(F.xxhash64("band", "doc_id"), F.lit(2)))
    chosen = members.groupBy("band", lot.alias("lot")).agg(F.max(F.struct("centre", "doc_id")).alias("chosen"))
    met = members.join(chosen.select("band", "chosen"), "band").where("doc_id <> chosen.doc_id")
    return met.select(F.least("doc_id", "chosen.doc_id").alias("a"), F.greatest("doc_id", "chosen.doc_id").alias("b")).distinct()


def open_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of large bands that hold several groups, dealt into cells ``(band, x, y)``.

    Each member outside the band's largest group (``outside``) meets every member in one cell.
    """
    placed = members.where(F.col("n") > SMALL_BAND).join(groups, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("band", "doc_id", "size", F.coalesce("group", "doc_id").alias("group"))
    parts = placed.groupBy("band", "group").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    bands = parts.groupBy("band").agg(
        F.max(F.struct("n", "group", "size")).alias("largest"), F.sum("n").alias("n"), F.sum("size").alias("size")
    )
    blocks = lambda n, size: F.ceil(F.greatest(n / CELL, size / CELL_BYTES))
    bands = bands.where("n > largest.n").select(
        "band",
        F.col("largest.group").alias("largest"),
        blocks(F.col("n") - F.col("largest.n"), F.col("size") - F.col("largest.size")).alias("height"),
        blocks(F.col("n"), F.col("size")).alias("width"),
    )
    rows = placed.join(bands, "band")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    columns = ["band", "doc_id", "group"]
    outside = rows.where("group <> largest").select(*columns, F.lit(True).alias("outside"), own("height").alias("x"), each("width").alias("y"))
    return outside.union(rows.select(*columns, F.lit(False), each("height"), own("width")))


def common_units(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each of the first ``n`` texts has in common with each other one, and every text's weight."""
    found, rows = shingles(texts)
    _, place, times = np.unique(units(found, rows), return_inverse=True, return_counts=True)
    weight = np.bincount(rows, minlength=len(texts))
    shared = times[place] > 1
    place, rows = (np.cumsum(times > 1) - 1)[place[shared]], rows[shared]
    order = np.argsort(place)
    place, rows = place[order], rows[order]
    common = np.zeros((n, len(texts) - n))
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, SHARED):
        part = slice(*np.searchsorted(place, [start, start + SHARED]))
        has = np.zeros((len(texts), SHARED), np.float32)
        has[rows[part], place[part] - start] = 1
        common += has[:n] @ has[n:].T
    return common, weight


def similar_in_cells(cells: DataFrame, distinct: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b)`` of different groups that meet in a cell and are similar by ``least`` or more."""

    def compare(cell: pa.Table) -> pa.Table:
        ids, groups, outside = (cell[name].to_numpy() for name in ("doc_id", "group", "outside"))
        signed = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint8).reshape(-1, SIZE)
        one, other = np.flatnonzero(outside), np.flatnonzero(~outside)
        near = look_alike(signed[one][:, None], signed[other], least - MARGIN) & (groups[one][:, None] != groups[other])
        rows, columns = near.any(axis=1), near.any(axis=0)
        one, other, near = one[rows], other[columns], near[rows][:, columns]
        if near.size:
            common, weight = common_units(cell["text"].take(pa.array(np.r_[one, other])).combine_chunks(), len(one))
            union = weight[: len(one), None] + weight[len(one) :] - common
            near &= common >= least * union - 1e-9
        a, b = np.nonzero(near)
        return pa.table({"a": ids[one[a]], "b": ids[other[b]]})

    cells = cells.join(distinct.select("doc_id", "signature"), "doc_id").join(docs, "doc_id")
    return cells.groupBy("band", "x", "y").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``group_id`` of every row; near-duplicates share a group, named by its least id."""
    docs = docs.select(docs[f"`{doc_id}`"].cast("bigint").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    signed = saved(sketch(docs.withColumn("size", F.octet_length("text")), keep=("doc_id", "size")))
    known = signed.where(F.col("doc_id").isNotNull() & F.col("copy").isNotNull())
    copies = known.groupBy("copy").agg(F.min("doc_id").alias("first"))
    distinct = saved(known.join(copies, F.col("doc_id") == F.col("first"), "left_semi"))
    members = saved(band_members(distinct))
    groups = connected_components(similar(likely(central_pairs(members), distinct, SIMILARITY - MARGIN), docs, SIMILARITY))
    more = saved(similar_in_cells(open_cells(members, groups), distinct, docs, SIMILARITY))
    if not more.isEmpty():
        groups = connected_components(more.union(groups))
    named = copies.join(groups, copies["first"] == groups.node, "left").select(
        F.col("copy").alias("same"), F.coalesce("group", "first").alias("group_id")
    )
    return signed.join(named, F.col("copy") == F.col("same"), "left").select(
        F.col("doc_id").alias(doc_id), F.coalesce("group_id", "doc_id").alias("group_id")
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each group, the one with the least id, with all its columns.

    Of rows that repeat an id and its text one stays.  Rows with one id and different
    texts go together as soon as one of the texts has a near-duplicate with a lesser id.
    """
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    rows = docs.toDF(*names.values())
    ids = near_duplicate_groups(rows, names[text], names[doc_id]).toDF("_id", "_group")
    ids = saved(ids.where("_id is not null").groupBy("_id").agg(F.min("_group").alias("_group"), F.count("*").alias("_n")))
    own = F.col(names[doc_id]) == F.col("_id")
    left = rows.join(ids.where("_group <> _id"), own, "left_anti")
    repeated = ids.where("_n > 1")
    if not repeated.isEmpty():  # only their texts have to meet
        once = left.join(repeated, own, "left_semi").dropDuplicates([names[doc_id], names[text]])
        left = left.join(repeated, own, "left_anti").union(once)
    return left.toDF(*docs.columns)


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
