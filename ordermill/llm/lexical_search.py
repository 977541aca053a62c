"""The best documents for each of many queries, ranked by term frequencies.

The score of a document is a sum over the query's terms, repeats included, of the term's
weight times its saturated frequency in the document (the BM25 family, in integers so
that every machine agrees).  Counts of documents and terms cover the whole collection.

Of each document only the terms that some query asks for are kept, as one row.  Its
impacts are folded into a sketch: terms hash to coordinates, and each coordinate holds
the greatest impact.  One matrix product of many sketches with all queries gives upper
bounds of all scores.  For each query, documents are then scored exactly in order of
falling bounds until no bound reaches the score of the last wanted rank.  A first pass
over a few documents sets a score to reach for each query, so later tasks only look at
documents that may matter; it doesn't change the result.

A term is a run of ASCII letters and digits and of all other non-ASCII characters, with
A-Z in lower case.  Null texts have no terms, and documents without terms don't count.
Queries come in blocks that every task can hold, each with its own pass over the
documents, so there may be any number of them.  Queries without terms find nothing, and
repeated query rows are ranked each on its own.  Equal scores rank by ascending document
id, and a document without an id can't be found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.components import stored
from ordermill.llm.texts import Words, letters_and_digits, lower_ascii, map_texts, text_bytes
from ordermill.streaming.scratch import run_folder

WANTED = 20
COORDINATES = 2048
QUERIES_AT_ONCE, LETTERS_AT_ONCE = 4096, 1 << 24  # what a block of queries may hold
AT_ONCE = 1024  # documents whose bounds are held at once
FIRST_SHARE = 64  # one in so many documents sets the scores to reach
SHARPNESS, LENGTH_PART, UNIT = 12, 25, 1000  # saturation in tenths, percent of the length's influence, scale of weights


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each text's begin."""
    data, offsets = text_bytes(column)
    words = Words(lower_ascii(data), offsets, letters_and_digits())
    return words.hashes()[0], words.first


@dataclass
class Queries:
    """Queries as sorted (query, term) pairs with the times a term is repeated, over the vocabulary of all."""

    vocabulary: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    times: np.ndarray

    @staticmethod
    def read(texts: list[str | None]) -> Queries:
        hashes, first = terms_of(pa.array(texts, pa.string()))
        vocabulary, term = np.unique(hashes, return_inverse=True)
        rows = np.repeat(np.arange(len(texts)), np.diff(first))
        pairs, times = np.unique(rows * max(1, len(vocabulary)) + term, return_counts=True)
        rows, terms = np.divmod(pairs, max(1, len(vocabulary)))
        return Queries(vocabulary, np.searchsorted(rows, np.arange(len(texts) + 1)), terms, times)


def postings(docs: DataFrame, queries: Queries, text: str, doc_id: str) -> DataFrame:
    """Each document's ``n`` terms, and the ``terms`` of the queries that it holds with their ``times``."""

    def begin():
        known = queries.vocabulary
        maybe = np.zeros(1 << 16, bool)
        maybe[known & np.uint64(0xFFFF)] = True

        def find(column: pa.Array) -> list[pa.Array]:
            hashes, first = terms_of(column)
            at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
            place = np.searchsorted(known, hashes[at])
            hit = place < len(known)
            hit[hit] = known[place[hit]] == hashes[at[hit]]
            rows = np.searchsorted(first, at[hit], side="right") - 1
            pairs, times = np.unique(rows * max(1, len(known)) + place[hit], return_counts=True)
            rows, terms = np.divmod(pairs, max(1, len(known)))
            ends = pa.array(np.searchsorted(rows, np.arange(len(column) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, times)]
            return [pa.array(np.diff(first), pa.int64()), *lists]

        return find

    docs = docs.select(docs[f"`{doc_id}`"].cast("bigint").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    return map_texts(docs, "text", ["doc_id"], {"n": "bigint", "terms": "array<int>", "times": "array<int>"}, begin)


def term_weights(total: int, holding: np.ndarray) -> np.ndarray:
    """The weight of terms that so many of all documents hold."""
    return np.floor(UNIT * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)


@dataclass
class Search:
    """Ranks documents for all queries; ``reach`` are scores that a document needs to matter."""

    queries: Queries
    weights: np.ndarray
    documents: int
    length: int  # all documents' terms
    wanted: int
    reach: np.ndarray

    def impacts(self, n: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each term of a document with ``n`` terms adds to a score."""
        norm = 100 - LENGTH_PART + LENGTH_PART * n * self.documents // self.length
        return self.weights[terms] * (UNIT**3 * times // (UNIT * times + SHARPNESS * norm))

    def bounds(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n: int) -> np.ndarray:
        """An upper bound of the score of each of ``n`` documents for each query."""
        sketch = np.zeros(n * COORDINATES, np.float32)
        np.maximum.at(sketch, rows * COORDINATES + self.coordinate[terms], impacts.astype(np.float32))
        return sketch.reshape(n, COORDINATES) @ self.asked * np.float32(1.0001)  # more than all rounding takes away

    def begin(self) -> None:
        """Prepare what a task needs only once."""
        queries = self.queries
        self.coordinate = (queries.vocabulary >> np.uint64(20)).astype(np.int64) % COORDINATES
        rows = np.repeat(np.arange(len(queries.first) - 1), np.diff(queries.first))
        self.asked = np.zeros((COORDINATES, len(queries.first) - 1), np.float32)
        np.add.at(self.asked, (self.coordinate[queries.terms], rows), queries.times.astype(np.float32))
        self.reach = self.reach.copy()

    def exact(self, query: int, docs: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """The scores of some documents, from the sorted (document, term) ``keys`` of all."""
        own = slice(self.queries.first[query], self.queries.first[query + 1])
        wanted = docs[:, None] * len(self.weights) + self.queries.terms[own]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, impacts[at], 0) @ self.queries.times[own]

    def best(self, ids: np.ndarray, n: np.ndarray, first: np.ndarray, terms: np.ndarray, times: np.ndarray) -> Iterator[tuple]:
        """Query, ids and scores of the documents that may be among the wanted ones."""
        rows = np.repeat(np.arange(len(ids)), np.diff(first))
        impacts = self.impacts(n[rows], terms, times)
        keys = rows * len(self.weights) + terms
        bounds = self.bounds(rows, terms, impacts, len(ids))
        for query in np.flatnonzero((bounds >= np.maximum(self.reach, 1)).any(axis=0)).tolist():
            docs = np.flatnonzero(bounds[:, query] >= max(self.reach[query], 1))
            docs = docs[np.argsort(-bounds[docs, query], kind="stable")]
            found, scores = docs[:0], np.zeros(0, np.int64)
            for start in range(0, len(docs), 2 * self.wanted):
                some = docs[start : start + 2 * self.wanted]
                if bounds[some[0], query] < self.reach[query]:
                    break
                found, scores = np.r_[found, some], np.r_[scores, self.exact(query, some, keys, impacts)]
                order = np.lexsort((ids[found], -scores))[: self.wanted]
                found, scores = found[order], scores[order]
                if len(found) == self.wanted:
                    self.reach[query] = max(self.reach[query], scores[-1])
            matter = scores >= max(self.reach[query], 1)
            if matter.any():
                yield query, ids[found[matter]], scores[matter]


def candidates(rows: DataFrame, search: Search) -> DataFrame:
    """Documents that may be among the wanted ones of a query: ``query``, ``doc_id`` and ``score``."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search.begin()
        for whole in batches:
            for start in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(start, AT_ONCE)
                ids, n, terms, times = batch.columns
                first = np.r_[0, np.cumsum(terms.value_lengths().to_numpy())]
                lists = (x.flatten().to_numpy().astype(np.int64) for x in (terms, times))
                for query, found, scores in search.best(ids.to_numpy(), n.to_numpy(), first, *lists):
                    columns = [pa.array([query] * len(found), pa.int32()), pa.array(found), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return rows.select("doc_id", "n", "terms", "times").mapInArrow(rank, "query int, doc_id bigint, score bigint")


def blocks(queries: Iterable[Row], most: int) -> Iterator[list[Row]]:
    """The rows in lists of at most so many, and of bounded length unless a single text is longer."""
    block, letters = [], 0
    for row in queries:
        size = len(row.text or "")
        if block and (len(block) == most or letters + size > LETTERS_AT_ONCE):
            yield block
            block, letters = [], 0
        block.append(row)
        letters += size
    if block:
        yield block


def rank_block(docs: DataFrame, asked: list[Row], id_type: str, text: str, doc_id: str, wanted: int) -> DataFrame:
    """The best documents for some queries: ``query`` (its id), ``rank``, ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    read = Queries.read([r.text for r in asked])
    rows = stored(postings(docs, read, text, doc_id), "search").where("n > 0")
    size = rows.agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    holding = np.zeros(len(read.vocabulary), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms
        holding[term] = n
    search = Search(
        read, term_weights(size.documents, holding), size.documents, size.length or 1, wanted, np.zeros(len(asked), np.int64)
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    rows = rows.where("doc_id is not null and size(terms) > 0")
    few = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    for row in ranked(candidates(few, search)).where(F.col("rank") == wanted).collect():
        search.reach[row["query"]] = row.score
    names = spark.createDataFrame(
        [(i, r.id) for i, r in enumerate(asked)], f"query int, _id {id_type}"
    )
    found = ranked(candidates(rows, search)).join(F.broadcast(names), "query")
    return found.select(F.col("_id").alias("query"), "rank", "doc_id", "score")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    query_id: str = "item_id",
    query_text: str = "text",
    wanted: int = WANTED,
    at_once: int = QUERIES_AT_ONCE,
) -> DataFrame:
    """For each row of ``queries`` its ``query_id`` and the ``wanted`` best documents: ``rank``, ``doc_id``, ``score``."""
    spark, id_type = docs.sparkSession, queries.schema[query_id].dataType.simpleString()
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    store, parts = run_folder(spark, "ranks"), []
    for block in blocks(asked.toLocalIterator(), at_once):
        parts.append(f"{store}/{len(parts)}")
        rank_block(docs, block, id_type, text, doc_id, wanted).write.parquet(parts[-1])
    schema = f"query {id_type}, rank int, doc_id bigint, score bigint"
    found = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    return found.toDF(query_id, "rank", doc_id, "score")


def benchmark_neighbours_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return search_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
