"""Find passages of benchmark items in training documents and remove what they contaminate.

Items and documents are compared as lower-cased words.  A window is a run of
``WINDOW`` words of an item, or a whole shorter item.  The items' words form a
generalised suffix automaton, which every task builds for itself; documents stream through it and the
longest matching run is tracked word by word.  Every word inside an occurrence of a
window is hit.  Benchmarks above ``SHARD_CHARS`` are split by item into several
automata.  Documents pass through one after the other and are stored in between, so
driver and tasks hold one shard at a time.

Null or empty texts have no words and no hits.  Items without words match
nothing, repeated items count once by id, and an item without an id marks words
but isn't listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.automaton import SuffixAutomaton
from ordermill.llm.components import saved
from ordermill.llm.texts import Words, letters_and_digits, lower_ascii, map_texts, text_bytes

WINDOW = 13
SHARD_CHARS = 4 << 20
LEAST_COVERAGE = 0.05
FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
FOUND_TYPE = pa.struct({
    "n_words": pa.int64(),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "items": pa.list_(pa.string()),
})


def words_of(column: pa.Array) -> tuple[Words, np.ndarray]:
    data, offsets = text_bytes(column)
    words = Words(lower_ascii(data), offsets, letters_and_digits())
    return words, words.hashes()[0]


class Benchmark:
    """The automaton of some items, their sorted vocabulary and the word pairs they hold."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        words, hashes = words_of(pa.array(texts, pa.string()))
        self.vocabulary, index = np.unique(hashes, return_inverse=True)
        self.automaton, self.shortest, pairs = SuffixAutomaton(), window, [np.zeros(0, np.int64)]
        runs = [index[a:b] for a, b in zip(words.first, words.first[1:])]
        for run in runs:
            self.automaton.add(run.tolist())
        for label, run in zip(ids, runs):
            self.automaton.mark(run.tolist(), window, label)
            self.shortest = min(self.shortest, len(run) or window)
            pairs.append(run[:-1] * len(self.vocabulary) + run[1:])
        self.pairs = np.unique(np.concatenate(pairs))

    def candidates(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ids, and starts and ends of the runs whose neighbours all occur side by side in items."""
        size = len(self.vocabulary)
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), size - 1)
        known = self.vocabulary[ids] == hashes
        joined = known[1:] & known[:-1]
        edges = words.first[(words.first > 0) & (words.first < len(hashes))]
        joined[edges - 1] = False
        at = np.flatnonzero(joined)
        codes = ids[at] * size + ids[at + 1]
        place = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        joined[at] = self.pairs[place] == codes if len(self.pairs) else False
        starts = np.flatnonzero(known & np.r_[True, ~joined])
        ends = np.flatnonzero(known & np.r_[~joined, True]) + 1
        long = ends - starts >= self.shortest
        return ids, starts[long], ends[long]

    def find(self, column: pa.Array) -> list[pa.Array]:
        """For each text its number of words, the hit spans of words and the ids of the items found."""
        words, hashes = words_of(column)
        found: list[dict] = [{"n_words": n, "spans": [], "items": set()} for n in words.counts.tolist()]
        if len(hashes) and len(self.vocabulary):
            ids, starts, ends = self.candidates(words, hashes)
            rows = np.searchsorted(words.first, starts, side="right") - 1
            for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
                begin = start - int(words.first[row])
                for place, (state, length) in enumerate(self.automaton.matches(ids[start:end].tolist()), begin + 1):
                    for size, labels in self.automaton.marked(state) if length >= self.shortest else ():
                        if size <= length:
                            add_span(found[row]["spans"], place - size, place)
                            found[row]["items"] |= labels
        for result in found:
            result["items"] = sorted(x for x in result["items"] if x is not None)
        return [pa.array(found, FOUND_TYPE)]


def add_span(spans: list[dict], start: int, end: int) -> None:
    """Add a span that ends no earlier than those before it, joined with the ones that it touches."""
    while spans and spans[-1]["end"] >= start:
        start = min(start, spans.pop()["start"])
    spans.append({"start": start, "end": end})


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """The ``keep`` columns, ``n_words``, hit ``spans`` (word positions) and found ``items`` (sorted ids)."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    items = items.where(F.length("text") > 0)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = total // shard_chars + 1
    found = [f"_found{shard}" for shard in range(shards)]
    rows = docs
    for shard, name in enumerate(found):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(shards)) == shard).collect()
        ids, texts = [r.id for r in own], [r.text for r in own]
        still_read = [text] if shard < shards - 1 and text not in keep else []
        begin = lambda ids=ids, texts=texts: Benchmark(ids, texts, window).find
        rows = map_texts(rows, text, [*keep, *still_read, *found[:shard]], {name: FOUND}, begin)
        if shards > 1:
            rows = saved(rows)
    return rows.select(
        *[F.col(f"`{c}`") for c in keep if c not in ("n_words", "spans", "items")],
        F.col(f"{found[0]}.n_words"),
        (F.col(f"{found[0]}.spans") if shards == 1 else joined([f"{name}.spans" for name in found])).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{name}.items" for name in found])))).alias("items"),
    )


def joined(lists: list[str]) -> Column:
    """The spans of all lists in order, those that overlap or touch as one."""

    def add(so_far: Column, span: Column) -> Column:
        last = F.try_element_at(so_far, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(so_far) == 0) | (last["end"] < span["start"])
        return F.when(apart, F.concat(so_far, F.array(span))).otherwise(
            F.concat(F.slice(so_far, 1, F.size(so_far) - 1), F.array(longer))
        )

    spans = F.array_sort(F.flatten(F.array(*lists)))
    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def n_hit(spans: str = "spans") -> Column:
    """How many words lie in the spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])


def is_contaminated(least_coverage: float = LEAST_COVERAGE) -> Column:
    """True where the found spans cover at least this share of a document's words."""
    hit = n_hit()
    return (hit > 0) & (hit >= F.col("n_words") * F.lit(least_coverage).cast("decimal(9,6)"))


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words in their spans and the white space after those."""
    words, offsets, left = words_of(texts)[0], text_bytes(texts)[1], []
    for row, (text, own) in enumerate(zip(texts.to_pylist(), spans.to_pylist())):
        if text is not None:
            data, parts, done = text.encode(), [], 0
            for start, end in sorted((span["start"], span["end"]) for span in own):
                begin, stop = (int(x - offsets[row]) for x in (words.starts[words.first[row] + start], words.ends[words.first[row] + end - 1]))
                parts.append(data[done:begin])
                done = max(done, stop + len(data[stop:]) - len(data[stop:].lstrip()))
            text = b"".join([*parts, data[done:]]).decode()
        left.append(text)
    return pa.array(left, pa.string())


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    length: str = "n_chars",
    least_coverage: float = LEAST_COVERAGE,
    least_words: int = WINDOW,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """The documents without what benchmark passages contaminate.

    Documents that passages cover by ``least_coverage`` or more go.  From the others
    each passage of ``least_words`` or more is cut; shorter ones, which only items
    shorter than a window leave, are too common to tell a leak.  ``length`` is a column
    that holds the text's length, if there is one.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    found = find_benchmark_passages(
        docs.toDF(*names), items, text=names[docs.columns.index(text)], keep=tuple(names), shard_chars=shard_chars
    )
    found = found.where(~is_contaminated(least_coverage))
    found = found.withColumn("spans", F.filter("spans", lambda span: span["end"] - span["start"] >= least_words))
    column, cut = names[docs.columns.index(text)], F.size("spans") > 0
    left = F.arrow_udf(without_spans, "string")(F.when(cut, F.col(column)), F.col("spans"))
    found = found.withColumn(column, F.when(cut, left).otherwise(F.col(column)))
    if length in docs.columns:
        found = found.withColumn(names[docs.columns.index(length)], F.length(column).cast(docs.schema[length].dataType))
    return found.select(*names).toDF(*docs.columns)


def benchmark_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
