"""Ranked search against scoring every document for every query."""

import collections
import math
import random
import re

import pytest

from ordermill.llm import lexical_search
from tests.llm.test_corpus_operators import ODD, SCHEMA, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, queries, wanted=20):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs if terms(t)]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    found = []
    for query, text in queries:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * total // length
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), i))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:wanted]
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("at_once", [lexical_search.QUERIES_AT_ONCE, 4])
def test_ranks_equal_those_of_scoring_everything(spark, at_once):
    draw = random.Random(1)
    docs = [*ODD, *(prose(i, draw.choice((5, 40, 200))) for i in range(900)), *([prose(3, 40)] * 60), "École ÉCOLE x_y a1"]
    docs = list(enumerate(docs))
    queries = [("a", prose(1, 30)), ("b", prose(2, 3) + " " + prose(2, 3)), ("a", "ÉCOLE Y"), (None, prose(3, 40)), ("c", None), ("d", "unheard")]
    table = spark.createDataFrame(docs, SCHEMA).repartition(5)
    items = spark.createDataFrame(queries, "item_id string, text string")
    found = lexical_search.search_documents(table, items, at_once=at_once)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, queries)


def test_stored_benchmark(spark, odd_tables):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{odd_tables}/{name}.parquet").select(*columns[name]).collect()]
    columns = {"documents": ["doc_id", "text"], "benchmark": ["item_id", "text"]}
    found = lexical_search.benchmark_neighbours_from_tables(spark, odd_tables)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(read("documents"), read("benchmark"))


def test_nothing_is_found_without_documents_or_queries(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], SCHEMA), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.search_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.search_documents(docs, queries.limit(0)).count() == 0
