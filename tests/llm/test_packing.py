"""Packing against an exhaustive search on small instances, and whole documents put together again."""

import functools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from ordermill.llm import bpe, packing
from tests.llm.test_corpus_operators import ODD, SCHEMA, prose


def fewest(sizes: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying all fillings around the largest piece."""

    @functools.cache
    def solve(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        best = len(left)
        first, rest = left[0], left[1:]

        def fill(at: int, room: int, others: tuple[int, ...]) -> None:
            nonlocal best
            if at == len(rest):
                best = min(best, 1 + solve(others))
                return
            if rest[at] <= room:
                fill(at + 1, room - rest[at], others)
            fill(at + 1, room, (*others, rest[at]))

        fill(0, capacity - first, ())
        return best

    return solve(tuple(sorted(sizes, reverse=True)))


def histogram(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1)


def total(fillings):
    return sum(times for _, times in fillings)


def test_fixed_sets_never_cost_a_sequence():
    draw = random.Random(1)
    for _ in range(150):
        capacity = draw.choice((10, 17, 30))
        sizes = [draw.randint(draw.choice((1, capacity // 4)), capacity) for _ in range(draw.randint(1, 9))]
        counts = histogram(sizes, capacity)
        fixed = packing.fix_dominating(counts)
        rest = tuple(np.repeat(np.arange(capacity + 1), counts).tolist())
        assert total(fixed) + fewest(rest, capacity) == fewest(tuple(sizes), capacity), sizes


def test_plans_place_every_piece_once_and_fill_sequences_well():
    draw = np.random.default_rng(2)
    for top in (1024, 300):
        counts = histogram(draw.integers(1, top + 1, 20_000), 1024)
        fillings = packing.plan_sequences(counts)
        used = np.zeros_like(counts)
        for pieces, times in fillings:
            assert times > 0 and sum(size * each for size, each in pieces) <= 1024
            for size, each in pieces:
                used[size] += each * times
        assert (used == counts).all()
        assert total(fillings) <= 1.003 * -(-int(counts @ np.arange(1025)) // 1024) + 1
        assert len(packing.places(fillings)) < 8 * 1024


def test_sequences_hold_all_documents(spark):
    texts = [*ODD, *(prose(i, 30 * i) for i in range(40)), prose(1, 5000), "Made up é <|endoftext|> 漢字"]
    docs = spark.createDataFrame([(i % 47, t) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    tokenizers = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    expected = sorted((i % 47, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in enumerate(texts))
    pieces = packing.cut_into_pieces(docs, bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken")))
    packed = packing.pack(pieces)
    rows = packed.collect()
    whole = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in packing.sequences(packed).collect()}
    assert sum(map(len, whole.values())) == sum(len(ids) for _, ids in expected)
    assert max(map(len, whole.values())) <= 1024 and len(whole) == -(-sum(map(len, whole.values())) // 1024)
    for r in rows:
        assert whole[r.sequence_id][r.offset : r.offset + r.length].tobytes() == r.tokens
    cut = sorted((i, ids[max(0, e - 1024) : e]) for i, ids in expected for e in range(len(ids), 0, -1024))
    assert sorted((r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in rows) == cut


def test_no_documents_give_no_sequences(spark):
    assert packing.pack(packing.cut_into_pieces(spark.createDataFrame([], SCHEMA), {b"a": 0})).count() == 0
