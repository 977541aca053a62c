"""Byte-level BPE encoding and decoding of whole corpora.

Texts are split into pre-tokens by a pattern.  Each distinct pre-token goes to
one bucket of a global shuffle and is encoded there once, however often it
occurs; its ids are joined back to every place where it stood.  Decoding joins
ids with the table of token bytes, whose size the vocabulary fixes.

The vocabulary is a file of base64 tokens and ranks.  Special tokens play no
role: their strings are ordinary text.  Null and empty texts have no tokens, and
a null list of ids decodes to no bytes.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.blocks import ask_in_blocks, by_bucket, from_planes, packed, planes, unpacked
from ordermill.llm.texts import Words, map_texts, ranges, text_bytes

#: How the vocabulary's makers split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern with Unicode's White_Space spelled out, which ``regex`` sees wider.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]")
BLOCK_BYTES = 12 << 20
LONG_TEXT = 1 << 22


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary(dict):
    """Numbers each word when it is first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return len(self) - 1


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and ``tokens``, the ids of the whole text, of every row."""

    def cut(block: pa.RecordBatch, buckets: int):
        split, vocabulary, data = regex.compile(SPLIT), Vocabulary(), []
        for text in block.column("text").to_pylist():
            if text and len(text) > LONG_TEXT:
                found = np.fromiter((vocabulary[m[0]] for m in split.finditer(text)), np.int32)
            else:
                found = np.array([*map(vocabulary.__getitem__, split.findall(text or ""))], np.int32)
            data.append(packed(planes(found)))
        words = list(vocabulary)
        whole = Words(*text_bytes(pa.array(words, pa.string())), np.ones(256, bool)).hashes()[0]

        def questions():
            for bucket, places in by_bucket((whole % np.uint64(buckets)).astype(np.int64)):
                yield bucket, packed((planes(places.astype(np.int32)), [words[i] for i in places.tolist()]))

        return data, questions()

    encoders: list[tiktoken.Encoding] = []  # one for each task, made by its first bucket

    def answer(questions: list[bytes]) -> list[bytes]:
        known: dict[str, list[int]] = {}
        if not encoders:
            encoders.append(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))
        answers = []
        for question in questions:
            places, words = unpacked(question)
            for word in words:
                if word not in known:
                    known[word] = encoders[0].encode_ordinary(word)
            found = [known[w] for w in words]
            ids = np.fromiter((i for f in found for i in f), np.int32)
            answers.append(packed((places, planes(np.array([*map(len, found)], np.int32)), planes(ids))))
        return answers

    def finish(_: pa.Table, data: list[bytes], answers: list[bytes]) -> list[pa.Array]:
        parts = [[from_planes(x, np.int32) for x in unpacked(a)] for a in answers]
        places, sizes, ids = (np.concatenate([np.zeros(0, np.int32), *(p[i] for p in parts)]) for i in range(3))
        first, count = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        first[places], count[places] = np.cumsum(sizes) - sizes, sizes
        words = [from_planes(unpacked(d), np.int32) for d in data]
        joined = np.concatenate([np.zeros(0, np.int32), *words])
        if len(joined) and joined.max() >= len(places):
            raise RuntimeError("the input gave other rows when a task ran again; store it first")
        ends = np.cumsum(np.array([0, *map(len, words)]))
        ends = np.r_[0, np.cumsum(count[joined])][ends]
        tokens = ids[ranges(first[joined], count[joined])]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32()))]

    return ask_in_blocks(docs, text, list(keep), BLOCK_BYTES, cut, answer, finish, {"tokens": "array<int>"})


def decode(
    rows: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and ``decoded``, the bytes that the ids stand for, of every row."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    def begin():
        known = pa.array(table, pa.large_binary())

        def join(column: pa.ListArray) -> list[pa.Array]:
            column = column.fill_null(pa.scalar([], column.type)) if column.null_count else column
            ends = column.offsets.to_numpy()
            _, offsets, data = known.take(column.values.slice(ends[0], ends[-1] - ends[0])).buffers()
            ends = np.frombuffer(offsets, np.int64)[ends - ends[0]].astype(np.int64)
            whole = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), data])
            return [whole.cast(pa.binary())]

        return join

    return map_texts(rows, tokens, list(keep), {"decoded": "binary"}, begin)


def token_digests_from_tables(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both show whether two runs agree."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, ranks).select(
        "doc_id",
        "tokens",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
    )
    decoded = decode(encoded, ranks, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
