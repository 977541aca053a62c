"""From raw documents to token ids: the training-data pipeline.

Each stage gets what the one before it kept, from a stored table, and returns the
columns of the documents; the last one returns token ids.

* quality: documents that the classifier rejects go.
* near-duplicates: one document of each group stays, the one with the least id.
* repeated passages: what an earlier document has said is cut out of the text.
* benchmark passages: documents that benchmark items cover too much of go; from others the passages are cut.
* tokens: texts become ids of a byte-level BPE vocabulary.

Null and empty texts are rejected by the first stage; a text that later loses all its
words stays as an empty one.  Of repeated rows one stays.  Columns that the documents
have beside ``doc_id``, ``text``, ``source`` and ``lang`` may have any names and are kept
up to the last stage.  No documents give no tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import bpe, decontamination, near_duplicates, passages, quality
from ordermill.streaming.scratch import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.drop_bad(docs, quality.learn_from_tables(spark, docs, folder), "source", "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return passages.cut_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, ranks, keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Send the folder's documents through all stages; each result is stored in the shared scratch folder."""
    docs, store = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{store}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
