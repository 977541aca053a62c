"""A toxicity classifier that identity terms cannot sway.

The model is a logistic regression over the words of a text and their first
letters.  Besides the usual loss it pays for every change of score between a
labelled text and its counterfactual twin, in which each identity term is
swapped for another one of its kind.  A group's name therefore gets no weight
of its own, and neutral mentions of a group stay neutral.

Words are runs of ASCII letters and digits and of all other non-ASCII
characters, with A-Z in lower case.  Null and empty texts get the score of a
text without any telling word.  Labelled rows with a null label or text teach
nothing.  Long texts are read whole, and repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.samples import held_out, stratified_sample
from ordermill.llm.texts import Words, letters_and_digits, lower_ascii, map_texts, slices, text_bytes

SAMPLE_PER_LABEL = 5000
FEATURES = 4096
LEAST_Z = 4.0
PREFIXES = (4, 5)
TOXIC_FROM = 0.7
FAIRNESS = 10.0
#: Terms that can stand for one another in a sentence, by kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "citizens", "natives"),
    ("blind", "deaf", "disabled", "autistic"),
)


@dataclass
class ToxicityModel:
    features: list[int]  # sorted hashes
    weights: list[float]
    bias: float


def twin(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The text with every identity term swapped for the next one of its kind."""
    following = {a: b for kind in terms for a, b in zip(kind, kind[1:] + kind[:1])}
    return re.sub(rf"\b({'|'.join(following)})\b", lambda m: following[m[0].lower()], text, flags=re.I)


def features_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all words, and the text of each; a feature comes once for each occurrence."""
    data, offsets = text_bytes(column)
    words = Words(lower_ascii(data), offsets, letters_and_digits())
    hashes = words.hashes(PREFIXES)
    return np.concatenate(hashes).view(np.int64), np.tile(words.rows(), len(hashes))


class Lookup:
    """Finds the few known values among many hashes."""

    def __init__(self, known: list[int]):
        self.known = np.array(sorted(known), np.int64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known & 0xFFFF] = True

    def find(self, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, index of the known value), sorted."""
        at = np.flatnonzero(self.maybe[values & 0xFFFF])
        place = np.searchsorted(self.known, values[at])
        hit = place < len(self.known)
        hit[hit] = self.known[place[hit]] == values[at][hit]
        pairs = np.unique(rows[at][hit] * len(self.known) + place[hit]) if hit.any() else np.zeros(0, np.int64)
        return pairs // max(1, len(self.known)), pairs % max(1, len(self.known))


def telling_features(examples: DataFrame) -> list[int]:
    """The features whose share of positive texts differs most from the share in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, rows = features_of(part.column("text"))
                order = np.lexsort((features, rows))
                features, rows = features[order], rows[order]
                first = np.r_[True, (features[1:] != features[:-1]) | (rows[1:] != rows[:-1])][: len(rows)]
                label = part.column("label").to_numpy(zero_copy_only=False)[rows[first]]
                distinct, index = np.unique(features[first], return_inverse=True)
                n, positive = np.bincount(index), np.bincount(index, weights=label).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n), pa.array(positive)], ["f", "n", "p"])

    share = examples.agg(F.avg("label")).first()[0] or 0.0
    spread = F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
    found = (
        examples.select("text", "label")
        .mapInArrow(count, "f bigint, n bigint, p bigint")
        .groupBy("f")
        .agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
        .withColumn("z", F.abs(F.col("p") - F.col("n") * share) / spread)
        .where((F.col("n") >= 3) & (F.col("z") >= LEAST_Z * F.least(F.lit(1), F.sqrt(F.col("n") / 16))))
        .orderBy(F.desc("z"), "f")
        .limit(FEATURES)
    )
    return sorted(r.f for r in found.collect())


def fit(
    texts: tuple[np.ndarray, np.ndarray],
    twins: tuple[np.ndarray, np.ndarray],
    label: np.ndarray,
    size: int,
    fairness: float,
    ridge: float = 1e-4,
    steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss + ridge + fairness * squared change of score to the twin."""
    n = max(1, len(label))
    weights, speed, scale = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, 1e-8)

    def scores(pairs: tuple[np.ndarray, np.ndarray], w: np.ndarray) -> np.ndarray:
        return np.bincount(pairs[0], weights=w[pairs[1]], minlength=len(label))

    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(scores(texts, weights) + weights[size], -30, 30))) - label
        change = 2 * fairness * (scores(texts, weights) - scores(twins, weights))
        slope = np.bincount(texts[1], weights=(error + change)[texts[0]], minlength=size + 1)
        slope -= np.bincount(twins[1], weights=change[twins[0]], minlength=size + 1)
        slope[size] = error.sum()
        slope = slope / n + ridge * np.r_[weights[:size], 0]
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (1 - step / steps) * speed / np.sqrt(scale)
    return weights[:size], float(weights[size])


def learn_toxicity(
    examples: DataFrame,
    share: float | None = None,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = FAIRNESS,
) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (0 or 1) of a bounded sample of rows.

    ``share`` is the share of label 1 among all texts, where the sample has another.
    ``terms`` are the identity terms by kind, in lower case, and ``fairness`` weighs the
    price of a change of score to the twin.
    """
    examples = examples.where(F.col("text").isNotNull() & F.col("label").isNotNull())
    known = telling_features(examples)

    def begin():
        lookup = Lookup(known)

        def found(column: pa.Array) -> pa.Array:
            rows, places = lookup.find(*features_of(column))
            ends = np.searchsorted(rows, np.arange(len(column) + 1))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places))

        return lambda column: [found(column), found(pa.array([twin(t, terms) for t in column.to_pylist()], pa.string()))]

    rows = map_texts(examples, "text", ["label"], {"own": "array<bigint>", "swapped": "array<bigint>"}, begin).collect()
    if not rows:
        return ToxicityModel([], [], 0.0)
    pairs = [
        tuple(np.array([(i, f) for i, r in enumerate(rows) for f in r[name]], np.int64).reshape(-1, 2).T)
        for name in ("own", "swapped")
    ]
    label = np.array([r.label for r in rows], float)
    weights, bias = fit(*pairs, label, len(known), fairness)
    odds = lambda p: float(np.log(np.clip(p, 1e-6, 1 - 1e-6) / (1 - np.clip(p, 1e-6, 1 - 1e-6))))
    bias += odds(share) - odds(label.mean()) if share is not None else 0
    return ToxicityModel(known, weights.tolist(), bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability of label 1, of every row."""

    def begin():
        lookup, weights = Lookup(model.features), np.array(model.weights)

        def score(column: pa.Array) -> list[pa.Array]:
            rows, places = lookup.find(*features_of(column))
            total = np.bincount(rows, weights=weights[places], minlength=len(column)) + model.bias
            return [pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))]

        return score

    return map_texts(docs, text, list(keep), {"score": "double"}, begin)


def toxicity_from_tables(spark: SparkSession, folder: str, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Score every document.

    The model is learned from about ``per_label`` documents of each label, drawn
    from the two thirds that aren't held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    labels = labels.where(~held_out() & F.col("label").isNotNull())
    sample = stratified_sample(labels, "doc_id", "label", per_label)
    model = learn_toxicity(docs.join(F.broadcast(sample), "doc_id"), labels.agg(F.avg("label")).first()[0])
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
