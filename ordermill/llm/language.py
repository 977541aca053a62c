"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a random vector of +1 and -1, drawn from its code point.  A
trigram's vector binds (multiplies) its letters' vectors, each permuted by its
place; a text's profile bundles (adds) the vectors of all its trigrams.  A
language's prototype bundles the profiles of texts in that language, and a text
gets the language whose prototype has the greatest cosine with its profile.

Trigrams run over lower-case letters; anything else counts as one boundary
symbol.  A null text or one without letters is ``und`` with score 0.  Long texts are
profiled whole, and repeated rows get equal results.  Other columns of the input play
no role, and ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.samples import held_out, stratified_sample
from ordermill.llm.texts import map_texts, slices

DIMENSIONS = 1024
CELLS = 4 << 20  # most trigram counts held at once
TRIGRAMS = 16384  # most trigram vectors held at once
SAMPLE_PER_LANGUAGE = 4000


def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """One random +1/-1 vector for each code point; 0 stands for the boundary."""
    rows = [np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS, np.int8) for c in letters]
    return np.array(rows, np.int8).reshape(-1, DIMENSIONS) * 2 - 1


def trigrams(texts: list[str], is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigrams around each letter as indexes into distinct code points, with the text of each."""
    texts = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    points = np.where(is_letter[points], points, 0)
    present = np.zeros(0x110000, bool)
    present[points] = True
    letters = np.flatnonzero(present)
    index = np.zeros(0x110000, np.int64)
    index[letters] = np.arange(len(letters))
    symbols = index[points]
    middle = np.flatnonzero(points)
    codes = (symbols[middle - 1] * len(letters) + symbols[middle]) * len(letters) + symbols[middle + 1]
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[middle]
    return codes, rows, letters


def profiles(texts: list[str], is_letter: np.ndarray) -> np.ndarray:
    """A bundled trigram vector for each text, zero where it has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    codes, rows, letters = trigrams(texts, is_letter)
    if not len(codes):
        return out
    size = len(letters)
    if size**3 <= CELLS:
        seen = np.zeros(size**3, bool)
        seen[codes] = True
        distinct = np.flatnonzero(seen)
        place = np.zeros(size**3, np.int64)
        place[distinct] = np.arange(len(distinct))
        codes = place[codes]
    else:
        distinct, codes = np.unique(codes, return_inverse=True)
    vectors = letter_vectors(letters)
    for low in range(0, len(distinct), TRIGRAMS):  # scripts with many letters have too many trigrams for one go
        some = distinct[low : low + TRIGRAMS]
        own = slice(None) if len(some) == len(distinct) else (codes >= low) & (codes < low + TRIGRAMS)
        bound = np.roll(vectors, 2, axis=1)[some // size**2]
        bound = bound * np.roll(vectors, 1, axis=1)[some // size % size] * vectors[some % size]
        add_profiles(out, rows[own], codes[own] - low, bound.astype(np.float32))
    return out


def add_profiles(out: np.ndarray, rows: np.ndarray, codes: np.ndarray, bound: np.ndarray) -> None:
    """Add to each text's profile the vectors of its trigrams, given by their places in ``bound``."""
    step = max(1, CELLS // len(bound))
    for start in range(0, len(out), step):
        stop = min(start + step, len(out))
        a, b = np.searchsorted(rows, (start, stop))
        cells = (rows[a:b] - start) * len(bound) + codes[a:b]
        counts = np.bincount(cells, minlength=(stop - start) * len(bound))
        out[start:stop] += counts.reshape(stop - start, -1).astype(np.float32) @ bound


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_prototypes(examples: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """The bundled profile of each language; each text weighs the same."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter, sums = letter_table(), {}
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = unit(profiles([t or "" for t in part.column("text").to_pylist()], is_letter))
                langs = np.array(part.column("lang").to_pylist(), object)
                for name in set(langs):
                    sums[name] = sums.get(name, 0) + found[langs == name].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(sums), "profile": [v.tolist() for v in sums.values()]},
            schema=pa.schema({"lang": pa.string(), "profile": pa.list_(pa.float64())}),
        )

    rows = examples.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sums = (
        rows.mapInArrow(bundle, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    found: dict[str, list[float]] = {}
    for name, place, value in sums.collect():  # languages times dimensions
        found.setdefault(name, [0.0] * DIMENSIONS)[place] = value
    return dict(sorted(found.items()))


def identify_language(
    docs: DataFrame, prototypes: dict[str, list[float]], text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score`` (the cosine, at least 0) of every row."""
    names = np.array([*prototypes, "und"], object)
    targets = unit(np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS))

    def begin():
        is_letter = letter_table()

        def predict(column: pa.Array) -> list[pa.Array]:
            found = profiles([t or "" for t in column.to_pylist()], is_letter)
            likeness = unit(found) @ targets.T if len(targets) else np.zeros((len(found), 1))
            known = found.any(axis=1) & (len(targets) > 0)
            best = np.where(known, likeness.argmax(axis=1), len(names) - 1)
            score = np.where(known, np.clip(likeness.max(axis=1), 0, 1), 0.0)
            return [pa.array(names[best], pa.string()), pa.array(score, pa.float64())]

        return predict

    return map_texts(docs, text, list(keep), {"lang_pred": "string", "score": "double"}, begin, 1 << 20)


def language_from_tables(spark: SparkSession, folder: str, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every document.

    The prototypes are learned from about ``per_language`` documents of each
    language, drawn from the two thirds that aren't held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    known = docs.where(~held_out())
    examples = stratified_sample(known, "doc_id", "lang", per_language)
    found = identify_language(docs, learn_prototypes(examples))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
