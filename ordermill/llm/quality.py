"""A document quality classifier that also weighs the record of the site.

First a logistic regression on a text's form (symbols, capitals, repetition,
word lengths) gives each document's own evidence.  Then an empirical Bayes
hierarchy adds what its site is known for: the mean evidence of a host is shrunk
towards the mean of all documents, and the mean of a path towards its host's, the
more so the fewer documents there are.  How many documents' worth of evidence a
prior counts is estimated from the data: evidence that varies much within sites and
little between them makes it strong.  The document's odds are multiplied by the odds
of its path relative to those of all documents.

Means come from one grouped aggregation over all documents, so a host with a
third of them costs no more than others.  Null hosts and paths are groups of
their own, and repeated rows count as often as they occur.  A text without words is
rejected: there is nothing to learn from it.  Long texts are scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.components import saved, small_enough
from ordermill.llm.samples import held_out, stratified_sample
from ordermill.llm.texts import Words, byte_set, map_texts, not_white_space, text_bytes

SAMPLE_PER_LABEL = 5000
MOST_STRENGTH = 1e6  # of a prior where sites don't differ
KEEP_FROM = 0.5


@dataclass
class QualityModel:
    centre: list[float]
    spread: list[float]
    weights: list[float]
    bias: float


def form(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each text's form, and its number of words."""
    data, offsets = text_bytes(column)
    words = Words(data, offsets, not_white_space())
    rows, n = words.rows(), len(column)
    upper, lower = byte_set((0x41, 0x5A)), byte_set((0x61, 0x7A))
    symbol = byte_set((0x21, 0x26), (0x28, 0x2B), (0x2F, 0x2F), (0x3C, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
    hashes = words.hashes()[0]
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    first, last = data[words.starts], data[words.ends - 1]
    length = words.ends - words.starts
    second = data[np.minimum(words.starts + 1, words.ends - 1)]
    kinds = [
        symbol[last],
        symbol[first] & (length == 1),
        upper[first] & upper[second] & (length > 1),
        same,
        ~(lower[last] | (last >= 0x80) | symbol[last]),
        length > 20,
    ]
    counts = np.array([np.bincount(rows[kind], minlength=n) for kind in kinds], float).T
    total = words.counts[:, None]
    share = counts / np.maximum(total, 1)
    return np.hstack([share, np.sqrt(share), np.log1p(counts), np.log1p(total)]), words.counts


def learn_quality(examples: DataFrame, share: float | None = None, ridge: float = 1e-3) -> QualityModel:
    """Learn from ``text`` and ``label`` (1 is good) of a bounded sample of rows.

    ``share`` is the share of label 1 among all texts, where the sample has another.
    """
    examples = examples.where(F.col("text").isNotNull() & F.col("label").isNotNull())

    def begin():
        return lambda column: [pa.array(form(column)[0].tolist(), pa.list_(pa.float64()))]

    rows = map_texts(examples, "text", ["label"], {"form": "array<double>"}, begin).collect()
    if not rows:
        return QualityModel([], [], [], 0.0)
    x, label = np.array([r.form for r in rows]), np.array([r.label for r in rows], float)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.hstack([(x - centre) / spread, np.ones((len(x), 1))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-9])
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - label) / len(x) + penalty @ weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty
        weights -= np.linalg.solve(curve + 1e-9 * np.eye(len(curve)), slope)
    if share is not None and 0 < label.mean() < 1:
        weights[-1] += np.log(share / (1 - share)) - np.log(label.mean() / (1 - label.mean()))
    return QualityModel(centre.tolist(), spread.tolist(), weights[:-1].tolist(), float(weights[-1]))


def score_text(docs: DataFrame, model: QualityModel, text: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``_evidence``, the probability that the text alone is good."""

    def begin():
        centre, spread, weights = (np.array(x) for x in (model.centre, model.spread, model.weights))

        def score(column: pa.Array) -> list[pa.Array]:
            x, words = form(column)
            total = (x - centre) / spread @ weights + model.bias if len(weights) else np.full(len(x), 9.0)
            return [pa.array(np.where(words > 0, 1 / (1 + np.exp(-np.clip(total, -9, 9))), 0.0))]

        return score

    return map_texts(docs, text, keep, {"_evidence": "double"}, begin)


def log_odds(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def prior_strength(groups: DataFrame, parents: list[str]) -> float:
    """Documents' worth of evidence that a parent's mean counts for the mean of one of its groups.

    The ratio of the variance within groups to the variance between the groups of
    a parent, both from the groups' counts ``n``, sums ``total`` and sums of squares
    ``squares`` (analysis of variance with random effects).
    """
    own = F.col("total") * F.col("total") / F.col("n")
    by_parent = groups.groupBy(*parents).agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum("squares").alias("squares"),
        F.sum(own).alias("own"),
        (F.sum("total") * F.sum("total") / F.sum("n")).alias("parent"),
        (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd"),
    )
    names = ["groups", "n", "squares", "own", "parent", "crowd"]
    found = by_parent.agg(F.count("*").alias("parents"), *[F.sum(c).alias(c) for c in names]).first()
    if not found.parents or found.groups == found.parents or found.n == found.groups:
        return MOST_STRENGTH
    within = max(found.squares - found.own, 0.0) / (found.n - found.groups)
    freedom = found.groups - found.parents
    between = ((found.own - found.parent) / freedom - within) * freedom / max(found.n - found.crowd, 1e-9)
    return min(within / between, MOST_STRENGTH) if between > 0 else MOST_STRENGTH


def site_records(evidence: DataFrame, host: Column, path: Column) -> tuple[DataFrame, float]:
    """Each (``_host``, ``_path``) with ``_site``, its shrunk mean evidence, and the mean of all documents."""
    measures = [F.sum(c).alias(c) for c in ("n", "total", "squares")]
    paths = saved(
        evidence.groupBy(host.alias("_host"), path.alias("_path")).agg(
            F.count("*").alias("n"),
            F.sum("_evidence").alias("total"),
            F.sum(F.col("_evidence") * F.col("_evidence")).alias("squares"),
        )
    )
    hosts = paths.groupBy("_host").agg(*measures)
    sums = hosts.agg(F.sum("total"), F.sum("n")).first()
    mean = min(max((sums[0] or 0.0) / (sums[1] or 1), 1e-4), 1 - 1e-4)
    of_all, of_host = prior_strength(hosts, []), prior_strength(paths, ["_host"])
    hosts = hosts.select(
        F.col("_host").alias("_h"), ((F.col("total") + of_all * mean) / (F.col("n") + of_all)).alias("host_mean")
    )
    joined = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_h")))
    shrunk = (F.col("total") + of_host * F.col("host_mean")) / (F.col("n") + of_host)
    records = joined.select("_host", "_path", F.greatest(F.least(shrunk, F.lit(0.9999)), F.lit(1e-4)).alias("_site"))
    return small_enough(saved(records)), mean


def judged(
    docs: DataFrame, model: QualityModel, host: str, path: str, text: str, keep: list[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Scored rows whose kept columns have new names, which no result can clash with, and those names."""
    names = {c: f"_k{i}" for i, c in enumerate(dict.fromkeys([*keep, host, path, text]))}
    docs = docs.select(*[docs[f"`{c}`"].alias(n) for c, n in names.items()])
    read = [n for c, n in names.items() if c in {*keep, host, path}]
    site = [names[host], names[path]]
    records, mean = site_records(score_text(docs, model, names[text], site), *[F.col(c) for c in site])
    quality = log_odds(F.least(F.greatest("_evidence", F.lit(1e-4)), F.lit(0.9999)))
    quality = quality + log_odds(F.col("_site")) - log_odds(F.lit(mean))
    scored = score_text(docs, model, names[text], read).join(
        records, F.col(site[0]).eqNullSafe(F.col("_host")) & F.col(site[1]).eqNullSafe(F.col("_path")), "left"
    )
    quality = F.when(F.col("_evidence") == 0, 0.0).otherwise(1 / (1 + F.exp(-quality)))
    return scored.withColumn("_quality", quality), {c: names[c] for c in keep}


def score_quality(
    docs: DataFrame, model: QualityModel, host: str, path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns, ``evidence`` (text alone), ``site`` (its path's record) and ``quality``.

    A result replaces a kept column of the same name.
    """
    results = {"evidence": "_evidence", "site": "_site", "quality": "_quality"}
    scored, names = judged(docs, model, host, path, text, [c for c in keep if c not in results])
    return scored.select(*[F.col(n).alias(c) for c, n in (names | results).items()])


def drop_bad(
    docs: DataFrame, model: QualityModel, host: str, path: str, text: str = "text", keep_from: float = KEEP_FROM
) -> DataFrame:
    """The documents whose quality is ``keep_from`` or more, with all their columns."""
    scored, names = judged(docs, model, host, path, text, docs.columns)
    return scored.where(F.col("_quality") >= keep_from).select(*[F.col(n).alias(c) for c, n in names.items()])


def learn_from_tables(
    spark: SparkSession, docs: DataFrame, folder: str, per_label: int = SAMPLE_PER_LABEL
) -> QualityModel:
    """Fit on about ``per_label`` documents of each label, drawn from the two thirds that aren't held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    labels = labels.where(~held_out() & F.col("label").isNotNull())
    sample = stratified_sample(labels, "doc_id", "label", per_label)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return learn_quality(examples, labels.agg(F.avg("label")).first()[0])


def quality_from_tables(spark: SparkSession, folder: str, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Score every document; its source is the host, and its language the section of the site.

    The model is learned from about ``per_label`` documents of each label.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang")
    scored = score_quality(docs, learn_from_tables(spark, docs, folder, per_label), "source", "lang")
    return scored.withColumn("keep", F.col("quality") >= KEEP_FROM)
