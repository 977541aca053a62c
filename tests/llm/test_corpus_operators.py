"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import collections
import os
import random

import pytest
import tiktoken

from ordermill.llm import bpe, chat, decontamination, fingerprints, language, near_duplicates, passages, quality, toxicity, url_filters
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string"
# Made-up texts: odd characters, white space only, very short and very long ones, repeats.
ODD = [None, "", " ", "\n\t ", "one", "naïve  café x", "It's 12 o'clock!!  \n", "x" * 5000, "a b c d e f g"]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in "bcdfgklm" for b in ("an", "er", "ist", "ou")], k=n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 60 + i) for i in range(12)]
    copied = [base[0], base[1] + " and more words", base[2] + " " + base[3], base[0]]
    return ODD + base + copied + [" ".join(base) * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3).cache()


def test_tokens_equal_the_library_and_decode_to_the_text(docs, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks)
    assert {r.doc_id: r.tokens for r in encoded.collect()} == {
        i: library.encode_ordinary(t or "") for i, t in enumerate(texts)
    }
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, ranks).collect()} == {
        i: (t or "").encode() for i, t in enumerate(texts)
    }


def test_repeated_passages_go_and_first_ones_stay(docs, texts):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - passages.WINDOW + 1):
            window = tuple(words[k : k + passages.WINDOW])
            if seen.setdefault(window, i) < i:
                gone[k : k + passages.WINDOW] = [True] * passages.WINDOW
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert {i: (r.n_words, r.n_removed, (r.kept or "").encode().split()) for i, r in found.items()} == expected
    assert all(r.kept == texts[i] for i, r in found.items() if not r.n_removed)


def test_benchmark_passages_are_found_in_one_automaton_or_several(spark, docs, texts):
    items = spark.createDataFrame(
        [(1, prose(1, 40)), (1, prose(1, 40)), (2, "A b, C d"), (3, None), (4, "?"), (None, prose(2, 30))],
        "item_id int, text string",
    )
    once = decontamination.find_benchmark_passages(docs, items).orderBy("doc_id").collect()
    split = decontamination.find_benchmark_passages(docs, items, shard_chars=200)
    hits = split.select("doc_id", decontamination.n_hit().alias("n")).orderBy("doc_id").collect()
    found = {r.doc_id: r for r in once}
    assert found[8]["items"] == ["2"] and [tuple(s) for s in found[8].spans] == [(0, 4)]
    assert found[10]["items"] == ["1"] and found[10].spans[0].end == 40
    assert found[11]["items"] == [] and found[11].spans
    assert [r.n for r in hits] == [sum(s.end - s.start for s in found[i].spans) for i in range(len(texts))]
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}
    assert 10 not in kept and {0, 1, 9} <= kept


def test_benchmark_passages_are_cut_from_long_documents(spark):
    item, short, before, after = prose(1, 20), "a whole short item", prose(2, 900), prose(3, 900)
    texts = [f"{before} é\n{item.upper()}  {after}", f"{item} {after} {item}", f"{before} {short} {after}", None]
    items = spark.createDataFrame([(1, item), (2, short)], "item_id int, text string")
    left = decontamination.drop_contaminated(spark.createDataFrame(list(enumerate(texts)), SCHEMA), items)
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{before} é\n{after}", 1: f"{after} ", 2: texts[2], 3: None}


def test_near_duplicates_share_a_group(spark):
    base = prose(5, 400).split()
    edited = [*base]
    edited[50] = edited[200] = "changed"
    half = base[:200] + prose(6, 200).split()
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(half)), (4, " ".join(base)), (5, None), (6, None), (7, "")]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.group_id for r in groups.collect()} == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 6, 7: 7}
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_near_duplicates_in_a_crowd_of_likenesses_are_found(spark):
    # All texts are alike by 0.77, the two of a pair by 0.81.
    start, rows = prose(1, 220), []
    for pair in range(150):
        rows += [(2 * pair + i, f"{start} {prose(1000 + pair, 6)} {prose(2000 + 2 * pair + i, 26)}") for i in (0, 1)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    found = {r.doc_id: r.group_id for r in groups.collect()}

    def runs(text):
        words = text.split()
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    assert all(len(runs(a) & runs(b)) >= 0.8 * len(runs(a) | runs(b)) for (_, a), (_, b) in zip(rows[::2], rows[1::2]))
    assert sum(found[i] != i - i % 2 for i in found) == 0


def test_different_short_texts_have_unlike_fingerprints(spark):
    one, other = F.concat(F.lit("a"), "id"), F.concat(F.lit("b"), "id")
    near = fingerprints.likeness(fingerprints.fingerprint(one), fingerprints.fingerprint(other))
    assert spark.range(200).agg(F.max(near)).first()[0] < 0.3


def test_fingerprints_estimate_similarity(spark):
    pairs = [(i, prose(i, 300), prose(i, 300)[:800] + prose(i + 50, 200)) for i in range(20)]
    rows = spark.createDataFrame(pairs, "id int, a string, b string")
    one, other = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    found = rows.select("id", one.alias("a"), other.alias("b")).select("id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"))

    def runs(text):
        words = text.split()
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    errors = [r.near - len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for r, (_, a, b) in zip(found.orderBy("id").collect(), pairs)]
    assert abs(sum(errors) / len(errors)) < 0.05 and max(map(abs, errors)) < 0.25


def test_urls_follow_the_longest_rule(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("Bad.com", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://a.BAD.com/xy?q", "http://bad.com/y", "http://notbad.com/x", "http://bad.org/x", None, "no url", "http://bad.com/x", "http://bad.com/x"]
    pages = spark.createDataFrame([(1, u) for u in urls], "page_id int, url string")
    found = collections.Counter((r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect())
    assert found == {
        ("a.bad.com", "/xy", "bad.com/x", "block"): 1,
        ("bad.com", "/y", "com/", "allow"): 1,
        ("notbad.com", "/x", "com/", "allow"): 1,
        ("bad.org", "/x", None, "allow"): 1,
        ("", "", None, "allow"): 2,
        ("bad.com", "/x", "bad.com/x", "block"): 2,
    }


def test_each_participant_is_the_assistant_once(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo", "Hello"), (1, 3, "Ann", None), (1, 1, "Ann", "Hi")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.speaker: r for r in chat.render_perspectives(turns).collect()}
    assert set(found) == {"Ann", "Bo"}
    assert [found["Ann"].rendered[m.start : m.end] for m in found["Ann"].mask] == ["Hi", ""]
    assert [found["Bo"].rendered[m.start : m.end] for m in found["Bo"].mask] == ["Hello"]
    assert "user name=Bo\nHello" in found["Ann"].rendered and "assistant\nHello" in found["Bo"].rendered


def test_classifiers_predict_rows_that_they_have_not_seen(spark, small_tables):
    table = lambda name: spark.read.parquet(f"{small_tables}/{name}.parquet")
    langs = language.language_from_tables(spark, small_tables).join(table("documents").select("doc_id", "lang"), "doc_id")
    assert langs.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    toxic = toxicity.toxicity_from_tables(spark, small_tables).join(table("labels").select("doc_id", "toxic"), "doc_id")
    assert toxic.where("held_out").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    good = quality.quality_from_tables(spark, small_tables).drop("quality").join(table("labels"), "doc_id")
    assert good.agg(F.avg((F.col("quality") == F.col("keep").cast("int")).cast("int"))).first()[0] > 0.95


def test_sample_sizes_bound_what_models_learn_from(spark, small_tables):
    langs = language.language_from_tables(spark, small_tables, per_language=0)
    assert {r.lang_pred for r in langs.select("lang_pred").distinct().collect()} == {"und"}
    toxic = toxicity.toxicity_from_tables(spark, small_tables, per_label=0)
    assert toxic.agg(F.countDistinct("score")).first()[0] == 1
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert not any(quality.learn_from_tables(spark, docs, small_tables, per_label=0).weights)


def test_identity_terms_are_swapped():
    assert toxicity.twin("Women and the Muslim") == "men and the christian"
