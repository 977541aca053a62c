"""Corpus operators against plain Python that looks at every pair, window, rule or turn."""

import collections
import re

import numpy as np

from ordermill.llm import chat, decontamination, language, near_duplicates
from tests.llm.test_corpus_operators import SCHEMA, prose


def shingle_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return collections.Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)) if words)


def test_near_duplicates_link_nearly_all_similar_pairs(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    counts = {r.doc_id: shingle_counts(r.text) for r in docs.collect()}
    holders = collections.defaultdict(list)
    for doc, own in counts.items():
        for shingle in own:
            holders[shingle].append(doc)
    met = {(a, b) for docs_ in holders.values() for i, a in enumerate(docs_) for b in docs_[i + 1 :]}
    similar = []
    for a, b in met:
        common = (counts[a] & counts[b]).total()
        if common >= near_duplicates.SIMILARITY * (counts[a].total() + counts[b].total() - common):
            similar.append((a, b))
    assert len(similar) > 50 and sum(found[a] == found[b] for a, b in similar) >= 0.98 * len(similar)
    # Groups are the connected parts of these pairs and hold nothing else.
    parent = {doc: doc for doc in counts}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a, b in similar:
        parent[root(a)] = root(b)
    members = collections.defaultdict(set)
    for doc, group in found.items():
        members[group].add(root(doc))
    assert all(len(roots) == 1 for roots in members.values())


def test_benchmark_hits_equal_looking_for_every_window(spark, odd_tables):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = collections.defaultdict(set)
    for r in spark.read.parquet(f"{odd_tables}/benchmark.parquet").collect():
        words = split(r.text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k : k + size])].add(str(r.item_id))
    sizes, expected = {len(w) for w in windows}, {}
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text")
    for r in docs.collect():
        words, hit, items = split(r.text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= own
        expected[r.doc_id] = (len(words), len(hit), sorted(items))
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{odd_tables}/benchmark.parquet"))
    rows = found.withColumn("n", decontamination.n_hit()).collect()
    assert {r.doc_id: (r.n_words, r.n, r["items"]) for r in rows} == expected
    assert any(n for _, n, _ in expected.values())


def test_profiles_bundle_bound_letter_vectors():
    texts = ["Ab b!", "é漢字漢字漢", "", "12 .", "a" * 40]
    is_letter = language.letter_table()

    def plain(text):
        total = np.zeros(language.DIMENSIONS)
        points = [ord(c) if c.isalpha() else 0 for c in f" {text.lower()} "]
        for k in range(1, len(points) - 1):
            if points[k]:
                one, two, three = language.letter_vectors(np.array(points[k - 1 : k + 2])).astype(int)
                total += np.roll(one, 2) * np.roll(two, 1) * three
        return total

    expected = np.array([plain(t) for t in texts])
    assert (language.profiles(texts, is_letter) == expected).all()
    few, language.TRIGRAMS = language.TRIGRAMS, 3  # as for scripts with very many trigrams
    try:
        assert (language.profiles(texts, is_letter) == expected).all()
    finally:
        language.TRIGRAMS = few


def test_perspectives_equal_writing_out_each_turn(spark):
    # Made-up chat turns with equal turn numbers, repeats, missing names and texts.
    rows = [
        (c, t, ["system", "Ann", "Bo", None, "Cy"][(c + t) % 5], None if t == 3 else prose(c * 10 + t, t + 1))
        for c in range(6) for t in range(c + 1)
    ]
    rows += rows[:4] + [(5, 2, "Bo", "also second")]
    expected = {}
    for conversation in {c for c, *_ in rows}:
        turns = sorted({(t, name or "unknown", text or "") for c, t, name, text in rows if c == conversation})
        for speaker in {name for _, name, _ in turns} - {"system"}:
            whole, own = "", []
            for _, name, text in turns:
                who = {"system": "system", speaker: "assistant"}.get(name, f"user name={name}")
                whole += f"<|im_start|>{who}\n"
                if name == speaker:
                    own.append((len(whole), len(whole) + len(text)))
                whole += f"{text}<|im_end|>\n"
            expected[conversation, speaker] = (whole, own)
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = chat.render_perspectives(table).collect()
    assert {(r.conv_id, r.speaker): (r.rendered, [tuple(m) for m in r["mask"]]) for r in found} == expected


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.drop_near_duplicates(docs).count() == 0
    assert decontamination.drop_contaminated(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0
