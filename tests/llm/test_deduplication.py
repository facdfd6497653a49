"""Exact and near duplicates against brute-force versions, on rows made for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from autolot.llm import components, exact_dedup, near_duplicates
from autolot.llm.words import words_of


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string")


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "Same ÄB", None), (7, "same Äb", "x"), (3, "same äb", None), (4, None, None), (5, "", None),
            (None, "same Äb", None), (9, "twice", None), (9, "twice", None)]
    docs = _docs(spark, rows)
    marked = exact_dedup.mark_duplicates(docs.select("doc_id", exact_dedup.text_digest(docs["text"]).alias("text_sha256")))
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in marked.collect())
    assert got == [(0, 7, 3, False), (1, 7, 3, False), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
                   (7, 7, 3, True), (9, 9, 2, False), (9, 9, 2, True)]
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 5, 7, 9]
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def _similarity(a: str, b: str) -> float:
    def shingles(text):
        w = words_of(text.encode())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y) if x and y else 0.0


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # several blocks already for these few rows
    rnd = random.Random(5)
    texts = {}
    for base in range(4):
        words = [f"w{rnd.randrange(10**6)}" for _ in range(150)]
        for i in range(30 if base == 0 else 4):
            copy = list(words)
            copy[rnd.randrange(150)] = f"new{base}x{i}"
            texts[len(texts)] = " ".join(copy)
    texts |= {100: texts[0], 101: "", 102: None, 103: "two words", 104: "Two, words"}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(
        _docs(spark, [(i, t, "z") for i, t in texts.items()])).collect()}
    assert got.keys() == texts.keys()
    distinct = {i: t for i, t in texts.items() if t and i not in (100, 104)}
    links = {i: set() for i in distinct}
    for a, b in itertools.combinations(distinct, 2):
        if _similarity(distinct[a], distinct[b]) >= 0.8:
            links[a].add(b)
            links[b].add(a)
    assert {i: got[i].n_links for i in distinct} == {i: len(x) for i, x in links.items()}
    for i, found in links.items():
        assert all(got[i].class_id == got[j].class_id for j in found)
    assert got[100].class_id == got[0].class_id == 0 and got[104].class_id == 103
    assert (got[101].class_id, got[102].class_id) == (101, 102)


def test_common_counts_and_thresholds():
    sets = [np.unique(np.random.default_rng(i).integers(0, 40, 30).astype(np.uint64)) for i in range(5)]
    counts = near_duplicates.common_counts(sets)
    assert all(counts[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(5) for j in range(5) if i != j)
    needed = near_duplicates.matches_needed()
    assert all(needed[n] < 0.8 * n for n in needed) and needed[80] > 30


def test_components_of_a_path_and_a_star(spark):
    edges = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(20)] + [("hub", f"s{i}") for i in range(20)] + [("a", "a")]
    found = components.connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [21, 21]
