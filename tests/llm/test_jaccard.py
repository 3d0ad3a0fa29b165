"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from heatwatch.llm import jaccard

SCHEMA = "doc_id long, text string, n long, head string, id string"


def brute(rows, width=5, percent=80):
    """Component of every id, from all pairs of shingle sets."""
    sets = []
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    component = {doc: doc for doc, _ in rows}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((component[rows[i][0]], component[rows[j][0]]))
                component = {doc: x if c == y else c for doc, c in component.items()}
    return {doc: (len(s), component[doc]) for (doc, _), s in zip(rows, sets)}


def made_up_rows(seed=3):
    """Texts made up for the test: random ones, chains of edits, copies, one passage in many texts, odd texts."""
    rnd = random.Random(seed)
    word = lambda: f"W{rnd.randrange(4000)}"
    texts = [" ".join(word() for _ in range(rnd.randrange(1, 80))) for _ in range(60)]
    for _ in range(4):
        base = [word() for _ in range(rnd.randrange(60, 200))]
        for _ in range(25):
            texts.append(" ".join(base))
            base[rnd.randrange(len(base))] = word()
            if rnd.random() < 0.3:
                base.append(word())
    passage = " ".join(word() for _ in range(40))
    texts += [passage + " " + " ".join(word() for _ in range(rnd.randrange(0, 60))) for _ in range(40)]
    texts += texts[:20] + ["", None, " \t\n", "one", "ONE", "one two", "é É", "É É", "a b c d e", "A b c d e f", "x " * 5000]
    rnd.shuffle(texts)
    return [(i * 7 + 1, text) for i, text in enumerate(texts)]


def found(df):
    return {row[0]: (row[1], row[2]) for row in df.select("doc_id", "n_shingles", "component_id").collect()}


@pytest.mark.parametrize("block", [1 << 22, 700])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(doc, text, 1, "x", "y") for doc, text in rows], SCHEMA).repartition(5)
    want = brute(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 60
    assert found(jaccard.similar_documents(docs)) == want


def test_a_link_at_exactly_the_limit_counts(spark):
    words = [f"w{i}" for i in range(46)]
    rows = [(1, " ".join(words[:44])), (2, " ".join(words[:36])), (3, " ".join(words[:35] + ["x"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(jaccard.similar_documents(docs)) == brute(rows) == {1: (40, 1), 2: (32, 1), 3: (32, 1)}


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = "some words that make a text of several shingles"
    docs = spark.createDataFrame([(None, text), (5, text), (5, "another"), (9, "another"), (None, "alone")], "doc_id long, text string")
    got = sorted(map(tuple, jaccard.similar_documents(docs).collect()), key=str)
    assert got == sorted([(None, 5, 5), (5, 5, 5), (5, 1, 5), (9, 1, 5), (None, 1, None)], key=str)
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_bitmaps_of_different_lengths_lose_no_link():
    rnd = np.random.default_rng(2)
    sets = []
    for size in (230, 250, 258, 280, 500, 511, 512, 600):
        base = np.unique(rnd.integers(-(2**63), 2**63, size))
        sets += [base, base[: int(size * 0.8) + 1], np.union1d(base, rnd.integers(-(2**63), 2**63, size // 5))]
    ids, bitmaps = list(range(len(sets))), [jaccard.bitmap(found) for found in sets]
    links = set(map(frozenset, jaccard.tile_links(ids, [len(found) for found in sets], bitmaps, [""] * len(sets), 80, sets)))
    want = {frozenset((i, i + other)) for i in range(0, len(sets), 3) for other in (1, 2)}
    assert links == want
    assert set(map(frozenset, jaccard.tile_links(ids, [len(found) for found in sets], bitmaps, [""] * len(sets), 80))) == want
