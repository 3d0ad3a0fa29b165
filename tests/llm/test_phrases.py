"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from heatwatch.llm import phrases


def brute(rows, longest=5, least=100, covered=100, most=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in known.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        rows = []
        for p, a in known.items():
            if 100 * inside[p] < covered * a:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows(seed=2):
    """Texts made up for the test: few words with set phrases, punctuation, odd white space and letters."""
    rnd = random.Random(seed)
    words = ["the", "The", "of", "a", "é", "漢字", "x y", "(b)", "c-d", "e", "f", "g", "h"]
    fixed = ["new york city hall", "as well as", "the end of the day today"]
    rows = []
    for i in range(400):
        text = "".join(
            rnd.choice([*words, *words, *fixed]) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "])
            for _ in range(rnd.randrange(0, 60))
        )
        rows.append((rnd.choice(["en", "en", "de", None, "und", ""]), text))
    return rows + [("en", None), ("en", ""), ("xx", "only once"), ("yy", " ,. ")]


@pytest.mark.parametrize("settings", [{}, {"least": 10, "covered": 60, "most": 40}, {"longest": 3, "least": 1}])
def test_equals_plain_counts(spark, monkeypatch, settings):
    if settings:
        monkeypatch.setattr(phrases, "RANGE_PHRASES", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1, 2, "p") for lang, text in rows], "lang string, text string, n long, a long, phrase string")
    got = phrases.collocations(docs.repartition(6), **settings).collect()
    assert sorted(map(tuple, got)) == brute(rows, **settings)
    assert got


def test_word_counts_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "HELD_WORDS", 1000)
    texts = [" ".join(f"word{i}" for i in range(start, start + 150_000)) for start in (0, 100_000, 200_000)]
    parts = list(phrases._counted_words(iter([pd.DataFrame({"lang": "en", "text": texts})])))
    assert len(parts) == 3 and max(map(len, parts)) == 150_000
    counts = pd.concat(parts).groupby("word")["n"].sum()
    assert counts.to_dict() == Counter(" ".join(texts).split())


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_texts_without_words(spark):
    docs = spark.createDataFrame([("en", " "), (None, None), ("de", ".")], "lang string, text string")
    assert phrases.collocations(docs.coalesce(1)).count() == 0


def test_automaton_round_trip_union_and_lookup():
    rnd = np.random.default_rng(1)
    lists = [[tuple(rnd.integers(1, 5, rnd.integers(1, 5)).tolist()) for _ in range(300)] for _ in range(3)]
    pad = lambda rows: np.array([row + (0,) * (4 - len(row)) for row in rows], np.uint64).reshape(-1, 4)
    made = [phrases.CountAutomaton.from_phrases(pad(rows), np.ones(len(rows), np.int64), 4) for rows in lists]
    total = phrases.CountAutomaton.from_bytes(made[0].union(made[1:]).to_bytes())
    want = Counter(sum(lists, []))
    words, weights = total.phrases()
    assert {tuple(int(w) for w in row if w): n for row, n in zip(words, weights.tolist())} == want
    asked = [*want, (9,), (1, 9), (1, 1, 1, 9)]
    assert total.compose(pad(asked)).tolist() == [want[row] for row in asked]
