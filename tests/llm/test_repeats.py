"""Repeated passages against a direct search of every 50-byte string."""

import random

import numpy as np
import pandas as pd

from heatwatch.llm.repeats import GROUP_BITS, _packed, _repeated_anchors, remove_repeats

LEAST = 50


def expected(rows):
    """Bytes kept, number removed and removed runs of each id, by looking up every window."""
    first = {}
    texts = {doc: (text or "").encode() for doc, text in rows if doc is not None}
    for doc, raw in texts.items():
        for i in range(len(raw) - LEAST + 1):
            window = raw[i : i + LEAST]
            first[window] = min(doc, first.get(window, doc))
    out = {}
    for doc, raw in texts.items():
        gone = [False] * len(raw)
        for i in range(len(raw) - LEAST + 1):
            if first[raw[i : i + LEAST]] < doc:
                gone[i : i + LEAST] = [True] * LEAST
        runs = sum(here and not before for here, before in zip(gone, [False, *gone]))
        out[doc] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), runs)
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect() if r.doc_id is not None}
    assert found == expected(rows)


def test_random_texts_with_shared_passages(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choices("abé ", k=rng.randint(45, 160))) for _ in range(12)]
    rows = []
    for doc in range(150):
        parts = [rng.choice(passages)[rng.randint(0, 30) :] if rng.random() < 0.6 else "".join(rng.choices("abcdef", k=40)) for _ in range(6)]
        rows.append((doc * 3 % 151, "".join(parts)))
    check(spark, rows)


def test_runs_of_one_character_and_short_periods(spark):
    check(spark, [(5, "x" * 300), (1, "x" * 49), (3, "x" * 50), (9, "xy" * 90), (2, "yx" * 40), (4, "zxy" * 60), (7, "x" * 120 + "y" * 120)])


def test_odd_rows(spark):
    same = "A passage of more than fifty bytes that several rows share, word for word."
    rows = [(1, None), (2, ""), (3, "short"), (4, same), (6, same), (5, same[:49]), (None, same), (8, "ü" * 60 + same), (9, "🎈" + same + same)]
    check(spark, rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = remove_repeats(docs).where("doc_id is null").first()
    assert bytes(whole.kept).decode() == same and whole.n_removed == 0


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, doc string, spans string")
    assert remove_repeats(docs).count() == 0
    same = "A passage of more than fifty bytes that two rows share, word for word."
    docs = spark.createDataFrame([(1, same, "a", "b"), (2, same, "a", "b")], docs.schema)
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {1: 0, 2: len(same)}


def test_packed_anchors_take_four_bytes_and_tell_repeated_ones():
    rng = np.random.default_rng(3)
    one, other = (rng.integers(-(1 << 63), 1 << 63, 5000) for _ in range(2))
    other[:40] = one[:40]
    other[40:42] = other[42]
    packed = pd.concat([_packed(one.copy()), _packed(other.copy())])
    assert packed["packed"].str.len().sum() <= 4 * 10_000
    found = np.concatenate([_repeated_anchors(rows)["anchor"] for _, rows in packed.groupby("part")])
    low = (1 << 32 + GROUP_BITS) - 1
    assert set(found) == {int(anchor) & low for anchor in other[:43]} - {int(other[41]) & low} | {int(other[42]) & low}
