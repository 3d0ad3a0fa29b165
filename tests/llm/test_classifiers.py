"""Quality rules and toxicity chain: accuracy on rows that no model saw, and odd rows.

All texts are made up for the test.
"""

import random

import numpy as np
from pyspark.sql import functions as F

from heatwatch.llm.linear import fit_logistic
from heatwatch.llm.quality_rules import score_quality, tree_rules
from heatwatch.llm.toxicity import drop_toxic, text_features, toxicity

DOCS = "doc_id long, text string"
ODD = [(9001, None), (9002, ""), (None, "words without an id"), (9003, "long " * 60_000), (9004, "twice"), (9004, "twice")]


def prose(rng, words=60):
    return " ".join(rng.choices(["river", "house", "night", "letter", "walked", "slowly", "green", "the", "of", "and"], k=words)) + "."


def test_lasso_drops_columns_without_a_signal():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 6)) < 0.5
    weights = fit_logistic(x, (x[:, 2] ^ (rng.random(3000) < 0.1)).astype(float), l1=0.01, steps=1000)
    assert weights[2] > 1 and not weights[[0, 1, 3, 4, 5]].any()


def test_rules_are_the_paths_of_a_tree():
    text = """Forest with 1 trees
  Tree 0 (weight 1.0):
    If (feature 3 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 3 > 0.5)
     Predict: 1.0"""
    assert set(tree_rules(text)) == {((3, True, 0.5),), ((1, True, 2.0), (3, True, 0.5)), ((1, False, 2.0), (3, True, 0.5)), ((3, False, 0.5),)}


def test_quality_of_unseen_documents(spark):
    rng = random.Random(3)
    junk = [lambda: "$$ ## " * 40, lambda: "BUY NOW 50% " * 20, lambda: " ".join(["word"] * 70)]
    rows = [(i, prose(rng, rng.randint(20, 90)) if i % 3 else rng.choice(junk)()) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = {}
    for row in score_quality(spark.createDataFrame(rows + ODD, DOCS), labels).collect():
        assert 0 <= row.score <= 1
        scores[row.doc_id] = row.score
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(1, 600, 2)]) > 0.97
    none = score_quality(spark.createDataFrame(ODD, DOCS), labels.limit(0)).collect()
    assert len(none) == len(ODD) and {row.score for row in none} == {0.5}


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        words = prose(rng, 40).split()
        if i % 9 == 0:
            words[rng.randrange(40)] = rng.choice(["idiot", "moron", "worthless", "pathetic"])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(0, 900) if i % 4] + [(9001, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    found = toxicity(docs, labels).where(F.col("doc_id") < 900).collect()
    assert all(row.toxic == (row.doc_id % 9 == 0) for row in found) and len(found) == 900
    kept = drop_toxic(docs.withColumn("p", F.lit(1)), labels)
    assert kept.columns == ["doc_id", "text", "p"] and kept.count() == 800 + len(ODD)
    assert drop_toxic(docs.limit(0), labels).count() == 0 and drop_toxic(docs, labels.limit(0)).count() == 900 + len(ODD)


def test_several_words_with_one_beginning_are_a_feature():
    found = text_features("Grobian, grobheit grober; groben other")
    assert {"grobian", "grob~", "grobe~", "grob~~", "other", "othe~"} <= found and "othe~~" not in found and "grobe~~" not in found
    assert text_features(None) == text_features(" .,") == set()


def test_toxicity_from_few_labels(spark):
    """Toxic texts of this test share only how some of their made-up words begin; single such words are harmless."""
    rng = random.Random(7)
    rows = []
    for i in range(800):
        marked = [f"xurb{rng.choice('aeiou')}{rng.randrange(10**6)}" for _ in range(5 if i % 10 == 0 else i % 10 == 5)]
        rows.append((i, " ".join(prose(rng, 40).split() + marked)))
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(100)], "doc_id long, toxic int")
    found = toxicity(spark.createDataFrame(rows, DOCS), labels).collect()
    assert all(row.toxic == (row.doc_id % 10 == 0) for row in found) and len(found) == 800
