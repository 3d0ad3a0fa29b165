"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, and the path to each of their
nodes becomes a rule: a few thresholds on statistics that must all hold.  A
logistic model with a lasso penalty weighs the rules and drops most of them.
Those that are left are compiled into one Spark expression, so that scoring a
corpus is a plain projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.linear import fit_logistic

#: Labelled documents that a model is trained on at most, chosen by a hash of the id.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 12, 3
LASSO = 1e-3

Condition = tuple[int, bool, float]  # statistic, whether it must be at most the threshold, threshold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text that do not depend on its language; all are 0 for an empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    chars, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.regexp_count(text, F.lit(r"\S++")), F.lit(1))

    def share(others: str) -> Column:
        return F.length(F.regexp_replace(text, others, "")) / chars

    return {
        "words": F.log1p(F.regexp_count(text, F.lit(r"\S++"))),
        "word_length": F.length(text) / n_words,
        "upper": share(r"\P{Lu}++"),
        "digits": share(r"[^0-9]++"),
        "symbols": share(r"[\p{L}\p{N}\s.,;:'\"()-]++"),
        "sentence_ends": F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")) / n_words,
        "repeats": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s\1(?!\S))")) / n_words,
        "bare_symbols": F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)")) / n_words,
        "distinct": F.size(F.array_distinct(words)) / n_words,
        "lines": F.regexp_count(text, F.lit("\n")) / n_words,
    }


@dataclass
class RuleEnsemble:
    """Weighted rules; each is a set of conditions on numbered statistics."""

    rules: list[tuple[Condition, ...]]
    weights: list[float]
    intercept: float

    def score(self, statistics: list[Column]) -> Column:
        """The probability of label 1 as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            holds = [statistics[i] <= cut if at_most else statistics[i] > cut for i, at_most, cut in rule]
            total = total + F.when(reduce(lambda a, b: a & b, holds), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """The path to every node but the root, from Spark's text form of a forest."""
    path: list[Condition] = []
    rules: dict[tuple[Condition, ...], None] = {}
    depths: list[int] = []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            while depths and depths[-1] >= depth:
                depths.pop()
                path.pop()
            depths.append(depth)
            path.append((int(found[2]), found[3] == "<=", float(found[4])))
            rules[tuple(sorted(path))] = None
        elif "Tree" in line:
            path, depths = [], []
    return list(rules)


def train_rules(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id") -> RuleEnsemble:
    """Fit the ensemble on labelled documents, at most :data:`SAMPLE_ROWS` of them.

    Rows with a null label are left out.  If all labels agree or there are none, the score is
    constant.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_ROWS)
    known = known.select(id_col, F.col(label_col).cast("double").alias("label"))
    rows = docs.select(id_col, "text").join(F.broadcast(known), id_col)
    names = list(text_statistics(F.col("text")))
    rows = rows.select("label", *(c.alias(name) for name, c in text_statistics(F.col("text")).items()))
    table = rows.orderBy("label", *names).toPandas()
    y = table["label"].to_numpy(float)
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleEnsemble([], [], float(np.log(share / (1 - share))))
    sample = docs.sparkSession.createDataFrame(table).select(
        "label", array_to_vector(F.array(*names)).alias("features")
    )
    forest = RandomForestClassifier(
        labelCol="label", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=7
    ).fit(sample)
    rules = tree_rules(forest.toDebugString)
    x, values = np.ones((len(y), len(rules)), bool), table[names].to_numpy(float)
    for j, rule in enumerate(rules):
        for i, at_most, cut in rule:
            x[:, j] &= (values[:, i] <= cut) == at_most
    patterns, member = np.unique(np.column_stack([x, y > 0]), axis=0, return_inverse=True)
    counts = np.bincount(member.ravel()).astype(float)
    weights = fit_logistic(patterns[:, :-1], patterns[:, -1].astype(float), counts, l1=LASSO, steps=2000)
    kept = np.flatnonzero(weights[:-1])
    return RuleEnsemble([rules[j] for j in kept], weights[kept].tolist(), float(weights[-1]))


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id") -> DataFrame:
    """Id and ``score`` (0 to 1, higher for label 1) of every document; null texts count as empty."""
    ensemble = train_rules(docs, labels, label_col, id_col)
    statistics = text_statistics(F.col("text"))
    measured = docs.select(id_col, *(column.alias(name) for name, column in statistics.items()))
    return measured.select(id_col, ensemble.score([F.col(name) for name in statistics]).alias("score"))
