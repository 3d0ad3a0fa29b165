"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other.  Each linear model sees the
text's features and the probabilities of the categories before it.  While
training, those probabilities come from models that did not see the row
(out-of-fold), so later models learn to trust them as far as they deserve.

Features are the presence of words, of word beginnings, and of several words with one
beginning, where the labelled sample ties them to a category.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.linear import fit_logistic, sigmoid

#: Labelled rows that a model is trained on at most, chosen by a hash of the id.
SAMPLE_ROWS = 20_000
#: Word beginnings of these lengths are features beside whole words.
PREFIXES = (4, 5, 6)
#: So many different words with one beginning are a feature of their own.
SEVERAL = 3
#: Most features, and the least chi-square value of a feature.
MAX_FEATURES, LEAST_CHI2 = 512, 20.0
FOLDS = 4
#: Penalty on squared coefficients, shared by all labelled rows, so that few labels give cautious models.
RIDGE = 0.4

_WORD = re.compile(r"\w+")

#: Terms that tell two kinds of toxic text apart.
CATEGORY_TERMS = {
    "insult": ["clown", "idiot", "loser", "moron", "stupid"],
    "contempt": ["disgusting", "pathetic", "scum", "trash", "worthless"],
}


def text_features(text: str | None) -> set[str]:
    """The distinct words of a text, and their beginnings marked with ``~``, or ``~~`` if several words share one."""
    words = set(_WORD.findall((text or "").lower()))
    starts = Counter(word[:n] for word in words for n in PREFIXES if len(word) > n)
    return words | {f"{start}~" for start in starts} | {f"{start}~~" for start, n in starts.items() if n >= SEVERAL}


@dataclass
class ToxicityChain:
    """Trained models: one row of coefficients per category, in chain order."""

    categories: list[str]
    features: dict[str, int]
    models: list[np.ndarray]

    def probabilities(self, present: list[int]) -> list[float]:
        found: list[float] = []
        for model in self.models:
            n = len(self.features)
            score = model[present].sum() + model[n:-1] @ np.array(found) + model[-1]
            found.append(float(sigmoid(score)))
        return found

    def score(self, text: str | None) -> list[float]:
        return self.probabilities(sorted(self.features[name] for name in text_features(text) & self.features.keys()))


def _select_features(sample: DataFrame, categories: list[str]) -> list[str]:
    """Features whose presence goes with a category, the strongest first."""
    columns = ["rows", *categories]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {name: Counter() for name in columns}
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = text_features(row.text)
                counts["rows"].update(found)
                for name in categories:
                    if getattr(row, name):
                        counts[name].update(found)
        names = list(counts["rows"])
        if names:
            yield pd.DataFrame({"feature": names} | {c: [counts[c][name] for name in names] for c in columns})

    totals = sample.agg(F.count("*").alias("rows"), *(F.sum(name).alias(name) for name in categories)).first()
    counted = sample.mapInPandas(count, "feature string, " + ", ".join(f"{name} long" for name in columns))
    counted = counted.groupBy("feature").agg(*(F.sum(name).alias(name) for name in columns))
    n = F.lit(float(totals["rows"]))
    strengths = []
    for name in categories:
        with_both, with_label = F.col(name), F.lit(float(totals[name] or 0))
        spread = F.col("rows") * (n - F.col("rows")) * with_label * (n - with_label)
        chi2 = n * F.pow(with_both * n - F.col("rows") * with_label, 2) / spread
        strengths.append(F.when(spread > 0, chi2).otherwise(0.0))
    best = counted.select("feature", F.greatest(*strengths, F.lit(0.0)).alias("chi2")).where(F.col("chi2") >= LEAST_CHI2)
    return [row.feature for row in best.orderBy(F.desc("chi2"), "feature").limit(MAX_FEATURES).collect()]


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id") -> ToxicityChain:
    """Train on labelled documents; ``labels`` has the id and a 0/1 column per category.

    At most :data:`SAMPLE_ROWS` labelled documents are used.  Null labels count as 0.
    Without labelled rows every probability is zero.
    """
    known = labels.select("*").where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_ROWS)
    flags = [F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name) for name in categories]
    sample = docs.select(id_col, "text").join(F.broadcast(known.select(id_col, *flags)), id_col)
    return fit_chain(sample.select("text", *categories), categories)


def fit_chain(sample: DataFrame, categories: list[str]) -> ToxicityChain:
    """Train on a bounded table of ``text`` and one 0/1 column per category."""
    features = {name: i for i, name in enumerate(_select_features(sample, categories))}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(features[f] for f in text_features(text) if f in features) for text in batch["text"]]
            yield pd.DataFrame({"present": found} | {name: batch[name] for name in ["fold", *categories]})

    # Folds part texts, not feature sets, so that each fold's model has seen the features of the others.
    parted = sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    keys = ["fold", *categories]
    rows = parted.mapInPandas(present, "present array<int>, " + ", ".join(f"{name} int" for name in keys))
    grouped = rows.groupBy("present", *keys).count().orderBy("present", *keys).toPandas()
    if not len(grouped):
        return ToxicityChain(categories, {}, [np.r_[np.zeros(i), -50.0] for i in range(len(categories))])
    x = np.zeros((len(grouped), len(features)))
    for i, indexes in enumerate(grouped["present"]):
        x[i, np.asarray(indexes, int)] = 1
    weight = grouped["count"].to_numpy(float)
    fold, models, ridge = grouped["fold"].to_numpy(), [], RIDGE / weight.sum()
    for name in categories:
        y = grouped[name].to_numpy(float)
        models.append(fit_logistic(x, y, weight, l2=ridge))
        if name == categories[-1]:
            break
        held_out = np.empty(len(y))
        for k in range(FOLDS):
            test, rest = fold == k, fold != k
            model = fit_logistic(x[rest], y[rest], weight[rest], l2=ridge) if rest.any() else models[-1]
            held_out[test] = sigmoid(x[test] @ model[:-1] + model[-1])
        x = np.column_stack([x, held_out])
    return ToxicityChain(categories, features, models)


def category_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Labelled texts with a flag per category, for labels that only say whether a text is toxic.

    A toxic text belongs to each category of :data:`CATEGORY_TERMS` of which it has a
    term.  The last category, ``toxic``, is the label itself.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull())
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_ROWS).select(id_col, F.col("toxic").cast("int"))
    has = {
        name: F.col("text").rlike(rf"(?i)\b({'|'.join(terms)})\b") for name, terms in CATEGORY_TERMS.items()
    }
    flags = [(F.col("toxic") * F.coalesce(hit, F.lit(False)).cast("int")).alias(name) for name, hit in has.items()]
    return docs.select(id_col, "text").join(F.broadcast(known), id_col).select("text", *flags, "toxic")


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Probability of each category for every document.

    Returns the id, ``toxic`` (whether the last category's probability is at
    least one half), ``p_insult``, ``p_contempt`` and ``p_toxic``.  Null and
    empty texts have no features and get the probabilities of such a text.
    """
    chain = fit_chain(category_labels(docs, labels, id_col), [*CATEGORY_TERMS, "toxic"])
    columns = [f"p_{name}" for name in chain.categories]

    @F.pandas_udf(", ".join(f"{name} double" for name in columns))
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chain.score(text) for text in texts], columns=columns)

    scored = docs.select(id_col, score("text").alias("p"))
    return scored.select(id_col, (F.col("p.p_toxic") >= 0.5).alias("toxic"), "p.*")


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Leave out the documents that the chain finds toxic."""
    chain = fit_chain(category_labels(docs, labels, id_col), [*CATEGORY_TERMS, "toxic"])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([chain.score(text)[-1] for text in texts], dtype=float)

    return docs.where(score("text") < 0.5)
