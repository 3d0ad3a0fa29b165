"""Find and mask personal data, with Spark expressions only.

Four kinds follow fixed patterns: e-mail addresses, IP addresses, payment
cards and phone numbers.  Keys, passwords and account numbers have no fixed form.  For them, every
unbroken run of ten or more characters with letters and digits is a candidate.  So are signed web tokens,
account numbers in groups of four, and whatever holds a digit and follows a name such as "password" or
"account number".  Passwords of letters only cannot be told from words.  Three labelers vote on a candidate: its
format (patterns), the lists of known beginnings and harmless terms
(gazetteers), and the words before it (context).  Expectation-maximisation
over the votes of the whole corpus estimates how far each labeler can be trusted.  The
resulting probabilities train the classifier that decides on each candidate.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.linear import fit_logistic, sigmoid

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep every search linear in the text;
# the matches are those of the plain patterns beside them.
_PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without this can hold no span of the kind.
_HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"\+[0-9]"}

# A name such as "api_key" or "account number", and what may stand between it and its value.
_SECRET_NAME = (
    r"(?i:(?<![A-Za-z0-9])"
    r"(?:password|passwd|pwd|token|secret|api[_ -]?key|access[_ -]?key|credentials?|passport|iban|account|ssn)"
    r"(?:[_ -](?:number|no|nr|id|key))?\W{0,4}(?:is\W{0,2})?)"
)
_JWT = r"eyJ[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++){2}"
_GROUPED_IBAN = r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?![A-Za-z0-9])"
# A full stop or @ parts a run from the next one only at the end of a sentence; else both belong to a name or address.
_RUN_ENDS = r"(?![@.][A-Za-z0-9])"
_SECRET = (
    r"(?<![A-Za-z0-9_-])(?<![A-Za-z0-9][@.])(?:"
    + _JWT + "|" + _GROUPED_IBAN
    # After such a name: numbers in groups, and any run with a digit, also in Base64, but for numbers as short as a year.
    + r"|(?=[A-Za-z_+/=-]*+[0-9])(?<=" + _SECRET_NAME + r")"
    + r"(?:[0-9]{3,}+(?: [0-9]{2,}+)++(?![A-Za-z0-9_-])|(?![0-9]{1,4}+(?![A-Za-z0-9_+/=-]))[A-Za-z0-9][A-Za-z0-9_+/=-]*+)"
    + _RUN_ENDS
    # Anywhere: longer runs with letters and digits.
    + r"|(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{10,}+" + _RUN_ENDS + ")"
)
_FORMATS = (
    r"^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|"
    + _JWT + "|" + _GROUPED_IBAN + ")$"
)
_WORDLIKE = r"^[A-Za-z]+[0-9]{0,4}(?:[-_][A-Za-z]+[0-9]{0,4})*$"
_KEY_STARTS = ["AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk-", "pk-", "sk_", "pk_", "xoxb-", "xoxp-", "eyJ"]
_HARMLESS_TERMS = ["http", "www", "utf", "iso-", "rfc", "version", "chapter", "figure", "isbn"]
_HARMLESS_CONTEXT = r"(?i)\b(?:isbn|doi|version|commit|figure|table|chapter|page|part)\W{0,4}$"
#: Characters before a candidate that its context labeler reads.
CONTEXT_CHARS = 32


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Matches of a pattern from left to right, with start, end (code points) and the text just before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    nothing = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,before:string>>)")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(
            begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
        )
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    pairs = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"))
    return F.when(text.rlike(hint), F.aggregate(pairs, start, step, lambda state: state["found"])).otherwise(nothing)


def _checked(kind: str, spans: Column) -> Column:
    """The matches that pass the check of their kind."""
    return F.filter(spans, lambda span: _holds(kind, span["value"]))


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _features(candidate: Column) -> dict[str, Column]:
    """The three votes (1, 0 or -1) on a candidate, and marks of its shape."""
    value, before = candidate["value"], candidate["before"]

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    def starts(prefixes: list[str]) -> Column:
        return reduce(lambda a, b: a | b, [value.startswith(prefix) for prefix in prefixes])

    harmless = reduce(lambda a, b: a | b, [F.lower(value).contains(term) for term in _HARMLESS_TERMS])
    return {
        "format": vote(value.rlike(_FORMATS), value.rlike(_WORDLIKE)),
        "gazetteer": vote(starts(_KEY_STARTS), harmless),
        "context": vote(before.rlike(_SECRET_NAME + "$"), before.rlike(_HARMLESS_CONTEXT)),
        "long": (F.length(value) >= 16).cast("int"),
        "digits": (F.length(F.regexp_replace(value, "[^0-9]", "")) * 4 >= F.length(value)).cast("int"),
    }


VOTERS = ("format", "gazetteer", "context")


def labeler_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks a secret, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler, ``counts`` how
    often each occurs.  A labeler is described by how often it votes 1, 0 and
    -1 on secrets and on other text.  Each starts out as somewhat reliable, which also
    smooths the estimates when there are few candidates.
    """
    choice = np.eye(3)[1 - votes]  # pattern, labeler, vote as (1, 0, -1)
    belief = {1: np.array([3.0, 2.0, 0.5]), 0: np.array([0.5, 2.0, 3.0])}
    posterior = sigmoid(2.0 * votes.sum(axis=1))
    for _ in range(rounds):
        score = np.zeros(len(votes))
        for truth, sign in ((1, 1), (0, -1)):
            mass = counts * (posterior if truth else 1 - posterior)
            table = np.einsum("p,plv->lv", mass, choice) + belief[truth]
            table /= table.sum(axis=1, keepdims=True)
            score += sign * (np.einsum("plv,lv->pl", choice, np.log(table)).sum(axis=1) + np.log(mass.sum() + 1))
        posterior = sigmoid(score)
    return posterior


def train_secret_classifier(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Weights of the candidate classifier, from the votes on all candidates of the corpus.

    Only counts per combination of votes and marks (at most 108) reach the driver.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.explode(_matches(text, _SECRET, "[0-9]")).alias("candidate"))
    names = list(_features(F.col("candidate")))
    rows = (
        found.select(*(column.alias(name) for name, column in _features(F.col("candidate")).items()))
        .groupBy(*names)
        .count()
        .orderBy(*names)
        .collect()
    )
    if not rows:
        return dict.fromkeys([*names, "intercept"], 0.0) | {"intercept": -1.0}
    table = np.array([[row[name] for name in names] for row in rows])
    counts = np.array([row["count"] for row in rows], float)
    truth = labeler_posteriors(table[:, : len(VOTERS)], counts)
    return dict(zip([*names, "intercept"], fit_logistic(table, truth, counts, l2=1e-4).tolist()))


def find_spans(docs: DataFrame, weights: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add ``found``: an array of kind, start and end per document, by kind and then start.

    The four fixed kinds come first, then ``secret``.  Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def named(kind: str, spans: Column) -> Column:
        return F.transform(
            spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
        )

    def secret(candidate: Column) -> Column:
        score = F.lit(weights["intercept"])
        for name, column in _features(candidate).items():
            score = score + F.lit(weights[name]) * column
        return score >= 0

    spans = [
        named(kind, _checked(kind, _matches(text, _PATTERNS[kind], _HINTS[kind])))
        for kind in KINDS
    ]
    spans.append(named("secret", F.filter(_matches(text, _SECRET, "[0-9]"), secret)))
    return docs.withColumn("found", F.concat(*spans))


def personal_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Train on the corpus and add ``found`` to every document, as :func:`find_spans` does."""
    return find_spans(docs, train_secret_classifier(docs, text_col), text_col)


def spans_of(*kinds: str) -> Column:
    """The found spans of the given kinds."""
    return F.filter("found", lambda span: span["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put the kind in square brackets, such as ``[email]``, in place of every span.

    Overlapping spans become one, named after the first.  All other characters and columns stay,
    and so do null texts.
    """
    text = F.col("doc")[text_col]
    spans = F.array_sort(F.transform("found", lambda x: F.struct(x["start"], x["end"], x["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        masked = F.concat(state["text"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], masked).otherwise(state["text"]).alias("text"),
        )

    masked = F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    masked = F.when(F.size("found") > 0, masked).otherwise(text)
    return personal_spans(rows).select(F.col("doc").withField(text_col, masked).alias("doc")).select("doc.*")
