"""Token counts of a corpus, kept up to date by signed deltas.

The rollup stores no totals.  Each batch of changes adds one set of additive deltas by source, language and
tokenizer version: documents that come in count up, documents that go count down, and a revised document
does both.  Totals are the sum of the deltas of all committed batches.

A batch counts once, however often it is sent.  Its deltas are written first, under the number of the attempt, and
a row in the table of commits makes them valid.  Deltas of attempts without that row are ignored.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from functools import reduce

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEYS = ("source", "lang", "tokenizer")
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
#: A text is encoded in parts of about this many characters, cut where the pattern splits anyway.
PART_CHARS = 1 << 16

#: Longer runs of white space are merged on their own, since the pattern's search fails on very long ones.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")

_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(path: str, data: bytes) -> tiktoken.Encoding:
    if path not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def text_tokens(encoding: tiktoken.Encoding, text: str | None) -> int:
    """Number of tokens of a whole text; zero for null."""
    text, total, start = text or "", 0, 0
    for run in LONG_SPACE.finditer(text):
        # The pattern leaves the last character before a word to what follows.
        end = run.end() - (run.end() < len(text))
        total += _tokens_without_long_space(encoding, text[start : run.start()])
        total += len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + _tokens_without_long_space(encoding, text[start:])


def _tokens_without_long_space(encoding: tiktoken.Encoding, text: str) -> int:
    total, start = 0, 0
    while start < len(text):
        end = start + PART_CHARS
        # A space after a character that is none starts a new token.
        while end < len(text) and not (text[end] == " " and not text[end - 1].isspace()):
            end += 1
        total += len(encoding.encode_ordinary(text[start:end]))
        start = end
    return total


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Tokens of a text column under a vocabulary file (``.tiktoken`` ranks) that the driver can read."""
    with open(vocabulary, "rb") as file:
        data = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding = _encoding(vocabulary, data.value)
        return pd.Series([text_tokens(encoding, one) for one in texts], dtype="int64")

    return count(text)


def counted(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Source, language, tokenizer version and tokens of every document; the version is the file's name."""
    version = os.path.basename(vocabulary).rsplit(".", 1)[0]
    tokens = token_count(docs.sparkSession, F.col("text"), vocabulary)
    return docs.select("source", "lang", F.lit(version).alias("tokenizer"), tokens.alias("tokens"))


def signed_deltas(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Changes by source, language and tokenizer version, from counted documents.

    A revised document is in ``removed`` with its old count and in ``added`` with its new one.  Null sources
    and languages are keys like any other.
    """
    parts = [
        rows.select(*KEYS, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens"))
        for rows, sign in ((added, 1), (removed, -1))
        if rows is not None
    ]
    changes = reduce(DataFrame.unionByName, parts).groupBy(*KEYS)
    changes = changes.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return changes.where("documents <> 0 OR tokens <> 0")


class TokenRollup:
    """The rollup in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _commits(self) -> DataFrame:
        """One attempt per batch, also if two writers committed the same batch at once."""
        return self._read("commits", "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, deltas: DataFrame) -> bool:
        """Add a batch of deltas; returns False, and changes nothing, if it is already there."""
        if self._commits().where(F.col("batch") == batch).take(1):
            return False
        mark = {"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)}
        deltas.withColumns(mark).write.mode("append").parquet(f"{self.folder}/deltas")
        self.spark.range(1).select(*(c.alias(name) for name, c in mark.items())).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups without documents are left out."""
        valid = self._read("deltas", DELTAS).join(self._commits(), ["batch", "attempt"])
        totals = valid.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents <> 0 OR tokens <> 0")
