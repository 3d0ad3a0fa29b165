"""Words and word shingles of texts, and their hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH = xxhash.xxh64_intdigest
_BASE = np.uint64(0x9E3779B97F4A7C15)

# Upper-case ASCII letters become lower-case, and ASCII punctuation becomes a space.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def row_key(id_col: str, text_col: str) -> Column:
    """A hash that stands for a document, even where ids are null or repeat."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def split_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words with ASCII punctuation left out, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def shingle_digests(words: list[bytes], width: int, seed: int = 42) -> np.ndarray:
    """XXH64 of each run of ``width`` words joined by a space; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= width:
        return np.array([_HASH(b" ".join(words), seed)], np.uint64)
    runs = zip(*(words[i:] for i in range(width)))
    return np.fromiter((_HASH(run, seed) for run in map(b" ".join, runs)), np.uint64, len(words) - width + 1)


def shingle_set(words: list[bytes], width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, each as a 64-bit number.

    Every word is hashed once; a shingle's number combines those of its words
    by position.  A text of fewer words is one shingle, told apart from longer
    ones by its length.
    """
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(_HASH, words), np.uint64, len(words))
    size = min(width, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i : len(hashes) - size + 1 + i]
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))
