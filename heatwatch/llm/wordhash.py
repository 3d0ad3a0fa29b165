"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The bytes of a batch are hashed together: a running sum of each byte times a
power of a fixed odd number gives the hash of any stretch as a difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Bytes hashed at a time, which bounds the memory that a batch or a very long text takes.
BLOCK = 1 << 20

#: White space between words, in ASCII.
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, size), [[_BASE], [_BASE_INVERSE]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def _block_words(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.concatenate([[False], ~gap[data], [False]])
    starts, ends = np.flatnonzero(np.diff(inside.view(np.int8))).reshape(-1, 2).T
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    powers, inverse = _powers(max(BLOCK, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), starts, ends


def hashed_words(data: bytes, gaps: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every run of bytes that are not in ``gaps``."""
    gap = np.zeros(256, bool)
    gap[list(gaps)] = True
    codes, parts, at = np.frombuffer(data, np.uint8), [], 0
    while at < len(codes):
        end = min(at + BLOCK, len(codes))
        if end < len(codes):  # end the block between two words
            cut = np.flatnonzero(gap[codes[at:end]])
            while not len(cut) and end < len(codes):
                cut = np.flatnonzero(gap[codes[end : end + BLOCK]])[:1] + (end - at)
                end += BLOCK
            end = at + int(cut[-1]) + 1 if len(cut) else len(codes)
        hashes, starts, ends = _block_words(codes[at:end], gap)
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def joined_texts(texts: Iterable[str | None]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Lower-cased (A-Z) UTF-8 of the texts in chunks of about a block, with a line feed after each text.

    The second value holds where each text of the chunk starts, and the chunk's length.
    """
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(held[-1]) + 1
        if size >= BLOCK:
            yield _chunk(held)
            held, size = [], 0
    if held:
        yield _chunk(held)


def _chunk(held: list[bytes]) -> tuple[bytes, np.ndarray]:
    return b"\n".join([*held, b""]), np.cumsum([0, *(len(text) + 1 for text in held)])


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text, as signed 64-bit hashes.

    Words lie between ASCII white space, with A-Z lower-cased. A text of fewer
    words is one shingle; a text without words has none.
    """
    for data, places in joined_texts(texts):
        words, starts, _ = hashed_words(data)
        bounds = np.searchsorted(starts, places)
        runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
        for i in range(width):
            runs = mixed(runs * _BASE + words[i : i + len(runs)])
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= width:
                found = runs[first : last - width + 1]
            elif last > first:
                found = np.array([last - first], np.uint64)
                for word in words[first:last]:
                    found = mixed(found * _BASE + word)
            else:
                found = words[:0]
            yield np.unique(found.view(np.int64))
