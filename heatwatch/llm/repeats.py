"""Remove passages that repeat across documents, with run-length compressed suffix indexes.

A passage of ``least`` bytes that occurs in two documents has the same anchor in both: the least hash
of the short byte strings in it.  So each document is cut where the anchor of
its windows changes.  A piece that a later document holds as well is removed there whole.  Where pieces differ
but have an anchor in common, they meet in one task and are indexed, each of them once,
however many documents hold it.

The index orders the suffixes of its pieces and takes the Burrows-Wheeler transform.  In
repetitive text that has few runs, and match lengths are compared only where a run ends; all others
follow from the position before, by one byte less.  The lengths are read as a stream
of matching statistics, and long matches with the piece of an earlier document are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import freed_shuffles, materialize

#: Bytes of the strings whose least hash anchors a window.
ANCHOR_BYTES = 16
#: Bits (2 to this power, 16 MB) of the filters that tell which anchors may be worth a closer look.
FILTER_BITS = 27
#: Anchors that a task packs together before it sends them.
PACKED_ANCHORS = 1 << 21
#: Bits (2 to this power) by which packed anchors are dealt into groups; 32 more bits tell those of a group apart.
GROUP_BITS = 10
#: Text that is hashed at once, in bytes; a longer text is hashed by itself.
CHUNK_BYTES = 1 << 18
#: Text that is indexed together, in bytes; pieces with one anchor are never parted.
INDEX_BYTES = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_END = 0xFF  # does not occur in UTF-8


def window_anchors(text: np.ndarray, least: int) -> np.ndarray:
    """For each window of ``least`` bytes, the least hash of the 16-byte strings in it."""
    if len(text) < least:
        return np.empty(0, np.uint64)
    hashes = text.astype(np.uint64)
    for width in (1, 2, 4, 8):
        hashes = hashes[:-width] * _BASE + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
    hashes *= _BASE
    hashes ^= hashes >> np.uint64(32)
    span, width = least - ANCHOR_BYTES + 1, 1
    while 2 * width <= span:
        hashes, width = np.minimum(hashes[:-width], hashes[width:]), 2 * width
    rest = span - width
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:])


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[int], list[bytes]]]:
    docs, texts, held = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["text"]):
            docs.append(doc)
            texts.append(_raw(text))
            held += len(texts[-1])
            if held >= CHUNK_BYTES:
                yield docs, texts
                docs, texts, held = [], [], 0
    yield docs, texts


def cut_pieces(batches: Iterator[pd.DataFrame], least: int) -> Iterator[tuple[pd.DataFrame, bytes]]:
    """Pieces of documents whose windows have one anchor, and the text they lie in.

    Pieces have ``anchor``, ``doc``, ``start`` (in the document), ``size`` and ``at`` (in the text).
    """
    for docs, texts in _chunks(batches):
        joined = b"".join(text + b"\xff" for text in texts)
        anchors = window_anchors(np.frombuffer(joined, np.uint8), least)
        if not len(anchors):
            continue
        ends = np.cumsum([len(text) + 1 for text in texts])
        begins = np.r_[0, ends[:-1]]
        of = np.repeat(np.arange(len(texts)), ends - begins)[: len(anchors)]
        at = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1])])
        of = of[at]
        # Windows must not reach over the end of their document.
        windows = np.minimum(np.r_[at[1:], len(anchors)], ends[of] - least) - at
        pieces = pd.DataFrame({
            "anchor": anchors[at].view(np.int64), "doc": np.array(docs, np.int64)[of],
            "start": at - begins[of], "size": windows + least - 1, "at": at,
        })
        yield pieces[windows > 0], joined


def leading_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number; the last seven positions are left out."""
    words = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | text[i : i + len(words)].astype(np.uint64)
    return words


def suffix_order(text: np.ndarray, width: int) -> np.ndarray:
    """Positions of a text in the order of the ``width`` bytes that start there.

    Positions are sorted by eight bytes first, and then only those that are
    still equal, by twice as many bytes each time.
    """
    key = leading_bytes(np.concatenate([text, np.full(7, _END, np.uint8)]))
    order = np.argsort(key)
    key, places, positions, known = key[order], np.arange(len(text)), order, 8
    rank = np.empty(len(text) + 1, np.int64)
    rank[-1] = -1
    while True:
        first = np.r_[True, key[1:] != key[:-1]]
        rank[positions] = places[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        open_ = ~(first & np.r_[first[1:], True])
        places, positions = places[open_], positions[open_]
        if known >= width or not len(places):
            return order
        key = rank[positions] * (len(text) + 1) + rank[np.minimum(positions + known, len(text))] + 1
        again = np.argsort(key)
        key, positions = key[again], positions[again]
        order[places] = positions
        known *= 2


def earlier_matches(pieces: list[bytes], owners: np.ndarray, least: int) -> list[np.ndarray]:
    """For each piece, which windows of ``least`` bytes also occur in a piece with a smaller owner."""
    text = np.frombuffer(b"".join(piece + b"\xff" for piece in pieces), np.uint8)
    sizes = np.array([len(piece) + 1 for piece in pieces])
    starts = np.cumsum(sizes) - sizes
    width = int(sizes.max())
    order = suffix_order(text, 2 * width)

    before = text[order - 1]
    sampled = np.zeros(len(text), bool)
    sampled[order[np.flatnonzero(np.r_[True, before[1:] != before[:-1]])]] = True  # run ends
    sampled[starts] = True
    previous = np.empty(len(text), np.int64)
    previous[order] = np.r_[len(text), order[:-1]]

    padded = np.concatenate([text, np.arange(2 * width) % 2 + 0xFD]).astype(np.uint8)
    words = leading_bytes(padded)
    at = np.flatnonzero(sampled)
    lengths, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
    for i in range(0, width, 8):
        differ = words[at[open_] + i] ^ words[previous[at[open_]] + i]
        for equal in range(1, 9):
            lengths[open_] += differ < np.uint64(1 << 64 - 8 * equal)
        open_ = open_[differ == 0]
        if not len(open_):
            break
    last = np.cumsum(sampled) - 1
    matching = lengths[last] - (np.arange(len(text)) - at[last])

    owner = np.repeat(owners, sizes)
    same = matching[order] >= least
    same[0] = False
    groups = np.flatnonzero(~same)
    smallest = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(np.r_[groups, len(text)]))
    earlier = np.empty(len(text), bool)
    earlier[order] = smallest < owner[order]
    return [earlier[start : start + size - least] for start, size in zip(starts, sizes)]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, marks, False]))
    return edges[::2], edges[1::2]


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _packed(anchors: np.ndarray) -> pd.DataFrame:
    """Anchors by their low bits, four bytes for each; of equal ones, two are kept."""
    low = (1 << GROUP_BITS) - 1
    keys = (anchors & low) << 32 | anchors >> GROUP_BITS & 0xFFFFFFFF
    keys.sort()
    keys = keys[np.r_[True, True, keys[2:] != keys[:-2]][: len(keys)]]
    cuts = np.searchsorted(keys, np.arange(low + 2) << 32)
    rest = keys.astype(np.uint32)
    out = pd.DataFrame({"part": np.arange(low + 1), "packed": [rest[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})
    return out[np.diff(cuts) > 0]


def _anchors(least: int):
    """The anchors of all documents, packed; one that several documents have comes more than once."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for pieces, _ in cut_pieces(batches, least):
            held.append(pieces[["anchor", "doc"]].drop_duplicates()["anchor"].to_numpy())
            if sum(map(len, held)) >= PACKED_ANCHORS:
                yield _packed(np.concatenate(held))
                held = []
        if held:
            yield _packed(np.concatenate(held))

    return find


def _repeated_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """The low bits of the anchors that come more than once in a group of packed ones."""
    rest = np.sort(np.frombuffer(b"".join(rows["packed"]), np.uint32)).astype(np.int64)
    return pd.DataFrame({"anchor": np.unique(rest[1:][rest[1:] == rest[:-1]]) << GROUP_BITS | int(rows["part"].iloc[0])})


def _pieces(least: int, wanted, columns: list[str]):
    """Pieces of documents whose anchor passes a filter; ``digest`` is a hash of a piece's bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pieces, joined in cut_pieces(batches, least):
            place = pieces["anchor"].to_numpy() & ((1 << FILTER_BITS) - 1)
            pieces = pieces[wanted.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1]
            found = [joined[at : at + size] for at, size in zip(pieces["at"].tolist(), pieces["size"].tolist())]
            digest = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)).view(np.int64)
            yield pieces.assign(digest=digest, piece=found)[columns]

    return cut


def _filter(anchors: DataFrame):
    """A broadcast bit for each value of the low bits of ``anchor`` that occurs."""
    place = F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    with freed_shuffles(anchors.sparkSession):
        maps = anchors.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        for row in maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
            bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return anchors.sparkSession.sparkContext.broadcast(bits.ravel())


def _index(least: int):
    """Index the pieces of whole anchors together, and return which parts of them an earlier document has."""

    def mark(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = rows[rows["anchor"].duplicated(keep=False)]
        if not len(rows):
            return
        runs = [_runs(windows) for windows in earlier_matches(rows["piece"].tolist(), rows["first"].to_numpy(), least)]
        out = pd.DataFrame({
            "digest": rows["digest"].to_numpy(), "begins": [begin for begin, _ in runs], "ends": [end + least - 1 for _, end in runs]
        })
        yield out[out["begins"].str.len() > 0]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        held = 0
        for batch in batches:
            rest.append(batch)
            held += int(batch["piece"].str.len().sum())
            if held < INDEX_BYTES:
                continue
            rows = pd.concat(rest, ignore_index=True)
            unfinished = (rows["anchor"] == rows["anchor"].iloc[-1]).to_numpy()
            yield from mark(rows[~unfinished])
            rest, held = [rows[unfinished]], 0
        if rest:
            yield from mark(pd.concat(rest, ignore_index=True))

    return index


def repeated_spans(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of bytes (``doc``, ``begin``, ``end``) covered by long matches with a smaller id.

    Spans of one document may overlap.  Rows without an id take no part.  Equal pieces are told by a 64-bit hash.
    """
    if least < ANCHOR_BYTES:
        raise ValueError(f"matches have {ANCHOR_BYTES} bytes at least")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    packed = texts.mapInPandas(_anchors(least), "part long, packed binary").groupBy("part")
    shared = _filter(packed.applyInPandas(_repeated_anchors, "anchor long"))

    pieces = texts.mapInPandas(_pieces(least, shared, ["anchor", "digest"]), "anchor long, digest long").groupBy("anchor")
    mixed = _filter(pieces.agg(F.min("digest").alias("one"), F.max("digest").alias("other")).where("one <> other"))
    columns = ["anchor", "digest", "doc", "piece"]
    # Stored first, so that the pieces' text has left the disk when all places are shuffled.
    marks = materialize(
        texts.mapInPandas(_pieces(least, mixed, columns), "anchor long, digest long, doc long, piece binary")
        .groupBy("anchor", "digest", "piece")
        .agg(F.min("doc").alias("first"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_index(least), "digest long, begins array<int>, ends array<int>")
    )

    columns = ["digest", "doc", "start", "size"]
    places = texts.mapInPandas(_pieces(least, shared, columns), "digest long, doc long, start int, size int")
    firsts = places.groupBy("digest").agg(F.min("doc").alias("first")).join(marks, "digest", "left")
    whole = F.array(F.struct(F.lit(0).alias("begins"), F.col("size").alias("ends")))
    parts = F.when(F.col("doc") > F.col("first"), whole).otherwise(F.arrays_zip("begins", "ends"))
    return (
        places.join(firsts, "digest")
        .select("doc", "start", F.explode(parts).alias("span"))
        .select("doc", (F.col("start") + F.col("span.begins")).alias("begin"), (F.col("start") + F.col("span.ends")).alias("end"))
    )


def _without(text: str | None, begins: np.ndarray | None, ends: np.ndarray | None) -> tuple[bytes, int, int]:
    """Bytes left without some spans, the number of bytes removed, and that of maximal removed runs."""
    raw = _raw(text)
    if begins is None or not len(begins):
        return raw, 0, 0
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, ends, -1)
    removed = np.cumsum(change)[:-1] > 0
    return np.frombuffer(raw, np.uint8)[~removed].tobytes(), int(removed.sum()), len(_runs(removed)[0])


def remove_repeats(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every document without the passages that a smaller id holds too.

    Removes each byte covered by a string of ``least`` bytes that also starts in a document with a
    smaller id, as judged on the unchanged texts.  Returns the id, ``kept`` (bytes, since a cut may
    part a character), ``n_bytes``, ``n_removed`` and ``n_spans``.  Null texts count as empty.  Rows without an
    id stay whole.  Rows with equal ids are one document, and do not remove each other's text.
    """
    spans = repeated_spans(docs, least, id_col, text_col)
    by_doc = materialize(spans.groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [_without(*row) for row in zip(texts, begins, ends)]
        kept, removed, runs = zip(*rows) if rows else ((), (), ())
        sizes = [len(left) + n for left, n in zip(kept, removed)]
        return pd.DataFrame({"kept": kept, "n_bytes": sizes, "n_removed": removed, "n_spans": runs})

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    joined = texts.join(by_doc, "doc", "left")
    return joined.select(F.col("doc").alias(id_col), cut("text", "spans.begin", "spans.end").alias("cut")).select(id_col, "cut.*")
