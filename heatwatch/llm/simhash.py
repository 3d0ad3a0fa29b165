"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit per hash bit that is set in over half of the text's
word shingles, so texts that share most shingles differ in few bits.

Links are searched in shards.  The 64 bits are cut into ``radius + 2`` blocks,
and two fingerprints within the radius agree in at least two blocks, so they
meet in the shard of some pair of blocks.  A shard with many fingerprints is cut
again by the same rule over its open bits, after which few enough bits are
left open to bound its size.  Each shard's fingerprints go into a BK-tree, whose
children are keyed by their distance to the parent, and a search follows only
the edges within the radius.  A task keeps one tree at a time and passes on a
spanning forest of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.components import connected_components
from heatwatch.llm.words import row_key, shingle_digests, split_words
from heatwatch.session import materialize

#: Shards with more fingerprints than this are cut into smaller ones.
SHARD_ROWS = 2048


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of one text as an unsigned number; zero if it has no words."""
    hashes = shingle_digests(split_words(text), width)
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, width: int) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(text, width) for text in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return simhash(text)


class BKTree:
    """Fingerprints, each below its parent on the edge of their Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node = 0
        while self.values:
            distance = (value ^ self.values[node]).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = len(self.values)
                break
            node = self.children[node][distance]
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the fingerprints at most ``radius`` bits from ``value``."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                yield node
            children = self.children[node]
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links within one shard, as pairs of positions."""
    tree, root = BKTree(), list(range(len(values)))

    def find(node: int) -> int:
        while root[node] != node:
            root[node] = root[root[node]]
            node = root[node]
        return node

    for here, value in enumerate(values):
        for there in tree.within(value, radius):
            mine, other = find(here), find(there)
            if mine != other:
                root[mine] = other
                yield here, there
        tree.add(value)


def block_masks(bits: list[int], radius: int) -> list[int]:
    """Masks of two of ``radius + 2`` blocks of ``bits``, one for every pair of blocks."""
    blocks = [sum(1 << int(bit) for bit in block) for block in np.array_split(bits, radius + 2)]
    return [first | second for first, second in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _sharded(rows: DataFrame, masks: Iterable[int]) -> DataFrame:
    keys = [
        F.struct(F.lit(_signed(mask)).alias("mask"), F.col("value").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for mask in masks
    ]
    return rows.select("value", "head", F.explode(F.array(*keys)).alias("shard")).select("value", "head", "shard.*")


def _links_by_shard(radius: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rest is None or not len(rest):
                continue
            mask, bits = rest["mask"].to_numpy(), rest["bits"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])])
            ends = np.r_[starts[1:], len(rest)]
            if batch is not None:  # the last shard may go on in the next batch
                starts, ends, keep = starts[:-1], ends[:-1], starts[-1]
            values, heads, found = rest["value"].to_numpy().view(np.uint64), rest["head"].to_numpy(), []
            for start, end in zip(starts, ends):
                if end - start > 1:
                    members = heads[start:end]
                    found += [(members[a], members[b]) for a, b in shard_links(values[start:end].tolist(), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
            rest = rest.iloc[keep:] if batch is not None else None

    return search


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _grouped(docs: DataFrame, width: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """Row key, id, fingerprint value and component of every document."""
    marks = materialize(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            F.col(id_col).alias("id"),
            fingerprint_column(F.col(text_col), width).alias("value"),
        )
    )
    heads = materialize(marks.groupBy("value").agg(F.min("id").alias("head")))
    named = heads.where("head is not null")

    masks = block_masks(list(range(64)), radius)
    sharded = _sharded(named, masks)
    crowded = sharded.groupBy("mask", "bits").count().where(F.col("count") > SHARD_ROWS)
    crowded = materialize(crowded.select("mask", "bits", F.lit(True).alias("crowded")))
    split = sharded.join(crowded, ["mask", "bits"], "left")
    finer = [
        _sharded(
            split.where(F.col("crowded") & (F.col("mask") == _signed(mask))),
            [mask | more for more in block_masks([b for b in range(64) if not mask >> b & 1], radius)],
        )
        for mask in masks
    ] if crowded.take(1) else []
    shards = split.where("crowded is null").select("value", "head", "mask", "bits")
    for part in finer:
        shards = shards.union(part)
    links = (
        shards.repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits")
        .mapInPandas(_links_by_shard(radius), "a long, b long")
    )
    merged = connected_components(links).withColumnRenamed("node", "head")
    labels = heads.join(merged, "head", "left").select("value", F.coalesce("component", "head").alias("component_id"))
    return marks.join(labels, "value")


def near_duplicates(
    docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and component of every document.

    ``width`` is the number of words in a shingle and ``radius`` the number of
    bits in which linked fingerprints may differ.  Returns the id,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id reachable over links.  Null and empty texts have the fingerprint zero,
    and are linked like any other.  Rows with equal ids are one document each,
    with the same component if their texts are alike; a null id joins the
    component of its text, but never names one.
    """
    return _grouped(docs, width, radius, id_col, text_col).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows with the same id and text, one stays.  Rows without an id stay
    once each, since no other document can stand for them.
    """
    found = _grouped(docs, width, radius, id_col, text_col)
    copy = F.coalesce(F.col("id") != F.col("component_id"), F.lit(False))
    marked = found.groupBy("key").agg(F.bool_or(copy).alias("copy"), F.count("*").alias("rows"))
    marked = materialize(marked.where("copy OR rows > 1"))
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("key"))
    kept = rows.join(marked.select("key"), "key", "left_anti").select("doc.*")
    repeated = marked.where("NOT copy").select("key")
    if repeated.take(1):
        kept = kept.union(rows.join(repeated, "key").dropDuplicates(["key"]).select("doc.*"))
    return kept
