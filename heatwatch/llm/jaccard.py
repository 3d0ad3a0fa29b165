"""Documents whose sets of word shingles are similar, found exactly.

Two documents link when their sets share at least a given percentage of their
union. The search keeps every link between different sets:

1. Equal sets form one class, which its smallest id stands for.
2. Of linked sets, each must hold one of the other's rarest shingles, so only
   documents of similar size that share one of these can link. They form groups, found by one link
   from each document to the smallest id of that size that has the shingle.
3. The documents of a group are compared in tiles. A group with many shingles is
   cut into bands of similar size and these into blocks, and a tile holds two blocks
   whose sizes allow a link. First only bitmaps are compared, with one bit
   flipped per shingle. The bits in which two bitmaps differ bound the overlap
   of the sets from above, which leaves much smaller groups.
4. The documents of these are compared in tiles again, now with their sorted shingles,
   which are intersected where the bitmaps allow a link.
   A pair that is already connected is not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.components import connected_components
from heatwatch.llm.wordhash import shingle_sets
from heatwatch.session import materialize

#: Shingles are ordered by how often their lowest bits, this many, occur in the corpus; rare ones come first.
ORDER_BITS = 20

#: Shingles that the sets of one block of a tile hold, about. Larger groups are cut into blocks.
BLOCK_SHINGLES = 1 << 22

#: A block holds this many times as many sets if only their bitmaps are compared.
BITMAP_BLOCKS = 4

#: Shingles that a task hands on at a time, about.
SENT_SHINGLES = 1 << 18

#: Up to this many documents that may link are broadcast to the texts; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def bitmap(found: np.ndarray) -> bytes:
    """One bit flipped for each shingle of a set, in about as many bits as it has shingles."""
    bits = 1 << max(8, len(found).bit_length())
    return np.packbits(np.bincount(found & (bits - 1), minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def _frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How often each value of the shingles' lowest bits occurs, as four times the binary logarithm.

    Eight values reach the driver in one row, 2**ORDER_BITS / 8 rows at most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            places = [found & (len(total) - 1) for found in shingle_sets(batch["text"], width)]
            total += np.bincount(np.concatenate([*places, np.empty(0, np.int64)]), minlength=len(total))
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "n": total[place]})

    counts = texts.select("text").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    level = F.floor(F.log2("n") * 4).cast("long")
    rows = (
        counts.select("place", level.alias("level"))
        .groupBy(F.shiftright("place", 3).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(level, 8 * (place & 7))")).alias("levels"))
        .toPandas()
    )
    levels = np.zeros(1 << ORDER_BITS - 3, "<i8")
    levels[rows["at"].to_numpy(np.int64)] = rows["levels"].to_numpy(np.int64)
    return levels.view(np.uint8)


def _described(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set as its size, a digest and the rarest shingles, of which any linked set holds one."""
    frequency = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, width))

    @F.pandas_udf("n long, digest binary, bitmap binary, rare array<long>")
    def describe(column: pd.Series) -> pd.DataFrame:
        rows = []
        for found in shingle_sets(column, width):
            rare = len(found) + len(found) * percent // -100 + 1 if len(found) else 0
            order = np.lexsort((found, frequency.value[found & ((1 << ORDER_BITS) - 1)]))[:rare]
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bitmap(found), found[order]))
        return pd.DataFrame(rows, columns=["n", "digest", "bitmap", "rare"])

    return materialize(texts.select("id", describe("text").alias("of"))).select("id", "of.*")


def _candidate_links(heads: DataFrame, percent: int) -> DataFrame:
    """Links that connect all documents of similar size that share one of their rarest shingles.

    Sizes are put on a scale where linked ones differ by one at most, and into overlapping ranges of 4/3,
    so that two such sizes share a range. Within a range, each document is linked to the smallest id.
    """
    rare = heads.select("head", "n", F.explode("rare").alias("shingle"))
    shared = rare.groupBy("shingle").agg(F.min("head").alias("least"), F.max("head").alias("most")).where("least < most")
    start = F.floor(F.log("n") * (3 / math.log(100.01 / percent)))
    ranges = F.explode(F.sequence(start - 3, start)).alias("range")
    placed = materialize(rare.join(shared.select("shingle"), "shingle")).select("head", "shingle", ranges)
    least = placed.groupBy("shingle", "range").agg(F.min("head").alias("least"), F.max("head").alias("most")).where("least < most")
    return placed.join(least, ["shingle", "range"]).where("head > least").select("head", "least").distinct()


class _Bitmaps:
    """Bitmaps of sets in order of size, compared in numpy."""

    def __init__(self, bitmaps: list[bytes]) -> None:
        self.lengths = np.array([len(bits) for bits in bitmaps])
        self.first = {length: int(np.searchsorted(self.lengths, length)) for length in np.unique(self.lengths).tolist()}
        self.rows = {
            length: np.frombuffer(b"".join(bits for bits in bitmaps if len(bits) == length), np.uint64).reshape(-1, length // 8)
            for length in self.first
        }

    def differ(self, one: int, others: np.ndarray) -> np.ndarray:
        """Bits in which one bitmap differs from others of smaller sets. A longer bitmap is folded in halves."""
        length, found = int(self.lengths[one]), np.zeros(len(others), np.int64)
        mine = self.rows[length][one - self.first[length]]
        while length in self.rows or length > self.lengths[0]:
            same = self.lengths[others] == length
            if same.any():
                theirs = self.rows[length][others[same] - self.first[length]]
                found[same] = np.bitwise_count(theirs ^ mine).sum(axis=1, dtype=np.int64)
            mine = mine[: len(mine) // 2] ^ mine[len(mine) // 2 :]
            length //= 2
        return found


def tile_links(
    ids: list[int], sizes: list[int], bitmaps: list[bytes], blocks: list[str], percent: int, sets: list[np.ndarray] | None = None
) -> Iterator[tuple[int, int]]:
    """Links that connect the similar sets of one tile.

    Without the sets themselves, all pairs count that their bitmaps allow. With sets of two blocks,
    only pairs from both are compared, since those of one block meet in a tile of their own.
    """
    sizes = np.array(sizes)
    order = np.argsort(sizes, kind="stable")
    sizes, bits = sizes[order], _Bitmaps([bitmaps[i] for i in order])
    side = np.unique(blocks, return_inverse=True)[1][order]
    apart = side.any()
    component = np.arange(len(sizes))
    for i in range(1, len(sizes)):
        first = np.searchsorted(sizes, -(-percent * sizes[i] // 100))
        open_pairs = component[first:i] != component[i]
        if apart:
            open_pairs &= side[first:i] != side[i]
        near = first + np.flatnonzero(open_pairs)
        both, differ = sizes[near] + sizes[i], bits.differ(i, near)
        fits = (100 + percent) * ((both - differ) // 2) >= percent * both
        near = near[fits][np.argsort(differ[fits], kind="stable")]
        while len(near):
            other = near[0]
            shared = sets and len(np.intersect1d(sets[order[i]], sets[order[other]], assume_unique=True))
            if not sets or (100 + percent) * shared >= percent * (sizes[i] + sizes[other]):
                yield ids[order[i]], ids[order[other]]
                component[component == component[i]] = component[other]
                near = near[component[near] != component[other]]
            else:
                near = near[1:]


def _with_tiles(members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Add ``block`` and ``tiles`` to documents with ``group`` and set size ``n``; a block has about ``limit`` shingles.

    A group within the limit is one tile. In others, sizes of one band differ by
    at most the factor that a link allows, so links stay within a band or join neighbouring ones.
    """
    band = F.floor(F.log("n") / math.log(100.01 / percent)).cast("int")
    members = members.withColumn("band", band)
    bands = materialize(members.groupBy("group", "band").agg(F.sum("n").alias("n")))
    large = bands.groupBy("group").agg(F.sum("n").alias("n")).where(F.col("n") > limit).select("group")
    blocks = bands.join(large, "group", "left_semi").select(
        "group", "band", F.ceil(F.col("n") / limit).cast("int").alias("blocks")
    )
    place = members.join(blocks, ["group", "band"], "left")
    for step, name in ((-1, "smaller"), (1, "larger")):
        beside = blocks.select("group", (F.col("band") - step).alias("band"), F.col("blocks").alias(name))
        place = place.join(beside, ["group", "band"], "left")

    def named(step: int, number: Column) -> Column:
        return F.format_string("%08d.%d", F.col("band") + step, number)

    def all_of(step: int, count: str) -> Column:
        numbers = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda number: named(step, number))

    own = named(0, F.pmod(F.xxhash64("head"), F.col("blocks")))
    others = F.concat(all_of(-1, "smaller"), all_of(0, "blocks"), all_of(1, "larger"))
    tiles = F.transform(others, lambda other: F.concat_ws("-", F.least(own, other), F.greatest(own, other)))
    cut = F.col("blocks").isNotNull()
    return place.select(
        *members.drop("band").columns, F.when(cut, own).otherwise("").alias("block"), F.when(cut, tiles).otherwise(F.array(F.lit(""))).alias("tiles")
    )


def _groups(links: DataFrame) -> DataFrame:
    """``head`` and ``group`` of all documents that have a link."""
    groups = connected_components(links)
    return materialize(groups.union(groups.select("component", "component").distinct()).toDF("head", "group"))


def similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The component of every document under links of similar shingle sets.

    A document's set holds its distinct shingles of ``width`` words; a text of fewer words
    is one shingle. Two documents link when their sets share at least ``percent`` of
    their union. Returns the id (a whole number), ``n_shingles`` and ``component_id``, the smallest id
    reachable over links. Null texts and texts without words have an empty set and
    link with nothing. Rows with equal ids count as one document, linked by each of its texts. A row
    without an id joins the component of an equal set, but links nothing itself.
    Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = _described(texts, width, percent)
    filled = marks.where("n > 0 AND id IS NOT NULL")
    described = [F.first(name).alias(name) for name in ("n", "bitmap", "rare")]
    heads = materialize(filled.groupBy("digest").agg(F.min("id").alias("head"), *described))
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        sets = tile["hashes"].tolist() if "hashes" in tile else None
        bitmaps = tile["bitmap"].tolist() if sets is None else [bitmap(found) for found in sets]
        found = tile_links(tile["head"].tolist(), tile["n"].tolist(), bitmaps, tile["block"].tolist(), percent, sets)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def linked(tiles: DataFrame) -> DataFrame:
        tiles = tiles.withColumn("tile", F.explode("tiles")).drop("tiles")
        return tiles.groupBy("group", "tile").applyInPandas(compare, "a long, b long")

    sketched = heads.select("head", "n", "bitmap").join(_groups(_candidate_links(heads, percent)), "head")
    groups = _groups(linked(_with_tiles(sketched, percent, BITMAP_BLOCKS * BLOCK_SHINGLES)))
    members = materialize(_with_tiles(heads.select("head", "n").join(groups, "head"), percent, BLOCK_SHINGLES))
    few = members.count() <= BROADCAST_ROWS
    chosen = texts.join(F.broadcast(members) if few else members, F.col("id") == F.col("head"))

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, held, size = 0, [], 0
            for last, found in enumerate(shingle_sets(batch["text"], width), 1):
                held.append(found)
                size += len(found)
                if size >= SENT_SHINGLES or last == len(batch):
                    yield batch.iloc[first:last].drop(columns="text").assign(hashes=held)
                    first, held, size = last, [], 0

    sets = chosen.select("head", "group", "block", "tiles", "text").mapInPandas(
        with_sets, "head long, `group` long, block string, tiles array<string>, hashes array<long>"
    )
    links = connected_components(linked(sets.withColumn("n", F.size("hashes")).where("n > 0")))
    named = heads.select("digest", "head").join(links.withColumnRenamed("node", "head"), "head", "left")
    named = named.select("digest", F.coalesce("component", "head").alias("component"))
    return marks.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
