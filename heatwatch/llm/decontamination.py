"""Find benchmark items inside documents.

An item is found in a document that contains at least a share of its word
shingles, however long the document is.  Items are put into partitions by size, doubling from one
to the next.  An item's sketch holds one shingle hash more than an item of its partition may
miss, so a document that contains the item always holds a hash of its sketch.  The sketch
takes the hashes that the fewest documents hold, and of those the smallest, so a phrase that
many documents and items share brings no pairs together.  The pairs that a sketch finds are
then verified by counting all shingles of the item in the document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.llm.words import plain_words, row_key, shingle_set
from heatwatch.session import materialize

#: The filter that documents' shingles pass first has 2 to this power bits (2 MB), whatever the size of the benchmark.
FILTER_BITS = 24


def _filter_bits(hashes: DataFrame) -> np.ndarray:
    """One bit for each value of the low bits of ``hash`` that occurs; at most 2**18 rows reach the driver."""
    place = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (
        hashes.groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 AS int))")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    share: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of document and benchmark item that the document contains.

    Returns the two ids and ``containment``, the share of the item's distinct
    shingles of ``width`` words that the document has, from ``share`` upwards.
    Case and ASCII punctuation do not count.  An item of fewer words is one
    shingle, found wherever these words follow one another.  Texts without
    words, and rows without an id, match nothing.  Where ids repeat, the best match of
    their rows counts.  Document ids are whole numbers.  Shingles are compared by 64-bit hashes.
    """

    @F.pandas_udf("hashes array<long>, words int")
    def shingles(texts: pd.Series) -> pd.DataFrame:
        words = [plain_words(text) for text in texts]
        return pd.DataFrame({"hashes": [shingle_set(found, width) for found in words], "words": [min(len(found), width) for found in words]})

    named = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), shingles(F.col(item_text_col)).alias("found"))
    named = materialize(named.select("item", "found.*")).where(F.size("hashes") > 0)
    lengths = sorted({width} | {row.words for row in named.select("words").distinct().collect()})
    # Equal items are searched once.
    items = materialize(named.select("hashes").distinct().withColumn("content", F.monotonically_increasing_id()))
    wanted = items.select("content", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))

    bits = docs.sparkSession.sparkContext.broadcast(_filter_bits(wanted))
    places, low = np.uint64((1 << FILTER_BITS) - 1), np.uint64(63)

    @F.pandas_udf("array<long>")
    def held(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            words = plain_words(text)
            hashes = np.unique(np.concatenate([shingle_set(words, length) for length in lengths]))
            place = hashes.view(np.uint64) & places
            found.append(hashes[(bits.value[place >> np.uint64(6)] >> (place & low)) & np.uint64(1) == 1])
        return pd.Series(found)

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), held(F.col(text_col)).alias("held"))
    hits = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
    each = hits.select("row", F.explode("held").alias("hash"))
    candidates = each.join(_sketches(wanted, each, share), "hash").select("row", "content").distinct()
    shared = F.size(F.array_intersect("held", "hashes"))
    verified = (
        candidates.join(items, "content").join(hits, "row")
        .select("doc", "hashes", (shared / F.size("hashes")).alias("containment"))
        .where(F.col("containment") >= share - 1e-9)
    )
    return (
        verified.join(named, "hashes").groupBy("doc", "item").agg(F.max("containment").alias("containment"))
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "containment")
    )


def _sketches(wanted: DataFrame, held: DataFrame, share: float) -> DataFrame:
    """For each item, so many of its rarest hashes that a document with ``share`` of all has one of them."""
    holders = held.groupBy("hash").agg(F.count("*").alias("holders"))
    upper = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    may_miss = F.floor(upper * F.lit(1 - share) + F.lit(1e-9))
    rarest = Window.partitionBy("content").orderBy(F.coalesce("holders", F.lit(0)), "hash")
    ranked = wanted.join(holders, "hash", "left").withColumn("place", F.row_number().over(rarest))
    return ranked.where(F.col("place") <= may_miss + 1).select("content", "hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Leave out the documents that contain a benchmark item, also those without an id."""
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = contained_items(keyed, benchmark, width, share, id_col="key").select("key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("key"))
    return rows.join(found, "key", "left_anti").select("doc.*")
