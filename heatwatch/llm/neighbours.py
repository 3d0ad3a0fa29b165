"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions in several random ways, and each projection
is shifted and ordered along a Hilbert curve, which keeps near points near
each other.  Every curve is cut into ranges.  A query looks through the ranges around its own key,
and the nearest vectors that all curves find are merged and ranked by their true distance.

Equal vectors are searched once.  Of each group only the smallest ids are kept, as many as a result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.session import materialize

#: Curves, dimensions of a projection and bits of each.
CURVES, DIMENSIONS, BITS = 12, 8, 5
#: Part of all vectors that a query looks through on one curve.
SHARE = 0.15
#: Least and most vectors in a range; tables below the least are searched whole.
LEAST_ROWS, MOST_ROWS = 1024, 16384


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points given by whole coordinates of ``bits`` bits.

    Follows the transposed form of Skilling, "Programming the Hilbert curve" (2004).
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            swap = (x[0] ^ axis) & low
            upper = axis >> level & 1 == 1
            turned = np.where(upper, x[0] ^ low, x[0] ^ swap)
            axis[:] = np.where(upper, axis, axis ^ swap)
            x[0] = turned
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def curve_keys(vectors: np.ndarray, centre: np.ndarray, spread: float, seed: int = 11) -> np.ndarray:
    """One key per vector and curve."""
    random, keys = np.random.default_rng(seed), []
    for _ in range(CURVES):
        axes = np.linalg.qr(random.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
        # Six spreads fill the grid, and the shift moves it by up to a twelfth of that.
        at = (vectors - centre) @ axes / (6 * spread) + 0.5 + random.uniform(-1, 1, axes.shape[1]) / 12
        keys.append(hilbert_key(np.clip(at * (1 << BITS), 0, (1 << BITS) - 1), BITS))
    return np.column_stack(keys)


def cell_places(ids: np.ndarray) -> np.ndarray:
    """A fraction per id and curve that orders vectors with one key.

    Every curve has an order of its own, so a query meets other parts of a crowded cell on each.
    """
    mixed = ids.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, CURVES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed >> np.uint64(52)) / 4096


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(k: int):
    """Nearest vectors of each query within one range; a range's vectors come before its queries."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, ids, vectors = None, [], []
        for batch in batches:
            found = []
            for key, rows in batch.groupby(["curve", "range"], sort=False):
                if key != at:
                    at, ids, vectors = key, [], []
                asks = rows["asks"].to_numpy(bool)
                if not asks.all():
                    ids.append(rows["head"].to_numpy()[~asks])
                    vectors.append(np.stack(rows["vector"][~asks]).astype(float))
                if asks.any() and ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for query, vector in zip(rows["head"][asks], rows["vector"][asks]):
                        distance = np.sqrt(((vectors[0] - vector.astype(float)) ** 2).sum(axis=1))
                        bound = np.partition(distance, k)[k] if len(distance) > k else np.inf
                        near = np.flatnonzero(distance <= bound)
                        near = near[np.lexsort((ids[0][near], distance[near]))][: k + 1]
                        found.append(pd.DataFrame({"query": query, "head": ids[0][near], "score": distance[near]}))
            if found:
                yield pd.concat(found)

    return search


def nearest(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id.  Vectors that are null, empty, zero or not finite, vectors
    of another length than most, and rows without an id take no part.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col)))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = lengths.n if lengths else 1
    rows = rows.where(F.size("vector") == size)

    equal = Window.partitionBy("vector").orderBy("id")
    smallest = rows.select("vector", "id").withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
    groups = smallest.groupBy("vector").agg(F.min("id").alias("head"), F.sort_array(F.collect_list("id")).alias("ids"))
    asking = rows.where("asks").select("id", "vector")
    groups = materialize(groups.join(asking.select("vector", F.lit(True).alias("asks")).distinct(), "vector", "left"))

    spread = groups.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col").alias("mean"), F.var_pop("col").alias("var"))
    spread = spread.orderBy("pos").collect()
    centre = np.array([row["mean"] for row in spread] or [0.0])
    scale = float(np.sqrt(np.mean([row["var"] for row in spread] or [1.0]))) or 1.0

    @F.pandas_udf("array<double>")
    def keys(column: pd.Series, heads: pd.Series) -> pd.Series:
        # Fractions part vectors that share a key, so that ranges stay even.
        return pd.Series(list(curve_keys(np.stack(column).astype(float), centre, scale) + cell_places(heads.to_numpy(np.int64))))

    placed = materialize(groups.select("head", "vector", "asks", keys("vector", "head").alias("keys")))
    total = placed.count()
    ranges = max(1, -(-total // min(max(total * SHARE / 3, LEAST_ROWS), MOST_ROWS)).__int__())
    reach = max(1, round(SHARE * ranges / 2))
    each = placed.select(*(F.col("keys")[i].alias(f"key{i}") for i in range(CURVES)))
    cuts = each.approxQuantile(each.columns, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 and total else [[]] * CURVES

    @F.pandas_udf("array<int>")
    def ranges_of(column: pd.Series) -> pd.Series:
        found = np.stack(column)
        return pd.Series(list(np.column_stack([np.searchsorted(cut, found[:, i], "right") for i, cut in enumerate(cuts)])))

    placed = placed.select("head", "vector", "asks", F.posexplode(ranges_of("keys")).alias("curve", "range"))
    asked = placed.where("asks").withColumn(
        "range", F.explode(F.sequence(F.greatest(F.col("range") - reach, F.lit(0)), F.least(F.col("range") + reach, F.lit(ranges - 1))))
    )
    found = (
        placed.withColumn("asks", F.lit(False)).unionByName(asked)
        .repartition("curve", "range")
        .sortWithinPartitions("curve", "range", "asks")
        .mapInPandas(_search(k), "query long, head long, score double")
        .groupBy("query", "head").agg(F.min("score").alias("score"))
    )
    order = Window.partitionBy("query").orderBy("score", "head")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    # A group's ids are all at the same distance.
    members = best.join(groups.select("head", "ids"), "head").select("query", "score", F.explode("ids").alias("near"))
    order = Window.partitionBy("query").orderBy("score", "near")
    members = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    asking = asking.join(groups.select("vector", F.col("head").alias("query")), "vector").select("id", "query")
    order = Window.partitionBy("id").orderBy("score", "near")
    return (
        asking.join(members, "query").where("near <> id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select(F.col("id").alias("query_id"), "rank", F.col("near").alias(id_col), "score")
    )
