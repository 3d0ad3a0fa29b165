"""Connected components of a link table, as a sequence of Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import materialize


def _nearest_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hook neighbours of every node to the least node among it and its neighbours."""
    both = links.union(links.select("b", "a")) if larger_only else links
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    hooked = both.join(least, "a")
    if larger_only:
        return hooked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hooked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` with the least node it is connected to.

    ``links`` has two columns of node ids.  The result has ``node`` and
    ``component``, one row per node that is not its component's least node.
    Rounds alternate between hooking the larger neighbours of each node and
    hooking its smaller ones to the least of them, until every node points
    straight at its component.  Each round's links are checkpointed in the
    shared folder, and their number never exceeds that of the input.
    """
    a, b = (F.col(name) for name in links.columns)
    links = materialize(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    )
    state = None
    while True:
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state or not new_state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new_state
        large = _nearest_least(links, larger_only=True).distinct()
        links = materialize(_nearest_least(large, larger_only=False).where("a <> b").distinct())
