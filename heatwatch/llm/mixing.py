"""Mix the sources of a corpus to target weights.

A source's target is met by whole repeats of its documents plus a part of
them.  The part is every document whose hash lies below the source's
threshold.  Thresholds come from histograms: words are summed by source and
hash bucket, the bucket in which a budget ends is found, and only that bucket
is cut finer, until one document is left in it.  If a long document on the threshold
keeps the source from its target, it is left out, and a further threshold fills the gap from the
documents behind it that are shorter than the gap.  Where more than half of a source is to be
taken, the documents to leave out are chosen this way instead.  Nothing is sorted, and equal
input always gives the same mix.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.session import materialize

#: Bits of the hash that one histogram resolves, and the number of histograms at most.
LEVEL_BITS, LEVELS = 10, 6
#: A source is filled until this part of its target is open, by this many thresholds at most.
OPEN_PART, FILLS = 0.005, 5
#: Sources whose plan is broadcast at most.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: list[float], most: int) -> dict[str | None, float]:
    """Share the total size by weight, with no source above ``most`` times its own size.

    Sources take the weights in turn, by code point with null last.  What lies above a
    source's limit is shared among the others by weight again.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(order, cycle(weights)))
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), list(order)
    while open_sources:
        total = sum(weight[name] for name in open_sources)
        full = [name for name in open_sources if left * weight[name] / total >= most * sizes[name]]
        if not full:
            return targets | {name: left * weight[name] / total for name in open_sources}
        targets |= {name: float(most * sizes[name]) for name in full}
        left -= sum(most * sizes[name] for name in full)
        open_sources = [name for name in open_sources if name not in targets]
    return targets


def _edges(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source, the hashes between which its budget ends, with the words before and within them.

    A budget is filled by the documents from hash ``start`` on that have at most ``longest`` words.
    """
    edge = budgets.withColumn("prefix", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        inside = (
            F.col("source").eqNullSafe(F.col("edge_source"))
            & (F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix"))
            & (F.col("place") >= F.col("start"))
            & (F.col("size") <= F.col("longest"))
        )
        counted = (
            sized.join(edge, inside)
            .groupBy("edge_source", "budget", "start", "longest", F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        )
        by_source = Window.partitionBy("edge_source").orderBy("bucket")
        filled = counted.withColumn("after", F.sum("words").over(by_source))
        last = materialize(
            filled.where(F.col("after") > F.col("budget"))
            .groupBy("edge_source")
            .agg(F.min_by(F.struct("budget", "start", "longest", "bucket", "after", "words", "rows"), "bucket").alias("edge"))
            .select("edge_source", "edge.*")
            .withColumn("budget", F.col("budget") - F.col("after") + F.col("words"))
        )
        edge = last.select("edge_source", "budget", "start", "longest", F.col("bucket").alias("prefix"))
        if level == LEVELS or not last.where("rows > 1").take(1):
            break
    return last.select(
        "edge_source", F.col("budget").alias("gap"), "words",
        F.shiftleft("bucket", shift).alias("begin"), F.shiftleft(F.col("bucket") + 1, shift).alias("end"),
    )


def _fills(sized: DataFrame, targets: dict[str | None, float], parts: dict[str | None, float]) -> dict[str | None, list]:
    """Which documents make up the given words of each source: hashes from, hashes below, and most words."""
    spark, last_hash = sized.sparkSession, 1 << LEVEL_BITS * LEVELS
    fills = {name: [] for name in targets}
    budgets = [(name, part, 0, 1 << 62) for name, part in parts.items() if part > 0]
    for fill in range(FILLS):
        if not budgets:
            break
        table = spark.createDataFrame(budgets, "edge_source string, budget double, start long, longest long")
        edges = {row.edge_source: row for row in _edges(sized, _small(table, budgets)).collect()}
        left = []
        for name, _, start, longest in budgets:
            edge = edges.get(name)
            if edge is None:  # all that is short enough fits
                fills[name].append((start, last_hash, longest))
                continue
            over = edge.words - edge.gap
            if fill == FILLS - 1 or min(edge.gap, over) <= OPEN_PART * targets[name]:
                fills[name].append((start, edge.end if over < edge.gap else edge.begin, longest))
            else:
                fills[name].append((start, edge.begin, longest))
                left.append((name, edge.gap, edge.begin, int(edge.gap)))
        budgets = left
    return fills


def _planned(sized: DataFrame, weights: list[float], most: int) -> DataFrame:
    """Size, target, whole repeats and fills of every source, from documents with ``place`` and ``size``."""
    sizes = {row.source: row.size for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, list(weights), most)
    repeats = {name: _repeats(target, sizes[name]) for name, target in targets.items()}
    fills = _fills(sized, targets, {name: abs(part) for name, (_, part) in repeats.items()})
    rows = [(name, sizes[name], target, whole, part < 0, fills[name]) for (name, target), (whole, part) in zip(targets.items(), repeats.values())]
    plan = sized.sparkSession.createDataFrame(
        rows, "plan_source string, source_size long, target double, whole long, fewer boolean, fills array<struct<start: long, end: long, longest: long>>"
    )
    return _small(plan, rows)


def _small(plan: DataFrame, rows: list) -> DataFrame:
    """Broadcast a table of sources, unless it has very many."""
    return F.broadcast(plan) if len(rows) <= BROADCAST_ROWS else plan


def _place(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - LEVEL_BITS * LEVELS)


def _copies(place: Column, size: Column) -> Column:
    taken = F.exists("fills", lambda fill: (place >= fill["start"]) & (place < fill["end"]) & (size <= fill["longest"]))
    return F.col("whole") + F.when(F.col("fewer"), -taken.cast("long")).otherwise(taken.cast("long"))


def mix_sources(
    docs: DataFrame,
    weights: list[float] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target``
    (both of the document's source) and ``copies`` (0 to ``most``).  A null source is a
    source like any other and comes last; a null or empty text has no words.
    Equal documents are taken or left together.  One row per source
    goes through the driver.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            _place(id_col).alias("place"),
        )
    )
    return sized.join(_planned(sized, weights, most), F.col("source").eqNullSafe(F.col("plan_source"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        _copies(F.col("place"), F.col("size")).alias("copies"),
    )


def draw_mix(
    docs: DataFrame,
    weights: list[float] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: every document as often as :func:`mix_sources` takes it, with all its columns."""
    sized = materialize(
        docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _place(id_col).alias("place"))
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("mixed_source"), _place(id_col).alias("place"), word_count(F.col(text_col)).alias("words"))
    taken = rows.join(_planned(sized, weights, most), F.col("mixed_source").eqNullSafe(F.col("plan_source")))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), _copies(F.col("place"), F.col("words")).cast("int")))).select("doc.*")


def _repeats(target: float, size: int) -> tuple[int, float]:
    """The number of whole repeats of a source that is nearest to its target, and the words missing then (or too many, below 0)."""
    whole = round(target / size) if size else 0
    return whole, target - whole * size
