"""Merkle tree over the rows of a dataset, with a proof for every row.

Every row is a leaf. The leaves of a part (such as a source) are ordered by id,
and runs of consecutive nodes become one node of the next level, until one is
left. The nodes left of all parts form a last tree, whose root stands for the dataset.
A row's proof lists its siblings on every level, so that the root can be computed
again from the row alone.

Each level is built by a self-join: a node in slot zero of its run computes the
numbers of its siblings, finds them by an equijoin, and emits the parent. All hashes are
SHA-256 over text, in lower-case hexadecimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.session import materialize

#: Up to this many rows, the table of counts by partition and part is broadcast.
BROADCAST_ROWS = 1_000_000


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    ]), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``part`` from 0 by ``place`` and then digest; add ``size``, the rows of the part.

    Rows are dealt over partitions by range and numbered there; counts by partition then give
    where each one starts. So a part with most of the rows is spread like any other.
    """
    ordered = rows.repartitionByRange("part", "place", "digest").sortWithinPartitions("part", "place", "digest")
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33)
    counts = ordered.groupBy("part", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    part = Window.partitionBy("part")
    counts = materialize(counts.select(
        F.col("part").alias("_part"),
        "task",
        (F.sum("n").over(part.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(part).alias("size"),
    ))
    if counts.count() <= BROADCAST_ROWS:
        counts = F.broadcast(counts)
    joined = ordered.join(counts, (F.col("part") == F.col("_part")) & (task == F.col("task")))
    return joined.withColumn("number", F.col("at") + F.col("shift")).drop("_part", "task", "shift", "at", "place")


def _levels(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, from the leaves upwards, and the node left of each part."""
    nodes, levels = leaves.select("part", "number", "size", "digest"), []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        heads = nodes.where(F.col("number") % arity == 0)
        last = F.least(F.col("number") + arity, "size") - 1
        wanted = heads.select("part", "size", F.col("number").alias("head"), F.explode(F.sequence("number", last)).alias("number"))
        siblings = wanted.join(nodes.select("part", "number", "digest"), ["part", "number"])
        run = F.array_sort(F.collect_list(F.struct("number", "digest")))
        runs = materialize(
            siblings.groupBy("part", "size", (F.col("head") / arity).cast("long").alias("run"))
            .agg(run.alias("run_nodes"))
            .select("part", "size", "run", F.col("run_nodes.digest").alias("digests"))
        )
        levels.append(runs)
        # A part of one node has reached its top, and waits there for the others.
        parent = F.when(F.col("size") > 1, F.sha2(F.array_join("digests", ""), 256)).otherwise(F.get("digests", F.lit(0)))
        nodes = runs.select("part", F.col("run").alias("number"), F.ceil(F.col("size") / arity).alias("size"), parent.alias("digest"))
        most = -(-most // arity)
    return levels, nodes.select("part", "digest")


def _with_step(digests: Column, size: Column, slot: Column, above: Column, arity: int) -> Column:
    """Steps to the root from the node in a slot of a run: what stands before and after it, then the steps above."""
    step = F.struct(
        F.array_join(F.slice(digests, F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice(digests, slot + 2, F.lit(arity)), "").alias("after"),
    )
    return F.when(size > 1, F.concat(F.array(step), above)).otherwise(above)


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """Add ``proof`` to the leaves, given the steps ``above`` the top of each part."""
    if not levels:
        return leaves.join(above, "part").withColumnRenamed("above", "proof")
    upper = above.withColumn("run", F.lit(0).cast("long"))
    for depth in reversed(range(len(levels))):
        runs = levels[depth].join(upper, ["part", "run"])
        if depth:
            upper = runs.select("part", "run", "size", "digests", "above", F.posexplode("digests").alias("slot", "digest")).select(
                "part",
                (F.col("run") * arity + F.col("slot")).alias("run"),
                _with_step(F.col("digests"), F.col("size"), F.col("slot"), F.col("above"), arity).alias("above"),
            )
    placed = leaves.withColumn("run", F.floor(F.col("number") / arity)).join(runs.drop("size"), ["part", "run"])
    slot = (F.col("number") % arity).cast("int")
    return placed.withColumn("proof", _with_step(F.col("digests"), F.col("size"), slot, F.col("above"), arity))


def manifest(rows: DataFrame, digest_col: str, id_col: str, part_col: str, arity: int = 16) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest, an id and a part.

    Leaves are ordered by id within their part and parts by the UTF-8 bytes of their name, null first in both;
    rows that share an id are ordered by digest. ``subroot`` is the node left of the row's part, ``root`` that of
    the whole dataset. ``proof`` lists, level by level from the leaf, what stands ``before`` and ``after`` the
    row's node in its run: :func:`folded` computes the root with it and :func:`proof_digest` sums it up.
    All columns of the rows are kept; of those with the names of added ones, the added ones count. An empty table has no rows and no root.
    """
    part = F.col(part_col).cast("string")
    leaves = _numbered(rows.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), part), F.lit("")).alias("part"),
        F.col(id_col).alias("place"),
        F.col(digest_col).alias("digest"),
    ))
    levels, subroots = _levels(leaves, arity)
    subroots = materialize(subroots.withColumnRenamed("digest", "subroot"))
    tops = _numbered(subroots.select(
        F.struct(F.col("part").alias("name"), "subroot").alias("row"),
        F.lit("").alias("part"), F.col("part").alias("place"), F.col("subroot").alias("digest"),
    ))
    top_levels, roots = _levels(tops, arity)
    steps = F.array().cast("array<struct<before:string,after:string>>").alias("above")
    proofs = _with_proofs(tops, top_levels, roots.select("part", steps), arity).join(roots.select("part", F.col("digest").alias("root")), "part")
    above = materialize(proofs.select(F.col("row.name").alias("part"), "row.subroot", "root", F.col("proof").alias("above")))
    proven = _with_proofs(leaves, levels, above.select("part", "above"), arity)
    added = ["subroot", "root", "proof"]
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in added]
    return proven.join(above.select("part", "subroot", "root"), "part").select(*kept, *added)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with a proof; it equals the manifest's root only for an unchanged row."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
