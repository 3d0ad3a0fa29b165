"""The dataset's tree against one built by a plain loop."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from heatwatch.llm import merkle


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes, arity):
    """The root of a list of nodes, and the siblings of each on the way, in order."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        spans = [[leaf for i in run for leaf in spans[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def brute(rows, arity):
    """Leaf, subroot, root and proof digest by id, for rows of id, part and text."""
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    parts = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[0]):
        parts[row[1]].append(row)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = [climb([leaf(row) for row in parts[name]], arity) for name in names]
    root, above = climb([top for top, _ in trees], arity)
    return {
        row[0]: (leaf(row), subroot, root, digest(*path, *higher))
        for name, (subroot, paths), higher in zip(names, trees, above)
        for row, path in zip(parts[name], paths)
    }


@pytest.mark.parametrize("arity", [2, 16])
def test_equals_a_plain_loop(spark, arity):
    rnd = random.Random(1)
    parts = ["a"] * (300 if arity > 2 else 20) + ["b"] * 17 + ["é", "~", "", None, None] + [f"part {i}" for i in range(40)]
    rows = [(i, part, rnd.choice([None, "", "text", "漢字 é"])) for i, part in enumerate(parts)]
    rnd.shuffle(rows)
    rows = [(i * 3 - 50, part, text) for i, (_, part, text) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "id long, part string, text string").repartition(7)
    leaves = docs.withColumn("leaf", merkle.leaf_digest(F.col("id"), F.col("part"), F.col("text"))).withColumn("proof", F.lit(1))
    tree = merkle.manifest(leaves, "leaf", "id", "part", arity).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof")))
    got = tree.select("id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), "again", merkle.folded(F.lit("0"), F.col("proof"))).collect()
    assert {row[0]: tuple(row[1:5]) for row in got} == brute(rows, arity)
    assert len(got) == len(rows)
    assert all(row.again == row.root != row[6] for row in got)


def test_small_and_odd_tables(spark):
    def tree(rows):
        leaves = spark.createDataFrame(rows, "id long, part string, leaf string")
        return merkle.manifest(leaves, "leaf", "id", "part").collect()

    assert tree([]) == []
    assert [tuple(row) for row in tree([(1, None, "x")])] == [(1, None, "x", "x", "x", [])]
    repeated = tree([(1, "a", "x"), (1, "a", "x"), (None, "a", "y")])
    assert {row.root for row in repeated} == {digest("y", "x", "x")} and len(repeated) == 3
