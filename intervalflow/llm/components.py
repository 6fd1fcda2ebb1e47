"""Connected components of a link table by alternating star contractions.

Each round points every node's larger neighbours, then its smaller ones, at its
smallest neighbour. Both halves are a minimum per key and an equi-join, so a node
with very many links is pre-aggregated and its join partition can be split. The
number of rounds grows with the logarithm of the component size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import stored


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; every entry points at its set's first row."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := parent[parent], parent):
            parent[:] = above


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at its smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (
        both.join(smallest, F.col("high") == F.col("node"))
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
    )


def _flatten(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = (
        links.join(smallest, F.col("high") == F.col("node"))
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.unionByName(smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, nulls and
    self-links don't matter. ``component`` is the smallest node reachable.
    """
    state = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return state.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = mark
        state = stored(_flatten(_towards_smallest(state)), "links")
