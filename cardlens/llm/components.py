"""Connected components of a link table, without gathering it in one place."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import shared_root


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one partition's links: each node with its smallest partner so far."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for pdf in batches:
        for a, b in zip(pdf["a"].tolist(), pdf["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    pairs = [(x, root(x)) for x in list(parent)]
    yield pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype="int64")


def _towards_least(edges: DataFrame) -> DataFrame:
    """Tie every node's neighbours to the least node among them (edges point from a to b)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``): the least node it reaches.

    Each partition first reduces its links to a forest by union-find; the forests
    are then joined by rounds that tie neighbours to their least node, first those
    above a node and then those below it, until nothing changes.  The rounds grow
    with the logarithm of the longest path.  No links give an empty result.
    """
    shared_root(links.sparkSession)
    edges = links.select("a", "b").mapInPandas(_forests, "a bigint, b bigint").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a")).distinct()
        above = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = _towards_least(above.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        edges = (
            down.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(down.select("a", "m"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
