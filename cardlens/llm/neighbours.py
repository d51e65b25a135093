"""Approximate nearest neighbours through learned partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.session import shared_root
from cardlens.sources import read_table

#: Vectors that the partitions are learned from at most (about), and neighbours of each in their graph.
SAMPLE, LINKS = 6000, 10
#: Vectors for which the index has four parts more.
BLOCK = 4000
#: Shards of the index at least, and numbers in the vectors of one shard at most (about).
SHARDS, SHARD = 16, 1 << 22
#: Scores held at once, and scores of which one maximum is kept to rule out most others.
SCORES, GROUP = 1 << 22, 32
#: Vectors for which the parts are ranked at once.
ROUTED = 1000


def usable(vector: str = "embedding") -> Column:
    """True for vectors that aren't null, empty or zero and whose components are all finite."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """For each row of ``x`` the ``k`` rows of ``y`` with the largest inner product, in any order."""
    k = min(k, len(y))
    return np.concatenate([np.argpartition(-(x[i : i + 512] @ y.T), k - 1, axis=1)[:, :k] for i in range(0, len(x), 512)])


def balanced_partition(graph: np.ndarray, start: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Divide a neighbour graph into ``parts`` of about one size, so that few edges are cut.

    From the parts of ``start``, nodes move to where most of their neighbours are,
    those that gain most first, while that part has room (5 % above the mean).
    """
    n, room = len(graph), int(np.ceil(1.05 * len(graph) / parts))
    part = start.copy()
    edges = np.concatenate([np.stack([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()]), np.stack([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])])], axis=1)
    for _ in range(rounds):
        near = np.zeros((n, parts), np.int32)
        np.add.at(near, (edges[0], part[edges[1]]), 1)
        sizes = np.bincount(part, minlength=parts)
        full = sizes[part] > room
        near[np.flatnonzero(full), part[full]] -= edges.shape[1]  # some must leave a part that is too large
        best = np.where(sizes[None, :] < room, near, -edges.shape[1] * 2)
        best[np.arange(n), part] = near[np.arange(n), part]
        to = best.argmax(axis=1)
        gain = best[np.arange(n), to] - near[np.arange(n), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            a, b = part[i], to[i]
            if sizes[b] < room and (gain[i] < edges.shape[1] / 2 or sizes[a] > room):
                part[i], moved = b, moved + 1
                sizes[a] -= 1
                sizes[b] += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A softmax classifier from vectors to parts, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def values(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    def parts(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable parts of each vector."""
        return np.argsort(-self.values(x), axis=1, kind="stable")[:, :n]


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_router(x: np.ndarray, parts: int, k: int, recall: float) -> Router:
    """Learn parts from a sample, and how many a query has to visit to find ``recall`` of its ``k`` nearest."""
    rng = np.random.default_rng(5)
    u = unit(x)
    if parts == 1 or len(x) <= max(parts, LINKS + 1):
        return Router(np.zeros((x.shape[1], 1)), np.zeros(1), 1)
    centres = u[rng.choice(len(u), parts, replace=False)]
    for _ in range(10):
        own = (u @ centres.T).argmax(axis=1)
        centres = unit(np.stack([u[own == p].sum(axis=0) if (own == p).any() else u[rng.integers(len(u))] for p in range(parts)]) + 1e-12)
    graph = nearest(u, u, LINKS + 1)
    own = balanced_partition(graph, (u @ centres.T).argmax(axis=1), parts)
    router = Router(4.0 * centres.T, np.zeros(parts), parts)
    wanted = np.eye(parts)[own]
    for step in range(300):
        p = router.values(u)
        p = np.exp(p - p.max(axis=1, keepdims=True))
        off = (p / p.sum(axis=1, keepdims=True) - wanted) / len(u)
        router.weights -= 20.0 * (u.T @ off + 1e-6 * router.weights)
        router.bias -= 2.0 * off.sum(axis=0)
    # Each sampled query's nearest, by the rank that their part has for it.
    tests = rng.choice(len(x), min(len(x), 500), replace=False)
    found = nearest(x[tests], x, k + 1)
    home = router.parts(u, 1)[:, 0]
    order = np.argsort(router.parts(u[tests], parts), axis=1)
    ranks = np.take_along_axis(order, home[found], axis=1)[found != tests[:, None]]
    router.visits = int(next(n for n in range(1, parts + 1) if (ranks < n).mean() >= recall))
    return router


def without_spare_copies(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Places of the vectors that can be among a query's ``k`` nearest: of equal ones, those with the k + 1 smallest ids."""
    _, same = np.unique(np.ascontiguousarray(x).view(f"V{x.itemsize * x.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    first = np.append(True, same[order][1:] != same[order][:-1])
    nth = np.cumsum(first | np.append(True, ids[order][1:] != ids[order][:-1]))
    return order[nth - nth[first][np.cumsum(first) - 1] <= k]


def search_shard(asked: pd.DataFrame, held: pd.DataFrame, parts: int, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one shard for each query, among the parts that the query visits."""
    ids, part, y = held["vec_id"].to_numpy(), held["part"].to_numpy(), np.stack(held["v"])
    keep = without_spare_copies(ids, y, k)
    keep = keep[np.argsort(part[keep], kind="stable")]
    ids, part, y = ids[keep], part[keep], y[keep].astype(float)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    longest = np.linalg.norm(y, axis=1).max()
    width = -(-len(y) // GROUP) * GROUP
    step = max(1, SCORES // width)
    found = []
    for i in range(0, len(asked), step):
        some = asked.iloc[i : i + step]
        own, x = some["vec_id"].to_numpy(), np.stack(some["v"]).astype(float)
        visits = np.unpackbits(np.frombuffer(b"".join(some["visits"]), np.uint8).reshape(len(some), -1), axis=1, count=parts)
        scores = np.full((len(some), width), -np.inf)
        for a, b in zip(starts, np.append(starts[1:], len(y))):
            at = np.flatnonzero(visits[:, part[a]])
            scores[at, a:b] = x[at] @ y[a:b].T
        scores[:, : len(y)][own[:, None] == ids] = -np.inf
        # k scores or more reach the k-th largest of the groups' maxima.
        tops = scores.reshape(len(some), -1, GROUP).max(axis=2)
        least = np.partition(tops, -k, axis=1)[:, -k] if tops.shape[1] >= k else np.full(len(some), -np.inf)
        # A matrix product may round equal vectors differently, so near ties are summed alike.
        least = np.maximum(least - 1e-12 * np.linalg.norm(x, axis=1) * longest, np.finfo(float).min)
        for query, v, row, bound in zip(own, x, scores, least):
            at = np.flatnonzero(row >= bound)
            exact = (y[at] * v).sum(axis=1)
            best = np.lexsort((ids[at], -exact))[:k]
            found.append((np.full(len(best), query), ids[at][best], exact[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.97, parts: int | None = None) -> DataFrame:
    """The ``k`` nearest vectors, by inner product, of each row for which ``queries`` holds.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``.  Returns ``query_id,
    rank`` (from 1), ``vec_id, score`` (in double precision), ties in favour of the
    smaller id; a query isn't its own neighbour.  Null, zero and non-finite vectors
    take no part.  Parts are learned from a sample of about SAMPLE vectors, and all
    vectors are indexed.  Each query visits as many parts as the sample needs for
    the given ``recall``, the most probable ones.  The index is dealt out over shards
    that hold some of every part, so that a query travels once to each shard, however
    many parts it visits, and a part that holds a third of all vectors spreads over all tasks.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = vectors.where(usable()).select("vec_id", F.col("embedding").alias("v"))
    total, n_asking, width = rows.agg(F.count("*"), F.count_if(queries), F.max(F.size("v"))).first()
    part = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 20)) < int(min(1, SAMPLE / max(total, 1)) * (1 << 20))
    sample = np.array([r["v"] for r in sorted(rows.where(part).collect())], float)
    if len(sample) == 0:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    parts = parts or int(np.clip(total // BLOCK, 1, 256)) * 4
    shared = spark.sparkContext.broadcast(learn_router(sample, parts, k, recall))
    n_parts = len(shared.value.bias)

    def chosen(n: int, made: Callable[[np.ndarray], pd.Series], name: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Adds what ``made`` makes of the ``n`` most probable parts of each vector."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for i in range(0, len(pdf), ROUTED):
                    some = pdf.iloc[i : i + ROUTED]
                    yield some.assign(**{name: made(shared.value.parts(unit(np.stack(some["v"]).astype(float)), n))})

        return run

    def as_bits(found: np.ndarray) -> list[bytes]:
        bits = np.zeros((len(found), n_parts), bool)
        np.put_along_axis(bits, found, True, axis=1)
        return [row.tobytes() for row in np.packbits(bits, axis=1)]

    shards, groups = max(SHARDS, -(-total * width // SHARD)), max(1, -(-n_asking * width // SHARD))
    vector = f"vec_id bigint, v {rows.schema['v'].dataType.simpleString()}"
    members = rows.mapInPandas(chosen(1, lambda found: found[:, 0], "part"), f"{vector}, part int")
    asking = rows.where(queries).mapInPandas(chosen(shared.value.visits, as_bits, "visits"), f"{vector}, visits binary")

    def dealt(df: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """Each row in one of ``n`` places, once for each of the other side's."""
        place = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        return df.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("shard", "queries")

    def best(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if len(asked) and len(held):
            return search_shard(asked, held, n_parts, k)
        return pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})

    near = (
        dealt(asking, "queries", groups, "shard", shards)
        .cogroup(dealt(members, "shard", shards, "queries", groups))
        .applyInPandas(best, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
