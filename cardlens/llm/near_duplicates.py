"""Near-duplicate documents by SuperMinHash signatures, banding and union-find."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.llm.shingles import mix, shingle_set, times
from cardlens.session import shared_root, small_batches
from cardlens.sources import read_table

#: A band matches when all its ROWS agree.  A pair of similarity 0.85 matches in none of the bands
#: once in 13,000 times, one of 0.8 in none of the wide ones once in 17,000.
BANDS, ROWS = 20, 6
WIDE_BANDS = 32
#: Members of a bucket that all others are compared with first.
PIVOTS = 3
#: Texts in a block that one task compares with another block.
BLOCK = 1000
_RANK_BITS = np.uint32(24)
_CHUNK = 32_768


def super_minhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` signature values (uint32) for each set of 64-bit hashes.

    Every element deals its ranks 0, 1, 2, ... to the slots in an order of its own
    (a permutation drawn step by step); a slot keeps its least rank, ties broken
    by random low bits.  Once every slot of a set holds a rank below the next one,
    later ranks can't matter and the set is done, so large sets take few steps.
    """
    out = np.full(len(sets) * size, 0xFFFFFFFF, np.uint32)
    flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for at in range(0, len(flat), _CHUNK):
        seeds, own = flat[at : at + _CHUNK], owner[at : at + _CHUNK]
        slots = np.tile(np.arange(size, dtype=np.uint8), (len(seeds), 1))
        for rank in range(size):
            x = mix(seeds + times(rank + 1))
            pick = rank + ((x & np.uint64(0xFFFFFFFF)) % np.uint64(size - rank)).astype(np.int64)
            rows = np.arange(len(seeds))
            slot = slots[rows, pick]
            slots[rows, pick] = slots[:, rank]
            value = (np.uint32(rank) << _RANK_BITS) | (x >> np.uint64(40)).astype(np.uint32)
            np.minimum.at(out, own * size + slot, value)
            touched = np.unique(own)
            done = out.reshape(-1, size)[touched].max(axis=1) >> _RANK_BITS <= rank
            if done.any():
                left = ~done[np.searchsorted(touched, own)]
                seeds, own, slots = seeds[left], own[left], slots[left]
                if not len(seeds):
                    break
    return out.reshape(-1, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each signature and band."""
    parts = signatures[:, : bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    keys = np.arange(bands, dtype=np.uint64)[None, :] + np.zeros((len(parts), 1), np.uint64)
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def _fingerprints(n_words: int, bands: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                pdf = batch.iloc[at : at + 256]
                sets = [shingle_set(t, n_words) for t in pdf["text"]]
                keys = band_keys(super_minhash(sets, bands * ROWS), bands, ROWS)
                yield pd.DataFrame(
                    {
                        "doc_id": pdf["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                        "bands": [k if len(s) else k[:0] for k, s in zip(keys, sets)],
                    }
                )

    return run


def _sets(n_words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                pdf = batch.iloc[at : at + 256]
                sets = [shingle_set(t, n_words).view(np.int64) for t in pdf["text"]]
                yield pd.DataFrame({"rep": pdf["doc_id"].to_numpy(), "shingles": sets})

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    left = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("common", common)
        .where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common")))
        .select("a", "b")
    )


def _similar(percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Links between two blocks of sets, found through an index of the second one's shingles."""

    def run(strays: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((2, 0), np.int64)]
        if len(strays) and len(others):
            sizes = np.array([len(s) for s in others["shingles"]])
            flat = np.concatenate(others["shingles"].to_list())
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            reps, parts = others["rep"].to_numpy(), others["component"].to_numpy()
            for rep, part, own in zip(strays["rep"], strays["component"], strays["shingles"]):
                low, high = np.searchsorted(flat, own), np.searchsorted(flat, own, "right")
                n = high - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                common = np.bincount(owner[at], minlength=len(sizes))
                near = np.flatnonzero((100 * common >= percent * (len(own) + sizes - common)) & (parts != part))
                found.append(np.stack([np.minimum(reps[near], rep), np.maximum(reps[near], rep)]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b"]).drop_duplicates()

    return run


def _stray_links(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links from texts that strayed from their buckets' main component to the other texts there.

    ``split`` has ``rep, main, component``.  Strays and texts of one main component
    are dealt into blocks of about BLOCK, every block of strays meets every block of
    texts, and only links leave a task.  Small pairs of blocks share a group; the number
    of groups follows the rows to compare, so that a group holds about BLOCK of them
    besides a whole pair of blocks, whatever the input's size.
    """
    strayed = F.col("component") != F.col("main")
    sizes = split.groupBy("main").agg(F.count_if(strayed).alias("n_strays"), F.count("*").alias("n"))
    blocks = sizes.select("main", "n_strays", "n", *[F.ceil(F.col(c) / BLOCK).cast("int").alias(k) for k, c in (("s", "n_strays"), ("t", "n"))])
    n_rows = blocks.agg(F.sum(F.col("n_strays") * F.col("t") + F.col("n") * F.col("s"))).first()[0] or 0
    placed = split.join(blocks.drop("n_strays", "n"), "main").join(sets, "rep")
    groups = max(4 * int(split.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // BLOCK))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("rep"), F.col(own)).cast("int").alias(own)
        met = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        rows = rows.select("rep", "main", "component", "shingles", mine, met)
        return rows.select(F.pmod(F.xxhash64("main", "s", "t"), F.lit(groups)).alias("group"), *[F.col(c).alias(c) for c in ("rep", "component", "shingles")])

    strays, others = dealt(placed.where(strayed), "s", "t"), dealt(placed.where("s > 0"), "t", "s")
    return strays.groupBy("group").cogroup(others.groupBy("group")).applyInPandas(_similar(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (least doc_id reachable by links) and ``kept`` (true for that
    least document).  Null and blank texts have no shingles and stand alone.

    Documents with equal sets count as one from the start, so a text copied a
    million times costs one comparison.  Within a bucket of equal band keys, a few
    pivots are compared with all members; then members that are still in another
    component than the bucket's main one are compared with the other texts there,
    block by block.  No pair is listed inside a component that is already known.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    bands = BANDS if percent >= 85 else WIDE_BANDS
    prints = docs.mapInPandas(_fingerprints(n_words, bands), "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")
    with small_batches(docs.sparkSession):
        prints = prints.checkpoint()
    reps = (
        prints.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands"), F.first("n_shingles").alias("n"))
    )
    members = reps.select("rep", "n", F.explode("bands").alias("key"))
    pivots = (
        members.groupBy("key")
        .agg(
            F.count("*").alias("size"),
            *[F.min_by(F.struct("rep", "n"), F.xxhash64("rep", F.lit(i))).alias(f"p{i}") for i in range(PIVOTS)],
        )
        .where("size > 1")
        .select("key", F.array_distinct(F.array(*[f"p{i}" for i in range(PIVOTS)])).alias("pivots"))
    )
    members = members.join(pivots, "key").checkpoint()

    def near_in_size(n: str, m: str) -> F.Column:
        return 100 * F.least(n, m) >= percent * F.greatest(n, m)

    stars = (
        members.select("rep", "n", F.explode("pivots").alias("p"))
        .where((F.col("rep") != F.col("p.rep")) & near_in_size("n", "p.n"))
        .select(F.least("rep", "p.rep").alias("a"), F.greatest("rep", "p.rep").alias("b"))
        .distinct()
    )
    sets = (
        docs.join(members.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInPandas(_sets(n_words), "rep bigint, shingles array<bigint>")
    )
    with small_batches(docs.sparkSession):
        sets = sets.checkpoint()
    links = _confirmed(stars, sets, percent).checkpoint()
    first = connected_components(links).withColumnRenamed("node", "rep")

    placed = members.join(first, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    main = (
        placed.groupBy("key", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("key")
        .agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
        .where("parts > 1")
        .drop("parts")
    )
    split = placed.join(main, "key").groupBy("rep", "main").agg(F.first("component").alias("component")).checkpoint()
    more = _stray_links(split, sets, percent)
    known = first.where("rep <> component").select(F.col("rep").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.union(more)).withColumnRenamed("node", "rep")
    by_digest = reps.select("digest", "rep").join(groups, "rep", "left").select("digest", F.coalesce("component", "rep").alias("component"))
    return (
        prints.join(by_digest, "digest", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among the documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, tables, "documents"), n_words=3, percent=85)
