"""Packing token sequences of documents into rows of one length for training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cardlens.llm.pieces import ChunkEncoder, piece_model
from cardlens.session import workspace
from cardlens.sources import read_table

#: Tokens that a task gathers before it packs them; bounds its memory.
POOL = 4_000_000
SCHEMA = (
    "sequence_id bigint, n_tokens int, doc_ids array<bigint>, doc_starts array<int>, "
    "cu_seqlens array<int>, token_ids binary, position_ids binary"
)


class Capacities:
    """Open rows by free space: a segment tree that finds the least space that suffices."""

    def __init__(self, length: int):
        self.width = 1 << length.bit_length()
        self.counts = [0] * (2 * self.width)
        self.rows: dict[int, list[int]] = {}

    def _count(self, space: int, by: int) -> None:
        node = space + self.width
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, space: int, row: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._count(space, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (space, row) with the least space of ``need`` or more, if any."""
        node = need + self.width
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node + (not self.counts[2 * node])
        space = node - self.width
        self._count(space, -1)
        return space, self.rows[space].pop()


def best_fit_decreasing(lengths: list[int], length: int) -> list[list[int]]:
    """Indices of ``lengths`` (1 to ``length`` each) by row: longest first, each into the fullest row that has room."""
    rows: list[list[int]] = []
    free = Capacities(length)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        space, row = free.take(lengths[i]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if space > lengths[i]:
            free.add(space - lengths[i], row)
    return rows


def pack_documents(docs: DataFrame, model: bytes, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Encode all texts and pack them into rows of ``length`` tokens.

    A longer document is split into pieces of ``length`` tokens and a rest, so no
    token is lost.  Each row holds ``token_ids`` and ``position_ids`` (little-endian
    uint16 for up to 65,536 pieces, else uint32; padded to ``length``), the
    documents and offsets (``doc_ids``, ``doc_starts``) that its segments come from
    and their cumulative lengths ``cu_seqlens``, from 0 to ``n_tokens``.  Positions
    start again at 0 with each segment and in the padding.  Texts without tokens
    take no room.  Each task packs its own documents, POOL tokens at a time.
    """
    if length < 1:
        raise ValueError("length must be 1 or more")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(model)
        kind = np.dtype("<u2" if max(encoder.model.vocab_size(), length) <= 1 << 16 else "<u4")
        next_id = TaskContext.get().partitionId() << 33
        pool: list[tuple[int, int, np.ndarray]] = []
        held = 0

        def packed() -> Iterator[pd.DataFrame]:
            nonlocal next_id
            rows = best_fit_decreasing([len(ids) for _, _, ids in pool], length)
            for at in range(0, len(rows), 500):
                out = []
                for row in rows[at : at + 500]:
                    parts = [pool[i] for i in row]
                    ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)])
                    tokens, places = np.full(length, pad_id, kind), np.zeros(length, kind)
                    tokens[: ends[-1]] = np.concatenate([ids for _, _, ids in parts])
                    for start, end in [*zip(ends, ends[1:]), (ends[-1], length)]:
                        places[start:end] = np.arange(end - start)
                    out.append((next_id, ends[-1], [p[0] for p in parts], [p[1] for p in parts], ends, tokens.tobytes(), places.tobytes()))
                    next_id += 1
                yield pd.DataFrame(out, columns=["sequence_id", "n_tokens", "doc_ids", "doc_starts", "cu_seqlens", "token_ids", "position_ids"])

        parts = (pdf.iloc[at : at + 200] for pdf in batches for at in range(0, len(pdf), 200))
        for pdf in parts:
            for doc_id, ids in zip(pdf["doc_id"].tolist(), encoder.encode(pdf["text"].tolist())):
                ids = ids.astype(kind)
                pool += [(doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= POOL:
                    yield from packed()
                    pool, held = [], 0
        yield from packed()

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)


def write_packed(packed: DataFrame, folder: str) -> None:
    """Store packed rows as Parquet files under a new folder; an existing one is refused."""
    packed.write.mode("error").parquet(folder)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed rows of 2,048 tokens, stored in a new shared folder and read from there."""
    folder = workspace(spark, "packed")
    write_packed(pack_documents(read_table(spark, tables, "documents"), piece_model()), folder)
    return spark.read.schema(SCHEMA).parquet(folder)
