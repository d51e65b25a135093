"""SentencePiece encoding and decoding through a table of distinct chunks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.sources import read_table

MARKER = "▁"
#: White-space markers and what follows them up to the next marker.
_CHUNK = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


def piece_model(path: str | None = None) -> bytes:
    """The model file's bytes: ``path``, or the 32k-piece model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class ChunkEncoder:
    """Encodes texts as the sentencepiece library does, each distinct chunk once.

    When no piece holds a marker behind another character, merges never cross into
    the next marked word.  A text's ids are then its chunks' ids in order.  The
    table of chunks starts anew when it holds ``most`` of them.  A model with other
    pieces, or one that rewrites text first, encodes whole texts instead.
    """

    most = 400_000

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        same = "  aéﬁ  b "
        self.by_chunk = (
            not any(MARKER in p.lstrip(MARKER) for p in pieces)
            and self.model.normalize(same) == MARKER + same.replace(" ", MARKER)
        )
        self.marker = self.model.piece_to_id(MARKER)
        self.table: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids (int32); none for a null or empty text."""
        if not self.by_chunk:
            return [np.array(self.model.encode(t or ""), np.int32) for t in texts]
        chunks = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        table = self.table
        if len(table) > self.most:
            table.clear()
        new = list(set().union(*chunks).difference(table))
        # The library puts a marker before each text, here in place of the chunk's first one.
        for chunk, ids in zip(new, self.model.encode([c[1:] for c in new], num_threads=1)):
            table[chunk] = array("i", ids or [self.marker]).tobytes()
        return [np.frombuffer(b"".join([table[c] for c in own]), np.int32) for own in chunks]

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist()) if len(ids) else ""


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` (array of int) and ``decoded`` (the text that the ids stand for) of every text.

    Null and empty texts have no ids and decode to the empty text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(model)
        for batch in batches:
            for at in range(0, len(batch), 200):
                pdf = batch.iloc[at : at + 200]
                ids = encoder.encode(pdf["text"].tolist())
                yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, tables, "documents"), piece_model())
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
