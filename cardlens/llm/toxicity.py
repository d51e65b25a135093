"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.sampling import held_out, learning_sample
from cardlens.llm.shingles import mix, word_hashes
from cardlens.session import shared_root
from cardlens.sources import read_table

#: Labelled documents that a model learns from at most (about), slots that terms are hashed to, factors per slot.
SAMPLE, SLOTS, FACTORS = 20_000, 1 << 18, 8
#: Log-likelihood ratio with the label from which a term counts in full, and what a term without any counts.
EVIDENCE, LEAST = 8.0, 0.02
#: Share of texts from which a term is common, and what common terms count at least: enough to be half of a telling pair.
COMMON, COMMON_LEAST = 0.1, 0.3
#: Bytes of a word's opening, which stands for its inflected and compound forms.
OPENING = 6
_OUTSIDE = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])


def terms(text: str | None) -> np.ndarray:
    """Distinct slots of a text's terms: words, openings, and openings that two, three or more words share.

    Words are runs of letters and other non-ASCII characters, in lower case.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    words, openings = word_hashes(data, _OUTSIDE[data], OPENING)
    words, first = np.unique(words, return_index=True)
    openings = openings[first]
    openings, counts = np.unique(openings[openings > 0], return_counts=True)
    found = [words, openings, mix(openings[counts > 1] + np.uint64(2)), mix(openings[counts > 2] + np.uint64(3))]
    return np.unique(np.concatenate(found) % np.uint64(SLOTS)).astype(np.int32)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each text's rows of ``values``; ``sizes`` says how many rows it has, maybe none."""
    sums = np.add.reduceat(np.concatenate([values, np.zeros_like(values, shape=(1, values.shape[1]))]), np.cumsum(sizes) - sizes)
    sums[sizes == 0] = 0
    return sums


def _probability(bias: float, values: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    pairs = 0.5 * (sums[:, 1:] ** 2 - _sums(values[:, 1:] ** 2, sizes)).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(bias + sums[:, 0] + pairs, -30, 30)))


@dataclass
class FactorizationMachine:
    """Score of a set of terms: bias, a weight for each term, and for each pair the product of their factors.

    ``values`` has a row for each slot, its weight and then its factors; slots that weren't learned are zero.
    """

    bias: float
    values: np.ndarray

    def score(self, found: list[np.ndarray]) -> np.ndarray:
        """Probability of the label for each text's terms."""
        if not found:
            return np.zeros(0)
        sizes, values = np.array([len(t) for t in found]), self.values[np.concatenate(found)].astype(np.float64)
        return _probability(self.bias, values, _sums(values, sizes), sizes)


def importance(n: np.ndarray, marked: np.ndarray, n_texts: int, n_marked: float) -> np.ndarray:
    """How much each term counts, from the texts ``n`` that have it and those of them with label 1.

    No term is left out, but rare ones that tell nothing about the label count
    little, as there are many and some go with the label by chance.
    """
    clean = n - marked
    told = marked * np.log((marked + 0.1) * n_texts / (n * n_marked)) + clean * np.log((clean + 0.1) * n_texts / (n * (n_texts - n_marked)))
    return np.maximum(LEAST + np.clip(told / EVIDENCE, 0, 1) ** 2, COMMON_LEAST * np.minimum(1, n / (COMMON * n_texts)))


def fit(found: list[np.ndarray], y: np.ndarray, steps: int = 200, rate: float = 0.03, decay: float = 1e-4) -> FactorizationMachine:
    """Least log loss over texts' terms and 0/1 labels by Adam steps; always the same result for the same rows.

    Without rows of both labels, every text gets the share of label 1 (0 without any row).
    """
    rng = np.random.default_rng(7)
    share = y.mean() if len(y) else 0.0
    model = FactorizationMachine(float(np.log((share + 1e-6) / (1 - share + 1e-6))), np.zeros((SLOTS, 1 + FACTORS), np.float32))
    if not 0 < share < 1:
        return model
    sizes, slots = np.array([len(t) for t in found]), np.concatenate(found)
    n = np.bincount(slots, minlength=SLOTS)
    seen = np.flatnonzero(n)
    scale = importance(n[seen], np.bincount(slots, np.repeat(y, sizes), SLOTS)[seen], len(y), y.sum())
    place = np.cumsum(n > 0) - 1
    found = [place[t] for t in found]
    learned = np.concatenate([np.zeros((len(seen), 1)), rng.normal(0, 0.02, (len(seen), FACTORS))], axis=1)
    flat = np.append(learned.ravel(), model.bias)
    mean, var = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, steps + 1):
        rows = rng.choice(len(y), min(len(y), 512), replace=False)
        own, size = np.concatenate([found[r] for r in rows]), sizes[rows]
        learned, x = flat[:-1].reshape(len(seen), -1), scale[own][:, None]
        values = learned[own] * x
        sums = _sums(values, size)
        off = (_probability(flat[-1], values, sums, size) - y[rows]) / len(rows)
        slopes = np.repeat(off, size)[:, None] * x * np.concatenate([np.ones_like(x), np.repeat(sums[:, 1:], size, axis=0) - values[:, 1:]], axis=1)
        slope = np.append(np.stack([np.bincount(own, s, len(seen)) for s in slopes.T], axis=1).ravel() + decay * flat[:-1], off.sum())
        mean, var = 0.9 * mean + 0.1 * slope, 0.999 * var + 0.001 * slope**2
        flat = flat - rate * (mean / (1 - 0.9**step)) / (np.sqrt(var / (1 - 0.999**step)) + 1e-8)
    model.bias = float(flat[-1])
    model.values[seen] = flat[:-1].reshape(len(seen), -1) * scale[:, None]
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """A model from ``labels.toxic`` of about ``sample`` documents that aren't held out.

    All their terms count.  Null labels and labels without a document teach nothing.
    """
    shared_root(docs.sparkSession)
    marked = learning_sample(labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out()), sample)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"toxic": pdf["toxic"], "terms": [terms(t).tobytes() for t in pdf["text"]]})

    rows = sorted(docs.select("doc_id", "text").join(marked, "doc_id").mapInPandas(found, "toxic int, terms binary").collect())
    return fit([np.frombuffer(r["terms"], np.int32) for r in rows], np.array([r["toxic"] for r in rows], float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every text; null and empty texts score as texts without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                pdf = batch.iloc[at : at + 500]
                yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "score": shared.value.score([terms(t) for t in pdf["text"]])})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = learn_toxicity(docs, read_table(spark, tables, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
