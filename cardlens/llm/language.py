"""Language of texts by string kernels with landmarks and ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.sampling import held_out, learning_sample
from cardlens.sources import read_table

UNDETERMINED = "und"
#: Labelled documents that a model learns from at most (about), and landmarks among them.
SAMPLE, LANDMARKS = 2000, 200
#: Slots for hashed n-grams, and the lengths in bytes that the spectrum blends.
SLOTS, LENGTHS = 1 << 13, (1, 2, 3)
_PLAIN = np.array([i if i >= 128 or chr(i).isalpha() else 32 for i in range(256)], np.uint32)


def has_letter(text: Column) -> Column:
    """True for texts with a letter of any script, null for null; digits, fractions and other numbers are none."""
    return text.rlike(r"\p{L}")


def _letters(text: str | None) -> bool:
    """``has_letter`` for one text."""
    return any(map(str.isalpha, text or ""))


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams of the lower-cased text occur; all but letters count as spaces."""
    b = _PLAIN[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    b = b[(b != 32) | np.append(True, b[:-1] != 32)]
    found = np.zeros(SLOTS, bool)
    code = np.zeros(len(b), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        code = code[: len(b) - n + 1] * np.uint32(257) + b[n - 1 :] + np.uint32(n)
        if n in LENGTHS:
            found[(code * np.uint32(2654435761)) >> np.uint32(19)] = True
    return found


@dataclass
class LanguageModel:
    """``weights`` turn a text's normed n-gram presence into one value per language, about -1 to 1."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 for texts that are null or have no letter."""
        out = [(UNDETERMINED, 0.0)] * len(texts)
        known = [i for i, t in enumerate(texts) if _letters(t)] if self.languages else []
        if known:
            x = np.stack([presence(texts[i]) for i in known]).astype(np.float32)
            values = (x @ self.weights) / np.sqrt(x.sum(axis=1, keepdims=True))
            for i, v in zip(known, values):
                out[i] = (self.languages[v.argmax()], float(np.clip((v.max() + 1) / 2, 0, 1)))
        return out


def fit(bits: np.ndarray, langs: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression in the space that the landmarks span.

    The kernel of two texts is the cosine of their n-gram presence.  As it is linear
    in the presence, the landmarks' products are folded into one weight matrix.
    """
    names = sorted(set(langs))
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    x = bits.astype(np.float32)
    x /= np.sqrt(x.sum(axis=1, keepdims=True))
    marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    white = vectors[:, good] / np.sqrt(values[good])
    z = (x @ marks.T) @ white
    y = np.where(np.array(langs)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    beta = np.linalg.solve(z.T @ z + ridge * len(x) / len(names) * np.eye(z.shape[1]), z.T @ y)
    return LanguageModel(names, (marks.T @ (white @ beta)).astype(np.float32))


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model from ``text`` and ``lang`` of about ``sample`` documents that aren't held out.

    Rows without a language or a letter teach nothing; with none left, the model
    knows no language.
    """

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[[_letters(t) for t in pdf["text"]]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "lang": pdf["lang"], "bits": [np.packbits(presence(t)).tobytes() for t in pdf["text"]]})

    rows = learning_sample(docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & ~held_out()), sample)
    got = sorted(rows.mapInPandas(bits, "doc_id bigint, lang string, bits binary").collect())
    packed = np.array([np.frombuffer(r["bits"], np.uint8) for r in got], np.uint8).reshape(len(got), SLOTS // 8)
    return fit(np.unpackbits(packed, axis=1), [r["lang"] for r in got])


def predicted_language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """The prediction for a text column, as a struct of ``lang_pred`` and ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), 64):
            out += shared.value.predict(texts.iloc[at : at + 64].tolist())
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predicted(text)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` but ``lang_pred`` and ``lang_score``, which hold the prediction for ``text``."""
    others = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    found = docs.select(F.struct(*others).alias("doc"), predicted_language(docs.sparkSession, model).alias("found"))
    return found.select("doc.*", "found.lang_pred", F.col("found.score").alias("lang_score"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    found = predict_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
