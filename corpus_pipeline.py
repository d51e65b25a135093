"""Prepares a document collection for language-model training, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on all documents that
the stage before kept.  Between stages, documents are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.decontamination import contaminated, contamination
from cardlens.llm.joins import if_small
from cardlens.llm.language import UNDETERMINED, has_letter, learn_languages, predicted_language
from cardlens.llm.near_duplicates import near_duplicates
from cardlens.llm.personal_data import find_personal_data, redact
from cardlens.llm.pieces import encode_and_decode, piece_model
from cardlens.session import workspace
from cardlens.sources import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose text is in no language (null texts and those without a letter); fill in languages that are missing."""
    predicted = F.nullif(predicted_language(spark, learn_languages(docs))["lang_pred"], F.lit(UNDETERMINED))
    return docs.where(has_letter(F.col("text"))).withColumn("lang", F.coalesce("lang", predicted))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8 or more)."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(if_small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = contamination(docs, read_table(spark, tables, "benchmark")).where(contaminated()).select("doc_id")
    return docs.join(if_small(found), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind, such as ``[EMAIL]``, and count the characters anew."""
    clean = redact(docs, find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_and_decode(docs, piece_model())


STAGES = [
    ("language", keep_languages),
    ("near copies", keep_one_of_each),
    ("benchmark text", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; the result is what the last one returns."""
    docs, folder = read_table(spark, tables, "documents"), workspace(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
