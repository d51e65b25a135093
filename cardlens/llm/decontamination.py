"""Benchmark passages in documents, found through a positional inverted index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.joins import if_small
from cardlens.session import shared_root
from cardlens.sources import read_table

#: A word is a run of ASCII letters, digits and all other non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Words in a window; terms of each window that are indexed, and that a match is looked up by.
WINDOW, INDEXED, LOOKED_UP = 13, 3, 2
#: Stands behind a document's last word, so that its position is the number of words.
END = ""


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def term_key(text: Column) -> Column:
    """Lower case of all letters, one that doesn't depend on a letter's place in its word."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``item_id, phrase, n`` for every run of ``size`` words of an item; a shorter item is one run."""
    own = benchmark.select("item_id", words(lower_ascii(F.col("text"))).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    runs = own.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("w"))
    return runs.select("item_id", F.array_join("w", " ").alias("phrase"), F.size("w").alias("n")).distinct()


def _rarest(terms: DataFrame, by: list[Column], most: int) -> DataFrame:
    order = Window.partitionBy("phrase").orderBy(*by, F.desc(F.length("term")), "term", "offset")
    return terms.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``doc_id, pos, term`` of the given terms, and of END for every document with a text."""
    wanted = if_small(terms.select("term").union(terms.sparkSession.createDataFrame([(END,)], "term string")).distinct())
    all_words = F.concat(words(term_key(F.col("text"))), F.array(F.lit(END)))
    return docs.select("doc_id", F.posexplode(all_words).alias("pos", "term")).join(wanted, "term", "left_semi")


def proximity_matches(postings: DataFrame, terms: DataFrame, within: int) -> DataFrame:
    """``doc_id, item_id`` where all ``terms`` (``item_id, term``) of an item lie within so many words."""
    needed = terms.join(terms.groupBy("item_id").agg(F.count("*").alias("needed")), "item_id")
    ahead = Window.partitionBy("doc_id", "item_id").orderBy("pos").rangeBetween(0, within - 1)
    met = postings.join(if_small(needed), "term").withColumn("met", F.size(F.collect_set("term").over(ahead)))
    return met.where(F.col("met") == F.col("needed")).select("doc_id", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, near: int = 40) -> DataFrame:
    """What documents share with benchmark items, word by word in lower case (A-Z only).

    Per document: ``n_words``; ``n_hit``, the words inside any run of ``size`` words
    that an item has too; ``items``, the sorted ids (as text) of those items; and
    ``near_items``, the items whose rarest terms lie within ``near`` words of each
    other.  Null texts have no words; items without words match nothing.

    One pass over the texts stores the positions of a few telling terms of every
    window.  Their counts over all documents choose each window's rarest terms.
    Where those stand at the right distance from each other, the words in between
    are compared with the window.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    windows = benchmark_windows(benchmark, size).checkpoint()
    terms = windows.select("phrase", "n").distinct().select("phrase", "n", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    terms = terms.withColumn("term", term_key(F.col("term")))
    common = terms.groupBy("term").agg(F.count("*").alias("uses"))
    indexed = _rarest(terms.join(common, "term"), [F.col("uses")], INDEXED).drop("uses").checkpoint()
    postings = index_terms(docs, indexed).checkpoint()

    found = postings.groupBy("term").agg(F.count("*").alias("found"))
    lookups = _rarest(indexed.join(found, "term"), [F.col("found")], LOOKED_UP)
    # A window with a term that no document has can't occur.
    whole = indexed.join(found, "term", "left").groupBy("phrase").agg(
        F.least(F.count("*"), F.lit(LOOKED_UP)).alias("needed"), F.count_if(F.col("found").isNull()).alias("absent")
    )
    lookups = lookups.join(whole.where("absent = 0").drop("absent"), "phrase").checkpoint()
    starts = (
        postings.join(if_small(lookups.select("term", "offset", "n", "needed", F.xxhash64("phrase").alias("window"))), "term")
        .withColumn("start", F.col("pos") - F.col("offset"))
        .where("start >= 0")
        .groupBy("doc_id", "start", "n", "window")
        .agg(F.count("*").alias("met"), F.first("needed").alias("needed"))
        .where("met = needed")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "n")).alias("starts"))
    )
    runs = (
        docs.join(starts, "doc_id")
        .select("doc_id", "starts", words(F.col("text")).alias("w"))
        .select(
            "doc_id",
            F.explode(F.transform("starts", lambda s: F.struct(s["start"].alias("start"), s["n"].alias("n"), F.array_join(F.slice("w", s["start"] + 1, s["n"]), " ").alias("phrase")))).alias("s"),
        )
        .select("doc_id", "s.start", "s.n", lower_ascii(F.col("s.phrase")).alias("phrase"))
    )
    hits = (
        runs.join(if_small(windows.select("item_id", "phrase")), "phrase")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("runs"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(r["start"] + r["n"] - F.greatest(a["end"], r["start"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], r["start"] + r["n"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    telling = (
        windows.join(lookups.select("phrase", "term"), "phrase")
        .join(found, "term")
        .groupBy("item_id", "term")
        .agg(F.first("found").alias("found"))
        .withColumn("place", F.row_number().over(Window.partitionBy("item_id").orderBy("found", "term")))
        .where(F.col("place") <= INDEXED)
        .select("item_id", "term")
    )
    close = proximity_matches(postings, telling, near).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("near_items"))
    lengths = postings.where(F.col("term") == END).select("doc_id", F.col("pos").cast("bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id")
        .join(lengths, "doc_id", "left")
        .join(hits.select("doc_id", covered.cast("bigint").alias("n_hit"), "items"), "doc_id", "left")
        .join(close, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("n_words", F.lit(0)).alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", none).alias("items"),
            F.coalesce("near_items", none).alias("near_items"),
        )
    )


def contaminated() -> Column:
    """True where a twentieth or more of a document's words come from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document: counts, a digest of the items, and the verdict."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
