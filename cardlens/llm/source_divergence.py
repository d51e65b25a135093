"""How far the sources of each language differ in their terms, and by which terms most.

Terms are counted in numpy.  One of up to 8 bytes is packed into one uint64 word and
one of up to 16 into two; these are radix-sorted, and runs of equal words are counted.
Longer terms are sorted as bytes, in a bucket for each power of two of their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.session import workspace
from cardlens.sources import read_table

#: Bytes of text that a task counts at once; bounds its memory.
CHUNK = 1 << 23
#: Cells of a table of terms and sources that a task compares at once.
CELLS = 1 << 20
#: Shares of a group's terms are whole numbers, a billion being all.
WHOLE = 1_000_000_000

# Bytes that end a term are 0; letters are lower-cased, and bytes of non-ASCII characters stay.
_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], np.uint8)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def radix_order(digits: list[np.ndarray]) -> np.ndarray:
    """The order that sorts by uint16 ``digits``, the least significant first; equal rows stay as they are."""
    order = np.arange(len(digits[0]))
    for digit in digits:
        if len(digit) and digit.min() != digit.max():
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_runs(new_term: np.ndarray, group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, length and number of documents of each run of one term and group, all rows being sorted."""
    changes = lambda x: np.append(True, x[1:] != x[:-1])
    new = new_term | changes(group)
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new))), np.add.reduceat((new | changes(doc)).astype(np.int64), first)


def count_terms(text: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Groups, terms, occurrences and documents of ``text``, which holds folded documents up to ``ends`` each."""
    inside = text != 0
    cut = np.zeros(len(text) + 1, bool)
    cut[ends] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    docs = np.searchsorted(ends, starts, side="right")
    padded = np.append(text, np.zeros(16, np.uint8))
    words_at = np.ndarray(len(text) + 8, "<u8", padded, strides=(1,))
    for n_words in (1, 2):
        some = np.flatnonzero((lengths > 8 * n_words - 8) & (lengths <= 8 * n_words))
        if len(some):
            words = np.empty((len(some), n_words), "<u8")
            for i in range(n_words):
                words[:, i] = words_at[starts[some] + 8 * i] & _FIRST_BYTES[np.clip(lengths[some] - 8 * i, 0, 8)]
            group, doc = groups[docs[some]].astype("<u4"), docs[some]
            digits = [*group.view("<u2").reshape(-1, 2).T, *words.view("<u2").reshape(len(some), -1).T]
            order = radix_order(digits)
            words, group = words[order], group[order]
            new = np.append(True, (words[1:] != words[:-1]).any(axis=1))
            at, n, n_docs = count_runs(new, group, doc[order])
            yield group[at], words[at].view(f"S{8 * n_words}").ravel().tolist(), n, n_docs
    widths = np.where(lengths > 16, np.ceil(np.log2(np.maximum(lengths, 1))).astype(int), 0)
    for width in np.unique(widths[widths > 0]):
        some = np.flatnonzero(widths == width)
        terms = np.array([text[s : s + n].tobytes() for s, n in zip(starts[some], lengths[some])], f"S{1 << width}")
        group, doc = groups[docs[some]], docs[some]
        order = np.argsort(group, kind="stable")
        order = order[np.argsort(terms[order], kind="stable")]
        terms, group = terms[order], group[order]
        at, n, n_docs = count_runs(np.append(True, terms[1:] != terms[:-1]), group, doc[order])
        yield group[at], terms[at].tolist(), n, n_docs


def count_long_text(text: np.ndarray) -> Counter[bytes]:
    """Occurrences of the terms of one folded document, counted piece by piece; pieces end between terms."""
    found: Counter[bytes] = Counter()
    gaps = np.append(np.flatnonzero(text == 0), len(text))
    at = 0
    while at < len(text):
        end = gaps[min(np.searchsorted(gaps, at + CHUNK), len(gaps) - 1)]
        for _, terms, n, _ in count_terms(text[at:end], np.array([end - at]), np.zeros(1, np.int64)):
            found.update(dict(zip(terms, n.tolist())))
        at = end + 1
    return found


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term per ``lang`` and ``source``; none of the columns may be null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(pairs, group, terms, n, n_docs):
            own = pairs[group]
            return pa.RecordBatch.from_arrays(
                [langs.take(own[:, 0]), sources.take(own[:, 1]), pa.array(terms, pa.binary()), pa.array(n, pa.int64()), pa.array(n_docs, pa.int64())],
                ["lang", "source", "term", "n", "n_docs"],
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            lang, source = (batch.column(c).cast(pa.string()).dictionary_encode() for c in ("lang", "source"))
            langs, sources = lang.dictionary, source.dictionary
            pairs, groups = np.unique(np.stack([lang.indices.to_numpy(), source.indices.to_numpy()], 1), axis=0, return_inverse=True)
            groups = groups.ravel()
            text = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset :][: len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            row = 0
            while row < len(text):
                until = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, side="right")) - 1)
                part = _FOLD[data[offsets[row] : offsets[until]]]
                if len(part) > CHUNK:
                    found = count_long_text(part)
                    if found:
                        yield rows(pairs, np.full(len(found), groups[row]), list(found), list(found.values()), [1] * len(found))
                elif len(part):
                    for found in count_terms(part, offsets[row + 1 : until + 1] - offsets[row], groups[row:until]):
                        yield rows(pairs, *found)
                row = until

    counted = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term binary, n bigint, n_docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """Smoothed shares of the counts in a billion; dividing in two steps stays exact in 64 bits up to 10^13 terms."""
    of = totals + 2 * n_terms
    high, rest = np.divmod((counts + 2) * 10**4, of)
    return 1 + high * 10**5 + rest * 10**5 // of


def pair_sums(kept: DataFrame) -> DataFrame:
    """Sums of the differences between each two sources ``a`` and ``b`` of a language, over the given terms.

    Rows are terms: ``lang``, the language's ``n_terms``, the ``totals`` of its sources and, in
    ``found``, the place and count of each source that has the term.  A task holds one table of
    sums per language and returns it at its end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                totals = np.array(own.column("totals")[0].as_py(), np.int64)
                n_terms, size = own.column("n_terms")[0].as_py(), len(totals)
                table = sums.setdefault(lang, np.zeros((size, size), np.int64))
                step = max(1, CELLS // size)
                for at in range(0, own.num_rows, step):
                    found = own.column("found").slice(at, step)
                    flat = found.flatten()
                    counts = np.zeros((len(found), size), np.int64)
                    counts[np.repeat(np.arange(len(found)), pc.list_value_length(found)), flat.field("place")] = flat.field("n")
                    p = shares(counts, totals, n_terms)
                    for a in range(size - 1):
                        apart = p[:, a : a + 1] - p[:, a + 1 :]
                        table[a, a + 1 :] += (apart * apart // (p[:, a : a + 1] + p[:, a + 1 :])).sum(axis=0)
        for lang, table in sums.items():
            for a in range(len(table)):
                values = table[a] + table[:, a]
                n = len(table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n), pa.array([a] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(values)], ["lang", "a", "b", "value"]
                )

    found = kept.select("lang", "n_terms", "totals", "found").mapInArrow(run, "lang string, a int, b int, value bigint")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def _share(count: str, total: str) -> Column:
    exact = "decimal(38,0)"
    return 1 + F.call_function("div", (F.col(count) + 2).cast(exact) * WHOLE, (F.col(total) + 2 * F.col("n_terms")).cast(exact))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Each source of a language beside the language's other sources, and its ``top`` terms.

    Null ``text``, ``lang`` and ``source`` are read as ''.  Terms are runs of letters and
    non-ASCII characters, A-Z lower-cased; a language keeps those in ``least_docs`` of its
    documents.  ``value`` is a whole number that is 0 for equal shares: part ``pair`` sums
    it over all kept terms against the source ``item``, part ``term`` gives it for a term
    that the source uses more than its language does.  Ranks go from the greatest value, ties by
    ``item``.  A source without terms still has pairs, and a repeated document counts each time.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "divergence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_name = Window.partitionBy("lang").orderBy("source")
    places = stored(docs.select("lang", "source").distinct().withColumn("place", F.row_number().over(by_name) - 1), "places")
    kept = stored(
        term_counts(docs)
        .join(places, ["lang", "source"])
        .groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"), F.collect_list(F.struct("place", "n")).alias("found"))
        .where(F.col("n_docs") >= least_docs),
        "terms",
    )
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = kept.select("lang", F.inline("found")).groupBy("lang", "place").agg(F.sum("n").alias("total"))
    sources = stored(places.join(totals, ["lang", "place"], "left").join(langs, "lang", "left").fillna(0), "sources")

    # One row per language; its sources are as many as the rows that the result has for each of them.
    others = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "source", "total"))).alias("others"))
    terms = kept.join(others.select("lang", F.col("others.total").alias("totals")), "lang").join(langs, "lang")
    pairs = (
        sources.join(others, "lang")
        .select("lang", "source", F.col("place").alias("a"), F.explode("others").alias("other"))
        .select("lang", "source", "a", F.col("other.place").alias("b"), F.col("other.source").alias("item"))
        .where("a != b")
        .join(pair_sums(terms), ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    )
    p, q = F.col("p"), F.col("q")
    leading = (
        kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("found"))
        .join(sources, ["lang", "place"])
        .select("lang", "source", F.col("term").cast("string").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
        .where(p > q)
        .select("lang", "source", F.lit("term").alias("part"), "item", F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(leading.withColumn("rank", place).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Differences between the sources of all documents, per language."""
    return source_divergence(read_table(spark, tables, "documents"))
