"""Reading daily drop folders of headed CSV files as raw text.

Layout: ``<folder>/<drop_date>/<batch_id>/<feed>.csv``.  Files of one feed
may carry different headers over time (columns added, order changed), and
Spark's CSV reader maps a multi-file read by position.  So tasks first read the
header of each file (one short read per file; files grow with loads,
not rows), files are grouped by identical header, and each group is read in
one Spark scan with an all-text schema in that header's order.  Columns are
then addressed by name, values stay exactly as written, and no types are
inferred.  Missing and zero-byte files are skipped.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlens.sources.files import file_system


def _header(path: str) -> list[str]:
    """The first record of a CSV file, read to its end however long it is."""
    fs, place = file_system(path)
    with fs.open_input_stream(place) as stream, io.TextIOWrapper(io.BufferedReader(stream), "utf-8-sig", newline="") as lines:
        return next(csv.reader(lines), [])


def read_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The header of every ``.csv`` file with content under ``folder``, by the file's URI.

    Files are listed by Spark and opened by its tasks; the driver gets one row per file.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(header=[_header(unquote(f)) for f in pdf["file"]])

    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(folder)
        .where("length > 0")
        .select(F.col("_metadata.file_path").alias("file"))
    )
    found = files.mapInPandas(read, "file string, header array<string>").collect()
    return {r["file"]: r["header"] for r in found if r["header"]}


def read_drop_folder(spark: SparkSession, headers: dict[str, list[str]], line_breaks: bool = False) -> dict[tuple[str, ...], DataFrame]:
    """One raw-text DataFrame per header layout, each with a ``_file`` column (the file's URI).

    Set ``line_breaks`` if values may hold some; each file is then read by a single task.
    """
    jvm, out = spark._jvm, {}
    for header in sorted(set(map(tuple, headers.values()))):
        paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f, h in headers.items() if tuple(h) == header]
        rows = (
            spark.read.options(header=True, multiLine=line_breaks, escape='"', enforceSchema=False)
            .schema(StructType([StructField(h, StringType()) for h in header]))
            .csv(paths)
        )
        out[header] = rows.withColumn("_file", F.col("_metadata.file_path"))
    return out


def scan_summary(spark: SparkSession, folder: str, line_breaks: bool = False) -> DataFrame:
    """One row per file read: batch_id and feed from its path, row count and header columns."""
    headers = read_headers(spark, folder)
    places = [(file, *unquote(file).removesuffix(".csv").split("/")[-2:], header) for file, header in headers.items()]
    files = spark.createDataFrame(places, "_file string, batch_id string, feed string, columns array<string>")
    none = spark.createDataFrame([], "_file string, n_rows bigint")
    layouts = read_drop_folder(spark, headers, line_breaks).values()
    counts = reduce(DataFrame.unionByName, [df.groupBy("_file").agg(F.count("*").alias("n_rows")) for df in layouts], none)
    # A file that holds only a header has no rows to count.
    return files.join(counts, "_file", "left").select(
        "batch_id", "feed", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "columns"
    )
