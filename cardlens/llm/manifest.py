"""A Merkle tree over a table of documents, with a proof for each of them.

Documents are numbered within their language, and the number's octal digits say where
they stand: the last digit among the up to eight nodes that share a parent, the one
before it among the parents, and so on.  Grouping away one digit after another nests the nodes of a
block of 4,096 in one row.  From there, each node is handed down with the hashes beside its
way to the root, so proofs need no join within a block.  Blocks are nodes of the next tree
up, and languages those of the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.session import workspace
from cardlens.sources import read_table

#: Nodes under one parent, and levels that one row nests.
FAN, LEVELS = 8, 4
BLOCK = FAN**LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def node_hash(*parts: Column) -> Column:
    """SHA-256 of the given texts put together, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf(fields: list[Column]) -> Column:
    """Hash of a document's fields, each preceded by its length in bytes; null is ``-``."""
    texts = [c.cast("string") for c in fields]
    return node_hash(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


class _Tables:
    """Tables stored in one new folder, so that each is computed once."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.n = spark, workspace(spark, "manifest"), 0

    def store(self, df: DataFrame) -> DataFrame:
        path, self.n = f"{self.folder}/{self.n}", self.n + 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def numbered(nodes: DataFrame, order: list[str], tables: _Tables) -> DataFrame:
    """``nodes`` with ``place``, their number within ``tree`` from 0 in the given order, and ``size``, the tree's nodes.

    Rows are sorted across tasks; only each task's counts are added up, so a tree may hold all rows.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("_at", F.monotonically_increasing_id())
    rows = tables.store(rows).withColumn("_task", F.shiftright("_at", 33))
    before = Window.partitionBy("tree").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("tree", "_task")
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("size", F.sum("_n").over(Window.partitionBy("tree")))
    )
    return rows.join(starts, ["tree", "_task"]).withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).select(*nodes.columns, "place", "size")


def nested(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes (``tree``, ``size``, ``place``, ``hash``, ``item``), which nests them in ``kids``.

    ``hash`` is the block's own.  A level that starts with a single node for the whole tree is handed on
    unhashed.
    """
    digits = [f"_d{i}" for i in range(LEVELS)]
    digit = {d: F.call_function("div", "place", F.lit(FAN**i)) % FAN for i, d in enumerate(digits)}
    block = F.call_function("div", "place", F.lit(BLOCK)).alias("block")
    rows = nodes.select("tree", "size", block, *[c.alias(d) for d, c in digit.items()], "hash", F.col("item").alias("kids")).repartition("tree", "block")
    for i, d in enumerate(digits):
        kids = F.sort_array(F.collect_list(F.struct(d, "hash", "kids")))
        parent = F.when(F.col("size") > FAN**i, node_hash(F.array_join(F.col("kids.hash"), ""))).otherwise(F.col("kids.hash")[0])
        rows = rows.groupBy("tree", "size", "block", *digits[i + 1 :]).agg(kids.alias("kids")).withColumn("hash", parent)
    return rows


def handed_down(blocks: DataFrame) -> DataFrame:
    """The nodes of nested blocks, each with ``beside``: the hashes before and after it on every level up to the root, its own first."""
    others = [c for c in blocks.columns if c not in ("kids", "hash", "beside")]
    for i in reversed(range(LEVELS)):

        def with_others(kid: Column, at: Column) -> Column:
            joined = lambda start, n: F.array_join(F.transform(F.slice("kids", start, n), lambda k: k["hash"]), "")
            beside = F.struct(joined(F.lit(1), at).alias("before"), joined(at + 2, F.lit(FAN)).alias("after"))
            return F.struct(kid["hash"].alias("hash"), kid["kids"].alias("kids"), beside.alias("own"))

        hashed = F.when(F.col("size") > FAN**i, F.array("node.own")).otherwise(F.expr("array()").cast("array<struct<before:string,after:string>>"))
        blocks = blocks.select(*others, "beside", F.explode(F.transform("kids", with_others)).alias("node")).select(
            *others, F.concat(hashed, "beside").alias("beside"), "node.hash", "node.kids"
        )
    return blocks.withColumnRenamed("kids", "item")


def climb(nodes: DataFrame, tables: _Tables) -> list[DataFrame]:
    """Nested blocks of ``nodes``, then those of the blocks themselves, until each tree has a single one."""
    found = []
    while True:
        found.append(tables.store(nested(nodes)))
        if found[-1].where("block > 0").isEmpty():
            return found
        nodes = found[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "hash", F.struct("block").alias("item")
        )


def descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The nodes that ``climb`` started from, each with the columns of its tree in ``roots`` and the hashes ``beside`` its way up."""
    above = roots.withColumn("block", F.lit(0).cast("bigint"))
    for i, blocks in reversed(list(enumerate(levels))):
        nodes = handed_down(blocks.drop("hash").join(above, ["tree", "block"]).drop("block", "_hash"))
        above = nodes if i == 0 else nodes.select(*roots.columns, "item.block")
    return above


def merkle_proofs(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """Each document's ``leaf``, its language's ``subroot``, the ``root`` and the hashes ``beside`` its way to the root.

    Documents stand in the order of ``doc_id`` within ``lang``, nulls first; a repeated row has a leaf of its own.
    ``folded_root`` is computed from those hashes and the leaf that the text ``tampered`` gives instead of
    ``text``, where that isn't null.
    """
    tables = _Tables(docs.sparkSession)
    other = leaf([F.when(tampered.isNotNull(), tampered) if c == "text" else F.col(c) for c in FIELDS]) if tampered is not None else None
    changed = F.when(tampered.isNotNull(), other) if tampered is not None else F.lit(None).cast("string")
    # "=" keeps a missing language apart from an empty one and before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf([F.col(c) for c in FIELDS]).alias("hash"), changed.alias("changed"))
    leaves = numbered(leaves, ["doc_id", "hash"], tables).select("tree", "size", "place", "hash", F.struct("doc_id", "changed").alias("item"))
    by_doc = climb(leaves, tables)
    subroots = by_doc[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "hash")
    by_lang = climb(numbered(subroots, ["lang"], tables).withColumn("item", F.struct("lang")), tables)
    nothing = F.expr("array()").cast("array<struct<before:string,after:string>>")
    langs = descend(by_lang, by_lang[-1].select("tree", F.col("hash").alias("root"), nothing.alias("beside")))
    roots = langs.select(F.col("item.lang").alias("tree"), F.col("hash").alias("subroot"), "root", "beside")
    fold = F.aggregate("beside", F.coalesce("item.changed", "hash"), lambda own, b: node_hash(b["before"], own, b["after"]))
    return descend(by_doc, tables.store(roots)).select("item.doc_id", F.col("hash").alias("leaf"), "subroot", "root", "beside", fold.alias("folded_root"))


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Proofs of all documents, checked against a copy in which a third of the texts lost their capital letters."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = merkle_proofs(read_table(spark, tables, "documents"), F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, lowered))
    siblings = F.array_join(F.transform("beside", lambda b: F.concat(b["before"], b["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
