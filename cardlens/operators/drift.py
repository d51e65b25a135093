"""How differently each load's values are spread from those of all earlier loads.

Rows are cut to one count per load and distinct value first; everything else works on those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.text import null_if_missing
from cardlens.session import shared_root

#: The least share that a bin counts with, the index from which values have drifted, and the rows that both sides need for it.
LEAST_SHARE, DRIFTED, ENOUGH = 0.0001, 0.25, 100
_WATCHED = ["column_name", "load"]


def _rounded(v: Column) -> Column:
    """A number cut to its nine leading bits: larger numbers never give a smaller result."""
    scaled = v * float(2**44 + 1)
    return F.when(F.abs(v) < 1e290, scaled - (scaled - v)).otherwise(v)


def _with_earlier(counts: DataFrame, by: list[str], n_loads: int) -> DataFrame:
    """``own`` and ``earlier`` counts for every load from the first one that has the group on."""
    later = counts.groupBy(*by).agg(F.min("load").alias("first")).select(*by, F.explode(F.sequence("first", F.lit(n_loads))).alias("load"), F.lit(0).cast("bigint").alias("n"))
    whole = counts.select(*by, "load", "n").unionByName(later).groupBy(*by, "load").agg(F.sum("n").alias("own"))
    before = Window.partitionBy(*by).orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    return whole.withColumn("earlier", F.coalesce(F.sum("own").over(before), F.lit(0)))


def earlier_deciles(numbers: DataFrame, n_loads: int) -> DataFrame:
    """``limits`` (k, value, upto) of all earlier loads per column and load, and their number of values ``n_known``.

    Limit k is the smallest value that at least k tenths of the values do not exceed;
    ``upto`` values do not.  ``numbers`` counts values: column_name, load, value, n.
    Ranges of rounded values tell where each limit lies, so that only the values of
    that range are looked at one by one.
    """
    fine = numbers.withColumn("range", _rounded(F.col("value")))
    ranges = _with_earlier(fine.groupBy("column_name", "range", "load").agg(F.sum("n").alias("n")), ["column_name", "range"], n_loads)
    upwards = Window.partitionBy(*_WATCHED).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.withColumns({"upto": F.sum("earlier").over(upwards), "n_known": F.sum("earlier").over(Window.partitionBy(*_WATCHED))})
    inside = F.filter(F.sequence(F.lit(1), F.lit(9)), lambda k: (10 * (F.col("upto") - F.col("earlier")) < k * F.col("n_known")) & (k * F.col("n_known") <= 10 * F.col("upto")))
    wanted = placed.select(*_WATCHED, "range", "n_known", (F.col("upto") - F.col("earlier")).alias("below"), F.explode(inside).alias("k"))
    near = fine.select("column_name", "range", F.col("load").alias("from"), "value", "n")
    values = wanted.join(near, ["column_name", "range"]).where("from < load").groupBy(*_WATCHED, "k", "value", "n_known", "below").agg(F.sum("n").alias("n"))
    order = Window.partitionBy(*_WATCHED, "k").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = values.withColumn("upto", F.col("below") + F.sum("n").over(order)).where("10 * upto >= k * n_known")
    limits = reached.groupBy(*_WATCHED, "k", "n_known").agg(F.min(F.struct("value", "upto")).alias("limit"))
    return limits.groupBy(*_WATCHED, "n_known").agg(F.sort_array(F.collect_list(F.struct("k", "limit.value", "limit.upto"))).alias("limits"))


def load_drift(rows: DataFrame, texts: list[str], numbers: dict[str, Column]) -> DataFrame:
    """Stability index of every watched column of each load but the first, against all earlier loads.

    Loads go by their earliest ``delivered_at``, then ``batch_id``.  Every text of
    ``texts`` is a bin, and so are missing values.  ``numbers`` names numeric columns
    with their value (null if missing); their other bins are the tenths of the earlier values.
    ``drifted`` is null where either side has fewer than ENOUGH rows.
    """
    shared_root(rows.sparkSession)
    none = F.lit(None)
    watched = [F.struct(F.lit(c).alias("column_name"), null_if_missing(c).alias("text"), none.cast("double").alias("value")) for c in texts]
    watched += [F.struct(F.lit(c).alias("column_name"), none.cast("string").alias("text"), v.cast("double").alias("value")) for c, v in numbers.items()]
    order = Window.orderBy("at", "batch_id")
    loads = (
        rows.groupBy("batch_id").agg(F.min("delivered_at").alias("at"), F.count("*").alias("n_rows"))
        .withColumns({"load": F.row_number().over(order), "n_earlier": F.sum("n_rows").over(order.rowsBetween(Window.unboundedPreceding, -1))})
        .checkpoint()
    )
    values = rows.select("batch_id", F.inline(F.array(*watched))).groupBy("batch_id", "column_name", "text", "value").agg(F.count("*").alias("n"))
    counts = values.join(loads.select("batch_id", "load"), "batch_id").drop("batch_id").checkpoint()
    n_loads = loads.count()

    known = counts.where("value is not null").drop("text")
    limits = earlier_deciles(known, n_loads).checkpoint()
    bin_of = F.coalesce(F.size(F.filter("limits", lambda d: d["value"] < F.col("value"))) + 1, F.lit(10))
    own = known.join(limits, _WATCHED, "left").select(*_WATCHED, bin_of.cast("string").alias("bin"), F.col("n").alias("own"), F.lit(0).alias("earlier"))
    upto = F.concat(F.lit([0]).cast("array<bigint>"), F.col("limits.upto"), F.array("n_known"))
    earlier = limits.select(*_WATCHED, F.posexplode(F.zip_with(F.slice(upto, 2, 10), F.slice(upto, 1, 10), lambda a, b: a - b)).alias("at", "earlier"))
    tenths = own.unionByName(earlier.select(*_WATCHED, (F.col("at") + 1).cast("string").alias("bin"), F.lit(0).alias("own"), "earlier"))

    exact = _with_earlier(counts.where("value is null").withColumnRenamed("text", "bin"), ["column_name", "bin"], n_loads)
    bins = exact.unionByName(tenths.groupBy(*_WATCHED, "bin").agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier")))
    p, q = (F.greatest(F.col(a) / F.col(b), F.lit(LEAST_SHARE)) for a, b in (("own", "n_rows"), ("earlier", "n_earlier")))
    index = bins.join(loads.where("load > 1"), "load").groupBy("batch_id", "column_name", "n_rows", "n_earlier").agg(F.sum((p - q) * F.log(p / q)).alias("psi"))
    return index.withColumn("drifted", F.when(F.least("n_rows", "n_earlier") >= ENOUGH, F.col("psi") >= DRIFTED))
