"""Running values along sorted rows, also for a key that holds a large share of them.

A window would sort all rows of a key in one task.  Here rows are sorted across tasks;
each task runs along its own part, and only one row per key and task tells
the next ones where to go on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import workspace


def sorted_rows(rows: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """``rows`` sorted by keys and order across tasks and stored once, with their place in ``_task`` and ``_at``."""
    path = f"{workspace(rows.sparkSession, 'sorted')}/rows"
    by = [*keys, *order]
    rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_at", 33))


def carried(rows: DataFrame, keys: list[str], values: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column, Column], Column]]]) -> DataFrame:
    """Add running values to ``sorted_rows``, none of whose keys may be null.

    Each entry of ``values`` names a column, an aggregate that works on any stretch of rows (such as a sum), and how the
    value of all earlier tasks and that of the row's own task, either null if there is none, make up one.  The row itself counts.
    """
    here = Window.partitionBy(*keys, "_task").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    ends = Window.partitionBy(*keys, "_task").orderBy(F.desc("_at"))
    running = rows.withColumns({f"_{name}": agg(F.col(c)).over(here) for name, (c, agg, _) in values.items()})
    last = running.withColumn("_place_from_end", F.row_number().over(ends)).where("_place_from_end = 1")
    before = last.select(*keys, "_task", *[agg(F.col(f"_{name}")).over(earlier).alias(f"_before_{name}") for name, (_, agg, _) in values.items()])
    whole = {name: both(F.col(f"_before_{name}"), F.col(f"_{name}")) for name, (_, _, both) in values.items()}
    return running.join(before, [*keys, "_task"]).withColumns(whole).drop(*[f"{p}{name}" for name in values for p in ("_", "_before_")])


def running_sum(column: str):
    """The sum of a column up to each row, for ``carried``."""
    return column, F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + F.coalesce(own, F.lit(0))


def last_known(column: str):
    """The last value of a column that isn't null up to each row, for ``carried``."""
    return column, lambda c: F.last(c, ignorenulls=True), lambda before, own: F.coalesce(own, before)
