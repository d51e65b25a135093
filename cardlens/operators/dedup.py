"""Latest-wins deduplication.

A key may be delivered several times: within a file, in a re-sent load, or on
another drop date.  Within one run date the row of the latest delivery wins;
remaining ties are broken on the value columns so that the result never
depends on input order.

Only the first row of each group is asked for, so Spark cuts every group to one
row per task before the shuffle: a key that holds a large share of the rows
(null keys, a hot account) stays small, and a filter on the run date reaches
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.text import null_if_missing


def dedup_latest(
    df: DataFrame,
    key: str,
    tie_breakers: list[str],
    run_date: str = "drop_date",
    delivered_at: str = "delivered_at",
    batch_id: str = "batch_id",
) -> DataFrame:
    """Keep the latest delivered row per (run date, key), all columns unchanged.

    Keys compare as exact text once missing tokens are null, and null keys
    form one group.  Order: greatest delivery time, then greatest batch id,
    then the tie-breaker columns as delivered text (nulls lowest), then the
    other columns, so that only exact copies are left to chance.
    """
    first = [delivered_at, batch_id, *tie_breakers]
    order = first + [c for c in df.columns if c not in (*first, run_date)]
    latest = Window.partitionBy(run_date, "_key").orderBy(*[F.desc_nulls_last(c) for c in order])
    ranked = df.withColumn("_key", null_if_missing(key)).withColumn("_place", F.row_number().over(latest))
    return ranked.where("_place = 1").select(df.columns)
