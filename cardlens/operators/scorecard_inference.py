"""What the scorecards' figures are worth: like-for-like rates, intervals, changes, time to default, swapped decisions.

Each function but ``default_survival`` takes the fact with one row per application.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.rounding import cents_from_double, half_up_ratio
from cardlens.operators.metrics import VERSIONS
from cardlens.operators.scorecard_analysis import MEASURES, outcome_counts, score_band

#: Resampled means behind each interval.  Their 2.5 percent point lies between the true 1.5 and 3.5
#: percent points in all but about 1 in 30,000 cases.
DRAWS = 4096
#: Rows that are resampled together.
BLOCK = 10_000
#: A change counts from this many standard errors on; more than usual, as the date is chosen among many.
CHANGED = 3.5


# --- like for like -------------------------------------------------------------

def pilot_probability(codes: np.ndarray, existing: np.ndarray, pilot: np.ndarray) -> np.ndarray:
    """The probability of ``pilot`` per cell under a logistic model with one term per category, without penalty.

    ``codes`` holds each cell's category in each column, the other two its rows of either
    version.  Cells of a category that only one version has get NaN: no finite term fits them.
    """
    shared = np.ones(len(codes), bool)
    while True:
        one_sided = np.zeros(len(codes), bool)
        for column in codes.T:
            for counts in (existing, pilot):
                one_sided |= np.bincount(column, np.where(shared, counts, 0))[column] == 0
        if not (shared & one_sided).any():
            break
        shared &= ~one_sided
    p = np.full(len(codes), np.nan)
    if shared.any():
        used = codes[shared]
        x = np.hstack([np.ones((len(used), 1)), *[(c[:, None] == np.unique(c)[None, :]).astype(float) for c in used.T]])
        k, n, terms = pilot[shared].astype(float), (existing + pilot)[shared].astype(float), np.zeros(x.shape[1])
        for _ in range(100):
            q = 1 / (1 + np.exp(-np.clip(x @ terms, -500, 500)))
            step = np.linalg.pinv((x * (n * q * (1 - q))[:, None]).T @ x, hermitian=True) @ (x.T @ (k - n * q))
            terms += step * min(1, 5 / max(np.abs(step).max(), 1e-300))
            if np.abs(step).max() < 1e-12:
                break
        p[shared] = 1 / (1 + np.exp(-np.clip(x @ terms, -500, 500)))
    return p


def scorecard_like_for_like(rows: DataFrame) -> DataFrame:
    """The scorecards' rates as they are, and as if both had received the same mix of applicants.

    Applications are alike in product, channel, segment and score band.  Each is weighted by how likely
    one with these traits went to the other scorecard (overlap weights), after which every trait has the same share on both
    sides.  The model sees counts per combination of traits, so its input doesn't grow with the number of applications.
    """
    traits = ["product", "channel", "segment", "score_band"]
    banded = rows.withColumn("score_band", score_band())
    cells = outcome_counts(banded, traits).toPandas()
    counts, found = ["n", "approved", "active", "defaulted"], [(m, 0, 0, None, None, None, None) for m in MEASURES]
    if len(cells):
        found = []
        keys = cells[traits].astype(object).where(cells[traits].notna(), None)
        codes = np.column_stack([pd.factorize(keys[t], use_na_sentinel=False)[0] for t in traits])
        cell_codes, cell = np.unique(codes, axis=0, return_inverse=True)
        side = {v: {c: np.bincount(cell.ravel(), np.where(cells["scorecard_version"] == v, cells[c], 0), len(cell_codes)) for c in counts} for v in VERSIONS}
        p = pilot_probability(cell_codes, side["existing"]["n"], side["pilot"]["n"])
        weights = {"existing": np.nan_to_num(p), "pilot": np.nan_to_num(1 - p)}
        share = lambda k, n: float(k / n) if n > 1e-9 else None
        for measure, (hits, of) in MEASURES.items():
            row = [int(side[v][of].sum()) for v in VERSIONS]
            row += [share(side[v][hits].sum(), side[v][of].sum()) for v in VERSIONS]
            row += [share(weights[v] @ side[v][hits], weights[v] @ side[v][of]) for v in VERSIONS]
            found.append((measure, *row))
    return rows.sparkSession.createDataFrame(
        found,
        "measure string, existing_n bigint, pilot_n bigint, existing_rate double, pilot_rate double, existing_adjusted double, pilot_adjusted double",
    )


# --- intervals -------------------------------------------------------------------

def spend_payment_intervals(rows: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Mean spend and payments of activated applications per scorecard, with the interval that resampling gives 95 percent of such means.

    Rows are dealt into blocks of about BLOCK by a hash, and each block draws from its own: exactly as many as it has if it is
    the only one, else a Poisson number.  Amounts are whole cents and seeds come from the blocks, so results don't depend on row order.
    """
    used = rows.where(F.col("scorecard_version").isin(VERSIONS) & (F.col("activated_flag") == 1)).select(
        "scorecard_version",
        F.xxhash64("_run_date", "application_id").alias("id"),
        cents_from_double("txn_amount_30d").cast("bigint").alias("spend"),
        cents_from_double("pmt_amount_30d").cast("bigint").alias("payment"),
    )
    sizes = {r["scorecard_version"]: r["count"] for r in used.groupBy("scorecard_version").count().collect()}
    blocks = {v: -(-n // BLOCK) for v, n in sizes.items()}
    n_blocks = F.lit(1)
    for v, n in blocks.items():
        n_blocks = F.when(F.col("scorecard_version") == v, n).otherwise(n_blocks)

    def resample(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["id", "spend", "payment"])
        version, number = block["scorecard_version"].iloc[0], int(block["block"].iloc[0])
        rng = np.random.default_rng([VERSIONS.index(version), number])
        amounts, n = block[["spend", "payment"]].to_numpy(np.int64), len(block)
        taken = np.full(draws, n) if blocks[version] == 1 else rng.poisson(n, draws)
        sums = np.array([amounts[rng.integers(0, n, k)].sum(axis=0) for k in taken])
        return pd.DataFrame({"scorecard_version": version, "draw": range(draws), "n": taken, "spend": sums[:, 0], "payment": sums[:, 1]})

    means = (
        used.withColumn("block", F.pmod("id", n_blocks))
        .groupBy("scorecard_version", "block")
        .applyInPandas(resample, "scorecard_version string, draw int, n bigint, spend bigint, payment bigint")
        .groupBy("scorecard_version", "draw")
        .agg(*[F.sum(c).alias(c) for c in ("n", "spend", "payment")])
    )

    def long(df: DataFrame) -> DataFrame:
        mean = lambda m: F.struct(F.lit(m).alias("measure"), (F.col(m) / F.col("n") / 100).alias("mean"))
        return df.select("scorecard_version", "n", F.explode(F.array(mean("spend"), mean("payment"))).alias("m")).select("scorecard_version", "n", "m.*")

    bounds = long(means).groupBy("scorecard_version", "measure").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("p"))
    whole = used.groupBy("scorecard_version").agg(F.count("*").alias("n"), F.sum("spend").alias("spend"), F.sum("payment").alias("payment"))
    return long(whole).join(bounds, ["scorecard_version", "measure"]).select(
        "scorecard_version", "measure", F.col("n").alias("n_accounts"), F.col("mean").alias("mean_amount"), F.col("p")[0].alias("lower"), F.col("p")[1].alias("upper")
    )


# --- changes ---------------------------------------------------------------------

def kpi_change_points(rows: DataFrame) -> DataFrame:
    """The run date that best splits each scorecard's approval, activation and default rate in two, and whether the rate changed there.

    ``z_score`` compares the rates before the date and from it on; without any difference to see, it and the date are null.
    """
    hits = [F.struct(F.lit(m).alias("measure"), F.col(k).alias("k"), F.col(n).alias("n")) for m, (k, n) in MEASURES.items()]
    keys = ["scorecard_version", "measure"]
    daily = outcome_counts(rows, ["_run_date"]).select("scorecard_version", "_run_date", F.explode(F.array(*hits)).alias("m"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_run_date").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select("scorecard_version", "_run_date", "m.*").where("n > 0").select(
        *keys, "_run_date", *[F.sum(c).over(w).alias(a) for a, c, w in (("k0", "k", earlier), ("n0", "n", earlier), ("ks", "k", whole), ("ns", "n", whole))]
    )
    before, after, p = F.col("k0") / F.col("n0"), (F.col("ks") - F.col("k0")) / (F.col("ns") - F.col("n0")), F.col("ks") / F.col("ns")
    spread = F.sqrt(p * (1 - p) * (1 / F.col("n0") + 1 / (F.col("ns") - F.col("n0"))))
    z = F.when(F.col("n0").isNotNull() & (F.col("ks") > 0) & (F.col("ks") < F.col("ns")), (after - before) / spread)
    splits = split.withColumns({"rate_before": before, "rate_after": after, "z_score": z})
    best = Window.partitionBy(*keys).orderBy(F.abs("z_score").desc_nulls_last(), "_run_date")
    known = lambda c: F.when(F.col("z_score").isNotNull(), F.col(c))
    return splits.withColumn("place", F.row_number().over(best)).where("place = 1").select(
        *keys,
        known("_run_date").alias("change_date"),
        known("rate_before").alias("rate_before"),
        known("rate_after").alias("rate_after"),
        "z_score",
        F.coalesce(F.abs("z_score") >= CHANGED, F.lit(False)).alias("changed"),
    )


# --- time to default ----------------------------------------------------------------

def default_survival(rows: DataFrame, delinquency: DataFrame) -> DataFrame:
    """Share of accounts not yet in default by days since activation, per scorecard version (Kaplan-Meier).

    An account counts until its first delinquency snapshot in default, or else until its last one, from where on nothing is known.
    """
    defaulted = F.min(F.when(F.col("default_flag") == 1, F.col("_run_date")))
    ends = (
        delinquency.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(defaulted.alias("defaulted"), F.max("_run_date").alias("seen"))
    )
    days = F.datediff(F.coalesce("defaulted", "seen"), "activation_date").cast("bigint")
    ended = (
        rows.join(ends, "account_id")
        .groupBy("scorecard_version", days.alias("days"))
        .agg(F.count("defaulted").alias("n_defaults"), F.count_if(F.col("defaulted").isNull()).alias("n_still_good"))
        .where("days >= 0")
    )
    version = Window.partitionBy("scorecard_version")
    later = version.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = version.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = ended.withColumn("n_at_risk", F.sum(F.col("n_defaults") + F.col("n_still_good")).over(later))
    left = F.product(1 - F.col("n_defaults") / F.col("n_at_risk")).over(so_far)
    return at_risk.select("scorecard_version", "days", "n_at_risk", "n_defaults", "n_still_good", left.alias("survival"))


# --- swapped decisions ----------------------------------------------------------------

def scorecard_swap_set(rows: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Applications by which of the two scorecards' thresholds their bureau score meets, and how those with an account performed."""
    thresholds = {r[0]: r[1] for r in scorecards.select("scorecard_version", "approval_threshold").collect()}  # one row per scorecard

    def accepts(version: str) -> Column:
        return (F.col("bureau_score") >= F.lit(thresholds.get(version))).alias(f"{version}_accepts")

    has_account = F.col("account_id").isNotNull()
    found = rows.where(F.col("bureau_score").isNotNull()).groupBy(*[accepts(v) for v in VERSIONS]).agg(
        F.count("*").alias("n_applications"),
        F.count_if(F.col("decision") == "approved").alias("n_approved"),
        F.count_if(has_account).alias("n_accounts"),
        F.count_if(has_account & (F.col("default_flag") == 1)).alias("n_defaults"),
    )
    return found.withColumn("default_rate_pct", half_up_ratio(F.col("n_defaults") * 100, "n_accounts", 2))
