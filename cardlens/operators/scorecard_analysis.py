"""How the two scorecards differ: by score band, against thresholds and targets, beyond chance and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.rounding import half_up_ratio
from cardlens.operators.metrics import DIMENSIONS, KPI_NAMES, VERSIONS, kpi_columns, kpi_sums, summed_again

_EXACT = "decimal(38,4)"


def _difference(a: str, b: str) -> Column:
    """``a - b``, exact on values that are already rounded."""
    return (F.col(a).cast(_EXACT) - F.col(b).cast(_EXACT)).cast("double")


def score_band(width: int = 50) -> Column:
    """The greatest multiple of ``width`` that isn't above the bureau score."""
    return F.col("bureau_score") - F.pmod("bureau_score", F.lit(width).cast("bigint"))


def score_band_comparison(fact: DataFrame, width: int = 50) -> DataFrame:
    """Approval, activation and default rates per run date, version and bureau-score band.

    A band is named by its lower end, the greatest multiple of ``width`` that isn't
    above the score.  Missing scores form a band of their own.
    """
    band = score_band(width)
    keys = ["run_date", "scorecard_version", "score_band"]
    return (
        fact.groupBy(F.col("_run_date").alias("run_date"), "scorecard_version", band.alias("score_band"))
        .agg(*kpi_sums())
        .select(*keys, *kpi_columns())
        .select(*keys, "total_applications", "approval_rate_pct", "activation_rate_pct", "default_rate_pct")
    )


def approval_threshold_check(apps: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Approved applications that scored below their scorecard's approval threshold, per run date and version.

    Only versions that the reference table names count.  A missing score isn't below the threshold.
    """
    known = scorecards.select("scorecard_version", F.col("approval_threshold").cast("bigint"))
    found = apps.where("decision = 'approved'").join(known, "scorecard_version")
    return (
        found.groupBy(F.col("_run_date").alias("run_date"), "scorecard_version", "approval_threshold")
        .agg(
            F.count("*").alias("n_approved"),
            F.count_if(F.col("bureau_score") < F.col("approval_threshold")).alias("n_below"),
        )
        .withColumn("below_threshold_pct", half_up_ratio(F.col("n_below") * 100, "n_approved", 2))
    )


def target_attainment(fact: DataFrame, scorecards: DataFrame, segments: DataFrame) -> DataFrame:
    """Actual approval and default rates beside the targets of each scorecard and segment, per run date.

    Codes match exactly; fact rows without a reference code give no row.
    """
    targets = scorecards.select(
        F.lit("scorecard_version").alias("dimension"),
        F.col("scorecard_version").alias("code"),
        F.col("target_approval_rate").alias("approval_rate"),
        F.col("expected_default_rate").alias("default_rate"),
    ).unionByName(
        segments.select(
            F.lit("segment").alias("dimension"),
            F.col("segment_code").alias("code"),
            F.col("target_approval_rate").alias("approval_rate"),
            F.lit(None).cast("double").alias("default_rate"),
        )
    )
    codes = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("code")) for d in ("scorecard_version", "segment")]
    actual = (
        fact.groupBy("_run_date", "scorecard_version", "segment")
        .agg(*kpi_sums())
        .withColumn("_code", F.explode(F.array(*codes)))
        .groupBy(F.col("_run_date").alias("run_date"), "_code.dimension", "_code.code")
        .agg(*summed_again())
        .select("run_date", "dimension", "code", *kpi_columns())
    )
    measures = [
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_pct").alias("actual_pct"), F.col(m).alias("target"))
        for m in ("approval_rate", "default_rate")
    ]
    return (
        actual.join(targets, ["dimension", "code"])
        .withColumn("_m", F.explode(F.array(*measures)))
        .where("not (dimension = 'segment' and _m.measure = 'default_rate')")
        .withColumn("target_pct", F.round(F.col("_m.target").cast("decimal(30,15)") * 100, 2).cast("double"))
        .withColumn("actual_pct", F.col("_m.actual_pct"))
        .select(
            "run_date",
            "dimension",
            "code",
            "_m.measure",
            F.col("total_applications").alias("n_applications"),
            "actual_pct",
            "target_pct",
            _difference("actual_pct", "target_pct").alias("gap_pct"),
        )
    )


def delinquency_roll_rates(delinquency: DataFrame) -> DataFrame:
    """How accounts move between days-past-due levels from one snapshot to their next, with each move's share.

    An account has one snapshot per run date, so its history stays small.
    """
    by_date = Window.partitionBy("account_id").orderBy("_run_date")
    moves = (
        delinquency.where(F.col("account_id").isNotNull())
        .withColumn("_next", F.lead(F.struct("days_past_due")).over(by_date))
        .where(F.col("_next").isNotNull())
        .groupBy(F.col("days_past_due").alias("from_days"), F.col("_next.days_past_due").alias("to_days"))
        .agg(F.count("*").alias("n_transitions"))
    )
    all_from = F.sum("n_transitions").over(Window.partitionBy("from_days"))
    return moves.withColumn("share_pct", half_up_ratio(F.col("n_transitions") * 100, all_from, 2))


def score_discrimination(rows: DataFrame) -> DataFrame:
    """How well the bureau score tells defaulting from good accounts, per scorecard version.

    ``rows`` is the fact with one row per application.  ``auc`` is the share of (good, bad)
    pairs in which the good row scores higher, ties counting half; ``gini`` is
    ``2 auc - 1``; ``ks`` is the greatest gap between the two score distributions.
    Rows are counted per score first, so no pair is ever formed.
    """
    bad = F.coalesce(F.col("default_flag") == 1, F.lit(False))
    by_score = (
        rows.where(F.col("account_id").isNotNull() & F.col("bureau_score").isNotNull())
        .groupBy("scorecard_version", "bureau_score")
        .agg(F.count_if(~bad).alias("good"), F.count_if(bad).alias("bad"))
    )
    whole = Window.partitionBy("scorecard_version")
    so_far = whole.orderBy("bureau_score")

    def share(kind: str) -> Column:
        return F.sum(kind).over(so_far) / F.nullif(F.sum(kind).over(whole), F.lit(0).cast("bigint"))

    good = F.col("good").cast("decimal(38,0)")
    below = (F.sum("bad").over(so_far) * 2 - F.col("bad")).cast("decimal(38,0)")
    sums = (
        by_score.select("scorecard_version", "good", "bad", (good * below).alias("wins"), F.abs(share("bad") - share("good")).alias("gap"))
        .groupBy("scorecard_version")
        .agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"), F.sum("wins").cast("double").alias("wins"), F.max("gap").alias("ks"))
    )
    pairs = F.nullif(2.0 * F.col("n_good") * F.col("n_bad"), F.lit(0.0))
    return sums.withColumn("auc", F.col("wins") / pairs).select(
        "scorecard_version", "n_good", "n_bad", "auc", (2 * F.col("auc") - 1).alias("gini"), "ks"
    )


#: Each measured rate with the columns of ``outcome_counts`` that it divides: hits by rows.
MEASURES = {"approval": ("approved", "n"), "activation": ("active", "approved"), "default": ("defaulted", "n")}


def outcome_counts(rows: DataFrame, group: list[Column | str]) -> DataFrame:
    """Applications of the two scorecards per version and ``group``: all, approved, approved with an account, and in default."""
    approved = F.coalesce(F.col("decision") == "approved", F.lit(False))
    active = F.coalesce(F.col("activated_flag") == 1, F.lit(False))
    return (
        rows.where(F.col("scorecard_version").isin(VERSIONS))
        .groupBy("scorecard_version", *group)
        .agg(
            F.count("*").alias("n"),
            F.count_if(approved).alias("approved"),
            F.count_if(approved & active).alias("active"),
            F.count_if(F.col("default_flag") == 1).alias("defaulted"),
        )
    )


def scorecard_significance(rows: DataFrame) -> DataFrame:
    """Whether pilot and existing scorecard differ by more than chance, overall and per report group.

    ``rows`` is the fact with one row per application.  Each measure's two rates are
    compared by a z test with pooled variance; from 1.96 on, the difference is significant.
    """
    group = ["product", "channel", "segment"]
    counts = outcome_counts(rows, group)
    levels = [
        F.struct(F.lit(False).alias("is_total"), *group),
        F.struct(F.lit(True).alias("is_total"), *[F.lit(None).cast("string").alias(c) for c in group]),
    ]
    measures = [
        F.struct(F.lit(name).alias("measure"), F.col(of).alias("n"), F.col(hits).alias("k"))
        for name, (hits, of) in MEASURES.items()
    ]
    sides = counts.select("scorecard_version", F.explode(F.array(*measures)).alias("m"), F.array(*levels).alias("levels")).select(
        "scorecard_version", "m.*", F.explode("levels").alias("level")
    )

    def of(version: str, count: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("scorecard_version") == version, F.col(count))), F.lit(0)).alias(f"{version}_{count}")

    table = sides.groupBy("measure", "level").agg(*[of(v, c) for v in VERSIONS for c in ("n", "k")])

    def known(count: str) -> Column:
        return F.nullif(F.col(count), F.lit(0).cast("bigint"))

    share = (F.col("existing_k") + F.col("pilot_k")) / F.nullif(F.col("existing_n") + F.col("pilot_n"), F.lit(0).cast("bigint"))
    spread = F.sqrt(share * (1 - share) * (1 / known("existing_n") + 1 / known("pilot_n")))
    return (
        table.withColumns({f"{v}_rate": F.col(f"{v}_k") / known(f"{v}_n") for v in VERSIONS})
        .withColumn("difference", F.col("pilot_rate") - F.col("existing_rate"))
        .withColumn("z_score", F.col("difference") / F.nullif(spread, F.lit(0.0)))
        .select(
            "measure", "level.*", "existing_n", "pilot_n", "existing_rate", "pilot_rate", "difference", "z_score",
            (F.abs("z_score") >= 1.96).alias("significant"),
        )
    )


def report_revisions(first: DataFrame, final: DataFrame) -> DataFrame:
    """KPIs of two comparison reports that differ, one row each; a group that one report lacks has null there."""
    keys = ["run_date", *DIMENSIONS, "kpi"]

    def long(report: DataFrame, name: str) -> DataFrame:
        kpis = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias(name)) for k in KPI_NAMES])
        return report.select("run_date", *DIMENSIONS, F.explode(kpis).alias("k")).select("run_date", *DIMENSIONS, "k.*")

    both = long(first, "first_value").unionByName(long(final, "final_value"), allowMissingColumns=True)
    return (
        both.groupBy(*keys)
        .agg(F.max("first_value").alias("first_value"), F.max("final_value").alias("final_value"))
        .where(~F.col("first_value").eqNullSafe(F.col("final_value")))
        .withColumn("difference", _difference("final_value", "first_value"))
    )
