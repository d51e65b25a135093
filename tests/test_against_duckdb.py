"""Spark plans against the same results stated as DuckDB SQL, on sf0.01 and on the odd tables."""

import os

import pytest

from cardlens.operators import duckdb_sql as Q
from cardlens.plans import jobs
from tests.compare import assert_same, duck

CHECKED = [
    "cast_lenient", "stamp_lineage", "dedup_latest",
    "clean_applications", "clean_accounts", "clean_transactions", "clean_payments", "clean_delinquency",
    "join_accounts", "transaction_summary", "payment_summary", "delinquency_summary",
    "application_performance", "fill_defaults", "activation_flags", "payment_ratio",
    "scorecard_comparison", "configured_metrics", "scorecard_metrics", "scorecard_slices",
    "scorecard_side_by_side", "scorecard_period_summary",
    "avg_transaction_frequency", "payment_consistency_rate", "delinquency_severity_score",
    "fact_row_inflation", "application_performance_window_30d", "application_performance_as_of",
    "application_performance_one_row", "run_ledger",
    "score_band_comparison", "approval_threshold_check", "target_attainment", "delinquency_roll_rates",
    "score_discrimination", "load_reconciliation",
]


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def cons(data_dir):
    return {f: duck(f) for f in _folders(data_dir)}


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_duckdb(spark, data_dir, cons, name):
    for folder, con in cons.items():
        df = getattr(jobs, name)(spark, folder)
        assert_same(df, con, getattr(Q, name.upper()))
