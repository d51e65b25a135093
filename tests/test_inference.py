"""Inference on scorecards, payment allocation and account overlap: known answers and plain versions, over made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.operators import activity, scorecard_inference as inference
from cardlens.operators.allocation import payment_allocation
from cardlens.operators.metrics import Metric, MetricColumnError, configured_metrics

FACT = (
    "application_id string, scorecard_version string, decision string, bureau_score long, product string, channel string, segment string, "
    "account_id string, activation_date date, activated_flag long, txn_amount_30d double, pmt_amount_30d double, default_flag long, _run_date date"
)
DAY = dt.date(2026, 2, 1)


def application(i, version, day=0, decision="approved", score=700, product="gold", account=True, spend=0.0, paid=0.0, default=0):
    run_date = DAY + dt.timedelta(day)
    return (f"{i}", version, decision, score, product, "online", None, f"a{i}" if account else None, run_date, int(account), spend, paid, default, run_date)


def test_like_for_like_removes_a_made_up_bias(spark):
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        good = rng.random() < 0.5  # half the applicants score high; approval depends on that alone
        pilot = rng.random() < (0.8 if good else 0.3)  # but the pilot mostly gets those
        rows.append(application(i, "pilot" if pilot else "existing", score=720 if good else 610, decision="approved" if rng.random() < (0.9 if good else 0.3) else "declined"))
    rows += [application(i, "pilot", product="only pilot", decision="declined") for i in range(500)] + [application(1, "other")]
    found = {r.measure: r for r in inference.scorecard_like_for_like(spark.createDataFrame(rows, FACT)).collect()}
    r = found["approval"]
    assert (r.existing_n, r.pilot_n) == tuple(sum(x[1] == v for x in rows) for v in ("existing", "pilot"))
    assert abs(r.existing_rate - r.pilot_rate) > 0.1 and abs(r.existing_adjusted - r.pilot_adjusted) < 0.04
    empty = inference.scorecard_like_for_like(spark.createDataFrame([], FACT)).collect()
    assert len(empty) == 3 and all(r.existing_n == 0 and r.pilot_adjusted is None for r in empty)


def test_weights_balance_every_category():
    rng = np.random.default_rng(1)
    codes = np.array([(a, b, c) for a in range(4) for b in range(3) for c in range(2)])
    existing, pilot = rng.integers(0, 50, (2, len(codes)))
    pilot[codes[:, 0] == 3] = 0  # a category that one version lacks
    p = inference.pilot_probability(codes, existing, pilot)
    assert np.isnan(p[codes[:, 0] == 3]).all()
    old, new = np.nan_to_num(p) * existing, np.nan_to_num(1 - p) * pilot
    for column in codes.T:
        for value in set(column):
            assert old[column == value].sum() / old.sum() == pytest.approx(new[column == value].sum() / new.sum(), abs=1e-9)


@pytest.mark.parametrize("block", [inference.BLOCK, 100])
def test_intervals_match_resampled_means(spark, block, monkeypatch):
    monkeypatch.setattr(inference, "BLOCK", block)
    rng = np.random.default_rng(7)
    amounts = np.append(np.round(rng.exponential(200, 600), 2), 90_000.0)  # one account spends far more than all others
    rows = [application(i, "pilot", spend=float(a), paid=12.34) for i, a in enumerate(amounts)] + [application(-1, "pilot", account=False)]
    found = {r.measure: r for r in inference.spend_payment_intervals(spark.createDataFrame(rows, FACT).repartition(3)).collect()}
    means = amounts[rng.integers(0, len(amounts), (20_000, len(amounts)))].mean(axis=1)
    for bound, low, high in (("lower", 1.5, 3.5), ("upper", 96.5, 98.5)):
        assert np.percentile(means, low) <= found["spend"][bound] <= np.percentile(means, high)
    assert found["spend"].n_accounts == 601 and found["spend"].mean_amount == pytest.approx(amounts.mean())
    assert found["payment"].lower == found["payment"].mean_amount == found["payment"].upper == 12.34


def test_change_point(spark):
    rows = [application(100 * d + i, "pilot", day=d, decision="approved" if i < (50 if d < 6 else 80) else "declined", account=False) for d in range(10) for i in range(100)]
    rows += [application(9000 + 10 * d + i, "existing", day=d, decision="declined" if i else "approved", account=False) for d in range(5) for i in range(10)]
    found = {(r.scorecard_version, r.measure): r for r in inference.kpi_change_points(spark.createDataFrame(rows, FACT)).collect()}
    r = found["pilot", "approval"]
    assert (r.change_date, r.rate_before, r.rate_after, r.changed) == (DAY + dt.timedelta(6), 0.5, 0.8, True)
    assert r.z_score == pytest.approx(0.3 / (0.62 * 0.38 * (1 / 600 + 1 / 400)) ** 0.5)
    assert found["existing", "approval"].change_date == DAY + dt.timedelta(1) and not found["existing", "approval"].changed  # all equal: the earliest
    assert (found["pilot", "default"].change_date, found["pilot", "default"].changed) == (None, False)


def test_survival_by_hand(spark):
    rows = spark.createDataFrame([application(i, "pilot") for i in range(6)] + [application(9, None), application(7, "pilot", account=False)], FACT)
    at = lambda d: DAY + dt.timedelta(d)
    snapshots = [("a0", 1, at(5)), ("a0", 0, at(2)), ("a0", 1, at(8)), ("a1", 0, at(5)), ("a2", 1, at(9)), ("a3", 0, at(9)), ("a4", 0, at(-1)), ("a9", 1, at(0))]
    seen = spark.createDataFrame(snapshots, "account_id string, default_flag long, _run_date date")
    found = sorted(map(tuple, inference.default_survival(rows, seen).collect()), key=str)
    assert found == [("pilot", 5, 4, 1, 1, 0.75), ("pilot", 9, 2, 1, 1, 0.375), (None, 0, 1, 1, 0, 0.0)] or set(found) == {
        ("pilot", 5, 4, 1, 1, 0.75), ("pilot", 9, 2, 1, 1, 0.375), (None, 0, 1, 1, 0, 0.0)}


def test_swap_set_by_hand(spark):
    scores = [(650, 0), (650, 1), (620, 0), (500, 1), (None, 1), (640, 0)]
    rows = spark.createDataFrame([application(i, "x", score=s, default=d, account=s != 620) for i, (s, d) in enumerate(scores)], FACT)
    limits = spark.createDataFrame([("existing", 650), ("pilot", 620)], "scorecard_version string, approval_threshold long")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in inference.scorecard_swap_set(rows, limits).collect()}
    assert found == {(True, True): (2, 2, 2, 1, 50.0), (False, True): (2, 2, 1, 0, 0.0), (False, False): (1, 1, 1, 1, 100.0)}


def plain_allocation(purchases, payments):
    """Row by row: each payment pays the oldest purchases that are still open."""
    out, late = [], dt.date.max
    for account in {r[1] for r in purchases + payments}:
        order = lambda rows: [[r[0], r[2], round(r[3] * 100)] for r in sorted(rows, key=lambda r: (r[2] or late, r[0])) if r[1] == account]
        owed, paid = order(purchases), order(payments)
        while owed and paid:
            money = min(owed[0][2], paid[0][2])
            dates = owed[0][1], paid[0][1]
            out.append((account, owed[0][0], paid[0][0], money / 100, (dates[1] - dates[0]).days if all(dates) else None))
            for side in (owed, paid):
                side[0][2] -= money
                if not side[0][2]:
                    side.pop(0)
        out += [(account, i, None, c / 100, None) for i, _, c in owed] + [(account, None, i, c / 100, None) for i, _, c in paid]
    return out


def test_payments_pay_the_oldest_purchases(spark):
    rng = random.Random(8)

    def rows(kind, n):  # account "hot" has most rows
        day = lambda: rng.choice([None, *(DAY + dt.timedelta(d) for d in range(9))])
        return [(f"{kind}{i}", rng.choice(["hot"] * 9 + ["b", "c", f"only {kind}"]), day(), rng.choice([1.0, 2.5, 10.01, 99.99])) for i in range(n)]

    purchases, payments = rows("t", 300), rows("p", 250)
    odd = [(None, "b", DAY, 5.0), ("x", None, DAY, 5.0), ("y", "b", DAY, -5.0), ("z", "b", DAY, None)]

    def clean(rows, key, date):
        current = spark.createDataFrame([(*r, DAY) for r in rows + odd] , f"{key} string, account_id string, {date} date, amount double, _run_date date")
        return current.unionByName(current.limit(40).withColumns({"_run_date": F.lit(DAY - dt.timedelta(1)), "amount": F.lit(1e6)})).repartition(3)

    found = payment_allocation(clean(purchases, "transaction_id", "transaction_date"), clean(payments, "payment_id", "payment_date")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_allocation(purchases, payments), key=str)


def test_account_overlap_of_any_periods(spark):
    rng, seen = random.Random(2), defaultdict(set)
    rows = []
    for i in range(30_000):
        account, day = f"a{rng.randrange(20_000)}", DAY + dt.timedelta(rng.randrange(20))
        seen[day].add(account)
        rows.append((account, day))
    days = activity.daily_activity(spark.createDataFrame([*rows, (None, DAY), ("x", None)], "account_id string, transaction_date date"))
    span = lambda a, b: (DAY + dt.timedelta(a), DAY + dt.timedelta(b))
    asked = [(span(0, 6), span(7, 13)), (span(0, 0), span(3, 19)), (span(2, 9), span(5, 12))]
    found = {(r.first_start, r.second_start): r for r in activity.active_account_overlap(days, asked).collect()}
    for pair in asked:
        one, two = (set().union(*(seen[d] for d in seen if p[0] <= d <= p[1])) for p in pair)
        r = found[pair[0][0], pair[1][0]]
        assert abs(r.accounts_either - len(one | two)) <= 0.02 * len(one | two) and abs(r.accounts_both - len(one & two)) <= 0.02 * len(one | two)
    assert len(activity.pairs_of_weeks(days)) == 6


def test_a_metric_that_fails_is_named(spark):
    rows = spark.createDataFrame([application(1, "pilot")], FACT)
    with pytest.raises(MetricColumnError, match="'odd one'"):
        configured_metrics(rows, [Metric("fine", "COUNT(*)"), Metric("odd one", "SUM(no_such_column)")])
