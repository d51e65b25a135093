"""Drift of loads against a plain version, on made-up loads."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlens.operators.drift import load_drift


def stability(own, earlier, of):
    p, q = Counter(map(of, own)), Counter(map(of, earlier))
    shares = [(max(p[b] / len(own), 1e-4), max(q[b] / len(earlier), 1e-4)) for b in p | q]
    return sum((a - b) * math.log(a / b) for a, b in shares)


def tenth(earlier):
    known = sorted(v for v in earlier if v is not None)
    limits = [known[-(-k * len(known) // 10) - 1] for k in range(1, 10)] if known else []
    return lambda v: None if v is None else next((k for k, limit in enumerate(limits, 1) if v <= limit), 10)


def test_drift_of_loads(spark):
    rng = random.Random(3)
    loads = {f"b{i}": [(rng.choice(["x", "y", "NA", None]), rng.choice([None, 7.0, 0.0, round(rng.gauss(0, 300), 2)])) for _ in range(150)] for i in range(5)}
    loads["b1"] = [("x", None)] * 3
    loads["b0"] = [("x", None)] * 120  # nothing known before the next loads
    loads["b5"] = [("new", rng.uniform(900, 1e6)) for _ in range(200)]
    start = dt.datetime(2026, 2, 1)
    rows = [(b, start + dt.timedelta(days=i), *r) for i, (b, found) in enumerate(loads.items()) for r in found]
    df = spark.createDataFrame(rows, "batch_id string, delivered_at timestamp, kind string, amount double")
    got = {(r.batch_id, r.column_name): r for r in load_drift(df, ["kind"], {"amount": F.col("amount")}).collect()}
    assert set(got) == {(b, c) for b in list(loads)[1:] for c in ("kind", "amount")}
    earlier = []
    for b, own in loads.items():
        if earlier:
            kind, amount = got[b, "kind"], got[b, "amount"]
            known = lambda t: None if t == "NA" else t
            assert (kind.n_rows, kind.n_earlier) == (len(own), len(earlier))
            assert kind.psi == pytest.approx(stability([r[0] for r in own], [r[0] for r in earlier], known))
            before = [r[1] for r in earlier]
            assert amount.psi == pytest.approx(stability([r[1] for r in own], before, tenth(before)))
            assert amount.drifted == (None if b == "b1" else amount.psi >= 0.25)
        earlier += own
    assert got["b5", "amount"].drifted and got["b5", "kind"].drifted
    assert load_drift(df.where("false"), ["kind"], {"amount": F.col("amount")}).count() == 0
