"""Drop folders and report files, given with and without a scheme."""

import json

import pytest
from cardlens.sources.csv_drop import scan_summary


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_drop_folder(spark, tmp_path, scheme):
    wide = [f"column_{i}" for i in range(9000)]  # a header of over 64 KiB
    files = {
        "b 1/accounts.csv": 'account_id,"a, b"\n1,"x ""y"""\n2,\n',
        "b 1/payments.csv": "payment_id,amount\n",
        "b2/accounts.csv": ",".join(wide) + "\n" + "," * 8999 + "z\n",
        "b2/payments.csv": "",
    }
    for name, text in files.items():
        (tmp_path / "2026-02-01" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "2026-02-01" / name).write_text(text)
    got = {(r.batch_id, r.feed): (r.n_rows, r["columns"]) for r in scan_summary(spark, scheme + str(tmp_path)).collect()}
    assert got == {
        ("b 1", "accounts"): (2, ["account_id", "a, b"]),
        ("b 1", "payments"): (0, ["payment_id", "amount"]),
        ("b2", "accounts"): (1, wide),
    }
