import re
from collections import Counter

import pytest
from tallyframe.plans import ledger


def test_form_101_splits_and_totals(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    report = ledger.form_101_report(spark, data_dir).collect()
    assert report
    for r in report:
        for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
            assert r[f"{m}_total"] == pytest.approx(r[f"{m}_local"] + r[f"{m}_foreign"], rel=1e-9, abs=1e-6)
    # Form 101 places turnover of accounts with a version valid that day.
    placed = {(r.account_rk, r.on_date) for r in ledger.account_day_calendar(spark, data_dir).collect()}
    turnover = ledger.account_turnover_daily(spark, data_dir).where("on_date between '2018-01-01' and '2018-01-31'")
    rows = [r for r in turnover.collect() if (r.account_rk, r.on_date) in placed]
    assert sum(r.turn_deb_total for r in report) == pytest.approx(sum(r.debet_amount_base for r in rows), rel=1e-9)
    assert sum(r.turn_cre_total for r in report) == pytest.approx(sum(r.credit_amount_base for r in rows), rel=1e-9)


def test_balance_moves_by_signed_turnover(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    daily = {(r.account_rk, r.on_date.isoformat()): r for r in ledger.account_balance_daily(spark, data_dir).collect()}
    turnover = ledger.account_turnover_daily(spark, data_dir).where("on_date between '2018-01-01' and '2018-01-31'")
    net = Counter()
    for r in turnover.collect():
        net[r.account_rk] += r.debet_amount - r.credit_amount
    checked = 0
    for (acc, day), end in daily.items():
        start = daily.get((acc, "2017-12-31"))
        if day != "2018-01-31" or start is None or end.char_type != start.char_type or end.char_type not in ("А", "П"):
            continue
        sign = 1 if end.char_type == "А" else -1
        assert end.balance_out - start.balance_out == pytest.approx(sign * net[acc], rel=1e-9, abs=1e-6)
        checked += 1
    assert checked > 100
