"""Active accounts estimated from daily sketches, against exact counts."""

import datetime
from pathlib import Path

import pytest

from tallyframe.operators.conform import date_orders
from tallyframe.plans import activity
from tallyframe.plans.ledger import typed_postings


def test_estimates_are_close_to_exact_counts(spark, data_root):
    data = f"{data_root}/sf0.01"
    active: dict = {}
    for r in typed_postings(spark, data).collect():
        active.setdefault(r.oper_date, set()).update((r.credit_account_rk, r.debet_account_rk))
    found = activity.active_accounts_rolling(spark, data).collect()
    january = datetime.date(2018, 1, 1)
    assert sorted(r.on_date for r in found) == [january + datetime.timedelta(days=i) for i in range(31)]
    for r in found:
        days = [r.on_date - datetime.timedelta(days=i) for i in range(31)]
        week, month = (len(set().union(*(active.get(d, set()) for d in ds))) for ds in (days[:7], [d for d in days if d >= january]))
        assert r.active_7_days == pytest.approx(week, rel=0.05) and r.active_month == pytest.approx(month, rel=0.05)


def test_further_days_leave_others_alone_and_repeats_change_nothing(spark, tmp_path):
    table = str(tmp_path / "days")
    postings = lambda *rows: spark.createDataFrame(rows, "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double")
    first, second = datetime.date(2018, 1, 1), datetime.date(2018, 1, 9)
    activity.add_postings(spark, table, postings((first, 1, 2, None, 1.0), (first, 2, 3, 1.0, 1.0)))
    files = lambda: {f for f in Path(table).rglob("on_date=2018-01-01/*.parquet")}
    before = files()
    for _ in range(2):
        activity.add_postings(spark, table, postings((second, 4, 4, 1.0, 1.0)))
    activity.add_postings(spark, table, postings((second, 5, 4, 1.0, 1.0)))
    assert files() == before
    counts = {r.on_date.day: tuple(r)[1:] for r in activity.rolling_counts(spark.read.parquet(table), "2018-01-01", "2018-01-10").collect()}
    assert (counts[1], counts[7], counts[8], counts[9]) == ((3, 3), (3, 3), (0, 3), (2, 5))


def test_ambiguous_dates_are_decided_by_the_others(spark):
    orders = lambda *texts: tuple(date_orders(spark.createDataFrame([(t, None) for t in texts], "a string, b string"), ["a", "b"]).first())
    assert orders("03-04-2018", " 13.4.2018 ", "4/3/2018", None, "", "1-2/2018") == ("dmy", 3, 1)
    assert orders("03-04-2018") == ("dmy,mdy", 1, 0)
    assert orders("2018-02-30", "x") == (None, 0, 2)
    assert orders() == (None, 0, 0)
