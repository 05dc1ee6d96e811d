"""Balances have a row per account and day; those days are written out last, not shuffled."""

import datetime as dt
import re

from tallyframe.operators.ledger import account_balance_daily, currency_revaluation, rate_calendar
from tallyframe.sources.storage import write_table

OPENING, LAST = "2017-12-31", "2018-01-05"


def day(n):
    return dt.date(2018, 1, n)


def tables(spark, folder):
    """One asset account that changes its currency, with turnover on a day between its versions."""

    def stored(name, rows, schema):
        return spark.read.parquet(write_table(spark.createDataFrame(rows, schema), f"{folder}/{name}"))

    postings = [(day(3), 2, 1, 10.0, 10.0), (day(5), 1, 2, 4.0, 4.0)]
    accounts = [(1, "40817", "А", 7, "840", day(1), day(2)), (1, "40817", "А", 8, "978", day(4), None)]
    since = dt.date(2017, 12, 1)
    return (
        stored("p", postings, "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double"),
        stored("s", [(dt.date(2017, 12, 31), 1, 100.0)], "on_date date, account_rk long, balance_out double"),
        stored("a", accounts, "account_rk long, account_number string, char_type string, currency_rk long, currency_code string, data_actual_date date, data_actual_end_date date"),
        stored("r", [(7, 2.0, since, None), (8, 3.0, since, day(4)), (8, 4.0, day(5), None)], "currency_rk long, reduced_cource double, data_actual_date date, data_actual_end_date date"),
    )


def shuffled_days(df, capsys):
    """Shuffles by account and day in the plan of ``df``, other than that of turnover by day and account."""
    capsys.readouterr()
    df.explain()
    return re.findall(r"hashpartitioning\(account_rk#\d+L?, on_date.*", capsys.readouterr().out)


def test_balances(spark, tmp_path, capsys):
    balances = account_balance_daily(*tables(spark, tmp_path), OPENING, LAST)
    rows = {r.on_date: (r.currency_rk, r.debet_amount, r.credit_amount_base, r.balance_out, r.balance_out_base) for r in balances.collect()}
    assert rows == {
        day(1): (7, 0.0, 0.0, 100.0, 200.0),
        day(2): (7, 0.0, 0.0, 100.0, 200.0),
        day(4): (8, 0.0, 0.0, 110.0, 330.0),
        day(5): (8, 0.0, 16.0, 106.0, 314.0),
    }
    assert not shuffled_days(balances, capsys)


def test_revaluation(spark, tmp_path, capsys):
    given = tables(spark, tmp_path)
    gains = currency_revaluation(account_balance_daily(*given, OPENING, LAST), rate_calendar(given[3], OPENING, LAST))
    assert [(r.on_date, r.position, r.revaluation) for r in gains.where("rate_change <> 0").collect()] == [(day(5), 110.0, 110.0)]
    assert not shuffled_days(gains, capsys)


def test_steps_are_neither_gathered_nor_shuffled_by_currency(spark, tmp_path, capsys):
    balances = account_balance_daily(*tables(spark, tmp_path), OPENING, LAST)
    capsys.readouterr()
    balances.explain()
    plan = capsys.readouterr().out
    assert "step_day" in plan
    assert not re.findall(r"collect_list\(.*step_day|hashpartitioning\(.*step_currency", plan)
