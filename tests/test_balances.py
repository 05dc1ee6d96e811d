import datetime as dt
from decimal import Decimal

import pytest
from tallyframe.operators.temporal import find_breaks, repair
from tallyframe.plans import balances

QUERIES = [
    "find_breaks_trust_closing",
    "find_breaks_trust_opening",
    "repair_opening_from_close",
    "repair_closing_from_open",
    "repair_opening_then_closing",
    "repair_diff",
    "balance_turnover",
    "repair_balance_mart",
    "unknown_currency_accounts",
    "accounts_without_balances",
    "currency_code_conflicts",
    "balance_break_summary",
    "average_balances_monthly",
]


@pytest.mark.parametrize("name", ["repair_opening_from_close", "repair_closing_from_open", "repair_balance_mart", "repair_diff"])
def test_repairs_refuse_two_rows_on_one_day(spark, data_root, name):
    with pytest.raises(Exception, match="two different rows"):
        getattr(balances, name)(spark, f"{data_root}/odd").collect()


def _days(spark, rows):
    # (day of January, opening, closing) for one made-up account
    data = [
        (7, dt.date(2023, 1, d), None if i is None else Decimal(i), None if o is None else Decimal(o))
        for d, i, o in rows
    ]
    return spark.createDataFrame(
        data, "account_rk long, effective_date date, account_in_sum decimal(18,2), account_out_sum decimal(18,2)"
    )


EXAMPLE = [(1, 0, 10), (2, 12, 20), (4, 25, 30), (5, None, 40)]


def _table(df):
    return sorted((r.effective_date.day, r.account_in_sum, r.account_out_sum) for r in df.collect())


def test_trust_closing_sets_next_opening(spark):
    out = _table(repair(_days(spark, EXAMPLE), trust="closing"))
    assert out == [(1, 0, 10), (2, 10, 20), (4, 25, 30), (5, None, 40)]


def test_trust_opening_sets_previous_closing(spark):
    out = _table(repair(_days(spark, EXAMPLE), trust="opening"))
    assert out == [(1, 0, 12), (2, 12, 20), (4, 25, 30), (5, None, 40)]


def test_second_repair_finds_nothing(spark):
    once = repair(_days(spark, EXAMPLE), trust="closing")
    assert _table(repair(once, trust="opening")) == _table(once)
    assert find_breaks(once).count() == 0


def test_identical_rows_give_repeated_pairs(spark):
    df = _days(spark, [(1, 0, 10), (1, 0, 10), (2, 12, 20)])
    assert find_breaks(df).count() == 2
    assert len(repair(df).collect()) == 3
