import pytest

from oracle import assert_matches_sql
from tallyframe.plans import ledger

QUERIES = [
    "ledger_file_violations",
    "posting_exact_repeats",
    "exchange_rate_key_counts",
    "exchange_rate_drop_ambiguous",
    "primary_key_violations",
    "accounts_unknown_ledger",
    "balance_snapshot_lookup",
    "orphan_postings",
    "account_day_calendar",
    "rate_calendar",
    "account_turnover_daily",
    "account_balance_daily",
    "daily_balance_replay",
    "currency_revaluation_daily",
    "delivery_date_formats",
    "ledger_correspondence",
]
ODD_FAILS = {"account_balance_daily", "daily_balance_replay", "currency_revaluation_daily"}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_snapshot_drift_matches_reference_sql(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    assert_matches_sql(ledger.snapshot_drift(spark, data_dir), data_dir, "snapshot_drift")


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_form_101_matches_reference_sql(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    assert_matches_sql(ledger.form_101_report(spark, data_dir), data_dir, "form_101_report")


def test_correspondence_adds_up_to_turnover(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pairs = ledger.ledger_correspondence(spark, data_dir).selectExpr("sum(debet_amount_base)", "sum(credit_amount_base)").first()
    turnover = ledger.account_turnover_daily(spark, data_dir).where("on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'")
    assert tuple(pairs) == pytest.approx(tuple(turnover.selectExpr("sum(debet_amount_base)", "sum(credit_amount_base)").first()))
