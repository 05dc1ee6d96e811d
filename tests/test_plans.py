"""Plan checks: no Python in the hot path, no cartesian products, filters reach the scan."""

import re

import pytest

from tallyframe.plans import balances, clients, ledger, loans

LAZY_REPORTS = [
    (balances, "find_breaks_trust_closing"),
    (balances, "repair_opening_then_closing"),
    (balances, "repair_diff"),
    (balances, "currency_code_conflicts"),
    (balances, "balance_break_summary"),
    (loans, "deal_dedup"),
    (loans, "upsert_deals"),
    (loans, "upsert_deal_actions"),
    (loans, "loan_holiday_preview"),
    (loans, "loan_holiday_exposure"),
    (loans, "deal_versions_without_product"),
    (loans, "loan_source_key_profile"),
    (clients, "client_surplus_rows"),
    (ledger, "ledger_file_violations"),
    (ledger, "primary_key_violations"),
    (ledger, "orphan_postings"),
    (ledger, "account_day_calendar"),
    (ledger, "rate_calendar"),
    (ledger, "account_turnover_daily"),
    (ledger, "account_balance_daily"),
    (ledger, "daily_balance_replay"),
    (ledger, "form_101_report"),
    (ledger, "currency_revaluation_daily"),
]
FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("module,name", LAZY_REPORTS, ids=[n for _, n in LAZY_REPORTS])
def test_plan_stays_on_the_jvm_without_cartesian_products(spark, data_root, capsys, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_root}/sf0.001"), capsys)
    assert not [op for op in FORBIDDEN if op in plan]
    # every window is partitioned: an unpartitioned window would move a whole table into one task
    windows = re.findall(r"^\(\d+\) Window\n.*\nArguments: (.*)$", plan, re.M)
    assert all(not re.search(r" AS \S+\], \[\]", args) for args in windows)


def test_spot_lookup_pushes_the_account_filter_to_the_scan(spark, data_root, capsys):
    plan = _plan(ledger.balance_snapshot_lookup(spark, f"{data_root}/sf0.001"), capsys)
    assert "PushedFilters: [IsNotNull(account_rk), EqualTo(account_rk,1001)]" in plan


def test_break_search_reads_only_the_columns_it_needs(spark, data_root, capsys):
    plan = _plan(balances.find_breaks_trust_closing(spark, f"{data_root}/sf0.001"), capsys)
    assert "ReadSchema: struct<account_rk:bigint,effective_date:date,account_out_sum:decimal(18,2)>" in plan


def test_keyed_dedup_limits_rows_before_the_shuffle(spark, data_root, capsys):
    plan = _plan(loans.deal_dedup(spark, f"{data_root}/sf0.001"), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["account_balance_daily", "daily_balance_replay", "form_101_report", "currency_revaluation_daily", "ledger_correspondence"])
def test_days_of_accounts_are_not_gathered_in_the_driver(spark, data_root, capsys, name):
    plan = _plan(getattr(ledger, name)(spark, f"{data_root}/sf0.001"), capsys)
    assert not re.findall(r"BroadcastHashJoin.*\nLeft keys \[\d+\]: \[.*account_rk.*", plan)
