"""Jobs and reports over daily account balances.

Balances carry an opening (``account_in_sum``) and closing
(``account_out_sum``) sum per account and day. The jobs here find days whose
opening differs from the previous day's closing, repair them, and rebuild
the account balance mart with currency names.

Every function takes the Spark session and the folder holding the input
tables, and returns a DataFrame. Jobs that change data write their results
to a fresh run folder (see ``tallyframe.sources.storage``) and return a
frame reading what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.marts import average_balances, balance_turnover as build_balance_turnover
from tallyframe.operators.quality import diff
from tallyframe.operators.temporal import (
    TRUST_CLOSING,
    TRUST_OPENING,
    find_breaks,
    repair,
)
from tallyframe.sources.storage import new_run, snapshot, write_table
from tallyframe.sources.tables import read_table


def _balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_balance").select(
        "account_rk", "effective_date", "account_in_sum", "account_out_sum"
    )


def find_breaks_trust_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance breaks, proposing the earlier day's closing as the correct sum."""
    return find_breaks(_balances(spark, data_dir), trust=TRUST_CLOSING)


def find_breaks_trust_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance breaks, proposing the later day's opening as the correct sum."""
    return find_breaks(_balances(spark, data_dir), trust=TRUST_OPENING)


def _repair_job(spark: SparkSession, data_dir: str, trust: str, job: str) -> DataFrame:
    run = new_run(spark, job)
    backup = snapshot(_balances(spark, data_dir), f"{run}/account_balance_backup")
    repaired = repair(backup, trust=trust)
    path = write_table(repaired, f"{run}/account_balance_repaired")
    return spark.read.parquet(path)


def repair_opening_from_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up balances, then set each opening to the previous day's closing."""
    return _repair_job(spark, data_dir, TRUST_CLOSING, "repair_opening_from_close")


def repair_closing_from_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up balances, then set each closing to the next day's opening."""
    return _repair_job(spark, data_dir, TRUST_OPENING, "repair_closing_from_open")


def repair_opening_then_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening repair followed by the closing repair; the second changes nothing."""
    balances = _balances(spark, data_dir)
    return repair(repair(balances, trust=TRUST_CLOSING), trust=TRUST_OPENING)


def repair_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the opening repair changed: each old copy as 'before', each new as 'after'."""
    balances = _balances(spark, data_dir)
    return diff(balances, repair(balances, trust=TRUST_CLOSING))


def balance_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account balance mart in full from unrepaired balances."""
    run = new_run(spark, "balance_turnover")
    mart = build_balance_turnover(
        read_table(spark, data_dir, "rd_account"),
        _balances(spark, data_dir),
        read_table(spark, data_dir, "dict_currency"),
    )
    return spark.read.parquet(write_table(mart, f"{run}/account_balance_turnover"))


def repair_balance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up balances, repair openings from closings, write them, rebuild the mart."""
    run = new_run(spark, "repair_balance_mart")
    backup = snapshot(_balances(spark, data_dir), f"{run}/account_balance_backup")
    repaired_path = write_table(repair(backup, trust=TRUST_CLOSING), f"{run}/account_balance")
    mart = build_balance_turnover(
        read_table(spark, data_dir, "rd_account"),
        spark.read.parquet(repaired_path),
        read_table(spark, data_dir, "dict_currency"),
    )
    return spark.read.parquet(write_table(mart, f"{run}/account_balance_turnover"))


def unknown_currency_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose currency code is in no dictionary row (NULL codes included)."""
    accounts = read_table(spark, data_dir, "rd_account").select("account_rk", "currency_cd", "department_rk")
    codes = read_table(spark, data_dir, "dict_currency").select("currency_cd").distinct()
    return accounts.join(codes, "currency_cd", "left_anti").select(
        "account_rk", "currency_cd", "department_rk"
    )


def accounts_without_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with no daily balance row at all."""
    accounts = read_table(spark, data_dir, "rd_account").select("account_rk", "currency_cd", "department_rk")
    seen = _balances(spark, data_dir).select("account_rk").distinct()
    return accounts.join(seen, "account_rk", "left_anti")


def currency_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency codes carrying two or more distinct names, with the names sorted."""
    pairs = read_table(spark, data_dir, "dict_currency").select("currency_cd", "currency_name").distinct()
    return (
        pairs.groupBy("currency_cd")
        .agg(F.count(F.lit(1)).alias("name_count"), F.sort_array(F.collect_list("currency_name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def balance_break_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: number of breaks and their total absolute gap.

    The gap of a break is |later opening - earlier closing|; the month is
    that of the later day. Breaks are counted per pair of rows, as
    ``find_breaks`` lists them.
    """
    breaks = find_breaks(_balances(spark, data_dir), trust=TRUST_CLOSING)
    return breaks.groupBy("account_rk", F.trunc("next_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("breaks"),
        F.sum(F.abs(F.col("next_in_sum") - F.col("prev_out_sum"))).alias("total_gap"),
    )



def average_balances_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily closing balance per department, currency and month."""
    return average_balances(read_table(spark, data_dir, "account_balance"), read_table(spark, data_dir, "rd_account"))
