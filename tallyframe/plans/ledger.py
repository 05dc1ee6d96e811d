"""Ledger jobs and reports: checks of the five ledger files, their typed views and marts.

The ledger files deliver dates as text, unchecked and with repeats. The
reports here type them on read (see ``tallyframe.functions.dates``),
validate them against the detail layer's declarations, and build the daily
turnover, daily balance and Form 101 marts for a reporting month.

The default period is the month the files cover, January 2018, opened by
the year-end snapshot of 2017-12-31; every mart function takes the period
as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import parse_date
from tallyframe.operators.conform import date_orders, typed_versions, violation_counts
from tallyframe.operators.dedup import exact_repeats
from tallyframe.operators.history import as_dates, disjoint_periods, joined_up, looked_up
from tallyframe.operators.ledger import (
    account_balance_daily as build_account_balance_daily,
    account_calendar,
    balance_replay,
    clean_rates,
    currency_revaluation,
    daily_turnover,
    form_101,
    ledger_correspondence as build_ledger_correspondence,
    rate_calendar as build_rate_calendar,
    turnover_in_base,
)
from tallyframe.operators.quality import key_counts, key_violations, lookup
from tallyframe.sources.specs import ACCOUNT, BALANCE_SNAPSHOT, CURRENCY, DELIVERY_SPECS, EXCHANGE_RATE, LEDGER_ACCOUNT, LEDGER_SPECS, POSTING
from tallyframe.sources.tables import read_table

OPENING_DAY = "2017-12-31"
PERIOD_START = "2018-01-01"
PERIOD_END = "2018-01-31"
# Account of the spot lookup of balance snapshots (the clearing account).
LOOKUP_ACCOUNT = 1001


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def typed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed postings with a real posting date."""
    return typed_versions(raw(spark, data_dir, "ft_posting_f"), POSTING)


def account_versions(spark: SparkSession, data_dir: str, open_end: bool = True) -> DataFrame:
    """Distinct typed account versions; with ``open_end`` an empty end date means open."""
    ends = ("data_actual_end_date",) if open_end else ()
    return typed_versions(raw(spark, data_dir, "md_account_d"), ACCOUNT, ends)


def exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rate versions, empty end date open, every ambiguous key dropped."""
    return clean_rates(typed_versions(raw(spark, data_dir, "md_exchange_rate_d"), EXCHANGE_RATE, ("data_actual_end_date",)))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed balance snapshots with a real date."""
    return typed_versions(raw(spark, data_dir, "ft_balance_f"), BALANCE_SNAPSHOT)


def chart_of_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed ledger-account versions, empty end date open."""
    return typed_versions(raw(spark, data_dir, "md_ledger_account_s"), LEDGER_ACCOUNT, ("end_date",))


# Checks of the delivered files.


def ledger_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, NOT NULL and length violations per table, column and rule."""
    out = None
    for spec in LEDGER_SPECS:
        part = violation_counts(raw(spark, data_dir, spec.name), spec)
        out = part if out is None else out.unionByName(part)
    return out


def posting_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting rows delivered two or more times exactly as given."""
    return exact_repeats(raw(spark, data_dir, "ft_posting_f"))


def exchange_rate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (typed start date, currency); unreadable dates form a NULL group."""
    rates = raw(spark, data_dir, "md_exchange_rate_d").select(
        parse_date("data_actual_date").alias("data_actual_date"), "currency_rk"
    )
    return key_counts(rates, ["data_actual_date", "currency_rk"])


def exchange_rate_drop_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rates without any row of a (currency, start date) that repeats."""
    return exchange_rates(spark, data_dir)


# Declared keys of the tables whose keys are checked, with their text date columns.
_KEYED_TABLES = (
    ("ft_balance_f", BALANCE_SNAPSHOT.key, BALANCE_SNAPSHOT.date_columns),
    ("md_account_d", ACCOUNT.key, ACCOUNT.date_columns),
    ("md_exchange_rate_d", EXCHANGE_RATE.key, EXCHANGE_RATE.date_columns),
    ("md_ledger_account_s", LEDGER_ACCOUNT.key, LEDGER_ACCOUNT.date_columns),
    ("deal_info", ("load_date", "deal_rk", "effective_from_date"), ()),
    ("product", ("load_date", "product_rk", "effective_from_date"), ()),
    ("dict_currency", ("currency_cd", "currency_name"), ()),
    ("account_balance", ("account_rk", "effective_date"), ()),
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: keys held by two or more distinct typed rows, and rows with a NULL key."""
    out = None
    for name, keys, dates in _KEYED_TABLES:
        df = raw(spark, data_dir, name)
        typed = df.select(*[parse_date(c).alias(c) if c in dates else F.col(c) for c in df.columns]).dropDuplicates()
        part = key_violations(typed, keys).select(F.lit(name).alias("table_name"), "duplicate_keys", "null_key_rows")
        out = part if out is None else out.unionByName(part)
    return out


def accounts_unknown_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose number starts with no ledger account of the chart."""
    accounts = raw(spark, data_dir, "md_account_d").select(
        "account_rk", F.substring("account_number", 1, 5).alias("ledger_prefix")
    )
    known = raw(spark, data_dir, "md_ledger_account_s").select(
        F.col("ledger_account").cast("string").alias("ledger_prefix")
    ).distinct()
    return accounts.join(known, "ledger_prefix", "left_anti").select(
        "account_rk", "ledger_prefix"
    ).distinct()


def balance_snapshot_lookup(spark: SparkSession, data_dir: str, account_rk: int = LOOKUP_ACCOUNT) -> DataFrame:
    """Typed snapshot rows of one account, as used to check a load by eye."""
    return typed_versions(lookup(raw(spark, data_dir, "ft_balance_f"), account_rk=account_rk), BALANCE_SNAPSHOT)


def orphan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting legs whose account has no version valid on the posting date.

    Legs are counted per (date, side, account) before the validity lookup,
    so the range join sees one row per account and day.
    """
    postings = typed_postings(spark, data_dir)
    legs = postings.select(
        "oper_date",
        F.inline(
            F.array(
                F.struct(F.lit("credit").alias("side"), F.col("credit_account_rk").alias("account_rk")),
                F.struct(F.lit("debet").alias("side"), F.col("debet_account_rk").alias("account_rk")),
            )
        ),
    )
    counted = legs.groupBy("oper_date", "side", "account_rk").agg(F.count(F.lit(1)).alias("postings"))
    versions = account_versions(spark, data_dir).select(
        F.col("account_rk").alias("_k"),
        F.col("data_actual_date").alias("_from"),
        F.coalesce(F.col("data_actual_end_date"), F.lit("9999-12-31").cast("date")).alias("_to"),
    )
    cond = (
        (counted["account_rk"] == versions["_k"])
        & (counted["oper_date"] >= versions["_from"])
        & (counted["oper_date"] <= versions["_to"])
    )
    return counted.join(versions, cond, "left_anti")


# Calendars and marts.


def account_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day of January 2018: the version valid that day."""
    return account_calendar(
        account_versions(spark, data_dir, open_end=False),
        PERIOD_START,
        PERIOD_END,
        ["account_number", "char_type", "currency_rk"],
    )


def rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and day from the year-end through January 2018: the valid rate."""
    currencies = raw(spark, data_dir, "md_exchange_rate_d").select("currency_rk").distinct()
    return build_rate_calendar(exchange_rates(spark, data_dir), OPENING_DAY, PERIOD_END, currencies)


def account_turnover_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily credit and debit turnover per account, also in local currency."""
    return turnover_in_base(
        daily_turnover(typed_postings(spark, data_dir)), account_versions(spark, data_dir), exchange_rates(spark, data_dir)
    )


def account_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing balance per account for January 2018, also in local currency."""
    daily = build_account_balance_daily(
        typed_postings(spark, data_dir),
        snapshots(spark, data_dir),
        account_versions(spark, data_dir),
        exchange_rates(spark, data_dir),
        OPENING_DAY,
        PERIOD_END,
    )
    return daily.select("on_date", "account_rk", "char_type", "currency_rk", "balance_out", "balance_out_base")


def currency_revaluation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the rate changes of each day of January 2018 gain or lose on balances in foreign currency."""
    return currency_revaluation(account_balance_daily(spark, data_dir), rate_calendar(spark, data_dir))


def daily_balance_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2018 balances, each day from the previous day's balance."""
    return balance_replay(
        typed_postings(spark, data_dir),
        snapshots(spark, data_dir),
        account_versions(spark, data_dir, open_end=False),
        OPENING_DAY,
        PERIOD_END,
    )


def form_101_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 for January 2018 from the typed ledger files."""
    balances = build_account_balance_daily(
        typed_postings(spark, data_dir),
        snapshots(spark, data_dir),
        account_versions(spark, data_dir),
        exchange_rates(spark, data_dir),
        OPENING_DAY,
        PERIOD_END,
    )
    return form_101(balances, chart_of_accounts(spark, data_dir), PERIOD_START, PERIOD_END)


# Day of the delivered snapshot rows that follow the year-end snapshot.
FIRST_DAY_SNAPSHOT = "2018-01-01"


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered snapshots of 2018-01-01 that disagree with the balance computed from postings.

    The daily balance mart computes each account's closing balance from the
    year-end snapshot plus that day's signed turnover; where the file also
    delivers a snapshot for the day, the two should agree. One row per
    account and delivered snapshot row whose balance differs in whole cents (NULL delivered
    balances read as 0), with both values and the difference. Accounts without a
    computed balance are listed too, with NULL for it.
    """
    computed = build_account_balance_daily(
        typed_postings(spark, data_dir),
        snapshots(spark, data_dir),
        account_versions(spark, data_dir),
        exchange_rates(spark, data_dir),
        OPENING_DAY,
        FIRST_DAY_SNAPSHOT,
    ).where(F.col("on_date") == F.lit(FIRST_DAY_SNAPSHOT).cast("date"))
    delivered = snapshots(spark, data_dir).where(F.col("on_date") == F.lit(FIRST_DAY_SNAPSHOT).cast("date"))
    joined = delivered.join(computed.select("account_rk", "on_date", "balance_out").withColumnRenamed("balance_out", "computed_balance"), ["account_rk", "on_date"], "left")
    delivered_balance = F.coalesce(F.col("balance_out"), F.lit(0.0))
    return joined.where(
        F.col("computed_balance").isNull() | (F.round(delivered_balance, 2) != F.round("computed_balance", 2))
    ).select(
        "account_rk",
        "on_date",
        F.col("balance_out").alias("snapshot_balance"),
        "computed_balance",
        (F.col("computed_balance") - delivered_balance).alias("difference"),
    )



def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history per account, with the names of its ledger account and currency, whose periods never overlap."""
    accounts = disjoint_periods(
        account_versions(spark, data_dir), ["account_rk"], "data_actual_date", "data_actual_end_date", ["account_number", "char_type", "currency_rk"]
    )
    chart = chart_of_accounts(spark, data_dir).withColumn("ledger", F.col("ledger_account").cast("string"))
    names = disjoint_periods(chart, ["ledger"], "start_date", "end_date", ["ledger_account_name"])
    delivered = typed_versions(raw(spark, data_dir, CURRENCY.name), CURRENCY, CURRENCY.open_end_columns)
    codes = disjoint_periods(delivered.withColumnRenamed("currency_rk", "currency"), ["currency"], "data_actual_date", "data_actual_end_date", ["code_iso_char"])
    history = looked_up(accounts, F.substring("account_number", 1, 5), names, "ledger", ["ledger_account_name"])
    history = looked_up(history, F.col("currency_rk"), codes, "currency", ["code_iso_char"])
    take = ["account_number", "char_type", "currency_rk", "ledger_account_name", "code_iso_char"]
    return joined_up(history, ["account_rk"], take).select("account_rk", *as_dates(), *take)


def delivery_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order of day, month and year in which each delivered ledger file writes its dates."""
    out = None
    for spec in DELIVERY_SPECS:
        part = date_orders(raw(spark, data_dir, spec.name), spec.date_columns).select(F.lit(spec.name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money moved between each pair of ledger accounts in January 2018."""
    versions = account_versions(spark, data_dir)
    return build_ledger_correspondence(typed_postings(spark, data_dir), versions, exchange_rates(spark, data_dir), PERIOD_START, PERIOD_END)
