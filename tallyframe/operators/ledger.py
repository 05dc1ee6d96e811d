"""Ledger marts: daily turnover, daily balances and the monthly Form 101 report.

Inputs are the typed detail tables: postings (one credit and one debit
account per row), the year-end balance snapshot, account versions, exchange
rate versions and the chart of ledger accounts.

Conventions:

* a posting contributes a credit leg to its credit account and a debit leg
  to its debit account; NULL amounts count 0;
* an asset account (``char_type`` Cyrillic ``А``) grows with debits, a
  liability (``П``) with credits; any other code gives NULL balances;
* amounts in local currency ("base") use the rate valid that day for the
  account's currency; no rate, or a NULL rate, means 1.

Postings are aggregated per account and day before they meet any
dimension, so a clearing account that appears in a large share of
postings is reduced to one row per day by map-side combining before the
first shuffle. Daily running sums use windows partitioned by account and
ordered by day: each window holds at most one row per day of the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.dedup import drop_repeated_keys, keep_first
from tallyframe.operators.history import disjoint_periods
from tallyframe.operators.temporal import latest_valid, versions_by_day

# Account characteristic codes (Cyrillic letters): asset and liability.
ASSET = "А"
LIABILITY = "П"
# Currency codes of the local currency (ruble: current and pre-1998 ISO numbers).
LOCAL_CURRENCY_CODES = ("810", "643")


def posting_legs(postings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per posting leg: (on_date, account_rk, credit_amount, debet_amount), plus ``keep``."""
    zero = F.lit(0.0).cast("double")
    legs = F.array(
        F.struct(
            F.col("credit_account_rk").alias("account_rk"),
            F.coalesce(F.col("credit_amount"), zero).alias("credit_amount"),
            zero.alias("debet_amount"),
        ),
        F.struct(
            F.col("debet_account_rk").alias("account_rk"),
            zero.alias("credit_amount"),
            F.coalesce(F.col("debet_amount"), zero).alias("debet_amount"),
        ),
    )
    return postings.select(F.col("oper_date").alias("on_date"), *keep, F.inline(legs))


def daily_turnover(postings: DataFrame) -> DataFrame:
    """Credit and debit sums per (on_date, account_rk) with a posting leg that day."""
    return (
        posting_legs(postings)
        .groupBy("on_date", "account_rk")
        .agg(F.sum("credit_amount").alias("credit_amount"), F.sum("debet_amount").alias("debet_amount"))
    )


def clean_rates(rates: DataFrame) -> DataFrame:
    """Typed rate versions with every ambiguous (date, currency) key dropped."""
    return drop_repeated_keys(rates, ["data_actual_date", "currency_rk"])


def rate_calendar(
    rates: DataFrame, first_day: str, last_day: str, currencies: DataFrame | None = None
) -> DataFrame:
    """The valid rate per currency and day of ``[first_day, last_day]``.

    Rows for every currency of ``currencies`` (default: those in ``rates``)
    and every day; the latest-starting valid version wins; NULL where none
    is valid. ``rates`` must already be cleaned of ambiguous keys.
    """
    valid = versions_by_day(
        rates,
        ["currency_rk"],
        "data_actual_date",
        "data_actual_end_date",
        first_day,
        last_day,
        [F.col("data_actual_date").desc()],
    ).select("currency_rk", "on_date", "reduced_cource")
    if currencies is None:
        currencies = rates.select("currency_rk").distinct()
    grid = currencies.select("currency_rk", _dates(first_day, last_day).alias("on_date"))
    return grid.join(valid, ["currency_rk", "on_date"], "left").select("currency_rk", "on_date", "reduced_cource")


def account_calendar(accounts: DataFrame, first_day: str, last_day: str, take: Sequence[str]) -> DataFrame:
    """Per account and day of the window: ``take`` columns of the valid version.

    The latest ``data_actual_date`` wins; remaining ties go to the least
    ``take`` values, NULL first. Joins with the days shuffle them: Spark takes them
    for as small as the versions' files and would else gather them in the driver.
    """
    order = [F.col("data_actual_date").desc(), *[F.col(c).asc_nulls_first() for c in take]]
    days = versions_by_day(
        accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", first_day, last_day, order
    )
    return days.select("account_rk", "on_date", *take).hint("merge")


def _rate_or_one(c: Column) -> Column:
    return F.coalesce(c, F.lit(1.0))


def turnover_in_base(turnover: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Daily turnover with ``_base`` twins at the rate valid that day.

    The account's currency comes from its version valid on the day (versions are
    shuffled, never gathered in the driver, like ``account_calendar``); the rate
    from the currency's rate version valid on the day (``rates`` cleaned).
    """
    with_currency = latest_valid(
        turnover, accounts.hint("merge"), "account_rk", "on_date", "data_actual_date", "data_actual_end_date", ["currency_rk"]
    )
    needed = with_currency.where(F.col("currency_rk").isNotNull()).select("currency_rk", "on_date").distinct()
    day_rates = latest_valid(
        needed, rates, "currency_rk", "on_date", "data_actual_date", "data_actual_end_date", ["reduced_cource"]
    )
    joined = with_currency.join(day_rates, ["currency_rk", "on_date"], "left")
    rate = _rate_or_one(F.col("reduced_cource"))
    return joined.select(
        "on_date",
        "account_rk",
        "credit_amount",
        "debet_amount",
        (F.col("credit_amount") * rate).alias("credit_amount_base"),
        (F.col("debet_amount") * rate).alias("debet_amount_base"),
    )


def opening_balances(snapshots: DataFrame, on_date: str) -> DataFrame:
    """Snapshot balance per account on ``on_date`` (NULL read as 0): account_rk, opening, opening_base.

    ``opening_base`` is NULL unless ``snapshots`` has ``balance_out_base``, as stored
    balances do. The plan fails if one account has two different rows on that day.
    Like ``account_calendar``, it is never gathered in the driver to be joined.
    """
    base = F.col("balance_out_base") if "balance_out_base" in snapshots.columns else F.lit(None).cast("double")
    day = snapshots.where(F.col("on_date") == F.lit(on_date).cast("date")).dropDuplicates()
    per_account = day.groupBy("account_rk").agg(F.count(F.lit(1)).alias("_n"), F.max("balance_out").alias("_b"), F.max(base).alias("opening_base"))
    message = F.concat(
        F.lit(f"balance snapshot of {on_date}: account "), F.col("account_rk").cast("string"), F.lit(" has two different rows")
    )
    ok = F.coalesce(F.when(F.col("_n") > 1, F.raise_error(message)), F.lit(True))
    return per_account.where(ok).select("account_rk", F.coalesce(F.col("_b"), F.lit(0.0)).alias("opening"), "opening_base").hint("merge")


def _snapshot_guarded(df: DataFrame, snapshots: DataFrame, on_date: str) -> DataFrame:
    """``df`` unchanged, but the plan fails if an account has two different snapshot rows on ``on_date``.

    ``opening_balances`` checks this too, but Spark leaves that join out where no balance is read.
    """
    day = snapshots.where(F.col("on_date") == F.lit(on_date).cast("date")).dropDuplicates()
    message = F.concat(
        F.lit(f"balance snapshot of {on_date}: account "), F.col("account_rk").cast("string"), F.lit(" has two different rows")
    )
    fails = F.coalesce(F.when(F.col("_n") > 1, F.raise_error(message)).cast("boolean"), F.lit(False))
    failing = day.groupBy("account_rk").agg(F.count(F.lit(1)).alias("_n")).where(fails)
    # Always empty, but part of the result, so no choice of columns lets Spark skip it.
    return df.unionByName(failing.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]))


def _sign(char_type: Column) -> Column:
    return F.when(char_type == ASSET, F.lit(1.0)).when(char_type == LIABILITY, F.lit(-1.0))


def signed(char_type: Column, debet: Column, credit: Column) -> Column:
    """What debits and credits add to a balance; NULL unless the account is an asset or a liability."""
    return _sign(char_type) * (debet - credit)


def _dates(first_day: str, last_day: str) -> Column:
    return F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"), F.expr("interval 1 day")))


def _balance_steps(postings: DataFrame, currencies: DataFrame, rates: DataFrame, opening_day: str, last_day: str) -> DataFrame:
    """How turnover has moved each account since ``opening_day``, in order of account_rk within a partition.

    ``currencies`` are the (account_rk, currency_rk) to value turnover in. In each of them an
    account has one step for the opening day and one for each day with turnover, which lasts
    until the next one begins: the day's turnover and rate, and the sums from the opening day on.
    """
    opening = F.lit(opening_day).cast("date")
    turnover = daily_turnover(postings).where((F.col("on_date") > opening) & (F.col("on_date") <= F.lit(last_day).cast("date")))
    start = currencies.select("account_rk").distinct().select(opening.alias("on_date"), "account_rk", F.lit(0.0).alias("credit_amount"), F.lit(0.0).alias("debet_amount"))
    day_rates = F.broadcast(rate_calendar(rates, opening_day, last_day))  # a row per currency and day, however many accounts there are
    moves = turnover.unionByName(start).join(currencies, "account_rk").join(day_rates, ["currency_rk", "on_date"], "left")
    net, rate = F.col("debet_amount") - F.col("credit_amount"), _rate_or_one(F.col("reduced_cource"))
    in_order = Window.partitionBy("account_rk", "currency_rk").orderBy("on_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after_last = F.unix_date(F.lit(last_day).cast("date")) + 1
    return moves.select(
        "account_rk",
        F.col("currency_rk").alias("step_currency"),
        F.col("on_date").alias("step_day"),
        F.coalesce(F.unix_date(F.lead("on_date").over(in_order)), after_last).alias("step_until"),
        "debet_amount",
        "credit_amount",
        rate.alias("rate"),
        F.sum(net).over(so_far).alias("net"),
        F.sum(net * rate).over(so_far).alias("net_base"),
        F.first(rate).over(so_far).alias("opening_rate"),
    )


def account_balance_daily(
    postings: DataFrame,
    snapshots: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    opening_day: str,
    last_day: str,
) -> DataFrame:
    """Closing balance per account and day from ``opening_day`` to ``last_day``.

    Rows exist where an account version is valid. ``balance_out`` is the
    snapshot of ``opening_day`` (0 if none) plus the signed sum of debit
    minus credit turnover from the next day through the row's day, signed by
    the row's ``char_type``. ``balance_out_base`` does the same with the
    opening and each day's turnover at that day's rate for the row's
    currency; an opening that comes with its own ``balance_out_base`` keeps it. Each row also carries the day's own turnover (0 on the
    opening day), plain and in base currency, and the version's account
    number and currency code, so reports need no second pass.

    Versions and turnover meet as periods, one row for each change. Days are
    written out last, so they are neither shuffled nor sorted.
    """
    first, last = F.lit(opening_day).cast("date"), F.lit(last_day).cast("date")
    take = ["account_number", "char_type", "currency_rk", "currency_code"]
    in_time = (F.col("data_actual_date") <= last) & (F.coalesce("data_actual_end_date", last) >= first)
    versions = accounts.where(in_time).select("account_rk", "data_actual_date", "data_actual_end_date", *take).repartition("account_rk").hint("merge")
    valid = disjoint_periods(versions, ["account_rk"], "data_actual_date", "data_actual_end_date", take)
    steps = _balance_steps(postings, versions.select("account_rk", "currency_rk").distinct(), rates, opening_day, last_day)
    # Written so that Spark joins by account alone: by currency too, all steps would be shuffled again.
    rows = (
        valid.hint("merge").join(opening_balances(snapshots, opening_day), "account_rk", "left")
        .join(steps.hint("merge"), "account_rk")  # steps come in order of their account, so they aren't sorted again
        .where(F.coalesce(F.col("currency_rk") == F.col("step_currency"), F.col("currency_rk").isNull() & F.col("step_currency").isNull()))
    )
    begin, end = F.greatest("since", F.unix_date("step_day")), F.least("until", "step_until") - 1
    day = F.explode(F.sequence(F.date_from_unix_date(begin), F.date_from_unix_date(end), F.expr("interval 1 day")))
    daily = rows.where(begin <= end).withColumn("on_date", day)
    moved = F.col("on_date") == F.col("step_day")  # the step's own turnover belongs to its first day
    sign = _sign(F.col("char_type"))
    opening_amount = F.coalesce(F.col("opening"), F.lit(0.0))

    def of_the_day(amount: Column) -> Column:
        return F.when(moved, amount).otherwise(0.0)

    balances = daily.select(
        "on_date",
        "account_rk",
        *take,
        of_the_day(F.col("debet_amount")).alias("debet_amount"),
        of_the_day(F.col("credit_amount")).alias("credit_amount"),
        of_the_day(F.col("debet_amount") * F.col("rate")).alias("debet_amount_base"),
        of_the_day(F.col("credit_amount") * F.col("rate")).alias("credit_amount_base"),
        (opening_amount + sign * F.col("net")).alias("balance_out"),
        (F.coalesce("opening_base", opening_amount * F.col("opening_rate")) + sign * F.col("net_base")).alias("balance_out_base"),
    )
    return _snapshot_guarded(balances, snapshots, opening_day)


def currency_revaluation(balances: DataFrame, day_rates: DataFrame) -> DataFrame:
    """Gain or loss in local currency that each day's rate change brings to foreign balances.

    ``balances`` are rows of ``account_balance_daily``, ``day_rates`` of
    ``rate_calendar``. A day without a rate keeps the currency's last known
    one. ``position`` is what the accounts of a currency held at the close of
    the day before, liabilities negative (0 without accounts); ``revaluation``
    is that times ``rate_change``. A currency has rows from the second day on
    which its rate is known.
    """
    by_day = Window.partitionBy("currency_rk").orderBy("on_date")
    known = day_rates.withColumn("rate", F.last("reduced_cource", ignorenulls=True).over(by_day))
    changes = known.select("on_date", "currency_rk", (F.col("rate") - F.lag("rate").over(by_day)).alias("rate_change"))
    held = balances.groupBy(F.date_add("on_date", 1).alias("on_date"), "currency_rk").agg(
        F.sum(_sign(F.col("char_type")) * F.col("balance_out")).alias("position")
    )
    position = F.coalesce(F.col("position"), F.lit(0.0))
    return changes.where(F.col("rate_change").isNotNull()).join(held, ["on_date", "currency_rk"], "left").select(
        "on_date", "currency_rk", position.alias("position"), "rate_change", (position * F.col("rate_change")).alias("revaluation")
    )


def balance_replay(
    postings: DataFrame, snapshots: DataFrame, accounts: DataFrame, opening_day: str, last_day: str
) -> DataFrame:
    """Closing balances computed day after day from the previous day's balance.

    ``b(opening_day)`` is the snapshot (0 if none); each later day with a valid
    version adds debit minus credit since the last such day, signed by the day's
    ``char_type``, so turnover of days without a valid version isn't lost. A
    ``char_type`` that is neither asset nor liability makes that and every
    later balance NULL. One row per account and day with a valid version.
    """
    calendar = account_calendar(accounts, opening_day, last_day, ["account_number", "char_type", "currency_rk"])
    opening = F.lit(opening_day).cast("date")
    turnover = daily_turnover(postings).where((F.col("on_date") > opening) & (F.col("on_date") <= F.lit(last_day).cast("date")))
    grid = calendar.select("account_rk").distinct().select("account_rk", _dates(opening_day, last_day).alias("on_date"))
    marked = calendar.withColumn("_valid", F.lit(True))
    days = grid.join(marked, ["account_rk", "on_date"], "left").join(turnover.hint("merge"), ["on_date", "account_rk"], "left")
    net = F.coalesce(F.col("debet_amount"), F.lit(0.0)) - F.coalesce(F.col("credit_amount"), F.lit(0.0))
    from_now_on = Window.partitionBy("account_rk").orderBy("on_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counts_on = F.min(F.when(F.col("_valid"), F.col("on_date"))).over(from_now_on)
    moved = days.select("account_rk", counts_on.alias("_on"), net.alias("_net")).groupBy("account_rk", F.col("_on").alias("on_date")).agg(F.sum("_net").alias("_net"))
    steps = calendar.join(moved, ["account_rk", "on_date"])  # days after the last valid version count nowhere
    step = F.when(F.col("on_date") == opening, F.lit(0.0)).otherwise(_sign(F.col("char_type")) * F.col("_net"))
    w = Window.partitionBy("account_rk").orderBy("on_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    replayed = steps.select(
        "on_date",
        "account_rk",
        "char_type",
        F.sum(F.coalesce(step, F.lit(0.0))).over(w).alias("_sum"),
        F.sum(F.when(step.isNull(), 1).otherwise(0)).over(w).alias("_unsigned"),
    ).join(opening_balances(snapshots, opening_day), "account_rk", "left")
    balance = F.when(F.col("_unsigned") == 0, F.coalesce(F.col("opening"), F.lit(0.0)) + F.col("_sum"))
    return _snapshot_guarded(replayed.select("on_date", "account_rk", "char_type", balance.alias("balance_out")), snapshots, opening_day)


def form_101(
    balances: DataFrame,
    chart: DataFrame,
    first_day: str,
    last_day: str,
    local_codes: Sequence[str] = LOCAL_CURRENCY_CODES,
) -> DataFrame:
    """Form 101: balances and turnover per ledger account for one period.

    ``balances`` is ``account_balance_daily`` output from the day before
    ``first_day`` through ``last_day``. The ledger account is the first five
    characters of the account number of the version valid on each day; the
    chart supplies chapter and characteristic from its version valid on
    ``first_day``. Amounts are in local currency, split by the account's
    currency being local or foreign: opening balance (the day before the
    period), debit and credit turnover over the period, closing balance
    (its last day).
    """
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    opening_day = F.date_sub(first, 1)
    day = F.col("on_date")
    in_period = day.between(first, last)
    rows = balances.where(day.between(opening_day, last)).select(
        F.substring("account_number", 1, 5).alias("ledger_account"),
        F.coalesce(F.col("currency_code").isin(*local_codes), F.lit(False)).alias("_local"),
        F.when(day == opening_day, F.col("balance_out_base")).alias("_in"),
        F.when(day == last, F.col("balance_out_base")).alias("_out"),
        F.when(in_period, F.col("debet_amount_base")).alias("_deb"),
        F.when(in_period, F.col("credit_amount_base")).alias("_cre"),
    )
    zero = F.lit(0.0)

    def split(name: str, c: str) -> list[Column]:
        return [
            F.coalesce(F.sum(F.when(F.col("_local"), F.col(c))), zero).alias(f"{name}_local"),
            F.coalesce(F.sum(F.when(~F.col("_local"), F.col(c))), zero).alias(f"{name}_foreign"),
            F.coalesce(F.sum(c), zero).alias(f"{name}_total"),
        ]

    per_ledger = rows.groupBy("ledger_account").agg(
        *split("balance_in", "_in"), *split("turn_deb", "_deb"), *split("turn_cre", "_cre"), *split("balance_out", "_out")
    )
    valid_chart = chart.where(
        (F.col("start_date") <= first) & (F.coalesce(F.col("end_date"), F.lit("9999-12-31").cast("date")) >= first)
    ).select(F.col("ledger_account").cast("string").alias("ledger_account"), "start_date", "chapter", "characteristic")
    chart_now = keep_first(valid_chart, ["ledger_account"], [F.col("start_date").desc()]).drop("start_date")
    report = per_ledger.join(chart_now, "ledger_account", "left")
    amounts = [f"{n}_{s}" for n in ("balance_in", "turn_deb", "turn_cre", "balance_out") for s in ("local", "foreign", "total")]
    return report.select(
        first.alias("from_date"), last.alias("to_date"), "chapter", "ledger_account", "characteristic", *amounts
    )


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Number and amounts of postings between each pair of ledger accounts, in local currency.

    A side belongs to the first five characters of its account's number on the posting
    date, NULL without a valid version. Postings shrink to one row per day and pair of
    accounts before they meet the debit accounts, and to one per day, ledger account and
    credit account before they meet those.
    """
    in_period = postings.where(F.col("oper_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    day_rates = rate_calendar(rates, first_day, last_day)
    numbers = account_calendar(accounts, first_day, last_day, ["account_number"])
    currencies = account_calendar(accounts, first_day, last_day, ["currency_rk"]).join(day_rates, ["currency_rk", "on_date"], "left")
    placed = numbers.join(currencies, ["account_rk", "on_date"])

    def side(name: str) -> DataFrame:
        ledger = F.substring("account_number", 1, 5).alias(f"{name}_ledger")
        return placed.select(F.col("account_rk").alias(f"{name}_account_rk"), F.col("on_date").alias("oper_date"), ledger, F.col("reduced_cource").alias("rate"))

    rate = _rate_or_one(F.col("rate"))
    pairs = in_period.groupBy("oper_date", "debet_account_rk", "credit_account_rk").agg(
        F.count("*").alias("postings"), F.sum("debet_amount").alias("debet_amount"), F.sum("credit_amount").alias("credit_amount")
    )
    debited = pairs.join(side("debet"), ["debet_account_rk", "oper_date"], "left").groupBy("oper_date", "debet_ledger", "credit_account_rk").agg(
        F.sum("postings").alias("postings"), F.sum(F.col("debet_amount") * rate).alias("debet_amount_base"), F.sum("credit_amount").alias("credit_amount")
    )
    both = debited.join(side("credit"), ["credit_account_rk", "oper_date"], "left").groupBy("debet_ledger", "credit_ledger").agg(
        F.sum("postings").alias("postings"), F.sum("debet_amount_base").alias("debet_amount_base"), F.sum(F.col("credit_amount") * rate).alias("credit_amount_base")
    )
    return both.fillna(0.0, ["debet_amount_base", "credit_amount_base"])
