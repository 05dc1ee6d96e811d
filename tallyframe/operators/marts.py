"""Reporting marts of the loan and balance areas.

Each mart is a pure function of its source frames and is rebuilt in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.dedup import keep_first

# Currency name shown for an account whose code has no dictionary entry.
UNKNOWN_CURRENCY_NAME = "-1"

LOAN_HOLIDAY_COLUMNS = (
    "loan_holiday_type_cd",
    "loan_holiday_start_date",
    "loan_holiday_finish_date",
    "loan_holiday_fact_finish_date",
    "loan_holiday_finish_flg",
    "loan_holiday_last_possible_date",
)


def balance_turnover(accounts: DataFrame, balances: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each account with each of its daily balance rows and its currency name.

    An account without balance rows keeps one row with NULL date and sums.
    The currency name comes from every dictionary row with the account's
    code (so a renamed code repeats the row); no match gives ``'-1'``.
    Dictionary dates are ignored.

    The plan names the accounts with the dictionary first (both small),
    then inner-joins the balances, and adds accounts without balances with
    an anti-join. Unlike one outer join, every join here can have a skewed
    account split by AQE, and the balances are never the preserved side.
    """
    names = dictionary.select("currency_cd", "currency_name")
    acc = accounts.select("account_rk", "currency_cd", "department_rk")
    named = acc.join(names, "currency_cd", "left").select(
        "account_rk",
        F.coalesce(F.col("currency_name"), F.lit(UNKNOWN_CURRENCY_NAME)).alias("currency_name"),
        "department_rk",
    )
    bal = balances.select("account_rk", "effective_date", "account_in_sum", "account_out_sum")
    with_rows = bal.join(named, "account_rk")
    without = named.join(bal.select("account_rk").distinct(), "account_rk", "left_anti").select(
        "account_rk",
        "currency_name",
        "department_rk",
        F.lit(None).cast("date").alias("effective_date"),
        F.lit(None).cast(bal.schema["account_in_sum"].dataType).alias("account_in_sum"),
        F.lit(None).cast(bal.schema["account_out_sum"].dataType).alias("account_out_sum"),
    )
    cols = ["account_rk", "currency_name", "department_rk", "effective_date", "account_in_sum", "account_out_sum"]
    return with_rows.select(*cols).unionByName(without.select(*cols))


def loan_holiday_exposure(deals: DataFrame, holidays: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Deals and their total sum per department at each month's end, and the part on a repayment holiday.

    ``deals`` holds one row per deal version. A deal counts with the version
    valid on the last day of the month, the latest start if several are. It is
    on holiday if any holiday of the deal covers that day; a holiday ends on its actual end,
    else on the agreed one, else it is open. Deals without a department form
    a department of their own; NULL sums count 0.
    """
    ends = F.transform(
        F.sequence(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"), F.expr("interval 1 month")), F.last_day
    )

    def at_month_ends(start: str, end: Column) -> Column:
        """Month ends from ``start`` to ``end`` (NULL: open)."""
        return F.explode(F.filter(ends, lambda d: (d >= F.col(start)) & F.coalesce(d <= end, F.lit(True))))

    held = deals.select(
        "deal_rk", "department_rk", F.coalesce("deal_sum", F.lit(0.0)).alias("deal_sum"), "effective_from_date",
        at_month_ends("effective_from_date", F.col("effective_to_date")).alias("month_end"),
    )
    held = keep_first(held, ["month_end", "deal_rk"], [F.col("effective_from_date").desc()])
    finish = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    resting = holidays.select("deal_rk", at_month_ends("loan_holiday_start_date", finish).alias("month_end")).distinct()
    marked = held.join(resting.withColumn("rests", F.lit(True)), ["month_end", "deal_rk"], "left")
    return marked.groupBy("month_end", "department_rk").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("deal_sum").alias("deal_sum"),
        F.count("rests").alias("holiday_deals"),
        F.coalesce(F.sum(F.when(F.col("rests"), F.col("deal_sum"))), F.lit(0.0)).alias("holiday_sum"),
    )


def loan_holiday_info(
    deals: DataFrame, holidays: DataFrame, products: DataFrame, with_account: bool = True
) -> DataFrame:
    """Each deal version with every holiday of that version and its product name.

    Holidays match on ``(deal_rk, effective_from_date)``; the product version
    must start on the deal's ``effective_from_date`` (equal start dates, not
    overlap). The output's effective dates are the holiday's, so they are
    NULL for a deal without a holiday. Repeated rows of any input repeat.
    """
    d = deals.alias("d")
    h = holidays.alias("h")
    p = products.select("product_rk", "effective_from_date", "product_name").alias("p")
    joined = d.join(
        h,
        (F.col("d.deal_rk") == F.col("h.deal_rk")) & (F.col("d.effective_from_date") == F.col("h.effective_from_date")),
        "left",
    ).join(
        p,
        (F.col("d.product_rk") == F.col("p.product_rk"))
        & (F.col("d.effective_from_date") == F.col("p.effective_from_date")),
        "left",
    )
    cols = [
        F.col("d.deal_rk").alias("deal_rk"),
        F.col("h.effective_from_date").alias("effective_from_date"),
        F.col("h.effective_to_date").alias("effective_to_date"),
        F.col("d.agreement_rk").alias("agreement_rk"),
    ]
    if with_account:
        cols.append(F.col("d.account_rk").alias("account_rk"))
    cols += [
        F.col("d.client_rk").alias("client_rk"),
        F.col("d.department_rk").alias("department_rk"),
        F.col("d.product_rk").alias("product_rk"),
        F.col("p.product_name").alias("product_name"),
        F.col("d.deal_type_cd").alias("deal_type_cd"),
        F.col("d.deal_start_date").alias("deal_start_date"),
        F.col("d.deal_name").alias("deal_name"),
        F.col("d.deal_num").alias("deal_number"),
        F.col("d.deal_sum").alias("deal_sum"),
        *[F.col(f"h.{c}").alias(c) for c in LOAN_HOLIDAY_COLUMNS],
    ]
    return joined.select(*cols)


def average_balances(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Average daily closing balance per month, department and currency.

    A balance holds until the account's next row with a sum, the last one to the end
    of the last month; before its first row an account has none. Rather than filling in
    days, each balance is weighted with the days it holds in a month.
    """
    span = balances.agg(F.trunc(F.min("effective_date"), "month").alias("first"), F.last_day(F.max("effective_date")).alias("last")).first()
    known = balances.where(F.col("account_out_sum").isNotNull())
    daily = known.groupBy("account_rk", "effective_date").agg(F.max("account_out_sum").alias("balance"))
    following = F.lead("effective_date").over(Window.partitionBy("account_rk").orderBy("effective_date"))  # one row a day
    held = daily.withColumn("until", F.coalesce(F.date_sub(following, 1), F.lit(span["last"])))
    months = held.withColumn("month_start", F.explode(F.sequence(F.trunc("effective_date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))))
    days = F.datediff(F.least("until", F.last_day("month_start")), F.greatest("effective_date", "month_start")) + 1
    per_account = months.groupBy("account_rk", "month_start").agg(F.sum(F.col("balance") * days).alias("total"))
    placed = per_account.join(accounts.select("account_rk", "department_rk", "currency_cd"), "account_rk", "left")
    average = F.sum("total").cast("double") / F.dayofmonth(F.last_day("month_start"))
    return placed.groupBy("month_start", "department_rk", "currency_cd").agg(F.count("*").alias("accounts"), average.alias("average_balance"))
