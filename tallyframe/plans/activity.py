"""How many accounts were active lately, from summaries of each day.

A day's accounts are kept as a sketch of a few kilobytes. Sketches can be
joined, so any span of days is counted from its days' sketches, and a further
delivery is added without reading earlier postings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ledger import posting_legs
from tallyframe.plans.ledger import PERIOD_END, PERIOD_START, typed_postings
from tallyframe.sources.storage import new_run, replace_partitions, stored_table, write_table

PRECISION = 14  # 2^14 registers: a standard error of 0.8 %


def add_postings(spark: SparkSession, table: str, postings: DataFrame) -> None:
    """Add the accounts of typed ``postings`` to the daily sketches stored at ``table``.

    Only the days of the postings are rewritten; adding postings twice changes nothing.
    """
    run = new_run(spark, "daily_accounts")
    new = posting_legs(postings).groupBy("on_date").agg(F.hll_sketch_agg("account_rk", PRECISION).alias("accounts"))
    new = spark.read.parquet(write_table(new, f"{run}/new"))
    stored = stored_table(spark, table)
    if stored is not None:
        days = [r.on_date for r in new.select("on_date").collect()]  # one row a day
        new = new.unionByName(stored.where(F.col("on_date").isin(days)).select(*new.columns)).groupBy("on_date").agg(F.hll_union_agg("accounts").alias("accounts"))
    replace_partitions(spark.read.parquet(write_table(new, f"{run}/joined")), table, "on_date")


def rolling_counts(sketches: DataFrame, first_day: str, last_day: str, days: int = 7) -> DataFrame:
    """For each day: accounts active in the last ``days`` days, and since ``first_day``. Estimates; 0 without any."""
    first, last = (F.lit(d).cast("date") for d in (first_day, last_day))

    def counted(until, name: str, rows: DataFrame) -> DataFrame:
        """Each day's sketch counts from that day to ``until``."""
        end = F.least(until, last)
        spread = rows.where(F.greatest("on_date", first) <= end).select(F.explode(F.sequence(F.greatest("on_date", first), end)).alias("on_date"), "accounts")
        return spread.groupBy("on_date").agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias(name))

    calendar = sketches.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("on_date"))
    recent = counted(F.date_add("on_date", days - 1), f"active_{days}_days", sketches)
    since = counted(last, "active_month", sketches.where(F.col("on_date") >= first))
    return calendar.join(recent, "on_date", "left").join(since, "on_date", "left").fillna(0.0)


def active_accounts_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts active in the last seven days and since January began, for each day of January 2018.

    The last day's postings are added on their own, as a daily run does.
    """
    table = f"{new_run(spark, 'active_accounts')}/daily_accounts"
    postings = typed_postings(spark, data_dir)
    is_new = F.col("oper_date") == F.lit(PERIOD_END).cast("date")
    add_postings(spark, table, postings.where(~is_new))
    add_postings(spark, table, postings.where(is_new))
    return rolling_counts(spark.read.parquet(table), PERIOD_START, PERIOD_END)
