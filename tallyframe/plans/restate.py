"""Stored turnover restated when exchange rates arrive late.

Turnover in local currency depends on the rate of each day. When missing rates
arrive, only the days on which a rate really differs are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ledger import rate_calendar
from tallyframe.operators.temporal import latest_valid
from tallyframe.sources.storage import new_run, replace_partitions, write_table

RATE_KEY = ["currency_rk", "data_actual_date"]


def restate_turnover(spark: SparkSession, turnover: str, rates: str, corrections: DataFrame, accounts: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Add ``corrections`` to the stored ``rates`` and restate the stored ``turnover`` (split by on_date).

    Both are paths of tables; a key that ``rates`` has already keeps its rate. Returns per
    day and currency with turnover whose rate differs: rate_before, rate_after (1 where there is
    none) and what that adds to debit and credit turnover in local currency. Doing
    it again changes nothing.
    """
    run = new_run(spark, "restate_turnover")
    stored = spark.read.parquet(rates)
    added = corrections.join(stored.select(*RATE_KEY), RATE_KEY, "left_anti").select(*stored.columns)
    added = spark.read.parquet(write_table(added, f"{run}/rates"))
    known = stored.unionByName(added)

    currencies = known.select("currency_rk").distinct()
    before, after = (rate_calendar(r, first_day, last_day, currencies).withColumn("reduced_cource", F.coalesce("reduced_cource", F.lit(1.0))) for r in (stored, known))
    changed = (
        after.withColumnRenamed("reduced_cource", "rate_after")
        .join(before.withColumnRenamed("reduced_cource", "rate_before"), ["currency_rk", "on_date"])
        .where(F.col("rate_after") != F.col("rate_before"))
    )
    changed = spark.read.parquet(write_table(changed, f"{run}/changed"))
    days = [r[0] for r in changed.select("on_date").distinct().collect()]  # days of the period at most
    mart = spark.read.parquet(turnover).where(F.col("on_date").isin(days))
    columns = mart.columns
    placed = latest_valid(mart, accounts.hint("merge"), "account_rk", "on_date", "data_actual_date", "data_actual_end_date", ["currency_rk"])
    rows = placed.join(changed, ["currency_rk", "on_date"], "left")
    rows = spark.read.parquet(write_table(rows, f"{run}/rows"))

    is_changed = F.col("rate_after").isNotNull()
    restated = {f"{side}_amount_base": F.when(is_changed, F.col(f"{side}_amount") * F.col("rate_after")).otherwise(F.col(f"{side}_amount_base")) for side in ("debet", "credit")}
    if days:
        replace_partitions(rows.withColumns(restated).select(*columns), turnover, "on_date")
    write_table(added, rates, mode="append")  # last, so that a run that broke off finds the same differences
    more = F.col("rate_after") - F.col("rate_before")
    differences = [(F.sum(f"{side}_amount") * F.first(more)).alias(f"{side}_difference") for side in ("debet", "credit")]
    return rows.where(is_changed).groupBy("on_date", "currency_rk", "rate_before", "rate_after").agg(*differences)
