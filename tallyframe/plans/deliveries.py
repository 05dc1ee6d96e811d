"""Merging a day's delivered ledger files into the stored detail tables.

A delivery is a folder with one semicolon-separated text file per table. Each
file is checked like any load; rejected rows are set aside with their
reasons. What remains is merged by key. Stored balances are split by day,
versions by the year they start in; a merge reads only the periods that the delivery
mentions and rewrites only those in which something changed. Merging a
delivery again therefore rewrites no keyed table, which also makes a run that
broke off safe to repeat.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.conform import classify, number_checks
from tallyframe.operators.merge import (
    ACCOUNT_RULES,
    ACTIONS,
    BALANCE_RULES,
    CURRENCY_RULES,
    EXCHANGE_RATE_RULES,
    INSERTED,
    LEDGER_ACCOUNT_RULES,
    RETAINED,
    UNCHANGED,
    UPDATED,
    merge_marked,
)
from tallyframe.plans.ledger_jobs import LOAD_PARALLELISM, REASON, accept, audit_log
from tallyframe.sources.delimited import read_delimited
from tallyframe.sources.specs import DELIVERY_SPECS, TableSpec
from tallyframe.sources.storage import new_run, replace_partitions, stored_table, write_table

PERIOD = "period"
RULES = {
    "ft_balance_f": BALANCE_RULES,
    "md_account_d": ACCOUNT_RULES,
    "md_currency_d": CURRENCY_RULES,
    "md_exchange_rate_d": EXCHANGE_RATE_RULES,
    "md_ledger_account_s": LEDGER_ACCOUNT_RULES,
}


def read_ledger_file(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A delivered ledger file: every column as text, under the names of the spec, empty fields NULL."""
    text = read_delimited(spark, path, sep=";", encoding=spec.encoding, multiline=spec.line_breaks)
    return text.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in spec.columns])


def merge_by_period(spark: SparkSession, delivered: DataFrame, target: str, spec: TableSpec, run: str) -> dict[str, int]:
    """Merge ``delivered`` into the table at ``target``, which is split by ``spec.period``; returns keys per action.

    ``delivered`` must be a written table, as it is read several times.
    """
    periods = [r[0] for r in delivered.select(spec.period).distinct().collect()]  # days or years of the delivery
    stored = stored_table(spark, target)
    before = 0 if stored is None else stored.count()
    rows = delivered.limit(0) if stored is None else stored.where(F.col(PERIOD).isin(periods)).select(*spec.columns)
    marked = merge_marked(rows, delivered.select(*spec.columns), RULES[spec.name]).withColumn(PERIOD, spec.period)
    merged = spark.read.parquet(write_table(marked, f"{run}/merged/{spec.name}"))
    per_period = merged.groupBy(PERIOD, "action").count().collect()
    counts = {a: sum(r["count"] for r in per_period if r.action == a) for a in ACTIONS}
    counts[RETAINED] = before - counts[UPDATED] - counts[UNCHANGED]  # periods that weren't read included
    if changed := {r[PERIOD] for r in per_period if r.action in (INSERTED, UPDATED)}:
        replace_partitions(merged.where(F.col(PERIOD).isin([*changed])).drop("action"), target, PERIOD)
    return counts


def merge_delivery(spark: SparkSession, files: str, target: str, parallelism: int = LOAD_PARALLELISM) -> DataFrame:
    """Merge the files ``<files>/<table>.csv`` into the detail tables ``<target>/<table>``.

    Tables that don't exist yet are created. Postings have no key: the
    delivered ones replace all stored ones, and each counts as inserted. Returns
    table_name and the number of keys inserted, updated, unchanged and retained.
    Rejected rows and their reasons are kept below the run's folder.
    """
    run = new_run(spark, "merge_delivery")
    log = audit_log(spark)

    def merge(spec: TableSpec) -> tuple:
        with log.step(f"merge {spec.name}"):
            text = read_ledger_file(spark, f"{files}/{spec.name}.csv", spec)
            accepted, _, _ = accept(classify(text, spec, REASON, number_checks(spec)), spec, f"{run}/quarantine/{spec.name}")
            delivered = spark.read.parquet(write_table(accepted, f"{run}/delivered/{spec.name}"))
            if spec.name in RULES:
                counts = merge_by_period(spark, delivered, f"{target}/{spec.name}", spec, run)
            else:
                write_table(delivered, f"{target}/{spec.name}", partition_by=list(spec.partition_by))
                counts = dict.fromkeys(ACTIONS, 0) | {INSERTED: delivered.count()}
            return (spec.name, *[counts[a] for a in (INSERTED, UPDATED, UNCHANGED, RETAINED)])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        stats = list(pool.map(merge, DELIVERY_SPECS))
    return spark.createDataFrame(stats, "table_name string, inserted long, updated long, unchanged long, retained long")
