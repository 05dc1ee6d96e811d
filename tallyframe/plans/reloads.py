"""Reloading deal and product versions from delivered files, with a record of what each file did.

The stored sources lack versions that later files bring. The files are merged
in the order in which they came; each merged row keeps the name of the file that added or
last replaced it. Counted per effective date, that shows which gaps the
reload closed.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import keep_first
from tallyframe.operators.marts import loan_holiday_info
from tallyframe.operators.merge import DEAL_RULES, PRODUCT_RULES, merge_traced
from tallyframe.plans.ledger_jobs import audit_log
from tallyframe.plans.loans import deal_order, product_order, read_loan_source_file
from tallyframe.sources.storage import write_table

SOURCES = {"deal_info": (DEAL_RULES, deal_order), "product": (PRODUCT_RULES, product_order)}


def merge_source_files(spark: SparkSession, name: str, stored: DataFrame, files: Mapping[str, str], target: str) -> DataFrame:
    """Merge ``files`` (name: path, in order of arrival) into the ``stored`` rows of a loan source.

    Writes the merged table to ``target`` with ``loaded_from``, the file that a row comes
    from (NULL: it stands as stored). Stored rows and each file first keep one row per
    version. Returns per effective date the versions before, added, changed and after.
    """
    rules, order = SOURCES[name]
    batches = [stored, *[read_loan_source_file(spark, path, stored.schema) for path in files.values()]]
    traced = merge_traced([keep_first(b, rules.keys, order(b)) for b in batches], rules)
    names = F.array(F.lit(None).cast("string"), *[F.lit(n) for n in files])
    rows = traced.withColumn("loaded_from", names[F.col("from_batch")]).drop("from_batch")
    merged = spark.read.parquet(write_table(rows, target))
    was_stored = F.col("was_stored")
    return merged.groupBy("effective_from_date").agg(
        F.count_if(was_stored).alias("versions_before"),
        F.count_if(~was_stored).alias("added"),
        F.count_if(was_stored & F.col("loaded_from").isNotNull()).alias("changed"),
        F.count("*").alias("versions_after"),
    )


def reload_from_files(
    spark: SparkSession, stored: Mapping[str, DataFrame], files: Mapping[str, Mapping[str, str]], holidays: DataFrame, target: str
) -> DataFrame:
    """Merge the delivered deal and product files below ``target`` and rebuild the loan-holiday mart there.

    ``stored`` and ``files`` are given for ``deal_info`` and ``product``. Returns what
    the files did per table_name and effective_from_date.
    """
    log = audit_log(spark)

    def merge(name: str) -> DataFrame:
        with log.step(f"reload {name}"):
            return merge_source_files(spark, name, stored[name], files[name], f"{target}/{name}")

    with ThreadPoolExecutor(max_workers=len(SOURCES)) as pool:
        done = dict(zip(SOURCES, pool.map(merge, SOURCES)))
    with log.step("rebuild loan_holiday_info"):
        deals, products = (spark.read.parquet(f"{target}/{name}").select(*stored[name].columns) for name in ("deal_info", "product"))
        write_table(loan_holiday_info(deals, holidays, products), f"{target}/loan_holiday_info")
    deals, products = (done[name].select(F.lit(name).alias("table_name"), "*") for name in ("deal_info", "product"))
    return deals.unionByName(products)
