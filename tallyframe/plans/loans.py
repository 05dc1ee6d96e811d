"""Loan-area jobs: deal and product versions, their reload and the loan-holiday mart.

``deal_info`` and ``product`` hold every delivered row with its
``load_date``. Rows of the earliest load are the stored table; every later
load is a reload batch, applied in date order. The mart joins each deal
version with its repayment holidays and product name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from tallyframe.operators.dedup import ascending_rest, keep_first
from tallyframe.operators.marts import loan_holiday_exposure as build_loan_holiday_exposure
from tallyframe.operators.marts import loan_holiday_info as build_loan_holiday_info
from tallyframe.operators.merge import DEAL_RULES, PRODUCT_RULES, merge_load_actions, merge_loads
from tallyframe.operators.quality import (
    approx_distinct_keys,
    cell_changes,
    key_profile,
    missing_versions as count_missing_versions,
)
from tallyframe.sources.delimited import CP1251, cast_to, read_delimited
from tallyframe.sources.storage import new_run, write_table
from tallyframe.sources.tables import read_table

DEAL_KEY = ("deal_rk", "effective_from_date")
PRODUCT_KEY = ("product_rk", "effective_from_date")
CLIENT_KEY = ("client_rk", "effective_from_date")


def deal_order(df: DataFrame) -> list[Column]:
    """Deal dedup order: latest start date (NULL first), then the rest ascending."""
    return [F.col("deal_start_date").desc_nulls_first(), *ascending_rest(df, ["load_date", *DEAL_KEY, "deal_start_date"])]


def product_order(df: DataFrame) -> list[Column]:
    """Product dedup order: greatest name in binary order (NULL first), then earliest end."""
    return [F.col("product_name").desc_nulls_first(), F.col("effective_to_date").asc_nulls_first()]


def dedup_deals(deals: DataFrame) -> DataFrame:
    """One deal row per load and version."""
    return keep_first(deals, ["load_date", *DEAL_KEY], deal_order(deals))


def dedup_products(products: DataFrame) -> DataFrame:
    """One product row per load and version."""
    return keep_first(products, ["load_date", *PRODUCT_KEY], product_order(products))


def deal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal rows deduplicated per load, deal and effective date."""
    return dedup_deals(read_table(spark, data_dir, "deal_info"))


def product_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows deduplicated per load, product and effective date."""
    return dedup_products(read_table(spark, data_dir, "product"))


def stored_rows(df: DataFrame) -> DataFrame:
    """Rows of the earliest load: the stored table."""
    first = df.agg(F.min("load_date")).first()[0]
    return df.where(F.col("load_date") == F.lit(first))


def merged_deals(deals: DataFrame) -> DataFrame:
    """Stored deals after every reload, in one pass; the plan fails if a load holds a key twice."""
    return merge_loads(dedup_deals(deals), "load_date", DEAL_RULES)


def merged_products(products: DataFrame) -> DataFrame:
    """Stored products after every reload, in one pass."""
    return merge_loads(dedup_products(products), "load_date", PRODUCT_RULES)


def upsert_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored deal versions after applying every reload batch in date order."""
    return merged_deals(read_table(spark, data_dir, "deal_info"))


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored product versions after applying every reload batch in date order."""
    return merged_products(read_table(spark, data_dir, "product"))


def upsert_deal_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal versions inserted, updated, left unchanged and retained by the reload."""
    deals = read_table(spark, data_dir, "deal_info")
    return merge_load_actions(dedup_deals(deals), "load_date", DEAL_RULES)


def deal_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field that the reload changed in the stored deals, and each version it added."""
    deals = read_table(spark, data_dir, "deal_info")
    return cell_changes(dedup_deals(stored_rows(deals)).drop("load_date"), merged_deals(deals), DEAL_KEY)


def loan_holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the loan-holiday mart in full from the stored deal and product rows."""
    run = new_run(spark, "loan_holiday_info")
    mart = build_loan_holiday_info(
        stored_rows(read_table(spark, data_dir, "deal_info")).drop("load_date"),
        read_table(spark, data_dir, "loan_holiday"),
        stored_rows(read_table(spark, data_dir, "product")).drop("load_date"),
    )
    return spark.read.parquet(write_table(mart, f"{run}/loan_holiday_info"))


def loan_holiday_exposure(
    spark: SparkSession, data_dir: str, first_month: str = "2023-01-01", last_month: str = "2023-12-01"
) -> DataFrame:
    """Deals and sums on a repayment holiday per department and month of 2023, after every reload."""
    return build_loan_holiday_exposure(
        upsert_deals(spark, data_dir), read_table(spark, data_dir, "loan_holiday"), first_month, last_month
    )


def loan_holiday_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan-holiday mart's rows without the account reference."""
    return build_loan_holiday_info(
        stored_rows(read_table(spark, data_dir, "deal_info")).drop("load_date"),
        read_table(spark, data_dir, "loan_holiday"),
        stored_rows(read_table(spark, data_dir, "product")).drop("load_date"),
        with_account=False,
    )


def reload_loan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reload batches to stored deals and products, write them, rebuild the mart.

    Stored rows and each batch are deduplicated by key; the merge plan
    checks every load's keys are unique before it merges (a repeat fails the
    write). The merged tables are written first and the mart is built from
    what was written.
    """
    run = new_run(spark, "reload_loan_sources")

    def merge_and_write(name: str, merged) -> str:
        return write_table(merged(read_table(spark, data_dir, name)), f"{run}/{name}")

    # Deals and products are independent sources: merge and write them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = {name: pool.submit(merge_and_write, name, merged) for name, merged in (("deal_info", merged_deals), ("product", merged_products))}
    written = {name: job.result() for name, job in jobs.items()}
    mart = build_loan_holiday_info(
        spark.read.parquet(written["deal_info"]),
        read_table(spark, data_dir, "loan_holiday"),
        spark.read.parquet(written["product"]),
    )
    return spark.read.parquet(write_table(mart, f"{run}/loan_holiday_info"))


def missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and effective date: versions reloads bring that stored rows lack."""
    out = None
    for name, keys in (("deal_info", ("deal_rk",)), ("product", ("product_rk",))):
        df = read_table(spark, data_dir, name)
        first = df.agg(F.min("load_date")).first()[0]
        stored = df.where(F.col("load_date") == F.lit(first))
        reloads = df.where(F.col("load_date") > F.lit(first))
        part = count_missing_versions(stored, reloads, keys, "effective_from_date").select(
            F.lit(name).alias("table_name"), "effective_from_date", "missing_versions"
        )
        out = part if out is None else out.unionByName(part)
    return out


def deal_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct deals per deal effective date, all loads together."""
    return (
        read_table(spark, data_dir, "deal_info")
        .groupBy("effective_from_date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("deal_rk").alias("deal_count"))
    )


def deal_versions_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per effective date: deal versions whose product has no version starting that day."""
    deals = read_table(spark, data_dir, "deal_info").select("deal_rk", "effective_from_date", "product_rk")
    products = read_table(spark, data_dir, "product").select("product_rk", "effective_from_date").distinct()
    versions = deals.select(*DEAL_KEY).distinct()
    matched = (
        deals.distinct()
        .join(products, ["product_rk", "effective_from_date"], "left_semi")
        .select(*DEAL_KEY)
        .distinct()
    )
    lacking = versions.join(matched, list(DEAL_KEY), "left_anti")
    return lacking.groupBy("effective_from_date").agg(F.count(F.lit(1)).alias("deal_versions"))


def holiday_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal versions with two or more holidays, beside their deal row count."""
    holidays = (
        read_table(spark, data_dir, "loan_holiday")
        .groupBy(*DEAL_KEY)
        .agg(F.count(F.lit(1)).alias("holiday_rows"))
        .where(F.col("holiday_rows") >= 2)
    )
    deals = read_table(spark, data_dir, "deal_info").groupBy(*DEAL_KEY).agg(F.count(F.lit(1)).alias("deal_rows"))
    h, d = holidays.alias("h"), deals.alias("d")
    joined = h.join(
        d,
        (F.col("h.deal_rk") == F.col("d.deal_rk")) & (F.col("h.effective_from_date") == F.col("d.effective_from_date")),
        "left",
    )
    return joined.select(
        F.col("h.deal_rk").alias("deal_rk"),
        F.col("h.effective_from_date").alias("effective_from_date"),
        "holiday_rows",
        F.coalesce(F.col("deal_rows"), F.lit(0)).cast("long").alias("deal_rows"),
    )


def _profiled_sources(spark: SparkSession, data_dir: str):
    yield "deal_info", read_table(spark, data_dir, "deal_info"), DEAL_KEY
    yield "product", read_table(spark, data_dir, "product"), PRODUCT_KEY
    client = read_table(spark, data_dir, "dm_client")
    yield "dm_client", client.withColumn("load_date", F.lit(None).cast("date")), CLIENT_KEY


def loan_source_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and load: rows, distinct keys and distinct rows."""
    out = None
    for name, df, keys in _profiled_sources(spark, data_dir):
        part = key_profile(df, ["load_date"], keys).select(
            F.lit(name).alias("table_name"), "load_date", "row_count", "distinct_keys", "distinct_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: exact rows beside a sketch estimate of distinct keys."""
    out = None
    for name, df, keys in _profiled_sources(spark, data_dir):
        part = approx_distinct_keys(df, keys).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def read_loan_source_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A delivered loan source file (comma-separated cp1251 text, header row) as typed rows.

    Every field is read as text under the header's lower-cased names, then
    cast to ``schema``; a value that does not fit its type fails the read.
    """
    text = read_delimited(spark, path, sep=",", encoding=CP1251, multiline=True)
    return cast_to(text, schema)

