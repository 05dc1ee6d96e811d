"""Client mart deduplication.

The client mart must hold one row per client and effective date. Where
several rows share the pair, the least row by the remaining columns (in
table order, ascending, NULL first, binary text order) survives, so the
result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tallyframe.operators.dedup import ascending_rest, keep_first, surplus_rows
from tallyframe.sources.storage import new_run, write_table
from tallyframe.sources.tables import read_table

CLIENT_KEY = ("client_rk", "effective_from_date")


def client_order(df: DataFrame) -> list[Column]:
    return ascending_rest(df, CLIENT_KEY)


def client_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client row copies the deduplication removes, identical copies included."""
    clients = read_table(spark, data_dir, "dm_client")
    return surplus_rows(clients, CLIENT_KEY, client_order(clients))


def dedup_client_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the removed rows and the deduplicated client mart; return the mart."""
    run = new_run(spark, "dedup_client_mart")
    clients = read_table(spark, data_dir, "dm_client")
    write_table(surplus_rows(clients, CLIENT_KEY, client_order(clients)), f"{run}/dm_client_surplus")
    mart = keep_first(clients, CLIENT_KEY, client_order(clients))
    return spark.read.parquet(write_table(mart, f"{run}/dm_client"))
