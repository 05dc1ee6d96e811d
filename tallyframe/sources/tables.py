"""Reading the warehouse's raw input tables.

Inputs arrive as one Parquet dataset per table inside a data folder, named
``<table>.parquet``. The ledger files keep their dates as text; the loan
sources, balances and client mart are already typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
