"""Where jobs put the tables they write.

Every job writes its results (backups, repaired tables, marts, exported
files) below one shared root: the folder the cluster names in
``spark.checkpoint.dir``. That folder lives on storage every executor can
reach, so a written table survives the loss of any executor and cuts the
lineage of long plans. Each run gets a fresh sub-folder, so a run never
overwrites a table another run, or its own plan, is still reading.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on a cluster must name one; a single-machine (``local``)
    session without one gets a fresh scratch folder, set as its checkpoint
    folder so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; jobs write their tables below it"
            )
        root = tempfile.mkdtemp(prefix="tallyframe-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the tables of one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tallyframe/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _under(path: str, files: list[str]) -> bool:
    target = path.rstrip("/")
    for f in files:
        plain = f.split("://", 1)[-1] if "://" in f else f
        bare = target.split("://", 1)[-1] if "://" in target else target
        if plain == bare or plain.startswith(bare + "/"):
            return True
    return False


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path.

    Refuses to overwrite a location the plan of ``df`` reads from: Spark would
    delete the input files before reading them. With ``partition_by``, rows of
    one partition are brought together first, so that not every task writes a
    small file into every folder.
    """
    if mode == "overwrite" and _exists(df.sparkSession, path) and _under(path, df.inputFiles()):
        raise ValueError(f"refusing to overwrite {path}: the plan reads from it")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> str:
    """Replace those partitions of the table at ``path`` that ``df`` has rows of, and leave the files of all others.

    The table is created if there is none. ``df`` must read from somewhere else.
    """
    if _exists(df.sparkSession, path) and _under(path, df.inputFiles()):
        raise ValueError(f"refusing to overwrite partitions of {path}: the plan reads from it")
    writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    return path


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, None if there is none yet."""
    return spark.read.parquet(path) if _exists(spark, path) else None


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a backup copy of ``df`` and return a frame reading the copy."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
