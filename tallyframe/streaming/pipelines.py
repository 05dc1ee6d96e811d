"""Continuous versions of the balance and posting jobs (Structured Streaming).

Each pipeline reads a folder where Parquet files of an input table arrive,
keeps its progress in a checkpoint folder, and writes a result that is
exactly-once across stops and restarts:

``start_break_alerts``
    balance breaks as a stream-stream self-join on ``(account, day)``; rows
    may arrive in any order and late, so by default both sides keep every
    row with a known sum in join state (partitioned by the join key across
    tasks). With ``max_lateness_days`` the state is bounded: an event-time
    watermark on the balance date lets Spark drop rows older than that.
``start_daily_turnover``
    streaming deduplication of typed postings, then a streaming aggregate
    per ``(on_date, account_rk)`` in update mode; every micro-batch's
    changed rows are written under their batch id, and the mart is the
    latest row per key (``read_daily_turnover``). ``max_lateness_days``
    bounds the deduplication and aggregation state the same way. State is
    kept on the executors' disks, as it grows with all postings.
``start_snapshot_ingest``
    balance snapshot files merged by key into a snapshot table; bad dates
    are quarantined and a key that receives two different rows fails the
    stream. Each micro-batch is written under its batch id, so a replayed
    batch overwrites its own output instead of adding to it, and reads
    only the stored days it delivers rows for.

Start a pipeline, then ``run_available`` to process what has arrived (with
``availableNow``) or leave it running with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyframe.functions.dates import is_bad_date, is_empty_date, parse_date
from tallyframe.operators.ledger import posting_legs
from tallyframe.operators.quality import KeyViolation
from tallyframe.sources.storage import stored_table

BATCH = "batch_id"

# Every posting ever seen is state, which outgrows the memory of the executors: keep it in files on
# their disks, with one bound on the memory that all of them use.
_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, unless the session names a state store itself."""
    unset = {} if spark.conf.get(next(iter(_ON_DISK)), None) else {k: v for k, v in _ON_DISK.items() if spark.conf.get(k, None) is None}
    for name, value in unset.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_break_alerts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
    max_lateness_days: int | None = None,
) -> StreamingQuery:
    """Stream of balance breaks (``find_breaks`` with ``trust='closing'``) into ``sink``.

    Without ``max_lateness_days`` a row may arrive arbitrarily late and
    still pair up. With it, rows dated more than that many days before the
    latest date seen are no longer matched, and their state is dropped.
    """
    prev = _source(spark, source, schema, max_files).where(F.col("account_out_sum").isNotNull()).select(
        F.col("account_rk"),
        F.date_add(F.col("effective_date"), 1).alias("_next"),
        F.col("effective_date").alias("prev_date"),
        F.col("account_out_sum").alias("prev_out_sum"),
        F.col("effective_date").cast("timestamp").alias("_prev_ts"),
    )
    nxt = _source(spark, source, schema, max_files).where(F.col("account_in_sum").isNotNull()).select(
        F.col("account_rk").alias("_k"),
        F.col("effective_date").alias("next_date"),
        F.col("account_in_sum").alias("next_in_sum"),
        F.col("effective_date").cast("timestamp").alias("_next_ts"),
    )
    cond = (F.col("account_rk") == F.col("_k")) & (F.col("_next") == F.col("next_date"))
    if max_lateness_days is not None:
        delay = f"{max_lateness_days} days"
        prev = prev.withWatermark("_prev_ts", delay)
        nxt = nxt.withWatermark("_next_ts", delay)
        # The same day-after condition, stated on event time so the join can evict state.
        cond = cond & F.expr("_next_ts BETWEEN _prev_ts + interval 1 day AND _prev_ts + interval 1 day")
    pairs = prev.join(nxt, cond).where(F.col("prev_out_sum") != F.col("next_in_sum"))
    out = pairs.select(
        "account_rk", "prev_date", "prev_out_sum", "next_date", "next_in_sum", F.col("prev_out_sum").alias("correct_sum")
    )
    writer = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def start_daily_turnover(
    spark: SparkSession,
    source: str,
    schema: StructType,
    changelog: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
    max_lateness_days: int | None = None,
) -> StreamingQuery:
    """Streaming daily turnover; changed rows of each micro-batch go to ``changelog``.

    With ``max_lateness_days``, postings dated more than that many days
    before the latest posting date seen are dropped and the state of older
    days is released; without it every posting counts, however late.
    """
    postings = _source(spark, source, schema, max_files)
    typed = postings.select(
        parse_date("oper_date").alias("oper_date"),
        "credit_account_rk",
        "debet_account_rk",
        "credit_amount",
        "debet_amount",
    ).where(F.col("oper_date").isNotNull())
    if max_lateness_days is None:
        distinct = typed.dropDuplicates()
        legs = posting_legs(distinct)
        keys = ["on_date", "account_rk"]
    else:
        stamped = typed.withColumn("_ts", F.col("oper_date").cast("timestamp")).withWatermark(
            "_ts", f"{max_lateness_days} days"
        )
        distinct = stamped.dropDuplicates([*typed.columns, "_ts"])
        legs = posting_legs(distinct, keep=["_ts"])
        keys = ["on_date", "account_rk", "_ts"]
    turnover = (
        legs.groupBy(*keys)
        .agg(F.sum("credit_amount").alias("credit_amount"), F.sum("debet_amount").alias("debet_amount"))
        .select("on_date", "account_rk", "credit_amount", "debet_amount")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog}/{BATCH}={batch_id}")

    writer = turnover.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    with _state_on_disk(spark):
        return _trigger(writer, available_now, interval).start()


def read_daily_turnover(spark: SparkSession, changelog: str) -> DataFrame:
    """The turnover mart: for each key, its row from the latest micro-batch.

    A key is written at most once per batch, so ``max_by`` on the batch id
    picks one row; as a hash aggregate it collapses a key's many batches
    map-side, before the shuffle, however long the changelog grows.
    """
    log = spark.read.parquet(changelog)
    return log.groupBy("on_date", "account_rk").agg(
        F.max_by("credit_amount", BATCH).alias("credit_amount"),
        F.max_by("debet_amount", BATCH).alias("debet_amount"),
    )


def _existing(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    stored = stored_table(spark, path)
    return None if stored is None else stored.where(F.col(BATCH) < before)


# Days a micro-batch may span and still prune the stored table by a literal
# day list; a batch spanning more days reads it through a semi-join instead.
PRUNE_MAX_DAYS = 4096


def _same_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``stored`` (partitioned by ``on_date``) on the days ``batch`` holds.

    The days of one delivery are few (bounded by the calendar it covers), so
    they are fetched and applied as a partition filter: the scan then opens
    only those days' folders, however long the stored history grows.
    """
    dates = batch.select("on_date").distinct()
    days = [r[0] for r in dates.limit(PRUNE_MAX_DAYS + 1).collect()]
    if len(days) <= PRUNE_MAX_DAYS:
        return stored.where(F.col("on_date").isin(days)) if days else stored.limit(0)
    return stored.join(dates, "on_date", "left_semi")


def start_snapshot_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
) -> StreamingQuery:
    """Merge arriving balance snapshot files into ``table`` by ``(on_date, account_rk)``."""
    rows = _source(spark, source, schema, max_files)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds the quarantine, the key check and the merge; read its files once.
        batch.persist()
        try:
            _merge_snapshot_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge_snapshot_batch(batch: DataFrame, batch_id: int) -> None:
        bad = is_empty_date("on_date") | is_bad_date("on_date")
        batch.where(bad).write.mode("overwrite").parquet(f"{quarantine}/{BATCH}={batch_id}")
        typed = batch.where(~bad).select(
            parse_date("on_date").alias("on_date"), "account_rk", "currency_rk", "balance_out"
        ).dropDuplicates()
        stored = _existing(spark, table, batch_id)
        if stored is not None:
            stored = _same_days(stored, typed).drop(BATCH)
            candidates = typed.unionByName(stored).dropDuplicates()
        else:
            candidates = typed
        clash = candidates.groupBy("on_date", "account_rk").count().where(F.col("count") > 1).limit(1).collect()
        if clash:
            raise KeyViolation(
                f"balance snapshot key (on_date={clash[0]['on_date']}, account_rk={clash[0]['account_rk']}) "
                "received two different rows"
            )
        if stored is None:
            fresh = typed
        else:
            same = [typed[c].eqNullSafe(stored[c]) for c in typed.columns]
            fresh = typed.join(stored, same, "left_anti")
        (
            fresh.withColumn(BATCH, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("on_date", BATCH)
            .parquet(table)
        )

    writer = rows.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The merged snapshot table."""
    return spark.read.parquet(table).select("on_date", "account_rk", "currency_rk", "balance_out")
