"""Posting text files loaded as they arrive.

Lines that can't be read don't stop the stream: they are set aside with their file
and the reasons. Each micro-batch writes below its own number, so one that
is repeated after a crash replaces what it had written, and nothing is lost or
loaded twice. Every batch, failed ones included, is in the audit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.operators.audit import END, ERROR, START, AuditLog
from tallyframe.operators.conform import classify, number_checks, with_numbers
from tallyframe.sources.specs import POSTING
from tallyframe.streaming.pipelines import BATCH

BROKEN = "broken_line"
LINES = StructType([StructField(c, StringType()) for c in (*POSTING.columns, BROKEN)])


def start_posting_files(
    spark: SparkSession, source: str, table: str, checkpoint: str, log: AuditLog, interval: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Load the semicolon-separated posting files that arrive in ``source``.

    Accepted rows go to ``<table>/accepted``, typed, with the file they came
    from and how often it holds them; rejected lines go to ``<table>/rejected``. Without
    ``interval`` the query ends once it has loaded what is there.
    """
    reader = spark.readStream.schema(LINES).option("header", True).option("sep", ";").option("columnNameOfCorruptRecord", BROKEN)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.csv(source).select(*LINES.names, F.col("_metadata.file_path").alias("file"))

    def load(batch: DataFrame, number: int) -> None:
        step = f"posting files, batch {number}"
        log.mark(step, START)
        try:
            log.mark(step, END, f"{_load(batch, table, number)} lines")
        except Exception as failure:
            log.mark(step, ERROR, f"{type(failure).__name__}: {failure}")
            raise

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def _load(batch: DataFrame, table: str, number: int) -> int:
    """Write the accepted and rejected lines of a batch; returns how many there were."""
    text = batch.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in POSTING.columns], BROKEN, "file")
    reasons = classify(text, POSTING, "reason", number_checks(POSTING), keep=(BROKEN, "file"))
    reasons = reasons.withColumn("reason", F.when(F.col(BROKEN).isNotNull(), "number of fields").otherwise(F.col("reason"))).persist()
    try:
        rejected = reasons.where(F.col("reason").isNotNull())
        line = F.coalesce(F.col(BROKEN), F.concat_ws(";", *[F.coalesce(c, F.lit("")) for c in POSTING.columns]))
        rejected.select("file", "reason", line.alias("line")).write.mode("overwrite").parquet(f"{table}/rejected/{BATCH}={number}")
        good = with_numbers(reasons.where(F.col("reason").isNull()), POSTING)
        rows = good.select(*[POSTING.typed_column(c) for c in POSTING.columns], "file").groupBy(*POSTING.columns, "file").agg(F.count("*").alias("lines"))
        rows.write.mode("overwrite").parquet(f"{table}/accepted/{BATCH}={number}")
        return reasons.count()
    finally:
        reasons.unpersist()


def read_postings(spark: SparkSession, table: str) -> DataFrame:
    """The typed postings loaded so far, identical ones once."""
    return spark.read.parquet(f"{table}/accepted").select(*POSTING.columns).dropDuplicates()


def files_loaded(spark: SparkSession, table: str, name: str = "(.*)") -> DataFrame:
    """Per delivered file: lines read and rejected, and distinct rows loaded.

    ``name`` is a pattern whose first group tells the parts of one delivered file from
    those of others, by their paths.
    """
    file = F.regexp_extract("file", name, 1).alias("file")
    accepted = spark.read.parquet(f"{table}/accepted").groupBy(file, *POSTING.columns).agg(F.sum("lines").alias("lines"))
    accepted = accepted.groupBy("file").agg(F.sum("lines").alias("lines"), F.count("*").alias("rows"))
    rejected = spark.read.parquet(f"{table}/rejected").groupBy(file).agg(F.count("*").alias("rejected"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return accepted.join(rejected, "file", "full_outer").select(
        "file", (count("lines") + count("rejected")).alias("lines_read"), count("rejected").alias("lines_rejected"), count("rows").alias("rows_loaded")
    )
