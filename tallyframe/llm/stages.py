"""The operators as filters and transforms of a documents table.

Each stage takes (spark, docs, data_dir). All but ``tokenize`` return the
columns of ``docs``. Null and empty texts pass through like others, as each
operator's own description says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, jaccard, lines, mixing, quality
from tallyframe.sources.tables import read_table

KEEP_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier holds to be more likely bad than good."""
    evidence = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return quality.score(docs, evidence, into="_score").where(F.col("_score") >= KEEP_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that stand in an earlier document, or earlier in the same one."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class that shares four fifths of its 5-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return mixing.apply_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
