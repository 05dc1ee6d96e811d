"""The operators applied to whole tables with production parameters.

Each function takes (spark, data_dir) and returns a compact result: keys,
counts, scores and digests rather than texts.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, collocations, jaccard, knn, lines, mixing, near_vectors, passages, pieces, private_data, quality, token_counts
from tallyframe.sources.tables import read_table

HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 4 = 2, false)"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in each document: counts and a digest by exact patterns, and all spans as text."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def listed(kinds: dict) -> Column:
        return F.array_join(F.concat(*map(places, kinds)), ",")

    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in private_data.PATTERNS]
    everything = private_data.PATTERNS | private_data.CANDIDATES
    return found.select("doc_id", *counts, F.sha2(listed(private_data.PATTERNS), 256).alias("base_sha256"), listed(everything).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix of sources takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evidence = quality.fit(docs, read_table(spark, data_dir, "labels").where(f"NOT {HELD_OUT}"))
    scored = quality.score(docs, evidence)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 rows with the highest inner product for every hundredth vector."""
    return knn.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, _tokenizer("byte_bpe_50k.tiktoken"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.round_trip_digests(docs, _tokenizer("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85 % or more of their 4-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard.near_duplicates(docs, width=4, least=Fraction(85, 100)).drop("text_id")


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that stand elsewhere already, up to two edits apart: how many, and their numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = lines.repeated_lines(docs)
    return found.select("doc_id", F.size("repeats").cast("long").alias("n_repeats"), "repeats")


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages that another document keeps: how many passages and bytes, and which documents keep them."""
    found = passages.repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.select("doc_id", F.size("spans").cast("long").alias("n_passages"), size.alias("n_bytes"), "kept_in", "spans")


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of embeddings linked by a cosine of 0.95 or more."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
