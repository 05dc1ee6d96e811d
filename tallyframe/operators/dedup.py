"""Keyed and whole-row deduplication.

``keep_first`` keeps one row per key by an explicit order. It is expressed
as ``row_number() == 1`` over a key window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: every map task forwards at most one
row per key, so a key holding a large share of the rows does not land whole
in one task.

The other operators cover the warehouse's duplicate handling: listing the
rows a keyed dedup removes, dropping every copy of an ambiguous key, and
finding rows delivered more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copies emitted per generated array when rows are replicated; bounds the
# memory one input row needs however many copies it stands for.
REPLICATE_CHUNK = 4096


def ascending_rest(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Tie-break order: remaining columns in table order, ascending, NULL first."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in set(exclude)]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``: the first under ``order``.

    ``order`` should end in a total order over the remaining columns (see
    ``ascending_rest``) so that the survivor does not depend on row order or
    partitioning; identical rows then tie harmlessly.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 vanish).

    The copies are generated in chunks of at most ``REPLICATE_CHUNK``, so a
    row standing for millions of copies never materialises one huge array.
    """
    n = F.col(count_col)
    chunked = df.where(n >= 1).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / REPLICATE_CHUNK).cast("long")))
    )
    take = F.least(F.lit(REPLICATE_CHUNK).cast("long"), n - F.col("_chunk") * REPLICATE_CHUNK)
    return (
        chunked.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), take)))
        .drop("_chunk", "_copy", count_col)
    )


def surplus_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row copy that ``keep_first(df, keys, order)`` removes.

    Survivors plus this output equal the input as a multiset: a survivor
    present n times contributes n - 1 copies, every other row all its copies.
    Identical rows are counted first (a map-side combined aggregate), so the
    work grows with distinct rows, not copies.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    survivors = keep_first(df, keys, order).select(*[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn(
        "_survivor", F.lit(1)
    )
    cond = [counted[c].eqNullSafe(survivors[f"_s_{c}"]) for c in cols]
    marked = counted.join(survivors, cond, "left")
    out = marked.select(
        *cols, (F.col("_copies") - F.coalesce(F.col("_survivor"), F.lit(0))).alias("_copies")
    )
    return replicate_rows(out, "_copies")


def drop_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows whose ``keys`` occur once; every copy of a repeated key goes.

    This is deliberately not a keyed dedup: when two different rows claim the
    same key, neither is trusted. Keys are counted with a map-side combined
    aggregate and the single ones kept with a semi-join, so a key holding
    many rows never has to fit in one task.
    """
    distinct = df.dropDuplicates()
    single = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    cond = [distinct[k].eqNullSafe(single[k]) for k in keys]
    return distinct.join(single, cond, "left_semi")


def exact_repeats(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Distinct rows delivered two or more times, with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col)).where(F.col(copies_col) >= 2)
