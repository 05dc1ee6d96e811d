"""Mix sources of documents to target weights.

Weighted fair queueing: within its source, each document stands at a shuffled
place; its virtual finish time is the number of source words up to and
including it, divided by the source's target. Taking all documents in order of
finish time, up to the total budget, serves every source in proportion to its
target. A source whose target exceeds its size goes round again: its second
copy of a document finishes one source size later.

Everything is DataFrame expressions. Running totals never put a source, or the
whole corpus, into one window: documents fall into ``SLICES`` slices of their
shuffled place (or of virtual time), slice totals are summed first, and the
rows of each slice are summed apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import persisted, word_count

SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Target of each source: source, source_size, target.

    ``sizes`` has one row per source (source, source_size). Sources in code
    point order, null last, take the ``weights`` in turn and share the total
    size by weight. No target exceeds ``max_repeats`` times its source's size;
    what a full source leaves is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
    # In order of cap per weight, sources fill up one after the other. "level" is what a unit of
    # weight would get if all earlier sources were full; the first that isn't full sets it for the rest.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    leveled = sources.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    open_level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap")))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def _slice_totals(rows: DataFrame, keys: list[str], slice_: str, size: str) -> DataFrame:
    """Words in all earlier slices (``before``), per ``keys`` and slice."""
    earlier = Window.partitionBy(*keys).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.groupBy(*keys, slice_)
        .agg(F.sum(size).alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .drop("words")
    )


def _same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    on = F.lit(True)
    for k in keys:
        on = on & a[k].eqNullSafe(b[k])
    return on


def _place(key: Column, text: Column) -> Column:
    """A document's shuffled place within its source."""
    return F.when(key.isNull(), F.xxhash64(F.lit("text"), text)).otherwise(F.xxhash64(F.lit("key"), key.cast("string")))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``key``, ``source``, size (words), source_size,
    target (of its source, in words), place (its shuffled place) and copies (0 to ``max_repeats``).

    The order is a hash of the key, so reruns agree. Rows of a source that
    share a key are taken together. A null key stands for its text. Null and
    empty texts have size 0 and are taken with the documents around them; a
    null source is a source of its own. An empty table gives an empty result.
    """
    sized = persisted(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _place(F.col(key), F.col(text)).alias("place")))
    sized = sized.withColumn("slice", F.shiftrightunsigned("place", 52))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)

    totals = _slice_totals(sized, ["source"], "slice", "size")
    within = Window.partitionBy("source", "slice").orderBy("place")  # rows of equal place end together
    timed = (
        sized.withColumn("cum", F.sum("size").over(within))
        .join(totals.withColumnsRenamed({"source": "s1", "slice": "b1"}), F.col("source").eqNullSafe(F.col("s1")) & (F.col("slice") == F.col("b1")))
        .withColumn("served", F.col("cum") + F.col("before"))
        .drop("s1", "b1", "before", "cum", "slice")
        .join(targets.withColumnRenamed("source", "s2"), F.col("source").eqNullSafe(F.col("s2")))
        .drop("s2")
    )
    timed = persisted(timed)
    rounds = F.least(F.lit(max_repeats), F.ceil(F.col("target") / F.col("source_size"))).cast("int")
    finish = (F.col("served") + F.col("round") * F.col("source_size")) / F.col("target")
    queue = (
        timed.where(F.col("size") > 0)
        .select("size", "served", "source_size", "target", F.explode(F.sequence(F.lit(0), rounds - 1)).alias("round"))
        .select("size", finish.alias("finish"))
        .withColumn("slice", F.floor(F.col("finish") * SLICES))
    )
    budget = timed.agg(F.sum("size")).first()[0] or 0
    totals = _slice_totals(queue.withColumn("all", F.lit(0)), ["all"], "slice", "size").drop("all")
    by_finish = Window.partitionBy("slice").orderBy("finish")
    last = (
        queue.withColumn("cum", F.sum("size").over(by_finish))
        .join(totals, "slice")
        .where(F.col("cum") + F.col("before") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    last = F.lit(last if last is not None else -1.0)
    turns = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: F.when((r < rounds) & ((F.col("served") + r * F.col("source_size")) / F.col("target") <= last), 1).otherwise(0))
    copies = F.when(F.col("target") > 0, F.aggregate(turns, F.lit(0), lambda a, x: a + x)).otherwise(0)
    return timed.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "place", copies.cast("int").alias("copies"))


def apply_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``docs`` with each document as often as the mix takes it."""
    copies = mix_sources(docs, key, text, source, **options)
    unit = _place(F.col(key), F.col(text)).alias("_place")
    taken = copies.where("copies > 0").select(F.col(source).alias("_source"), F.col("place").alias("_place"), "copies").distinct()
    named = docs.withColumn("_place", unit)
    joined = named.join(taken, (named["_place"] == taken["_place"]) & named[source].eqNullSafe(taken["_source"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[docs[c] for c in docs.columns])
