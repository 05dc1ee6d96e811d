"""Phrases whose words stand together more often than apart.

Counting every run of words would shuffle a corpus several times over. Instead
a sample proposes phrases, and one pass over all texts counts these,
together with their negative border: phrases that were not proposed though
both their first and their last words were. A border phrase that turns out
frequent means that longer ones may be missing; an expansion pass then counts
all that such phrases open, and what is opened by these in turn, which closes
the border. As a phrase is never more frequent than its parts, the
result is complete whatever the sample held.

Most of the border is rare. So these passes count hashes of 32 bits in packed
lists, which never makes a phrase rarer than it is; a last pass counts
the phrases themselves that may be frequent, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import persisted
from tallyframe.llm.postings import buckets
from tallyframe.llm.shingles import mixed

SHARE = 0.1  # of the documents, whose phrases are proposed
AT_ONCE = 8_000_000  # bytes of text that a task counts at a time
BITS_PER_PHRASE = 24
MOST_BITS = 1 << 28  # 32 MB; beyond it, more phrases are counted than need be
PROBES = 3

# Upper-case ASCII letters become small, marks that end a piece become line feeds, and tabs spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")


def _probe(keys: np.ndarray, number: int) -> np.ndarray:
    """The hashes of 63 bits that probe ``number`` makes of the keys."""
    return mixed(keys + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(1)


class Known:
    """A bitmap of keys: what isn't in it is not among them."""

    def __init__(self, keys: DataFrame):
        self.bits = min(MOST_BITS, 1 << max(20, (keys.count() * BITS_PER_PHRASE).bit_length()))
        slots = keys.select(F.explode("probes").alias("probe")).select((F.pmod("probe", F.lit(self.bits)) + 1).alias("slot"))
        parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        size = 4096  # bytes that Spark puts into one bitmap
        self.marks = np.zeros(self.bits // 8, np.uint8)
        for p in parts.collect():
            self.marks[(p.part - 1) * size : p.part * size] = np.frombuffer(p.bits, np.uint8)

    def has(self, keys: np.ndarray, where: np.ndarray) -> np.ndarray:
        """Which of the keys may be in it, among those ``where`` holds."""
        at = np.flatnonzero(where)
        for i in range(PROBES):
            slot = _probe(keys[at], i) & np.uint64(self.bits - 1)
            at = at[self.marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0]
        found = np.zeros(len(keys), bool)
        found[at] = True
        return found


def _parts(text: bytes) -> Iterator[bytes]:
    """The text made plain, cut between pieces where it is longer than AT_ONCE."""
    text = text.translate(_PLAIN)
    start = 0
    while len(text) - start > AT_ONCE and (cut := text.rfind(b"\n", start + 1, start + AT_ONCE)) > 0:
        yield text[start:cut]
        start = cut
    yield text[start:]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, about AT_ONCE bytes of all languages at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            for part in _parts(text.as_py()):
                held.setdefault(lang, []).append(part)
                size += len(part)
                if size >= AT_ONCE:
                    yield from held.items()
                    held, size = {}, 0
    yield from held.items()


class Words:
    """The words of some texts in order, with line feeds between pieces."""

    def __init__(self, lang: str, texts: list[bytes], buckets: int):
        text = b"\n".join(texts).replace(b"\n", b" \n ")
        words = pc.split_pattern(pa.array([text], pa.large_binary()).cast(pa.large_string()), " ").flatten()
        table = words.filter(pc.not_equal(words, "")).dictionary_encode()
        self.names, self.code, self.buckets = table.dictionary, table.indices.to_numpy().astype(np.int64), buckets
        seed = xxhash.xxh3_64_intdigest(lang)
        self.each = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in self.names.to_pylist()], np.uint64)[self.code]
        self.inner = self.code != pc.index(self.names, "\n").as_py()

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: keys of the phrases from each place on, and whether they lie within a piece."""
        hashes, there = self.each, self.inner
        for size in range(1, longest + 1):
            if size > 1:
                hashes = mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.each[size - 1 :])
                there = there[:-1] & self.inner[size - 1 :]
            # A key is a bucket and 32 bits that tell the phrases in it apart.
            yield size, (hashes >> np.uint64(32)) % np.uint64(self.buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF), there


def _open(within: np.ndarray) -> np.ndarray:
    """Where a phrase starts whose first words and whose last words are both ``within``."""
    return within[:-1] & within[1:]


def _frequent_keys(docs: DataFrame, longest: int, known: list[Known], least: int) -> DataFrame:
    """Keys (probes, proposed) of phrases that may occur ``least`` times or more.

    Without ``known``, of all phrases. One ``known`` bitmap opens phrases: all words and
    the border are counted. A second one expands: what it opens is
    counted, and what these phrases open, but nothing that the first had opened.
    ``proposed`` tells which keys are in the last of ``known``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    number = buckets(docs)

    def wanted(words: Words) -> Iterator[np.ndarray]:
        """Keys to count, for each number of words."""
        known = shared.value
        opened: list[np.ndarray] = []
        for size, keys, there in words.phrases(longest):
            opened = [there & o for o in opened] if size > 1 else [there] * len(known)
            counted = opened[0] if known else there
            if len(known) > 1:
                counted = opened[1] & ~opened[0]
            yield keys[counted]
            opened = [k.has(keys, o) for k, o in zip(known, opened)]
            opened = [_open(o | counted if i else o) for i, o in enumerate(opened)]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _slices(batches):
            each = [np.unique(keys, return_counts=True) for keys in wanted(Words(lang, texts, number))]
            found, counts = (np.concatenate([e[i] for e in each]) for i in (0, 1))
            order = np.argsort(found >> np.uint64(32), kind="stable")
            bucket, starts = np.unique(found[order] >> np.uint64(32), return_index=True)
            entries = np.stack([found[order].astype("<u4"), counts[order].astype("<u4")], 1)
            parts = [e.tobytes() for e in np.split(entries, starts[1:])][: len(bucket)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(parts, pa.binary())], names=["bucket", "entries"])

    def total(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table["entries"].to_pylist()), "<u4").reshape(-1, 2)
        keys, place = np.unique(entries[:, 0], return_inverse=True)
        keys = keys[np.bincount(place, entries[:, 1]) >= least].astype(np.uint64) | np.uint64(table["bucket"][0].as_py() << 32)
        probes = np.stack([_probe(keys, i) for i in range(PROBES)], 1).view(np.int64)
        everywhere = np.ones(len(keys), bool)
        return pa.table({"probes": pa.array([*probes], pa.list_(pa.int64())), "proposed": shared.value[-1].has(keys, everywhere) if shared.value else everywhere})

    return docs.mapInArrow(tally, "bucket int, entries binary").groupBy("bucket").applyInArrow(total, "probes array<bigint>, proposed boolean")


def _together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers that are equal where both ``a`` and ``b`` are."""
    a, b = (np.unique(x, return_inverse=True)[1] for x in (a, b))
    return a * (b.max(initial=0) + 1) + b


def _counted(docs: DataFrame, longest: int, hopeful: Known) -> DataFrame:
    """Occurrences of the phrases in ``hopeful``: lang, phrase, words and count. The empty phrase stands for all words."""
    shared = docs.sparkSession.sparkContext.broadcast(hopeful)
    number = buckets(docs)

    def rows(lang: str, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.repeat(lang, len(phrases)), phrases.cast(pa.string()), pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _slices(batches):
            words = Words(lang, texts, number)
            code, names = words.code, words.names
            yield rows(lang, pa.array([""]), 0, np.array([words.inner.sum()]))
            for size, keys, there in words.phrases(longest):
                within = shared.value.has(keys, there & opened if size > 1 else there)
                opened = _open(within)
                at = np.flatnonzero(within)
                pairs = [code[at + i] * len(names) + code[at + i + 1] for i in range(0, size - 1, 2)]
                _, first, counts = np.unique(reduce(_together, pairs + [code[at + size - 1]] * (size % 2)), return_index=True, return_counts=True)
                each = [names.take(pa.array(code[at[first] + i])) for i in range(size)]
                yield rows(lang, pc.binary_join_element_wise(*each, pa.scalar(" ", names.type)), size, counts)

    return docs.mapInArrow(count, "lang string, phrase string, words int, count bigint").groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in a language.

    Returns lang, phrase (joined by spaces), words and count; a row with the empty
    phrase and 0 words counts all words of the language. Phrases are
    counted within pieces, which end at ``. , ; : ! ?`` and line breaks, with
    A-Z as a-z; occurrences may overlap. A null language is ``und``.
    """
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    proposed = persisted(_frequent_keys(rows.sample(SHARE, seed=11), longest, [], max(2, round(least * SHARE))))
    known = [Known(proposed)]
    found = persisted(_frequent_keys(rows, longest, known, least))
    if not found.where(~F.col("proposed")).isEmpty():  # the border holds frequent phrases
        known.append(Known(found))
        found = found.unionByName(persisted(_frequent_keys(rows, longest, known, least)))
    counts = _counted(rows, longest, Known(found))
    return persisted(counts.where((F.col("words") == 0) | (F.col("count") >= least)))


def _words(first: int | Column, number: int | Column) -> Column:
    """``number`` words of column ``phrase``, from the one at ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, number), " ")


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, within: Fraction = Fraction(80, 100), best: int = 2_000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``best`` collocations of each language.

    A phrase of 2 to ``longest`` words is cut in two where the parts hold together
    worst: ``score`` is floor(2,000,000 * a / (l + r)), with a, l and r the
    occurrences of the phrase and its parts; equal scores go to the first cut.
    Left out are phrases that stand inside a longer one in the share ``within`` of their
    occurrences or more. Returns lang, rank (from 1), phrase, a, l, r, n (all
    words of the language) and score; equal scores rank by a, then by phrase.
    """
    exact = "decimal(38,0)"
    found = frequent_phrases(docs, least, longest, text, lang)
    counts = found.select("lang", F.col("phrase").alias("part"), "count")
    phrases = found.where(F.col("words") > 1).withColumnRenamed("count", "a")

    # Each phrase is joined with its parts at once: both sides of every cut, and the words it stands around.
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    sides = cuts.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("left"))
    part = F.when(F.col("left"), _words(F.lit(1), F.col("cut"))).otherwise(_words(F.col("cut") + 1, F.col("words") - F.col("cut")))
    side = sides.withColumn("part", part).join(counts, ["lang", "part"])
    both = side.groupBy("lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("left"), F.col("count"))).alias("l"), F.max(F.when(~F.col("left"), F.col("count"))).alias("r"))
    score = F.expr(f"2000000 * cast(a AS {exact}) div (cast(l AS {exact}) + r)").cast("long")
    worst = both.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")).select("lang", "phrase", "a", "worst.*")

    # The most frequent longer phrase around each phrase decides whether it stands on its own.
    inner = phrases.where(F.col("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = inner.select("lang", _words(F.col("first"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    mostly = F.expr(f"{within.denominator} * cast(longer AS {exact}) >= {within.numerator} * cast(a AS {exact})")
    alone = worst.join(around, ["lang", "phrase"], "left").where(~F.coalesce(mostly, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    total = found.where(F.col("words") == 0).select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
