"""Drop lines that repeat across a corpus, copies with a few typing differences included.

A segment-partition join finds lines within ``max_edits`` edits. Cut into
max_edits + 1 segments, a line shares at least one whole segment with every
such line. Each line is entered under its segments and probes for those of
lines as long or a little shorter, only at places where a segment can have
moved to. Pairs that meet are verified with a bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import persisted, text_slices, word_count
from tallyframe.llm.graph import components
from tallyframe.llm.postings import bucketed, buckets, marked, membership, pack

MAX_EDITS = 2
MIN_CHARS = 25  # shorter lines repeat only if they are equal
MIN_WORDS = 3  # shorter lines with fewer words carry too little meaning to be repeats
_SEED = 42  # of Spark's xxhash64


def line_id(line: str) -> int:
    """What xxhash64 gives for the line in Spark."""
    return int(np.uint64(xxhash.xxh64_intdigest(line, _SEED)).astype(np.int64))


def segments(length: int, max_edits: int) -> list[tuple[int, int]]:
    """(start, size) of the max_edits + 1 segments of a line; sizes differ by one at most."""
    size, longer = divmod(length, max_edits + 1)
    sizes = [size + (i >= max_edits + 1 - longer) for i in range(max_edits + 1)]
    return [(sum(sizes[:i]), s) for i, s in enumerate(sizes)]


def signatures(line: str, max_edits: int) -> Iterator[int]:
    """Hashes of a line's own segments (even) and of its probes (odd, one more than the segment's)."""
    n = len(line)
    for length in range(max(n - max_edits, MIN_CHARS), n + 1):
        shift = n - length
        for i, (start, size) in enumerate(segments(length, max_edits)):
            seed = length * 64 + i
            if not shift:
                yield xxhash.xxh64_intdigest(line[start : start + size], seed) & ~1
            # Left of the segment at most i edits have been made if none of the segments before matches,
            # and right of it as many as segments are left; the shift of the whole line is known.
            first = max(start - i, start + shift - (max_edits - i), 0)
            last = min(start + i, start + shift + (max_edits - i), n - size)
            for at in range(first, last + 1):
                yield xxhash.xxh64_intdigest(line[at : at + size], seed) | 1


def pair_parity(line: str) -> int:
    """64 bits, each the parity of how many character pairs of a line hash to it.

    An edit takes away at most two pairs and adds at most two, so it changes at most four bits.
    """
    c = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
    slots = (c[:-1] * np.uint32(0x9E3779B1) + c[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(26)
    return int.from_bytes(np.packbits(np.bincount(slots, minlength=64).astype(np.uint8) & 1).tobytes(), "little")


def edit_distance(a: str, b: str, most: int) -> int:
    """Edits between two lines, or ``most`` + 1 if there are more.

    Bit-parallel: each integer holds the differences of a whole column. What
    both lines start and end with is left out first, and the count stops once
    the rest cannot bring it back to ``most``.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return min(len(a) + len(b), most + 1)
    where: dict[str, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, score = full, 0, len(a)
    for left, y in zip(range(len(b) - 1, -1, -1), b):
        hit = where.get(y, 0)
        diagonal = (((hit & up) + up) ^ up) | hit | down
        right, back = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right & top) - bool(back & top)
        if score - left > most:
            return most + 1
        right = right << 1 | 1
        up = (back << 1 | ~(diagonal | right)) & full
        down = right & diagonal & full
    return score


def similar_lines(docs: DataFrame, text: str = "text", max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of different lines within ``max_edits`` edits: a, b (hashes of the lines by xxhash64)."""
    number = buckets(docs)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices((t.as_py() for t in batch.column("text")), 1 << 21):
                lines = {line for t in texts for line in t.split("\n") if len(line) >= MIN_CHARS}
                keys, refs, sketches = [], [], []
                for line in lines:
                    before = len(keys)
                    keys += signatures(line, max_edits)
                    refs += [line_id(line)] * (len(keys) - before)
                    sketches += [pair_parity(line)] * (len(keys) - before)
                yield from pack(np.array(keys, np.uint64), np.array(refs, np.int64), number, np.array(sketches, np.uint64))

    def meet(keys: np.ndarray, refs: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probes with the segments they hit, unless the lines' character pairs differ too much."""
        for step in range(1, len(keys)):
            same = np.flatnonzero(keys[step:] >> np.uint64(1) == keys[:-step] >> np.uint64(1))
            if not len(same):
                return
            near = np.bitwise_count(sketches[same] ^ sketches[same + step]) <= 4 * max_edits
            same = same[near & (keys[same] != keys[same + step]) & (refs[same] != refs[same + step])]
            yield np.minimum(refs[same], refs[same + step]), np.maximum(refs[same], refs[same + step])

    met = persisted(bucketed(docs.select(F.col(text).alias("text")), enter, meet, sketched=True).distinct())
    marks = docs.sparkSession.sparkContext.broadcast(membership(met.select(F.explode(F.array("a", "b")).alias("id")), "id"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lines that may be in a pair."""
        for batch in batches:
            for texts in text_slices((t.as_py() for t in batch.column("text")), 1 << 21):
                lines = [*{line for t in texts for line in t.split("\n") if len(line) >= MIN_CHARS}]
                ids = np.array([line_id(line) for line in lines], np.int64)
                at = np.flatnonzero(marked(marks.value, ids)) if lines else ids
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array([lines[i] for i in at], pa.string())], names=["line_id", "line"])

    lines = persisted(docs.select(F.col(text).alias("text")).mapInArrow(fetch, "line_id bigint, line string").groupBy("line_id").agg(F.first("line").alias("line")))
    both = met.join(lines.select(F.col("line_id").alias("a"), F.col("line").alias("first")), "a").join(lines.select(F.col("line_id").alias("b"), F.col("line").alias("second")), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("first").to_pylist(), batch.column("second").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([edit_distance(x, y, max_edits) <= max_edits for x, y in pairs], pa.bool_()))

    return both.select("a", "b", "first", "second").mapInArrow(verify, "a bigint, b bigint")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS) -> DataFrame:
    """Lines that stand elsewhere already: ``key``, text_id (xxhash64 of the text), repeats (line numbers from 0).

    Of lines that are equal, or linked by steps of at most ``max_edits`` edits,
    the first stays: that of the smallest key, highest up. Lines under
    ``MIN_CHARS`` characters are repeats only of equal lines, and never if they have fewer than
    ``MIN_WORDS`` words. Only documents with repeats are listed; rows that share key and text count as one document, and null texts have no lines.
    """
    lines = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.posexplode(F.split(F.col(text), "\n")).alias("at", "line"))
    lines = persisted(lines.where((F.length("line") >= MIN_CHARS) | (word_count(F.col("line")) >= MIN_WORDS)).select("key", "text_id", "at", F.xxhash64("line").alias("line_id")))
    group = components(similar_lines(docs, text, max_edits)).withColumnRenamed("node", "line_id")
    place = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_id", "at")
    counted = lines.groupBy("line_id").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    grouped = persisted(counted.join(group, "line_id", "left").withColumn("component", F.coalesce("component", "line_id")))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    known = grouped.select("line_id", "component").join(firsts, "component").select("line_id", "first")
    repeats = lines.join(known, "line_id").where(place != F.col("first"))
    return repeats.groupBy("key", "text_id").agg(F.sort_array(F.collect_set("at")).alias("repeats")).withColumnRenamed("key", key)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` lists. No document is dropped; one may be left empty."""
    found = repeated_lines(docs, key, text, max_edits).select(F.col(key).alias("_key"), F.col("text_id").alias("_text_id"), "repeats")
    named = docs.withColumn("_id", F.xxhash64(text))
    joined = named.join(found, (named["_id"] == found["_text_id"]) & named[key].eqNullSafe(found["_key"]), "left")
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains(F.col("repeats"), i))
    shorter = F.when(F.col("repeats").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[shorter.alias(c) if c == text else docs[c] for c in docs.columns])
