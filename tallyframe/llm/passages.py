"""Find passages that repeat across documents: equal ones anywhere, similar ones by paragraph.

Every run of ``RUN`` words that stands in an earlier document is found, so the spans reach to
the ends of what is equal. The smallest hash of the short runs inside a run is
its seed. Equal runs have equal seeds, so only runs whose seed stands in several documents
are matched. Paragraphs (lines, and short texts as a whole) are compared by the
exact Jaccard similarity of their shingles. The document with the smallest key
keeps a passage, the others can lose it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import text_slices
from tallyframe.llm.jaccard import near_duplicates
from tallyframe.llm.postings import SKETCHED, bucketed, buckets, marked, membership, pack
from tallyframe.llm.shingles import AT_ONCE, mixed, words_of

RUN = 24
WIDTH = 5  # words of a shingle; shorter lines are no paragraphs
SIMILAR = Fraction(4, 5)


def word_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, seeds, texts, starts, ends) of all runs of ``RUN`` words inside a text; starts and ends in its bytes."""
    words, owner, starts, ends = words_of(texts)
    if len(words) < RUN:
        return words[:0], words[:0], owner[:0], starts[:0], ends[:0]
    eight = words
    for size in (1, 2, 4):
        eight = mixed(eight[:-size] * np.uint64(3) + eight[size:])
    hashes = mixed(mixed(eight[:-16] * np.uint64(3) + eight[8:-8]) * np.uint64(3) + eight[16:])
    seeds = eight
    for size in (1, 2, 4, 8, 1):  # the smallest of 17
        seeds = np.minimum(seeds[:-size], seeds[size:])
    at = np.flatnonzero(owner[: 1 - RUN] == owner[RUN - 1 :])
    return hashes[at], seeds[at], owner[at], starts[at], ends[at + RUN - 1]


def paragraphs(text: str) -> Iterator[tuple[str, int, int]]:
    """(paragraph, start, end) of each line of ``WIDTH`` words or more; a text under ``RUN`` words is one paragraph."""
    raw = text.encode("utf-8", "replace")
    short = len(raw.split(None, RUN - 1)) < RUN
    at = 0
    for line in [raw] if short else raw.split(b"\n"):
        if len(line.split(None, WIDTH)) >= (1 if short else WIDTH):
            start = at + len(line) - len(line.lstrip())
            yield line.strip().decode(), start, start + len(line.strip())
        at += len(line) + 1


def _shared(keys: np.ndarray, refs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys that several refs have."""
    again = keys[1:][keys[1:] == keys[:-1]].view(np.int64)
    yield again, again


def _copies(table: pa.Table) -> pa.Table:
    """Spans of the runs that a document with a smaller key holds too."""
    entries = np.frombuffer(b"".join(table["entries"].to_pylist()), SKETCHED)
    entries = entries[np.lexsort((entries["ref"], entries["key"]))]
    fresh = np.ones(len(entries), bool)
    fresh[1:] = entries["key"][1:] != entries["key"][:-1]
    first = entries["ref"][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    copied = entries["ref"] != first
    key, kept, place = entries["ref"][copied], first[copied], entries["sketch"][copied]
    order = np.lexsort((place, kept, key))
    key, kept, place = key[order], kept[order], place[order]
    start, end = (place >> np.uint64(32)).astype(np.int64), (place & np.uint64(2**32 - 1)).astype(np.int64)
    apart = np.ones(len(key), bool)
    apart[1:] = (key[1:] != key[:-1]) | (kept[1:] != kept[:-1]) | (start[1:] > end[:-1])
    at = np.flatnonzero(apart)
    return pa.table({"key": key[at], "kept_in": kept[at], "start": start[at], "end": np.maximum.reduceat(end, at) if len(at) else end})


def equal_runs(rows: DataFrame) -> DataFrame:
    """Spans (key, kept_in, start, end) of ``rows`` (key, text) that stand in a document of a smaller key too."""
    number = buckets(rows)

    def enter_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, names = 0, batch.column("key").to_numpy()
            for several in text_slices((t.as_py() for t in batch.column("text")), 4 * AT_ONCE):
                found = []
                for texts in text_slices(several, AT_ONCE):
                    _, seeds, owner, _, _ = word_runs(texts)
                    fresh = np.ones(len(seeds), bool)
                    fresh[1:] = (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1])
                    found.append((seeds[fresh], names[done + owner[fresh]]))
                    done += len(texts)
                yield from pack(*map(np.concatenate, zip(*found)), number)

    shared = bucketed(rows, enter_seeds, _shared)
    marks = rows.sparkSession.sparkContext.broadcast(membership(shared, "a"))

    def enter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, names = 0, batch.column("key").to_numpy()
            for several in text_slices((t.as_py() for t in batch.column("text")), 4 * AT_ONCE):
                found = []
                for texts in text_slices(several, AT_ONCE):
                    hashes, seeds, owner, starts, ends = word_runs(texts)
                    at = np.flatnonzero(marked(marks.value, seeds.view(np.int64)))
                    places = starts[at].astype(np.uint64) << np.uint64(32) | ends[at].astype(np.uint64)
                    found.append((hashes[at], names[done + owner[at]], places, seeds[at]))
                    done += len(texts)
                hashes, refs, places, seeds = map(np.concatenate, zip(*found))
                yield from pack(hashes, refs, number, places, seeds)

    return rows.mapInArrow(enter_runs, "bucket int, entries binary").groupBy("bucket").applyInArrow(_copies, "key bigint, kept_in bigint, start bigint, end bigint")


def similar_paragraphs(rows: DataFrame) -> DataFrame:
    """Spans (key, kept_in, start, end) of paragraphs of ``rows`` (key, text) linked by similarity with one of a smaller key."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, names = 0, batch.column("key").to_pylist()
            for texts in text_slices((t.as_py() for t in batch.column("text")), 1 << 21):
                found = [(name, *p) for name, t in zip(names[done:], texts) for p in paragraphs(t)]
                done += len(texts)
                columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "text", "start", "end"])

    cuts = rows.mapInArrow(cut, "key bigint, text string, start bigint, end bigint")
    classes = near_duplicates(cuts.select("key", "text"), "key", "text", WIDTH, SIMILAR)
    copies = classes.where("component_id <> key").select("key", "text_id", F.col("component_id").alias("kept_in")).distinct()
    return cuts.select("key", F.xxhash64("text").alias("text_id"), "start", "end").join(copies, ["key", "text_id"]).select("key", "kept_in", "start", "end")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages that stand in a document of a smaller key already.

    These are all equal runs of ``RUN`` words or more, wherever they stand, and paragraphs whose
    shingles are linked by a Jaccard similarity of ``SIMILAR`` or more. Returns one row per
    document that has any: ``key`` (an integer), spans (start and end of each passage in bytes of the
    UTF-8 text, end exclusive, merged where they overlap) and kept_in (keys of the
    documents that keep them). Words are parted by ASCII white space and compared without
    regard to A-Z or a-z. Rows with a null key or text are left out; rows that repeat a
    key count as one document.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    copies = equal_runs(rows).unionByName(similar_paragraphs(rows))
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.array().cast("array<struct<start:bigint,end:bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(F.concat(done, F.array(s)), F.greatest(F.size(done), F.lit(1)))["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(F.element_at(F.concat(done, F.array(s)), F.greatest(F.size(done), F.lit(1)))["start"].alias("start"), F.greatest(F.element_at(F.concat(done, F.array(s)), F.greatest(F.size(done), F.lit(1)))["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return copies.groupBy("key").agg(merged.alias("spans"), F.array_sort(F.collect_set("kept_in")).alias("kept_in")).withColumnRenamed("key", key)
