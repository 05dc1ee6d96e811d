"""Find documents whose sets of word n-grams overlap, exactly and without comparing all pairs.

1. Items are ordered from rare to frequent. Two similar sets share one of their first
   items, as neither can lack more than a fixed part of its items in the other. Sets of similar size
   that share such an item are linked; the components of these links hold every similar pair.
2. Each component is cut into tiles by set size, and large tiles into blocks.
   Within a tile, bitmaps of the sets bound each overlap from above; only pairs that
   may reach the threshold have their sorted hashes intersected.
3. The components of the true links are the classes of near-duplicates.

Sets that are equal count once. Pairs already linked through others aren't
compared, so a large group of copies costs little more than one comparison each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallyframe.llm.common import persisted, text_slices
from tallyframe.llm.graph import components, spanning_links
from tallyframe.llm.postings import bucketed, buckets, marked, membership, pack
from tallyframe.llm.shingles import AT_ONCE, mixed, set_ids, shingle_sets

TILE_SETS = 2_000
_SLOTS = 1 << 22  # in which items are counted
_COUNT_PARTS = 64
_SIZE_BITS = 19  # larger sets count as of the largest size
_BANDS = np.unique(np.ceil(1.5 ** np.arange(0, 80)).astype(np.int64))  # smallest set size of each band


def rarity(counts: DataFrame) -> np.ndarray:
    """How frequent the items of each of ``_SLOTS`` slots are, in eighths of a power of two; 0 says that an item stands in one set only.

    ``counts`` holds what tasks have counted, at most 255 for each slot, as rows (part, counts).
    """

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_SLOTS // _COUNT_PARTS, np.int64)
        for column in table["counts"].iterchunks():
            for counted in column:
                total += np.frombuffer(counted.as_buffer(), np.uint8)
        steps = np.ceil(8 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        return pa.table({"part": table["part"][:1], "steps": pa.array([steps.tobytes()], pa.binary())})

    out = np.zeros(_SLOTS, np.uint8)
    size = _SLOTS // _COUNT_PARTS
    for row in counts.groupBy("part").applyInArrow(add, "part int, steps binary").collect():  # fixed size
        out[row.part * size : (row.part + 1) * size] = np.frombuffer(row.steps, np.uint8)
    return out


def first_items(items: np.ndarray, sizes: np.ndarray, steps: np.ndarray, least: Fraction) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest items of each set, the numbers of their sets, and which of them also meet sets as large or larger.

    Sets with Jaccard similarity ``least`` share so many items that each has one of them
    among its first n - ceil(least * n) + 1. In the smaller set it is even among the first
    n - ceil(2 * least / (1 + least) * n) + 1. Items of no other set are left out.
    """
    top, bottom = least.numerator, least.denominator
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rare = steps[items & np.uint64(_SLOTS - 1)]
    shared = np.flatnonzero(rare)
    number = np.bincount(owner[shared], minlength=len(sizes))
    order = shared[np.argsort(rare[shared].astype(np.uint64) << np.uint64(56) | items[shared] >> np.uint64(8))]
    order = order[np.argsort(owner[order], kind="stable")]
    owner = owner[order]
    place = np.arange(len(order)) - (np.cumsum(number) - number)[owner] + (sizes - number)[owner]  # after those of no other set
    first = place <= (sizes - -(-top * sizes // bottom))[owner]
    small = place <= (sizes - -(-2 * top * sizes // (top + bottom)))[owner]
    return items[order[first]], owner[first], small[first]


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, about four for each item of the largest."""
    words = 1 << max(0, math.ceil(math.log2(max(map(len, sets)) / 16)))
    out = np.zeros((len(sets), words), np.uint64)
    for row, items in zip(out, sets):
        at = items >> np.uint64(20)
        np.bitwise_or.at(row, (at >> np.uint64(6) & np.uint64(words - 1)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return out


def tile_links(sets: list[np.ndarray], least: Fraction) -> list[tuple[int, int]]:
    """Links that join all similar sets of a tile, given as sorted hashes, into classes."""
    sizes = np.array([len(s) for s in sets])
    bits = _bitmaps(sets)
    group = np.arange(len(sets))
    top, bottom = least.numerator, least.denominator
    links = []
    for i in range(len(sets)):
        total = sizes[i] + sizes
        # overlap / (total - overlap) >= top / bottom
        needed = -(-top * total // (top + bottom))
        other = np.flatnonzero((group != group[i]) & (np.minimum(sizes[i], sizes) >= needed))
        if not len(other):
            continue
        most = (total[other] - np.bitwise_count(bits[i] ^ bits[other]).sum(1, dtype=np.int64)) // 2  # items that differ set at most one bit each
        hits = []
        for j in other[most >= needed[other]]:
            at = np.searchsorted(sets[i], sets[j])
            at[at == sizes[i]] = 0
            if np.count_nonzero(sets[i][at] == sets[j]) >= needed[j]:
                hits.append(j)
        if hits:
            links += [(i, int(j)) for j in hits]
            group[np.isin(group, group[hits])] = group[i]
    return links


def _classes(docs: DataFrame, key: str, text: str, width: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """The class of each row of ``docs``, null for empty sets: key, text_id, n_shingles, class.

    A text's set holds its distinct runs of ``width`` words (ASCII white space parts words, A-Z
    equal a-z); of fewer words, the whole text is one run. Null texts and those without
    words have an empty set and are linked with nothing, not even each other.
    """
    number = buckets(docs)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, then the task's counts of items."""
        counts = np.zeros(_SLOTS, np.uint32)
        for batch in batches:
            found = []
            for texts in text_slices((t.as_py() for t in batch.column("text")), AT_ONCE):
                items, sizes = shingle_sets(texts, width)
                found.append((sizes, set_ids(items, sizes)))
                np.add.at(counts, items & np.uint64(_SLOTS - 1), np.uint32(1))
            if found:
                sizes, ids = map(np.concatenate, zip(*found))
                columns = [batch.column("key"), batch.column("text_id"), pa.array(sizes), pa.array(ids, mask=sizes == 0)]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())], names=names)
        parts = [c.tobytes() for c in np.split(np.minimum(counts, 255).astype(np.uint8), _COUNT_PARTS)]
        empty = [pa.nulls(_COUNT_PARTS, field) for field in (pa_kind, pa.int64(), pa.int64(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(range(_COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=names)

    names = ["key", "text_id", "n_shingles", "set_id", "part", "counts"]
    pa_kind = to_arrow_type(rows.schema["key"].dataType)
    kind = rows.schema["key"].dataType.simpleString()
    both = persisted(rows.mapInArrow(describe, f"key {kind}, text_id bigint, n_shingles bigint, set_id bigint, part int, counts binary"))
    described = both.where("part IS NULL").select("key", "text_id", "n_shingles", "set_id")
    steps = docs.sparkSession.sparkContext.broadcast(rarity(both.where("part IS NOT NULL").select("part", "counts")))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first items of each set; a key holds bits of the item, then the set's size and whether it may be the smaller one."""
        for batch in batches:
            for several in text_slices((t.as_py() for t in batch.column("text")), 4 * AT_ONCE):
                found = []
                for texts in text_slices(several, AT_ONCE):
                    items, sizes = shingle_sets(texts, width)
                    ids = set_ids(items, sizes)
                    items, owner, small = first_items(items, sizes, steps.value, least)
                    size = np.minimum(sizes, (1 << _SIZE_BITS) - 1).astype(np.uint64)[owner] << np.uint64(1)
                    item = items >> np.uint64(_SIZE_BITS + 1) << np.uint64(_SIZE_BITS + 1)
                    found.append((item | size | small.astype(np.uint64), ids[owner], mixed(items)))
                keys, refs, by = map(np.concatenate, zip(*found))
                yield from pack(keys, refs, number, by=by)

    def meet(keys: np.ndarray, refs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each ref with the next larger one that has the item too, unless sizes differ too much or none may be the smaller one."""
        if not len(keys):
            return
        item, size = keys >> np.uint64(_SIZE_BITS + 1), (keys >> np.uint64(1) & np.uint64((1 << _SIZE_BITS) - 1)).astype(np.int64)
        apart = np.ones(len(keys), bool)
        apart[1:] = (item[1:] != item[:-1]) | (size[:-1] * least.denominator < size[1:] * least.numerator)
        starts = np.flatnonzero(apart)
        meets = np.repeat(np.bitwise_or.reduceat(keys & np.uint64(1), starts) > 0, np.diff(np.append(starts, len(keys))))
        at = np.flatnonzero(~apart & meets)
        yield spanning_links(refs[at - 1], refs[at])

    rough = components(bucketed(rows.select("text"), enter, meet)).withColumnRenamed("node", "set_id")
    rough = persisted(rough)
    marks = docs.sparkSession.sparkContext.broadcast(membership(rough, "set_id"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets that may have a partner."""
        for batch in batches:
            for texts in text_slices((t.as_py() for t in batch.column("text")), AT_ONCE):
                items, sizes = shingle_sets(texts, width)
                ids, ends = set_ids(items, sizes), np.cumsum(sizes)
                kept, at = np.unique(ids, return_index=True)
                at = at[marked(marks.value, kept) & (sizes[at] > 0)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array([items[ends[i] - sizes[i] : ends[i]].tobytes() for i in at], pa.binary())], names=["set_id", "items"])

    sets_of = rows.select("text").mapInArrow(fetch, "set_id bigint, items binary").join(rough, "set_id").groupBy("set_id", "component").agg(F.first("items").alias("items"))
    size = F.length("items") / 8
    own = F.lit(0)
    for i, smallest in enumerate(_BANDS.tolist()[:40]):
        own = F.when(size >= smallest, i).otherwise(own)
    starts = F.array(*[F.lit(int(b)) for b in _BANDS[:42]])
    in_bands = F.when(size * least.denominator >= F.element_at(starts, own + 2) * least.numerator, F.array(own, own + 1)).otherwise(F.array(own))
    sets_of = persisted(sets_of)  # once each, not for each band
    tiled = sets_of.withColumn("band", F.explode(in_bands))
    tiles = tiled.groupBy("component", "band").agg(F.ceil(F.count("*") / TILE_SETS).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = tiled.join(tiles, ["component", "band"]).withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("component", "band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "set_id", "items")

    def compare(table: pa.Table) -> pa.Table:
        items = [np.frombuffer(i, np.uint64) for i in table["items"].to_pylist()]
        links = np.array(tile_links(items, least), np.int64).reshape(-1, 2)
        ids = table["set_id"].to_numpy()
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    links = placed.groupBy("component", "band", "one", "two").applyInArrow(compare, "a bigint, b bigint")
    true = components(links).withColumnRenamed("node", "set_id")
    return persisted(described.join(true, "set_id", "left").withColumn("class", F.coalesce("component", "set_id")).drop("component", "set_id"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``least`` or more.

    Returns one row per row of ``docs``: ``key`` (an integer), text_id (xxhash64 of the text),
    n_shingles, and component_id, the smallest key of the document's class. A
    text's set holds its distinct runs of ``width`` words (ASCII white space parts words, A-Z
    equal a-z); of fewer words, the whole text is one run. Null texts and those without
    words have an empty set and are linked with nothing, not even each other.
    """
    classes = _classes(docs, key, text, width, least)
    least_key = classes.where("class IS NOT NULL").groupBy("class").agg(F.min("key").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    return classes.join(least_key.select("class", "component_id"), "class", "left").select(F.col("key").alias(key), "text_id", "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class: that of the smallest key, and of its rows one with the smallest text hash.

    Null keys come last, and documents without words all stay.
    Rows that repeat key and text count as one and stay or go together.
    """
    classes = _classes(docs, key, text, **options)
    place = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_id")
    firsts = classes.where("class IS NOT NULL").groupBy("class").agg(F.min(place).alias("first")).select("first.key", "first.text_id")
    kept = firsts.unionByName(classes.where("class IS NULL").select("key", "text_id")).distinct().toDF("_key", "_text_id")
    named = docs.withColumn("_id", F.xxhash64(text))
    return named.join(kept, (named["_id"] == kept["_text_id"]) & named[key].eqNullSafe(kept["_key"]), "left_semi").select(*docs.columns)
