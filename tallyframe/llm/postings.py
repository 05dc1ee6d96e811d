"""Matching many small hashes across a corpus with few shuffled rows.

Tasks pack (key, ref) entries into one binary row for each bucket of keys.
Each bucket then unpacks its entries as arrays, sorts them by key and says
which refs meet. Buckets are cut by hash, so they are even, and their number
follows the session's shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ENTRY = np.dtype([("key", "<u8"), ("ref", "<i8")])
SKETCHED = np.dtype([*_ENTRY.descr, ("sketch", "<u8")])


def buckets(df: DataFrame) -> int:
    """Two for each shuffle partition."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(keys: np.ndarray, refs: np.ndarray, number: int, sketches: np.ndarray | None = None, by: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One row (bucket, entries) for each of ``number`` buckets that gets any; the lowest bit of a key doesn't count.

    ``sketches`` are 64 bits about each ref that travel along, for ``meet`` to rule pairs out.
    Entries are dealt out by their keys, or by the hashes ``by``.
    """
    if not len(keys):
        return
    bucket = (((keys if by is None else by) >> np.uint64(1)) % np.uint64(number)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    entries = np.empty(len(keys), _ENTRY if sketches is None else SKETCHED)
    entries["key"], entries["ref"] = keys[order], refs[order]
    if sketches is not None:
        entries["sketch"] = sketches[order]
    found, starts = np.unique(bucket[order], return_index=True)
    parts = [e.tobytes() for e in np.split(entries, starts[1:])]
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(parts, pa.binary())], names=["bucket", "entries"])


def bucketed(
    df: DataFrame,
    enter: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    meet: Callable[..., Iterator[tuple[np.ndarray, np.ndarray]]],
    sketched: bool = False,
) -> DataFrame:
    """Pairs (a, b) of refs that ``meet`` finds among each bucket's (keys, refs), which come sorted by key, then ref.

    ``enter`` turns batches of ``df`` into rows of ``pack``. If those are ``sketched``, ``meet`` gets the sketches too.
    """

    def run(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table["entries"].to_pylist()), SKETCHED if sketched else _ENTRY)
        order = np.lexsort((entries["ref"], entries["key"]))
        keys, refs = entries["key"][order], entries["ref"][order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (refs[1:] != refs[:-1])
        found = [*meet(keys[fresh], refs[fresh], *([entries["sketch"][order][fresh]] if sketched else []))]
        a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1))
        pairs = np.unique(np.stack([a, b], 1), axis=0) if len(a) else np.empty((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return df.mapInArrow(enter, "bucket int, entries binary").groupBy("bucket").applyInArrow(run, "a bigint, b bigint")


def membership(ids: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size (8 million bits) of 64-bit ids: what isn't marked in it is not among them.

    It lets tasks leave out most rows before a join that would drop them.
    """
    slot = F.pmod(F.col(column), F.lit(1 << 23)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    size = 4096  # bytes that Spark puts into one bitmap
    marks = np.zeros((1 << 20) + size, np.uint8)
    for p in parts:
        marks[(p.part - 1) * size : p.part * size] = np.frombuffer(p.bits, np.uint8)
    return marks


def marked(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the ids may be among those of ``membership``."""
    slot = ids % (1 << 23)
    return marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0
