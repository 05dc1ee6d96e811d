"""Helpers shared by the text and vector operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.sources.storage import work_root

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def persisted(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later stages read the written rows, so they neither recompute the plan nor
    depend on the executors that ran it.
    """
    work_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def text_slices(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` characters, null as ''.

    Bounds what a task holds at once: a single text is never split, but long
    texts don't pile up in one list.
    """
    part: list[str] = []
    held = 0
    for text in texts:
        part.append(text or "")
        held += len(part[-1])
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def extended(schema: StructType, **fields: str) -> StructType:
    """``schema`` with fields added, given as name and simple type name."""
    return StructType([*schema, *StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items()))])
