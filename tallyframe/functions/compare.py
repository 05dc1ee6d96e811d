"""Change tests used by keyed merges.

A merge compares a stored row with an incoming row of the same key and
replaces the stored row only when the test says it changed. Three rules
occur in the warehouse's loads:

``sentinel``
    NULL reads as a default (0 for numbers, '' for text) before comparing,
    so NULL against 0 is *not* a change.
``bare``
    plain ``!=``; never true when either side is NULL.
``null_safe``
    NULL equals only NULL; a change to or from NULL is a change.

Each rule is a function of two columns returning a boolean column that is
never NULL, so rules can be OR-combined freely.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

SENTINEL = "sentinel"
BARE = "bare"
NULL_SAFE = "null_safe"


def sentinel_default(data_type: DataType) -> Column:
    """The value NULL stands for under the sentinel rule."""
    if isinstance(data_type, NumericType):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, StringType):
        return F.lit("")
    raise TypeError(f"no sentinel value for type {data_type.simpleString()}")


def differs(old: Column, new: Column, rule: str, data_type: DataType | None = None) -> Column:
    """True when ``old`` and ``new`` differ under ``rule``; never NULL."""
    if rule == NULL_SAFE:
        return ~old.eqNullSafe(new)
    if rule == BARE:
        return F.coalesce(old != new, F.lit(False))
    if rule == SENTINEL:
        if data_type is None:
            raise ValueError("the sentinel rule needs the column type")
        default = sentinel_default(data_type)
        return F.coalesce(old, default) != F.coalesce(new, default)
    raise ValueError(f"unknown change rule {rule!r}")


def changed(
    old: str,
    new: str,
    rules: Mapping[str, str],
    types: Mapping[str, DataType],
) -> Column:
    """OR of per-column differences between struct columns ``old`` and ``new``.

    ``rules`` maps each compared column to its rule; ``types`` gives the
    column types the sentinel rule needs.
    """
    terms = [
        differs(F.col(f"{old}.{c}"), F.col(f"{new}.{c}"), rule, types.get(c))
        for c, rule in rules.items()
    ]
    if not terms:
        return F.lit(False)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out
