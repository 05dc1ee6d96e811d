"""Data-quality checks and profiles.

Key checks, row and key counts, and before/after comparisons. All of them
are aggregations with map-side combining, so a hot key costs one partial
row per map task rather than all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType


class KeyViolation(ValueError):
    """A declared key holds two different rows."""


def lookup(df: DataFrame, **key) -> DataFrame:
    """Rows whose columns equal the given values, e.g. ``lookup(df, account_rk=1001)``.

    The equalities reach the Parquet scan as pushed filters, so a spot check
    reads only the row groups that can hold the key.
    """
    cond = F.lit(True)
    for column, value in key.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key, copies counted, keys held once included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def assert_unique_key(df: DataFrame, keys: Sequence[str], label: str) -> None:
    """Raise ``KeyViolation`` when any ``keys`` value is held by two rows.

    Pass distinct rows to allow identical copies. Runs one aggregation and
    stops at the first offending key.
    """
    offending = key_counts(df, keys, "_n").where(F.col("_n") > 1).limit(1).collect()
    if offending:
        sample = {k: offending[0][k] for k in keys}
        raise KeyViolation(f"{label}: key {sample} holds {offending[0]['_n']} different rows")


def guard_unique_key(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """``df`` unchanged, but the plan fails when two of its rows share ``keys``.

    Keys are counted with a map-side combined aggregate, and a key counted
    twice raises inside a filter on that aggregate. Its (always empty) output
    is unioned into the plan that consumes ``df``, so a write of the result
    fails before anything is committed, with no separate job; ``df`` itself
    is not shuffled for the check, and a hot key costs one partial count
    per map task. A filter on the key columns of the result reaches the
    check as well, so only the keys that are read are checked. Pass distinct
    rows to allow identical copies.
    """
    message = F.concat(F.lit(f"{label}: key "), F.to_json(F.struct(*keys)), F.lit(" holds two different rows"))
    # A filter, not a projected column, so column pruning cannot drop the check; one expression
    # over the count, so it cannot be pushed below the aggregate onto single rows.
    fails = F.coalesce(F.when(F.col("_n") > 1, F.raise_error(message)).cast("boolean"), F.lit(False))
    failing = key_counts(df, keys, "_n").where(fails)
    empty = failing.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(empty)


def rows_differ(df: DataFrame, keys: Sequence[str]) -> tuple[list[Column], Column]:
    """Aggregates, and a condition on them, that detect two different rows under one key.

    Rows of a group are identical when every other column has one value
    (minimum equals maximum) and is either NULL in all rows or in none.
    Unlike a minimum over a row struct, these aggregates keep hash
    aggregation (and its map-side combine) for numeric and date columns.
    """
    others = [c for c in df.columns if c not in set(keys)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    cond = F.lit(False)
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
        mixed_nulls = (F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("_rows"))
        cond = cond | ~F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}")) | mixed_nulls
    return aggs, cond


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys without NULL held by two or more rows, and rows with a NULL key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    null_key = any_null(keys)
    return per_key.agg(
        F.count_if(~null_key & (F.col("_n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
    )


def key_profile(df: DataFrame, group_cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per group: rows, distinct key tuples and distinct whole rows.

    A NULL inside a key tuple counts as a value. Computed as three stacked
    aggregations (whole rows, then keys, then groups) instead of several
    distinct aggregates, so no row is expanded before the shuffle.
    """
    cols = df.columns
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(*group_cols, *keys).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    return per_key.groupBy(*group_cols).agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum("_distinct_rows").cast("long").alias("distinct_rows"),
    )


def approx_distinct_keys(df: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct key tuples.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    the estimate within a few percent at any scale with a sketch of a few KB
    per partition.
    """
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(F.struct(*keys), rsd).cast("double").alias("approx_distinct_keys"),
    )


def diff(before: DataFrame, after: DataFrame, side_col: str = "side") -> DataFrame:
    """Rows an edit changed, as multisets: each copy only before, then only after."""
    removed = before.exceptAll(after).select(F.lit("before").alias(side_col), *before.columns)
    added = after.exceptAll(before).select(F.lit("after").alias(side_col), *after.columns)
    return removed.unionByName(added)


def missing_versions(
    stored: DataFrame, reloads: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Per ``date_col``: distinct versions in ``reloads`` absent from ``stored``."""
    version = [*keys, date_col]
    have = stored.select(*version).distinct()
    new = reloads.select(*version).distinct().join(have, version, "left_anti")
    return new.groupBy(date_col).agg(F.count(F.lit(1)).alias("missing_versions"))


def _shown(c: str, kind: DataType) -> Column:
    """A value as text: fractions of doubles to two places, without an exponent."""
    return (F.round(c, 2).cast("decimal(38,2)") if isinstance(kind, DoubleType) else F.col(c)).cast("string")


def cell_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What changed between two states of a table whose ``keys`` are unique, cell by cell.

    A row found only after, or only before, gives one row: ``change`` is ``added`` or
    ``removed``, and the rest is NULL. A row in both gives one ``changed`` row for each
    column that differs (NULL equals only NULL), with column_name, old_value and
    new_value as text. NULL keys match each other.
    """
    columns = [c for c in before.columns if c not in set(keys)]
    kinds = {f.name: f.dataType for f in before.schema.fields}

    def packed(df: DataFrame, side: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"_{side}_{k}") for k in keys], F.struct(*columns).alias(side))

    old, new = packed(before, "old"), packed(after, "new")
    both = old.join(new, [F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in keys], "full_outer")
    there = {side: F.col(side).isNotNull() for side in ("old", "new")}
    cells = [
        F.when(
            ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")),
            F.struct(F.lit(c).alias("column_name"), _shown(f"old.{c}", kinds[c]).alias("old_value"), _shown(f"new.{c}", kinds[c]).alias("new_value")),
        )
        for c in columns
    ]
    whole_row = F.array(F.lit(None).cast("struct<column_name:string,old_value:string,new_value:string>"))
    listed = F.when(there["old"] & there["new"], F.filter(F.array(*cells), lambda x: x.isNotNull())).otherwise(whole_row)
    change = F.when(~there["old"], "added").when(~there["new"], "removed").otherwise("changed")
    named = [F.when(there["new"], F.col(f"_new_{k}")).otherwise(F.col(f"_old_{k}")).alias(k) for k in keys]
    return both.select(*named, change.alias("change"), F.explode(listed).alias("cell")).select(*keys, "change", "cell.column_name", "cell.old_value", "cell.new_value")
