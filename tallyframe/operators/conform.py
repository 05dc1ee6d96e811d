"""Typing and validation of ledger files against their ``TableSpec``.

These rules are checked, as the detail layer declares them:

``date``    non-empty date text that is no real day under any accepted format;
``null``    a NOT NULL column that is NULL (for date text: NULL or empty);
``length``  text longer, in characters, than the column's limit;
``number``  text of a number column that isn't one (files that deliver text only).

``classify`` types a file and attaches the reasons each row breaks, so one
pass over the file yields both the accepted and the quarantined rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import is_bad_date, is_empty_date, parse_date
from tallyframe.sources.specs import TableSpec

DATE_RULE = "date"
NULL_RULE = "null"
LENGTH_RULE = "length"
NUMBER_RULE = "number"


def checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """``(column, rule, violated)`` for every check the spec declares, in column order."""
    out = []
    for c in spec.columns:
        if c in spec.date_columns:
            out.append((c, DATE_RULE, is_bad_date(c)))
        if c in spec.not_null:
            out.append((c, NULL_RULE, is_empty_date(c) if c in spec.date_columns else F.col(c).isNull()))
        if c in spec.lengths:
            out.append((c, LENGTH_RULE, F.coalesce(F.length(c) > spec.lengths[c], F.lit(False))))
    return out


def violation_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations per (table_name, column_name, rule), copies counted, zeros left out.

    One aggregate over the file computes every count; the counts are then
    unpivoted into rows.
    """
    cs = checks(spec)
    agg = df.agg(*[F.count_if(v).alias(f"_{i}") for i, (_, _, v) in enumerate(cs)])
    stack = ", ".join(f"'{c}', '{rule}', _{i}" for i, (c, rule, _) in enumerate(cs))
    return (
        agg.selectExpr(f"stack({len(cs)}, {stack}) as (column_name, rule, violations)")
        .where(F.col("violations") > 0)
        .select(F.lit(spec.name).alias("table_name"), "column_name", "rule", F.col("violations").cast("long"))
    )


def parse_number(c: str, kind: str) -> Column:
    """The number that text stands for, NULL if it is none. Whole numbers may carry an empty fraction, as in ``643.0``."""
    text = F.trim(F.col(c))
    return (text if kind == "double" else F.regexp_replace(text, r"^([+-]?[0-9]+)[.]0*$", "$1")).try_cast(kind)


def number_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """``(column, rule, violated)`` for the number columns of a file that delivers them as text."""
    return [(c, NUMBER_RULE, F.col(c).isNotNull() & parse_number(c, kind).isNull()) for c, kind in spec.numbers.items()]


def with_numbers(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text of number columns read as numbers."""
    return df.withColumns({c: parse_number(c, kind) for c, kind in spec.numbers.items()})


def classify(
    df: DataFrame, spec: TableSpec, reason_col: str = "reject_reason", more: Sequence[tuple[str, str, Column]] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """The file's rows as delivered plus ``reason_col``: broken rules as ``rule:column``, NULL if none.

    ``more`` are checks beside those that the spec declares, ``keep`` columns beside its own.
    """
    reasons = [F.when(v, F.lit(f"{rule}:{c}")) for c, rule, v in [*checks(spec), *more]]
    return df.select(*spec.columns, *keep, F.nullif(F.concat_ws(",", *reasons), F.lit("")).alias(reason_col))


def typed_versions(df: DataFrame, spec: TableSpec, open_end: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows whose dates are all real days, identical rows once (unless the spec keeps them).

    Date columns in ``open_end`` may be empty (read as NULL, meaning open);
    any other empty or impossible date drops the row.
    """
    keep = F.lit(True)
    for c in spec.date_columns:
        ok = ~is_bad_date(c) if c in open_end else parse_date(c).isNotNull()
        keep = keep & ok
    typed = spec.typed(df.where(keep))
    return typed.dropDuplicates() if spec.dedupe_rows else typed


# Orders of day, month and year, as formats of dates whose marks are hyphens.
DATE_ORDERS = {"dmy": "d-M-yyyy", "mdy": "M-d-yyyy", "ydm": "yyyy-d-M", "ymd": "yyyy-M-d"}


def date_orders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """In which order the texts of date ``columns`` give day, month and year: one row.

    All columns are judged together, so that ``03-04-2018`` is read by what the
    others allow. ``date_orders`` are the orders that read the most texts, joined by
    commas, ``texts_read`` says how many, and ``texts_unread`` counts the rest;
    empty texts don't count. The marks of a date are full stops, hyphens or slashes.
    """
    texts = df.select(F.explode(F.array(*[F.trim(F.col(c)) for c in columns])).alias("text")).where("text <> ''")
    counted = texts.groupBy("text").count()  # dates repeat a lot, so each is parsed once
    marked_alike = F.col("text").rlike(r"^[0-9]+([./-])[0-9]+\1[0-9]+$")
    plain = F.when(marked_alike, F.translate("text", "./", "--"))
    reads = [F.sum(F.when(parse_date(plain, [f]).isNotNull(), F.col("count")).otherwise(0)).alias(o) for o, f in DATE_ORDERS.items()]
    totals = counted.agg(*reads, F.sum("count").alias("texts")).fillna(0)
    most = F.greatest(*DATE_ORDERS)
    best = F.concat_ws(",", *[F.when(F.col(o) == most, o) for o in DATE_ORDERS])
    return totals.select(F.when(most > 0, best).alias("date_orders"), most.alias("texts_read"), (F.col("texts") - most).alias("texts_unread"))
