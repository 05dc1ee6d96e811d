"""Day-to-day balance checks and validity-period lookups.

Balance breaks and repairs pair each daily row with the row of the same
account dated one day earlier or later. They are written as equi-joins on
``(account, date)`` rather than as a window over the account: the join key
spreads one account's days over many tasks, so an account with a huge
history does not end up in a single task, and AQE can still split a skewed
``(account, date)`` partition.

Versioned dimensions (accounts, exchange rates) are looked up by day with
an equi-join on the entity key and an inclusive date range, and the latest
starting version wins where versions overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.dedup import keep_first
from tallyframe.operators.quality import KeyViolation, rows_differ

TRUST_CLOSING = "closing"
TRUST_OPENING = "opening"

# Open-ended validity: a NULL end date is read as this day.
OPEN_END = "9999-12-31"


def find_breaks(
    df: DataFrame,
    trust: str = TRUST_CLOSING,
    key: str = "account_rk",
    date: str = "effective_date",
    opening: str = "account_in_sum",
    closing: str = "account_out_sum",
) -> DataFrame:
    """Pairs of rows on consecutive days whose later opening differs from the earlier closing.

    A date gap or a NULL amount is never a break. Identical input rows give
    repeated pairs, as a self-join does. ``correct_sum`` is the earlier
    closing when ``trust='closing'`` and the later opening when ``'opening'``.
    """
    if trust not in (TRUST_CLOSING, TRUST_OPENING):
        raise ValueError(f"trust must be {TRUST_CLOSING!r} or {TRUST_OPENING!r}")
    prev = df.where(F.col(closing).isNotNull()).select(
        F.col(key).alias("_k"),
        F.date_add(F.col(date), 1).alias("_next"),
        F.col(date).alias("prev_date"),
        F.col(closing).alias("prev_out_sum"),
    )
    nxt = df.where(F.col(opening).isNotNull()).select(
        F.col(key).alias("_k2"), F.col(date).alias("next_date"), F.col(opening).alias("next_in_sum")
    )
    pairs = prev.join(nxt, (prev["_k"] == nxt["_k2"]) & (prev["_next"] == nxt["next_date"])).where(
        F.col("prev_out_sum") != F.col("next_in_sum")
    )
    correct = F.col("prev_out_sum") if trust == TRUST_CLOSING else F.col("next_in_sum")
    return pairs.select(
        F.col("_k").alias(key),
        "prev_date",
        "prev_out_sum",
        "next_date",
        "next_in_sum",
        correct.alias("correct_sum"),
    )


def assert_one_row_per_day(
    df: DataFrame, key: str = "account_rk", date: str = "effective_date", label: str = "balances"
) -> None:
    """Fail when one (account, day) holds two different rows; copies are fine."""
    aggs, differ = rows_differ(df, [key, date])
    bad = df.groupBy(key, date).agg(*aggs).where(differ).limit(1).collect()
    if bad:
        raise KeyViolation(f"{label}: ({key}, {date}) = ({bad[0][key]}, {bad[0][date]}) holds two different rows")


def repair(
    df: DataFrame,
    trust: str = TRUST_CLOSING,
    key: str = "account_rk",
    date: str = "effective_date",
    opening: str = "account_in_sum",
    closing: str = "account_out_sum",
    with_flag: bool = False,
) -> DataFrame:
    """Every row, with breaks resolved by trusting one side.

    ``trust='closing'`` sets a day's opening to the previous day's closing;
    ``trust='opening'`` sets a day's closing to the next day's opening. The
    value is read from the unrepaired neighbour, so nothing cascades and one
    pass leaves no break. Identical rows stay repeated. The plan fails if one
    (account, day) holds two different rows, where the neighbour would be
    ambiguous; the check shares the neighbour aggregate, so it costs no
    extra pass.
    """
    if trust == TRUST_CLOSING:
        write, read, shift = opening, closing, 1
    elif trust == TRUST_OPENING:
        write, read, shift = closing, opening, -1
    else:
        raise ValueError(f"trust must be {TRUST_CLOSING!r} or {TRUST_OPENING!r}")
    # One neighbour value per (account, day). The same aggregate checks that
    # all rows of a day are identical and fails the plan otherwise.
    aggs, differ = rows_differ(df, [key, date])
    per_day = df.groupBy(key, date).agg(*aggs, F.max(F.col(read)).alias("_v"))
    message = F.concat(
        F.lit(f"({key}, {date}) = "), F.to_json(F.struct(F.col(key), F.col(date))), F.lit(" holds two different rows")
    )
    same = F.coalesce(F.when(differ, F.raise_error(message)), F.lit(True))
    neighbour = (
        per_day.where(same & F.col("_v").isNotNull())
        .select(F.col(key).alias("_k"), F.date_add(F.col(date), shift).alias("_d"), "_v")
    )
    joined = df.join(neighbour, (df[key] == neighbour["_k"]) & (df[date] == neighbour["_d"]), "left")
    is_break = F.col("_v").isNotNull() & F.col(write).isNotNull() & (F.col("_v") != F.col(write))
    cols = [F.when(is_break, F.col("_v")).otherwise(F.col(c)).alias(c) if c == write else F.col(c) for c in df.columns]
    if with_flag:
        cols.append(is_break.alias("repaired"))
    return joined.select(*cols)


def versions_by_day(
    versions: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    first_day: str,
    last_day: str,
    order: Sequence[Column],
    day_col: str = "on_date",
) -> DataFrame:
    """One row per key and day of ``[first_day, last_day]`` with a valid version.

    A version is valid on days ``start <= day <= end`` (NULL end: open).
    Where several are valid, the first under ``order`` supplies the row.
    Each version is expanded only over its days inside the window, so the
    output is bounded by keys times window length.
    """
    lo = F.greatest(F.col(start), F.lit(first_day).cast("date"))
    hi = F.least(F.coalesce(F.col(end), F.lit(OPEN_END).cast("date")), F.lit(last_day).cast("date"))
    expanded = versions.where(lo <= hi).withColumn(day_col, F.explode(F.sequence(lo, hi, F.expr("interval 1 day"))))
    return keep_first(expanded, [*keys, day_col], order)


def latest_valid(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_date: str,
    start: str,
    end: str,
    take: Sequence[str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """``facts`` with ``take`` columns of the version valid on ``fact_date``.

    Versions are matched on ``key`` with ``start <= fact_date <= end`` (NULL
    end: open); the latest ``start`` wins, then ``order``. Facts without a
    valid version get NULLs. ``facts`` must be unique on ``(key, fact_date)``;
    pre-aggregate facts first so that the join sees one row per key and day.
    """
    v = versions.select(
        F.col(key).alias("_vk"),
        F.col(start).alias("_vs"),
        F.coalesce(F.col(end), F.lit(OPEN_END).cast("date")).alias("_ve"),
        *[F.col(c).alias(f"_v_{c}") for c in take],
    )
    cond = (facts[key] == v["_vk"]) & (facts[fact_date] >= v["_vs"]) & (facts[fact_date] <= v["_ve"])
    joined = facts.join(v, cond, "left")
    rank = [F.col("_vs").desc_nulls_last(), *(order or []), *[F.col(f"_v_{c}").asc_nulls_first() for c in take]]
    best = keep_first(joined, [key, fact_date], rank)
    return best.select(*facts.columns, *[F.col(f"_v_{c}").alias(c) for c in take])


def replace_period(mart: DataFrame, rows: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    """``mart`` with every row dated ``start..end`` replaced by ``rows`` of that range.

    Days of the range that ``rows`` no longer covers lose their old rows too.
    Rerunning with the same inputs gives the same result.
    """
    in_range = F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    kept = mart.where(~in_range | F.col(date_col).isNull())
    return kept.unionByName(rows.where(in_range))
