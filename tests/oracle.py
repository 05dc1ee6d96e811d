"""Compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from tallyframe.plans import reference_sql


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Exact part (everything but floats) and float part of a normalised row."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _same(a: Counter, b: Counter) -> tuple[list, list]:
    """Rows of ``a`` not matched in ``b`` and vice versa; floats compare with a relative tolerance."""
    groups: dict = {}
    for row, n in a.items():
        e, f = _split(row)
        groups.setdefault(e, [[], []])[0].extend([f] * n)
    for row, n in b.items():
        e, f = _split(row)
        groups.setdefault(e, [[], []])[1].extend([f] * n)
    missing, extra = [], []
    for e, (fa, fb) in groups.items():
        fa.sort()
        fb.sort()
        if len(fa) == len(fb) and all(
            all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(ra, rb)) for ra, rb in zip(fa, fb)
        ):
            continue
        missing.extend((e, f) for f in fa)
        extra.extend((e, f) for f in fb)
    return missing, extra


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(data_dir: str, name: str) -> tuple[list[str], Counter]:
    con = duck(data_dir)
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    cols, expected = sql_rows(data_dir, name)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    if got == expected:
        return
    missing, extra = _same(expected, got)
    assert not missing and not extra, f"{name}: {len(missing)} expected rows unmatched e.g. {missing[:3]}; {len(extra)} result rows unmatched e.g. {extra[:3]}"
