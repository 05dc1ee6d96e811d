"""Property tests on generated balances and client rows, against plain-Python versions."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators.dedup import ascending_rest, keep_first, surplus_rows
from tallyframe.operators.temporal import find_breaks, repair

BAL = "account_rk long, effective_date date, account_in_sum double, account_out_sum double"
START = dt.date(2023, 1, 1)
sums = st.one_of(st.none(), st.integers(0, 4).map(float))
day_rows = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 6), sums, sums), max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _one_row_per_day(rows):
    seen = {}
    for acc, day, i, o in rows:
        seen.setdefault((acc, day), (acc, START + dt.timedelta(days=day), i, o))
    return list(seen.values())


def _python_breaks(rows):
    by_key = Counter((r[0], r[1]) for r in rows)
    out = Counter()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and b[1] == a[1] + dt.timedelta(days=1) and None not in (a[3], b[2]) and a[3] != b[2]:
                out[(a[0], a[1], a[3], b[1], b[2], a[3])] += 1
    return out, by_key


@SETTINGS
@given(day_rows, st.integers(1, 3))
def test_breaks_and_repair_agree_with_python(spark, rows, copies):
    rows = _one_row_per_day(rows) * copies
    df = spark.createDataFrame(rows, BAL)
    expected, _ = _python_breaks(rows)
    assert Counter(tuple(r) for r in find_breaks(df).collect()) == expected
    repaired = repair(df).collect()
    assert Counter((r.account_rk, r.effective_date, r.account_out_sum) for r in repaired) == Counter(
        (r[0], r[1], r[3]) for r in rows
    )
    assert find_breaks(spark.createDataFrame(repaired, BAL)).count() == 0


client_rows = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from([None, "a", "b", "B", " a"]), st.sampled_from([None, "x", "y"])),
    max_size=25,
)


@SETTINGS
@given(client_rows)
def test_keep_first_is_the_least_row_and_surplus_completes_it(spark, rows):
    df = spark.createDataFrame(rows, "k long, name string, phone string")
    order = ascending_rest(df, ["k"])
    survivors = {r.k: (r.name, r.phone) for r in keep_first(df, ["k"], order).collect()}

    def sort_key(v):
        return tuple((x is not None, x or "") for x in v)

    expected = {}
    for k, name, phone in rows:
        if k not in expected or sort_key((name, phone)) < sort_key(expected[k]):
            expected[k] = (name, phone)
    assert survivors == expected
    surplus = Counter(tuple(r) for r in surplus_rows(df, ["k"], order).collect())
    assert surplus + Counter((k, *v) for k, v in survivors.items()) == Counter(rows)
