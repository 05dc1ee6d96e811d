"""Histories without overlaps, against a look at each single day."""

import datetime
import random

import pytest

from oracle import duck
from tallyframe.plans.ledger import account_history

DAY = datetime.date(2020, 1, 1)


def at(n):
    return None if n is None else DAY + datetime.timedelta(days=n)


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(8)
    rows = [(rng.randint(1, 25), at(s := rng.randint(0, 60)), at(rng.choice([None, s - 2, s, s + rng.randint(0, 30)])), rng.choice(["a", "b", None])) for _ in range(150)]
    return spark.createDataFrame(rows, "k int, s date, e date, v string")


SQL = r"""
WITH a AS (SELECT DISTINCT day(data_actual_date) AS s, day(data_actual_end_date) AS e, data_actual_end_date AS t, * EXCLUDE (data_actual_date, data_actual_end_date) FROM md_account_d),
l AS (SELECT day(start_date) AS s, day(end_date) AS e, end_date AS t, ledger_account::VARCHAR AS k, ledger_account_name AS v FROM md_ledger_account_s),
c AS (SELECT day(data_actual_date) AS s, day(data_actual_end_date) AS e, data_actual_end_date AS t, currency_rk AS k, code_iso_char AS v FROM md_currency_d),
best AS (SELECT * FROM a WHERE s <= ?1 AND (e >= ?1 OR t IS NULL OR trim(t) = '')
  QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY s DESC, account_number NULLS FIRST, char_type NULLS FIRST, currency_rk NULLS FIRST) = 1)
SELECT account_rk, account_number, char_type, currency_rk,
  (SELECT v FROM l WHERE k = account_number[:5] AND s <= ?1 AND (e >= ?1 OR t IS NULL OR trim(t) = '') ORDER BY s DESC, v NULLS FIRST LIMIT 1),
  (SELECT v FROM c WHERE k = currency_rk AND s <= ?1 AND (e >= ?1 OR t IS NULL OR trim(t) = '') ORDER BY s DESC, v NULLS FIRST LIMIT 1)
FROM best"""
DATE = """CREATE MACRO day(t) AS CASE
  WHEN regexp_full_match(trim(t), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN try_strptime(trim(t), '%d.%m.%Y')::DATE
  WHEN regexp_full_match(trim(t), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(t), '%d-%m-%Y')::DATE
  WHEN regexp_full_match(trim(t), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(t), '%Y-%m-%d')::DATE END"""


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_account_history_on_many_days(spark, data_root, sf):
    history = account_history(spark, f"{data_root}/{sf}").collect()
    con = duck(f"{data_root}/{sf}")
    con.execute(DATE)
    for day in ("2010-06-01", "2016-12-31", "2017-12-31", "2018-01-01", "2018-01-14", "2018-01-15", "2018-01-16", "2018-01-31", "2018-02-01", "2030-01-01", "2100-01-01"):
        d = datetime.date.fromisoformat(day)
        found = [(h.account_rk, *h[3:]) for h in history if h.valid_from <= d and (h.valid_to is None or d <= h.valid_to)]
        expected = con.execute(SQL, [d]).fetchall()
        assert sorted(found, key=str) == sorted(expected, key=str), day
