"""Results that must not depend on how many deliveries there are, how a result is read, or how text is written."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException

from tallyframe.functions.dates import parse_date
from tallyframe.operators.merge import PRODUCT_RULES, merge_loads
from tallyframe.plans import ledger


def test_a_thousand_deliveries_merge_like_a_fold(spark):
    rng, first = random.Random(5), dt.date(2020, 1, 1)
    rows = [
        (first + dt.timedelta(days=load), product, first, rng.choice(["A", "B", None, ""]), first)
        for load in range(1_000)
        for product in rng.sample(range(12), 3)
    ]
    stored = {}
    for _, product, _, name, _ in rows:
        if product not in stored or (stored[product] or "") != (name or ""):
            stored[product] = name
    columns = "load_date date, product_rk bigint, effective_from_date date, product_name string, effective_to_date date"
    merged = merge_loads(spark.createDataFrame(rows, columns), "load_date", PRODUCT_RULES)
    assert {r.product_rk: r.product_name for r in merged.collect()} == stored


@pytest.mark.parametrize("query", [ledger.account_balance_daily, ledger.daily_balance_replay])
def test_conflicting_snapshots_fail_every_read(spark, data_root, query):
    for read in (lambda df: df.count(), lambda df: df.select("account_rk").collect()):
        with pytest.raises(PySparkException, match="two different rows"):
            read(query(spark, f"{data_root}/odd"))


def test_only_dates_of_the_declared_shape_are_read(spark):
    texts = ["5.1.2018", "05-01-2018", "2018-1-5", " 05.01.2018 ", "005.01.2018", "2018-001-05", "5.1.+12018", "31.2.2018"]
    found = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_date("s")).collect()
    assert [r[0] for r in found] == [dt.date(2018, 1, 5)] * 4 + [None] * 4
