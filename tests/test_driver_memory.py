"""Tables with a row per account are shuffled to be joined, not gathered in the driver, however small their files are."""

import datetime as dt
import re

from tallyframe.operators.ledger import turnover_in_base
from tallyframe.sources.storage import write_table

DAY = dt.date(2018, 1, 10)


def stored(spark, path, rows, schema):
    return spark.read.parquet(write_table(spark.createDataFrame(rows, schema), str(path)))


def gathered(df, capsys):
    """Broadcast joins by account in the plan of ``df``."""
    capsys.readouterr()
    df.explain(mode="formatted")
    return re.findall(r"BroadcastHashJoin.*\nLeft keys \[\d+\]: \[.*account_rk.*", capsys.readouterr().out)


def test_turnover_meets_account_versions(spark, tmp_path, capsys):
    turnover = stored(spark, tmp_path / "t", [(DAY, 1, 5.0, 0.0)], "on_date date, account_rk long, credit_amount double, debet_amount double")
    accounts = stored(spark, tmp_path / "a", [(1, 7, dt.date(2018, 1, 1), None)], "account_rk long, currency_rk long, data_actual_date date, data_actual_end_date date")
    rates = stored(spark, tmp_path / "r", [(7, 2.0, dt.date(2018, 1, 1), None)], "currency_rk long, reduced_cource double, data_actual_date date, data_actual_end_date date")
    joined = turnover_in_base(turnover, accounts, rates)
    assert joined.first().credit_amount_base == 10.0
    assert not gathered(joined, capsys)
