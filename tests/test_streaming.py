"""Streaming pipelines over files that arrive in several deliveries, with a restart in between."""

import datetime as dt

import pytest

from oracle import rows_of
from tallyframe.operators.temporal import find_breaks
from tallyframe.streaming import pipelines
from tallyframe.streaming.pipelines import (
    read_daily_turnover,
    read_snapshots,
    run_available,
    start_break_alerts,
    start_daily_turnover,
    start_snapshot_ingest,
)

D = dt.date
POST = "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double"
SNAP = "on_date string, account_rk long, currency_rk long, balance_out double"
BAL = "account_rk long, effective_date date, account_in_sum double, account_out_sum double"


def _deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_turnover_updates_earlier_days_and_ignores_repeats(spark, tmp_path):
    src, log, ck = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], POST).schema
    first = [("5.1.2018", 1, 2, 10.0, 10.0), ("6.1.2018", 1, 3, 5.0, 5.0), ("bad", 1, 2, 1.0, 1.0)]
    _deliver(spark, first, POST, src)
    run_available(start_daily_turnover(spark, src, schema, log, ck, max_files=1))
    # a repeat of a delivered row, the same row in another date format, and a late posting for 5 January
    second = [("5.1.2018", 1, 2, 10.0, 10.0), ("05.01.2018", 1, 2, 10.0, 10.0), ("5.1.2018", 3, 1, 7.0, 7.0), ("6.1.2018", 3, 1, 2.0, None)]
    _deliver(spark, second, POST, src)
    run_available(start_daily_turnover(spark, src, schema, log, ck, max_files=1))
    got = {(r.on_date, r.account_rk): (r.credit_amount, r.debet_amount) for r in read_daily_turnover(spark, log).collect()}
    assert got == {
        (D(2018, 1, 5), 1): (10.0, 7.0),
        (D(2018, 1, 5), 2): (0.0, 10.0),
        (D(2018, 1, 5), 3): (7.0, 0.0),
        (D(2018, 1, 6), 1): (5.0, 0.0),
        (D(2018, 1, 6), 3): (2.0, 5.0),
    }


def test_turnover_keeps_its_state_on_disk(spark, tmp_path):
    src, log, ck = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ck")
    _deliver(spark, [("5.1.2018", 1, 2, 10.0, 10.0)], POST, src)
    run_available(start_daily_turnover(spark, src, spark.read.parquet(src).schema, log, ck))
    assert "RocksDBStateStoreProvider" in (tmp_path / "ck" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass", "")  # other queries keep theirs


def test_snapshot_ingest_merges_and_quarantines(spark, tmp_path):
    src, table, bad, ck = (str(tmp_path / n) for n in ("in", "table", "bad", "ck"))
    schema = spark.createDataFrame([], SNAP).schema
    _deliver(spark, [("31.12.2017", 1, 5, 1.0), ("31.2.2018", 2, 5, 2.0), ("31.12.2017", 3, None, None)], SNAP, src)
    run_available(start_snapshot_ingest(spark, src, schema, table, bad, ck))
    _deliver(spark, [("31.12.2017", 1, 5, 1.0), ("2017-12-31", 3, None, None), ("1.1.2018", 1, 5, 4.0)], SNAP, src)
    run_available(start_snapshot_ingest(spark, src, schema, table, bad, ck))
    got = sorted(tuple(r) for r in read_snapshots(spark, table).collect())
    assert got == [(D(2017, 12, 31), 1, 5, 1.0), (D(2017, 12, 31), 3, None, None), (D(2018, 1, 1), 1, 5, 4.0)]
    assert spark.read.parquet(bad).count() == 1


def test_snapshot_ingest_fails_on_conflicting_rows(spark, tmp_path):
    src, table, bad, ck = (str(tmp_path / n) for n in ("in", "table", "bad", "ck"))
    schema = spark.createDataFrame([], SNAP).schema
    _deliver(spark, [("31.12.2017", 1, 5, 1.0)], SNAP, src)
    run_available(start_snapshot_ingest(spark, src, schema, table, bad, ck))
    _deliver(spark, [("31.12.2017", 1, 5, 2.0)], SNAP, src)
    with pytest.raises(Exception, match="two different rows"):
        run_available(start_snapshot_ingest(spark, src, schema, table, bad, ck))


def test_break_alerts_equal_batch_breaks_whatever_the_arrival_order(spark, tmp_path):
    src, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [
        (7, D(2023, 1, 2), 12.0, 20.0),
        (7, D(2023, 1, 1), 0.0, 10.0),
        (7, D(2023, 1, 1), 0.0, 10.0),
        (7, D(2023, 1, 4), 25.0, 30.0),
        (7, D(2023, 1, 3), 20.0, 25.0),
        (8, D(2023, 1, 2), None, 1.0),
        (8, D(2023, 1, 1), 0.0, 3.0),
    ]
    schema = spark.createDataFrame([], BAL).schema
    for i in range(0, len(rows), 3):
        _deliver(spark, rows[i : i + 3], BAL, src)
        run_available(start_break_alerts(spark, src, schema, sink, ck))
    expected = rows_of(find_breaks(spark.createDataFrame(rows, BAL)))
    assert rows_of(spark.read.parquet(sink)) == expected
    assert sum(expected.values()) == 2


def test_bounded_lateness_matches_batch_when_rows_arrive_in_time(spark, tmp_path):
    src, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [(7, D(2023, 1, d), float(d), float(d) + 0.5) for d in range(1, 9)]
    schema = spark.createDataFrame([], BAL).schema
    for i in range(0, len(rows), 2):
        _deliver(spark, list(reversed(rows[i : i + 2])), BAL, src)
        run_available(start_break_alerts(spark, src, schema, sink, ck, max_lateness_days=3))
    assert rows_of(spark.read.parquet(sink)) == rows_of(find_breaks(spark.createDataFrame(rows, BAL)))


def test_bounded_lateness_turnover(spark, tmp_path):
    src, log, ck = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], POST).schema
    _deliver(spark, [("5.1.2018", 1, 2, 10.0, 10.0), ("5.1.2018", 1, 2, 10.0, 10.0)], POST, src)
    run_available(start_daily_turnover(spark, src, schema, log, ck, max_lateness_days=2))
    _deliver(spark, [("6.1.2018", 1, 2, 1.0, 1.0), ("5.1.2018", 2, 1, 3.0, 3.0)], POST, src)
    run_available(start_daily_turnover(spark, src, schema, log, ck, max_lateness_days=2))
    got = {(r.on_date, r.account_rk): (r.credit_amount, r.debet_amount) for r in read_daily_turnover(spark, log).collect()}
    assert got == {
        (D(2018, 1, 5), 1): (10.0, 3.0),
        (D(2018, 1, 5), 2): (3.0, 10.0),
        (D(2018, 1, 6), 1): (1.0, 0.0),
        (D(2018, 1, 6), 2): (0.0, 1.0),
    }


@pytest.mark.parametrize("max_days", [pipelines.PRUNE_MAX_DAYS, 1])
def test_stored_days_pruned_or_semi_joined_alike(spark, tmp_path, monkeypatch, max_days):
    monkeypatch.setattr(pipelines, "PRUNE_MAX_DAYS", max_days)
    stored_rows = [(D(2018, 1, d), k, 0) for d in range(1, 11) for k in range(3)]
    spark.createDataFrame(stored_rows, "on_date date, account_rk long, batch_id int").write.partitionBy(
        "on_date", "batch_id"
    ).parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    batch = spark.createDataFrame([(D(2018, 1, 2), 9), (D(2018, 1, 5), 9), (D(2018, 2, 1), 9)], "on_date date, k long")
    got = pipelines._same_days(stored, batch).select("on_date", "account_rk")
    assert rows_of(got) == rows_of(spark.createDataFrame([r[:2] for r in stored_rows if r[0].day in (2, 5)], "on_date date, account_rk long"))
    empty = batch.limit(0)
    assert pipelines._same_days(stored, empty).count() == 0
