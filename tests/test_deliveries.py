"""Merging delivered text files into stored tables, with small files made up for the test."""

from pathlib import Path

import pytest

from tallyframe.plans.deliveries import merge_delivery

HEADERS = {
    "ft_balance_f": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",
    "ft_posting_f": "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT",
    "md_account_d": "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE",
    "md_exchange_rate_d": "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM",
    "md_ledger_account_s": "CHAPTER;CHAPTER_NAME;SECTION_NUMBER;SECTION_NAME;SUBSECTION_NAME;LEDGER1_ACCOUNT;LEDGER1_ACCOUNT_NAME;LEDGER_ACCOUNT;LEDGER_ACCOUNT_NAME;CHARACTERISTIC;START_DATE;END_DATE",
    "md_currency_d": "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR",
}


def deliver(folder: Path, **rows: list[str]) -> str:
    folder.mkdir()
    for name, header in HEADERS.items():
        encoding = "latin-1" if name == "md_currency_d" else "utf-8"
        (folder / f"{name}.csv").write_text("\n".join([header, *rows.get(name, [])]) + "\n", encoding=encoding)
    return str(folder)


def files(table: Path) -> dict[str, int]:
    return {str(f): f.stat().st_ino for f in table.rglob("*.parquet")}


def counts(summary) -> dict[str, tuple]:
    return {r.table_name: tuple(r)[1:] for r in summary.collect()}


@pytest.fixture
def first(tmp_path):
    return deliver(
        tmp_path / "first",
        ft_balance_f=["31.12.2017;1;34;10.5", "31.12.2017;1;34;10.50", "31.12.2017;2;34;", "01.01.2018;1;34;7", "31.12.2017;4;34;1"],
        ft_posting_f=["9.1.2018;1;2;5;5", "10.01.2018;1;2;5;5"],
        md_account_d=["2010-05-01;2050-12-31;1;40702810;А;34;036", "2018-01-01;2050-12-31;2;40702811;П;34;810"],
        md_exchange_rate_d=["2018-01-01;;30;1.5;840", "2018-01-02;;30;1.5;840", "2018-01-02;;30;1.6;840"],
        md_ledger_account_s=['А;Глава;1;Раздел;;301;"Счет; с точкой с запятой\nи строкой";30102;Имя;А;2018-01-01;'],
        md_currency_d=["7;01-02-2018;;008;Å"],
    )


def test_first_delivery_fills_the_tables(spark, tmp_path, first):
    found = counts(merge_delivery(spark, first, str(tmp_path / "detail")))
    assert found == {
        "ft_balance_f": (4, 0, 0, 0),
        "ft_posting_f": (2, 0, 0, 0),
        "md_account_d": (2, 0, 0, 0),
        "md_exchange_rate_d": (1, 0, 0, 0),
        "md_ledger_account_s": (1, 0, 0, 0),
        "md_currency_d": (1, 0, 0, 0),
    }
    table = lambda name: spark.read.parquet(str(tmp_path / "detail" / name))
    assert table("md_currency_d").first().code_iso_char == "Å"
    assert {r.currency_code for r in table("md_account_d").collect()} == {"036", "810"}
    assert table("md_ledger_account_s").first().ledger1_account_name == "Счет; с точкой с запятой\nи строкой"


def test_a_later_delivery_is_merged_by_key(spark, tmp_path, first):
    target = str(tmp_path / "detail")
    merge_delivery(spark, first, target)
    before = files(tmp_path / "detail" / "ft_balance_f")
    later = deliver(
        tmp_path / "later",
        ft_balance_f=["31.12.2017;1;34;11", "31.12.2017;2;34;0", "31.12.2017;3;34;1"],  # changed, NULL against 0, new
        ft_posting_f=["11.1.2018;3;4;1;1"],
        md_account_d=["2010-05-01;;1;40702810;А;34;036", "2010-05-01;2049-12-31;1;40702810;А;34;036"],  # the first lacks its end date
    )
    found = counts(merge_delivery(spark, later, target))
    assert found["ft_balance_f"] == (1, 1, 1, 2)
    assert found["ft_posting_f"] == (1, 0, 0, 0)
    assert found["md_account_d"] == (0, 1, 0, 1)
    assert found["md_currency_d"] == (0, 0, 0, 1)
    stored = {(str(r.on_date), r.account_rk): r.balance_out for r in spark.read.parquet(f"{target}/ft_balance_f").collect()}
    assert stored == {("2017-12-31", 1): 11, ("2017-12-31", 2): None, ("2017-12-31", 3): 1, ("2017-12-31", 4): 1, ("2018-01-01", 1): 7}
    assert [r.credit_account_rk for r in spark.read.parquet(f"{target}/ft_posting_f").collect()] == [3]

    after = files(tmp_path / "detail" / "ft_balance_f")
    other_day = {f: i for f, i in before.items() if "2018-01-01" in f}
    assert other_day and other_day.items() <= after.items()

    again = counts(merge_delivery(spark, later, target))
    assert again["ft_balance_f"] == (0, 0, 3, 2)
    assert files(tmp_path / "detail" / "ft_balance_f") == after


def test_rejected_rows_are_kept_with_their_reasons(spark, tmp_path, monkeypatch):
    from tallyframe.plans import deliveries

    monkeypatch.setattr(deliveries, "new_run", lambda *_: str(tmp_path / "run"))
    bad = deliver(
        tmp_path / "bad",
        ft_balance_f=["31.2.2018;1;34;1", "31.12.2017;;34;1", "31.12.2017;x;34;1", "31.12.2017;5.0;34;1e3"],
        md_currency_d=["7;01-02-2018;;0081;USD", ";01-02-2018;;008;USD"],
    )
    found = counts(merge_delivery(spark, bad, str(tmp_path / "detail")))
    assert found["ft_balance_f"] == (1, 0, 0, 0) and found["md_currency_d"] == (0, 0, 0, 0)
    reasons = lambda name: sorted(r.reject_reason for r in spark.read.parquet(str(tmp_path / "run" / "quarantine" / name)).collect())
    assert reasons("ft_balance_f") == ["date:on_date", "null:account_rk", "number:account_rk"]
    assert reasons("md_currency_d") == ["length:currency_code", "null:currency_rk"]


def test_two_different_rows_of_a_key_fail(spark, tmp_path):
    twice = deliver(tmp_path / "twice", ft_balance_f=["31.12.2017;1;34;1", "31.12.2017;1;34;2"])
    with pytest.raises(Exception, match="two different rows"):
        merge_delivery(spark, twice, str(tmp_path / "detail"))
