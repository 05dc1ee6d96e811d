"""Declared layouts of the ledger detail tables.

A ``TableSpec`` records what the detail layer declares for one ledger file:
which text columns hold dates, which columns are NOT NULL, the character
limits of text columns, and the primary key. Loading, validation and the
quality reports are driven by these specs rather than by per-table code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import parse_date


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    # Keys that repeat after deduplication are dropped (all copies) instead of failing.
    drop_repeated_keys: bool = False
    # Date columns where empty text means "open" rather than a violation.
    open_end_columns: tuple[str, ...] = ()
    # Collapse identical typed rows on load. For keyless facts such as postings
    # this also merges two real identical payments; turn it off to keep them.
    dedupe_rows: bool = True
    # Columns whose values split the stored table into folders, so that a job reads only those it needs.
    partition_by: tuple[str, ...] = ()
    # Types of the columns that hold numbers, for files that deliver everything as text.
    numbers: dict[str, str] = field(default_factory=dict)
    encoding: str = "UTF-8"
    # Names may hold line breaks; such a file is read by one task.
    line_breaks: bool = False
    # Period of the key's date by which a stored table that is merged into is split: a day's snapshots
    # come at once, while versions of few entities start on many days.
    merged_by: str = "year"

    @property
    def period(self) -> Column:
        """First day of the period that a typed row belongs to."""
        date = F.col(next(c for c in self.key if c in self.date_columns))
        return date if self.merged_by == "day" else F.trunc(date, self.merged_by)

    def typed(self, df: DataFrame) -> DataFrame:
        """Text dates parsed; every other column unchanged, order kept."""
        return df.select(*[self.typed_column(c) for c in self.columns])

    def typed_column(self, c: str) -> Column:
        return parse_date(c).alias(c) if c in self.date_columns else F.col(c)


BALANCE_SNAPSHOT = TableSpec(
    name="ft_balance_f",
    columns=("on_date", "account_rk", "currency_rk", "balance_out"),
    key=("on_date", "account_rk"),
    date_columns=("on_date",),
    not_null=("on_date", "account_rk"),
    numbers={"account_rk": "bigint", "currency_rk": "bigint", "balance_out": "double"},
    merged_by="day",
)

POSTING = TableSpec(
    name="ft_posting_f",
    columns=("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"),
    date_columns=("oper_date",),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"),
    partition_by=("oper_date",),
    numbers={"credit_account_rk": "bigint", "debet_account_rk": "bigint", "credit_amount": "double", "debet_amount": "double"},
)

ACCOUNT = TableSpec(
    name="md_account_d",
    columns=(
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "currency_code",
    ),
    key=("data_actual_date", "account_rk"),
    date_columns=("data_actual_date", "data_actual_end_date"),
    not_null=(
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "currency_code",
    ),
    lengths={"account_number": 20, "char_type": 1, "currency_code": 3},
    numbers={"account_rk": "bigint", "currency_rk": "bigint"},
)

EXCHANGE_RATE = TableSpec(
    name="md_exchange_rate_d",
    columns=("data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource", "code_iso_num"),
    key=("data_actual_date", "currency_rk"),
    date_columns=("data_actual_date", "data_actual_end_date"),
    not_null=("data_actual_date", "currency_rk"),
    lengths={"code_iso_num": 3},
    drop_repeated_keys=True,
    open_end_columns=("data_actual_end_date",),
    numbers={"currency_rk": "bigint", "reduced_cource": "double"},
)

LEDGER_ACCOUNT = TableSpec(
    name="md_ledger_account_s",
    columns=(
        "chapter",
        "chapter_name",
        "section_number",
        "section_name",
        "subsection_name",
        "ledger1_account",
        "ledger1_account_name",
        "ledger_account",
        "ledger_account_name",
        "characteristic",
        "start_date",
        "end_date",
    ),
    key=("ledger_account", "start_date"),
    date_columns=("start_date", "end_date"),
    not_null=("ledger_account", "start_date"),
    lengths={
        "chapter": 1,
        "chapter_name": 16,
        "section_name": 22,
        "subsection_name": 21,
        "ledger1_account_name": 47,
        "ledger_account_name": 153,
        "characteristic": 1,
    },
    open_end_columns=("end_date",),
    numbers={"section_number": "int", "ledger1_account": "int", "ledger_account": "int"},
    line_breaks=True,
)

CURRENCY = TableSpec(
    name="md_currency_d",
    columns=("currency_rk", "data_actual_date", "data_actual_end_date", "currency_code", "code_iso_char"),
    key=("currency_rk", "data_actual_date"),
    date_columns=("data_actual_date", "data_actual_end_date"),
    not_null=("currency_rk", "data_actual_date"),
    lengths={"currency_code": 3, "code_iso_char": 3},
    open_end_columns=("data_actual_end_date",),
    numbers={"currency_rk": "bigint"},
    encoding="ISO-8859-1",
)

LEDGER_SPECS: tuple[TableSpec, ...] = (BALANCE_SNAPSHOT, POSTING, ACCOUNT, EXCHANGE_RATE, LEDGER_ACCOUNT)
# The files of a daily delivery.
DELIVERY_SPECS: tuple[TableSpec, ...] = (*LEDGER_SPECS, CURRENCY)
