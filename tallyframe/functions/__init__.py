"""Column expressions shared by the operators: date parsing and change tests."""

from tallyframe.functions.compare import BARE, NULL_SAFE, SENTINEL, changed, differs
from tallyframe.functions.dates import (
    LEDGER_DATE_FORMATS,
    is_bad_date,
    is_empty_date,
    parse_date,
)

__all__ = [
    "BARE",
    "LEDGER_DATE_FORMATS",
    "NULL_SAFE",
    "SENTINEL",
    "changed",
    "differs",
    "is_bad_date",
    "is_empty_date",
    "parse_date",
]
