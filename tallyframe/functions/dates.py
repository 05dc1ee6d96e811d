"""Text-to-date parsing for ledger files.

The ledger files deliver dates as text, and each file uses its own format.
Parsing tries every accepted format on the trimmed text and keeps the first
that yields a real calendar day, so ``5.1.2018``, ``05.01.2018`` and
``2018-01-05`` all become the same date while ``31.2.2018`` becomes NULL.
All parsing is built from Spark expressions and stays inside whole-stage
codegen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date formats of the ledger files, tried in this order. Day and month
# have one or two digits, the year has four; a text of any other shape is no date.
LEDGER_DATE_FORMATS: tuple[str, ...] = ("d.M.yyyy", "d-M-yyyy", "yyyy-M-d")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, formats: Sequence[str] = LEDGER_DATE_FORMATS) -> Column:
    """Date of the trimmed text under the first matching format, else NULL."""
    text = F.trim(_col(c))
    return F.coalesce(*[F.when(text.rlike(_shape(f)), F.try_to_date(text, f)) for f in formats])


def _shape(date_format: str) -> str:
    """A pattern of the digits and separators that a format allows."""
    digits = {"yyyy": "[0-9]{4}", "d": "[0-9]{1,2}", "M": "[0-9]{1,2}", ".": "[.]"}
    return "^" + re.sub("yyyy|d|M|[.]", lambda part: digits[part[0]], date_format) + "$"


def is_empty_date(c: str | Column) -> Column:
    """True for NULL text or text that is empty after trimming spaces."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))


def is_bad_date(c: str | Column, formats: Sequence[str] = LEDGER_DATE_FORMATS) -> Column:
    """True for non-empty text that is not a real day under any format."""
    return ~is_empty_date(c) & parse_date(c, formats).isNull()
