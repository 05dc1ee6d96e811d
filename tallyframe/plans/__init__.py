"""Jobs and reports of the warehouse, each a function ``(spark, data_dir) -> DataFrame``.

``reference_sql(name)`` returns the plain-SQL statement of what a report
computes, where one can be written; it runs on any SQL engine that has the
input tables registered under their names, and the tests compare each
report with it.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of report ``name``; raises FileNotFoundError if there is none.

    ``{{other}}`` in a statement stands for the statement of report ``other``.
    """
    text = resources.files("tallyframe.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m[1]), text)


def reference_sql_names() -> list[str]:
    """Names of all reports with a SQL statement."""
    folder = resources.files("tallyframe.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
