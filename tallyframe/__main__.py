"""Command line: run one job or report and write its result.

    python -m tallyframe list
    python -m tallyframe run repair_balance_mart --data s3a://bucket/inputs --out s3a://bucket/out/mart

``spark-submit`` works the same way (``spark-submit -m tallyframe ...`` is not
supported by Spark, so submit this file: ``spark-submit tallyframe/__main__.py run ...``).
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings, including ``spark.checkpoint.dir``, are taken from the submit
command or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import activity, balances, clients, ledger, ledger_jobs, loans
from tallyframe.session import apply_recommended

MODULES = (balances, loans, clients, ledger, ledger_jobs, activity)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, data_dir)`` function of the plan modules, by name."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
            if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and required == 2:
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and reports")
    run = sub.add_parser("run", help="run one job or report")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (default: print a sample)")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = ((fn.__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name:34s} {summary}")
        return 0
    if args.name not in registry:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tallyframe {args.name}").getOrCreate()
    apply_recommended(spark)
    result = registry[args.name](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
