"""Command line: list the jobs or run one over a tables folder.

    python -m retail_spark list
    python -m retail_spark run order_report /data/shop --out /data/reports/orders \\
        --param status=completed --param start=2025-01-01 --master local[8]

A job's result is written as Parquet to ``--out`` (or its row count is
printed without one).  ``--param name=value`` sets a keyword parameter of
the job; values are converted to the type of the parameter's default.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from retail_spark.plans import accounts, analytics, carts, catalog, checkout, orders, streams
from retail_spark.session import build_session

_MODULES = (orders, accounts, catalog, carts, checkout, analytics, streams)


def jobs() -> dict:
    """Every job: a public function of a plans module taking ``(spark, base, ...)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _typed(fn, raw: list[str]) -> dict:
    params = inspect.signature(fn).parameters
    kwargs = {}
    for item in raw:
        name, _, value = item.partition("=")
        if name not in params:
            raise SystemExit(f"unknown parameter {name!r}; the job takes {list(params)[2:]}")
        default = params[name].default
        if isinstance(default, bool):
            kwargs[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            kwargs[name] = int(value)
        else:
            kwargs[name] = value
    return kwargs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retail_spark", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a tables folder")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--param", action="append", default=[], help="name=value keyword parameter")
    run.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in available:
        raise SystemExit(f"unknown job {args.job!r}; see 'python -m retail_spark list'")
    fn = available[args.job]
    spark = build_session(args.master)
    result = fn(spark, args.tables, **_typed(fn, args.param))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
