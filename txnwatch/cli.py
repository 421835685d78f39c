"""Run one job from the command line.

    python -m txnwatch JOB TABLES_DIR [--output PATH] [--show N] [--master URL]
                       [--param NAME=VALUE ...]

TABLES_DIR holds the feed tables as `<name>.parquet`.  With --output the
result is written as Parquet; otherwise its first rows are printed.  On a
cluster, use spark-submit with the package on --py-files and the same
arguments.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from txnwatch.plans import alerts, analytics, audit, customers, drafts, feeds, jobs, models, networks, patterns, reviews, trends
from txnwatch.streaming import cases, jobs as streams

MODULES = (alerts, analytics, audit, cases, customers, drafts, feeds, jobs, models, networks, patterns, reviews, trends, streams)


def job_names() -> dict:
    """Every public job: a function of (spark, tables_dir) in the plan and
    streaming modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                params = list(inspect.signature(fn).parameters.values())
                if [p.name for p in params[:2]] == ["spark", "base_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]
                ):
                    found[name] = fn
    return found


def _parse_param(text: str) -> tuple[str, object]:
    """NAME=VALUE with VALUE read as an int, a float or left as text;
    ids are a list of integers, comma between."""
    name, _, value = text.partition("=")
    if name == "ids":
        return name, [int(x) for x in value.split(",")]
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, value


def main(argv: list[str] | None = None) -> int:
    registry = job_names()
    parser = argparse.ArgumentParser(prog="python -m txnwatch", description="Run one transaction-monitoring job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="job parameter, e.g. threshold=2.5 or budget=500 (repeatable)",
    )
    args = parser.parse_args(argv)
    params = dict(_parse_param(p) for p in args.param)
    accepted = inspect.signature(registry[args.job]).parameters
    unknown = sorted(set(params) - set(accepted))
    if unknown:
        parser.error(f"{args.job} takes no parameter {unknown}; it takes {sorted(accepted)[2:] if len(accepted) > 2 else []}")

    from txnwatch.session import build_session

    spark = build_session(args.master)
    df = registry[args.job](spark, args.tables_dir, **params)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
