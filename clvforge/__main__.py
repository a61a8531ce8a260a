"""Command line: run one job over a table folder and write its result.

    python -m clvforge list
    python -m clvforge run company_clv --tables /data/clv --out /data/out/company_clv

On a cluster, submit this module with spark-submit; the session then comes
from the cluster's configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clvforge.plans import (diagnostic_jobs, export_jobs, fit_jobs, model_jobs, name_jobs, pareto_jobs,
                            rollup_jobs)
from clvforge.session import build_session

MODULES = (model_jobs, fit_jobs, pareto_jobs, rollup_jobs, name_jobs, export_jobs, diagnostic_jobs)


def jobs() -> dict:
    """Every public job function ``(spark, tables_dir, ...)`` of the plans."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[f"{module.__name__.rsplit('.', 1)[1]}.{name}"] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="clvforge")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", help="job name, e.g. fit_jobs.company_clv or company_clv")
    run.add_argument("--tables", required=True, help="folder with the warehouse tables")
    run.add_argument("--out", required=True, help="where to write the result (must not exist)")
    run.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:55s} {doc}")
        return 0
    matches = [n for n in registry if n == args.job or n.endswith("." + args.job)]
    if len(matches) != 1:
        print(f"unknown or ambiguous job {args.job!r}: {matches}", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    result = registry[matches[0]](spark, args.tables)
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
