"""Command line: run one job over a folder of tables.

    python -m shopstream JOB --tables DIR [--out DIR] [--as-of TIME]
                         [--run-dir DIR] [--log-folder DIR]
                         [--master local[8]] [--show N]

The result is written as parquet to ``--out`` (a new folder), or its first
``--show`` rows are printed.  ``python -m shopstream --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopstream.plans import ads, face, logs, orders, reports, sites
from shopstream.streaming import jobs as streams

MODULES = [face, ads, orders, reports, sites, logs, streams]


def available_jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopstream")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as parquet (new folder)")
    parser.add_argument("--as-of", help="report time for dated jobs, ISO format, UTC")
    parser.add_argument("--run-dir", help="streaming jobs: checkpoint and output folder; "
                                          "run again with the same folder to resume")
    parser.add_argument("--log-folder", help="log jobs: read landed raw log files here")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables:
        parser.error("give a known job and --tables")
    fn = jobs[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    for option, name in ((args.as_of, "as_of"), (args.run_dir, "run_dir"),
                         (args.log_folder, "log_folder")):
        if option and name not in params:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
        if option:
            kwargs[name] = option
    from shopstream.session import build_session
    spark = build_session(args.master)
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
