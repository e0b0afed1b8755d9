"""Run one job from the command line.

    python -m matchlake JOB TABLES_DIR [--output PATH] [--master URL] [--show N]

JOB is any function of ``matchlake.jobs`` taking (spark, tables_dir), e.g.
``run_silver`` or ``event_type_counts``. The result is written as Parquet to
``--output`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from matchlake import jobs
from matchlake.session import build_session


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m matchlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
