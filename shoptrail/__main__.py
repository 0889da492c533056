"""Run one job from the command line.

    python -m shoptrail <job> <folder> [--show N] [--out PATH] [--master URL]

``job`` is a function of ``shoptrail.plans.jobs`` (for example ``daily_stats``
or ``refresh_day``); ``folder`` holds the tables. The result is shown, or
written as Parquet to ``--out`` (a new folder).
"""

from __future__ import annotations

import argparse
import sys

from shoptrail.plans import jobs
from shoptrail.session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoptrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"shoptrail-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
