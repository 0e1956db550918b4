"""Run one batch job from the command line.

    python -m poststream JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is the name of a job function in ``poststream.plans`` (for example
``sentiment_backfill``).  With ``--out`` the result is written as parquet,
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from poststream.plans import clusters, feed, index, log, sentiment
from poststream.session import build_session

MODULES = [feed, log, sentiment, index, clusters]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m poststream", description=__doc__.split("\n\n")[0])
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master", default="local[*]")
    args = ap.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    df = job(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
