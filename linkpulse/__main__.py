"""Run one job over a folder of tables: ``python -m linkpulse JOB TABLES_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect

from linkpulse.plans import jobs
from linkpulse.session import WORK_ROOT_CONF, build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkpulse", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding {table}.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; unset on a cluster")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--work-dir", default=None, help="shared folder for written tables and stream state")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.work_dir:
        spark.conf.set(WORK_ROOT_CONF, args.work_dir)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
