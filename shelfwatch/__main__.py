"""Run one job from the command line and store its result.

    python -m shelfwatch JOB SOURCE_DIR OUTPUT_DIR
    python -m shelfwatch --list

SOURCE_DIR holds the four raw tables as ``<table>.parquet``; the result is
written to OUTPUT_DIR as Parquet (which must not exist yet).  Jobs that keep
tables of their own store them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--store-dir", help="folder where the job keeps its own tables between runs")
    parser.add_argument("--as-of", help="run time that reports judge by, as yyyy-mm-dd hh:mm:ss")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not (args.source_dir and args.output_dir):
        parser.error("give a job from --list, a source folder and an output folder")
    job = getattr(jobs, args.job)
    options = {k: v for k, v in (("store_dir", args.store_dir), ("as_of", args.as_of)) if v}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {' and '.join(options)}")
    spark = build_session()
    result = job(spark, args.source_dir, **options)
    result.write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
