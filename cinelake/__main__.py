"""Run one job from the command line.

    python -m cinelake <job> <catalogue folder> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing PATH).  ``python -m cinelake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from cinelake import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
                  and n not in {"bronze_of", "silver_of"})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.folder:
        parser.error("a catalogue folder is required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cinelake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
