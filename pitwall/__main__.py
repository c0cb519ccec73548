"""Run one job from the command line: ``python -m pitwall JOB LANDING [--year Y] [--out PATH]``.

Submit it with ``spark-submit`` so the session carries the cluster settings;
``spark.checkpoint.dir`` must name a shared folder. With ``--out`` the result
is written as Parquet (replacing that folder); otherwise its first rows are
shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

if __package__ in (None, ""):
    import os
    import sys

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pitwall.jobs import JOBS, SEASON_JOBS, TRIAL_JOBS, WAREHOUSE_JOBS


def parse(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="pitwall", description="Race-timing analytics jobs on Spark.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("landing", help="landing root holding lap_timing, race_results and race_calendar")
    p.add_argument("--year", type=int, help="season, for jobs that take one")
    p.add_argument("--warehouse", help="folder that a job keeps its tables in from run to run")
    p.add_argument("--trial", action="store_true", help="load only the first race of each season")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse(argv)
    spark = SparkSession.builder.appName(f"pitwall-{args.job}").getOrCreate()
    job = JOBS[args.job]
    options = {"year": args.year} if args.job in SEASON_JOBS and args.year is not None else {}
    for name, jobs in (("warehouse", WAREHOUSE_JOBS), ("trial", TRIAL_JOBS)):
        if getattr(args, name):
            if args.job not in jobs:
                raise SystemExit(f"only {', '.join(sorted(jobs))} take --{name}")
            options[name] = getattr(args, name)
    df = job(spark, args.landing, **options)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
