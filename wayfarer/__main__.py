"""Run one job on a lake folder and write its result as Parquet.

    python -m wayfarer JOB LAKE_FOLDER OUTPUT_FOLDER [--shuffled-gb N]

JOB is any job of ``wayfarer.plans.jobs`` or ``wayfarer.plans.runs``
(for example ``most_visited_city`` or ``full_refresh``). Jobs that write keep
their own outputs under the folder named by ``spark.checkpoint.dir``; the
returned report or view is written to OUTPUT_FOLDER, replacing it.
"""

from __future__ import annotations

import argparse

from wayfarer.plans import jobs, runs
from wayfarer.session import build_session
from wayfarer.sources.sinks import write_parquet_overwrite


def job_named(name: str):
    for module in (jobs, runs):
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wayfarer", description="Run a wayfarer job and write its result.")
    parser.add_argument("job")
    parser.add_argument("lake")
    parser.add_argument("output")
    parser.add_argument("--shuffled-gb", type=float, default=None, help="expected shuffle volume, to size shuffle partitions")
    args = parser.parse_args(argv)
    shuffled = int(args.shuffled_gb * 1024**3) if args.shuffled_gb else None
    spark = build_session(f"wayfarer-{args.job}", shuffled_bytes=shuffled)
    write_parquet_overwrite(job_named(args.job)(spark, args.lake), args.output)


if __name__ == "__main__":
    main()
