"""Command line: run one job over a folder of raw tables and write its result.

    python -m stationlens <job> <base_dir> <out_dir> [--format parquet|csv]

<job> is any function of ``stationlens.plans.jobs`` or
``stationlens.streaming.streams`` taking (spark, base_dir). The result is
written with Spark's own writer to <out_dir>, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from stationlens.plans import jobs
from stationlens.session import build_session
from stationlens.streaming import streams


def find_job(name: str):
    for module in (jobs, streams):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stationlens")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(app_name=f"stationlens-{args.job}")
    result = job(spark, args.base_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
