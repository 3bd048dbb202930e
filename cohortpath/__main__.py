"""Run one named job from the command line and store its result.

    python -m cohortpath flow_by_cohort /lake/raw --out /lake/reports/all_months
    spark-submit --py-files cohortpath.zip cohortpath/__main__.py monthly_flow_report /lake/raw

A job is any ``<name>_job(spark, tables_dir)`` function of the report modules.
The result is written as Parquet to ``--out`` (replacing what was there), or
its first rows are shown when ``--out`` is omitted. The period of a report is
chosen with ``--year`` and ``--month`` or with ``--run-date``. Instead of a folder,
sources can be catalog tables, each named by ``--table app_users=database.table``.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortpath.plans import (
    active_users, cohort_analytics, data_quality, deposit_forecast, deposits, flows, milestone_reports,
    report_drift, report_requests, segments, sessions, weekly_flows,
)
from cohortpath.sources.tables import catalog_source

_MODULES = (milestone_reports, flows, cohort_analytics, data_quality, segments, active_users, deposits,
            deposit_forecast, report_drift, report_requests, sessions, weekly_flows)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the report modules, by name."""
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def parse(argv: list[str] | None) -> argparse.Namespace:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="cohortpath", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", nargs="?",
                        help="folder holding <table>.parquet for the raw tables")
    parser.add_argument("--table", action="append", default=[], metavar="NAME=DATABASE.TABLE",
                        help="read a raw table from the catalog; repeat for each one")
    parser.add_argument("--year", help="registration year of the report")
    parser.add_argument("--month", help="full English month name or 1 to 12")
    parser.add_argument("--run-date", type=dt.date.fromisoformat,
                        help="day that scheduled reports run for (default today)")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if bool(args.table) == bool(args.tables_dir):
        parser.error("give either a folder of tables or --table options")
    return args


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The job's result for parsed arguments; an option it doesn't take is an error."""
    source = args.tables_dir or catalog_source(dict(t.split("=", 1) for t in args.table))
    chosen = {"year": args.year, "month": args.month, "run_date": args.run_date}
    return available_jobs()[args.job](
        spark, source, **{name: value for name, value in chosen.items() if value is not None})


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = SparkSession.builder.appName(f"cohortpath {args.job}").getOrCreate()
    result = run_job(spark, args)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
