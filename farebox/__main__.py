"""Command line for the batch jobs.

    python -m farebox clean     INPUT OUTPUT REPORT [--year 2024] [--quarantine PATH]
    python -m farebox aggregate INPUT OUTPUT
    python -m farebox run       INPUT OUTPUT_BASE [--year 2024] [--handoff parquet|text] [--quarantine]
    python -m farebox all-years INPUT OUTPUT

INPUT is a file, directory or glob of raw export text (``--input-format
parquet`` reads a landing table with a ``line`` column instead).  Every
output path must be new.  The quality report is printed as
``COUNTER: records`` lines.
"""

from __future__ import annotations

import argparse
import sys

from farebox.plans import aggregation, cleaning, refresh
from farebox.session import build_session
from farebox.sources import landing


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m farebox", description="Clean and total transit ridership exports.")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("clean", help="raw lines to the cleaned table and its quality report")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("report")
    c.add_argument("--year", type=int, default=2024)
    c.add_argument("--input-format", choices=["text", "parquet"], default="text")
    c.add_argument("--output-format", choices=["text", "parquet"], default="text")
    c.add_argument("--quarantine", default=None, help="also write rejected lines with their reason here")
    a = sub.add_parser("aggregate", help="cleaned part files to station-hour totals")
    a.add_argument("input")
    a.add_argument("output")
    a.add_argument("--output-format", choices=["text", "parquet"], default="text")
    r = sub.add_parser("run", help="both stages, written under one folder")
    r.add_argument("input")
    r.add_argument("output_base")
    r.add_argument("--year", type=int, default=2024)
    r.add_argument("--input-format", choices=["text", "parquet"], default="text")
    r.add_argument("--handoff", choices=["parquet", "text"], default="parquet")
    r.add_argument("--quarantine", action="store_true", help="also keep rejected lines with their reason")
    y = sub.add_parser("all-years", help="raw lines to the cleaned table of every year, as Parquet by year")
    y.add_argument("input")
    y.add_argument("output")
    y.add_argument("--input-format", choices=["text", "parquet"], default="text")
    f = sub.add_parser("refresh", help="both stages for every year, with rejects and a balance sheet, under one folder")
    f.add_argument("input")
    f.add_argument("output_base")
    f.add_argument("--input-format", choices=["text", "parquet"], default="text")
    return p


def _print_report(counters) -> None:
    for name, records in counters:
        print(f"{name}: {records}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app=f"farebox-{args.command}")
    if args.command == "clean":
        counters = cleaning.run_cleaning_job(
            spark,
            args.input,
            args.output,
            args.report,
            year=args.year,
            input_format=args.input_format,
            output_format=args.output_format,
            quarantine_path=args.quarantine,
        )
        _print_report(counters)
    elif args.command == "aggregate":
        aggregation.run_aggregation_job(spark, args.input, args.output, output_format=args.output_format)
    elif args.command == "all-years":
        cleaning.run_all_years_job(spark, args.input, args.output, input_format=args.input_format)
    elif args.command == "refresh":
        lines = landing.read_lines(spark, args.input) if args.input_format == "text" else spark.read.parquet(args.input)
        refresh.refresh(spark, lines.select("line"), args.output_base).orderBy("year").show(1000)
    else:
        out = aggregation.run_two_stage_job(
            spark,
            args.input,
            args.output_base,
            year=args.year,
            input_format=args.input_format,
            handoff=args.handoff,
            quarantine=args.quarantine,
        )
        _print_report(out["counters"].items())
        print(f"cleaned: {out['cleaned']}\nstation_hourly: {out['station_hourly']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
