"""The command line for the jobs that start from a folder of CSV exports."""

import argparse
import dataclasses
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from purchase_cadence.operators.report import ReportOptions
from purchase_cadence.plans.export_report import publish_cycle_report, publish_intervals
from purchase_cadence.session import build_session
from purchase_cadence.sources.csv_exports import LoadOptions, validate_files
from purchase_cadence.sources.csv_lines import read_export_lines
from purchase_cadence.sources.outputs import Outputs
from purchase_cadence.streaming.ingest import ExportIngest


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    try:
        return args.command(build_session(), args)
    except (ValueError, FileExistsError, AnalysisException) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1


def _run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    options = ReportOptions(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(ReportOptions)
        }
    )
    publish_cycle_report(
        spark,
        args.input_dir,
        args.output_dir,
        chart_category=args.chart_category,
        min_purchase=args.min_purchase,
        loading=_build_load_options(args),
        options=options,
    )
    _print_outputs(
        Outputs(spark, args.output_dir),
        "intervals",
        "quarantine",
        "report",
        "raincloud",
    )
    return 0


def _run_intervals(spark: SparkSession, args: argparse.Namespace) -> int:
    publish_intervals(
        spark,
        args.input_dir,
        args.output_dir,
        min_purchase=args.min_purchase,
        loading=_build_load_options(args),
    )
    _print_outputs(Outputs(spark, args.output_dir), "intervals", "quarantine")
    return 0


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> int:
    rejected_df = validate_files(
        read_export_lines(spark, args.input_dir, multi_line=args.multi_line)
    ).where("NOT accepted")
    exit_code = 0
    for file in rejected_df.orderBy("file_name").toLocalIterator():
        exit_code = 1
        if file.missing_columns:
            print(f"{file.file_name}: lacks {', '.join(file.missing_columns)}")
        else:
            print(
                f"{file.file_name}, line {file.first_bad_line}: unreadable date {file.first_bad_text!r}"
            )
    return exit_code


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    job = ExportIngest(
        spark, args.output_dir, args.input_dir, _build_load_options(args)
    )
    if args.every:
        job.start(job.arrivals(), processingTime=args.every).awaitTermination()
    else:
        job.catch_up(job.arrivals())
    return 0


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> int:
    outputs = Outputs(spark, args.output_dir)
    _print_outputs(outputs, *outputs.finish_swap())
    return 0


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        multi_line=args.multi_line, guess_dates=args.guess_dates, strict=args.strict
    )


def _print_outputs(outputs: Outputs, *tables: str) -> None:
    for table in tables:
        print(f"{table}: {outputs.path(table)}")


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("input_dir", help="a CSV export, or a folder of them")
    input_parser.add_argument(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    output_parser.add_argument("output_dir", help="where the results go")
    output_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a missing column or unreadable date",
    )
    output_parser.add_argument(
        "--guess-dates", action="store_true", help="read dates in any common human form"
    )
    publish_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    publish_parser.add_argument(
        "--min-purchase", type=int, default=2, help="rows a buyer needs in one category"
    )

    parser = argparse.ArgumentParser(prog="purchase-cadence", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    report = commands.add_parser(
        "report",
        parents=[publish_parser],
        help="publish intervals, report and chart data",
    )
    report.add_argument(
        "--chart-category",
        help="whose raincloud to compute; by default the largest category",
    )
    report.add_argument("--min-samples", type=int, help="gaps a category needs")
    report.add_argument(
        "--shapiro-max-n", type=int, help="largest sample for the normality test"
    )
    report.add_argument("--kde-grid-size", type=int, help="points of the density grid")
    report.add_argument(
        "--kde-bandwidth",
        type=float,
        help="smoothing in days, instead of Silverman's rule",
    )
    report.add_argument(
        "--min-bandwidth", type=float, help="floor under the rule; use 1 for large data"
    )
    report.add_argument(
        "--peak-prominence",
        type=float,
        help="least prominence of a peak, in density units",
    )
    report.set_defaults(command=_run_report, **dataclasses.asdict(ReportOptions()))

    intervals = commands.add_parser(
        "intervals", parents=[publish_parser], help="publish only the interval file"
    )
    intervals.set_defaults(command=_run_intervals)
    validate = commands.add_parser(
        "validate", parents=[input_parser], help="list the files a strict run refuses"
    )
    validate.set_defaults(command=_run_validate)
    ingest = commands.add_parser(
        "ingest", parents=[output_parser], help="load new exports into a Parquet table"
    )
    ingest.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    ingest.set_defaults(command=_run_ingest)
    recover = commands.add_parser(
        "recover",
        help="finish publishing results whose run was stopped at the very end",
    )
    recover.add_argument("output_dir", help="where the results go")
    recover.set_defaults(command=_run_recover)
    return parser
