"""Command-line interface: ``python -m gradeloom`` or ``spark-submit gradeloom/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloom.catalog import all_jobs
from gradeloom.plans import (
    feature_bank,
    grading,
    ingestion,
    refreshing,
    regressors,
    stages,
)
from gradeloom.plans.embeddings import ENCODERS
from gradeloom.plans.submissions import PREVIOUS_BEST
from gradeloom.reporting import JobRun, logger
from gradeloom.session import build_session
from gradeloom.sources.deliveries import SPLITS, Delivery


def _run_grade_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    common_args = spark, args.data_dir, args.output, args.expected
    if args.rebuild_stack:
        return grading.rebuild_final_stack(*common_args, args.all_strategies, args.file)
    return grading.grade_from_saved_run(
        *common_args, bundle=args.bundle, single_file=args.file
    )


def _run_regress_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return regressors.venue_text_regressor(
        spark, args.data_dir, args.output, args.encoder, args.variant
    )


def _run_all_stages_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    common_args = spark, args.data_dir, args.output, args.reuse_scores
    return feature_bank.run_all_stages(
        *common_args, strict=args.strict, single_file=args.file
    )


def _run_refresh_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return refreshing.refresh_grades(spark, args.data_dir, args.output, args.strict)


def _build_input_files(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    return Delivery.from_paths(
        spark, vars(args), args.template, args.abstracts, args.by_heading
    )


def _run_import_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingestion.import_files(
        spark, None, args.output, _build_input_files(spark, args)
    )


def _run_cold_start_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    common_args = spark, args.data_dir, args.output, _build_input_files(spark, args)
    return stages.grade_from_raw_files(
        *common_args, strict=args.strict, single_file=args.file
    )


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = all_jobs()[args.job]
    has_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, args.data_dir, **({"output_dir": args.output} if has_output_dir else {})
    )
    with JobRun(spark, args.job, args.output) as run:
        result_table = run.table(f"results/{args.job}")
        return result_table.read(result_table.write(result_df))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "gradeloom", description="Grade research papers on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action, summary: str, reads_tables: bool = True):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        if reads_tables:
            subparser.add_argument(
                "--data-dir", required=True, help="folder of the input tables"
            )
        subparser.add_argument(
            "--output", required=True, help="folder for outputs and reports"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    grade_parser = add_command(
        "grade", _run_grade_command, "grade the test papers and publish the submission"
    )
    source_group = grade_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--rebuild-stack", action="store_true", help="refit the final ensemble"
    )
    source_group.add_argument(
        "--bundle", help="grade from this saved bundle, not the final saved run"
    )
    grade_parser.add_argument(
        "--expected", default=PREVIOUS_BEST, help="submission name or path"
    )
    grade_parser.add_argument(
        "--all-strategies", action="store_true", help="write all eight on rebuild"
    )

    regress_parser = add_command(
        "regress", _run_regress_command, "train text regressors and save their scores"
    )
    regress_parser.add_argument("--encoder", nargs="+", default=ENCODERS)
    regress_parser.add_argument(
        "--variant", choices=regressors.VARIANTS, default="venue_title"
    )

    run_all_parser = add_command(
        "run-all", _run_all_stages_command, "run every stage from raw papers to grades"
    )
    run_all_parser.add_argument(
        "--reuse-scores", action="store_true", help="keep stored regressor scores"
    )

    refresh_parser = add_command(
        "refresh",
        _run_refresh_command,
        "refit and regrade as far as the papers have changed",
    )
    import_parser = add_command(
        "import", _run_import_command, "build input tables from files", False
    )
    cold_start_parser = add_command(
        "cold-start",
        _run_cold_start_command,
        "go from files and encoder weights to grades",
    )

    for subparser in (run_all_parser, refresh_parser, cold_start_parser):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a stale stored stage"
        )
    for subparser in (grade_parser, run_all_parser, cold_start_parser):
        subparser.add_argument(
            "--file", help="also write the submission as this one CSV file"
        )
    for subparser in (import_parser, cold_start_parser):
        for split in SPLITS:
            subparser.add_argument(
                f"--{split}", required=True, help=f"CSV file or folder of {split}"
            )
        subparser.add_argument(
            "--template", required=True, help="CSV of the ids to grade, in order"
        )
        subparser.add_argument(
            "--abstracts", nargs="+", default=(), help="JSON or JSON Lines files"
        )
        subparser.add_argument(
            "--by-heading", action="store_true", help="find columns by their names"
        )

    run_parser = add_command(
        "run", _run_job_command, "run any one job and store its result"
    )
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    args.action(build_session(args.master), args).show(grading.PREVIEW_ROWS)
