"""The command line: build matrices from CSV files or from tables, or run any job by its name."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from mixprep import jobs
from mixprep.plans.matrices.from_feeds import publish_matrix
from mixprep.plans.uploads.configured import transform_configured_folders
from mixprep.plans.uploads.loading import load_upload_folders
from mixprep.plans.uploads.matrices import (
    transform_upload_folders,
    build_upload_settings,
)
from mixprep.plans.uploads.validation import validate_upload_folders
from mixprep.session import build_session
from mixprep.settings import PRESETS, MatrixSettings
from mixprep.sources.matrix_files import copy_to_fixed_paths
from mixprep.sources.published import PublishedFolder, publish_table, read_published
from mixprep.sources.tables import read_feeds
from mixprep.sources.upload_folders import CHARSETS
from mixprep.streaming.inbox import PUBLISHED, watch_inbox
from mixprep.vocabulary import ADVERTISER_KEY, KPI_METRICS, MEASURE_SUFFIXES


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its output path."""
    arguments = _build_parser().parse_args(argv)
    print(arguments.run(arguments))


def _run_files_command(arguments: argparse.Namespace) -> str:
    settings = _get_upload_settings(arguments)
    spark = build_session()
    transform_upload_folders(
        spark, arguments.input, settings, arguments.output, arguments.charset
    )
    return _report_uploads(arguments)


def _run_configured_folders_command(arguments: argparse.Namespace) -> str:
    transform_configured_folders(build_session(), arguments.input, arguments.output)
    return _report_uploads(arguments)


def _run_inbox_command(arguments: argparse.Namespace) -> str:
    settings = _get_upload_settings(arguments)
    spark = build_session()
    job = watch_inbox(
        spark, arguments.input, arguments.output, settings, arguments.charset
    )
    if arguments.every:
        job.follow(arguments.every).awaitTermination()
    else:
        job.catch_up()
    unpublished_df = job.result().filter(f"status != '{PUBLISHED}'").drop("outcomes")
    _show_if_not_empty("Some uploads have no matrix:", unpublished_df)
    return f"{arguments.output}/matrices"


def _run_check_folders_command(arguments: argparse.Namespace) -> str:
    checks_df = validate_upload_folders(
        build_session(), arguments.input, arguments.charset
    )
    invalid_df = publish_table(checks_df, arguments.output).filter("NOT valid")
    _show_if_not_empty(
        "Some files are not valid:",
        invalid_df.select("upload_id", "file_kind", "reason"),
    )
    return _get_current_result_path(arguments.output)


def _run_load_folders_command(arguments: argparse.Namespace) -> str:
    load_upload_folders(
        build_session(), arguments.input, arguments.output, arguments.charset
    )
    unreadable_df = read_published(build_session(), f"{arguments.output}/unreadable")
    _show_if_not_empty("Some files were left out:", unreadable_df)
    return arguments.output


def _get_upload_settings(arguments: argparse.Namespace) -> MatrixSettings:
    return build_upload_settings(
        arguments.preset, arguments.kpi, arguments.measure, arguments.day_of_week
    )


def _report_uploads(arguments: argparse.Namespace) -> str:
    rejected_df = read_published(build_session(), f"{arguments.output}/rejected")
    _show_if_not_empty("Some uploads were rejected:", rejected_df)
    if arguments.fixed_paths:
        return copy_to_fixed_paths(build_session(), f"{arguments.output}/matrices")
    return _get_current_result_path(f"{arguments.output}/matrices")


def _show_if_not_empty(title: str, df: DataFrame) -> None:
    if not df.isEmpty():
        print(title)
        df.show(truncate=False)


def _run_tables_command(arguments: argparse.Namespace) -> str:
    group_keys = () if arguments.pooled else ADVERTISER_KEY
    settings = MatrixSettings(
        arguments.kpi,
        arguments.measure,
        arguments.day_of_week,
        arguments.preset,
        group_keys,
    )
    publish_matrix(
        read_feeds(build_session(), arguments.input), settings, arguments.output
    )
    return _get_current_result_path(arguments.output)


def _run_named_job(arguments: argparse.Namespace) -> str:
    job = getattr(jobs, arguments.name)
    accepts_output = "output" in inspect.signature(job).parameters
    options = {"output": f"{arguments.output}/stored"} if accepts_output else {}
    publish_table(
        job(build_session(), arguments.input, **options), f"{arguments.output}/result"
    )
    return _get_current_result_path(f"{arguments.output}/result")


def _get_current_result_path(output_dir: str) -> str:
    folder = PublishedFolder(build_session(), output_dir)
    return folder.current().path + ("/files" if "index" in folder.manifest() else "")


def _require_non_empty(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _folder(text: str) -> str:
    return _require_non_empty(text.rstrip("/"))


def _build_parser() -> argparse.ArgumentParser:
    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument(
        "--input", required=True, type=_folder, help="the folder to read"
    )
    path_args.add_argument(
        "--output", required=True, type=_folder, help="the folder to publish in"
    )

    matrix_args = argparse.ArgumentParser(add_help=False, parents=[path_args])
    matrix_args.add_argument("--preset", choices=PRESETS, default="dense")
    matrix_args.add_argument(
        "--measure", choices=list(MEASURE_SUFFIXES), default="cost"
    )
    matrix_args.add_argument(
        "--day-of-week", action=argparse.BooleanOptionalAction, default=True
    )

    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument(
        "--charset",
        choices=list(CHARSETS),
        default="UTF-8",
        help="of the files that declare none",
    )
    upload_args = argparse.ArgumentParser(
        add_help=False, parents=[matrix_args, csv_args]
    )
    upload_args.add_argument(
        "--kpi", default="Sales", type=_require_non_empty, help="the outcome's heading"
    )
    export_args = argparse.ArgumentParser(add_help=False)
    export_args.add_argument(
        "--fixed-paths", action="store_true", help="copy to matrices/current too"
    )

    parser = argparse.ArgumentParser(prog="mixprep", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    files_parser = subparsers.add_parser(
        "files",
        parents=[upload_args, export_args],
        help="a matrix file per folder of CSVs",
    )
    files_parser.set_defaults(run=_run_files_command)

    inbox_parser = subparsers.add_parser(
        "inbox",
        parents=[upload_args],
        help="a matrix at a fixed path per folder, as its CSVs land",
    )
    inbox_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    inbox_parser.set_defaults(run=_run_inbox_command)

    check_parser = subparsers.add_parser(
        "check", parents=[path_args, csv_args], help="validate folders of CSVs"
    )
    check_parser.set_defaults(run=_run_check_folders_command)

    load_parser = subparsers.add_parser(
        "load", parents=[path_args, csv_args], help="typed tables from those CSVs"
    )
    load_parser.set_defaults(run=_run_load_folders_command)

    configured_parser = subparsers.add_parser(
        "configured",
        parents=[path_args, export_args],
        help="a matrix file per folder, as its config says",
    )
    configured_parser.set_defaults(run=_run_configured_folders_command)

    tables_parser = subparsers.add_parser(
        "tables", parents=[matrix_args], help="a matrix from the input tables"
    )
    tables_parser.add_argument("--kpi", choices=KPI_METRICS, default="sales")
    tables_parser.add_argument(
        "--pooled", action="store_true", help="treat all advertisers as one"
    )
    tables_parser.set_defaults(run=_run_tables_command)

    job_parser = subparsers.add_parser(
        "job", parents=[path_args], help="any job on the input tables"
    )
    job_parser.add_argument(
        "name", choices=jobs.__all__, metavar="name", help="%(choices)s"
    )
    job_parser.set_defaults(run=_run_named_job)
    return parser
