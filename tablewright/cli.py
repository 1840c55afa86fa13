"""The ``tablewright`` command-line interface."""

import argparse
import inspect
import sys
import traceback
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright import __version__
from tablewright.jobs import JOBS, purpose
from tablewright.jobs.basics.sql import adhoc_sql
from tablewright.jobs.quality.check_log import log_report
from tablewright.jobs.quality.suites import SUITES, run_suite
from tablewright.operators.profile import describe
from tablewright.operators.results import preview
from tablewright.sources.files import Load, load_with_corrupt_count
from tablewright.sources.json_lines import MODES, CorruptRecordsError
from tablewright.validation import (
    FunctionCheck,
    InvalidSuite,
    ValidationFailed,
    parse_suite,
    validate,
)

# The Spark UI is open to anyone who can reach the host, so it is opt-in.
_DEFAULT_SETTINGS = {"spark.app.name": "tablewright", "spark.ui.enabled": "false"}

# Maps a job parameter's type annotation to its argparse options.
_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    Path: {"type": Path},
    date: {"type": date.fromisoformat},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 on a failed check or an error."""
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments)
    except (
        AnalysisException,
        CorruptRecordsError,
        InvalidSuite,
        OSError,
        ValidationFailed,
    ) as error:
        print(f"tablewright: {error}", file=sys.stderr)
    except Exception:
        traceback.print_exc()
    return 1


def _list_jobs(_: argparse.Namespace) -> int:
    """List the jobs and what they do."""
    width = max(map(len, JOBS))
    for name, job in sorted(JOBS.items()):
        print(f"{name:{width}}  {purpose(job)}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    """Run a job on a data directory."""
    options = {
        name: getattr(arguments, name) for name in _get_job_options(arguments.job)
    }
    result = arguments.job(_get_spark_session(arguments), arguments.data_dir, **options)
    return _output_result(result, arguments.output)


def _run_sql(arguments: argparse.Namespace) -> int:
    """Run a SQL statement against the tables in a data directory."""
    result = adhoc_sql(
        _get_spark_session(arguments), arguments.data_dir, arguments.statement
    )
    return _output_result(result, arguments.output)


def _validate(arguments: argparse.Namespace) -> int:
    """Run a built-in suite on a data directory; exit with 1 unless all checks pass."""
    report = run_suite(
        _get_spark_session(arguments),
        arguments.data_dir,
        arguments.suite,
        arguments.quiet,
    )
    return report.exit_code


def _check(arguments: argparse.Namespace) -> int:
    """Validate input files against a TOML suite; exit with 1 unless all checks pass."""
    spark = _get_spark_session(arguments)
    suite = parse_suite(arguments.suite_file.read_text(encoding="utf-8"))
    df, n_corrupt = _load_input(arguments)
    if n_corrupt is not None:
        passed = n_corrupt == 0 or arguments.mode is not None
        suite = [*suite, FunctionCheck("damaged_lines", lambda _: (passed, n_corrupt))]
    report = validate(df, suite)
    print(report.summary if arguments.quiet else report)
    if arguments.log_dir:
        log_report(spark, arguments.log_dir, arguments.suite_file.stem, report)
    return report.exit_code


def _inspect(arguments: argparse.Namespace) -> int:
    """Show the schema, first rows, row count and column statistics of the input files."""
    df, n_corrupt = _load_input(arguments)
    print(f"{df.schema.treeString()}{preview(df)}\n{df.count()} rows")
    if n_corrupt is not None:
        print(f"{n_corrupt} damaged lines")
    print(preview(describe(df), max_rows=len(df.columns)))
    return 0


def _load_input(arguments: argparse.Namespace) -> Load:
    return load_with_corrupt_count(
        _get_spark_session(arguments),
        arguments.path,
        arguments.format,
        arguments.schema,
        arguments.mode,
    )


def _output_result(result: DataFrame, output_path: str | None) -> int:
    if output_path is not None:
        result.write.parquet(output_path)
    elif result.columns:
        print(preview(result))
    return 0


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    """Get or create the session. Unset configs come from ``spark-submit`` or spark-defaults.conf."""
    return SparkSession.builder.config(
        map=_DEFAULT_SETTINGS | dict(arguments.conf)
    ).getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright")
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=purpose(handler), description=purpose(handler)
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)
    job_parsers = _add_job_subparsers(add_command("run", _run_job))
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    validate_parser = add_command("validate", _validate)
    validate_parser.add_argument("suite", choices=list(SUITES))
    check_parser = add_command("check", _check)
    check_parser.add_argument("suite_file", type=Path)
    check_parser.add_argument(
        "--log-dir", help="add the outcomes to the check_log of this data folder"
    )
    inspect_parser = add_command("inspect", _inspect)

    for command in (*job_parsers, sql_parser, validate_parser):
        command.add_argument(
            "data_dir", help="the folder that holds the tables as NAME.parquet"
        )
    for command in (check_parser, inspect_parser):
        command.add_argument("path", help="a file, a folder or a pattern")
        command.add_argument(
            "--format", default="parquet", help="such as json; default: parquet"
        )
        command.add_argument(
            "--schema", help="such as 'name string, age int'; default: inferred"
        )
        command.add_argument(
            "--mode",
            type=str.upper,
            choices=MODES,
            help="keep, drop or refuse damaged lines; default: drop them and fail the check",
        )
    for command in (*job_parsers, sql_parser):
        command.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
    for command in (validate_parser, check_parser):
        command.add_argument(
            "-q", "--quiet", action="store_true", help="print only the totals"
        )
    for command in (
        *job_parsers,
        sql_parser,
        validate_parser,
        check_parser,
        inspect_parser,
    ):
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting: KEY=VALUE",
        )
    return parser


def _add_job_subparsers(
    run_parser: argparse.ArgumentParser,
) -> list[argparse.ArgumentParser]:
    """Add a ``run`` subcommand for each job, exposing its extra parameters as options."""
    subparsers = run_parser.add_subparsers(
        required=True, metavar="JOB", help="a name that 'jobs' lists"
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, description=job.__doc__)
        job_parser.set_defaults(job=job)
        for option_name, kwargs in _get_job_options(job).items():
            flag = f"--{option_name.replace('_', '-')}"
            job_parser.add_argument(flag, help="default: %(default)s", **kwargs)
    return list(subparsers.choices.values())


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_job_options(job: Callable) -> dict[str, dict[str, Any]]:
    """Return ``add_argument`` kwargs for each extra ``job`` parameter with a CLI-supported type."""
    options = {}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        for param_type in get_args(parameter.annotation) or [parameter.annotation]:
            if param_type in _OPTION_TYPES:
                options[parameter.name] = _OPTION_TYPES[param_type] | {
                    "default": parameter.default
                }
    return options
