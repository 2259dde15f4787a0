"""Run batch and streaming jobs on customer risk scores."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorewire.catalog import ARCHIVE_JOBS, LIVE_JOBS, STORED_RESULTS
from scorewire.cli.options import call_with_options, add_function_options
from scorewire.plans.logs.importing import read_numbered_log_lines
from scorewire.plans.logs.risk_lines import filter_risk_mentions
from scorewire.plans.logs.text_files import DEFAULT_KEYWORDS, count_keywords
from scorewire.records.logs import RISK_PHRASE
from scorewire.records.views import register_archive
from scorewire.sources.archive import APP_LOG
from scorewire.sources.folders import read_lines
from scorewire.storage.daily_archive import DailyArchive
from scorewire.storage.outputs import VersionedTable


def _run_count_keywords(spark: SparkSession, given: Namespace) -> None:
    """Count the lines in text files that contain each keyword."""
    keywords = given.keyword or DEFAULT_KEYWORDS
    counts = count_keywords(read_lines(spark, given.path), keywords).first()
    for keyword, count in zip(keywords, counts):
        print(f"lines containing {keyword!r}: {count}")


def _run_count_risk_lines(spark: SparkSession, given: Namespace) -> None:
    """Count the log lines that mention a customer's risk and print their schema."""
    mentions_df = filter_risk_mentions(
        read_lines(spark, given.path), marker=given.marker
    )
    print(f"lines about a customer's risk: {mentions_df.count()}")
    mentions_df.printSchema()


def _run_import_logs(spark: SparkSession, given: Namespace) -> None:
    """Import a log folder, with one subfolder per server, into an archive's app_log table.

    The table must not already exist.
    """
    read_numbered_log_lines(spark, given.path).write.parquet(
        APP_LOG.path(given.archive)
    )


def _run_table_paths(spark: SparkSession, given: Namespace) -> None:
    """Print the Parquet paths of a stored table's latest version, for external readers.

    With --obsolete, print the paths that can be deleted instead.
    """
    table = VersionedTable(spark, given.table_path, keep_versions=given.keep_versions)
    for path in table.obsolete_paths() if given.obsolete else table.current_paths():
        print(path)


def _run_compact_archive(spark: SparkSession, given: Namespace) -> None:
    """Compact the small files in a topic's daily archive and print the paths that can be deleted.

    Stop the job that appends to the folder first. A stream reading the folder would treat the
    compacted files as new input.
    """
    archive = DailyArchive(spark, given.folder)
    for day in given.day or archive.days():
        archive.compact(day)
    for path in archive.replaced_paths():
        print(path)


def _run_sql(spark: SparkSession, given: Namespace) -> None:
    """Run SQL against an archive's tables and the views of their decoded records.

    The views are risk_records, logged_risk_records, change_envelopes and customer_records.
    """
    register_archive(spark, given.archive)
    _write_or_show(spark.sql(given.statement), given)


def _run_batch(spark: SparkSession, given: Namespace) -> None:
    _write_or_show(call_with_options(given.function, spark, given), given)


def _run_stream(spark: SparkSession, given: Namespace) -> None:
    query = call_with_options(given.function, spark, given)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output:
        df.write.format(given.format).option("header", True).save(given.output)
    else:
        df.show(given.rows, truncate=False)


def _add_output_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("result")
    group.add_argument(
        "--output", help="write all rows to this new folder instead of printing"
    )
    group.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    group.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )


def _add_command(
    subparsers, name: str, action: Callable, function: Callable | None = None
) -> ArgumentParser:
    description = inspect.getdoc(function or action)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(action=action, function=function)
    return parser


def add_job_commands(
    parent_parser: ArgumentParser,
    jobs: Mapping[str, Callable],
    action: Callable = _run_batch,
) -> None:
    """Add one subcommand per job, exposing the job's parameters as options."""
    subparsers = parent_parser.add_subparsers(metavar="JOB", required=True)
    for job_name, function in jobs.items():
        parser = _add_command(subparsers, job_name, action, function)
        add_function_options(parser, function)
        if action is _run_batch:
            _add_output_options(parser)


def build_parser() -> ArgumentParser:
    """Build the parser for all commands, using each command function's docstring as help text."""
    parser = ArgumentParser(prog="scorewire", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    for name, help_text, jobs, action in (
        ("run", "Run a job on an archive.", ARCHIVE_JOBS, _run_batch),
        ("stream", "Start or resume a job on live input.", LIVE_JOBS, _run_stream),
        ("show", "Read what a job has stored.", STORED_RESULTS, _run_batch),
    ):
        add_job_commands(
            subparsers.add_parser(name, help=help_text, description=help_text),
            jobs,
            action,
        )

    sql_parser = _add_command(subparsers, "sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--archive", required=True, help="folder with the archived tables"
    )
    _add_output_options(sql_parser)

    keywords_parser = _add_command(subparsers, "count-keywords", _run_count_keywords)
    keywords_parser.add_argument("path", help="a text file, folder or glob")
    keywords_parser.add_argument(
        "-k", "--keyword", action="append", help="repeatable (default: a and b)"
    )

    risk_lines_parser = _add_command(
        subparsers, "count-risk-lines", _run_count_risk_lines
    )
    risk_lines_parser.add_argument("path", help="a log file, folder or glob")
    risk_lines_parser.add_argument(
        "--marker", default=RISK_PHRASE, help="default: %(default)s"
    )

    paths_parser = _add_command(subparsers, "table-paths", _run_table_paths)
    paths_parser.add_argument("table_path", help="folder of the stored table")
    paths_parser.add_argument("--obsolete", action="store_true")
    paths_parser.add_argument(
        "--keep-versions", type=int, default=2, help="default: %(default)s"
    )

    compact_parser = _add_command(subparsers, "compact-archive", _run_compact_archive)
    compact_parser.add_argument(
        "folder", help="folder that the topic_archive job appends to"
    )
    compact_parser.add_argument(
        "--day", type=date.fromisoformat, action="append", help="default: all"
    )

    logs_parser = _add_command(subparsers, "import-logs", _run_import_logs)
    logs_parser.add_argument("path", help="the log folder")
    logs_parser.add_argument(
        "--archive", required=True, help="folder with the archived tables"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> None:
    """Run one command. The master and all Spark settings come from `spark-submit`."""
    parser = parser or build_parser()
    parser.add_argument(
        "--log-level", default="WARN", help="Spark's log level (default: WARN)"
    )
    given = parser.parse_args(argv)
    spark = SparkSession.builder.appName("scorewire").getOrCreate()
    spark.sparkContext.setLogLevel(given.log_level)
    given.action(spark, given)
