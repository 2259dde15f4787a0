"""End-to-end tests for the CLI commands."""

import inspect
from collections.abc import Callable

import pytest

from scorewire.catalog import ARCHIVE_JOBS, LIVE_JOBS, STORED_RESULTS
from scorewire.cli.main import build_parser, main
from scorewire.settings import session_settings
from scorewire.sources.archive import APP_LOG
from tests.compare import assert_rows
from tests.inputs import (
    Archive,
    time_at,
    delete_last_commit,
    make_profile_message,
    risk,
)


@pytest.fixture
def command(spark, capsys) -> Callable[..., str]:
    """Provide a function that runs a CLI command and returns its stdout."""

    def run(*args: object) -> str:
        main(["--log-level", "ERROR", *map(str, args)])
        return capsys.readouterr().out

    return run


@pytest.fixture
def archive(tmp_path) -> str:
    return (
        Archive()
        .reading("ann", -6.0)
        .reading("ann", -4.0, time_at(days=5))
        .change(make_profile_message("ann", "1950-01-02"))
        .change(make_profile_message("bob", "1960-01-02"), time_at(days=9))
        .exported("ann", "1951-01-02")
        .write(tmp_path / "archive")
    )


def test_count_keywords(command, tmp_path):
    (tmp_path / "notes.txt").write_bytes(b"a banana\r\nApple\rpear\n\nplum")
    assert command("count-keywords", tmp_path) == (
        "lines containing 'a': 2\nlines containing 'b': 1\n"
    )
    assert command("count-keywords", tmp_path, "-k", "pl", "-k", ".") == (
        "lines containing 'pl': 2\nlines containing '.': 0\n"
    )


def test_count_risk_lines_prints_count_and_schema(command, tmp_path):
    (tmp_path / "app.log").write_text(
        "WARNING: Risk for customer x\nrisk for customer y\n"
    )
    stdout = command("count-risk-lines", tmp_path / "app.log")
    assert (
        stdout.startswith("lines about a customer's risk: 1\n")
        and "value: string" in stdout
    )


def test_run_passes_options_to_job(spark, command, archive, tmp_path):
    base_args = ["run", "risk_score_jumps", "--archive", archive]
    assert "ann" not in command(*base_args)
    command(*base_args, "--threshold", 1.5, "--output", tmp_path / "jumps")
    assert_rows(spark.read.parquet(str(tmp_path / "jumps")).select("delta"), [(2.0,)])


def test_show_prints_stored_table(command, archive, tmp_path):
    table_args = ["--table-path", tmp_path / "table"]
    boundary_args = [
        "--boundaries",
        "2024-03-01",
        "2024-03-02",
        "2024-03-06T00:00+01:00",
    ]
    stdout = command(
        "run",
        "risk_daily_incremental",
        "--archive",
        archive,
        *table_args,
        *boundary_args,
    )
    assert "|4        |" in stdout
    assert sorted(command("show", "risk_daily_incremental", *table_args)) == sorted(
        stdout
    )


def test_sql_queries_tables_and_views(command, archive):
    statement = """
        SELECT concat(min(score), ' ', min(birthDay), ' ', min(birth_day)) FROM risk_records
        JOIN customer_records ON customer = email JOIN customer_export USING (email)"""
    assert "-4.0 1950-01-02 1951-01-02" in command(
        "sql", statement, "--archive", archive
    )


def test_stream_appends_to_catalog_table(spark, command, archive, tmp_path):
    command(
        *(
            "stream",
            "cdc_birthyear",
            "--change-topic",
            f"{archive}/change_topic.parquet",
        ),
        *(
            "--output-table",
            "birth_years",
            "--checkpoint",
            tmp_path / "checkpoint",
            "--until-end",
        ),
    )
    assert_rows(spark.table("birth_years"), [("ann", "1950"), ("bob", "1960")])


def test_alerts_support_console_and_table_sinks(spark, command, archive, tmp_path):
    topic = f"{archive}/risk_topic.parquet"
    base_args = ["stream", "risk_alerts", "--risk-topic", topic, "--until-end"]
    assert "raised" in command(
        *base_args, "--console", "--checkpoint", tmp_path / "first"
    )
    for _ in range(2):
        delete_last_commit(tmp_path / "second")
        command(
            *base_args, "--output-table", "alerts", "--checkpoint", tmp_path / "second"
        )
    assert_rows(
        spark.table("alerts").select("customer", "alert_state"), [("ann", "raised")]
    )


def test_grace_join_flushes_unmatched_rows_at_end_of_input(spark, command, tmp_path):
    archive = Archive().reading("ann", 1.0).write(tmp_path / "archive")
    command(
        *("stream", "risk_join_grace", "--until-end", "--end-of-input"),
        *("--risk-topic", f"{archive}/risk_topic.parquet"),
        *("--change-topic", f"{archive}/change_topic.parquet"),
        *(
            "--output-folder",
            tmp_path / "output",
            "--checkpoint",
            tmp_path / "checkpoint",
        ),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "output")).select("match_kind"),
        [("unmatched",)],
    )


def test_birth_year_totals_respects_max_batch_bytes(spark, command, tmp_path):
    records_df = spark.range(3, numPartitions=3).selectExpr(
        """'{"birthYear":"1950"}' AS value"""
    )
    records_df.write.parquet(str(tmp_path / "joined"))
    command(
        *(
            "stream",
            "birth_year_totals",
            "--joined-topic",
            tmp_path / "joined",
            "--until-end",
        ),
        *("--table-path", tmp_path / "totals", "--checkpoint", tmp_path / "checkpoint"),
        *("--max-batch-bytes", 1),
    )
    assert (tmp_path / "checkpoint" / "commits" / "2").exists()


def test_log_marker_is_configurable(command, tmp_path):
    archive = (
        Archive().log_file(1, [f"FINE: Scored {risk('ann', 1.0)}"]).write(tmp_path)
    )
    assert "ann" not in command("run", "log_risk", "--archive", archive)
    for job in ("log_risk", "stream_log_risk"):
        assert "ann" in command("run", job, "--archive", archive, "--marker", "Scored")


def test_table_paths_lists_current_and_obsolete_directories(
    spark, command, archive, tmp_path
):
    for _ in range(3):
        command(
            "run",
            "cdc_birthyear",
            "--archive",
            archive,
            "--table-path",
            tmp_path / "table",
        )
    (current_path,) = command("table-paths", tmp_path / "table").split()
    (obsolete_path,) = command("table-paths", tmp_path / "table", "--obsolete").split()
    assert (
        spark.read.parquet(current_path).count() == 2 and obsolete_path < current_path
    )


def test_import_logs_numbers_lines_across_file_splits(
    spark, command, tmp_path, either_scale
):
    expected = []
    for folder, server, count in [
        ("app-1", "app-1", 3000),
        ("server_name=app-2", "app-2", 2),
    ]:
        (tmp_path / "logs" / folder).mkdir(parents=True)
        lines = [f"line {i}" for i in range(count)]
        (tmp_path / "logs" / folder / "today.log").write_text("\r\n".join(lines))
        expected += [
            (server, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        command("import-logs", tmp_path / "logs", "--archive", tmp_path)
    log_df = APP_LOG.read(spark, str(tmp_path))
    assert_rows(log_df.select("server_name", "line_no", "line_text"), expected)


def test_archived_topic_can_be_read_and_replayed(command, archive, tmp_path):
    command(
        *(
            "stream",
            "topic_archive",
            "--topic",
            f"{archive}/risk_topic.parquet",
            "--until-end",
        ),
        *(
            "--folder",
            tmp_path / "risk_topic.parquet",
            "--checkpoint",
            tmp_path / "checkpoint",
        ),
    )
    for job in ("risk_events", "stream_risk_events"):
        assert command("run", job, "--archive", tmp_path).count("ann") == 2


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_every_live_job_runs_from_cli(spark, command, archive, tmp_path, name):
    log_path = tmp_path / "logs" / "server_name=app-1" / "today.log"
    log_path.parent.mkdir(parents=True)
    log_path.write_text(f"INFO: Risk for customer: ann {risk('ann', 1.0)}")
    joined_path = tmp_path / "joined"
    output_path = tmp_path / "output"
    spark.sql("""SELECT 'ann' key, '{"birthYear":"1950"}' value""").write.parquet(
        str(joined_path)
    )
    args_by_parameter = {
        "topic": ["--topic", f"{archive}/risk_topic.parquet"],
        "risk_topic": ["--risk-topic", f"{archive}/risk_topic.parquet"],
        "change_topic": ["--change-topic", f"{archive}/change_topic.parquet"],
        "export": ["--export", f"{archive}/customer_export.parquet"],
        "published": ["--joined-topic", joined_path],
        "lines": ["--log-folder", tmp_path / "logs"],
        "server_lines": ["--log-folder", tmp_path / "logs"],
        "sink": ["--output-folder", output_path],
        "folder": ["--folder", output_path],
        "table_path": ["--table-path", output_path],
        "set_aside_folder": ["--set-aside-folder", tmp_path / "aside"],
        "old_checkpoint": ["--old-checkpoint", tmp_path / "old"],
        "run": [
            "--checkpoint",
            tmp_path / "checkpoint",
            "--until-end",
            "--partitions",
            1,
        ],
    }

    def build_cli_args(job: Callable) -> list:
        parameters = inspect.signature(job).parameters
        return [
            arg
            for parameter in parameters
            for arg in args_by_parameter.get(parameter, [])
        ]

    if name == "risk_join_respread":
        (tmp_path / "quiet").mkdir()
        command(
            *(
                "stream",
                "risk_join",
                *args_by_parameter["risk_topic"],
                "--change-topic",
                tmp_path / "quiet",
            ),
            *(
                "--console",
                "--checkpoint",
                tmp_path / "old",
                "--until-end",
                "--partitions",
                1,
            ),
        )
    command("stream", name, *build_cli_args(LIVE_JOBS[name]))
    if name in STORED_RESULTS:
        output_path = tmp_path / "shown"
        command(
            "show", name, *build_cli_args(STORED_RESULTS[name]), "--output", output_path
        )
    assert not spark.read.parquet(str(output_path)).isEmpty()


def test_help_includes_docstring_for_every_job(capsys):
    parser = build_parser()
    for subcommand, jobs in {
        "run": ARCHIVE_JOBS,
        "stream": LIVE_JOBS,
        "show": STORED_RESULTS,
    }.items():
        for name, job in jobs.items():
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([subcommand, name, "--help"])
            assert inspect.getdoc(job) in capsys.readouterr().out
