"""Compare each job with its reference SQL on the sample, messy and empty archives."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.java_gateway import ensure_callback_server_started

from scorewire.catalog import ARCHIVE_JOBS
from scorewire.settings import session_settings
from scorewire.specification import get_reference_sql
from scorewire.streaming.replay import Replay
from tests.compare import assert_tables_equal, collect_rows, run_sql
from tests.inputs import Archive, delete_last_commit
from tests.messy import LARGE_SCALE_SETTINGS

JOBS_WITH_REFERENCE_SQL = [
    name for name, job in ARCHIVE_JOBS.items() if get_reference_sql(job)
]
JOBS_WITHOUT_REFERENCE_SQL = [
    name for name in ARCHIVE_JOBS if name not in JOBS_WITH_REFERENCE_SQL
]

STRESS_SETTINGS = {
    **LARGE_SCALE_SETTINGS,
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="module")
def crashing_replays() -> Iterator[None]:
    """Simulate crashes so replays rerun their last micro-batch before every second period.

    A file sink skips a rerun batch, which stalls the watermark. The periods without a crash
    let it advance.
    """
    original_periods = Replay.periods

    def periods_with_crashes(replay: Replay):
        for period_index, topics in enumerate(original_periods(replay)):
            if period_index % 2:
                delete_last_commit(Path(replay.run.checkpoint))
            yield topics

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Replay, "periods", periods_with_crashes)
        yield


@pytest.fixture(scope="module")
def runs(
    request, spark, tiny_dir, messy_dir, tmp_path_factory, crashing_replays
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future of the actual and expected tables for each selected test case.

    Jobs on such small inputs spend most of their time waiting, so they run concurrently,
    each in its own Spark session.
    """
    archive_dirs = {
        "sample": tiny_dir,
        "messy": messy_dir,
        "empty": Archive().write(tmp_path_factory.mktemp("empty")),
    }

    def run_case(name: str, archive: str) -> tuple[pa.Table, pa.Table | None]:
        job = ARCHIVE_JOBS[name]
        session = spark.newSession()
        with session_settings(session, STRESS_SETTINGS if archive == "messy" else {}):
            actual = job(session, archive_dirs[archive]).toArrow()
        sql = get_reference_sql(job)
        return actual, sql and run_sql(archive_dirs[archive], sql)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in selected_tests
    ]
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(runs, name, archive):
    actual, expected = runs[name, archive].result()
    assert_tables_equal(actual, expected)
    assert (
        actual.num_rows or archive != "messy"
    ), "the comparison proves nothing without rows"


@pytest.mark.parametrize("archive", ["messy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_job_without_reference_sql_handles_messy_and_empty_archives(
    runs, name, archive
):
    rows = collect_rows(runs[name, archive].result()[0])
    if archive == "empty":
        assert rows == ([(0, 0, 0, 0)] if name == "approx_join_coverage" else [])
    else:
        float_values = [
            value for row in rows for value in row if isinstance(value, float)
        ]
        assert rows and all(abs(value) < float("inf") for value in float_values)
