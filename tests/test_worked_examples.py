"""Test jobs on small synthetic edge-case inputs against hand-calculated results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from scorewire.catalog import ARCHIVE_JOBS
from tests.compare import assert_rows
from tests.inputs import (
    START_TIME,
    Archive,
    time_at,
    b64,
    compact,
    make_envelope,
    make_profile_message,
    risk,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
NEXT_MONDAY = date(2024, 3, 11)
START_MILLIS = 1_709_510_400_000
WARNING_LINE = "WARNING: Risk for customer x"
ANN_PAYLOAD = compact(email="ann", birthDay="1950-01-02")


def make_risk_log_line(customer: str, score, event_time=START_TIME) -> str:
    return f"INFO: Risk for customer: {customer} {risk(customer, score, event_time)}"


def add_hourly_scores(archive: Archive, customer: str, *scores: float | str) -> Archive:
    for hour, score in enumerate(scores):
        archive.reading(customer, score, time_at(hours=hour))
    return archive


def make_steps_message(customer: str, start_time: int, step_millis) -> str:
    return make_envelope(
        compact(customer=customer, startTime=start_time, stepMillis=step_millis)
    )


ENVELOPES_ARCHIVE = (
    Archive()
    .change(make_envelope(ANN_PAYLOAD, "second", key="Customer", score=1.50))
    .change(make_envelope(compact(startTime=5), key="Walk:7"))
    .change(make_envelope("hello", key="Walk:8"))
    .change(make_envelope(key="Cache"))
    .change(compact(key="!", zSetEntries=[{"element": "a"}]))
    .change(make_envelope(compact(email="bob"), key="Customer"))
    .change(make_envelope(ANN_PAYLOAD)[:-1])
)

# The latest profiles for Ann and Bob have birth year 1951; Eve's year is not four digits.
COHORTS_ARCHIVE = (
    Archive()
    .change(make_profile_message("ann", "1940-01-01"))
    .change(make_profile_message("ann", "1951-01-01"))
    .change(make_profile_message("bob", "1951"))
    .change(make_profile_message("eve", "51-01-01"))
    .reading("ann", -1.0)
    .reading("ann", 1.0, time_at(days=7, microseconds=-1))
    .reading("bob", 3.0, time_at(days=7))
    .reading("eve", 0.0)
)

# Day 28 is April 1, a month boundary.
PAIRS_ARCHIVE = (
    Archive()
    .change(make_profile_message("ann", "1950-01-02"))
    .change(make_profile_message("ann", "soon"), time_at(days=28))
    .change(make_profile_message("bob", "1960"))
    .change(make_profile_message("idle", "1970"))
    .reading("ann", 2.0, time_at(days=28, microseconds=-1))
    .reading("ann", "n/a", time_at(days=28))
    .reading("bob", None)
    .reading(" ANN", 1.0, time_at(days=1))
    .reading("", 1.0)
    .exported("", None)
)

EXPORT_ARCHIVE = (
    Archive()
    .exported("ann", "1999-01-01")
    .exported("ann", "1950-01-01", time_at(days=1))
    .exported("ann", "1959-01-01", time_at(days=1))
    .exported("ann", None, time_at(days=2))
    .reading("ann", 2.0, time_at(hours=24))
    .reading("ann", 4.0, time_at(hours=24, microseconds=-1))
    .reading("Ann", 7.0, time_at(hours=24))
    .risk(risk("ann", 9.0), time_at(hours=24, microseconds=1))
)

EXAMPLES: dict[str, tuple[Archive, list[tuple]]] = {
    "line_contains": (
        Archive().text_files("B\r\n\rab\n", "b"),
        [(0, 3, "ab"), (1, 1, "b")],
    ),
    "log_grep_context": (
        Archive()
        .log_file(1, ["far", "", "near", WARNING_LINE, WARNING_LINE])
        .log_file(2, ["next file", WARNING_LINE.lower()]),
        [
            (1, 2, "", False),
            (1, 3, "near", False),
            (1, 4, WARNING_LINE, True),
            (1, 5, WARNING_LINE, True),
        ],
    ),
    "log_publish_delay": (
        Archive().log_file(
            1,
            [
                f"{risk(None, None)} with timestamp: {START_MILLIS + delay_ms}"
                for delay_ms in (-5, 20, 900)
            ]
            + [
                f"{risk('a', 1, time_at(microseconds=1))} with timestamp: {START_MILLIS + 10}"
            ]
            + [
                f"{risk('a', 1)} with timestamp: {invalid_ts}"
                for invalid_ts in ("1 ", "1" * 15, "")
            ],
        ),
        [("app-1", 4, 9, 900, 900)],
    ),
    "log_topic_reconcile": (
        Archive()
        .reading("ann", 4.5)
        .reading("ann", 4.6)
        .log_file(
            1, [make_risk_log_line("ann", "4.50", "2024-03-03T23:00:00-01:00")] * 2
        )
        .log_file(
            2,
            [
                make_risk_log_line("bob", 1, time_at(days=1)),
                make_risk_log_line("eve", 1).replace("INFO", "FINE"),
            ],
        ),
        [(MONDAY, 1, 1, 0), (TUESDAY, 0, 0, 1)],
    ),
    "risk_dedup": (
        Archive()
        .risk(risk("ann", 1.0), time_at(days=9))
        .risk(risk("ann", 1.0), partition=1)
        .risk(risk("ann", 1.0) + " ")
        .risk("")
        .risk(None),
        [
            (1, 1, "ann", "1.0", MONDAY, 2),
            (0, 2, "ann", "1.0", MONDAY, 1),
            (0, 3, *[None] * 3, 1),
        ],
    ),
    "cdc_first_entry": (
        ENVELOPES_ARCHIVE,
        [
            (0, 0, b64(ANN_PAYLOAD), "1.5", ANN_PAYLOAD),
            (0, 1, "eyJzdGFydFRpbWUiOjV9", "0.0", '{"startTime":5}'),
            (0, 2, "aGVsbG8=", "0.0", "hello"),
            (0, 3, None, None, None),
            (0, 4, "a", None, None),
            (0, 5, "eyJlbWFpbCI6ImJvYiJ9", "0.0", '{"email":"bob"}'),
            (0, 6, None, None, None),
        ],
    ),
    "parse_customer": (
        ENVELOPES_ARCHIVE,
        [(0, 0, "ann", "1950-01-02"), (0, 5, "bob", None)]
        + [(0, offset, None, None) for offset in (1, 2, 3, 4, 6)],
    ),
    "cdc_drop_reasons": (
        ENVELOPES_ARCHIVE,
        [
            ("Customer", "profile", 1),
            ("Walk", "no_email", 1),
            ("Walk", "not_json", 1),
            ("Cache", "no_entry", 1),
            (None, "bad_base64", 1),
            ("Customer", "no_birth_day", 1),
            (None, "malformed", 1),
        ],
    ),
    "stream_cdc_republish": (
        ENVELOPES_ARCHIVE,
        [
            ("Q3VzdG9tZXI=", ANN_PAYLOAD),
            ("V2Fsazo3", '{"startTime":5}'),
            ("V2Fsazo4", "hello"),
            ("Q2FjaGU=", None),
            ("!", None),
            ("Q3VzdG9tZXI=", '{"email":"bob"}'),
            (None, None),
        ],
    ),
    "join_fanout_audit": (
        PAIRS_ARCHIVE,
        [("ann", 2, 2, 2, 4), ("bob", 1, 1, 1, 1), ("idle", 0, 1, 1, 0)]
        + [(" ANN", 1, 0, 0, 0), ("", 1, 0, 0, 0)],
    ),
    "risk_unmatched_customers": (
        PAIRS_ARCHIVE,
        [(" ANN", 1, time_at(days=1), "ann", False), ("", 1, START_TIME, None, True)],
    ),
    "stream_risk_join_restart": (
        PAIRS_ARCHIVE,
        [
            ("ann", "2.0", "ann", "1950", 1),
            ("ann", "2.0", "ann", "soon", 2),
            ("ann", "n/a", "ann", "1950", 2),
            ("ann", "n/a", "ann", "soon", 2),
            ("bob", None, "bob", "1960", 1),
        ],
    ),
    "stream_birth_year_totals": (
        PAIRS_ARCHIVE,
        [("1950", 2, 1, 2.0), ("soon", 2, 1, 2.0), ("1960", 1, 0, None)],
    ),
    "join_state_sizing": (
        PAIRS_ARCHIVE,
        [(1, 3, 2, 0, 5, START_TIME), (24, 3, 2, 0, 6, time_at(days=1))]
        + [(168, 3, 2, 0, 6, time_at(days=1)), (672, 5, 0, 0, 9, time_at(days=28))],
    ),
    "customers_overdue": (
        Archive()
        .change(make_profile_message("ann", "1950"))
        .exported("bob", None)
        .exported("eve", "1960")
        .reading("ann", 1.0)
        .reading("bob", 1.0, time_at(microseconds=1))
        .reading("stranger", 1.0)
        .risk(risk("eve", "n/a"), time_at(days=14, microseconds=1)),
        [("ann", START_TIME, 1), ("eve", None, 0)],
    ),
    "birthday_format_audit": (
        Archive()
        .change(make_profile_message("a", ""))
        .change(make_profile_message("a", "2024-03-05"))
        .change(make_profile_message("a", "2024-03-04"))
        .change(make_profile_message("a", "2000-02-29"))
        .change(make_profile_message("a", "1900-02-29"))
        .change(make_profile_message("a", "1950-1-2"))
        .change(make_profile_message("b", 1950))
        .change(make_profile_message("a", " 1950-01-02")),
        [
            ("empty", 1, 1, ""),
            ("future", 1, 1, "2024-03-05"),
            ("iso_date", 2, 1, "2000-02-29"),
            ("impossible", 1, 1, "1900-02-29"),
            ("year_usable", 2, 2, "1950"),
            ("unusable", 1, 1, " 1950-01-02"),
        ],
    ),
    "risk_delivery_lag": (
        Archive()
        .risk(risk("a", 1, time_at(microseconds=1)))
        .risk(risk("a", 1, time_at(microseconds=-1999)))
        .risk(risk("a", 1, time_at(days=-1)))
        .risk(risk("a", 1, time_at(days=-1, milliseconds=-1))),
        [(MONDAY, 4, 1, 1, 1, 86_400_001, 86_400_001)],
    ),
    "payload_field_census": (
        Archive()
        .risk('{"score":null,"Score":{"deep":1}}')
        .risk('{"score":1}', time_at(days=1))
        .risk('{"customer":"cut off"')
        .change(make_envelope('{"phone":1}')),
        [
            ("risk", "score", 2, START_TIME, time_at(days=1), True),
            ("risk", "Score", 1, START_TIME, START_TIME, False),
            ("envelope", "key", 1, START_TIME, START_TIME, True),
            ("envelope", "zSetEntries", 1, START_TIME, START_TIME, True),
            ("payload", "phone", 1, START_TIME, START_TIME, False),
        ],
    ),
    "message_key_audit": (
        Archive()
        .risk(risk("ann", 1), key="ann")
        .risk(risk("ann", 1), time_at(days=1), key="ann")
        .risk(risk("ann", 1), key=" ANN")
        .risk(risk("é", 1), key="É")
        .risk(risk("ann", 1))
        .risk("{", key="ann"),
        [
            ("same", 2, 1, START_TIME, time_at(days=1)),
            ("no_customer", 1, 0, START_TIME, START_TIME),
        ]
        + [
            (status, 1, 1, START_TIME, START_TIME)
            for status in ("other_spelling", "different", "no_key")
        ],
    ),
    "topic_outages": (
        Archive()
        .risk(None)
        .risk(None, time_at(hours=2), partition=1)
        .risk(None, time_at(hours=4, milliseconds=1))
        .change(None, time_at(hours=3)),
        [("risk_topic", time_at(hours=2), time_at(hours=4, milliseconds=1), 7_200_001)],
    ),
    "risk_score_conflicts": (
        Archive()
        .reading("ann", 1)
        .reading("ann", 1)
        .risk(risk("ann", -2, "2024-03-04T01:00:00+01:00"))
        .reading("bob", 0.0)
        .reading("bob", "-0.0"),
        [("ann", START_TIME, 3, -2.0, 1.0)],
    ),
    "risk_by_birth_year": (
        COHORTS_ARCHIVE,
        [
            (1951, 2, 3, 1.0, 2.0, -1.0, 3.0, 1.5),
            (None, 1, 1, 0.0, None, 0.0, 0.0, 0.0),
        ],
    ),
    "risk_cohort_rollup": (
        COHORTS_ARCHIVE,
        [
            ("decade_week", 1950, MONDAY, 2, 1, 1, 0.0),
            ("decade_week", 1950, NEXT_MONDAY, 1, 1, 0, 3.0),
            ("decade_week", None, MONDAY, 1, 1, 0, 0.0),
            ("decade", 1950, None, 3, 2, 1, 1.0),
            ("decade", None, None, 1, 1, 0, 0.0),
            ("week", None, MONDAY, 3, 2, 1, 0.0),
            ("week", None, NEXT_MONDAY, 1, 1, 0, 3.0),
            ("all", None, None, 4, 3, 1, 0.75),
        ],
    ),
    "customer_risk_summary": (
        Archive()
        .risk(risk("ann", 5), partition=1)
        .risk(risk("ann", 9))
        .risk(risk("ann", -2, time_at(microseconds=-1)), time_at(days=9)),
        [
            (
                "ann",
                3,
                2,
                time_at(microseconds=-1),
                START_TIME,
                -2.0,
                5.0,
                4.0,
                -2.0,
                9.0,
            )
        ],
    ),
    "risk_negative_streaks": (
        add_hourly_scores(
            Archive(), "ann", *[-1] * 4, 0, -1, -7, "n/a", -1, -1, -1, -0.0, *[-2] * 5
        ),
        [
            ("ann", 1, time_at(hours=5), time_at(hours=10), 5, -7.0, False),
            ("ann", 2, time_at(hours=12), time_at(hours=16), 5, -2.0, True),
        ],
    ),
    "risk_trend_per_customer": (
        add_hourly_scores(
            add_hourly_scores(Archive(), "two days", *[1] * 48), "steady", *[3] * 49
        )
        .reading("ann", 0)
        .reading("ann", 5, time_at(days=1))
        .reading("ann", 4, time_at(days=2))
        .risk(risk("ann", 99), time_at(days=2)),
        [("steady", 49, 3.0, 0.0), ("ann", 3, 3.0, 2.0)],
    ),
    "stream_risk_static_join": (
        EXPORT_ARCHIVE,
        [
            (0, 0, "ann", "2.0", "1959"),
            (0, 1, "ann", "4.0", "1959"),
            (0, 3, "ann", "9.0", "1959"),
        ],
    ),
    "stream_birth_decade_sliding": (
        EXPORT_ARCHIVE,
        [(START_TIME, 1950, 1, 4.0), (time_at(hours=24), 1950, 1, 2.0)]
        + [(time_at(hours=hours), 1950, 2, 3.0) for hours in (6, 12, 18)]
        + [(time_at(hours=hours), None, 1, 7.0) for hours in (6, 12, 18, 24)],
    ),
    "activity_step_stats": (
        Archive()
        .change(make_steps_message("ann", 1, [2, 4, 4, 4, 5, 5, 7]))
        .change(make_steps_message("ann", 1, [100]))
        .change(make_steps_message("ann", 2, [9]))
        .change(make_steps_message("bob", 1, [999_999_999]))
        .change(make_steps_message("eve", 1, [1_000_000_000]))
        .change(make_steps_message("eve", 2, [1, "2"]))
        .change(make_steps_message("eve", 3, [1.0]))
        .change(make_steps_message("eve", 4, [-1]))
        .change(make_steps_message("eve", 5, [1, None]))
        .change(make_steps_message("eve", 6, "[1]"))
        .change(make_steps_message("eve", 7, [])),
        [
            ("ann", 2, 8, 5.0, 2.0, 4, 5 / 6),
            ("bob", 1, 1, 999_999_999.0, 0.0, 999_999_999, None),
        ],
    ),
    "customer_return_cohorts": (
        Archive()
        .reading("ann", 1)
        .reading("ann", 1, time_at(days=14))
        .reading("bob", 1, time_at(days=7, microseconds=-1))
        .risk(risk("eve", 1), time_at(days=20))
        .risk(None, time_at(days=99)),
        [
            (MONDAY, 0, 2, 2, 0, 1.0),
            (MONDAY, 1, 2, 0, 0, 0.0),
            (MONDAY, 2, 2, 1, 1, 0.5),
        ]
        + [(date(2024, 3, 18), 0, 1, 1, 0, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a result future per selected job. Jobs mostly wait, so they run concurrently."""

    def run_job(name: str, data_dir: str):
        return ARCHIVE_JOBS[name](spark.newSession(), data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            run_job, name, EXAMPLES[name][0].write(tmp_path_factory.mktemp(name))
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXAMPLES[name][1])
