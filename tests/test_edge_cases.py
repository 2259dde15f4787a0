"""Test batch jobs on small inputs against hand-computed results or a pure Python reference."""

import random
from datetime import timedelta

from scorewire.plans.audits.topics import topic_partition_audit
from scorewire.plans.customers.enrichment import activity_score_delay
from scorewire.plans.customers.identity import customer_identity_groups
from scorewire.plans.customers.repair import birth_year_repair
from scorewire.plans.customers.tables import customer_history, customer_upsert
from scorewire.plans.logs.duplicates import log_duplicate_files
from scorewire.plans.logs.search import log_term_counts
from scorewire.plans.logs.traces import log_error_traces
from scorewire.plans.scores.cohorts import risk_age_regression, risk_cohort_outliers
from scorewire.plans.scores.history import risk_smoothed_score
from scorewire.plans.topics.store import sorted_set_state, store_live_values
from tests.compare import assert_rows, query_decoded
from tests.inputs import (
    START_TIME,
    Archive,
    time_at,
    b64,
    compact,
    make_envelope,
    make_profile_message,
)


def test_sorted_set_state_matches_sequential_replay(spark, tmp_path):
    rng = random.Random(0)
    archive = Archive()
    store = {}
    for i in range(600):
        members = [f"member{rng.randrange(150)}" for _ in range(rng.randint(1, 3))]
        condition = rng.choice(["NONE", "NX", "XX"])
        incr = rng.choice([True, False, None])
        score = rng.randint(-9, 9) / 2
        message = make_envelope(
            *members, key="Set", score=score, existType=condition, incr=incr
        )
        archive.change(message, time_at(seconds=i // 3))
        for member in members:
            if condition != ("NX" if member in store else "XX"):
                store[member] = score + (store.get(member, 0) if incr else 0)
    expected = [("Set", member, score) for member, score in store.items()]
    assert_rows(sorted_set_state(spark, archive.write(tmp_path)), expected)


def test_smoothed_scores_match_reference_exponential_moving_average(
    spark, messy_dir, either_scale
):
    sql = """SELECT msg_partition, msg_offset, customer, score FROM readings
        ORDER BY risk_time, msg_partition, msg_offset"""
    ema_by_customer, expected = {}, []
    for *position, customer, score in query_decoded(messy_dir, sql):
        ema_by_customer[customer] = 0.2 * score + 0.8 * ema_by_customer.get(
            customer, score
        )
        expected.append((*position, customer, score, ema_by_customer[customer]))
    assert_rows(risk_smoothed_score(spark, messy_dir), expected)


def test_expired_value_does_not_restore_previous_value(spark, tmp_path):
    def make_set_message(key: str, **expiry) -> str:
        return compact(key=b64(key), value=b64("v"), **expiry)

    archive = (
        Archive()
        .change(make_set_message("replaced"))
        .change(make_set_message("replaced", expiredType="SECOND", expiredValue=60))
        .change(make_set_message("alive", expiredType="MS", expiredValue=60_001))
        .change(
            make_set_message("unreadable expiry", expiredType="SECOND", expiredValue=-1)
        )
        .change(None, time_at(seconds=60))
    )
    assert_rows(
        store_live_values(spark, archive.write(tmp_path)).select(
            "store_key", "expires_at"
        ),
        [("alive", time_at(milliseconds=60_001)), ("unreadable expiry", None)],
    )


def test_offset_gaps_are_counted_across_bitmaps(spark, tmp_path):
    archive = Archive()
    for offset in (62, 63, 64, 127, 129, 191, 256):
        archive.risk("abc", offset=2**33 + offset)
    audit_df = topic_partition_audit(spark, archive.write(tmp_path))
    assert_rows(audit_df.select("messages", "missing_offsets", "gaps"), [(7, 188, 4)])


def test_stack_traces_end_at_file_boundaries_and_unrelated_lines(spark, tmp_path):
    trace = ["SEVERE: a", "\tat b", "Caused by: c", "Caused by: d", "\tSEVERE: e"]
    archive = (
        Archive()
        .log_file(1, [*trace, "", "\tat nothing", "x SEVERE: last"])
        .log_file(2, ["Caused by: SEVERE: orphan"])
    )
    assert_rows(
        log_error_traces(spark, archive.write(tmp_path)),
        [(1, 1, 5, "\n".join(trace), "d"), (1, 8, 1, "x SEVERE: last", None)],
    )


def test_search_terms_are_matched_literally(spark, tmp_path, either_scale):
    archive = (
        Archive()
        .log_file(1, ["aaa", "a.c", ""])
        .log_file(2, ["abc é long enough."] * 2)
    )
    archive.search_terms("aa", "a.c", "", None, "a", "é long enough", "é long enougH")
    counts_df = log_term_counts(spark, archive.write(tmp_path)).drop("term")
    expected = [(1, 1), (1, 1), (5, 2), (0, 0), (4, 2), (2, 1), (0, 0)]
    assert_rows(counts_df, [(term_id, *row) for term_id, row in enumerate(expected)])


def test_file_with_reordered_lines_is_not_a_duplicate(spark, tmp_path):
    archive = (
        Archive()
        .log_file(1, ["a", "a", "b"], landed=time_at(days=1))
        .log_file(2, ["a", "a", "b"])
        .log_file(3, ["a", "b", "a"])
        .log_file(4, ["c", "c", "b"])
    )
    assert_rows(
        log_duplicate_files(spark, archive.write(tmp_path)),
        [(1, time_at(days=1), 3, 2)],
    )


def test_reverting_to_previous_birth_day_creates_new_version(spark, tmp_path):
    archive = Archive()
    for day, birth_day in [(0, "A"), (1, "A"), (2, "B"), (2, "A")]:
        archive.change(make_profile_message("ann", birth_day), time_at(days=day))
    assert_rows(
        customer_history(spark, archive.write(tmp_path)),
        [
            ("ann", 1, "A", START_TIME, time_at(days=2), 2),
            ("ann", 2, "B", time_at(days=2), time_at(days=2), 1),
            ("ann", 3, "A", time_at(days=2), None, 1),
        ],
    )


def test_upsert_always_prefers_profile_over_export(spark, tmp_path):
    archive = (
        Archive()
        .exported("ann", "1950", time_at(days=99))
        .exported("bob", "1960")
        .exported("bob", "1961")
        .exported("bob", None, time_at(days=1))
        .change(make_profile_message("ann", "1951"))
        .change(make_profile_message("eve", "1970"))
    )
    assert_rows(
        customer_upsert(spark, archive.write(tmp_path)).drop("birthDay"),
        [
            ("ann", "1951", "updated", START_TIME),
            ("bob", "1961", "unchanged", None),
            ("eve", "1970", "inserted", START_TIME),
        ],
    )


def test_identity_groups_link_past_phones_and_email_variants_but_not_empty_phones(
    spark, tmp_path
):
    archive = Archive()
    for email, phone in [
        ("c", "1"),
        ("c", "2"),
        ("b", "1"),
        (" B", ""),
        ("x", ""),
        ("y", None),
    ]:
        archive.change(make_profile_message(email, "1950", phone=phone))
    assert_rows(
        customer_identity_groups(spark, archive.write(tmp_path)),
        [(" B", " B", 3), ("b", " B", 3), ("c", " B", 3), ("x", "x", 1), ("y", "y", 1)],
    )


def test_birth_years_are_repaired_from_highest_priority_source(spark, tmp_path):
    archive = (
        Archive()
        .change(make_envelope("first", compact(email="ann", birthDay="03/14/1950")))
        .change(make_profile_message("ann", "2070-01-01"), time_at(days=1))
        .exported("ann", "1999-01-01")
        .exported("bob", "14-03-1960")
        .exported("eve", "1900-01-01")
        .exported("joe", "19680611")
        .exported("kim", "19681399")
    )
    for customer in ("ann", "bob", " ANN", "eve", "joe", "kim"):
        archive.reading(customer, 1.0)
    assert_rows(
        birth_year_repair(spark, archive.write(tmp_path)),
        [
            ("ann", 1950, "store"),
            ("bob", 1960, "export"),
            (" ANN", 1950, "similar_email"),
            ("eve", None, None),
            ("joe", 1968, "export"),
            ("kim", None, None),
        ],
    )


def test_activity_joins_to_score_within_following_ten_minutes(spark, tmp_path):
    stop_ms = int(START_TIME.timestamp() * 1000)
    epsilon = timedelta(microseconds=1)
    score_times = {
        "a": START_TIME - epsilon,
        "b": START_TIME,
        "c": time_at(minutes=10),
        "d": time_at(minutes=10) + epsilon,
    }
    archive = Archive()
    for customer, time in score_times.items():
        archive.change(
            make_envelope(
                compact(startTime=stop_ms - 5, stopTime=stop_ms, customer=customer)
            )
        )
        archive.reading(customer, 1.0, time)
    assert_rows(
        activity_score_delay(spark, archive.write(tmp_path)).select(
            "customer", "delay_ms"
        ),
        [("a", None), ("b", 0), ("c", 600_000), ("d", None)],
    )


def test_rounding_errors_in_equal_scores_are_not_treated_as_variance(spark, tmp_path):
    archive = Archive()
    for i in range(1, 13):
        archive.change(make_profile_message(f"user{i}", str(1950 + i % 2)))
        for _ in range(i):
            archive.reading(f"user{i}", 0.1)
    data_dir = archive.write(tmp_path)
    assert_rows(risk_age_regression(spark, data_dir), [(12, 0.0, 0.1, None)])
    assert risk_cohort_outliers(spark, data_dir).isEmpty()
