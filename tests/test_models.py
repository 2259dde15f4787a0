"""Tests that validate models against exact solutions, held-out data and synthetic patterns."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scorewire.models import anomalies, dropout, effects, forecast, segments, templates
from scorewire.models.backtest import DEFAULT_CUTOFF
from scorewire.records.risk import readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from tests.compare import assert_rows, query_decoded, collect_rows
from tests.inputs import Archive, time_at, make_profile_message, risk


def with_malformed_messages(archive: Archive) -> Archive:
    """Add synthetic malformed messages before and after the cutoff. None is a valid reading."""
    for value in (
        None,
        "{",
        risk("", 1.0),
        risk("user0", "NaN"),
        risk("user1", 99.0, "soon"),
    ):
        archive.risk(value, time_at(days=40)).risk(value, time_at(days=45))
    return archive


def test_effects_match_exact_ridge_regression_solution(spark, data_dir):
    sql = "SELECT customer, risk_time::DATE::VARCHAR, score FROM on_time_readings"
    rows = [
        (("customer", customer), ("day", day), score)
        for customer, day, score in query_decoded(data_dir, sql)
    ]
    counts = Counter(label for row in rows for label in row[:2])
    index = {label: i for i, label in enumerate(counts)}
    mean = np.mean([row[2] for row in rows])
    matrix = 10 * np.eye(len(index))
    target = np.zeros(len(index))
    for customer, day, score in rows:
        feature_indices = [index[customer], index[day]]
        matrix[np.ix_(feature_indices, feature_indices)] += 1
        target[feature_indices] += score - mean
    expected = np.linalg.solve(matrix, target)

    actual = collect_rows(effects.risk_customer_day_effects(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == {
        label: (counts[label], pytest.approx(expected[i], abs=1e-3))
        for label, i in index.items()
    }


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def find_best_inertia(points: np.ndarray, num_clusters: int, starts: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, small_dir):
    segments_df = segments.customer_risk_segments(spark, small_dir)
    sql = """SELECT customer, avg(score), stddev_pop(score) FROM readings
        GROUP BY ALL HAVING count(*) >= 5"""
    assert_rows(segments_df.drop("segment"), query_decoded(small_dir, sql))
    data = np.array([row[1:] for row in collect_rows(segments_df)])
    points = data[:, :2] / data[:, :2].std(axis=0)
    labels = data[:, 2]
    assert set(labels) == {0, 1, 2, 3}
    assert compute_inertia(points, labels) <= 1.1 * find_best_inertia(
        points, 4, starts=100
    )


@pytest.mark.parametrize("levels", [[0.1], [0.1, 0.7], [0.1, 0.2, 0.3, 9.0]])
def test_few_distinct_points_each_get_their_own_segment(spark, tmp_path, levels):
    archive = Archive()
    for i, level in enumerate(levels + levels[:1] * 30):
        for _ in range(5 + i):
            archive.reading(f"user{i}", level)
    segments_df = segments.customer_risk_segments(spark, archive.write(tmp_path))
    assert_rows(
        segments_df.select("segment", "mean_score").distinct(), enumerate(levels)
    )


def test_forecast_rmse_is_no_worse_than_customer_mean_baseline(spark, small_dir):
    ((count, baseline_rmse),) = query_decoded(
        small_dir,
        """, past AS (FROM readings WHERE msg_ts < '2024-04-15')
        SELECT count(*), sqrt(avg((score - coalesce(mean, (SELECT avg(score) FROM past))) ** 2))
        FROM readings
        LEFT JOIN (SELECT customer, avg(score) AS mean FROM past GROUP BY ALL) USING (customer)
        WHERE msg_ts >= '2024-04-15'""",
    )
    predictions = collect_rows(forecast.risk_score_forecast(spark, small_dir))
    errors = np.array([score - predicted for *_, score, predicted in predictions])
    assert len(errors) == count
    assert np.sqrt(np.mean(errors**2)) <= baseline_rmse


def test_new_customers_are_forecast_from_birth_year(spark, tmp_path):
    archive = with_malformed_messages(Archive())
    for i in range(61):
        archive.change(make_profile_message(f"user{i}", f"{1930 + i}-01-01"))
        for day in (50,) if i % 10 == 0 else (1, 30, 50):
            archive.reading(f"user{i}", i / 10, time_at(days=day))
    archive.change(make_profile_message("placeholder", "0001-01-01")).reading(
        "placeholder", 3.0, time_at(days=50)
    )
    archive.reading("stranger", 3.0, DEFAULT_CUTOFF)
    predictions = collect_rows(
        forecast.risk_score_forecast(spark, archive.write(tmp_path))
    )
    assert len(predictions) == 63
    assert [row[4] for row in predictions] == pytest.approx(
        [row[3] for row in predictions], abs=1e-6
    )


def test_forecast_does_not_leak_post_cutoff_data(spark, small_dir):
    readings_df = readings(RISK_TOPIC.read(spark, small_dir))
    changes_df = CHANGE_TOPIC.read(spark, small_dir)
    is_before_cutoff = col("msg_ts") < DEFAULT_CUTOFF
    altered_df = readings_df.withColumn(
        "score", when(is_before_cutoff, col("score")).otherwise(99.0)
    )
    expected_df = forecast.forecast_scores(readings_df, changes_df, DEFAULT_CUTOFF)
    actual_df = forecast.forecast_scores(
        altered_df, changes_df.filter(is_before_cutoff), DEFAULT_CUTOFF
    )
    assert_rows(actual_df.drop("score"), collect_rows(expected_df.drop("score")))


def compute_auc(outcomes: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in outcomes if label == target])
        for target in (True, False)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives) + 1) / 2)


def test_dropout_auc_is_comparable_to_recency_baseline(spark, small_dir):
    baseline_rows = query_decoded(
        small_dir,
        """SELECT customer, NOT bool_or(msg_ts >= '2024-04-15' AND msg_ts < '2024-04-29'),
            -epoch(max(msg_ts) FILTER (msg_ts < '2024-04-15')) AS quiet
        FROM readings GROUP BY customer HAVING quiet IS NOT NULL""",
    )
    predictions = collect_rows(dropout.customer_dropout_model(spark, small_dir))
    assert sorted(row[:2] for row in predictions) == sorted(
        row[:2] for row in baseline_rows
    )
    assert all(0 <= row[2] <= 1 for row in predictions)
    model_auc, baseline_auc = (
        compute_auc([row[1:] for row in rows]) for rows in (predictions, baseline_rows)
    )
    assert model_auc >= baseline_auc - 0.01


def test_inactive_frequent_customer_has_higher_dropout_risk_than_occasional_one(
    spark, tmp_path
):
    archive = with_malformed_messages(Archive())
    for i in range(90):
        days = [range(23), range(37), range(i % 10, 56, 10)][i % 3]
        for day in days:
            archive.reading(f"user{i}", 1.0, time_at(days=day))
    predictions = collect_rows(
        dropout.customer_dropout_model(spark, archive.write(tmp_path))
    )
    assert {row[:2] for row in predictions} == {
        (f"user{i}", i % 3 < 2) for i in range(90)
    }
    assert compute_auc([row[1:] for row in predictions]) == 1


def test_dropout_model_does_not_leak_post_cutoff_data(spark, small_dir):
    readings_df = readings(RISK_TOPIC.read(spark, small_dir))
    expected_df, actual_df = (
        dropout.predict_dropout_probabilities(df, DEFAULT_CUTOFF).drop("dropped")
        for df in (readings_df, readings_df.filter(col("msg_ts") < DEFAULT_CUTOFF))
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_dropout_model_fits_with_few_customers(spark, tmp_path):
    # This data inverts the usual pattern: long-inactive customers return and the others drop out.
    archive = Archive()
    for name, days in {"a": (1, 30), "b": (2, 41), "c": (27,), "d": (26,)}.items():
        for day in days:
            archive.reading(name, 1.0, time_at(days=day))
    predictions_df = dropout.customer_dropout_model(spark, archive.write(tmp_path))
    probabilities = dict(collect_rows(predictions_df.select("customer", "probability")))
    assert probabilities["b"] > probabilities["a"]


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    rng = random.Random(0)
    archive = with_malformed_messages(Archive())
    for day in range(30):
        time = time_at(days=day)
        for i in range(100):
            for _ in range(rng.randint(1, 3)):
                archive.reading(
                    f"user{i}", round(rng.gauss(i % 5, 1 + i % 3 / 4), 2), time
                )
        for _ in range(60):
            archive.reading("shared_login", round(rng.gauss(0, 1.3), 2), time)
        for _ in range(2):
            archive.reading("stuck_scores", 2.5, time)
            archive.reading("erratic_scores", round(rng.gauss(0, 20), 2), time)
            archive.risk(
                risk("wrong_clock", round(rng.gauss(), 2), time_at(days=-9000)), time
            )
            archive.reading(
                "garbled_messages", rng.choice(["n/a", round(rng.gauss(), 2)]), time
            )
            archive.risk(
                risk("lagging_clock", round(rng.gauss(), 2), time_at(days=day - 0.1)),
                time,
            )
            archive.reading("changing_identity", round(rng.gauss(), 2), time)
        archive.change(
            make_profile_message("changing_identity", f"{1940 + day}-01-01"), time
        )
        for _ in range(3):
            archive.change(make_profile_message(f"user{day}", "1950-01-01"), time)
    for i in range(7):
        archive.reading("keen newcomer", i % 4, time_at(days=i % 2))
    flagged_df = anomalies.risk_anomaly_model(spark, archive.write(tmp_path)).filter(
        "is_anomaly"
    )
    injected = [
        "shared_login",
        "stuck_scores",
        "erratic_scores",
        "wrong_clock",
        "garbled_messages",
    ]
    injected += ["lagging_clock", "changing_identity"]
    assert_rows(flagged_df.select("customer", "reason"), zip(injected, injected))


def test_synthetic_log_templates_are_discovered(spark, tmp_path):
    rng, lines = random.Random(0), []
    for i in range(200):
        email = f"user{i}@test.example"
        job = "".join(rng.choices("abcdefgh", k=5))
        lines += [
            f"INFO: Risk for customer: {email} {risk(email, i / 4)}",
            f"{{req={i}}} INFO: Risk for customer: {email} {risk(email, 1.0)}",
            f"FINE: Scored {risk(email, 1.0)}",
            f"INFO: Job {job} took {i}.5 ms",
            f"INFO: Disk is {i} percent full",
            "",
        ]
    templates_df = templates.log_template_discovery(
        spark, Archive().log_file(1, lines).write(tmp_path)
    )
    assert_rows(
        templates_df.drop("example"),
        [
            ("INFO: Risk for customer: <email> <json>", 200, 200, 0),
            ("{req=<num>} INFO: Risk for customer: <email> <json>", 200, 200, 200),
            ("FINE: Scored <json>", 200, 200, 200),
            ("INFO: Job <*> took <num> ms", 200, 0, 0),
            ("INFO: Disk is <num> percent full", 200, 0, 0),
            ("", 200, 0, 0),
        ],
    )
