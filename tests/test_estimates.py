"""Tests that compare sketch-based estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, timestamp_seconds, when

from scorewire.plans.scores import cohorts, estimates
from scorewire.records.customers import get_latest_birth_years
from scorewire.records.risk import readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from tests.compare import assert_rows, query_decoded, collect_rows


def about(exact: int):
    return pytest.approx(exact, rel=0.04, abs=1)


def test_active_customers(spark, data_dir):
    expected = query_decoded(
        data_dir,
        """SELECT grain, start, count(*), count(DISTINCT customer) FROM (
            SELECT customer, unnest(['day', 'week', 'all']) AS grain,
                unnest([msg_ts::DATE, date_trunc('week', msg_ts)::DATE, NULL]) AS start
            FROM risk_records WHERE customer IS NOT NULL
        ) GROUP BY ALL""",
    )
    actual = collect_rows(estimates.approx_active_customers(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        row[:3]: about(row[3]) for row in expected
    }


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    scores_df = spark.range(900_000).select(
        (col("id") % 400_000).cast("string").alias("customer"),
        timestamp_seconds(col("id") % 3 * 86_400).alias("msg_ts"),
    )
    sketches_df = estimates.build_daily_customer_sketches(scores_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    overall = (
        estimates.estimate_active_customers(sketches_df).filter("grain = 'all'").first()
    )
    assert (overall.messages, overall.customers) == (900_000, about(400_000))


def test_score_quantiles_are_observed_scores_within_rank_tolerance(spark, data_dir):
    sql = "SELECT msg_ts::DATE, list(score ORDER BY score) FROM readings GROUP BY ALL"
    scores_by_day = dict(query_decoded(data_dir, sql))
    actual = collect_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert len(actual) == len(scores_by_day) * len(estimates.QUANTILE_PERCENTS)
    for day, percent, count, score in actual:
        min_rank = bisect_left(scores_by_day[day], score) + 1
        max_rank = bisect_right(scores_by_day[day], score)
        tolerance = 0.0005 * count + 1
        assert count == len(scores_by_day[day]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    sql = "SELECT customer, count(*) FROM risk_records WHERE customer IS NOT NULL GROUP BY ALL"
    counts = dict(query_decoded(data_dir, sql))
    total = sum(counts.values())

    def get_customers_above(share: float) -> set[tuple]:
        return {
            (name, count, total)
            for name, count in counts.items()
            if count > share * total
        }

    actual = set(collect_rows(estimates.approx_heavy_customers(spark, data_dir)))
    assert set() < get_customers_above(0.01) <= actual <= get_customers_above(0.005)


def test_heavy_hitters_are_found_in_long_tailed_data(spark):
    bucket = col("id") % 10_000
    customer = (
        when(bucket < 3333, "a third")
        .when(bucket < 3434, "")
        .when(bucket < 3483, "under half a percent")
        .otherwise(col("id").cast("string"))
    )
    scores_df = spark.range(1_000_000, numPartitions=20).select(
        customer.alias("customer")
    )
    assert sorted(collect_rows(estimates.find_heavy_hitters(scores_df, 0.01))) == [
        ("", pytest.approx(10_100, abs=2000), 1_000_000),
        ("a third", pytest.approx(333_300, abs=2000), 1_000_000),
    ]


def test_join_coverage(spark, messy_dir):
    expected = query_decoded(
        messy_dir,
        """SELECT count(customer), count(email), count(*), count(*) FILTER (customer = email)
        FROM (SELECT DISTINCT customer FROM risk_records WHERE customer IS NOT NULL)
        FULL JOIN last_profiles ON customer = email""",
    )
    assert_rows(estimates.approx_join_coverage(spark, messy_dir), expected)

    input_dfs = (
        spark.range(*bounds).toDF("customer")
        for bounds in ((0, 500_000), (200_000, 600_000))
    )
    (estimate,) = collect_rows(estimates.estimate_customer_overlap(*input_dfs))
    assert estimate == tuple(map(about, (500_000, 400_000, 600_000, 300_000)))


def test_stratified_sample_is_balanced_deterministic_and_representative(
    spark, data_dir
):
    sql = """SELECT birth_year, list(struct_pack(msg_partition, msg_offset, customer, score))
        FROM cohort_readings WHERE birth_year IS NOT NULL GROUP BY ALL"""
    strata = dict(query_decoded(data_dir, sql))
    sample = collect_rows(cohorts.risk_stratified_sample(spark, data_dir))
    assert {row[0] for row in sample} == set(strata)
    for year, members in strata.items():
        sampled, size = sorted(row for row in sample if row[0] == year), min(
            100, len(members)
        )
        assert [row[1] for row in sampled] == list(range(1, size + 1))
        assert len({row[2:6] for row in sampled} & set(members)) == size
        assert {row[6] for row in sampled} == {len(members) / size}
        scores = [member[3] for member in members]
        assert (
            abs(fmean(row[5] for row in sampled) - fmean(scores))
            <= 0.4 * pstdev(scores) + 1e-9
        )

    repartitioned_df = readings(RISK_TOPIC.read(spark, data_dir).repartition(5))
    birth_years_df = get_latest_birth_years(CHANGE_TOPIC.read(spark, data_dir))
    assert_rows(
        cohorts.sample_cohorts(repartitioned_df, birth_years_df, 100, seed=0), sample
    )
