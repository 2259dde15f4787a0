"""Tests that compare join state sizing with brute-force counts over all pairs and timestamps."""

import random
from datetime import datetime, timedelta

import pytest

from scorewire.plans.audits.join_state import join_state_sizing
from tests.compare import assert_rows
from tests.inputs import Archive, time_at, make_profile_message


def around_period_ends() -> list[datetime]:
    randint = random.Random(0).randint
    return [
        time_at(minutes=5 * randint(0, 40), microseconds=randint(-1, 1))
        for _ in range(150)
    ]


ARRIVALS = {
    "around_period_ends": around_period_ends(),
    "steady_with_many_equal_peaks": [time_at(minutes=2 * i) for i in range(150)],
}


@pytest.mark.parametrize("name", ARRIVALS)
def test_counts_and_earliest_peaks_are_exact(spark, tmp_path, either_scale, name):
    arrivals = ARRIVALS[name]
    archive = Archive()
    bounds = (0, 1, 2)
    profile_times = arrivals[:10]
    score_times = arrivals[10:]
    for time in profile_times:
        archive.change(make_profile_message("ann", "1950"), time)
    for time in score_times:
        archive.reading("ann", 1.0, time)
    expected = []
    for hours in bounds:
        bound = timedelta(hours=hours)
        match_counts = [
            sum(abs(score_ts - profile_ts) <= bound for profile_ts in profile_times)
            for score_ts in score_times
        ]
        state_sizes = {
            now: sum(now - bound <= time <= now for time in arrivals)
            for now in arrivals
        }
        peak_at = max(sorted(state_sizes), key=state_sizes.get)
        missed_pairs = len(score_times) * len(profile_times) - sum(match_counts)
        expected.append(
            (
                hours,
                sum(match_counts),
                missed_pairs,
                match_counts.count(0),
                state_sizes[peak_at],
                peak_at,
            )
        )
    assert_rows(join_state_sizing(spark, archive.write(tmp_path), bounds), expected)
