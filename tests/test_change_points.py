"""Tests for change point detection on each feed's daily proportion of flagged records."""

import math
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.models.change_points import find_optimal_segment_starts
from cohortline.queries.registry import feed_change_points
from tests.members import HPV4, claim, dose, resolve_date
from tests.support import expected, sorted_rows

COUNTS = st.sampled_from([0, 0, 1, 2, 9, 40])
DAYS = st.lists(st.tuples(COUNTS, COUNTS).filter(any), min_size=1, max_size=9)


def deviance(n: int, k: int) -> float:
    return -2 * sum(count * math.log(count / n) for count in (k, n - k) if count)


@settings(max_examples=300, deadline=None)
@given(DAYS, st.floats(0.5, 20))
def test_segmentation_cost_matches_exhaustive_search(days, penalty):
    flagged = np.array([k for k, _ in days])
    totals = np.array([sum(day) for day in days])

    def cost(starts) -> float:
        return sum(
            deviance(totals[a:b].sum(), flagged[a:b].sum()) + penalty
            for a, b in pairwise([*starts, len(days)])
        )

    min_cost = min(
        cost([0, *change_points])
        for n in range(len(days))
        for change_points in combinations(range(1, len(days)), n)
    )
    assert cost(find_optimal_segment_starts(totals, flagged, penalty)) == pytest.approx(
        min_cost, abs=1e-9
    )


def test_segments_cover_each_feed_at_minimum_cost(spark, awkward_dir):
    records = sorted_rows(
        expected(awkward_dir, "registry_reconciliation"),
        "source",
        "dose_date",
        "flagged",
    )
    segments = sorted_rows(feed_change_points(spark, awkward_dir))
    for source in {source for source, day, _ in records if day}:
        feed_records = [
            (day, flagged)
            for record_source, day, flagged in records
            if record_source == source and day
        ]
        days, penalty = sorted({day for day, _ in feed_records}), 3 * math.log(
            len(feed_records)
        )
        n, k = (
            np.cumsum(
                [
                    0,
                    *(
                        sum(d == day and (f or count_all) for d, f in feed_records)
                        for day in days
                    ),
                ]
            )
            for count_all in (1, 0)
        )
        min_costs = [0.0]
        for end in range(1, len(n)):
            min_costs.append(
                min(
                    min_costs[start]
                    + deviance(n[end] - n[start], k[end] - k[start])
                    + penalty
                    for start in range(end)
                )
            )
        actual = [segment[1:] for segment in segments if segment[0] == source]
        bounds = pairwise(
            [*(days.index(start_date) for start_date, *_ in actual), len(days)]
        )
        assert [row[:4] for row in actual] == [
            (days[a], days[b - 1], n[b] - n[a], k[b] - k[a]) for a, b in bounds
        ]
        assert (
            sum(deviance(*row[2:4]) + penalty for row in actual)
            == pytest.approx(min_costs[-1])
            and actual[0][0] == days[0]
        )


def test_detects_exact_boundaries_of_miscoded_batch_within_market_dates(result):
    """From day 40 to day 59, feed X miscodes 75% of HPV4 doses as HPV2, which was also on the market."""
    members = {
        f"{feed} {day} {n}": [
            dose(day, 118 if feed and 40 <= day < 60 and n else 62, source=feed),
            claim(day, HPV4),
        ]
        for feed in ("X", None)
        for day in range(100)
        for n in range(4)
    }
    assert result(
        "feed_change_points",
        **members,
        undated=[dose(None, source="X")],
        lone=[dose(5, source="x")],
    ) == [
        (None, resolve_date(0), resolve_date(99), 400, 0, 0.0),
        ("X", resolve_date(0), resolve_date(39), 160, 0, 0.0),
        ("X", resolve_date(40), resolve_date(59), 80, 60, 0.75),
        ("X", resolve_date(60), resolve_date(99), 160, 0, 0.0),
        ("x", resolve_date(5), resolve_date(5), 1, 1, 1.0),
    ]
