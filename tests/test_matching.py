"""Tests for risk-set matching, checked against fully enumerated candidate lists."""

import random
from collections import Counter

import pytest

from cohortline.functions.reshape import create_small_dataframe
from cohortline.operators.matching import match_new_users
from cohortline.queries.cohort import matched_new_user_cohort
from tests.support import index_by_key, day, expected, sorted_rows, write_tables

SCHEMA = "member_id string, region string, index_date date, exit_date date, exposure_onset_date date"


def test_counts_are_exact_and_every_comparator_is_a_candidate(spark, data_dir):
    matches = index_by_key(matched_new_user_cohort(spark, data_dir), "member_id")
    expected_by_member = index_by_key(
        expected(data_dir, "new_user_candidates"), "member_id"
    )
    assert matches.keys() == expected_by_member.keys()
    for member, match in matches.items():
        assert match.pop("comparator_id") in expected_by_member[member].pop(
            "candidates"
        )
        assert match == expected_by_member[member]


@pytest.fixture(scope="module")
def crowd() -> list[dict]:
    """Return the members of a single stratum large enough that sampling has to descend several levels."""
    rng = random.Random(4)
    index_dates = [day("2010-01-01", rng.randrange(20)) for _ in range(2500)]
    return [
        {
            "member_id": f"M{n:04d}",
            "index_date": index_date,
            "exit_date": day(str(index_date), rng.randint(1, 60)),
            "exposure_onset_date": rng.choice(
                [None, day(str(index_date), rng.randrange(40))]
            ),
        }
        for n, index_date in enumerate(index_dates)
    ]


@pytest.fixture(scope="module")
def matches(spark, crowd) -> list[tuple]:
    return sorted_rows(
        match_new_users(
            create_small_dataframe(spark, crowd, SCHEMA), ["region"], seed=1
        )
    )


def test_comparators_are_sampled_uniformly_in_large_stratum(crowd, matches):
    quintile_counts = Counter()
    for _, match_date, n_candidates, comparator in matches:
        candidates = [
            member["member_id"]
            for member in sorted(crowd, key=lambda member: member["exit_date"])
            if member["index_date"] <= match_date < member["exit_date"]
            and (
                member["exposure_onset_date"] is None
                or match_date < member["exposure_onset_date"]
            )
        ]
        assert n_candidates == len(candidates)
        quintile_counts[5 * candidates.index(comparator) // n_candidates] += 1
    assert [
        quintile_counts[quintile] / len(matches) for quintile in range(5)
    ] == pytest.approx(5 * [0.2], abs=0.05)
    assert len({comparator for *_, comparator in matches}) > 0.7 * len(matches)


@pytest.mark.usefixtures("as_at_scale")
def test_matches_are_independent_of_row_order_and_later_outcomes(spark, crowd, matches):
    cutoff = day("2010-01-25")
    extended_members = [
        {
            **m,
            "exit_date": (
                m["exit_date"] if m["exit_date"] <= cutoff else day("2015-01-01")
            ),
        }
        for m in crowd
    ]
    rerun_matches = sorted_rows(
        match_new_users(
            create_small_dataframe(spark, reversed(extended_members), SCHEMA),
            ["region"],
            seed=1,
        )
    )
    assert [match for match in rerun_matches if match[1] <= cutoff] == [
        match for match in matches if match[1] <= cutoff
    ]


def test_matches_are_independent_of_other_stratum_size(spark, tmp_path):
    def match_with_other_stratum(other_stratum_size: int) -> list[tuple]:
        regions = {
            f"M{n}": "West" if n < 100 else "South"
            for n in range(100 + other_stratum_size)
        }
        demographics = [
            {"member_id": m, "birth_year": 1980, "sex": "F", "region": region}
            for m, region in regions.items()
        ]
        spans = [
            {
                "member_id": m,
                "enroll_start": day("2010-01-01"),
                "enroll_end": day("2015-01-01"),
            }
            for m in regions
        ]
        doses = [
            {"member_id": f"M{n}", "dose_date": day("2012-01-01", n)} for n in range(50)
        ]
        tables = {
            "member_demographics": demographics,
            "enrollment": spans,
            "vaccine_registry": doses,
        }
        return sorted_rows(
            matched_new_user_cohort(
                spark, write_tables(tmp_path / str(other_stratum_size), **tables)
            )
        )

    baseline_matches = match_with_other_stratum(500)
    assert (
        len(baseline_matches) == 50
        and match_with_other_stratum(520) == baseline_matches
    )
