"""Tests for detecting the date ranges of miscoded batches from linked claims and classifying their records."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortline.models.change_points import (
    find_optimal_segment_starts,
    change_point_confidence_set,
)
from cohortline.models.miscoding import (
    BatchDetectionRule,
    classify_batch_records,
    find_miscoded_batches,
    repair_registry,
)
from cohortline.plans.study import Study
from cohortline.queries.effectiveness import ve_after_batch_repair
from cohortline.queries.registry import dose_linkage, miscoded_batch_records
from tests import brute_force
from tests.members import (
    HPV2,
    HPV4,
    claim,
    dose,
    resolve_date,
    outcome,
    eligible_member,
    write_members,
)
from tests.support import index_by_key, get_query_plan, sorted_rows

# (registry product, claim product) pairs for correctly coded, miscoded and unbilled doses.
RIGHT = ("HPV4", "HPV4")
WRONG = ("HPV2", "HPV4")
UNBILLED = ("HPV2", None)


def make_linked_doses_df(spark, *dose_specs):
    """Build a DataFrame of linked doses from (feed, day, product pair, row count) tuples."""
    rows = [
        (feed, resolve_date(day), *products)
        for feed, day, products, n in dose_specs
        for _ in range(n)
    ]
    columns = (
        pa.array(column, dtype)
        for column, dtype in zip(zip(*rows), ("string", "date32", "string", "string"))
    )
    return spark.createDataFrame(
        pa.table(list(columns), ["source", "dose_date", "reg_product", "claim_product"])
    )


def make_miscoded_batch():
    """Build members whose registry records contain one miscoded batch.

    Every other day, feed X reports two billed HPV4 doses, one billed HPV2 dose and one unbilled HPV2 dose.
    From day 40 to day 58 it records all of them as HPV2. Feed Y is coded correctly but has no claims in that period.
    """
    members = {
        f"odd {day}": [dose(day, 118, source="X")] for day in (1, 39, 41, 59, 99, None)
    }
    for day in range(0, 100, 2):
        in_batch = 40 <= day < 60
        members[f"X {day} unbilled"] = [dose(day, 118, source="X")]
        members[f"X {day} billed"] = [dose(day, 118, source="X"), claim(day, HPV2)]
        members[f"Y {day}"] = [
            dose(day, 118, source="Y"),
            claim(None if in_batch else day, HPV2),
        ]
        for n in range(2):
            members[f"X {day} {n}"] = [
                dose(day, 118 if in_batch else 62, source="X"),
                claim(day + n, HPV4),
            ]
    return members


def test_detects_miscoded_batch_and_ignores_billing_gap(result):
    assert result("miscoded_batches", **make_miscoded_batch()) == [
        (
            "X",
            "HPV2",
            resolve_date(37),
            resolve_date(40),
            resolve_date(58),
            resolve_date(61),
            20,
            0.6667,
            30,
            11,
            "HPV4",
            0.6667,
            27.3333,
        )
    ]


def test_classifies_every_batch_record(spark, tmp_path, store):
    records_df = miscoded_batch_records(
        spark, write_members(tmp_path / "data", **make_miscoded_batch()), store.folder
    )
    assert Counter(
        sorted_rows(records_df, "source", "batch_date", "finding", "proposed_product")
    ) == {
        ("X", resolve_date(40), "miscoded", "HPV4"): 20,
        ("X", resolve_date(40), "sound", None): 12,
        ("X", resolve_date(40), "suspect", "HPV4"): 11,
        ("X", resolve_date(40), "borderline", None): 4,
    }
    assert sorted_rows(records_df.where("finding = 'borderline'"), "dose_date") == [
        (resolve_date(day),) for day in (38, 39, 59, 60)
    ]
    assert store.read("miscoded_batches").count() == 1


def test_ignores_sporadic_errors_in_either_source_even_if_product_never_matches(spark):
    sporadic_error_specs = [
        ("A", day, products, n)
        for day in range(30)
        for products, n in [(RIGHT, 50), (WRONG, 1), (("HPV4", "HPV9"), 1)]
    ]
    assert (
        find_miscoded_batches(
            make_linked_doses_df(
                spark, *sporadic_error_specs, ("B", 0, WRONG, 1), ("C", 0, UNBILLED, 9)
            )
        ).collect()
        == []
    )


def test_handles_open_ended_batches_adjacent_segments_and_ties(spark):
    mixed_specs = [
        (None, 10, products, 100)
        for products in (RIGHT, ("HPV2", "HPV9"), ("HPV2", "HPV2"))
    ]
    open_end_specs = [
        (None, 0, RIGHT, 200),
        *mixed_specs,
        (None, 15, UNBILLED, 3),
        (None, 20, WRONG, 100),
    ]
    open_start_specs = [
        ("A", -5, UNBILLED, 1),
        ("A", 0, WRONG, 50),
        ("A", 9, RIGHT, 50),
    ]
    linked_df = make_linked_doses_df(
        spark, *open_end_specs, (None, 900, UNBILLED, 1), *open_start_specs
    )
    batches_df = find_miscoded_batches(linked_df)
    assert sorted_rows(batches_df) == [
        (
            None,
            "HPV2",
            resolve_date(1),
            resolve_date(10),
            resolve_date(20),
            None,
            200,
            0.5,
            300,
            3,
            "HPV4",
            1 / 3,
            202,
        ),
        (
            "A",
            "HPV2",
            None,
            resolve_date(0),
            resolve_date(0),
            resolve_date(8),
            50,
            1,
            50,
            0,
            "HPV4",
            1,
            50,
        ),
    ]
    unlinked_df = (
        classify_batch_records(linked_df, batches_df)
        .where("claim_product IS NULL")
        .distinct()
    )
    assert sorted_rows(unlinked_df, "dose_date", "finding", "proposed_product") == [
        (resolve_date(-5), "borderline", None),
        (resolve_date(15), "suspect", None),
        (resolve_date(900), "borderline", None),
    ]


def test_repair_preserves_all_rows_and_updates_only_batch_records(spark, as_at_scale):
    batch_specs = [
        ("A", 0, WRONG, 20),
        ("A", 0, UNBILLED, 3),
        ("A", 1, UNBILLED, 1),
        ("A", None, UNBILLED, 1),
    ]
    linked_df = make_linked_doses_df(
        spark,
        *batch_specs,
        (None, 0, RIGHT, 90),
        (None, 0, WRONG, 1),
        (None, 0, (None, "HPV4"), 9),
    )
    repaired_df = repair_registry(linked_df, find_miscoded_batches(linked_df))
    assert Counter(sorted_rows(repaired_df, "source", "flagged", "final_product")) == {
        ("A", True, "HPV4"): 23,
        ("A", False, "HPV2"): 2,
        (None, False, "HPV4"): 90,
        (None, False, "HPV2"): 1,
        (None, False, None): 9,
    }


def test_repair_recovers_true_product_hazard_ratios(spark, tmp_path):
    """Only HPV4 is protective. For one month, all doses are HPV4 miscoded as HPV2; a third have no claim."""
    rng = np.random.default_rng(3)
    members = {}
    ground_truth = []
    for i in range(900):
        day = -1 - i % 90
        in_batch = -60 <= day < -30
        product = "HPV4" if in_batch else rng.choice(["HPV4", "HPV2", "none"])
        outcome_day = int(rng.geometric(0.0002 if product == "HPV4" else 0.001))
        claims = [claim(day, HPV4 if product == "HPV4" else HPV2)] if i < 600 else []
        doses = (
            []
            if product == "none"
            else [dose(day, 118 if in_batch or product == "HPV2" else 62), *claims]
        )
        members[str(i)] = [*eligible_member(1000), outcome(outcome_day), *doses]
        ground_truth.append(
            {
                "start_day": 0,
                "stop_day": min(outcome_day, 1000),
                "event": int(outcome_day <= 1000),
                "product": product,
            }
        )
    rows = pd.DataFrame(ground_truth)
    expected_hrs = np.exp(
        brute_force.cox(
            rows, [rows["product"] == name for name in ("HPV4", "HPV2")]
        ).beta
    )
    actual = index_by_key(
        ve_after_batch_repair(spark, write_members(tmp_path, **members)),
        "scenario",
        "product",
    )
    assert [
        actual["reclassified", name]["hr"] for name in ("HPV4", "HPV2")
    ] == pytest.approx(expected_hrs)
    assert (
        actual["as_recorded", "HPV2"]["hr_uci"]
        < 1
        < actual["reclassified", "HPV2"]["hr_uci"]
    )


def test_records_are_not_duplicated_with_nearby_batches_and_skewed_feed(
    spark, as_at_scale
):
    rng = np.random.default_rng(0)
    error_rates = np.repeat(rng.choice([0.02, 0.4, 0.9], 150), 8)
    product_pairs = [
        UNBILLED if rng.random() < 0.3 else WRONG if rng.random() < rate else RIGHT
        for rate in error_rates
    ]
    linked_df = make_linked_doses_df(
        spark, *(("X", day, products, 1) for day, products in enumerate(product_pairs))
    )
    batches_df = find_miscoded_batches(
        linked_df, BatchDetectionRule(odds=10, penalty=0.3)
    )
    batches = sorted(batches_df.collect(), key=lambda batch: batch.first_date)
    records_df = classify_batch_records(linked_df, batches_df)
    assert len(batches) > 20 and all(
        a.latest_date < b.earliest_date for a, b in pairwise(batches)
    )
    assert "_salt" in get_query_plan(records_df) and sorted_rows(
        records_df, "dose_date", "batch_date"
    ) == [
        (day, batch.first_date)
        for day in (
            resolve_date(offset)
            for offset, products in enumerate(product_pairs)
            if products != RIGHT
        )
        for batch in batches
        if (batch.earliest_date or day) <= day <= (batch.latest_date or day)
    ]


def test_change_point_confidence_set_has_95_percent_coverage():
    rng = np.random.default_rng(1)
    n = np.full(400, 2)
    trials = []
    for _ in range(200):
        k = rng.binomial(n, np.repeat([0.02, 0.25], 200))
        if len(starts := find_optimal_segment_starts(n, k, 3 * np.log(n.sum()))) == 2:
            confidence_set = change_point_confidence_set(n, k, starts[1])
            trials.append(
                (
                    confidence_set[0] <= 200 <= confidence_set[-1],
                    confidence_set[-1] - confidence_set[0],
                )
            )
    coverage, width = np.mean(trials, axis=0)
    assert len(trials) > 190 and coverage >= 0.95 and width < 40


def test_linked_registry_adds_claim_product_to_every_row(
    spark, awkward_dir, as_at_scale
):
    links = sorted_rows(
        dose_linkage(spark, awkward_dir),
        "member_id",
        "dose_date",
        "reg_product",
        "claim_product",
    )
    claim_product_by_dose = {link[:3]: link[3] for link in links if link[1]}
    study = Study.over(spark, awkward_dir)
    rows = sorted_rows(
        study.linked_registry(),
        "registry_id",
        "member_id",
        "dose_date",
        "reg_product",
        "claim_product",
    )
    registry = sorted_rows(
        study.sources["vaccine_registry"], "registry_id", "member_id", "dose_date"
    )
    assert [row[:3] for row in rows] == registry
    assert [row[4] for row in rows] == [
        claim_product_by_dose.get(row[1:4]) for row in rows
    ] and any(row[4] for row in rows)


def test_detection_rule_requires_high_error_rate_and_enough_doses():
    """In a fully miscoded segment each dose has a likelihood ratio of 20 against a 5% rate, so three exceed odds of 1,000."""
    n, k = np.array(
        [(2, 2), (3, 3), (100, 10), (1000, 100), (10**6, 0), (10**6, 50_000)]
    ).T
    assert BatchDetectionRule(tolerated=0.05).is_met(n, k).tolist() == [
        False,
        True,
        False,
        True,
        False,
        False,
    ]


def test_detection_rule_rejects_zero_tolerance():
    with pytest.raises(ValueError, match="tolerated"):
        BatchDetectionRule(tolerated=0)
