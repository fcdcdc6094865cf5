"""Tests for regression models and multistate curves that treat death as a competing risk."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortline.errors import ConvergenceWarning
from cohortline.functions.reshape import prepend_labels
from cohortline.models.cox import fit_cox
from cohortline.models.diagnostics import chi_square_p_value
from cohortline.models.fine_gray import fit_fine_gray
from cohortline.models.multistate import estimate_state_occupancy
from cohortline.models.rival_events import fit_competing_event_hazards
from cohortline.operators.survival import kaplan_meier
from cohortline.queries.effectiveness import (
    adjusted_cumulative_incidence,
    competing_risk_profile,
    competing_risk_regression,
)
from cohortline.queries.incidence import multistate_curves
from tests import brute_force
from tests.members import death, dose, outcome, eligible_member
from tests.support import index_by_key, expected, sorted_rows

TERMS = [
    "exposed",
    "age_at_index",
    "region_northeast",
    "region_south",
    "region_west",
    "baseline_screen_n",
]
DEATH_CONDITION = "ending = 'death'"

FIVE_MEMBERS = {
    "A": [*eligible_member(), outcome(10)],
    "B": [*eligible_member(), dose(6), outcome(40), death(40)],
    "C": [*eligible_member(), death(30)],
    "D": eligible_member(40),
    "E": [*eligible_member(50), dose(-5)],
}


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def random_members(n: int) -> pd.DataFrame:
    """Simulate members whose exposure multiplies the death hazard by five but does not affect the outcome hazard."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "start_day": 0,
            "exposed": rng.binomial(1, 0.5, n),
            "screens": rng.poisson(1, n),
        }
    )
    times = rng.exponential(
        np.column_stack([np.full(n, 20), 20 - 16 * pdf.exposed, np.full(n, 30)])
    )
    pdf["stop_day"] = np.ceil(times.min(axis=1)).astype(int)
    pdf["ending"] = np.array(["outcome", "death", "censored"])[times.argmin(axis=1)]
    return pdf.assign(event=(pdf.ending == "outcome").astype(int))


def test_fine_gray_fit_and_predictions_match_brute_force(spark, data_dir):
    pdf = brute_force.filter_known_regions(
        expected(data_dir, "exposure_stays").to_pandas()
    )
    covariates = [pdf.exposed, *brute_force.get_confounders(pdf)]
    expected_fit = brute_force.fine_gray(pdf, covariates)
    actual = index_by_key(competing_risk_regression(spark, data_dir), "term")
    event_counts = [
        (pdf.ending == event_type).sum() for event_type in ("outcome", "death")
    ]
    assert min(event_counts) > 0 and list(actual) == TERMS
    for i, term in enumerate(TERMS):
        assert list(actual[term].values())[1:] == pytest.approx(
            [*expected_fit.hazard_ratio(i).values(), *event_counts]
        )

    risk_scores = np.exp(np.column_stack(covariates).astype(float) @ expected_fit.beta)
    weights_by_time = brute_force.subdistribution_weights(pdf)
    baseline_hazard = sum(
        pdf.event[pdf.stop_day == t].sum() / (weights @ risk_scores)
        for t, weights in weights_by_time.items()
        if t <= 400
    )
    unexposed_hazards = (
        baseline_hazard * risk_scores / np.exp(expected_fit.beta[0] * pdf.exposed)
    )[pdf.start_day == 0]
    risks = [
        100 * (1 - np.exp(-unexposed_hazards * ratio)).mean()
        for ratio in (1, np.exp(expected_fit.beta[0]))
    ]
    at_entry, at_day_400 = sorted_rows(
        adjusted_cumulative_incidence(spark, data_dir, horizons=[0, 400])
    )
    assert at_entry == (0, len(unexposed_hazards), 0, 0, 0, None)
    assert at_day_400[:5] == pytest.approx(
        (400, len(unexposed_hazards), *risks, risks[0] - risks[1])
    )


def test_higher_mortality_lowers_subdistribution_but_not_cause_specific_hazard(spark):
    df = to_spark_df(spark, random_members(6000))
    terms = {"exposed": "exposed"}
    cox_fit = fit_cox(prepend_labels(df, model="m"), terms, ["m"])["m"].fit
    assert np.exp(cox_fit.coefficients) == pytest.approx([1], abs=0.15)
    assert np.exp(fit_fine_gray(df, terms, DEATH_CONDITION).fit.coefficients) < 0.45
    deaths_censored_fit = fit_fine_gray(df, terms, "false").fit
    assert deaths_censored_fit.estimate("exposed") == pytest.approx(
        cox_fit.estimate("exposed"), rel=1e-9
    )


def test_cause_specific_and_subdistribution_hazards_match_brute_force(
    spark, sample_dir
):
    intervals = brute_force.filter_known_regions(
        expected(sample_dir, "exposure_stays").to_pandas()
    )
    covariates = [intervals.exposed, *brute_force.get_confounders(intervals)]
    actual = index_by_key(
        competing_risk_profile(spark, sample_dir), "event", "hazard", "term"
    )
    swapped = intervals.assign(
        ending=intervals.ending.replace({"outcome": "death", "death": "outcome"})
    )
    assert len(actual) == 4 * len(TERMS)
    for event, pdf in [
        ("outcome", intervals),
        ("death", swapped.assign(event=(intervals.ending == "death").astype(int))),
    ]:
        for hazard, fit_fn, model_pdf in [
            ("cause_specific", brute_force.cox, pdf.drop(columns="ending")),
            ("subdistribution", brute_force.fine_gray, pdf),
        ]:
            expected_fit = fit_fn(model_pdf, covariates)
            for i, term in enumerate(TERMS):
                drift_p_value = chi_square_p_value(
                    brute_force.drift_statistic(
                        model_pdf, covariates, expected_fit.beta, [i]
                    ),
                    1,
                )
                expected_values = [
                    model_pdf.event.sum(),
                    *expected_fit.hazard_ratio(i).values(),
                    drift_p_value,
                ]
                assert list(actual[event, hazard, term].values())[3:] == pytest.approx(
                    expected_values, rel=1e-5
                )


def test_profile_attributes_lower_incidence_to_higher_mortality(spark):
    intervals_df = to_spark_df(
        spark, random_members(6000).rename(columns={"ending": "next_state"})
    )
    with pytest.warns(ConvergenceWarning):
        profile = fit_competing_event_hazards(
            intervals_df, {"exposed": "exposed"}, ["outcome", "death", "surgery"]
        )
    actual = index_by_key(profile, "event", "hazard")
    for event, true_hr in [("outcome", 1), ("death", 5)]:
        row = actual[event, "cause_specific"]
        assert row["hr_lci"] < true_hr < row["hr_uci"] and row["drift_p_value"] > 0.01
    subdistribution_row = actual["outcome", "subdistribution"]
    assert (
        subdistribution_row["hr_uci"] < 0.5
        and subdistribution_row["drift_p_value"] < 1e-6
    )
    assert list(actual["surgery", "subdistribution"].values())[3:] == [
        0,
        None,
        None,
        None,
        None,
    ]


def test_fine_gray_handles_outlier_with_competing_event_and_constant_covariate(spark):
    pdf = random_members(500)
    pdf.loc[0, ["screens", "stop_day", "ending", "event"]] = [2_000_000, 2, "death", 0]
    pdf.loc[pdf.event == 1, "screens"] //= 2
    fit = fit_fine_gray(
        to_spark_df(spark, pdf),
        {"exposed": "exposed", "screens": "screens", "same": "7"},
        DEATH_CONDITION,
    ).fit
    expected_fit = brute_force.fine_gray(pdf, [pdf.exposed, pdf.screens])
    assert (
        fit.coefficients[:2] == pytest.approx(expected_fit.beta)
        and fit.estimate("same")["beta"] is None
    )
    assert fit.covariance[:2, :2] == pytest.approx(expected_fit.covariance)


def test_empty_cohort_returns_all_terms_with_null_estimates(spark, empty_dir):
    with pytest.warns(ConvergenceWarning):
        assert sorted_rows(competing_risk_regression(spark, empty_dir)) == [
            (t, *[None] * 3, 0, 0) for t in sorted(TERMS)
        ]
        assert sorted_rows(
            adjusted_cumulative_incidence(spark, empty_dir, horizons=[365])
        ) == [(365, 0, *[None] * 4)]


def test_state_probabilities_match_hand_computed_example(result):
    assert result("multistate_curves", **FIVE_MEMBERS) == [
        (10, 4, 1, 0.6, 0.2, 0.2, 0.0, 0.25, 0.0),
        (20, 3, 1, 0.4, 0.4, 0.2, 0.0, 0.25, 0.0),
        (30, 2, 2, 0.2, 0.4, 0.2, 0.2, 0.25, 0.0),
        (40, 1, 2, 0.2, 0.2, 0.4, 0.2, 0.25, 0.5),
        (50, 0, 1, 0.2, 0.2, 0.4, 0.2, 0.25, 0.5),
    ]


def test_mean_days_equal_area_under_state_probability_curves(result):
    assert result(
        "multistate_mean_days",
        **FIVE_MEMBERS,
        F=[*eligible_member(2000, region=None), dose(82), death(1500)],
    ) == [
        (None, 1500, 96.0, 1000.0, 0.0, 0.0),
        ("West", 50, 231.2, 223.2, 428.4, 213.2),
    ]


def test_state_probabilities_sum_to_one(spark, sample_dir):
    curves = multistate_curves(spark, sample_dir).toPandas().sort_values("time_days")
    assert np.abs(curves.filter(regex="^p_").sum(axis=1) - 1).max() < 1e-12
    assert (
        curves.p_outcome.is_monotonic_increasing
        and curves.p_unexposed.is_monotonic_decreasing
    )


def test_multistate_model_avoids_immortal_time_bias(spark):
    rng = np.random.default_rng(1)
    outcome_days, dose_days = np.ceil(
        rng.exponential([[100], [40]], (2, 20_000))
    ).astype(int)
    pdf = pd.DataFrame(
        {
            "time_days": outcome_days,
            "event": 1,
            "dosed": dose_days,
            "ever": dose_days < outcome_days,
        }
    )
    members_df = to_spark_df(spark, pdf)
    naive = dict(
        kaplan_meier(members_df, ["ever"])
        .where("time_days = 50")
        .select("ever", "cum_inc_pct")
        .collect()
    )
    intervals_df = members_df.selectExpr(
        """stack(2, 'unexposed', 0L, least(dosed, time_days), if(ever, 'exposed', 'outcome'),
                    'exposed', dosed, time_days, 'outcome') AS (state, start_day, stop_day, next_state)"""
    ).where("start_day < stop_day")
    unbiased = estimate_state_occupancy(intervals_df).where("time_days = 50").first()
    assert naive[True] < naive[False] / 3
    assert [unbiased.risk_unexposed, unbiased.risk_exposed] == pytest.approx(
        [1 - np.exp(-0.5)] * 2, abs=0.02
    )
    assert unbiased.p_outcome == pytest.approx((outcome_days <= 50).mean())
