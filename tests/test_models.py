"""Tests for numerical edge cases in the models: ties, outliers, constant terms and infinite coefficients."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortline.errors import ConvergenceWarning
from cohortline.functions.reshape import create_small_dataframe
from cohortline.models import bias, effectiveness
from cohortline.models.bootstrap import resample_follow_up
from cohortline.models.cox import fit_cox
from cohortline.models.glm import LOGISTIC, fit_glm
from cohortline.models.partial_likelihood import efron_sums
from cohortline.models.two_groups import fit_per_group
from tests import brute_force
from tests.support import index_by_key, expected, sorted_rows


@pytest.fixture
def intervals() -> pd.DataFrame:
    """Return follow-up intervals with delayed entry and dozens of tied events per day."""
    rng, n = np.random.default_rng(3), 900
    start = rng.integers(0, 3, n)
    return pd.DataFrame(
        {
            "model": "m",
            "scenario": "s",
            "start_day": start,
            "stop_day": start + rng.integers(1, 5, n),
            "event": rng.binomial(1, 0.4, n),
            "exposed": rng.binomial(1, 0.5, n),
            "product": rng.choice(["A", "B"], n),
            "age_at_index": rng.integers(18, 60, n),
            "region": rng.choice(brute_force.REGIONS, n),
            "baseline_screen_n": rng.poisson(1, n),
        }
    )


def to_spark_df(spark, rows: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


@given(st.integers(1, 20_000), st.floats(1e-12, 1))
def test_efron_sums_match_direct_summation(n_events, tied_risk_fraction):
    u = 1 - tied_risk_fraction * np.arange(n_events) / n_events
    sums = np.concatenate(
        efron_sums(np.array([float(n_events)]), np.array([tied_risk_fraction]))
    )
    assert sums == pytest.approx(
        [np.log(u).sum(), (1 / u).sum(), (u**-2).sum()], rel=1e-9, abs=1e-9
    )


@pytest.mark.parametrize("outlier_event", [0, 1])
def test_cox_converges_with_extreme_covariate_outlier(spark, intervals, outlier_event):
    intervals.loc[0, ["baseline_screen_n", "start_day", "stop_day", "event"]] = [
        2_000_000,
        0,
        5,
        outlier_event,
    ]
    fit = effectiveness.fit_adjusted(to_spark_df(spark, intervals)).fit
    expected_fit = brute_force.fit_adjusted_cox(intervals)
    assert fit.converged
    assert fit.coefficients == pytest.approx(expected_fit.beta, rel=1e-6)
    assert np.diag(fit.covariance) == pytest.approx(
        np.diag(expected_fit.covariance), rel=1e-4
    )


@pytest.mark.parametrize("outlier_event", [0, 1])
def test_outlier_with_underflowing_risk_score_has_no_effect_even_when_last_at_risk(
    spark, intervals, outlier_event
):
    intervals.loc[intervals.baseline_screen_n > 1, "event"] = 0
    intervals.loc[0, ["baseline_screen_n", "start_day", "stop_day", "event"]] = [
        50_000_000,
        0,
        99,
        outlier_event,
    ]
    fit = effectiveness.fit_adjusted(to_spark_df(spark, intervals)).fit
    expected_fit = brute_force.fit_adjusted_cox(intervals[1:])
    assert fit.converged
    assert [*fit.coefficients, fit.log_likelihood] == pytest.approx(
        [*expected_fit.beta, expected_fit.log_likelihood]
    )


@pytest.mark.parametrize("n_screens", [5_000, 2_000_000])
@pytest.mark.parametrize("event_if_screened", [0, 1])
def test_cox_converges_when_outlier_has_earliest_event(
    spark, intervals, n_screens, event_if_screened
):
    intervals.loc[intervals.baseline_screen_n > 2, "event"] = event_if_screened
    intervals["stop_day"] += 1
    intervals.loc[0, ["baseline_screen_n", "start_day", "stop_day", "event"]] = [
        n_screens,
        0,
        1,
        1,
    ]
    cox = effectiveness.fit_adjusted(to_spark_df(spark, intervals))
    expected_fit = brute_force.fit_adjusted_cox(intervals)
    assert cox.fit.converged and np.isfinite(cox.log_cumulative_hazard).all()
    assert [*cox.fit.coefficients, cox.fit.log_likelihood] == pytest.approx(
        [*expected_fit.beta, expected_fit.log_likelihood]
    )
    assert np.diag(cox.fit.covariance) == pytest.approx(
        np.diag(expected_fit.covariance), rel=1e-4
    )


def test_drops_constant_terms_and_replaces_missing_reference_region(spark, intervals):
    rows = intervals[intervals.region != "Midwest"].assign(age_at_index=33)
    fit = effectiveness.fit_adjusted(to_spark_df(spark, rows)).fit
    terms = [
        rows.exposed,
        rows.region == "South",
        rows.region == "West",
        rows.baseline_screen_n,
    ]
    expected_fit = brute_force.cox(rows, terms)
    assert fit.converged
    assert fit.estimate("age_at_index") == {"beta": None, "std_error": None}
    assert fit.estimate("exposed")["beta"] == pytest.approx(expected_fit.beta[0])
    assert fit.log_likelihood == pytest.approx(expected_fit.log_likelihood)


def test_region_without_events_warns_and_other_terms_converge(spark, intervals):
    intervals.loc[intervals.region == "West", "event"] = 0
    with pytest.warns(ConvergenceWarning, match="region_west"):
        fit = effectiveness.fit_adjusted(to_spark_df(spark, intervals)).fit
    non_west = intervals[intervals.region != "West"]
    expected_fit = brute_force.cox(
        non_west,
        [
            non_west.exposed,
            *brute_force.get_confounders(non_west)[:3],
            non_west.baseline_screen_n,
        ],
    )
    assert not fit.converged
    assert fit.estimate("region_west")["beta"] is None
    assert fit.estimate("exposed")["beta"] == pytest.approx(
        expected_fit.beta[0], abs=1e-6
    )


def test_model_without_rows_does_not_affect_other_models(spark, intervals):
    with pytest.warns(ConvergenceWarning, match="absent"):
        fits = fit_cox(
            to_spark_df(spark, intervals), {"exposed": "exposed"}, ["absent", "m"]
        )
    assert (
        fits["absent"].n_events,
        fits["absent"].fit.estimate("exposed")["beta"],
    ) == (0, None)
    assert fits["m"].fit.coefficients == pytest.approx(
        brute_force.cox(intervals, [intervals.exposed]).beta
    )


def test_excludes_product_without_events_and_its_person_time(spark, intervals):
    exposed_to_b = (intervals["product"] == "B") & (intervals.exposed == 1)
    intervals.loc[exposed_to_b, "event"] = 0
    estimates_df = effectiveness.estimate_by_exposure_level(
        to_spark_df(spark, intervals), ["s"], "product", ["A", "B"]
    )
    result = index_by_key(estimates_df, "product")
    assert (result["B"]["n_events"], result["B"]["hr"]) == (0, None)
    assert result["A"]["hr"] == pytest.approx(
        brute_force.fit_adjusted_cox(intervals[~exposed_to_b]).hazard_ratio()["hr"]
    )


def test_frequency_weights_match_repeated_rows_and_separated_group_has_no_estimate(
    spark, intervals
):
    intervals["copies"] = 1 + intervals.index % 3
    separated = intervals.assign(
        model="separated", start_day=0, stop_day=2 - intervals.exposed, event=1
    )
    result = index_by_key(
        fit_per_group(
            to_spark_df(spark, pd.concat([intervals, separated])), ["model"], "copies"
        ),
        "model",
    )
    repeated = intervals.loc[intervals.index.repeat(intervals.copies)]
    assert result["m"]["beta"] == pytest.approx(
        brute_force.cox(repeated, [repeated.exposed]).beta[0]
    )
    assert result["separated"]["beta"] is None


@pytest.mark.parametrize("outlier_exposed", [0, 1])
def test_logistic_model_converges_with_extreme_covariate_outlier(
    spark, intervals, outlier_exposed
):
    intervals.loc[intervals.baseline_screen_n > 2, "exposed"] = 1
    intervals.loc[0, ["baseline_screen_n", "exposed"]] = [2_000_000, outlier_exposed]
    fit = fit_glm(
        to_spark_df(spark, intervals),
        LOGISTIC,
        {"intercept": "1", "x": "baseline_screen_n"},
        "exposed",
    )
    x = np.column_stack([np.ones(len(intervals)), intervals.baseline_screen_n])
    assert fit.converged
    assert fit.coefficients == pytest.approx(
        brute_force.fit_logistic(x, intervals.exposed.to_numpy()).beta
    )


def test_logistic_model_warns_on_perfect_separation(spark, intervals):
    with pytest.warns(ConvergenceWarning):
        fit = fit_glm(
            to_spark_df(spark, intervals),
            LOGISTIC,
            {"intercept": "1", "x": "exposed"},
            outcome="exposed",
        )
    assert fit.estimate("x")["beta"] is None


def test_rate_model_excludes_age_band_without_events(spark, awkward_dir):
    cells = expected(awkward_dir, "incidence_by_age_and_year").to_pandas()
    cells.loc[cells.age_band == "46_plus", "events"] = 0
    beta = dict(
        sorted_rows(
            effectiveness.fit_poisson_rate_model(to_spark_df(spark, cells), 2015),
            "term",
            "beta",
        )
    )
    included_cells = cells[cells.age_band != "46_plus"]
    log_rate = (
        beta["intercept"]
        + beta["exposed"] * included_cells.exposed
        + beta["year"] * (included_cells.calendar_year - 2015)
    )
    fitted = (
        included_cells.person_days
        / 365_250
        * np.exp(log_rate + beta["age_27_45"] * (included_cells.age_band == "27_45"))
    )
    assert beta["age_46_plus"] is None
    assert fitted.sum() == pytest.approx(included_cells.events.sum())


def test_bootstrap_preserves_mean_sample_size_and_is_independent_of_row_order(
    spark, awkward_dir
):
    members_df = spark.createDataFrame(expected(awkward_dir, "outcome_analysis_set"))
    resamples = resample_follow_up(members_df, 100, seed=5).toArrow()
    sizes = resamples.to_pandas().groupby("replicate").copies.sum()
    assert sizes[0] == members_df.count()
    assert sizes[1:].mean() == pytest.approx(
        sizes[0], abs=4 * math.sqrt(sizes[0] / 100)
    )
    assert sorted_rows(
        resample_follow_up(members_df.repartition(3), 100, seed=5)
    ) == sorted_rows(resamples)
    assert sorted_rows(resample_follow_up(members_df, 100, seed=6)) != sorted_rows(
        resamples
    )


def test_bias_analysis_recovers_true_ratios_from_known_misclassification(spark):
    """The true ratios are 0.5 and 0.2. A fifth of the person-time recorded as B is A, and each source has 50% sensitivity."""
    days = 3_000_000
    true_rates = {"none": 0.01, "A": 0.005, "B": 0.002}
    unrecorded_days = {"A": 1.2 * days / 3, "B": 0.8 * days / 3}
    unexposed_events = days * true_rates["none"] + sum(
        person_days * true_rates[product]
        for product, person_days in unrecorded_days.items()
    )
    groups = {
        ("none", None): (unexposed_events, days + sum(unrecorded_days.values())),
        ("A", "billed"): (days * true_rates["A"], days),
        ("B", "plausible"): (
            days * (0.2 * true_rates["A"] + 0.8 * true_rates["B"]),
            days,
        ),
    }
    validation_counts = {
        ("B", "plausible", "A"): 20_000,
        ("B", "plausible", "B"): 80_000,
    }
    misclassification = bias.MisclassificationCounts(
        groups, validation_counts, captured=(50_000, 50_000, 50_000)
    )
    observed_rates = {
        product: events / person_days
        for (product, _), (events, person_days) in groups.items()
    }
    naive_estimates = [
        {
            "product": p,
            "beta": math.log(observed_rates[p] / observed_rates["none"]),
            "std_error": 0.01,
        }
        for p in "AB"
    ]
    estimates_df = create_small_dataframe(
        spark,
        naive_estimates,
        "product string, n_events long, beta double, std_error double",
    )
    result = index_by_key(
        bias.compute_corrected_estimates(estimates_df, misclassification, 500, seed=1),
        "product",
        "correction",
    )
    assert [result[product, "both"]["hr"] for product in "AB"] == pytest.approx(
        [0.5, 0.2], rel=0.005
    )
    assert (
        result["B", "none"]["hr"]
        > result["B", "miscoding"]["hr"]
        > result["B", "both"]["hr"]
    )


def test_em_converges_to_tolerance_and_warns_at_iteration_limit(monkeypatch):
    """The two recorded groups have nearly identical mixing proportions, so EM converges slowly."""
    mixing_proportions = np.array([[[0.53, 0.47], [0.47, 0.53]]])
    events = 1000 * mixing_proportions[0] @ [1, 0.25]
    misclassification = bias.MisclassificationCounts(
        {("a", None): (events[0], 1000), ("b", None): (events[1], 1000)}, {}, (0, 0, 0)
    )
    assert bias._estimate_rate_ratios(
        misclassification, mixing_proportions
    ) == pytest.approx(0.25, rel=1e-5)
    monkeypatch.setattr(bias, "_MAX_EM_STEPS", 200)
    with pytest.warns(ConvergenceWarning, match="did not settle"):
        bias._estimate_rate_ratios(misclassification, mixing_proportions)
