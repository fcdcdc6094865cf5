"""Tests for per-member influence (dfbeta) and robust variance in the Cox and Fine-Gray models."""

import numpy as np
import pandas as pd
import pytest

from cohortline.errors import ConvergenceWarning
from cohortline.models.influence import compute_influence
from cohortline.queries.effectiveness import member_influence, robust_hazard_ratios
from tests import brute_force
from tests.support import index_by_key, expected, get_query_plan, sorted_rows
from tests.test_competing_risks import (
    DEATH_CONDITION,
    TERMS,
    to_spark_df,
    random_members,
)


def weighted_score(
    rows: pd.DataFrame, x: np.ndarray, beta: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the score vector for each row of case weights, also applying the weights to the censoring curve."""
    start, stop, ending = (
        rows[name].to_numpy() for name in ("start_day", "stop_day", "ending")
    )
    risk_scores = np.exp(x @ beta)
    censoring_weights = np.ones_like(weights)
    total = 0
    for day in np.unique(stop):
        at_risk = (start < day) & (day <= stop)
        dead = (ending == "death") & (stop < day)
        tied, censored = (
            (stop == day) & (ending == end_reason)
            for end_reason in ("outcome", "censored")
        )
        total = total + weights[:, tied] @ x[tied]
        for step in range(tied.sum()):
            risk = (
                weights
                * risk_scores
                * (at_risk + dead * censoring_weights - tied * step / tied.sum())
            )
            total = total - weights[:, tied].mean(1, keepdims=True) * (
                risk @ x
            ) / risk.sum(1, keepdims=True)
        censoring_hazard = weights[:, censored].sum(1, keepdims=True) / weights[
            :, at_risk
        ].sum(1, keepdims=True)
        censoring_weights[:, stop <= day] *= 1 - censoring_hazard
    return total


def complex_step_derivatives(
    rows: pd.DataFrame, columns: list[pd.Series], directions: np.ndarray
) -> np.ndarray:
    """Return the complex-step derivatives of the coefficients with respect to the case weights in each direction."""
    fit = brute_force.fine_gray(rows, columns)
    x = np.column_stack(columns).astype(float)
    return (
        weighted_score(rows, x, fit.beta, 1 + 1e-20j * directions).imag
        * 1e20
        @ fit.covariance
    )


def make_delayed_exposure_members(n: int) -> pd.DataFrame:
    """Generate random members with many tied event times, some of whom are exposed only from day 3."""
    rows = random_members(n).assign(member_id=range(n))
    is_delayed = (rows.exposed == 1) & (rows.stop_day > 3) & (rows.member_id % 2 == 0)
    pre_exposure = rows[is_delayed].assign(
        stop_day=3, exposed=0, event=0, ending="exposed"
    )
    return pd.concat(
        [rows.assign(start_day=3 * is_delayed), pre_exposure], ignore_index=True
    )


def censor_deaths(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.assign(ending=rows.ending.replace("death", "censored"))


def test_expected_events_match_hand_calculation(spark):
    """With r = exp(beta), the likelihood r / (2r + 1) * 1 / (r + 1) is maximized at r = 1 / sqrt(2)."""
    rows = pd.DataFrame(
        {
            "member_id": list("ABC"),
            "start_day": 0,
            "stop_day": [1, 2, 3],
            "event": [1, 1, 0],
        }
    )
    actual = compute_influence(
        to_spark_df(spark, rows.assign(x=[1, 0, 1])), {"x": "x"}
    ).on_term("x")
    assert [
        row[1] for row in sorted_rows(actual, "member_id", "expected")
    ] == pytest.approx([0.2929, 1, 0.7071], abs=1e-4)


@pytest.mark.parametrize("competes", ["false", DEATH_CONDITION])
def test_dfbeta_matches_case_weight_derivative_with_deceased_outlier(spark, competes):
    rows = make_delayed_exposure_members(200)
    rows.loc[1, ["screens", "stop_day", "ending", "event"]] = [2_000_000, 2, "death", 0]
    rows.loc[rows.event == 1, "screens"] //= 2
    terms = {"exposed": "exposed", "screens": "screens", "same": "7"}
    actual = (
        compute_influence(to_spark_df(spark, rows), terms, competes)
        .members.toPandas()
        .sort_values("member_id")
    )
    rows = rows if competes == DEATH_CONDITION else censor_deaths(rows)
    expected_dfbeta = complex_step_derivatives(
        rows,
        [rows.exposed, rows.screens],
        np.arange(200)[:, None] == rows.member_id.to_numpy(),
    )
    assert np.stack(actual.dfbeta) == pytest.approx(
        np.pad(expected_dfbeta, ((0, 0), (0, 1))), abs=1e-8
    )
    assert actual.expected.sum() == pytest.approx(rows.event.sum())


def test_duplicated_members_do_not_reduce_cluster_robust_variance(spark, as_at_scale):
    rows = random_members(1500).assign(family=range(1500))
    duplicated_rows = pd.concat([rows] * 4).assign(member_id=range(6000))
    influence = compute_influence(
        to_spark_df(spark, duplicated_rows), {"exposed": "exposed"}, keep=["family"]
    )
    variance = brute_force.cox(rows, [rows.exposed]).covariance
    assert influence.robust_fit().covariance == pytest.approx(variance / 4, rel=0.1)
    assert influence.robust_fit(["family"]).covariance == pytest.approx(
        variance, rel=0.1
    )
    assert get_query_plan(influence.members).count("hashpartitioning") == 1


def test_influence_and_robust_errors_match_derivatives_on_edge_case_data(
    spark, awkward_dir
):
    stays = brute_force.filter_known_regions(
        expected(awkward_dir, "exposure_stays").to_pandas()
    )
    ids = np.unique(stays.member_id)
    estimates = index_by_key(robust_hazard_ratios(spark, awkward_dir), "model", "term")
    for model, rows in (("fine_gray", stays), ("cox", censor_deaths(stays))):
        expected_dfbeta = complex_step_derivatives(
            rows,
            [rows.exposed, *brute_force.get_confounders(rows)],
            ids[:, None] == rows.member_id.to_numpy(),
        )
        std_errors = [estimates[model, term]["robust_std_error"] for term in TERMS]
        assert std_errors == pytest.approx(np.linalg.norm(expected_dfbeta, axis=0))
    members = index_by_key(member_influence(spark, awkward_dir), "member_id")
    assert len(members) == len(ids) and [
        members[member_id]["shift"] for member_id in ids
    ] == pytest.approx(expected_dfbeta[:, 0], abs=1e-8)


def test_empty_input_returns_no_influence_rows_and_null_estimates(spark, empty_dir):
    with pytest.warns(ConvergenceWarning):
        assert sorted_rows(member_influence(spark, empty_dir)) == []
        assert [
            row[2:] for row in sorted_rows(robust_hazard_ratios(spark, empty_dir))
        ] == [(None,) * 5] * 12
