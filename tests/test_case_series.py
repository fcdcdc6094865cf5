"""Tests for the self-controlled case series: person-time, likelihood and control of confounding."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortline.models.case_series import fit_case_series
from tests import brute_force
from tests.members import claim, fill, eligible_member


def acute(when):
    return claim(when, dx="R68.7")


def test_matches_hand_computed_example(result):
    """Member A has 4 + 19 or 18 + 33 risk days of 100, giving rate ratios (1 / 23) / (2 / 77) or (2 / 51) / (1 / 49)."""
    fills = [fill(when, "X") for when in (-10, 40, 40, 45, 100, None)]
    members = {
        "A": [
            *eligible_member(100),
            *fills,
            *map(acute, (0, 40, 59, 59, 60, 101, None)),
            fill(90, "Y"),
            fill(50, None),
        ],
        "always at risk": [*eligible_member(10), fill(0, "X"), acute(5)],
        "no event": [*eligible_member(100), fill(10, "X")],
    }
    ci_factor = math.exp(1.959964 * math.sqrt(1 / 1 + 1 / 2))
    estimates = [
        [round(ratio * factor, 4) for factor in (1, 1 / ci_factor, ci_factor)]
        for ratio in (77 / 46, 98 / 51)
    ]
    assert result("self_controlled_case_series", **members) == [
        ("X", 14, 1, 23, 77, 1, 2, *estimates[0]),
        ("X", 28, 1, 51, 49, 2, 1, *estimates[1]),
        ("Y", 14, 1, 10, 90, 0, 3, None, None, None),
        ("Y", 28, 1, 10, 90, 0, 3, None, None, None),
    ]


def test_binned_likelihood_matches_unbinned_fit(spark):
    rng, n = np.random.default_rng(1), 30_000
    ratio = rng.choice([0.002, 1, 400], n)
    events = rng.integers(1, 5, n)
    risk_days, control_days = np.ceil(np.exp(rng.uniform(0, 8.7, (2, n)))).astype(int)
    risk_events = rng.binomial(
        events, ratio * risk_days / (ratio * risk_days + control_days)
    )
    columns = {
        "risk_days": risk_days,
        "control_days": control_days,
        "risk_events": risk_events,
        "control_events": events - risk_events,
    }
    fits = fit_case_series(
        spark.createDataFrame(pa.table({"ratio": ratio, **columns})), ["ratio"]
    ).collect()
    assert len(fits) == 3

    def fit_unbinned(mask: np.ndarray) -> dict[str, float]:
        def derivatives(beta: np.ndarray):
            prob = (
                np.exp(beta) * risk_days / (np.exp(beta) * risk_days + control_days)
            )[mask]
            log_likelihood = risk_events[mask] @ np.log(prob) + (events - risk_events)[
                mask
            ] @ np.log1p(-prob)
            score = (risk_events[mask] - events[mask] * prob).sum()
            information = events[mask] @ (prob * (1 - prob))
            return log_likelihood, np.array([score]), np.array([[information]])

        return brute_force.newton_raphson(derivatives, 1).hazard_ratio()

    for fit in fits:
        assert fit[-3:] == pytest.approx(
            tuple(fit_unbinned(ratio == fit.ratio).values()), rel=1e-10
        )


def test_recovers_true_rate_ratio_despite_confounding_by_frailty(result):
    rng, members = np.random.default_rng(2), {}
    for i in range(1500):
        is_frail = i % 5 == 0
        fill_days = rng.choice(400, 8 if is_frail else 1).tolist()
        rates = np.full(401, 0.02 if is_frail else 0.001)
        rates[
            list(
                {
                    day
                    for fill_day in fill_days
                    for day in range(fill_day + 1, min(fill_day + 15, 401))
                }
            )
        ] *= 2
        event_days = np.flatnonzero(rng.random(401) < rates).tolist()
        members[f"M{i}"] = [
            *eligible_member(400),
            *(fill(day, "X") for day in fill_days),
            *map(acute, event_days),
        ]
    *_, ratio, ci_lower, ci_upper = result("self_controlled_case_series", **members)[0]
    assert ci_lower < 2 < ci_upper and ratio == pytest.approx(2, rel=0.1)
    assert result("acute_risk_window_rates", **members)[0][-1] > ci_upper
