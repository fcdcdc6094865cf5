"""Tests for multistate transition probabilities from a given state and day, and their confidence limits."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortline.models.multistate import estimate_transition_probabilities
from tests.members import death, dose, outcome, eligible_member
from tests.support import index_by_key

STATES = ["unexposed", "exposed", "outcome", "death"]


def random_stays(n_members: int, censored_after: float, seed: int = 0) -> pd.DataFrame:
    rng, stays = np.random.default_rng(seed), []
    for censor_day in (
        np.ceil(rng.exponential(censored_after, n_members)).clip(max=60).astype(int)
    ):
        state, start = "unexposed", 0
        while state in STATES[:2] and start < censor_day:
            stop = start + rng.geometric(0.08)
            next_state = str(rng.choice(STATES[STATES.index(state) + 1 :]))
            stays.append(
                (
                    state,
                    start,
                    min(stop, censor_day),
                    next_state if stop <= censor_day else None,
                )
            )
            state, start = next_state, stop
    return pd.DataFrame(stays, columns=["state", "start_day", "stop_day", "next_state"])


def predicted(spark, stays: pd.DataFrame, from_days, horizons, by=()):
    predictions_df = estimate_transition_probabilities(
        spark.createDataFrame(pa.table(stays)), from_days, horizons, by
    )
    return index_by_key(
        predictions_df, *by, "from_day", "from_state", "horizon_days", "to_state"
    )


def test_probabilities_and_confidence_limits_match_hand_calculation(spark, result):
    """A-D start unexposed: A has the outcome, B is exposed from day 20, C dies and D is censored.

    E starts exposed and has the outcome on day 40, when B is also in the exposed risk set.
    """
    members = {
        "A": [*eligible_member(), outcome(10)],
        "B": [*eligible_member(400), dose(6)],
        "C": [*eligible_member(), death(30)],
        "D": [*eligible_member(400)],
        "E": [*eligible_member(), dose(-5), outcome(40)],
    }
    assert result("multistate_predictions", **members) == [
        (0, "exposed", 365, "death", 1, 0.0, 0.0, 0.0, 0.0),
        (0, "exposed", 365, "exposed", 1, 0.5, 0.3536, 0.0589, 0.9411),
        (0, "exposed", 365, "outcome", 1, 0.5, 0.3536, 0.0589, 0.9411),
        (0, "exposed", 365, "unexposed", 1, 0.0, 0.0, 0.0, 0.0),
        (0, "unexposed", 365, "death", 4, 0.25, 0.2165, 0.0335, 0.7622),
        (0, "unexposed", 365, "exposed", 4, 0.125, 0.1398, 0.0115, 0.6361),
        (0, "unexposed", 365, "outcome", 4, 0.375, 0.2253, 0.0835, 0.798),
        (0, "unexposed", 365, "unexposed", 4, 0.25, 0.2165, 0.0335, 0.7622),
    ]


def test_uncensored_estimates_equal_proportions_with_binomial_standard_errors(spark):
    stays = random_stays(300, censored_after=1e9)
    predictions = predicted(spark, stays, [0], [15])
    transient_states = stays.query("start_day <= 15 < stop_day").state
    absorbing_states = stays.query(
        "stop_day <= 15 and next_state != 'exposed'"
    ).next_state
    for state, proportion in (
        pd.concat([transient_states, absorbing_states]).value_counts() / 300
    ).items():
        row = predictions[0, "unexposed", 15, state]
        assert [row["chance"], row["se"]] == pytest.approx(
            [proportion, np.sqrt(proportion * (1 - proportion) / 300)]
        )
    assert len(predictions) == 4


def test_grouped_estimates_match_per_group_delta_method(spark):
    groups = {"x": random_stays(200, 30, seed=1), None: random_stays(80, 20, seed=2)}
    all_stays = pd.concat(
        [group_stays.assign(group=name) for name, group_stays in groups.items()],
        ignore_index=True,
    )
    predictions = predicted(spark, all_stays, [5, 5, 500], [12, 3, 900], by=["group"])
    assert len(predictions) == 2 * 2 * 2 * 4
    for name, stays in groups.items():
        transition_matrices = np.array([np.eye(4)] * 12)
        n_at_risk = np.ones((12, 4))
        for day, i in np.ndindex(12, 2):
            at_risk = stays[
                (stays.state == STATES[i])
                & (stays.start_day < day + 6)
                & (day + 6 <= stays.stop_day)
            ]
            next_states = at_risk.next_state.where(at_risk.stop_day == day + 6).fillna(
                STATES[i]
            )
            transition_matrices[day, i], n_at_risk[day, i] = [
                (next_states == state).mean() for state in STATES
            ], len(at_risk)
        probabilities = np.linalg.multi_dot(transition_matrices)
        variances = 0
        for day, i, j in np.ndindex(12, 2, 4):
            perturbed = transition_matrices.copy()
            perturbed[day, i] = np.eye(4)[j]
            variances += (
                transition_matrices[day, i, j]
                / n_at_risk[day, i]
                * (np.linalg.multi_dot(perturbed) - probabilities) ** 2
            )
        for i, j in np.ndindex(2, 4):
            row = predictions[name, 5, STATES[i], 12, STATES[j]]
            expected = [n_at_risk[0, i], probabilities[i, j], variances[i, j]]
            assert [row["n_from"], row["chance"], row["se"] ** 2] == pytest.approx(
                expected, rel=1e-9
            )
