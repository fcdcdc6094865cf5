"""Multistate occupancy probabilities over time, using the Aalen-Johansen estimator (1978).

A member is at risk in a state only after entering it, which avoids immortal time bias. Spark aggregates entries
and transitions per day, and the product of the daily transition matrices is computed from those counts, whose
size is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortline.functions.measures import Z_95
from cohortline.operators.survival import EXITS_BY_DEATH
from cohortline.session import register_pickle_by_value

register_pickle_by_value(__name__)

TRANSIENT_STATES = ("unexposed", "exposed")
ABSORBING_STATES = ("outcome", "death")


def exposure_stays(intervals: DataFrame) -> DataFrame:
    """Add each interval's `state` and the `next_state` it transitions to, which is null if it is censored."""
    return intervals.selectExpr(
        "*",
        "if(exposed = 1, 'exposed', 'unexposed') AS state",
        f"""CASE WHEN stop_day < time_days THEN 'exposed'
                 WHEN event = 1 THEN 'outcome'
                 WHEN {EXITS_BY_DEATH} THEN 'death' END AS next_state""",
    )


def estimate_state_occupancy(
    intervals: DataFrame,
    by: Sequence[str] = (),
    transient: Sequence[str] = TRANSIENT_STATES,
    absorbing: Sequence[str] = ABSORBING_STATES,
    with_origin: bool = False,
) -> DataFrame:
    """Estimate state occupancy probabilities per group for each `time_days` on which an interval ends.

    An interval is at risk in its `state`, one of `transient`, on the days in (`start_day`, `stop_day`], and then
    transitions to its `next_state`. Transitions on the same day are simultaneous. A state with an empty risk set
    has no outgoing transitions. Set `with_origin` to also return a row for day 0.

    Returns:
        `n_STATE`, the number at risk in each transient state; `p_STATE`, the probability of each state after that
        day, starting from the day 0 distribution; and `risk_STATE`, the Kaplan-Meier risk of the first `absorbing`
        state for a member who remains in that transient state throughout (Simon and Makuch, 1984).
    """
    states = [*transient, *absorbing]
    counts = _count_transitions(intervals, by, states)
    output_columns = [
        *(f"0L AS n_{state}" for state in transient),
        *(f"0D AS p_{state}" for state in states),
        *(f"0D AS risk_{state}" for state in transient),
    ]
    schema = counts.selectExpr(
        *by, "day AS time_days", *output_columns
    ).schema.toNullable()

    def estimate_group(group: pa.Table) -> pa.Table:
        days, daily = _to_daily_arrays(group, len(states))
        at_risk, hazards, probs = _product_integral(daily[0].sum(axis=2), daily[1])
        risks = 1 - np.cumprod(1 - hazards[:, : len(transient), len(transient)], axis=0)
        keys = (pa.repeat(group[name][0], len(days)) for name in by)
        table = pa.table(
            [*keys, days, *at_risk.T[: len(transient)], *probs.T, *risks.T],
            names=schema.names,
        )
        return table.filter(daily[1].any(axis=(1, 2)) | (with_origin & (days == 0)))

    return counts.groupBy(*by).applyInArrow(estimate_group, schema)


def estimate_mean_days_in_states(
    intervals: DataFrame,
    horizon_days: int,
    by: Sequence[str],
    transient: Sequence[str] = TRANSIENT_STATES,
    absorbing: Sequence[str] = ABSORBING_STATES,
) -> DataFrame:
    """Estimate the restricted mean time in each state up to `horizon_days`, per group, as `days_STATE`.

    These are the areas under the `estimate_state_occupancy` curves. `followed_days` is the group's maximum
    follow-up; beyond it, the last probabilities are carried forward.
    """
    next_day = F.lead("time_days").over(Window.partitionBy(*by).orderBy("time_days"))
    duration = F.greatest(
        F.least(next_day, F.lit(horizon_days)) - F.col("time_days"), F.lit(0)
    )
    return (
        estimate_state_occupancy(intervals, by, transient, absorbing, with_origin=True)
        .withColumn("lasting", duration)
        .groupBy(*by)
        .agg(
            F.expr("max(time_days) AS followed_days"),
            *(
                F.expr(f"sum(lasting * p_{state}) AS days_{state}")
                for state in (*transient, *absorbing)
            ),
        )
    )


def estimate_transition_probabilities(
    intervals: DataFrame,
    from_days: Sequence[int],
    horizons: Sequence[int],
    by: Sequence[str] = (),
    transient: Sequence[str] = TRANSIENT_STATES,
    absorbing: Sequence[str] = ABSORBING_STATES,
) -> DataFrame:
    """Estimate, per group, the probability of `to_state` at each horizon given `from_state` after `from_day`.

    `intervals` is as for `estimate_state_occupancy`. Assumes the Markov property: transition probabilities do not
    depend on when a member entered the state. States that are empty after `from_day` and horizons beyond the
    maximum follow-up produce no rows.

    Returns:
        `horizon_days`; `n_from`, the number at risk in `from_state` after `from_day`; the probability `chance`;
        its Greenwood-type standard error `se`; and the logit-transformed 95% confidence limits `lci` and `uci`.
    """
    states = [*transient, *absorbing]
    counts = _count_transitions(intervals, by, states)
    output_columns = (
        "0 AS from_day",
        "'' AS from_state",
        "0 AS horizon_days",
        "'' AS to_state",
        "0L AS n_from",
    )
    schema = counts.selectExpr(
        *by, *output_columns, "0D AS chance", "0D AS se"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(days: np.ndarray, daily: np.ndarray) -> Iterator[tuple]:
        at_risk, transitions = _estimate_transition_matrices(
            daily[0].sum(axis=2), daily[1]
        )
        for from_day in set(from_days):
            start = next_day = np.searchsorted(days, from_day, "right")
            probs = np.eye(len(states))
            covariances = np.zeros([len(states)] * 3)
            for horizon in sorted(
                {
                    horizon
                    for horizon in horizons
                    if from_day < from_day + horizon <= days[-1]
                }
            ):
                end = np.searchsorted(days, from_day + horizon, "right")
                for day in range(start, end):
                    probs, covariances = _propagate_one_day(
                        probs, covariances, transitions[day], at_risk[day]
                    )
                start = end
                std_errors = np.sqrt(covariances.diagonal(axis1=1, axis2=2).clip(0))
                for i, j in product(
                    np.flatnonzero(at_risk[next_day]), range(len(states))
                ):
                    estimate = min(probs[i, j], 1), std_errors[i, j]
                    yield from_day, states[i], horizon, states[j], at_risk[
                        next_day, i
                    ], *estimate

    def estimate_group(group: pa.Table) -> pa.Table:
        keys = [group[name][0].as_py() for name in by]
        rows = [
            dict(zip(schema.names, [*keys, *row]))
            for row in iter_rows(*_to_daily_arrays(group, len(states)))
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    ci_factor = f"exp(coalesce(try_divide({Z_95}D * se, chance * (1 - chance)), 0))"
    limits = (
        f"chance / (chance + (1 - chance) {op} {ci_factor}) AS {name}"
        for op, name in zip("*/", ("lci", "uci"))
    )
    return (
        counts.groupBy(*by)
        .applyInArrow(estimate_group, schema)
        .selectExpr("*", *limits)
    )


def _count_transitions(
    intervals: DataFrame, by: Sequence[str], states: list[str]
) -> DataFrame:
    """Count the intervals that start or end on each day, grouped by `state` and `target` index."""
    state_indices = {
        name: F.array_position(F.lit(states), F.col(name)) - 1
        for name in ("state", "next_state")
    }
    return (
        intervals.withColumns(state_indices)
        .selectExpr(
            *by,
            "state",
            "stack(2, stop_day, true, next_state, start_day, false, NULL) AS (day, ends, target)",
        )
        .groupBy(
            *by, "day", "ends", "state", F.expr("coalesce(target, state) AS target")
        )
        .count()
    )


def _to_daily_arrays(counts: pa.Table, n_states: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one group's distinct days and its counts as an array indexed by [ends, day, state, target]."""
    days, day_index = np.unique(counts["day"].to_numpy(), return_inverse=True)
    ends, state, target = (
        counts[name].to_numpy().astype(int) for name in ("ends", "state", "target")
    )
    daily = np.zeros((2, len(days), n_states, n_states), np.int64)
    daily[ends, day_index, state, target] = counts["count"].to_numpy()
    return days, daily


def _propagate_one_day(
    probs: np.ndarray,
    covariances: np.ndarray,
    transition: np.ndarray,
    at_risk: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each row of probabilities and its covariance by one day, assuming multinomial transitions."""
    weighted = (probs**2 / np.maximum(at_risk, 1))[:, :, None] * transition
    sampling_cov = (
        weighted.sum(axis=1)[:, :, None] * np.eye(len(transition))
        - transition.T @ weighted
    )
    return probs @ transition, transition.T @ covariances @ transition + sampling_cov


def _product_integral(
    entries: np.ndarray, exits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the daily at-risk counts, transition matrices and state occupancy probabilities."""
    at_risk, transitions = _estimate_transition_matrices(entries, exits)
    probs = [entries[0] / entries[0].sum()]
    for transition in transitions:
        probs.append(probs[-1] @ transition)
    return at_risk, transitions, np.array(probs[1:])


def _estimate_transition_matrices(
    entries: np.ndarray, exits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the daily at-risk counts and transition matrices. Censoring is encoded as a self-transition."""
    net_entries = entries - exits.sum(axis=2)
    at_risk = net_entries.cumsum(axis=0) - net_entries
    diagonal = np.eye(entries.shape[1], dtype=bool)
    divisor = np.maximum(at_risk, 1)[:, :, None]
    off_diagonal = exits * ~diagonal
    return (
        at_risk,
        (off_diagonal + diagonal * (divisor - off_diagonal.sum(axis=2, keepdims=True)))
        / divisor,
    )
