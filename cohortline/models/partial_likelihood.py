"""Cox partial likelihood, computed from daily aggregates instead of individual rows.

Ties are handled with Efron's method (JASA, 1977): the d events of a day are assumed to leave the risk set
in d equal steps. The cost per day is constant regardless of the number of ties.
"""

from __future__ import annotations

import numpy as np

from cohortline.models.newton import Evaluation

_DIRECT_SUM_STEPS = 32


def at_risk(net_exits: np.ndarray) -> np.ndarray:
    """Return daily risk set totals as the reverse cumulative sum of exits minus entries."""
    return np.cumsum(net_exits[::-1], axis=0)[::-1]


def efron_sums(
    n_events: np.ndarray, event_share: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the daily sums of log(u), 1/u and 1/u**2 over u = 1 - event_share * k / n_events, k < n_events.

    The last steps, where u changes fastest, are summed directly. Earlier steps use the
    Euler-Maclaurin formula, which is accurate to about ten digits in that range.
    """
    h = event_share / n_events
    n_approx = np.maximum(n_events - _DIRECT_SUM_STEPS, 0)
    steps = n_approx[:, None] + np.arange(
        min(_DIRECT_SUM_STEPS, n_events.max(initial=0))
    )
    in_range = steps < n_events[:, None]
    u = np.where(in_range, 1 - h[:, None] * steps, 1)
    v = 1 - h * n_approx
    log_v = np.log1p(-h * n_approx)

    def euler_maclaurin_sum(integral, value_diff, first_deriv_diff, third_deriv_diff):
        return (
            integral
            - value_diff / 2
            + h * first_deriv_diff / 12
            - h**3 * third_deriv_diff / 720
        )

    r1, r2, r3, r4, r5 = (v**-power - 1 for power in range(1, 6))
    return (
        np.log(u).sum(axis=1)
        + euler_maclaurin_sum(-v * log_v / h - n_approx, log_v, -r1, -2 * r3),
        (in_range / u).sum(axis=1) + euler_maclaurin_sum(-log_v / h, r1, r2, 6 * r4),
        (in_range / u**2).sum(axis=1)
        + euler_maclaurin_sum(n_approx / v, r2, 2 * r3, 24 * r5),
    )


def _mean_and_variance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / moments[:, :1, :1]
    mean = scaled[:, 0, 1:]
    return mean, scaled[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :]


def partial_likelihood(
    coefficients: np.ndarray,
    event_covariates: np.ndarray,
    n_events: np.ndarray,
    risk_moments: np.ndarray,
    event_moments: np.ndarray | None,
) -> Evaluation:
    """Evaluate the partial log-likelihood, score and information from one aggregate per event day.

    Args:
        event_covariates: The sum of the covariates x over all events.
        risk_moments: Per day, the sum of exp(x . coefficients) * z z' over the risk set, with z = (1, x).
        event_moments: The same sum over the day's events. Pass None to use Breslow's method for ties.
    """
    with np.errstate(all="ignore"):
        risk_total = risk_moments[:, 0, 0]
        mean, variance = _mean_and_variance(risk_moments)
        log_likelihood = coefficients @ event_covariates - n_events @ np.log(risk_total)
        score = event_covariates - n_events @ mean
        information = np.tensordot(n_events, variance, 1)
        if event_moments is not None:
            tied = n_events > 1
            event_mean, event_variance = _mean_and_variance(event_moments[tied])
            log_u, inv_u, inv_u2 = efron_sums(
                n_events[tied], event_moments[tied, 0, 0] / risk_total[tied]
            )
            excess = inv_u - n_events[tied]
            diff = mean[tied] - event_mean
            log_likelihood -= log_u.sum()
            score -= excess @ diff
            information += (
                np.tensordot(excess, variance[tied] - event_variance, 1)
                + (inv_u - inv_u2) * diff.T @ diff
            )
        # Mask constant terms, whose remaining variance is only floating-point noise.
        is_nonconstant = np.diag(information) > 1e-13 * (n_events @ mean**2)
        return Evaluation(
            float(log_likelihood),
            score,
            information * np.outer(is_nonconstant, is_nonconstant),
        )


def two_group_likelihood(
    log_hr: np.ndarray, risk: np.ndarray, events: np.ndarray, efron: bool = True
) -> Evaluation:
    """Evaluate a model with one binary term. `risk` and `events` have a row per day and a column per group."""
    has_events = events.sum(axis=1) > 0
    risk = risk[has_events]
    events = events[has_events]
    with np.errstate(all="ignore"):
        unit_moments = np.array([[[1, 0], [0, 0]], np.full((2, 2), np.exp(log_hr[0]))])
        risk_moments = np.tensordot(risk, unit_moments, 1)
        event_moments = np.tensordot(events, unit_moments, 1)
    return partial_likelihood(
        log_hr,
        events[:, 1:].sum(axis=0),
        events.sum(axis=1),
        risk_moments,
        event_moments if efron else None,
    )
