"""Reference implementations of the models from their textbook definitions, computed per row and per tied event."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd

REGIONS = ["Midwest", "Northeast", "South", "West"]


class Estimate(NamedTuple):
    beta: np.ndarray
    covariance: np.ndarray
    log_likelihood: float

    def hazard_ratio(self, term: int = 0) -> dict[str, float]:
        margin = 1.959963984540054 * np.sqrt(self.covariance[term, term])
        return dict(
            zip(
                ("hr", "hr_lci", "hr_uci"),
                np.exp(self.beta[term] + np.array([0, -margin, margin])),
            )
        )


def newton_raphson(derivatives: Callable, n_terms: int) -> Estimate:
    beta = np.zeros(n_terms)
    log_lik, score, information = derivatives(beta)
    for _ in range(100):
        step = np.linalg.solve(information, score)
        if score @ step < 1e-18:
            return Estimate(beta, np.linalg.inv(information), log_lik)
        while not (trial := derivatives(beta + step))[0] >= log_lik - 1e-9:
            step /= 2
        beta, (log_lik, score, information) = beta + step, trial
    raise AssertionError("the brute-force fit did not converge")


def get_confounders(rows: pd.DataFrame) -> list[pd.Series]:
    return [
        rows.age_at_index,
        *(rows.region == region for region in REGIONS[1:]),
        rows.baseline_screen_n,
    ]


def filter_known_regions(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[rows.region.isin(REGIONS)]


def cox(rows: pd.DataFrame, columns: list[pd.Series]) -> Estimate:
    """Fit a Cox model by Efron's partial likelihood on rows with start_day, stop_day and event."""
    x = np.column_stack(columns).astype(float)
    x -= np.median(x, axis=0)
    start, stop, event = (
        rows[name].to_numpy() for name in ("start_day", "stop_day", "event")
    )

    def derivatives(beta: np.ndarray):
        log_lik, score, information = 0.0, 0 * beta, 0
        for t in np.unique(stop[event == 1]):
            at_risk = (start < t) & (t <= stop)
            x_risk = x[at_risk]
            tied = (stop[at_risk] == t) & (event[at_risk] == 1)
            x_risk = x_risk - x_risk[np.argmax(x_risk @ beta)] * beta.any()
            log_lik += x_risk[tied].sum(axis=0) @ beta
            score = score + x_risk[tied].sum(axis=0)
            for tie_idx in range(tied.sum()):
                weight = np.exp(x_risk @ beta) * np.where(
                    tied, 1 - tie_idx / tied.sum(), 1
                )
                mean = weight @ x_risk / weight.sum()
                log_lik -= np.log(weight.sum())
                score -= mean
                information += (
                    (x_risk - mean).T * weight @ (x_risk - mean) / weight.sum()
                )
        return log_lik, score, information

    with np.errstate(all="ignore"):
        return newton_raphson(derivatives, x.shape[1])


def fit_adjusted_cox(rows: pd.DataFrame) -> Estimate:
    rows = filter_known_regions(rows)
    return cox(rows, [rows.exposed, *get_confounders(rows)])


def _efron_terms(
    x: np.ndarray, weight: np.ndarray, tied: np.ndarray, beta: np.ndarray
) -> tuple:
    """Return one day's log-likelihood, score and information from covariates, risk-set weights and event flags."""
    x, weight, tied = x[weight > 0], weight[weight > 0], tied[weight > 0]
    x = x - x[np.argmax(x @ beta)] * beta.any()
    log_lik = x[tied].sum(axis=0) @ beta
    score = x[tied].sum(axis=0)
    information = 0
    for tie_idx in range(tied.sum()):
        weighted_risk = (
            weight * np.exp(x @ beta) * np.where(tied, 1 - tie_idx / tied.sum(), 1)
        )
        mean = weighted_risk @ x / weighted_risk.sum()
        log_lik = log_lik - np.log(weighted_risk.sum())
        score = score - mean
        information += (x - mean).T * weighted_risk @ (x - mean) / weighted_risk.sum()
    return log_lik, score, information


def subdistribution_weights(rows: pd.DataFrame) -> dict[int, np.ndarray]:
    """Return every row's risk-set weight for each event day. `ending` is the reason a row's interval ends."""
    start, stop, ending = (
        rows[name].to_numpy() for name in ("start_day", "stop_day", "ending")
    )
    p_uncensored = [1.0]
    for t in range(stop.max()):
        at_risk = (ending != "exposed") & (stop >= t)
        p_uncensored.append(
            p_uncensored[-1]
            * (1 - ((ending == "censored") & (stop == t)).sum() / at_risk.sum())
        )
    return {
        t: ((start < t) & (t <= stop))
        + ((ending == "death") & (stop < t))
        * p_uncensored[t]
        / np.take(p_uncensored, stop)
        for t in np.unique(stop[ending == "outcome"])
    }


def fine_gray(rows: pd.DataFrame, columns: list[pd.Series]) -> Estimate:
    x = np.column_stack(columns).astype(float)
    weights = subdistribution_weights(rows)
    event_day = np.where(rows.event == 1, rows.stop_day, -1)

    def derivatives(beta: np.ndarray):
        return tuple(
            map(
                sum,
                zip(
                    *(
                        _efron_terms(x, weight, event_day == t, beta)
                        for t, weight in weights.items()
                    )
                ),
            )
        )

    with np.errstate(all="ignore"):
        return newton_raphson(derivatives, x.shape[1])


def drift_statistic(
    rows: pd.DataFrame,
    columns: list[pd.Series],
    beta: np.ndarray,
    tested_idx: list[int],
) -> float:
    """Return the score test statistic for adding explicit time interactions with the tested columns.

    Rows with an `ending` column use the risk sets from `subdistribution_weights`.
    """
    x = np.column_stack(columns).astype(float)
    extended_beta = np.append(beta, np.zeros(len(tested_idx)))
    start, stop, event = (
        rows[name].to_numpy() for name in ("start_day", "stop_day", "event")
    )
    risk_sets = {t: (start < t) & (t <= stop) for t in np.unique(stop[event == 1])}
    daily_terms = (
        _efron_terms(
            np.hstack([x, x[:, tested_idx] * t]),
            weight,
            (stop == t) & (event == 1),
            extended_beta,
        )
        for t, weight in (
            subdistribution_weights(rows) if "ending" in rows else risk_sets
        ).items()
    )
    _, score, information = map(sum, zip(*daily_terms))
    return score @ np.linalg.solve(information, score)


def fit_weighted_cox(rows: pd.DataFrame) -> Estimate:
    """Fit a Cox model on `exposed` by Breslow's weighted partial likelihood, with the sandwich variance."""
    x, w, stop, event = (
        rows[name].to_numpy(float)
        for name in ("exposed", "weight", "stop_day", "event")
    )

    def compute_terms(beta: np.ndarray):
        residuals = np.zeros(len(x))
        log_lik = 0.0
        information = 0.0
        for case in np.flatnonzero(event):
            hazard = (stop >= stop[case]) * np.exp(beta[0] * x)
            total = w @ hazard
            mean = (w * hazard) @ x / total
            residuals[case] += x[case] - mean
            residuals -= w[case] * hazard * (x - mean) / total
            log_lik += w[case] * (beta[0] * x[case] - np.log(total))
            information += w[case] * mean * (1 - mean)
        return log_lik, np.array([w @ residuals]), np.array([[information]]), residuals

    fit = newton_raphson(lambda beta: compute_terms(beta)[:3], 1)
    return fit._replace(
        covariance=fit.covariance**2 * np.sum((w * compute_terms(fit.beta)[3]) ** 2)
    )


def fit_logistic(x: np.ndarray, y: np.ndarray) -> Estimate:
    def derivatives(beta: np.ndarray):
        p = 1 / (1 + np.exp(-x @ beta))
        return (
            y @ (x @ beta) - np.logaddexp(0, x @ beta).sum(),
            (y - p) @ x,
            x.T * (p * (1 - p)) @ x,
        )

    with np.errstate(all="ignore"):
        return newton_raphson(derivatives, x.shape[1])


def poisson(x: np.ndarray, y: np.ndarray, time: np.ndarray) -> Estimate:
    def derivatives(beta: np.ndarray):
        mean = time * np.exp(x @ beta)
        return y @ (x @ beta) - mean.sum(), (y - mean) @ x, x.T * mean @ x

    with np.errstate(all="ignore"):
        return newton_raphson(derivatives, x.shape[1])
