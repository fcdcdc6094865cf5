"""Proportional hazards diagnostics for Cox models (Schoenfeld 1982; Grambsch and Therneau 1994).

A term has a time-varying effect if its interaction with time improves the model. Within one day the interaction is
the term times a constant, so the score and information of the extended model are those of the fitted one, weighted
by the day and its square. One more pass over the daily aggregates therefore gives exact score tests without a refit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.reshape import prepend_labels, create_small_dataframe
from cohortline.models.cox import CoxProblem, DailyCountAggregates, DailySums
from cohortline.models.fine_gray import CompetingRisks
from cohortline.models.newton import Fit, maximise
from cohortline.models.partial_likelihood import at_risk

ALL_TERMS = "global"


@dataclass(frozen=True)
class Diagnostics:
    """A fit with each event day's contribution to the score (the Schoenfeld `residuals`) and to the `information`.

    `varies` is a boolean mask of the terms that are not constant over all person-time.
    """

    fit: Fit
    varies: np.ndarray
    days: np.ndarray
    n_events: np.ndarray
    residuals: np.ndarray
    information: np.ndarray

    def drift_statistic(self, term_mask: np.ndarray) -> float | None:
        """Return the score statistic for time interactions of the terms in `term_mask`, with all coefficients estimated.

        Returns None if a selected term has no estimate, or if its time interaction is collinear with the other terms.
        """
        estimated = self.fit.estimated
        if not term_mask.any() or not estimated[term_mask].all():
            return None
        centred_days = self.days - np.average(self.days, weights=self.n_events)
        weights = np.repeat(
            np.column_stack([np.ones(len(centred_days)), centred_days]),
            [estimated.sum(), term_mask.sum()],
            axis=1,
        )
        indices = np.concatenate([np.flatnonzero(estimated), np.flatnonzero(term_mask)])
        score = (weights * self.residuals[:, indices]).sum(axis=0)
        information = np.einsum(
            "di,dij,dj->ij",
            weights,
            self.information[:, indices[:, None], indices],
            weights,
        )
        try:
            cholesky_factor = np.linalg.cholesky(information)
        except np.linalg.LinAlgError:
            return None
        if (np.diag(cholesky_factor) ** 2 <= 1e-11 * np.diag(information)).any():
            return None
        return float(
            np.square(np.linalg.solve(cholesky_factor, score)[estimated.sum() :]).sum()
        )

    def drift_tests(self, spark: SparkSession) -> DataFrame:
        """Return `df`, `chi_square` and `p_value` for each term and for the global test. Constant terms are not tested."""
        term_masks = dict(zip(self.fit.terms, np.diag(self.varies)))
        rows = []
        for term, mask in (term_masks | {ALL_TERMS: self.varies}).items():
            dof = int(mask.sum())
            statistic = self.drift_statistic(mask)
            p_value = None if statistic is None else chi_square_p_value(statistic, dof)
            rows.append(
                {"term": term, "df": dof, "chi_square": statistic, "p_value": p_value}
            )
        return create_small_dataframe(
            spark, rows, "term string, df int, chi_square double, p_value double"
        )

    def residual_table(self, spark: SparkSession) -> DataFrame:
        """Return the Schoenfeld `residual` per event day and term, summed over that day's events.

        `local_beta` is the coefficient implied by that day alone. Plot it against time to see how the effect varies.
        """
        fit = self.fit
        covariance = fit.covariance * np.outer(fit.estimated, fit.estimated)
        local_betas = (
            fit.coefficients
            + self.n_events.sum()
            * (self.residuals / self.n_events[:, None])
            @ covariance
        )
        by_day = zip(
            self.days,
            self.n_events,
            self.residuals,
            np.where(fit.estimated, local_betas, np.nan),
        )
        rows = (
            {
                "day": day,
                "term": term,
                "n_events": int(n_events),
                "residual": residual,
                "local_beta": beta,
            }
            for day, n_events, residuals, betas in by_day
            for term, residual, beta in zip(fit.terms, residuals, betas)
        )
        return create_small_dataframe(
            spark,
            rows,
            "day int, term string, n_events long, residual double, local_beta double",
        )


def diagnose(intervals: DataFrame, covariates: Mapping[str, str]) -> Diagnostics:
    """Fit a single model as in `fit_cox` and decompose its score and information by event day."""
    aggregates = DailyCountAggregates(
        prepend_labels(intervals.drop("model"), model="tested"), covariates, ["tested"]
    )
    problem = CoxProblem(aggregates.unweighted[0])

    def compute_sums(beta: np.ndarray) -> DailySums:
        return aggregates.sums({0: problem.centred(beta)})[0]

    fit = maximise(
        lambda beta: problem.evaluate(beta, compute_sums(beta)), aggregates.terms
    )
    fit.report_if_unconverged("the Cox model under diagnosis")
    return _build_diagnostics(fit, problem, compute_sums)


def diagnose_fine_gray(
    intervals: DataFrame, covariates: Mapping[str, str], competes: str
) -> Diagnostics:
    """Compute diagnostics for the `fit_fine_gray` model. Like its confidence limits, they treat censoring weights as known."""
    model = CompetingRisks(intervals, covariates, competes)
    return _build_diagnostics(model.fit().fit, model.problem, model.sums)


def _build_diagnostics(
    fit: Fit, problem: CoxProblem, compute_sums: Callable[[np.ndarray], DailySums]
) -> Diagnostics:
    n_terms = len(fit.terms)
    daily_evaluations = problem.evaluate_by_day(
        fit.coefficients, compute_sums(fit.coefficients)
    )
    totals = at_risk(compute_sums(np.zeros(n_terms)).moments.sum(axis=0))[1:].sum(
        axis=0
    )
    return Diagnostics(
        fit=fit,
        varies=np.diag(totals)[1:] * totals[0, 0] > (1 + 1e-13) * totals[0, 1:] ** 2,
        days=problem.event_days,
        n_events=problem.n_events,
        residuals=np.reshape(
            [evaluation.score for evaluation in daily_evaluations], (-1, n_terms)
        ),
        information=np.reshape(
            [evaluation.information for evaluation in daily_evaluations],
            (-1, n_terms, n_terms),
        ),
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square probability, using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    powers = (i / 2 for i in range(dof % 2, dof, 2))
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(series + dof % 2 * math.erfc(math.sqrt(half_statistic)), 1.0)
