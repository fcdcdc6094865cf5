"""Regression on the cumulative incidence of an outcome with death as a competing risk (Fine and Gray, JASA 1999).

This is a Cox model with extended risk sets. A member who dies on day d stays in the risk set on every later day t
with weight G(t) / G(d), the probability of remaining uncensored in between. The weight factorises into a term for
t and a term for d, so deceased members need not be exploded into one row per later day. They are aggregated by day
of death, in the same pass as all other members, and carried forward with a cumulative sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import aggregate_rows
from cohortline.models.cox import CoxFit, CoxProblem, DailyCountAggregates, DailySums
from cohortline.models.newton import Evaluation, maximise
from cohortline.models.partial_likelihood import at_risk
from cohortline.models.terms import linear_predictor

_FOLLOWED, _DEAD = range(2)


@dataclass(frozen=True)
class FineGrayFit(CoxFit):
    """A fitted subdistribution hazard model, with the number of competing events."""

    n_competing: int


def fit_fine_gray(
    intervals: DataFrame, covariates: Mapping[str, str], competes: str
) -> FineGrayFit:
    """Fit a Fine-Gray model with Efron's method for ties. The covariance treats the censoring weights as known.

    Args:
        intervals: As for `fit_cox`. Each member's intervals must be contiguous from day 0.
        covariates: SQL expression for each term. Deceased members keep the values of their last interval.
        competes: SQL predicate that is true for an interval ending in the competing event.
    """
    return CompetingRisks(intervals, covariates, competes).fit()


class CompetingRisks:
    """Fine-Gray risk sets, materialized once and reused by all passes. Arguments are as for `fit_fine_gray`.

    Attributes:
        n_followed: Number of members still under follow-up, by day.
        n_censored: Number of members who exit with neither event, by day.
        uncensored: G by day: the Kaplan-Meier probability of not being censored on any earlier day.
    """

    def __init__(
        self, intervals: DataFrame, covariates: Mapping[str, str], competes: str
    ) -> None:
        labels = F.expr(
            f"explode(if({competes}, array('followed', 'dead'), array('followed')))"
        )
        model_input = intervals.withColumn("model", labels).withColumn(
            "start_day", F.expr("if(model = 'dead', 0, start_day)")
        )
        self._cells = DailyCountAggregates(
            model_input, covariates, ["followed", "dead"]
        )
        self.problem = CoxProblem(self._cells.unweighted[_FOLLOWED])
        exits, deaths = (
            self._cells.unweighted[group].moments[:, :, 0, 0]
            for group in (_FOLLOWED, _DEAD)
        )
        self._n_competing = int(deaths.sum())
        self.n_followed = at_risk(exits.sum(axis=0))
        self.n_censored = exits[0] - _pad_days(deaths[0], exits.shape[1])
        daily_uncensored_prob = 1 - self.n_censored / np.maximum(self.n_followed, 1)
        self.uncensored = np.concatenate([[1], np.cumprod(daily_uncensored_prob)[:-1]])

    def sums(self, beta: np.ndarray) -> SubdistributionSums:
        """Compute the daily sums for the centred linear predictor in a single pass."""
        sums = self._cells.sums(
            dict.fromkeys((_FOLLOWED, _DEAD), self.problem.centred(beta))
        )
        return SubdistributionSums(
            sums[_FOLLOWED].moments,
            sums[_FOLLOWED].log_scales,
            sums[_DEAD],
            self.uncensored,
        )

    def fit(self) -> FineGrayFit:
        """Fit the model by maximising the partial likelihood."""
        fit = maximise(
            lambda beta: self.problem.evaluate(beta, self.sums(beta)), self._cells.terms
        )
        fit.report_if_unconverged("the competing-risks model")
        return FineGrayFit(
            **vars(self.problem.describe(fit)), n_competing=self._n_competing
        )


def compute_standardised_incidence(
    members: DataFrame,
    model: CoxFit,
    covariates: Mapping[str, str],
    horizons: Sequence[int],
) -> DataFrame:
    """Compute the mean predicted cumulative incidence at each horizon, with `exposed` set to 0 and to 1 for all members.

    Both means cover the same members, so their difference is adjusted for the model's confounders. Values are
    percentages, or null if the exposure has no estimate. The incidence is constant after the last event.
    """
    coefficients = dict(zip(model.fit.terms, model.fit.coefficients))
    has_estimate = model.fit.estimate("exposed")["beta"] is not None

    def mean_risk_expr(days: int, exposed: int) -> str:
        log_baseline = model.log_cumulative_hazard[model.event_days <= days].max(
            initial=-np.inf
        )
        log_score = linear_predictor(
            {**covariates, "exposed": str(exposed)}, coefficients
        )
        return f"if({has_estimate}, 100 * avg(abs(expm1(-exp(double('{log_baseline}') + {log_score})))), NULL)"

    rows = (
        {
            "horizon_days": str(days),
            "n_members": "count(*)",
            "unexposed_pct": mean_risk_expr(days, 0),
            "exposed_pct": mean_risk_expr(days, 1),
        }
        for days in sorted(set(horizons))
    )
    return aggregate_rows(members, rows).selectExpr(
        "*",
        "unexposed_pct - exposed_pct AS prevented_pct",
        "if(unexposed_pct > exposed_pct, 100 / (unexposed_pct - exposed_pct), NULL) AS number_needed",
    )


@dataclass(frozen=True)
class SubdistributionSums(DailySums):
    """Daily sums for members under follow-up, with risk sets extended to those who died on an earlier day."""

    dead: DailySums
    uncensored: np.ndarray

    def at_risk(self) -> tuple[np.ndarray, np.ndarray]:
        parts = super().at_risk(), self.died_earlier()
        scales = np.maximum(parts[0][1], parts[1][1])
        with np.errstate(invalid="ignore"):
            return (
                sum(
                    sums * np.nan_to_num(np.exp(part_scales - scales))[:, None, None]
                    for sums, part_scales in parts
                ),
                scales,
            )

    def died_earlier(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted risk-set sums and log scales for members who died on an earlier day.

        They enter the day after death and never exit, which is an ordinary risk set with time reversed.
        """
        n_days = len(self.uncensored)
        uncensored = self.uncensored[:, None, None]
        entry_moments = np.insert(
            _pad_days(self.dead.moments[0], n_days) / uncensored, 0, 0, axis=0
        )
        log_scales = np.insert(
            _pad_days(self.dead.log_scales[0], n_days, -np.inf), 0, -np.inf
        )
        sums, scales = DailySums(
            entry_moments[None, ::-1], log_scales[None, ::-1]
        ).at_risk()
        return sums[:0:-1] * uncensored, scales[:0:-1]


def _pad_days(
    daily_values: np.ndarray, n_days: int, fill_value: float = 0
) -> np.ndarray:
    return np.concatenate(
        [
            daily_values,
            np.full((n_days - len(daily_values), *daily_values.shape[1:]), fill_value),
        ]
    )
