"""Per-member influence (dfbeta) and robust variance for Cox and Fine-Gray models (Lin and Wei, JASA 1989).

A member's influence is the derivative of the coefficients with respect to that member's weight: the inverse
information times their score residual. The residual sums over all days at risk, but each day's contribution is the
member's risk score times quantities that depend only on the day. These are accumulated once into a daily lookup
table, which each interval joins on its start and stop day. This avoids both a range join and refitting the model.

With death as a competing risk, every member also affects the censoring curve that weights deceased members. That
part of the residual (Fine and Gray, JASA 1999) depends only on the member's exit day and exit reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.models.fine_gray import CompetingRisks, SubdistributionSums
from cohortline.models.newton import Fit
from cohortline.models.partial_likelihood import efron_sums


@dataclass(frozen=True)
class Influence:
    """A fitted model with per-member influence measures.

    Attributes:
        members: One row per member with `event`, the model's `expected` event count, and `dfbeta`: for each
            term, the approximate difference between the coefficient with and without that member.
    """

    fit: Fit
    members: DataFrame

    def robust_fit(self, cluster_columns: Sequence[str] = ()) -> Fit:
        """Return the fit with the sandwich covariance, which stays valid under misspecification or estimated weights.

        Members with equal values in `cluster_columns` may be correlated; null is treated as a regular value.
        Without cluster columns, all members are independent. Clusters of any size are pre-aggregated before the shuffle.
        """
        n_terms = len(self.fit.terms)
        dfbetas = self.members
        if cluster_columns:
            sum_exprs = ", ".join(f"sum(dfbeta[{term}])" for term in range(n_terms))
            dfbetas = dfbetas.groupBy(*cluster_columns).agg(
                F.expr(f"array({sum_exprs}) AS dfbeta")
            )
        cross_products = (
            f"coalesce(sum(dfbeta[{i}] * dfbeta[{j}]), 0)"
            for i, j in np.ndindex(n_terms, n_terms)
        )
        return replace(
            self.fit,
            covariance=np.reshape(
                dfbetas.selectExpr(*cross_products).first(), (n_terms, n_terms)
            ),
        )

    def on_term(self, term: str) -> DataFrame:
        """Return each member's `martingale` residual and dfbeta (`shift`) for one term, raw and in standard errors.

        Both shift columns are null if the term has no estimate.
        """
        std_error = F.lit(self.fit.estimate(term)["std_error"]).cast("double")
        shift = F.when(
            std_error.isNotNull(), F.col("dfbeta")[self.fit.terms.index(term)]
        )
        columns = {
            "martingale": F.expr("event - expected"),
            "shift": shift,
            "shift_in_errors": shift / std_error,
        }
        return self.members.withColumns(columns).drop("dfbeta")


def compute_influence(
    intervals: DataFrame,
    covariates: Mapping[str, str],
    competes: str = "false",
    keep: Sequence[str] = (),
) -> Influence:
    """Fit a model with Efron's method for ties and compute the influence of each `member_id`.

    Args:
        intervals: As for `fit_fine_gray`. Scanned twice; rows with a null covariate are dropped.
        competes: SQL predicate that is true for an interval ending in the competing event. Omit it for a Cox model.
        keep: Pass-through columns, which must be constant across a member's intervals.
    """
    risk_sets = CompetingRisks(intervals, covariates, competes)
    fit = risk_sets.fit().fit
    # Safe to broadcast: one row per day of follow-up, regardless of the number of members.
    daily_hazards = F.broadcast(
        intervals.sparkSession.createDataFrame(
            _build_daily_hazard_table(risk_sets, fit.coefficients)
        )
    )
    start_lookup, stop_lookup = (
        daily_hazards.selectExpr(f"day AS {end}_day", f"struct(*) AS {end}")
        for end in ("start", "stop")
    )
    covariate_exprs = ", ".join(f"double({expr})" for expr in covariates.values())
    term_indices = range(len(covariates))

    def dot_product_expr(weights: np.ndarray, exprs: Sequence[str]) -> str:
        return " + ".join(
            f"double('{float(weight)!r}') * {expr}"
            for weight, expr in zip(weights, exprs)
        )

    def score_residual_expr(i: int) -> str:
        event_term = (
            f"x[{i}] - stop.expected_x[{i}] + spared * (x[{i}] - stop.spared_x[{i}])"
        )
        at_risk_term = f"by_stop * (x[{i}] - stop.past_x[{i}]) - by_start * (x[{i}] - start.past_x[{i}])"
        censoring_term = (
            f"stop.staying[{i}] + if(event = 1 OR dies, 0, stop.leaving[{i}])"
        )
        return (
            f"if(event = 1, {event_term}, 0) - ({at_risk_term}) - after_death * (x[{i}] - stop.future_x[{i}])"
            f" + {censoring_term} - start.staying[{i}] - start.leaving[{i}]"
        )

    log_score = dot_product_expr(
        risk_sets.problem.centred(fit.coefficients),
        ["1", *(f"x[{i}]" for i in term_indices)],
    )
    members = (
        intervals.selectExpr(
            f"struct({', '.join(f'`{name}`' for name in ('member_id', *keep))}) AS member",
            *("start_day", "stop_day", "event"),
            f"({competes}) IS TRUE AS dies",
            f"array({covariate_exprs}) AS x",
        )
        .filter(" AND ".join(f"x[{i}] IS NOT NULL" for i in term_indices))
        .join(start_lookup, "start_day")
        .join(stop_lookup, "stop_day")
        .withColumn("log_score", F.expr(log_score))
        .selectExpr(
            "*",
            "exp(log_score + start.log_past) AS by_start",
            "exp(log_score + stop.log_past) AS by_stop",
            "if(event = 1, exp(log_score + stop.log_spared), 0) AS spared",
            "if(dies, exp(log_score + stop.log_future), 0) AS after_death",
        )
        .groupBy("member")
        .agg(
            F.expr("int(sum(event)) AS event"),
            F.expr("sum(by_stop - by_start - spared + after_death) AS expected"),
            *(
                F.expr(f"sum({score_residual_expr(i)}) AS residual_{i}")
                for i in term_indices
            ),
        )
    )
    dfbeta = ", ".join(
        dot_product_expr(row, [f"residual_{i}" for i in term_indices])
        for row in fit.covariance
    )
    return Influence(
        fit,
        members.selectExpr(
            "member.*", "event", "expected", f"array({dfbeta}) AS dfbeta"
        ),
    )


def _build_daily_hazard_table(risk_sets: CompetingRisks, beta: np.ndarray) -> pa.Table:
    """Build the per-`day` lookup table for score residuals: log hazards and their hazard-weighted covariate means.

    `past` is the cumulative hazard up to and including the day, and `future` the censoring-weighted hazard after it.
    Under Efron's method, tied events leave the risk set gradually; `spared` is the part of the day's hazard that
    does not apply to them. `expected_x` is their expected covariate mean under the model.
    """
    sums = risk_sets.sums(beta)
    event_days = risk_sets.problem.event_days
    n_events = risk_sets.problem.n_events
    risk_moments, event_moments, scales = risk_sets.problem.on_event_days(sums)
    n_days = len(risk_sets.uncensored)
    log_uncensored = np.log(risk_sets.uncensored)

    def expand_to_all_days(values: np.ndarray, fill_value: float = 0.0) -> np.ndarray:
        dense = np.full((n_days, *values.shape[1:]), fill_value)
        dense[event_days] = values
        return dense

    with np.errstate(divide="ignore", invalid="ignore"):
        event_share = event_moments[:, 0, 0] / risk_moments[:, 0, 0]
        log_total = np.log(risk_moments[:, 0, 0]) + scales
        _, first_order, second_order = efron_sums(n_events, event_share)
        excess = np.where(n_events > 1, np.maximum(first_order - n_events, 0), 0)
        event_x = _means_from_moments(event_moments)

        def compute_weighted_means(weights: np.ndarray) -> np.ndarray:
            return expand_to_all_days(
                event_x
                + (_means_from_moments(risk_moments) - event_x) * weights[:, None]
            )

        log_hazard = expand_to_all_days(np.log(first_order) - log_total, -np.inf)
        hazard_x = compute_weighted_means(second_order / first_order)
        log_tie_correction = expand_to_all_days(
            np.log(excess / event_share) - log_total, -np.inf
        )
        tie_correction_x = compute_weighted_means(
            np.where(excess > 0, (second_order - first_order) / excess, 0)
        )

    log_past, past_x = _cumulative_log_sum_and_mean(log_hazard, hazard_x)
    log_tail, tail_x = (
        part[::-1]
        for part in _cumulative_log_sum_and_mean(
            (log_hazard + log_uncensored)[::-1], hazard_x[::-1]
        )
    )
    at_risk_effect, censoring_effect = _compute_censoring_effects(
        risk_sets, sums, log_tail - log_uncensored, tail_x
    )
    array_columns = {
        "past_x": past_x,
        "future_x": _lead_one_day(tail_x),
        "spared_x": tie_correction_x,
        "expected_x": compute_weighted_means(first_order / n_events),
        "staying": at_risk_effect,
        "leaving": censoring_effect,
    }
    log_future = _lead_one_day(log_tail, -np.inf) - log_uncensored
    return pa.table(
        {
            "day": np.arange(n_days),
            "log_past": log_past,
            "log_future": log_future,
            "log_spared": log_tie_correction,
        }
        | {name: values.tolist() for name, values in array_columns.items()}
    )


def _compute_censoring_effects(
    risk_sets: CompetingRisks,
    sums: SubdistributionSums,
    log_tail: np.ndarray,
    tail_x: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score effects, via deceased members' weights, of being at risk through each day and censored on it.

    Where one interval continues another, the first counts as censored and the second as an entry, so the two cancel.
    """
    deceased_moments, scales = sums.died_earlier()
    with np.errstate(divide="ignore", invalid="ignore"):
        expected_events = np.exp(np.log(deceased_moments[:, 0, 0]) + scales + log_tail)
        deceased_score = expected_events[:, None] * (
            np.nan_to_num(_means_from_moments(deceased_moments)) - tail_x
        )
    censoring_effect = (
        _lead_one_day(deceased_score)
        / np.maximum(risk_sets.n_followed - risk_sets.n_censored, 1)[:, None]
    )
    censoring_hazard = risk_sets.n_censored / np.maximum(risk_sets.n_followed, 1)
    return (
        -np.cumsum(censoring_effect * censoring_hazard[:, None], axis=0),
        censoring_effect,
    )


def _cumulative_log_sum_and_mean(
    log_weights: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log of the cumulative sum of weights and the cumulative weighted mean of `values`."""
    log_totals = np.logaddexp.accumulate(log_weights)
    means = np.empty_like(values)
    mean = 0.0
    for day, log_weight in enumerate(log_weights):
        if log_weight > -np.inf:
            mean = mean + np.exp(log_weight - log_totals[day]) * (values[day] - mean)
        means[day] = mean
    return log_totals, means


def _means_from_moments(moments: np.ndarray) -> np.ndarray:
    return moments[:, 0, 1:] / moments[:, 0, :1]


def _lead_one_day(daily_values: np.ndarray, fill_value: float = 0.0) -> np.ndarray:
    return np.concatenate(
        [daily_values[1:], np.full_like(daily_values[:1], fill_value)]
    )
