"""Cox regression on person-time intervals, with any number of covariates and several models at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.models.newton import Evaluation, Fit, maximise_batch
from cohortline.models.partial_likelihood import at_risk, partial_likelihood
from cohortline.models.terms import array_literal
from cohortline.session import run_concurrently, estimate_num_partitions
from cohortline.sources.scratch import materialize

# Risk score sums are stored as a mantissa and a log scale that is a multiple of this step, so that they cannot
# overflow or underflow a double, even when a member's covariates are extreme outliers.
_LOG_SCALE_STEP = 100


@dataclass(frozen=True)
class CoxFit:
    """A fitted Cox model with summary totals of its input intervals.

    Attributes:
        events_by_term: Each covariate summed over the events; for an indicator, its group's events.
        days_by_term: Each covariate summed over all person-days; for an indicator, its group's days.
        event_days: The days with events, in ascending order.
        log_cumulative_hazard: The log of the Breslow baseline estimate on those days, with all covariates at zero.
    """

    fit: Fit
    n_events: int
    events_by_term: Mapping[str, float]
    days_by_term: Mapping[str, float]
    event_days: np.ndarray
    log_cumulative_hazard: np.ndarray


@dataclass(frozen=True)
class DailySums:
    """One model's daily sums of risk score * z z' with z = (1, covariates), stored as `moments` * exp(`log_scales`).

    On the first axis, index 0 holds censored exits minus entries, and index 1 holds events.
    """

    moments: np.ndarray
    log_scales: np.ndarray

    def at_risk(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each day's risk set sums and their log scale, which is the maximum over that day and all later days."""
        scales = np.maximum.accumulate(self.log_scales.max(axis=0)[::-1])[::-1]
        with np.errstate(invalid="ignore"):
            risk = (
                self.moments
                * np.nan_to_num(np.exp(self.log_scales - scales))[:, :, None, None]
            ).sum(axis=0)
        bounds = [0, *(np.flatnonzero(scales[1:] != scales[:-1]) + 1), len(scales)]
        for start, stop in reversed(list(pairwise(bounds))):
            tail_sum = (
                risk[stop] * np.exp(scales[stop] - scales[start])
                if stop < len(scales)
                else 0
            )
            risk[start:stop] = at_risk(risk[start:stop]) + tail_sum
        return risk, scales


def fit_cox(
    intervals: DataFrame,
    covariates: Mapping[str, str],
    models: Sequence[str],
    n_intervals: int | None = None,
) -> dict[str, CoxFit]:
    """Fit one unpenalised model, with Efron's method for ties, per name in the `model` column of `intervals`.

    `covariates` maps each term to its SQL expression; rows with a null covariate are dropped. A row is at risk
    over (`start_day`, `stop_day`]. Intervals are first counted per day and covariate pattern. Each Newton
    step is then one aggregation of those counts, which returns at most two rows per model and day.
    When many models multiply the rows, pass the approximate row count as `n_intervals` to size the partitions.
    """
    aggregates = DailyCountAggregates(intervals, covariates, models, n_intervals)
    problems = [
        CoxProblem(aggregates.unweighted[model]) for model in range(len(models))
    ]

    def evaluate(betas: Mapping[int, np.ndarray]) -> dict[int, Evaluation]:
        sums = aggregates.sums(
            {model: problems[model].centred(beta) for model, beta in betas.items()}
        )
        return {
            model: problems[model].evaluate(beta, sums[model])
            for model, beta in betas.items()
        }

    fits = maximise_batch(evaluate, aggregates.terms, len(models))
    for name, fit in zip(models, fits):
        fit.report_if_unconverged(f"Cox model '{name}'")
    return {
        name: problem.describe(fit)
        for name, problem, fit in zip(models, problems, fits)
    }


class DailyCountAggregates:
    """Interval counts per model, day and covariate pattern, materialized once and reused by every pass."""

    def __init__(
        self,
        intervals: DataFrame,
        covariates: Mapping[str, str],
        models: Sequence[str],
        n_intervals: int | None = None,
    ) -> None:
        self.terms = list(covariates)
        self._cells = materialize(
            _aggregate_daily_counts(intervals, covariates, models, n_intervals),
            "cox-cells",
        )
        zero_predictors = dict.fromkeys(
            range(len(models)), np.zeros(len(self.terms) + 1)
        )
        self.unweighted, self._largest = run_concurrently(
            intervals.sparkSession,
            lambda: _compute_daily_sums(
                self._cells, self.terms, zero_predictors, scaled=False
            ),
            self._cells.selectExpr(
                "1D", *(f"coalesce(max(abs(`{term}`)), 0)" for term in self.terms)
            ).first,
        )

    def sums(self, predictors: Mapping[int, np.ndarray]) -> dict[int, DailySums]:
        """Compute all daily sums in one pass, keyed by model index. Models without a predictor get unweighted sums."""
        nonzero_predictors = {
            model: predictor
            for model, predictor in predictors.items()
            if predictor.any()
        }
        scaled = any(
            np.abs(predictor) @ self._largest > _LOG_SCALE_STEP
            for predictor in nonzero_predictors.values()
        )
        return self.unweighted | (
            _compute_daily_sums(self._cells, self.terms, nonzero_predictors, scaled)
            if nonzero_predictors
            else {}
        )


def _aggregate_daily_counts(
    intervals: DataFrame,
    covariates: Mapping[str, str],
    models: Sequence[str],
    n_intervals: int | None,
) -> DataFrame:
    """Count events and, separately, censored exits minus entries, per model, day and covariate pattern."""
    endpoints = (
        intervals.withColumn(
            "model",
            F.array_position(F.lit(list(models)), F.col("model")).cast("int") - 1,
        )
        .selectExpr(
            "model",
            "stack(2, stop_day, event = 1, 1, start_day, false, -1) AS (day, is_event, n)",
            *(
                f"double({expression}) AS `{term}`"
                for term, expression in covariates.items()
            ),
        )
        .filter("model >= 0 AND day > 0")
        .dropna()
    )
    if n_intervals:
        endpoints = endpoints.repartition(
            estimate_num_partitions(intervals.sparkSession, n_intervals), "model", "day"
        )
    return (
        endpoints.groupBy("model", "day", "is_event", *covariates)
        .agg(F.expr("sum(n) AS n"))
        .filter("n <> 0")
    )


def _compute_daily_sums(
    daily_counts: DataFrame,
    terms: Sequence[str],
    predictors: Mapping[int, np.ndarray],
    scaled: bool,
) -> dict[int, DailySums]:
    """Compute each model's `DailySums` in one pass. A predictor holds a model's intercept and coefficients.

    If `scaled` is false, all log scales are 0, which avoids a shuffle when no risk score can overflow or underflow.
    """
    z = ["1", *(f"`{term}`" for term in terms)]
    upper = np.triu_indices(len(z))
    beta_map_entries = ", ".join(
        f"{model}, {array_literal(beta)}" for model, beta in predictors.items()
    )
    log_score = " + ".join(f"beta[{i}] * {value}" for i, value in enumerate(z))
    moments = ", ".join(f"sum(score * {z[i]} * {z[j]})" for i, j in zip(*upper))
    rescaled_moments = ", ".join(
        f"sum(factor * moments[{index}])" for index in range(len(upper[0]))
    )
    sums = (
        daily_counts.selectExpr("*", f"map({beta_map_entries})[model] AS beta")
        .filter("beta IS NOT NULL")
        .selectExpr("*", f"{log_score} AS log_score")
        .withColumn(
            "log_scale",
            (
                _LOG_SCALE_STEP * F.rint(F.col("log_score") / _LOG_SCALE_STEP)
                if scaled
                else F.lit(0.0)
            ),
        )
        .selectExpr("*", "n * exp(log_score - log_scale) AS score")
        .groupBy("model", "day", "is_event", "log_scale")
        .agg(F.expr(f"array({moments}) AS moments"))
    )
    if scaled:
        sums = (
            sums.selectExpr(
                "*",
                "exp(log_scale - max(log_scale) OVER (PARTITION BY model, day, is_event)) AS factor",
            )
            .groupBy("model", "day", "is_event")
            .agg(
                F.expr(f"array({rescaled_moments}) AS moments"),
                F.expr("max(log_scale) AS log_scale"),
            )
        )
    table = sums.toArrow()
    models, days, is_event, scales = (
        table[name].to_numpy() for name in ("model", "day", "is_event", "log_scale")
    )
    packed = (
        table["moments"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(days), len(upper[0]))
    )
    matrices = np.empty((len(days), len(z), len(z)))
    matrices[:, upper[0], upper[1]] = matrices[:, upper[1], upper[0]] = packed

    def build_daily_sums(model: int) -> DailySums:
        mask = models == model
        sums = np.zeros((2, days[mask].max(initial=0) + 1, len(z), len(z)))
        log_scales = np.full(sums.shape[:2], -np.inf)
        indices = (is_event[mask].astype(int), days[mask])
        sums[indices], log_scales[indices] = matrices[mask], scales[mask]
        return DailySums(sums, log_scales)

    return {model: build_daily_sums(model) for model in predictors}


class CoxProblem:
    """One model's statistics that are constant across Newton steps, precomputed from its unweighted sums."""

    def __init__(self, unweighted: DailySums) -> None:
        events = unweighted.moments[1]
        net_exits = unweighted.moments.sum(axis=0)
        self.event_days = np.flatnonzero(events[:, 0, 0])
        self.n_events = events[self.event_days, 0, 0]
        self.event_covariates = events[self.event_days, 0, 1:]
        self.covariate_days = np.arange(len(net_exits)) @ net_exits[:, 0, 1:]
        # Centre on the median, because one catch-all account with millions of claims would skew the mean.
        daily_means = self.event_covariates / self.n_events[:, None]
        self.centre = (
            np.median(daily_means, axis=0)
            if len(daily_means)
            else 0 * self.covariate_days
        )
        self.log_risk_totals = np.zeros(len(self.event_days))

    def centred(self, beta: np.ndarray) -> np.ndarray:
        """Return the predictor centred so that typical covariates have risk score 1 and most sums need no scaling."""
        return np.concatenate([[-beta @ self.centre], beta])

    def evaluate(self, beta: np.ndarray, sums: DailySums) -> Evaluation:
        """Evaluate the partial likelihood from sums computed with the `centred` predictor."""
        risk, events, scales = self.on_event_days(sums)
        with np.errstate(all="ignore"):
            self.log_risk_totals = np.log(risk[:, 0, 0]) + scales
        # Skip days where a single event accounts for all of the risk: it has probability 1 and adds only rounding error.
        is_informative = (self.n_events > 1) | (events[:, 0, 0] != risk[:, 0, 0])
        n_events = self.n_events[is_informative]
        covariates = self.event_covariates[is_informative].sum(axis=0)
        result = partial_likelihood(
            beta, covariates, n_events, risk[is_informative], events[is_informative]
        )
        return result._replace(
            log_likelihood=result.log_likelihood
            - n_events @ (scales[is_informative] + beta @ self.centre)
        )

    def evaluate_by_day(self, beta: np.ndarray, sums: DailySums) -> list[Evaluation]:
        """Return each event day's contribution to the score and the information."""
        risk, events, _ = self.on_event_days(sums)
        by_day = zip(
            self.event_covariates,
            self.n_events[:, None],
            risk[:, None],
            events[:, None],
        )
        return [partial_likelihood(beta, *day) for day in by_day]

    def on_event_days(
        self, sums: DailySums
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        risk, scales = (by_day[self.event_days] for by_day in sums.at_risk())
        # Add an epsilon so that events with a negligible share of the risk do not underflow and their mean stays defined.
        factors = np.exp(sums.log_scales[1, self.event_days] - scales) + 1e-200
        return risk, sums.moments[1, self.event_days] * factors[:, None, None], scales

    def describe(self, fit: Fit) -> CoxFit:
        """Build a `CoxFit` with the totals and the baseline hazard from the most recent evaluation."""
        with np.errstate(all="ignore"):
            centred_log_hazard = np.logaddexp.accumulate(
                np.log(self.n_events) - self.log_risk_totals
            )
        return CoxFit(
            fit=fit,
            n_events=int(self.n_events.sum()),
            events_by_term=dict(zip(fit.terms, self.event_covariates.sum(axis=0))),
            days_by_term=dict(zip(fit.terms, self.covariate_days)),
            event_days=self.event_days,
            log_cumulative_hazard=centred_log_hazard - fit.coefficients @ self.centre,
        )
