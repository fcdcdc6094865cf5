"""Conditional Poisson regression: the case series with any number of terms (Whitaker et al., Stat Med 2006).

Conditional on a member's event count, events are distributed over their cells in proportion to days times rate
ratio, so no per-member intercept is needed. The cells are materialized once, with one row per member. Each Newton
step scans them and shuffles only one set of partial sums per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import aggregate_rows
from cohortline.models.newton import Evaluation, Fit, maximise
from cohortline.models.terms import build_coefficient_table, hazard_ratio_columns
from cohortline.session import register_pickle_by_value, estimate_num_partitions
from cohortline.sources.scratch import materialize

register_pickle_by_value(__name__)


def fit_conditional_poisson(cells: DataFrame, covariates: Mapping[str, str]) -> Fit:
    """Fit log rate ratios to `cells` of `member_id`, `days` and `events`. The date range bounds the cells per member.

    `covariates` maps each term to its SQL expression. Cells with a null covariate or no days are excluded, and a
    term that is constant within every member with events is dropped. `cells` is counted first to choose the number
    of partitions, so materialize it if it is expensive to compute.
    """
    covariates_sql = ", ".join(
        f"double({expression})" for expression in covariates.values()
    )
    cases = materialize(
        cells.repartition(
            estimate_num_partitions(cells.sparkSession, cells.count()), "member_id"
        )
        .selectExpr(
            "member_id",
            "double(days) AS days",
            "double(events) AS events",
            f"array({covariates_sql}) AS x",
        )
        .filter("days > 0 AND events >= 0 AND NOT exists(x, value -> value IS NULL)")
        .groupBy("member_id")
        .agg(
            F.expr("collect_list(struct(days, events, x)) AS cells"),
            F.expr("sum(events) AS n_events"),
        )
        .filter("n_events > 0")
        .select("cells"),
        "case-cells",
    )
    n_terms = len(covariates)

    def evaluate(beta: np.ndarray) -> Evaluation:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (_compute_likelihood_terms(batch["cells"], beta) for batch in batches),
                np.zeros(1 + n_terms + n_terms**2),
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        sums = np.zeros(1 + n_terms + n_terms**2)
        partial_sums = cases.mapInArrow(sum_partition, "place long, value double")
        for index, value in partial_sums.groupBy("place").sum("value").collect():
            sums[index] = value
        return Evaluation(
            sums[0],
            sums[1 : 1 + n_terms],
            sums[1 + n_terms :].reshape(n_terms, n_terms),
        )

    fit = maximise(evaluate, list(covariates))
    fit.report_if_unconverged("the case series")
    return fit


def period_rate_ratios(cells: DataFrame, periods: list[str]) -> DataFrame:
    """Estimate rate ratios for each period against baseline, each quarter against the first, and the yearly trend.

    Age and calendar time are collinear within a member, so the yearly trend captures both.

    Args:
        cells: The output of `risk_periods.aggregate_time_by_period`.

    Returns:
        Per `term`: the `n_days` and `n_events` that it applies to, and the `rate_ratio` with its 95% Wald limits
        `rr_lci` and `rr_uci`. The ratio and its limits are null for a term without a finite estimate.
    """
    cells = materialize(cells, "period-cells")
    indicators = {name: f"period = {name!r}" for name in periods}
    indicators |= {f"quarter_{n}": f"quarter = {n}" for n in (2, 3, 4)}
    fit = fit_conditional_poisson(cells, indicators | {"per_year": "year"})

    def build_total_exprs(term: str, condition: str) -> dict[str, str]:
        sums = {
            f"n_{name}": f"coalesce(sum({name}) FILTER (WHERE {condition}), 0)"
            for name in ("days", "events")
        }
        return {"term": repr(term), **sums}

    ratios = build_coefficient_table(cells.sparkSession, fit).withColumns(
        hazard_ratio_columns()
    )
    return aggregate_rows(
        cells,
        (
            build_total_exprs(*term)
            for term in (indicators | {"per_year": "true"}).items()
        ),
    ).join(
        ratios.selectExpr(
            "term", "hr AS rate_ratio", "hr_lci AS rr_lci", "hr_uci AS rr_uci"
        ),
        "term",
    )


def _compute_likelihood_terms(cases: pa.ListArray, beta: np.ndarray) -> np.ndarray:
    """Return the log-likelihood, score and information for a batch of members, concatenated into a flat array."""
    cells = cases.flatten()
    case_idx = pc.list_parent_indices(cases).to_numpy()
    starts = np.flatnonzero(np.diff(case_idx, prepend=-1))
    days, events = (cells.field(name).to_numpy() for name in ("days", "events"))
    x = cells.field("x").flatten().to_numpy().reshape(len(case_idx), len(beta))
    # Subtract each member's first cell so that a term that is constant within the member is exactly zero.
    x = x - x[starts][case_idx]
    log_probs = np.log(days) + x @ beta
    log_probs -= np.logaddexp.reduceat(log_probs, starts)[case_idx]
    probs = np.exp(log_probs)
    x -= np.add.reduceat(probs[:, None] * x, starts)[case_idx]
    expected = np.add.reduceat(events, starts)[case_idx] * probs
    return np.concatenate(
        [[events @ log_probs], events @ x, (x.T * expected @ x).ravel()]
    )
