"""Cox models whose only term is `exposed`.

These models need only the daily counts of the two exposure groups, so a single aggregation is reused for
every Newton step, and hundreds of models can be fitted in one job.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cohortline import errors
from cohortline.models import newton, partial_likelihood
from cohortline.models.cox import CoxFit
from cohortline.models.newton import Fit, maximise
from cohortline.models.partial_likelihood import at_risk, two_group_likelihood

# These modules run inside tasks. Pickle them by value so that they need not be installed on the executors.
for _module in (errors, newton, partial_likelihood, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_RESULT_SCHEMA = pa.schema(
    {
        "n_members": pa.int64(),
        "person_days": pa.int64(),
        "events_exposed": pa.int64(),
        "events_unexposed": pa.int64(),
        "beta": pa.float64(),
        "std_error": pa.float64(),
    }
)
COUNT_COLUMNS = [field.name for field in _RESULT_SCHEMA if field.type == pa.int64()]


def _aggregate_daily_counts(
    intervals: DataFrame, by: Sequence[str], weight: str
) -> DataFrame:
    """Aggregate weighted counts of entries, exits and events per model, day and exposure group."""
    return (
        intervals.selectExpr(
            *by,
            "exposed",
            f"double({weight}) AS w",
            "stack(2, stop_day, true, int(event), start_day, false, 0) AS (day, ends, event)",
        )
        .groupBy(*by, "day", "exposed")
        .agg(
            F.expr("sum(if(ends, 0, w)) AS entering"),
            F.expr("sum(if(ends, w, 0)) AS ending"),
            F.expr("sum(event * w) AS events"),
            F.expr("sum(if(ends, w * w, 0)) AS ending_squares"),
            F.expr("sum(event * w * w) AS event_squares"),
        )
    )


def _to_daily_array(counts: pa.Table, column: str) -> np.ndarray:
    """Pivot a column from `_aggregate_daily_counts` into an array with a row per day and a column per group."""
    days = counts["day"].to_numpy()
    values = np.zeros((days.max(initial=0) + 1, 2))
    values[days, counts["exposed"].to_numpy()] = counts[column].to_numpy()
    return values


def _fit_one_model(key: tuple[pa.Scalar, ...], counts: pa.Table) -> pa.Table:
    entries, exits, events = (
        _to_daily_array(counts, name) for name in ("entering", "ending", "events")
    )
    risk = at_risk(exits - entries)
    events_unexposed, events_exposed = events.sum(axis=0)
    result = {
        "n_members": int(entries[0].sum()),
        "person_days": int(risk.sum()),
        "events_exposed": int(events_exposed),
        "events_unexposed": int(events_unexposed),
    }
    if events_exposed and events_unexposed:
        fit = maximise(
            lambda beta: two_group_likelihood(beta, risk, events), ["exposed"]
        )
        result |= fit.estimate("exposed")
    table = pa.Table.from_pylist([result], _RESULT_SCHEMA)
    for name in counts.column_names[: len(key)]:
        table = table.append_column(name, counts[name][:1])
    return table


def fit_per_group(
    intervals: DataFrame, by: Sequence[str], frequency_weight: str = "1"
) -> DataFrame:
    """Fit a separate model to each group of intervals, using Efron's method for ties.

    Each task receives a group's daily counts, never member-level rows. Returns the `by` columns with
    `n_members` (those followed from day 0), `person_days`, the event counts of both exposure groups, and
    `beta` and `std_error`, which are null if there is no finite maximum. Each row counts `frequency_weight` times.
    """
    counts = _aggregate_daily_counts(intervals, by, frequency_weight).drop(
        "ending_squares", "event_squares"
    )
    schema = StructType(
        [*counts.select(*by).schema, *from_arrow_schema(_RESULT_SCHEMA)]
    )
    return counts.groupBy(*by).applyInArrow(_fit_one_model, schema)


def fit_crude(intervals: DataFrame, models: Sequence[str]) -> dict[str, CoxFit]:
    """Fit a crude model per name in the `model` column from a single aggregation, using Efron's method for ties."""
    counts = _aggregate_daily_counts(intervals, ["model"], "1").toArrow()

    def fit_model(model: str) -> CoxFit:
        model_counts = counts.filter(pc.field("model") == model)
        entries, exits, events = (
            _to_daily_array(model_counts, name)
            for name in ("entering", "ending", "events")
        )
        risk = at_risk(exits - entries)
        event_days = np.flatnonzero(events.sum(axis=1))
        fit = maximise(
            lambda beta: two_group_likelihood(beta, risk, events), ["exposed"]
        )
        fit.report_if_unconverged(f"crude Cox model '{model}'")
        hazards = events[event_days].sum(axis=1) / (
            risk[event_days] @ [1, np.exp(fit.coefficients[0])]
        )
        totals = ({"exposed": daily[:, 1].sum()} for daily in (events, risk))
        return CoxFit(
            fit, int(events.sum()), *totals, event_days, np.log(hazards.cumsum())
        )

    return {model: fit_model(model) for model in models}


def fit_weighted(intervals: DataFrame, weight: str) -> Fit:
    """Fit the weighted model with Breslow's method for ties and the sandwich variance of Lin and Wei (1989).

    Every member must have exactly one interval, starting on day 0. Members with the same exposure, exit day
    and event status share a score residual, so the variance can be computed from daily sums of squared weights.
    """
    counts = _aggregate_daily_counts(intervals, [], weight).toArrow()
    exits, events, exit_squares, event_squares = (
        _to_daily_array(counts, name)
        for name in ("ending", "events", "ending_squares", "event_squares")
    )
    risk = at_risk(exits)
    fit = maximise(
        lambda beta: two_group_likelihood(beta, risk, events, efron=False), ["exposed"]
    )
    fit.report_if_unconverged("the weighted Cox model")
    if not fit.converged:
        return fit
    exposure = np.array([0, 1])
    risk_score = np.exp(fit.coefficients[0] * exposure)
    risk_total = (risk @ risk_score)[:, None]
    deviation = exposure - risk[:, 1:] * risk_score[1] / risk_total
    expected = risk_score * np.cumsum(
        deviation * events.sum(axis=1, keepdims=True) / risk_total, axis=0
    )
    squared_residuals = (
        event_squares * (deviation - expected) ** 2
        + (exit_squares - event_squares) * expected**2
    )
    return replace(fit, covariance=fit.covariance**2 * squared_residuals.sum())
