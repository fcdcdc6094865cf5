"""Self-controlled case series (Farrington, Biometrics 1995), fitted for any number of drugs in one pass.

Conditional on a member's event count, each event falls in their `a` risk days rather than their `b` control days
with probability r a / (r a + b). Differences in baseline rate between members cancel out.

That probability is the logistic function of log r + log(a / b), so a member enters the likelihood only through that
offset. Spark aggregates the events into narrow offset bins, with their low-order moments about the bin centre.
A Taylor expansion about the centres then gives the likelihood to within rounding error. A drug has at most about a
thousand bins regardless of its number of cases, and is fitted within a single task without another pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.polynomial import polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline import errors
from cohortline.functions.measures import Z_95
from cohortline.models import newton
from cohortline.models.newton import Evaluation, maximise
from cohortline.session import register_pickle_by_value

register_pickle_by_value(__name__, errors.__name__, newton.__name__)

TOTAL_COLUMNS = ("risk_days", "control_days", "risk_events", "control_events")

_BINS_PER_UNIT = 64
_NUM_MOMENTS = 6


def fit_case_series(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `n_cases`, summed `TOTAL_COLUMNS`, and `rate_ratio` with 95% Wald limits `rr_lci` and `rr_uci` per group.

    `cases` has one row per group and member, with the `TOTAL_COLUMNS`; `risk_days` and `control_days` must both be
    positive. The ratio and its limits are null if a group has no risk events or no control events.
    """
    offset = "ln(risk_days / control_days)"
    moments = (
        f"sum((risk_events + control_events) * pow({offset} - centre, {power}))"
        for power in range(_NUM_MOMENTS)
    )
    bins = (
        cases.withColumn(
            "centre", F.expr(f"rint({_BINS_PER_UNIT} * {offset}) / {_BINS_PER_UNIT}")
        )
        .groupBy(*by, "centre")
        .agg(
            F.expr("count(*) AS n_cases"),
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
            F.expr(f"array({', '.join(moments)}) AS moments"),
        )
    )
    output_template = bins.selectExpr(
        *by,
        "n_cases",
        *TOTAL_COLUMNS,
        "double(NULL) AS beta",
        "double(NULL) AS std_error",
    )

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("centre")
        totals = {
            name: group[name].to_numpy().sum() for name in ("n_cases", *TOTAL_COLUMNS)
        }
        estimate = dict.fromkeys(["beta", "std_error"])
        if totals["risk_events"] and totals["control_events"]:
            estimate = _estimate_rate_ratio(
                group["centre"].to_numpy(),
                np.array(group["moments"].to_pylist()),
                totals["risk_events"],
            )
        return pa.table(
            {name: group[name][:1] for name in by}
            | {name: [total] for name, total in totals.items()}
            | {
                name: pa.array([value], pa.float64())
                for name, value in estimate.items()
            }
        )

    return (
        bins.groupBy(*by)
        .applyInArrow(fit_group, output_template.schema.toNullable())
        .selectExpr(
            "* EXCEPT (beta, std_error)",
            "exp(beta) AS rate_ratio",
            f"exp(beta - {Z_95}D * std_error) AS rr_lci",
            f"exp(beta + {Z_95}D * std_error) AS rr_uci",
        )
    )


def _logistic_derivatives(n_orders: int) -> np.ndarray:
    """Return the logistic function p and its derivatives as polynomial coefficients in p, one column per order."""
    columns = [np.array([0.0, 1.0])]
    while len(columns) < n_orders:
        columns.append(polynomial.polymul(polynomial.polyder(columns[-1]), [0, 1, -1]))
    return np.column_stack(
        [np.pad(column, (0, n_orders + 1 - len(column))) for column in columns]
    )


_LOGISTIC_DERIVATIVES = _logistic_derivatives(_NUM_MOMENTS + 1)


def _estimate_rate_ratio(
    centres: np.ndarray, moments: np.ndarray, risk_events: int
) -> dict[str, float]:
    """Maximise `risk_events` * beta - the sum over events of log(1 + exp(beta + offset))."""
    weights = (moments / [math.factorial(power) for power in range(_NUM_MOMENTS)]).T

    def evaluate(beta: np.ndarray) -> Evaluation:
        softplus = np.logaddexp(0, beta + centres)
        derivatives = np.vstack(
            [softplus, polynomial.polyval(-np.expm1(-softplus), _LOGISTIC_DERIVATIVES)]
        )
        total, expected, variance = (
            np.sum(weights * derivatives[order : order + _NUM_MOMENTS])
            for order in range(3)
        )
        return Evaluation(
            risk_events * beta[0] - total,
            np.array([risk_events - expected]),
            np.array([[variance]]),
        )

    beta = maximise(evaluate, ["at_risk"]).coefficients
    return {"beta": beta.item(), "std_error": evaluate(beta).information.item() ** -0.5}
