"""Logistic and Poisson regression on counts aggregated by covariate pattern.

These use the Cox model's Newton solver instead of MLlib, so that all of the study's models
drop constant terms and report infinite coefficients in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.models.newton import Evaluation, Fit, maximise
from cohortline.models.terms import array_literal
from cohortline.sources.scratch import materialize


class Family(NamedTuple):
    """A GLM family with canonical link, as SQL expressions of the linear predictor `eta` per trial or unit of time."""

    name: str
    cumulant: str
    mean: str
    variance: str


LOGISTIC = Family(
    "logistic",
    "greatest(eta, 0) + log1p(exp(-abs(eta)))",
    "1 / (1 + exp(-eta))",
    "1 / (2 + 2 * cosh(eta))",
)
POISSON = Family("Poisson", "exp(eta)", "exp(eta)", "exp(eta)")


def fit_glm(
    df: DataFrame,
    family: Family,
    covariates: Mapping[str, str],
    outcome: str,
    size: str = "1",
) -> Fit:
    """Fit an unpenalised GLM. Each Newton step is one aggregation that returns a single row.

    All arguments after `family` are SQL expressions. `outcome` counts the successes in `size` trials, or the
    events in `size` units of time. For an intercept, pass a constant covariate of 1. Rows with nulls are dropped.
    """
    term_columns = [f"`{term}`" for term in covariates]
    patterns = materialize(
        df.selectExpr(
            *(
                f"double({expr}) AS {name}"
                for name, expr in zip(term_columns, covariates.values())
            ),
            f"double({outcome}) AS y",
            f"double({size}) AS n",
        )
        .dropna()
        .groupBy(*term_columns)
        .agg(F.expr("sum(y) AS y"), F.expr("sum(n) AS n")),
        "glm-patterns",
    )
    eta = " + ".join(f"beta[{i}] * {name}" for i, name in enumerate(term_columns))
    upper_indices = np.triu_indices(len(term_columns))
    sum_exprs = [
        "log_likelihood",
        *(f"residual * {name}" for name in term_columns),
        *(
            f"variance * {term_columns[i]} * {term_columns[j]}"
            for i, j in zip(*upper_indices)
        ),
    ]

    def evaluate(beta: np.ndarray) -> Evaluation:
        (totals,) = (
            patterns.selectExpr("*", f"{array_literal(beta)} AS beta")
            .selectExpr("*", f"{eta} AS eta")
            .selectExpr(
                *term_columns,
                f"y * eta - n * ({family.cumulant}) AS log_likelihood",
                f"y - n * ({family.mean}) AS residual",
                f"n * ({family.variance}) AS variance",
            )
            .selectExpr(
                f"array({', '.join(f'coalesce(sum({expr}), 0)' for expr in sum_exprs)})"
            )
            .first()
        )
        information = np.empty((len(term_columns), len(term_columns)))
        information[upper_indices] = information.T[upper_indices] = totals[
            1 + len(term_columns) :
        ]
        return Evaluation(
            totals[0], np.array(totals[1 : 1 + len(term_columns)]), information
        )

    fit = maximise(evaluate, list(covariates))
    fit.report_if_unconverged(f"the {family.name} model")
    return fit
