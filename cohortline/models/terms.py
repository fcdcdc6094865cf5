"""The study's model terms, and helpers that convert fitted coefficients to Spark expressions and DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import REGIONS
from cohortline.functions.measures import Z_95
from cohortline.functions.reshape import create_small_dataframe
from cohortline.models.newton import Fit
from cohortline.operators.covariates import region_indicators

# SQL expressions for the measured confounders. The alphabetically first region is the reference category.
CONFOUNDERS = {
    "age_at_index": "age_at_index",
    **region_indicators(sorted(REGIONS)[1:]),
    "baseline_screen_n": "baseline_screen_n",
}
HAS_KNOWN_REGION = f"region IN ({', '.join(map(repr, REGIONS))})"


def array_literal(values: Iterable[float]) -> str:
    """Return a SQL literal for an array of doubles.

    Spark passes arrays to generated code as data, so the code is compiled once for all iterations of a fit.
    """
    return "array({})".format(
        ", ".join(f"double('{float(value)!r}')" for value in values)
    )


def linear_predictor(
    covariates: Mapping[str, str], coefficients: Mapping[str, float | None]
) -> str:
    """Return SQL for the sum of coefficient times covariate. A coefficient of None is treated as zero."""
    return " + ".join(
        f"double('{float(coefficients[term] or 0)!r}') * ({x})"
        for term, x in covariates.items()
    )


def two_sided_p(beta: float | None, std_error: float | None) -> float | None:
    """Return the two-sided Wald test p-value for the null hypothesis that a coefficient is zero."""
    return None if beta is None else math.erfc(abs(beta / std_error) / math.sqrt(2))


def hazard_ratio_columns() -> dict[str, Column]:
    """Derive the hazard ratio, percent effectiveness and their 95% Wald limits from `beta` and `std_error`."""
    hr = "exp(beta)"
    lower = f"exp(beta - {Z_95}D * std_error)"
    upper = f"exp(beta + {Z_95}D * std_error)"
    columns = {"hr": hr, "hr_lci": lower, "hr_uci": upper}
    columns |= {
        "ve_pct": f"100 * (1 - {hr})",
        "ve_lci": f"100 * (1 - {upper})",
        "ve_uci": f"100 * (1 - {lower})",
    }
    return {name: F.expr(value) for name, value in columns.items()}


def build_coefficient_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return one row per term. `beta` is null if not estimated; `scoring_beta` is used for predictions."""
    rows = (
        {
            "term": term,
            **fit.estimate(term),
            "scoring_beta": float(coefficient),
            "log_likelihood": fit.log_likelihood,
            "converged": fit.converged,
        }
        for term, coefficient in zip(fit.terms, fit.coefficients)
    )
    return create_small_dataframe(
        spark,
        rows,
        "term string, beta double, std_error double, scoring_beta double, log_likelihood double, converged boolean",
    )


def build_covariance_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the covariance of every pair of coefficients, or null if either was not estimated."""
    rows = (
        {
            "term_a": a,
            "term_b": b,
            "covariance": fit.covariance[i, j] if fit.estimated[[i, j]].all() else None,
        }
        for i, a in enumerate(fit.terms)
        for j, b in enumerate(fit.terms)
    )
    return create_small_dataframe(
        spark, rows, "term_a string, term_b string, covariance double"
    )
