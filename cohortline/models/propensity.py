"""Inverse probability of treatment weighting (IPTW) for vaccination status at cohort entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.models.glm import LOGISTIC, fit_glm
from cohortline.models.newton import Fit
from cohortline.models.terms import (
    CONFOUNDERS,
    HAS_KNOWN_REGION,
    hazard_ratio_columns,
    linear_predictor,
)
from cohortline.models.two_groups import fit_weighted
from cohortline.operators.covariates import VACCINATED_AT_ENTRY
from cohortline.operators.person_time import split_at_onset
from cohortline.sources.scratch import materialize

# Propensity scores are clipped to this range before weighting, so that no single member dominates.
PROPENSITY_LIMITS = (0.01, 0.99)

_TERMS = {"intercept": "1", **CONFOUNDERS}


def compute_propensity_weights(analysis_set: DataFrame) -> tuple[DataFrame, Fit]:
    """Return the members with `treated`, `propensity` and a stabilised `weight` added, and the fitted model.

    Members without a known region are dropped. The propensity score comes from a logistic regression on the
    measured confounders and does not use the outcome.
    """
    members = materialize(
        analysis_set.filter(HAS_KNOWN_REGION).selectExpr(
            "*", f"int({VACCINATED_AT_ENTRY}) AS treated"
        ),
        "propensity-members",
    )
    fit = fit_glm(members, LOGISTIC, _TERMS, outcome="treated")
    eta = linear_predictor(_TERMS, dict(zip(fit.terms, fit.coefficients)))
    treated_share = F.lit(members.agg(F.avg("treated")).first()[0]).cast("double")
    lower, upper = PROPENSITY_LIMITS
    clipped = F.expr(f"least(greatest(propensity, {lower}D), {upper}D)")
    weight = F.when(F.col("treated") == 1, treated_share / clipped).otherwise(
        (1 - treated_share) / (1 - clipped)
    )
    return (
        members.selectExpr("*", f"1 / (1 + exp(-({eta}))) AS propensity").withColumn(
            "weight", weight
        ),
        fit,
    )


def estimate_weighted_effectiveness(weighted_members: DataFrame) -> DataFrame:
    """Return one row with the weighted hazard ratio, its robust confidence limits and the effective sample size.

    The weights model exposure at entry, so members vaccinated later are censored at exposure onset.
    """
    entry_intervals = split_at_onset(weighted_members).filter("start_day = 0")
    estimate = fit_weighted(entry_intervals, "weight").estimate("exposed")
    return (
        entry_intervals.selectExpr(
            "count(*) AS n_members",
            "count_if(event = 1) AS n_events",
            "pow(sum(weight), 2) / sum(weight * weight) AS effective_n",
        )
        .withColumns(
            {name: F.lit(value).cast("double") for name, value in estimate.items()}
        )
        .withColumns(hazard_ratio_columns())
    )
