"""Probabilistic bias analysis of effectiveness per product (Lash, Fox and Fink, 2009).

Both error rates are estimated from the data:

* Miscoding. Registry doses with a vaccine claim within a few days validate the recorded product. The
  true product probabilities, given the recorded product and whether it was on the market, are Dirichlet.
* Missed doses. The registry and billing each capture a fraction of the vaccinated members in the other source.
  Both capture rates are Beta; assuming independent sources, they give the fraction missed by both.

Each simulation samples these rates and splits every recorded group's person-time into a mixture of true
exposures. Misclassification is assumed to be non-differential, and the true event rates are estimated by
maximum likelihood. The change in each rate ratio is then applied to the adjusted hazard ratio.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.errors import ConvergenceWarning
from cohortline.functions.reshape import create_small_dataframe
from cohortline.operators.exposure import SAME_DOSE_WINDOW_DAYS
from cohortline.operators.person_time import time_total_aggregates
from cohortline.operators.scenarios import (
    BILLED,
    NO_PRODUCT,
    REGISTRY_BASIS,
    UNKNOWN_PRODUCT,
)
from cohortline.session import run_concurrently

# Correction name -> (corrects for miscoding, corrects for missed doses).
CORRECTIONS = {
    "none": (False, False),
    "miscoding": (True, False),
    "missed_doses": (False, True),
    "both": (True, True),
}

_JEFFREYS_PRIOR = 0.5
_EM_TOLERANCE = 1e-9
_MAX_EM_STEPS = 100_000

_RESULT_SCHEMA = """product string, correction string, n_events long, hr double, bias_lci double, bias_uci double,
    hr_lci double, hr_uci double, ve_pct double, ve_shift double"""


@dataclass(frozen=True)
class MisclassificationCounts:
    """Aggregate counts used by the simulations. Their size depends only on the number of products.

    Attributes:
        groups: Events and person-days per recorded product and basis.
        validated: Members with a validated dose, per recorded product, basis and claimed product.
        captured: Vaccinated members found in both sources, in the registry only, and in billing only.
    """

    groups: Mapping[tuple[str, str | None], tuple[int, int]]
    validated: Mapping[tuple[str, str, str], int]
    captured: tuple[int, int, int]


def count_misclassification(
    intervals: DataFrame, reclassified: DataFrame, evidence: DataFrame
) -> MisclassificationCounts:
    """Compute `MisclassificationCounts` from the recorded intervals, reclassified registry and all dose evidence."""
    groups = intervals.groupBy("product", "basis").agg(*time_total_aggregates())
    validated = (
        reclassified.filter(F.col("days_to_claim") <= SAME_DOSE_WINDOW_DAYS)
        .selectExpr(
            "member_id",
            f"coalesce(reg_product, '{UNKNOWN_PRODUCT}') AS product",
            f"{REGISTRY_BASIS} AS basis",
            "claims_product",
        )
        .groupBy("product", "basis", "claims_product")
        .agg(F.count_distinct("member_id"))
    )
    captured = (
        evidence.filter("exposure_date IS NOT NULL")
        .groupBy("member_id")
        .agg(
            F.expr("bool_or(src = 'registry') AS registered"),
            F.expr("bool_or(src <> 'registry') AS billed"),
        )
        .selectExpr(
            "count_if(registered AND billed)",
            "count_if(NOT billed)",
            "count_if(NOT registered)",
        )
    )
    groups, validated, captured = run_concurrently(
        intervals.sparkSession, groups.collect, validated.collect, captured.first
    )
    return MisclassificationCounts(
        {row[:2]: row[2:] for row in groups},
        {row[:3]: row[3] for row in validated},
        tuple(captured),
    )


def _sample_true_shares(
    errors: MisclassificationCounts,
    products: Sequence[str],
    correction: str,
    n: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each true exposure's share of person-time (unexposed or a product), per simulation and recorded group."""
    correct_miscoding, correct_missed_doses = CORRECTIONS[correction]
    exposures = [NO_PRODUCT, *products]
    groups = sorted(errors.groups, key=str)
    shares = np.zeros((n, len(groups), len(exposures)))
    for group_idx, (product, basis) in enumerate(groups):
        if correct_miscoding and basis not in (None, BILLED):
            validated_counts = [
                errors.validated.get((product, basis, claimed), 0)
                for claimed in products
            ]
            shares[:, group_idx, 1:] = rng.dirichlet(
                np.add(validated_counts, _JEFFREYS_PRIOR), n
            )
        elif product in exposures:
            shares[:, group_idx, exposures.index(product)] = 1
    if correct_missed_doses and (NO_PRODUCT, None) in groups:
        both, registry_only, billed_only = np.add(errors.captured, _JEFFREYS_PRIOR)
        miss_rate = rng.beta(billed_only, both, n) * rng.beta(registry_only, both, n)
        days = np.array([errors.groups[group][1] for group in groups])
        unexposed_idx = groups.index((NO_PRODUCT, None))
        missed_shares = (
            (miss_rate / (1 - miss_rate))[:, None]
            * (days @ shares[:, :, 1:])
            / days[unexposed_idx]
        )
        missed_shares /= np.maximum(missed_shares.sum(axis=1, keepdims=True), 1)
        shares[:, unexposed_idx] = np.column_stack(
            [1 - missed_shares.sum(axis=1), missed_shares]
        )
    return shares


def _estimate_rate_ratios(
    errors: MisclassificationCounts, shares: np.ndarray
) -> np.ndarray:
    """Estimate each product's true rate ratio against unexposed time, per simulation, using the EM algorithm."""
    events, days = (
        np.array([errors.groups[group] for group in sorted(errors.groups, key=str)])
        .reshape(-1, 2)
        .T
    )
    true_days = np.maximum(days @ shares, 1e-9)
    rates = np.ones_like(true_days)
    unconverged = np.arange(len(shares))
    for _ in range(_MAX_EM_STEPS):
        active_shares = shares[unconverged]
        old_rates = rates[unconverged]
        mixture_rates = np.maximum(
            np.einsum("sge,se->sg", active_shares, old_rates), 1e-300
        )
        rates[unconverged] = new_rates = (
            old_rates
            * np.einsum("sge,sg->se", active_shares, events / mixture_rates)
            / true_days[unconverged]
        )
        unconverged = unconverged[
            np.abs(new_rates - old_rates).max(axis=1)
            > _EM_TOLERANCE * new_rates.max(axis=1)
        ]
        if not len(unconverged):
            break
    else:
        warnings.warn(
            f"the true rates did not settle in {len(unconverged)} simulations",
            ConvergenceWarning,
            2,
        )
    with np.errstate(all="ignore"):
        return rates[:, 1:] / rates[:, :1]


def compute_corrected_estimates(
    estimates: DataFrame, errors: MisclassificationCounts, n_simulations: int, seed: int
) -> DataFrame:
    """Return the bias-corrected hazard ratio per product and correction.

    `estimates` has one row per product with `n_events`, `beta` and `std_error`. In the result, `hr` is the
    median over the simulations, `bias_lci` and `bias_uci` are the 95% simulation limits, and `hr_lci` and
    `hr_uci` also include sampling error. `ve_shift` is the change in effectiveness, in percentage points.
    """
    estimate_rows = sorted(
        estimates.select("product", "n_events", "beta", "std_error").collect()
    )
    products = [row.product for row in estimate_rows]
    rng = np.random.default_rng(seed)
    noise = rng.standard_normal(n_simulations)
    ratios = {
        correction: _estimate_rate_ratios(
            errors,
            _sample_true_shares(errors, products, correction, n_simulations, rng),
        )
        for correction in CORRECTIONS
    }
    rows = []
    for product_idx, (product, n_events, beta, std_error) in enumerate(estimate_rows):
        for correction in CORRECTIONS:
            row = {"product": product, "correction": correction, "n_events": n_events}
            if beta is not None:
                with np.errstate(all="ignore"):
                    draws = (
                        np.exp(beta)
                        * ratios[correction][:, product_idx]
                        / ratios["none"][:, product_idx]
                    )
                    row["bias_lci"], row["hr"], row["bias_uci"] = np.percentile(
                        draws, [2.5, 50, 97.5]
                    )
                    row["hr_lci"], row["hr_uci"] = np.percentile(
                        draws * np.exp(std_error * noise), [2.5, 97.5]
                    )
                row |= {
                    "ve_pct": 100 * (1 - row["hr"]),
                    "ve_shift": 100 * (np.exp(beta) - row["hr"]),
                }
            rows.append(row)
    return create_small_dataframe(estimates.sparkSession, rows, _RESULT_SCHEMA)
