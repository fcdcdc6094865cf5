"""Sensitivity scenarios that recompute exposure with flagged registry records excluded or reclassified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.codes import translate
from cohortline.functions.reshape import union_by_name
from cohortline.operators.exposure import EVIDENCE_SOURCES, with_onset_date
from cohortline.operators.person_time import split_at_onset, time_total_aggregates

# Maps each scenario to its evidence filter and the column that holds a dose's product.
SCENARIOS = {
    "as_recorded": ("true", "reg_product"),
    "exclude_flagged": ("NOT flagged", "reg_product"),
    "reclassified": ("true", "final_product"),
}
NO_PRODUCT = "none"
UNKNOWN_PRODUCT = "unknown"

BILLED = "billed"
REGISTRY_BASIS = "if(avail_violation, 'impossible', 'plausible')"


def checked_evidence(checked_registry: DataFrame, billed_doses: DataFrame) -> DataFrame:
    """Union reconciled or reclassified registry rows with billed doses, which are never flagged.

    `basis` records the source of a dose's product: billing, a plausible registry record or an impossible one.
    """
    product_columns = [
        name
        for name in ("reg_product", "final_product")
        if name in checked_registry.columns
    ]
    return union_by_name(
        [
            checked_registry.selectExpr(
                "member_id",
                "dose_date AS exposure_date",
                "'registry' AS src",
                f"{REGISTRY_BASIS} AS basis",
                "flagged",
                *product_columns,
            ),
            billed_doses.selectExpr(
                "member_id",
                "exposure_date",
                "src",
                f"'{BILLED}' AS basis",
                "false AS flagged",
                *(f"product AS {name}" for name in product_columns),
            ),
        ]
    )


def with_quality_flags(analysis_set: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add columns indicating whether a member has flagged records and whether their first dose date depends on one."""
    member_summary = evidence.groupBy("member_id").agg(
        F.expr("count_if(flagged) AS n_flagged"),
        F.expr("min(exposure_date) AS first_dose"),
        F.expr("min(if(flagged, NULL, exposure_date)) AS unflagged_start_date"),
    )
    return analysis_set.join(member_summary, "member_id", "left").selectExpr(
        *analysis_set.columns,
        "coalesce(n_flagged, 0) AS n_flagged_records",
        "coalesce(n_flagged, 0) > 0 AS quarantined",
        "unflagged_start_date",
        "NOT (unflagged_start_date <=> first_dose) AS exposure_affected",
    )


def scenario_intervals(
    cohort_outcomes: DataFrame,
    evidence: DataFrame,
    lag_days: int,
    scenarios: Sequence[str] = tuple(SCENARIOS),
) -> DataFrame:
    """Build person-time intervals for each `scenario`, labeled with the `product` and its `basis`.

    `cohort_outcomes` is the cohort with its outcomes, which are the same in every scenario. A member's product
    comes from their earliest evidence, with ties broken by source priority and then by product name. All
    scenarios share a single aggregation of `checked_evidence`.
    """

    def first_dose_expr(scenario: str) -> str:
        evidence_filter, product_col = SCENARIOS[scenario]
        dose_struct = f"struct(exposure_date, trust, {product_col} IS NULL AS nameless, {product_col} AS product, basis)"
        return f"min(if({evidence_filter}, {dose_struct}, NULL)) AS {scenario}"

    first_doses = (
        evidence.filter("exposure_date IS NOT NULL")
        .withColumn(
            "trust",
            translate("src", {src: rank for rank, src in enumerate(EVIDENCE_SOURCES)}),
        )
        .groupBy("member_id")
        .agg(*(F.expr(first_dose_expr(scenario)) for scenario in scenarios))
    )
    stack_args = ", ".join(f"'{scenario}', {scenario}" for scenario in scenarios)
    member_scenarios = (
        cohort_outcomes.join(first_doses, "member_id", "left")
        .selectExpr(
            *cohort_outcomes.columns,
            f"stack({len(scenarios)}, {stack_args}) AS (scenario, dose)",
        )
        .withColumn("exposure_start_date", F.col("dose.exposure_date"))
    )
    return split_at_onset(with_onset_date(member_scenarios, lag_days)).selectExpr(
        "* EXCEPT (dose)",
        f"if(exposed = 0, '{NO_PRODUCT}', coalesce(dose.product, '{UNKNOWN_PRODUCT}')) AS product",
        "if(exposed = 1, dose.basis, NULL) AS basis",
    )


def aggregate_time_by_product(intervals: DataFrame) -> DataFrame:
    """Aggregate members, events and days by scenario and product. A member has at most one interval per group."""
    return intervals.groupBy("scenario", "product").agg(
        F.expr("count(*) AS n_members"), *time_total_aggregates()
    )
