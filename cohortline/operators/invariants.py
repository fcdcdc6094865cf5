"""Invariants that must hold across a study's tables regardless of the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.config import StudyConfig
from cohortline.errors import InvariantError
from cohortline.functions.reshape import aggregate_rows, union_by_name
from cohortline.operators.cohort import CRITERIA
from cohortline.operators.person_time import split_at_onset


def _count_violations(df: DataFrame, **conditions: str) -> DataFrame:
    """For each named condition, count the rows checked and the rows where it is false or null."""
    checks = (
        {
            "check_name": f"'{name}'",
            "n_checked": "count(*)",
            "n_violations": f"count_if(({condition}) IS NOT TRUE)",
        }
        for name, condition in conditions.items()
    )
    return aggregate_rows(df, checks)


def check_study_invariants(
    members: DataFrame,
    attrition: DataFrame,
    cohort: DataFrame,
    analysis_set: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Return `n_checked` and `n_violations` for each attrition funnel, cohort and person-time check."""
    row_counts = union_by_name(
        [
            members.selectExpr("true AS is_member"),
            cohort.selectExpr("true AS in_cohort"),
            attrition,
        ]
    ).selectExpr(
        "count(is_member) AS n_members",
        "count(in_cohort) AS n_cohort",
        "max(if(step = 1, n_remaining, NULL)) AS first_step",
        f"max(if(step = {len(CRITERIA) + 1}, n_remaining, NULL)) AS last_step",
    )
    step_pairs = attrition.filter("step > 1").join(
        attrition.selectExpr("step + 1 AS step", "n_remaining AS n_before"),
        "step",
        "left",
    )
    return union_by_name(
        [
            _count_violations(
                row_counts,
                funnel_starts_at_source="first_step = n_members",
                funnel_ends_at_cohort="last_step = n_cohort",
            ),
            _count_violations(step_pairs, funnel_monotone="n_remaining <= n_before"),
            _count_violations(
                attrition, funnel_pct_in_range="pct_of_source BETWEEN 0 AND 100"
            ),
            _count_violations(
                cohort,
                cohort_female="sex = 'F'",
                cohort_adult=f"age_at_index >= {config.min_age}",
                cohort_followup_order="followup_end >= index_date",
            ),
            _count_violations(analysis_set, time_positive="time_days > 0"),
            _count_violations(
                split_at_onset(analysis_set, strict=False),
                interval_order="stop_day > start_day",
            ),
        ]
    )


def require_no_violations(checks: DataFrame) -> None:
    """Raise `InvariantError` listing the failed checks from `check_study_invariants`, if there are any."""
    failed = checks.filter(F.col("n_violations") > 0).collect()
    if failed:
        raise InvariantError(
            "; ".join(
                f"{row.check_name} fails for {row.n_violations} of {row.n_checked} rows"
                for row in failed
            )
        )
