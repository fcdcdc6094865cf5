"""Cohort selection: eligibility criteria, index dates and attrition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.config import StudyConfig
from cohortline.functions.measures import percent_one_decimal
from cohortline.functions.reshape import (
    explode_records,
    explode_values,
    create_small_dataframe,
    union_by_name,
)
from cohortline.operators.enrollment import bridge_gaps, build_continuous_periods
from cohortline.session import estimate_num_partitions

# Eligibility flags and their labels, in the order the attrition funnel applies them.
CRITERIA = {
    "is_female": "Female (cervical-outcome population)",
    "has_baseline": "+ Continuous enrollment >= {baseline_days}d, index in study window",
    "is_adult": "+ Adult (>= {min_age} years) at index",
    "no_prior_outcome": "+ No prior CIN2+/cervical cancer (washout)",
    "alive_at_index": "+ Alive at index (final cohort)",
}
SOURCE_POPULATION = "Source population (all members)"

ELIGIBLE = " AND ".join(CRITERIA)


def _first_qualifying_period_sql(
    config: StudyConfig, baseline_days: int, among: str = "true"
) -> str:
    """Return a SQL aggregate for a member's earliest period that completes the baseline in the study window.

    Periods do not overlap, so the earliest one holds the minimum of each date and no sort is needed.
    """
    index_date = f"date_add(cov_start, {baseline_days})"
    date_range = (
        f"DATE '{config.study_start}' AND least(cov_end, DATE '{config.study_end}')"
    )
    start, end = (
        f"min(if({among} AND {index_date} BETWEEN {date_range}, {bound}, NULL))"
        for bound in ("cov_start", "cov_end")
    )
    return f"struct({start} + {baseline_days} AS index_date, {start} AS baseline_start, {end} AS enrollment_end)"


def index_periods(periods: DataFrame, config: StudyConfig) -> DataFrame:
    """Return each member's `index_date`, with the `baseline_start` and `enrollment_end` of its period.

    The index date is the first day in the study window on which a continuous period has just completed the
    baseline. All three columns are null for a member without a qualifying period.
    """
    first_period = F.expr(
        f"{_first_qualifying_period_sql(config, config.baseline_days)} AS entry"
    )
    return (
        periods.groupBy("member_id")
        .agg(first_period)
        .selectExpr("member_id", "entry.*")
    )


def get_death_dates(mortality: DataFrame) -> DataFrame:
    """Return each member's earliest reported `death_date`."""
    return mortality.groupBy("member_id").agg(F.expr("min(death_date) AS death_date"))


def get_first_outcome_dates(
    claims: DataFrame, outcome_codes: Sequence[str]
) -> DataFrame:
    """Return each member's `first_outcome_date`, for queries that do not need the full claim history."""
    outcomes = claims.filter(F.col("dx_code").isin(*outcome_codes))
    return outcomes.groupBy("member_id").agg(
        F.expr("min(claim_date) AS first_outcome_date")
    )


def with_eligibility_flags(members: DataFrame, config: StudyConfig) -> DataFrame:
    """Add `age_at_index`, `followup_end` and the `CRITERIA` flags.

    `members` must contain the demographics, the index period, `death_date` and `first_outcome_date`. Flags are
    never null: a criterion that cannot be verified is false.
    """
    age = "try_subtract(year(index_date), birth_year)"
    has_index_date = "index_date IS NOT NULL"
    return members.selectExpr(
        "*",
        f"{age} AS age_at_index",
        f"if({has_index_date}, least(enrollment_end, death_date, DATE '{config.study_end}'), NULL) AS followup_end",
        "sex <=> 'F' AS is_female",
        f"{has_index_date} AS has_baseline",
        f"coalesce({age} >= {config.min_age}, false) AS is_adult",
        f"{has_index_date} AND coalesce(first_outcome_date > index_date, true) AS no_prior_outcome",
        f"{has_index_date} AND coalesce(death_date > index_date, true) AS alive_at_index",
    )


def select_cohort(eligibility: DataFrame) -> DataFrame:
    """Return the members who meet every eligibility criterion."""
    return eligibility.filter(ELIGIBLE).selectExpr(
        "member_id",
        "index_date",
        "baseline_start",
        "index_date AS baseline_end",
        "enrollment_end",
        "birth_year",
        "age_at_index",
        "sex",
        "region",
        "death_date",
        "followup_end",
    )


def compute_attrition(eligibility: DataFrame, config: StudyConfig) -> DataFrame:
    """Count the members remaining after each successive criterion, in a single pass over the data."""
    flags = ["true", *CRITERIA]
    labels = [
        SOURCE_POPULATION,
        *(label.format(**vars(config)) for label in CRITERIA.values()),
    ]
    counts = ", ".join(
        f"count_if({' AND '.join(flags[: i + 1])})" for i in range(len(flags))
    )
    steps = explode_records(
        {"step": step, "criterion": label} for step, label in enumerate(labels, start=1)
    )
    return (
        eligibility.selectExpr(f"array({counts}) AS remaining")
        .select(steps, "remaining")
        .selectExpr(
            "step",
            "criterion",
            "remaining[step - 1] AS n_remaining",
            "get(remaining, step - 2) - remaining[step - 1] AS n_excluded",
            "remaining[0] AS n_source",
        )
        .withColumn(
            "pct_of_source",
            F.zeroifnull(percent_one_decimal("n_remaining", "n_source")),
        )
        .drop("n_source")
    )


def sweep_enrollment_rules(
    members: DataFrame,
    enrollment: DataFrame,
    config: StudyConfig,
    gaps: Sequence[int],
    baselines: Sequence[int],
) -> DataFrame:
    """Compute cohort size and follow-up for every combination of allowed gap and required baseline.

    `members` must contain the demographics, `death_date` and `first_outcome_date`. `n_shared` counts eligible
    members who are also in the primary cohort defined by `config`. Spans are read once and merged using the
    smallest gap; only the merged periods are exploded for the wider gaps, and each member stays a single row
    until after the join. The spans are counted first to size the partitions for the exploded rows.
    """
    rules = list(product(set(gaps), set(baselines)))
    all_gaps = sorted({*gaps, config.gap_days})
    n_tasks = estimate_num_partitions(
        members.sparkSession, enrollment.count() * len(all_gaps)
    )
    members = members.repartition(n_tasks, "member_id")
    periods = build_continuous_periods(
        enrollment, all_gaps[0], n_tasks=n_tasks
    ).withColumn("gap_days", explode_values(all_gaps))

    def entry_sql(gap: int, baseline: int) -> str:
        return _first_qualifying_period_sql(config, baseline, among=f"gap_days = {gap}")

    options = ", ".join(
        f"struct({g} AS gap_days, {b} AS baseline_days, {entry_sql(g, b)} AS entry)"
        for g, b in rules
    )
    entries = (
        bridge_gaps(periods, F.col("gap_days"), ["member_id", "gap_days"])
        .groupBy("member_id")
        .agg(
            F.expr(f"{entry_sql(config.gap_days, config.baseline_days)} AS own"),
            F.expr(f"array({options}) AS options"),
        )
    )
    primary_eligibility = with_eligibility_flags(
        members.join(entries, "member_id").selectExpr("*", "own.*"), config
    )
    members_by_rule = primary_eligibility.selectExpr(
        *members.columns, f"{ELIGIBLE} AS in_own_cohort", "inline(options)"
    )
    rule_grid = create_small_dataframe(
        members.sparkSession,
        ({"gap_days": gap, "baseline_days": baseline} for gap, baseline in rules),
        "gap_days int, baseline_days int",
    )
    return (
        union_by_name(
            [
                with_eligibility_flags(
                    members_by_rule.selectExpr("*", "entry.*"), config
                ),
                rule_grid,
            ]
        )
        .selectExpr("*", f"{ELIGIBLE} AS kept")
        .groupBy("gap_days", "baseline_days")
        .agg(
            F.expr("count_if(has_baseline) AS n_with_baseline"),
            F.expr("count_if(kept) AS n_cohort"),
            F.expr(
                "sum(if(kept, datediff(followup_end, index_date), 0)) AS followup_days"
            ),
            F.expr("count_if(kept AND in_own_cohort) AS n_shared"),
        )
    )
