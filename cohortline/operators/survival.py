"""Non-parametric cumulative incidence: Kaplan-Meier, Aalen-Johansen and landmark analyses.

Members are pre-aggregated by group and exit day, so each window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortline.functions.measures import DAYS_PER_YEAR, Z_95, days_to_years
from cohortline.functions.reshape import explode_values

# An outcome on the day of death counts as the outcome.
EXITS_BY_DEATH = "event = 0 AND death_date = exit_date"


def _cumulative_window(by: Sequence[str], end_offset: int = 0) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("time_days")
        .rowsBetween(Window.unboundedPreceding, end_offset)
    )


def build_life_table(
    members: DataFrame, by: Sequence[str], **exit_conditions: str
) -> DataFrame:
    """Compute `n_at_risk`, `n_leaving` and a count for each named exit condition, per group and exit day.

    Censored members remain in the risk set on the day they are censored.
    """
    reverse_time_window = Window.partitionBy(*by).orderBy(F.desc("time_days"))
    return (
        members.groupBy(*by, "time_days")
        .agg(
            F.expr("count(*) AS n_leaving"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in exit_conditions.items()
            ),
        )
        .withColumn("n_at_risk", F.sum("n_leaving").over(reverse_time_window))
    )


def kaplan_meier(
    members: DataFrame, by: Sequence[str] = ("exposure_status",)
) -> DataFrame:
    """Estimate Kaplan-Meier cumulative incidence, in percent, per group and exit day."""
    survival = F.product(F.expr("1 - n_events / n_at_risk")).over(
        _cumulative_window(by)
    )
    return build_life_table(
        members, by, n_events="event = 1", n_censored="event = 0"
    ).select(
        *by,
        "time_days",
        days_to_years("time_days").alias("time_years"),
        "n_at_risk",
        "n_events",
        "n_censored",
        (100 * (1 - survival)).alias("cum_inc_pct"),
    )


def estimate_yearly_risks(
    members: DataFrame, by: Sequence[str] = ("exposure_status",)
) -> DataFrame:
    """Estimate the Kaplan-Meier risk at the end of each follow-up year completed by at least one group member.

    `n_at_risk` counts those members and `n_events` is cumulative. The 95% confidence limits use Greenwood's
    variance of the log survival; they are null once survival reaches zero.
    """
    completed_years_expr = f"int(ceil((time_days + 1) / {DAYS_PER_YEAR}D)) - 1"
    return (
        build_life_table(members, by, n_events="event = 1")
        .withColumn(
            "n_years",
            F.expr(f"max({completed_years_expr})").over(Window.partitionBy(*by)),
        )
        .filter("n_years > 0")
        .selectExpr("*", "explode(sequence(1, n_years)) AS year")
        .selectExpr("*", f"floor(year * {DAYS_PER_YEAR}D) AS year_end")
        .selectExpr("*", "if(time_days <= year_end, n_events, 0) AS d")
        .groupBy(*by, "year")
        .agg(
            F.expr("sum(if(time_days >= year_end, n_leaving, 0)) AS n_at_risk"),
            F.expr("sum(d) AS n_events"),
            F.product(F.expr("1 - d / n_at_risk")).alias("survival"),
            F.expr(
                f"{Z_95}D * sqrt(sum(try_divide(d / n_at_risk, n_at_risk - d))) AS margin"
            ),
        )
        .selectExpr(
            "* EXCEPT (survival, margin)",
            "100 * (1 - survival) AS risk_pct",
            "100 * (1 - if(survival > 0, least(survival * exp(margin), 1), NULL)) AS risk_lci",
            "100 * (1 - if(survival > 0, survival * exp(-margin), NULL)) AS risk_uci",
        )
    )


def estimate_competing_risks(
    members: DataFrame, by: Sequence[str] = ("exposure_status",)
) -> DataFrame:
    """Estimate the Aalen-Johansen cumulative incidence of the outcome and of death as competing risks.

    Kaplan-Meier censors at death, which assumes that deceased members could still have the outcome.
    `members` must include `death_date`. An outcome on the day of death counts as the outcome.
    """
    life_table = build_life_table(
        members, by, n_outcomes="event = 1", n_deaths=EXITS_BY_DEATH
    )
    event_free_survival = F.product(
        F.expr("1 - (n_outcomes + n_deaths) / n_at_risk")
    ).over(_cumulative_window(by, -1))
    return (
        life_table.withColumn(
            "pct_per_member",
            100 * F.coalesce(event_free_survival, F.lit(1.0)) / F.col("n_at_risk"),
        )
        .withColumns(
            {
                "outcome_sum": F.expr("sum(pct_per_member * n_outcomes)").over(
                    _cumulative_window(by)
                ),
                "death_sum": F.expr("sum(pct_per_member * n_deaths)").over(
                    _cumulative_window(by)
                ),
            }
        )
        .selectExpr(
            *by,
            "time_days",
            "n_at_risk",
            "n_outcomes",
            "n_deaths",
            "least(outcome_sum, 100D) AS outcome_inc_pct",
            "least(death_sum, 100D) AS death_inc_pct",
        )
    )


def estimate_landmark_risks(
    members: DataFrame, landmarks: Sequence[int], horizon_days: int
) -> DataFrame:
    """Estimate outcome risk after each landmark, grouped by exposure status on the landmark day.

    Only members still in follow-up after the landmark are included, and time is measured from it. `risk_pct`
    is the Kaplan-Meier risk at `horizon_days`; if follow-up ends earlier, the last estimate is carried forward.
    """
    group_cols = ["landmark_days", "exposed"]
    landmark_cohort = (
        members.withColumn("landmark_days", explode_values(set(landmarks)))
        .filter("time_days > landmark_days")
        .selectExpr(
            "landmark_days",
            "if(exposure_onset_date <= date_add(index_date, landmark_days), 1, 0) AS exposed",
            "time_days - landmark_days AS time_days",
            "event",
        )
    )
    risk_within_horizon = F.when(
        F.col("time_days") <= horizon_days, F.col("cum_inc_pct")
    ).otherwise(0.0)
    return (
        kaplan_meier(landmark_cohort, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("max(n_at_risk) AS n_members"),
            F.expr("sum(n_events) AS events"),
            F.expr("sum(time_days * (n_events + n_censored)) AS person_days"),
            F.max(risk_within_horizon).alias("risk_pct"),
        )
    )
