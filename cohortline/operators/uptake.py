"""Vaccine uptake in the whole insured population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.measures import percent


def compute_uptake_by_year(
    members: DataFrame,
    coverage_periods: DataFrame,
    evidence: DataFrame,
    years: range,
    by: Sequence[str],
) -> DataFrame:
    """Count members covered and alive on December 31, and those vaccinated by then, per year and group.

    `n_started` counts members whose first dose falls in that year, and `n_in_registry` those vaccinated according
    to the registry alone. Doses outside coverage also count. Members are pre-aggregated by their coverage and
    first-dose years before exploding to calendar years, which avoids creating a row per member per year.

    Args:
        members: One row per member, with the `by` columns and `death_date`.
        coverage_periods: Non-overlapping continuous coverage periods.
    """
    first_doses = evidence.groupBy("member_id").agg(
        F.expr("year(min(exposure_date)) AS dose_year"),
        F.expr("year(min(if(src = 'registry', exposure_date, NULL))) AS registry_year"),
    )

    def count_members_if(condition: str, alias: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0)) AS {alias}")

    return (
        members.join(coverage_periods, "member_id")
        .selectExpr(
            "*",
            f"greatest(year(cov_start), {years.start}) AS first_year",
            f"least(year(date_add(cov_end, 1)), year(death_date), {years.stop}) - 1 AS last_year",
        )
        .filter("first_year <= last_year")
        .join(first_doses, "member_id", "left")
        .groupBy(*by, "first_year", "last_year", "dose_year", "registry_year")
        .count()
        .selectExpr("*", "explode(sequence(first_year, last_year)) AS calendar_year")
        .groupBy("calendar_year", *by)
        .agg(
            count_members_if("true", "n_members"),
            count_members_if("dose_year <= calendar_year", "n_vaccinated"),
            count_members_if("dose_year = calendar_year", "n_started"),
            count_members_if("registry_year <= calendar_year", "n_in_registry"),
        )
        .withColumn("uptake_pct", percent("n_vaccinated", "n_members"))
    )
