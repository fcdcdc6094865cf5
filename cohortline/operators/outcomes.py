"""Identify outcomes during follow-up and build the time-to-event analysis set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.measures import DAYS_PER_YEAR

ANALYSIS_COLUMNS = (
    "member_id",
    "index_date",
    "exposure_status",
    "exposure_onset_date",
    "age_at_index",
    "region",
    "baseline_screen_n",
    "event",
    "exit_date",
    "time_days",
)


def with_time_to_event(members: DataFrame) -> DataFrame:
    """Add `event`, `exit_date` and `time_days` for the first outcome in follow-up. Requires the history columns.

    Follow-up runs from the day after `index_date` through `followup_end`. Members with no follow-up days are
    dropped. Members without an outcome are censored at `followup_end`, including when follow-up ends in death.
    """
    exit_date = "least(next_outcome_date, followup_end)"
    return members.filter("followup_end > index_date").selectExpr(
        "*",
        "if(next_outcome_date <= followup_end, 1, 0) AS event",
        f"{exit_date} AS exit_date",
        f"datediff({exit_date}, index_date) AS time_days",
    )


def summarise_outcomes(analysis_set: DataFrame) -> DataFrame:
    """Return member counts, event counts and person-years by exposure status (ever or never vaccinated)."""
    return analysis_set.groupBy("exposure_status").agg(
        F.expr("count(*) AS n_members"),
        F.expr("sum(event) AS n_events"),
        F.round(F.sum("time_days") / DAYS_PER_YEAR, 1).alias("person_years"),
    )
