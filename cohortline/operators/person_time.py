"""Person-time and incidence rates under a time-varying exposure.

Intervals are half-open, (`start_day`, `stop_day`], in days since the member's index date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.bands import age_band
from cohortline.functions.measures import rate_per_1000py, rate_ratio, days_to_years
from cohortline.functions.reshape import (
    explode_records,
    explode_values,
    create_small_dataframe,
    union_by_name,
)
from cohortline.operators.enrollment import merge_periods
from cohortline.operators.exposure import SAME_DOSE_WINDOW_DAYS, with_onset_date

INTERVAL_COLUMNS = (
    "member_id",
    "age_at_index",
    "region",
    "baseline_screen_n",
    "start_day",
    "stop_day",
    "event",
    "exposed",
)

# The last unexposed day: 0 if exposed from the start, `time_days` if never exposed during follow-up.
UNEXPOSED_DAYS = (
    "greatest(least(datediff(exposure_onset_date, index_date), time_days), 0)"
)


def split_at_onset(
    members: DataFrame, unexposed_days: str = UNEXPOSED_DAYS, strict: bool = True
) -> DataFrame:
    """Split each member's follow-up into an unexposed and an exposed interval, either of which may be absent.

    Time before onset always counts as unexposed, to avoid immortal time bias.
    The event is assigned to the last interval, and all other columns are copied. If `strict`, an interval
    that does not end after its start fails the job.
    """
    stop_day = "if(exposed = 0, least(_switch, time_days), time_days)"
    start_day = "if(exposed = 0, 0, _switch)"
    raise_error_sql = "raise_error('an interval does not end after its start')"
    checked_stop_day = (
        f"if({stop_day} > {start_day}, {stop_day}, {raise_error_sql})"
        if strict
        else stop_day
    )
    return (
        members.selectExpr("*", f"{unexposed_days} AS _switch")
        .selectExpr(
            "*",
            """explode(CASE WHEN _switch >= time_days THEN array(0)
                            WHEN _switch = 0 THEN array(1)
                            ELSE array(0, 1) END) AS exposed""",
        )
        .selectExpr(
            "* EXCEPT (_switch, event)",
            f"{start_day} AS start_day",
            f"{checked_stop_day} AS stop_day",
            f"if({stop_day} = time_days, event, 0) AS event",
        )
    )


def split_at_doses(
    members: DataFrame, evidence: DataFrame, lag_days: int, max_doses: int
) -> DataFrame:
    """Split each member's follow-up at the onset of each dose, with a cumulative `doses` count capped at `max_doses`.

    Sources can date the same dose a few days apart, so records within `SAME_DOSE_WINDOW_DAYS` of each other
    are merged into one dose on the earliest date. The same onset rule applies to every dose.
    """
    dose_records = evidence.filter("exposure_date IS NOT NULL").selectExpr(
        "member_id",
        "exposure_date AS cov_start",
        "exposure_date AS cov_end",
        "1L AS n_spans",
    )
    dose_numbers = range(1, max_doses + 1)
    dose_dates = (
        merge_periods(dose_records, SAME_DOSE_WINDOW_DAYS)
        .groupBy("member_id")
        .agg(
            *(
                F.expr(f"min(if(period_id = {n}, cov_start, NULL)) AS dose_{n}")
                for n in dose_numbers
            )
        )
    )
    onset_days_sql = ", ".join(
        f"least(if(dose_{n} <= index_date, 0, datediff(dose_{n}, index_date) + {lag_days}), time_days)"
        for n in dose_numbers
    )
    return (
        members.join(dose_dates, "member_id", "left")
        .selectExpr(*members.columns, f"array(0, {onset_days_sql}, time_days) AS cuts")
        .withColumn("doses", explode_values([0, *dose_numbers]))
        .selectExpr(
            "* EXCEPT (cuts, event)",
            "int(doses > 0) AS exposed",
            "cuts[doses] AS start_day",
            "cuts[doses + 1] AS stop_day",
            "if(cuts[doses + 1] = time_days, event, 0) AS event",
        )
        .filter("stop_day > start_day")
    )


def split_at_days(intervals: DataFrame, first_days: Sequence[int]) -> DataFrame:
    """Split intervals into consecutive follow-up time bands, each identified by its `first_day`."""
    first_days = sorted(first_days)
    last_days = [*(day - 1 for day in first_days[1:]), None]
    time_bands = explode_records(
        {"first_day": first, "last_day": last}
        for first, last in zip(first_days, last_days)
    )
    return (
        intervals.select("*", time_bands)
        .selectExpr(
            "* EXCEPT (start_day, stop_day, event, last_day)",
            "greatest(start_day, first_day - 1) AS start_day",
            "least(stop_day, last_day) AS stop_day",
            "if(stop_day > last_day, 0, event) AS event",
        )
        .filter("stop_day > start_day")
    )


def time_total_aggregates() -> list[Column]:
    """Return aggregate expressions for the total `events` and `person_days` of a group of intervals."""
    return [
        F.expr("sum(event) AS events"),
        F.expr("sum(stop_day - start_day) AS person_days"),
    ]


def compute_incidence_by_exposure(intervals: DataFrame) -> DataFrame:
    """Compute events per 1,000 person-years for exposed and unexposed person-time."""
    return (
        intervals.groupBy("exposed")
        .agg(*time_total_aggregates())
        .select(
            F.expr(
                "if(exposed = 1, 'exposed (vaccinated) PT', 'unexposed PT') AS exposure_group"
            ),
            "events",
            days_to_years("person_days").alias("person_years"),
            rate_per_1000py("events", "person_days").alias("rate_per_1000py"),
        )
    )


def compute_incidence_by_year_and_age(intervals: DataFrame) -> DataFrame:
    """Compute member counts, person-days, events and rates by calendar year, attained age band and exposure.

    `intervals` must include `index_date` and `birth_year`. A member has at most one interval per
    exposure status, so the row count equals the distinct member count.
    """
    return (
        intervals.selectExpr(
            "birth_year",
            "exposed",
            "event",
            "date_add(index_date, start_day + 1) AS first_day",
            "date_add(index_date, stop_day) AS last_day",
        )
        .selectExpr(
            "*", "explode(sequence(year(first_day), year(last_day))) AS calendar_year"
        )
        .groupBy(
            "calendar_year",
            age_band(F.expr("calendar_year - birth_year")).alias("age_band"),
            "exposed",
        )
        .agg(
            F.expr("count(*) AS n_members"),
            F.expr(
                """sum(1 + datediff(least(last_day, make_date(calendar_year, 12, 31)),
                                    greatest(first_day, make_date(calendar_year, 1, 1)))) AS person_days"""
            ),
            F.expr("sum(if(year(last_day) = calendar_year, event, 0)) AS events"),
        )
        .withColumn("rate_per_1000py", rate_per_1000py("events", "person_days"))
    )


def sweep_onset_lags(members: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute exposed and unexposed events and person-days, and the rate ratio, for each onset lag.

    `members` is the analysis set with `exposure_start_date`; outcomes do not depend on the lag.
    """
    lagged_members = with_onset_date(
        members.withColumn("lag_days", explode_values(set(lags))), F.col("lag_days")
    )
    intervals = split_at_onset(lagged_members).selectExpr(
        "lag_days", "exposed", "event", "stop_day - start_day AS days"
    )
    lag_spine = create_small_dataframe(
        members.sparkSession, ({"lag_days": lag} for lag in lags), "lag_days int"
    )
    return (
        union_by_name([intervals, lag_spine])
        .groupBy("lag_days")
        .agg(
            F.expr("sum(if(exposed = 1, event, 0)) AS events_exposed"),
            F.expr("sum(if(exposed = 1, days, 0)) AS days_exposed"),
            F.expr("sum(if(exposed = 0, event, 0)) AS events_unexposed"),
            F.expr("sum(if(exposed = 0, days, 0)) AS days_unexposed"),
        )
        .withColumn(
            "rate_ratio",
            rate_ratio(
                "events_exposed", "days_exposed", "events_unexposed", "days_unexposed"
            ),
        )
    )
