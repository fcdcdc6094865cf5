"""Splitting each case's observation time by dose-relative risk period and calendar quarter.

A sweep-line algorithm avoids exploding to one row per day. Markers delimit each period and quarter, and a running
sum over a member's markers gives the active period between consecutive ones. Markers are first aggregated per
member and day, so the number of calendar days bounds the window size even for a skewed catch-all account. They are
generated only after the cases are repartitioned, with the partition count derived from the number of markers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import union_by_name
from cohortline.session import estimate_num_partitions
from cohortline.sources.scratch import materialize

BASELINE = "baseline"

# First and last day of each period, relative to the dose. The pre-dose days are excluded from the baseline because
# illness delays vaccination (healthy vaccinee effect). So is the dose day, when pre-existing conditions get recorded.
DOSE_PERIODS = {
    "dose_day": (0, 0),
    "days_1_to_7": (1, 7),
    "days_8_to_14": (8, 14),
    "days_15_to_28": (15, 28),
    "before_dose": (-14, -1),
}


def aggregate_time_by_period(
    events: DataFrame, doses: DataFrame, periods: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Sum observed `days` and `events` per case, `period`, `year` and `quarter`.

    Where periods overlap, the first one listed takes precedence; days outside all periods count as baseline.
    Cases without a dose are kept because they contribute to the seasonality estimate.

    Args:
        events: Output of `safety.materialize_observed_events`. Scanned several times.
        doses: Rows of `member_id` and `exposure_date`. Null dates and duplicates are ignored.
    """
    if (
        not periods
        or BASELINE in periods
        or any(first > last for first, last in periods.values())
    ):
        raise ValueError(
            f"give at least one period, none named {BASELINE} and none that ends before it begins"
        )
    case_columns = ["member_id", "index_date", "exit_date"]
    period_indices = range(len(periods))
    cases = events.select(*case_columns).distinct()
    dose_days = (
        doses.select("member_id", "exposure_date")
        .dropna()
        .distinct()
        .join(cases, "member_id")
    )
    event_days = events.selectExpr(*case_columns, "claim_date", "true AS is_event")
    anchors = materialize(
        union_by_name([dose_days, event_days, cases]), "period-anchors"
    )
    markers_sql = _timeline_markers_sql(periods)
    n_markers = anchors.selectExpr(f"coalesce(sum(size({markers_sql})), 0)").first()[0]
    over_clause = "OVER (PARTITION BY member_id ORDER BY day)"
    active_periods = (
        F.when(F.expr(f"sum(step_{n}) {over_clause} > 0"), name)
        for n, name in enumerate(periods)
    )
    return (
        anchors.repartition(
            estimate_num_partitions(events.sparkSession, n_markers), "member_id"
        )
        .selectExpr(*case_columns, f"inline({markers_sql})")
        .filter("day <= exit_date")
        .groupBy(
            "member_id",
            "exit_date",
            F.expr("greatest(day, date_add(index_date, 1)) AS day"),
        )
        .agg(
            F.expr("sum(event) AS events"),
            *(
                F.expr(f"sum(if(place = {n}, step, 0)) AS step_{n}")
                for n in period_indices
            ),
        )
        .withColumn("period", F.coalesce(*active_periods, F.lit(BASELINE)))
        .selectExpr(
            "*",
            f"datediff(coalesce(lead(day) {over_clause}, date_add(exit_date, 1)), day) AS days",
        )
        .groupBy(
            "member_id",
            "period",
            F.expr("year(day) AS year"),
            F.expr("quarter(day) AS quarter"),
        )
        .agg(F.expr("sum(days) AS days"), F.expr("sum(events) AS events"))
    )


def _timeline_markers_sql(periods: Mapping[str, tuple[int, int]]) -> str:
    """Return SQL for a row's markers: period boundaries for a dose, the date of an event, or quarter starts for a case."""

    def marker_sql(
        day: str, period_index: int = 0, delta: int = 0, event: int = 0
    ) -> str:
        return f"named_struct('day', {day}, 'place', {period_index}, 'step', {delta}, 'event', {event})"

    boundaries_sql = ", ".join(
        marker_sql(f"date_add(exposure_date, {offset_days})", period_index, delta)
        for period_index, (first, last) in enumerate(periods.values())
        for offset_days, delta in ((first, 1), (last + 1, -1))
    )
    quarter_starts_sql = (
        "sequence(trunc(index_date, 'quarter'), exit_date, INTERVAL 3 MONTH)"
    )
    return f"""CASE WHEN exposure_date IS NOT NULL THEN array({boundaries_sql})
                    WHEN is_event THEN array({marker_sql("claim_date", event=1)})
                    ELSE transform({quarter_starts_sql}, first_day -> {marker_sql("first_day")}) END"""
