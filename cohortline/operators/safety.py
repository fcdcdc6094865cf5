"""Safety screening across all drugs and diagnoses, without cross joining members and codes.

Each screen aggregates the existing rows and derives the remainder by subtracting from the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.measures import rate_ratio
from cohortline.functions.reshape import explode_values
from cohortline.operators.history import extract_claim_events, with_history
from cohortline.operators.outcomes import with_time_to_event
from cohortline.operators.skew import salted_join
from cohortline.sources.scratch import materialize


def compute_risk_window_rates(
    cohort: DataFrame,
    claims: DataFrame,
    fills: DataFrame,
    event_codes: Sequence[str],
    window_lengths: Sequence[int],
) -> DataFrame:
    """Compare acute event rates in post-fill risk windows with all other observed time, per drug and window length.

    Members are observed from their index date to their first event. A risk window covers days 1 to `window_days`
    after a fill.
    """
    members = with_history(
        cohort.select("member_id", "index_date", "followup_end"),
        extract_claim_events(claims, event_codes),
    )
    observation_periods = materialize(
        with_time_to_event(members).select(
            "member_id", "index_date", "exit_date", "event", "time_days"
        ),
        "observed-time",
    )
    total_days, total_events = observation_periods.selectExpr(
        "coalesce(sum(time_days), 0)", "coalesce(sum(event), 0)"
    ).first()
    return (
        _build_risk_windows(
            observation_periods.drop("time_days"), fills, window_lengths
        )
        .groupBy("member_id", "ndc", "window_days")
        .agg(
            F.expr("sum(datediff(risk_through, risk_after)) AS days"),
            F.expr("sum(if(risk_through = exit_date, event, 0)) AS events"),
        )
        .groupBy("ndc", "window_days")
        .agg(
            F.expr("count(*) AS n_members"),
            F.expr("sum(days) AS risk_days"),
            F.expr("sum(events) AS risk_events"),
            F.expr(f"{total_days}L - sum(days) AS other_days"),
            F.expr(f"{total_events}L - sum(events) AS other_events"),
        )
        .withColumn(
            "rate_ratio",
            rate_ratio("risk_events", "risk_days", "other_events", "other_days"),
        )
    )


def materialize_observed_events(
    cohort: DataFrame, claims: DataFrame, event_codes: Sequence[str]
) -> DataFrame:
    """Materialize each member's distinct claim dates with one of `event_codes` in (`index_date`, `exit_date`]."""
    return materialize(
        claims.filter(F.col("dx_code").isin(*event_codes))
        .select("member_id", "claim_date")
        .distinct()
        .join(
            cohort.selectExpr("member_id", "index_date", "followup_end AS exit_date"),
            "member_id",
        )
        .filter("claim_date > index_date AND claim_date <= exit_date"),
        "acute-events",
    )


def compute_case_person_time(
    cohort: DataFrame,
    claims: DataFrame,
    fills: DataFrame,
    event_codes: Sequence[str],
    window_lengths: Sequence[int],
) -> DataFrame:
    """Compute `risk_days`, `control_days`, `risk_events` and `control_events` per case, drug and window length.

    Members are observed for their entire follow-up, and each day with a claim in `event_codes` counts as one
    event. A case has at least one event, risk day and control day. Events are grouped into short date bins, so the
    range join becomes an equi-join and a window is never compared with every event of a catch-all member ID.
    """
    events = materialize_observed_events(cohort, claims, event_codes)
    members = events.groupBy("member_id", "index_date", "exit_date").agg(
        F.expr("count(*) AS n_events")
    )

    def date_bin_expr(date_col: str) -> str:
        return f"floor(unix_date({date_col}) / {max(window_lengths)})"

    events_by_bin = (
        events.selectExpr("*", f"{date_bin_expr('claim_date')} AS own")
        .selectExpr(
            "member_id", "claim_date", "explode(array(own - 1, own)) AS stretch"
        )
        .groupBy("member_id", "stretch")
        .agg(F.expr("collect_list(claim_date) AS event_days"))
    )
    risk_event_count_expr = (
        "size(filter(event_days, day -> day > risk_after AND day <= risk_through))"
    )
    return (
        _build_risk_windows(members, fills, window_lengths)
        .withColumn("stretch", F.expr(date_bin_expr("fill_date")))
        .join(events_by_bin, ["member_id", "stretch"], "left")
        .groupBy("ndc", "window_days", *members.columns)
        .agg(
            F.expr("sum(datediff(risk_through, risk_after)) AS risk_days"),
            F.expr(f"sum(greatest({risk_event_count_expr}, 0)) AS risk_events"),
        )
        .selectExpr(
            "member_id",
            "ndc",
            "window_days",
            "risk_days",
            "datediff(exit_date, index_date) - risk_days AS control_days",
            "risk_events",
            "n_events - risk_events AS control_events",
        )
        .filter("control_days > 0")
    )


def _build_risk_windows(
    observation_periods: DataFrame, fills: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Build a (`risk_after`, `risk_through`] window per fill date and `window_days`, clipped to observed time.

    Each window is truncated at the member's next fill of the same drug, so no day is counted twice.
    """
    overlaps_observation = F.expr(
        f"fill_date < exit_date AND date_add(fill_date, {max(window_lengths)}) > index_date"
    )
    distinct_fills = salted_join(
        fills.filter("ndc IS NOT NULL").select("member_id", "ndc", "fill_date"),
        observation_periods,
        ["member_id"],
        matching=overlaps_observation,
    ).distinct()
    next_fill = F.lead("fill_date").over(
        Window.partitionBy("member_id", "ndc").orderBy("fill_date")
    )
    return (
        distinct_fills.withColumn("next_fill", next_fill)
        .withColumn("window_days", explode_values(set(window_lengths)))
        .selectExpr(
            "*",
            "greatest(fill_date, index_date) AS risk_after",
            "least(date_add(fill_date, window_days), next_fill, exit_date) AS risk_through",
        )
        .filter("risk_through > risk_after")
    )


def compute_rates_by_diagnosis(followup: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute exposed and unexposed events and person-days, treating each diagnosis as a separate outcome.

    Members with the diagnosis on or before their index date are excluded from its population; the rest are
    followed until their first claim for it. Diagnoses with no events are omitted.
    """
    followup_periods = materialize(
        followup.filter("followup_end > index_date").selectExpr(
            "member_id",
            "index_date",
            "followup_end",
            "least(exposure_onset_date, followup_end) AS onset",
        ),
        "followup",
    )
    total_members, total_exposed_days, total_unexposed_days = (
        followup_periods.selectExpr(
            "count(*)",
            "coalesce(sum(datediff(followup_end, onset)), 0)",
            "coalesce(sum(datediff(onset, index_date)), 0)",
        ).first()
    )
    first_claims = (
        salted_join(
            claims.filter("dx_code IS NOT NULL").select(
                "member_id", "dx_code", "claim_date"
            ),
            followup_periods,
            ["member_id"],
            matching=F.expr("claim_date <= followup_end"),
        )
        .groupBy("dx_code", *followup_periods.columns)
        .agg(F.expr("greatest(min(claim_date), index_date) AS last_day"))
    )
    return (
        first_claims.groupBy("dx_code")
        .agg(
            F.expr(f"{total_members}L - count_if(last_day = index_date) AS n_members"),
            F.expr("count_if(last_day > onset) AS events_exposed"),
            F.expr(
                f"{total_exposed_days}L - sum(datediff(followup_end, greatest(last_day, onset))) AS days_exposed"
            ),
            F.expr(
                "count_if(last_day > index_date AND last_day <= onset) AS events_unexposed"
            ),
            F.expr(
                f"{total_unexposed_days}L - sum(datediff(onset, least(last_day, onset))) AS days_unexposed"
            ),
        )
        .filter("events_exposed + events_unexposed > 0")
        .withColumn(
            "rate_ratio",
            rate_ratio(
                "events_exposed", "days_exposed", "events_unexposed", "days_unexposed"
            ),
        )
    )
